-- The non-empty rings of each different readable Polygon or MultiPolygon, keyed by a hash of its text.
WITH readable AS (
    SELECT DISTINCT md5(geometry_json) AS shape, try_cast(geometry_json AS JSON) AS geojson FROM boundary_shapes
), parsed AS (
    SELECT shape, CASE geojson ->> 'type'
                      WHEN 'Polygon' THEN [try_cast(geojson -> 'coordinates' AS DOUBLE[][][])]
                      WHEN 'MultiPolygon' THEN try_cast(geojson -> 'coordinates' AS DOUBLE[][][][])
                  END AS polygons
    FROM readable
), parts AS (
    SELECT shape, generate_subscripts(polygons, 1) AS part,
           list_filter(unnest(polygons), lambda ring: len(ring) > 0) AS rings
    FROM parsed
    WHERE len(list_filter(flatten(flatten(polygons)), lambda p: isfinite(p[1] + p[2]) IS NOT TRUE)) = 0
)
SELECT shape, part, generate_subscripts(rings, 1) AS ring_number, unnest(rings) AS ring FROM parts
