WITH sides AS (
    SELECT DISTINCT psgc_code, least([x1, y1], [x2, y2]) AS p, greatest([x1, y1], [x2, y2]) AS q,
           if(regexp_matches(administrative_level, 'city|municipality|town', 'i'), 'town',
              lower(trim(administrative_level, ' '))) AS shape_level
    FROM boundary_shapes JOIN ${shape_edges} ON md5(geometry_json) = shape
    WHERE x1 <> x2 OR y1 <> y2
)
SELECT shape_level, a.psgc_code AS code_a, b.psgc_code AS code_b, count(*) AS shared_edges,
       sum(list_distance(p, q)) AS border_degrees
FROM sides a JOIN sides b USING (shape_level, p, q)
WHERE a.psgc_code < b.psgc_code
GROUP BY ALL
