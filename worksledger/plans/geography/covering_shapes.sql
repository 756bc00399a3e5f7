-- Each reported, swapped or merged point, with every shape of a current place, of any level, that covers it.
WITH edges AS MATERIALIZED ${shape_edges},
points AS (
    SELECT longitude AS x, latitude AS y FROM contract_records
    UNION SELECT latitude, longitude FROM contract_records
    UNION SELECT longitude, latitude FROM flood_components
    UNION SELECT longitude, latitude FROM ${merge_contract_sources}
), boxes AS (
    SELECT shape, part, min(x1) AS west, max(x1) AS east, min(y1) AS south, max(y1) AS north
    FROM edges GROUP BY shape, part
), candidates AS MATERIALIZED (
    SELECT x, y, shape, part
    FROM (SELECT *, unnest(generate_series(floor(south * 20)::INT, floor(north * 20)::INT)) AS band FROM boxes)
    JOIN points ON band = floor(y * 20) AND x BETWEEN west AND east AND y BETWEEN south AND north
), hits AS (
    SELECT x, y, shape
    FROM candidates JOIN edges USING (shape, part)
    GROUP BY x, y, shape, part
    HAVING count(*) FILTER ((y1 > y) <> (y2 > y) AND x < x1 + (y - y1) * (x2 - x1) / nullif(y2 - y1, 0)) % 2 = 1
        OR bool_or((x2 - x1) * (y - y1) = (y2 - y1) * (x - x1)
                   AND x BETWEEN least(x1, x2) AND greatest(x1, x2)
                   AND y BETWEEN least(y1, y2) AND greatest(y1, y2))
)
SELECT DISTINCT y AS latitude, x AS longitude, psgc_code, source_psgc_code, place_name,
       administrative_level AS place_level
FROM hits JOIN ${silver_boundaries} ON md5(geometry_json) = shape
WHERE psgc_match_status = 'MATCHED'
