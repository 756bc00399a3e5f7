WITH strays AS MATERIALIZED (
    SELECT contract_id, longitude AS x, latitude AS y
    FROM ${current_contracts} ANTI JOIN ${covering_towns} USING (latitude, longitude)
    WHERE isfinite(latitude) AND isfinite(longitude)
), edges AS (
    SELECT psgc_code, x1, y1, x2 - x1 AS dx, y2 - y1 AS dy,
           unnest(generate_series(floor(least(y1, y2) * 5)::INT - 1, floor(greatest(y1, y2) * 5)::INT + 1)) AS band
    FROM ${shape_edges} JOIN ${silver_boundaries} ON md5(geometry_json) = shape
    WHERE psgc_match_status = 'MATCHED' AND regexp_matches(administrative_level, 'city|municipality|town')
), projected AS (
    SELECT *, least(1, greatest(0, ((x - x1) * dx + (y - y1) * dy) / nullif(dx * dx + dy * dy, 0))) AS t
    FROM strays JOIN edges ON band = floor(y * 5)
), per_code AS (
    SELECT contract_id, psgc_code, min(sqrt(pow(x - x1 - t * dx, 2) + pow(y - y1 - t * dy, 2))) AS distance
    FROM projected GROUP BY contract_id, psgc_code
), nearest AS (
    SELECT * FROM per_code WHERE distance <= 0.1
    QUALIFY distance <= min(distance) OVER (PARTITION BY contract_id) + 1e-9
)
SELECT contract_id, min(psgc_code) AS nearest_code, min(distance) AS distance_degrees
FROM strays LEFT JOIN nearest USING (contract_id) GROUP BY contract_id
