SELECT CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'NO_COORDINATES'
            WHEN towns > 1 THEN 'AMBIGUOUS_BOUNDARY' ELSE coalesce(psgc_code, 'NO_BOUNDARY_MATCH') END AS place_key,
       date_trunc('month', make_timestamp(epoch_us(load_ts)))::DATE AS month_start,
       count(DISTINCT object_id) AS components, max(load_ts) AS last_load_ts
FROM flood_components LEFT JOIN ${covering_towns} USING (latitude, longitude)
GROUP BY place_key, month_start
