WITH coded AS (
    SELECT DISTINCT source_feature_id, coalesce(
        (SELECT min(current_psgc_code) FROM code_overrides
         WHERE old_psgc_code = s.psgc_code AND trim(old_psgc_code, ' ') <> ''), s.psgc_code) AS psgc_code
    FROM boundary_shapes s WHERE s.psgc_code IS NOT NULL
)
SELECT psgc_code,
       CASE WHEN count(source_feature_id) = 0 THEN 'NO_SHAPE'
            WHEN geographic_level IS NULL THEN 'NO_PLACE' ELSE 'SEVERAL_SHAPES' END AS problem,
       count(source_feature_id) AS shape_count, geographic_level AS place_level
FROM coded FULL JOIN ${silver_places} USING (psgc_code)
GROUP BY psgc_code, geographic_level HAVING shape_count <> 1 OR geographic_level IS NULL
