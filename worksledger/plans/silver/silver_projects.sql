SELECT m.*, t.psgc_code, p.name AS place_name, p.geographic_level AS place_level,
       CASE WHEN m.latitude IS NULL OR m.longitude IS NULL THEN 'NO_COORDINATES'
            WHEN towns > 1 THEN 'AMBIGUOUS_BOUNDARY'
            WHEN towns IS NULL THEN 'NO_BOUNDARY_MATCH'
            ELSE 'MATCHED' END AS psgc_match_status,
       amount_paid = 0 AS amount_paid_zero_flag,
       (progress NOT BETWEEN 0 AND 100) IS TRUE AS progress_out_of_range_flag,
       m.latitude IS NOT NULL AND m.longitude IS NOT NULL
           AND NOT (m.latitude BETWEEN 4 AND 22 AND m.longitude BETWEEN 116 AND 127)
           AS coordinate_outside_philippines_flag,
       (amount_paid > reported_budget) IS TRUE AS amount_paid_over_budget_flag
FROM ${merge_contract_sources} m
LEFT JOIN ${covering_towns} t USING (latitude, longitude)
LEFT JOIN ${silver_places} p ON p.psgc_code = t.psgc_code
