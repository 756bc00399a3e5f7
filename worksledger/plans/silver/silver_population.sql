SELECT c.psgc_code, p.name AS place_name, p.geographic_level, c.population, c.population_year,
       if(p.psgc_code IS NULL, 'NOT_IN_CURRENT_PSGC', 'MATCHED') AS psgc_match_status,
       c.run_id AS source_run_id, c.load_ts
FROM population_counts c
LEFT JOIN ${silver_places} p ON p.psgc_code = c.psgc_code
