WITH children AS (
    SELECT CASE WHEN psgc_code[8:] <> '000' THEN psgc_code[:7] || '000'
                WHEN psgc_code[6:7] <> '00' THEN psgc_code[:5] || '00000'
                WHEN psgc_code[3:5] <> '000' THEN psgc_code[:2] || '00000000'
                WHEN psgc_code[:2] <> '00' THEN '0000000000' END AS parent,
           count(*) AS n, sum(population)::BIGINT AS total
    FROM population_counts WHERE regexp_full_match(psgc_code, '[0-9]{10}') GROUP BY parent
)
SELECT psgc_code, population, coalesce(n, 0) AS child_count, total AS children_population,
       population - total AS children_gap, population_2024 AS register_population,
       population - population_2024 AS register_gap
FROM population_counts LEFT JOIN children ON parent = psgc_code LEFT JOIN place_master USING (psgc_code)
