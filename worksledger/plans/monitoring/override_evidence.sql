WITH reviewed AS (
    SELECT DISTINCT ON (old_psgc_code) *, count(*) OVER (PARTITION BY old_psgc_code) AS override_rows
    FROM code_overrides WHERE trim(old_psgc_code, ' ') <> ''
    ORDER BY old_psgc_code, current_psgc_code NULLS LAST, reason NULLS LAST, source_reference NULLS LAST
), stakes AS (
    SELECT source_psgc_code AS old_psgc_code, count(*) AS projects, sum(reported_budget) AS budget
    FROM ${merge_contract_sources} JOIN (
        SELECT DISTINCT latitude, longitude, source_psgc_code FROM ${covering_shapes}
        WHERE regexp_matches(place_level, 'city|municipality|town')
    ) USING (latitude, longitude)
    GROUP BY source_psgc_code
)
SELECT reviewed.*,
       (trim(source_reference, ' ') <> '') IS TRUE AS cited,
       EXISTS (FROM place_master WHERE psgc_code = reviewed.old_psgc_code) AS old_in_register,
       EXISTS (FROM place_master WHERE psgc_code = current_psgc_code) AS current_in_register,
       (SELECT count(DISTINCT source_feature_id) FROM boundary_shapes
        WHERE psgc_code = reviewed.old_psgc_code) AS shapes,
       coalesce(projects, 0) AS projects,
       coalesce(budget, 0)::DECIMAL(28, 2) AS reported_budget
FROM reviewed LEFT JOIN stakes USING (old_psgc_code)
