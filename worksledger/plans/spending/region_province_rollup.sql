WITH areas AS (
    SELECT area_level, area_code, infra_year, count(*) AS contracts,
           coalesce(sum(reported_budget), 0)::DECIMAL(28, 2) AS reported_budget,
           coalesce(sum(amount_paid), 0)::DECIMAL(28, 2) AS amount_paid
    FROM ${silver_projects}, LATERAL (VALUES
        ('NATION', '0000000000', true),
        ('REGION', psgc_code[:2] || '00000000', psgc_match_status = 'MATCHED'),
        ('PROVINCE', psgc_code[:5] || '00000', psgc_match_status = 'MATCHED'),
        ('UNPLACED', '0000000000', psgc_match_status <> 'MATCHED')
    ) levels(area_level, area_code, applies)
    WHERE applies GROUP BY area_level, area_code, infra_year
)
SELECT area_level, area_code, infra_year, trim(name, ' ') AS area_name, contracts, reported_budget, amount_paid,
       reported_budget::DOUBLE
           / nullif(sum(reported_budget) FILTER (area_level = 'NATION') OVER (PARTITION BY infra_year), 0)
           AS budget_share
FROM areas LEFT JOIN place_master ON psgc_code = if(area_level IN ('REGION', 'PROVINCE'), area_code, NULL)
