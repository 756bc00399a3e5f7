SELECT contract_id,
       first(contract_id) OVER (same_work ORDER BY infra_year NULLS LAST, contract_id) AS first_contract_id,
       count(*) OVER same_work AS group_contracts, count(DISTINCT infra_year) OVER same_work AS group_years,
       coalesce(sum(reported_budget) OVER same_work, 0)::DECIMAL(28, 2) AS group_budget
FROM (SELECT *, upper(trim(regexp_replace(description, '[[:space:]]+', ' ', 'g'), ' ')) AS words
      FROM ${current_contracts})
WHERE words <> '' AND latitude BETWEEN 4 AND 22 AND longitude BETWEEN 116 AND 127
WINDOW same_work AS (PARTITION BY words, latitude, longitude)
QUALIFY group_contracts > 1
