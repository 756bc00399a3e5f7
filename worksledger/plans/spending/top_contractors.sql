WITH won AS (
    SELECT reported_region, infra_year, contractor, count(*) AS contracts, sum(reported_budget) AS budget
    FROM ${named_contracts}
    WHERE reported_budget > 0 AND reported_region IS NOT NULL AND infra_year IS NOT NULL GROUP BY ALL
)
SELECT reported_region, infra_year,
       (row_number() OVER (PARTITION BY reported_region, infra_year ORDER BY budget DESC, contractor))::INT AS position,
       contractor, contracts, budget::DECIMAL(28, 2) AS reported_budget,
       budget::DOUBLE / sum(budget) OVER (PARTITION BY reported_region, infra_year) AS budget_share
FROM won QUALIFY position <= 10
