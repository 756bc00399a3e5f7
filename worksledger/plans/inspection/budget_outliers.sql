WITH centred AS (
    SELECT *, ln(reported_budget) AS x, count(*) OVER alike AS peers, median(ln(reported_budget)) OVER alike AS m
    FROM ${current_contracts} WHERE reported_budget > 0
    WINDOW alike AS (PARTITION BY category, infra_year)
)
SELECT contract_id, category, infra_year, reported_budget, peers, exp(m) AS typical_budget,
       0.6745 * (x - m) / nullif(median(abs(x - m)) OVER (PARTITION BY category, infra_year), 0) AS score
FROM centred WHERE peers >= 10 QUALIFY abs(score) > 3.5
