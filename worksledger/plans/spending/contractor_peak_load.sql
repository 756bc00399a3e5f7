WITH periods AS (
    SELECT contractor, start_date, coalesce(reported_budget, 0) AS budget,
           coalesce(completion_date, if(status = 'On-Going', DATE '2026-06-30', NULL)) AS end_date
    FROM ${named_contracts} WHERE end_date >= start_date
), loads AS (
    SELECT contractor, peak_date, count(*) AS peak_contracts, sum(budget)::DECIMAL(28, 2) AS peak_budget
    FROM (SELECT DISTINCT contractor, start_date AS peak_date FROM periods) JOIN periods USING (contractor)
    WHERE peak_date BETWEEN start_date AND end_date GROUP BY contractor, peak_date
)
SELECT DISTINCT ON (contractor) contractor, contracts, peak_contracts, peak_date, peak_budget
FROM loads JOIN (SELECT contractor, count(*) AS contracts FROM periods GROUP BY contractor) USING (contractor)
ORDER BY contractor, peak_contracts DESC, peak_date
