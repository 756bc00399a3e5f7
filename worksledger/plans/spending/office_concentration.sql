WITH won AS (
    SELECT deo, count(*) AS contracts, sum(reported_budget) AS budget,
           sum(sum(reported_budget)) OVER (PARTITION BY deo) AS total,
           sum(sum(reported_budget)) OVER (PARTITION BY deo ORDER BY sum(reported_budget) DESC, contractor) AS so_far
    FROM ${named_contracts} WHERE reported_budget > 0 AND deo IS NOT NULL GROUP BY deo, contractor
)
SELECT deo, sum(contracts)::BIGINT AS contracts, count(*) AS contractors,
       sum(pow(budget::DOUBLE / total, 2)) AS concentration_index, max(budget::DOUBLE / total) AS top_share,
       1 + count(*) FILTER (so_far < total - so_far) AS contractors_for_half
FROM won GROUP BY deo
