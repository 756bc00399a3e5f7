SELECT deo, count(*) AS contracts,
       count(*) FILTER (contract_cost BETWEEN abc::DECIMAL(28, 2) * 0.99 AND abc) AS near_ceiling,
       count(*) FILTER (contract_cost > abc) AS over_ceiling,
       median(contract_cost::DOUBLE / abc::DOUBLE) AS median_ratio,
       (sum(abc) - sum(contract_cost))::DECIMAL(28, 2) AS savings
FROM ${first_components} WHERE abc > 0 AND contract_cost IS NOT NULL GROUP BY deo
