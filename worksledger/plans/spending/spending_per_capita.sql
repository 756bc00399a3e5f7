SELECT psgc_code, t.name AS place_name, count(contract_id) AS contracts,
       count(*) FILTER (in_flood_source) AS flood_contracts,
       coalesce(sum(p.reported_budget), 0)::DECIMAL(28, 2) AS reported_budget,
       coalesce(sum(p.flood_contract_cost), 0)::DECIMAL(28, 2) AS flood_contract_cost, population,
       if(population > 0, coalesce(sum(p.reported_budget), 0)::DOUBLE / population, NULL) AS budget_per_person
FROM ${silver_places} t
LEFT JOIN ${silver_projects} p USING (psgc_code)
LEFT JOIN population_counts USING (psgc_code)
WHERE regexp_matches(geographic_level, 'city|municipality|town')
GROUP BY psgc_code, t.name, population
