SELECT project_source, infra_year, count(*) AS contracts, sum(flood_record_count)::BIGINT AS components,
       count(*) FILTER (flood_value_conflict_flag) AS conflicts,
       sum(reported_budget)::DECIMAL(28, 2) AS reported_budget, sum(flood_abc)::DECIMAL(28, 2) AS flood_abc,
       sum(flood_contract_cost)::DECIMAL(28, 2) AS flood_contract_cost
FROM ${merge_contract_sources} GROUP BY project_source, infra_year
