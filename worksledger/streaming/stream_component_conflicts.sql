SELECT contract_id, count(DISTINCT object_id) AS components, min(object_id) AS first_object_id,
       min(abc) AS min_abc, max(abc) AS max_abc, min(contract_cost) AS min_cost, max(contract_cost) AS max_cost
FROM flood_components WHERE trim(contract_id, ' ') <> ''
GROUP BY contract_id HAVING count(DISTINCT abc) > 1 OR count(DISTINCT contract_cost) > 1
