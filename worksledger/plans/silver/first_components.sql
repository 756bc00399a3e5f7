SELECT * FROM flood_components
WHERE trim(contract_id, ' ') <> ''
QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY object_id) = 1
