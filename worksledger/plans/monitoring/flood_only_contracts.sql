SELECT contract_id, count(DISTINCT object_id) AS component_count, min(load_ts) AS first_seen,
       (SELECT min(r.contract_id) FROM contract_records r
        WHERE upper(trim(r.contract_id, ' ')) = upper(trim(f.contract_id, ' '))) AS similar_id
FROM flood_components f
WHERE trim(contract_id, ' ') <> '' AND NOT EXISTS (SELECT 1 FROM contract_records r WHERE r.contract_id = f.contract_id)
GROUP BY contract_id
