SELECT contract_id, deo,
       row_number() OVER (PARTITION BY deo ORDER BY sha256('inspection|' || contract_id)) AS draw_order,
       count(*) OVER (PARTITION BY deo) AS stratum_size, stratum_size / ceil(stratum_size / 50) AS weight
FROM ${current_contracts} WHERE status = 'Completed'
QUALIFY draw_order <= ceil(stratum_size / 50)
