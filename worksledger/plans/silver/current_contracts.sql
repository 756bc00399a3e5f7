SELECT * FROM contract_records
WHERE trim(contract_id, ' ') <> ''
QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY load_ts DESC, record_id DESC) = 1
