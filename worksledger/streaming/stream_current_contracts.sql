SELECT contract_id, record_id, status, reported_budget, amount_paid, progress, contractor, load_ts
FROM ${current_contracts}
