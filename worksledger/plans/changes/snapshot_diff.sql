WITH year_end AS (
    SELECT * FROM contract_records WHERE load_ts < TIMESTAMPTZ '2026-01-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY load_ts DESC, record_id DESC) = 1
)
SELECT n.contract_id, if(o.contract_id IS NULL, 'NEW', 'CHANGED') AS change_type,
       if(o.contract_id IS NULL, NULL, concat_ws(',',
          if(n.amount_paid IS DISTINCT FROM o.amount_paid, 'amount_paid', NULL),
          if(n.category IS DISTINCT FROM o.category, 'category', NULL),
          if(n.completion_date IS DISTINCT FROM o.completion_date, 'completion_date', NULL),
          if(n.contractor IS DISTINCT FROM o.contractor, 'contractor', NULL),
          if(n.progress IS DISTINCT FROM o.progress, 'progress', NULL),
          if(n.reported_budget IS DISTINCT FROM o.reported_budget, 'reported_budget', NULL),
          if(n.start_date IS DISTINCT FROM o.start_date, 'start_date', NULL),
          if(n.status IS DISTINCT FROM o.status, 'status', NULL))) AS changed_fields,
       n.reported_budget::DECIMAL(19, 2) - o.reported_budget AS budget_change
FROM ${current_contracts} n LEFT JOIN year_end o ON o.contract_id = n.contract_id
WHERE changed_fields IS DISTINCT FROM ''
