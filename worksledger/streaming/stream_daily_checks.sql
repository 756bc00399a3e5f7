SELECT make_timestamp(epoch_us(load_ts))::DATE AS load_date, count(*) AS records,
       count(*) FILTER (coalesce(trim(contract_id, ' '), '') = '') AS blank_ids,
       count(*) FILTER (progress NOT BETWEEN 0 AND 100) AS bad_progress,
       count(latitude + longitude) FILTER (NOT (latitude BETWEEN 4 AND 22 AND longitude BETWEEN 116 AND 127))
           AS outside_bounds,
       count(*) FILTER (amount_paid > reported_budget) AS overpaid,
       count(*) FILTER (amount_paid = 0) AS zero_paid
FROM (SELECT DISTINCT * FROM contract_records) GROUP BY load_date
