WITH counted AS (
    SELECT run_id, count(*) AS total_rows, max(load_ts) AS checked_at,
           count(*) - count(contract_id) AS null_ids,
           count(*) - count(DISTINCT [contract_id]) AS surplus,
           count(*) FILTER (progress NOT BETWEEN 0 AND 100) AS bad_progress,
           count(latitude + longitude) FILTER (NOT (latitude BETWEEN 4 AND 22 AND longitude BETWEEN 116 AND 127))
               AS outside,
           count(*) FILTER (amount_paid > reported_budget) AS overpaid,
           count(*) FILTER (amount_paid = 0) AS unpaid
    FROM contract_records GROUP BY run_id
)
SELECT * FROM check_history
UNION ALL
SELECT run_id, 'full', '01-bronze', 'contract_records', column_name, check_name, failed_rows, total_rows,
       100.0::DOUBLE * failed_rows / total_rows, severity,
       CASE WHEN failed_rows = 0 THEN 'PASS' WHEN severity = 'stop' THEN 'FAIL' ELSE 'WARN' END, checked_at
FROM counted, LATERAL (VALUES
    ('not_null', 'contract_id', null_ids, 'stop'),
    ('unique', 'contract_id', surplus, 'stop'),
    ('between_0_and_100', 'progress', bad_progress, 'flag'),
    ('inside_philippines_bounds', 'latitude,longitude', outside, 'flag'),
    ('not_more_than_reported_budget', 'amount_paid', overpaid, 'flag'),
    ('zero_requires_review', 'amount_paid', unpaid, 'flag')
) checks(check_name, column_name, failed_rows, severity)
