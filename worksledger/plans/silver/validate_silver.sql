WITH expected AS (
    SELECT count(DISTINCT contract_id) AS n
    FROM (SELECT contract_id FROM contract_records UNION ALL SELECT contract_id FROM flood_components)
    WHERE trim(contract_id, ' ') <> ''
), counted AS (
    SELECT count(*) AS found,
           count(*) - count(contract_id) AS null_ids,
           count(*) - count(DISTINCT [contract_id]) AS surplus,
           count(*) FILTER (progress_out_of_range_flag) AS bad_progress,
           count(*) FILTER (coordinate_outside_philippines_flag) AS outside,
           count(*) FILTER (amount_paid_over_budget_flag) AS overpaid,
           count(*) FILTER (amount_paid_zero_flag) AS unpaid,
           count(*) FILTER (psgc_match_status <> 'MATCHED') AS unplaced,
           (SELECT n FROM expected) AS wanted
    FROM ${silver_projects}
)
SELECT check_name, column_name, failed_rows, total_rows,
       coalesce(100.0::DOUBLE * failed_rows / nullif(total_rows, 0), 0) AS percentage, severity,
       CASE WHEN failed_rows = 0 THEN 'PASS' WHEN severity = 'stop' THEN 'FAIL' ELSE 'WARN' END AS status
FROM counted, LATERAL (VALUES
    ('not_null', 'contract_id', null_ids, found, 'stop'),
    ('unique', 'contract_id', surplus, found, 'stop'),
    ('bronze_to_silver_reconciliation', 'row_count', abs(found - wanted), wanted, 'stop'),
    ('between_0_and_100', 'progress', bad_progress, found, 'flag'),
    ('inside_philippines_bounds', 'latitude,longitude', outside, found, 'flag'),
    ('not_more_than_reported_budget', 'amount_paid', overpaid, found, 'flag'),
    ('zero_requires_review', 'amount_paid', unpaid, found, 'flag'),
    ('matched_to_current_place', 'psgc_code', unplaced, found, 'flag')
) checks(check_name, column_name, failed_rows, total_rows, severity)
