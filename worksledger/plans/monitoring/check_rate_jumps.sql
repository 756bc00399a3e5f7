WITH results AS (SELECT DISTINCT *, make_timestamp(epoch_us(checked_at))::DATE AS checked_on FROM check_history)
SELECT r.run_id, r.check_name, r.table_name, r.checked_at,
       100.0::DOUBLE * r.failed_rows / r.total_rows AS percentage,
       100.0::DOUBLE * sum(b.failed_rows) / sum(b.total_rows) AS baseline_percentage,
       count(*) AS baseline_runs
FROM results r JOIN results b USING (table_schema, table_name, check_name)
WHERE r.checked_on - b.checked_on BETWEEN 1 AND 28 AND r.total_rows > 0
GROUP BY r.run_id, r.check_name, r.table_name, r.checked_at, r.failed_rows, r.total_rows
HAVING sum(b.total_rows) > 0 AND r.failed_rows * sum(b.total_rows) > 2 * sum(b.failed_rows) * r.total_rows
