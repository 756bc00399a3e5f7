WITH ordered AS (
    SELECT *, lead(checked_at) OVER history AS next_at, count(*) FILTER (status <> 'FAIL') OVER history AS streak
    FROM (SELECT DISTINCT * FROM check_history)
    WINDOW history AS (PARTITION BY table_schema, table_name, check_name ORDER BY checked_at, run_id)
)
SELECT first(run_id ORDER BY checked_at, run_id) AS first_run_id, check_name, table_schema, table_name,
       min(checked_at) AS started_at, max(checked_at) AS last_failed_at, count(*) AS runs,
       max(failed_rows) AS worst_failed_rows, last(next_at ORDER BY checked_at, run_id) AS recovered_at
FROM ordered WHERE status = 'FAIL' GROUP BY table_schema, table_name, check_name, streak
