WITH compared AS (
    SELECT *, lag(status) OVER history AS previous_status, lag(failed_rows) OVER history AS previous_failed_rows,
           first(run_id) OVER (PARTITION BY table_schema, table_name ORDER BY checked_at DESC, run_id DESC) AS latest
    FROM (SELECT DISTINCT * FROM check_history)
    WINDOW history AS (PARTITION BY table_schema, table_name, check_name ORDER BY checked_at, run_id)
)
SELECT table_schema, table_name, check_name,
       (row_number() OVER (PARTITION BY table_schema, table_name ORDER BY severity, check_name))::INT
           AS report_position,
       run_id, severity, status, failed_rows, total_rows, previous_status, previous_failed_rows
FROM compared WHERE run_id = latest
