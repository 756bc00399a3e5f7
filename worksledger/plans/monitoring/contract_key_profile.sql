WITH feeds AS (
    SELECT 'contract_records' AS table_name, contract_id, record_id AS row_id FROM contract_records
    UNION ALL SELECT 'flood_components', contract_id, object_id FROM flood_components
), keyed AS (
    SELECT *, count(usable) OVER (PARTITION BY table_name, usable) AS key_rows
    FROM (SELECT *, if(trim(contract_id, ' ') <> '', contract_id, NULL) AS usable FROM feeds)
)
SELECT table_name, count(row_id) AS total_rows, count(row_id) - count(contract_id) AS null_keys,
       count(contract_id) - count(usable) AS blank_keys, count(DISTINCT usable) AS distinct_keys,
       count(usable) - count(DISTINCT usable) AS surplus_rows,
       count(row_id) - count(DISTINCT row_id) AS repeated_rows,
       first(usable ORDER BY key_rows DESC, usable) AS top_key, coalesce(max(key_rows), 0) AS top_key_rows
FROM (VALUES ('contract_records'), ('flood_components')) names(table_name) LEFT JOIN keyed USING (table_name)
GROUP BY table_name
