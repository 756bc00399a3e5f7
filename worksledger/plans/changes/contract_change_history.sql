WITH marked AS (
    SELECT *, (status, reported_budget, amount_paid, progress) IS DISTINCT FROM
              lag((status, reported_budget, amount_paid, progress))
                  OVER (PARTITION BY contract_id ORDER BY load_ts, record_id) AS changed
    FROM (SELECT DISTINCT * FROM contract_records WHERE trim(contract_id, ' ') <> '')
), numbered AS (
    SELECT *, (sum(changed::INT) OVER (PARTITION BY contract_id ORDER BY load_ts, record_id))::INT AS version
    FROM marked
)
SELECT contract_id, version, status, reported_budget, amount_paid, progress, min(load_ts) AS valid_from,
       lead(min(load_ts)) OVER (PARTITION BY contract_id ORDER BY version) AS valid_to, count(*) AS sightings
FROM numbered GROUP BY contract_id, version, status, reported_budget, amount_paid, progress
