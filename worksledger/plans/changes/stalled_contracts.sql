WITH stretch AS (
    SELECT * FROM (SELECT DISTINCT * FROM contract_records WHERE trim(contract_id, ' ') <> '' AND progress IS NOT NULL)
    WINDOW later AS (PARTITION BY contract_id ORDER BY load_ts DESC, record_id DESC)
    QUALIFY min(progress) OVER later = max(progress) OVER later
)
SELECT contract_id, progress,
       make_timestamp(epoch_us(min(load_ts)))::DATE AS stalled_since,
       make_timestamp(epoch_us(max(load_ts)))::DATE AS last_seen,
       (last_seen - stalled_since)::INT AS stalled_days, count(*) AS sightings,
       last(amount_paid ORDER BY load_ts, record_id)::DECIMAL(19, 2) - first(amount_paid ORDER BY load_ts, record_id)
           AS paid_during_stall
FROM stretch GROUP BY contract_id, progress
HAVING last(status ORDER BY load_ts, record_id) = 'On-Going' AND progress < 100 AND stalled_days >= 90
