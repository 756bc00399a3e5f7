SELECT DISTINCT object_id, record_id, contract_id,
       trunc((epoch_us(c.load_ts) - epoch_us(r.load_ts)) / 1e6)::BIGINT AS lag_seconds,
       status, reported_budget, abc, contract_cost
FROM flood_components c JOIN contract_records r USING (contract_id)
WHERE trim(contract_id, ' ') <> '' AND abs(epoch_us(c.load_ts) - epoch_us(r.load_ts)) <= 168 * 3600e6
