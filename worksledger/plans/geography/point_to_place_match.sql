SELECT DISTINCT record_id, coalesce(towns, 0) AS place_match_count, psgc_code
FROM contract_records LEFT JOIN ${covering_towns} USING (latitude, longitude)
