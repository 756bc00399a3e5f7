SELECT contract_id, count(psgc_code)::INT AS match_count,
       if(match_count = 1, min(psgc_code), NULL) AS barangay_code,
       if(match_count = 1, min(place_name), NULL) AS barangay_name,
       left(barangay_code, 7) || '000' AS town_code
FROM ${current_contracts}
LEFT JOIN (SELECT * FROM ${covering_places} WHERE place_level IN ('barangay', 'bgy')) USING (latitude, longitude)
GROUP BY contract_id
