SELECT contract_id, t.latitude, t.longitude, psgc_code, name AS place_name
FROM ${current_contracts} c
JOIN ${covering_towns} t ON t.latitude = c.longitude AND t.longitude = c.latitude
JOIN ${silver_places} USING (psgc_code)
WHERE NOT (c.latitude BETWEEN 4 AND 22 AND c.longitude BETWEEN 116 AND 127)
