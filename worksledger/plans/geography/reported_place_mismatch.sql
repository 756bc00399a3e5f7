SELECT DISTINCT object_id, contract_id, psgc_code,
       upper(trim(regexp_replace(name, '[[:space:]]+', ' ', 'g'), ' ')) AS located_name,
       upper(trim(regexp_replace(reported_municipality, '[[:space:]]+', ' ', 'g'), ' ')) AS reported_name
FROM flood_components
JOIN ${covering_towns} USING (latitude, longitude)
JOIN place_master USING (psgc_code)
WHERE reported_name NOT IN ('', located_name)
  AND reported_name IS DISTINCT FROM upper(trim(regexp_replace(old_name, '[[:space:]]+', ' ', 'g'), ' '))
