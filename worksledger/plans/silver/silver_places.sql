SELECT psgc_code,
       trim(name, ' ') AS name,
       lower(trim(geographic_level, ' ')) AS geographic_level,
       nullif(trim(correspondence_code, ' '), '') AS correspondence_code,
       nullif(trim(old_name, ' '), '') AS old_name,
       nullif(trim(city_classification, ' '), '') AS city_classification,
       nullif(trim(income_classification, ' '), '') AS income_classification,
       nullif(trim(urban_rural, ' '), '') AS urban_rural,
       population_2024,
       upper(regexp_replace(trim(name, ' '), '[[:space:]]+', ' ', 'g')) AS normalized_name,
       run_id AS source_run_id,
       load_ts
FROM place_master
