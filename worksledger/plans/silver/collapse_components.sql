SELECT contract_id, object_id AS first_object_id, description AS flood_description,
       infra_type AS flood_infra_type, type_of_work AS flood_type_of_work,
       reported_region AS flood_reported_region, reported_province AS flood_reported_province,
       reported_municipality AS flood_reported_municipality, deo AS flood_deo, abc AS flood_abc,
       contract_cost AS flood_contract_cost, infra_year AS flood_infra_year,
       start_date AS flood_start_date, completion_date AS flood_completion_date,
       contractor AS flood_contractor, latitude AS flood_latitude, longitude AS flood_longitude,
       flood_record_count, flood_value_conflict_flag, flood_source_run_id
FROM ${first_components}
JOIN (
    SELECT contract_id, count(*) AS flood_record_count, max(run_id) AS flood_source_run_id,
           count(DISTINCT abc) > 1 OR count(DISTINCT contract_cost) > 1 AS flood_value_conflict_flag
    FROM flood_components GROUP BY contract_id
) USING (contract_id)
