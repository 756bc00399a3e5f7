SELECT coalesce(p.contract_id, f.contract_id) AS contract_id,
       coalesce(p.description, flood_description) AS description,
       coalesce(p.category, if(f.contract_id IS NOT NULL, 'Flood Control and Drainage', NULL)) AS category,
       status, reported_budget, flood_abc, flood_contract_cost, amount_paid, progress,
       coalesce(p.infra_year, flood_infra_year) AS infra_year,
       program_name, source_of_funds,
       coalesce(p.contractor, flood_contractor) AS contractor,
       coalesce(p.start_date, flood_start_date) AS start_date,
       coalesce(p.completion_date, flood_completion_date) AS completion_date,
       coalesce(p.reported_region, flood_reported_region) AS reported_region,
       flood_reported_province AS reported_province,
       flood_reported_municipality AS reported_municipality,
       coalesce(p.deo, flood_deo) AS deo,
       coalesce(p.latitude, flood_latitude) AS latitude,
       coalesce(p.longitude, flood_longitude) AS longitude,
       flood_infra_type, flood_type_of_work,
       coalesce(f.flood_record_count, 0) AS flood_record_count,
       coalesce(f.flood_value_conflict_flag, false) AS flood_value_conflict_flag,
       p.contract_id IS NOT NULL AS in_dpwh_source,
       f.contract_id IS NOT NULL AS in_flood_source,
       CASE WHEN f.contract_id IS NULL THEN 'DPWH' WHEN p.contract_id IS NULL THEN 'FLOOD' ELSE 'BOTH' END
           AS project_source,
       p.run_id AS dpwh_source_run_id, flood_source_run_id
FROM ${current_contracts} p
FULL JOIN ${collapse_components} f ON p.contract_id = f.contract_id
