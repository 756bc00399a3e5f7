WITH replacements AS (
    SELECT DISTINCT ON (old_psgc_code) * FROM code_overrides
    WHERE trim(old_psgc_code, ' ') <> ''
    ORDER BY old_psgc_code, current_psgc_code NULLS LAST, reason NULLS LAST
)
SELECT coalesce(o.current_psgc_code, s.psgc_code) AS psgc_code,
       s.psgc_code AS source_psgc_code,
       p.name AS place_name,
       coalesce(p.geographic_level, lower(s.administrative_level)) AS administrative_level,
       s.geometry_json, s.properties_json, s.source_psgc_version, s.source_boundary_version,
       o.reason AS code_override_reason,
       if(p.psgc_code IS NULL, 'NOT_IN_CURRENT_PSGC', 'MATCHED') AS psgc_match_status,
       s.run_id AS source_run_id, s.load_ts
FROM boundary_shapes s
LEFT JOIN replacements o ON o.old_psgc_code = s.psgc_code
LEFT JOIN ${silver_places} p ON p.psgc_code = coalesce(o.current_psgc_code, s.psgc_code)
