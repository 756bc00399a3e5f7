SELECT contract_id, field, object_id,
       upper(trim(regexp_replace(one, '[[:space:]]+', ' ', 'g'), ' ')) AS primary_value,
       upper(trim(regexp_replace(other, '[[:space:]]+', ' ', 'g'), ' ')) AS flood_value
FROM ${current_contracts} p JOIN ${first_components} f USING (contract_id), LATERAL (VALUES
    ('contractor', p.contractor, f.contractor),
    ('deo', p.deo, f.deo),
    ('reported_region', p.reported_region, f.reported_region),
    ('infra_year', p.infra_year::VARCHAR, f.infra_year::VARCHAR),
    ('start_date', p.start_date::VARCHAR, f.start_date::VARCHAR),
    ('completion_date', p.completion_date::VARCHAR, f.completion_date::VARCHAR)
) fields(field, one, other)
WHERE nullif(primary_value, '') <> nullif(flood_value, '')
