SELECT contract_id, reason, deo, reported_budget, (count(*) OVER (PARTITION BY contract_id))::INT AS reason_count,
       row_number() OVER (PARTITION BY deo, reason ORDER BY reported_budget DESC NULLS LAST, contract_id)
           AS queue_position
FROM ${silver_projects}, LATERAL (VALUES
    ('PAID_ZERO', amount_paid_zero_flag),
    ('PAID_OVER_BUDGET', amount_paid_over_budget_flag),
    ('PROGRESS_RANGE', progress_out_of_range_flag),
    ('OUTSIDE_BOUNDS', coordinate_outside_philippines_flag),
    ('VALUE_CONFLICT', flood_value_conflict_flag),
    (psgc_match_status, psgc_match_status <> 'MATCHED')
) reasons(reason, applies)
WHERE applies
