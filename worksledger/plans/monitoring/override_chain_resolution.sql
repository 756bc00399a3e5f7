WITH RECURSIVE successors AS (
    SELECT old_psgc_code AS code, min(current_psgc_code) AS successor
    FROM code_overrides WHERE trim(old_psgc_code, ' ') <> '' GROUP BY code
), walk(old_psgc_code, code, seen) AS (
    SELECT code, code, [code] FROM successors
    UNION ALL
    SELECT old_psgc_code, successor, list_append(seen, successor)
    FROM walk JOIN successors USING (code) WHERE NOT list_contains(seen, successor)
), ends AS (
    SELECT old_psgc_code, code AS final_code, (len(seen) - 1)::INT AS hops
    FROM walk LEFT JOIN successors USING (code) WHERE successor IS NULL
)
SELECT code AS old_psgc_code, final_code, hops,
       CASE WHEN final_code IS NULL THEN 'LOOP'
            WHEN final_code IN (SELECT psgc_code FROM place_master) THEN 'RESOLVED' ELSE 'UNKNOWN_CODE' END AS outcome
FROM successors LEFT JOIN ends ON ends.old_psgc_code = code
