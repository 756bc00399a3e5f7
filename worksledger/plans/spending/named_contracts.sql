-- Current contracts that name a contractor, with the name freed of case and spacing.
SELECT * FROM (
    SELECT * REPLACE (upper(trim(regexp_replace(contractor, '[[:space:]]+', ' ', 'g'), ' ')) AS contractor)
    FROM ${current_contracts}
) WHERE contractor <> ''
