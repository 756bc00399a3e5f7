-- Each firm that a current contract names, once.
SELECT DISTINCT contract_id, upper(trim(regexp_replace(piece, '[[:space:]]+', ' ', 'g'), ' ')) AS firm
FROM (SELECT contract_id, unnest(string_split(contractor, '/')) AS piece FROM ${current_contracts})
WHERE firm <> ''
