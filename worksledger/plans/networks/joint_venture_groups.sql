WITH RECURSIVE seats AS ${contract_firms},
links AS MATERIALIZED (SELECT DISTINCT a.firm AS here, b.firm AS there FROM seats a JOIN seats b USING (contract_id)),
reachable(firm, origin) AS (
    SELECT here, here FROM links
    UNION SELECT there, origin FROM reachable JOIN links ON firm = here WHERE origin < there
), grouped AS (
    SELECT firm, min(origin) AS group_id FROM reachable GROUP BY firm
)
SELECT DISTINCT firm, group_id, count(DISTINCT firm) OVER (PARTITION BY group_id) AS group_firms,
       (SELECT count(*) - 1 FROM links WHERE here = firm) AS partners,
       count(*) OVER (PARTITION BY firm) AS contracts,
       count(DISTINCT contract_id) OVER (PARTITION BY group_id) AS group_contracts
FROM seats JOIN grouped USING (firm)
