WITH RECURSIVE points AS (
    SELECT DISTINCT object_id, contract_id, radians(latitude) AS lat, radians(longitude) AS lon,
           floor(latitude * 1000) AS band
    FROM flood_components WHERE latitude BETWEEN 4 AND 22 AND longitude BETWEEN 116 AND 127
), links AS MATERIALIZED (
    SELECT a.object_id AS here, b.object_id AS there
    FROM points a JOIN (SELECT *, band + unnest([-1, 0, 1]) AS near FROM points) b ON a.band = b.near
    WHERE 2 * 6371000 * asin(sqrt(pow(sin((b.lat - a.lat) / 2), 2)
                                  + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2))) <= 50
), reachable(object_id, reached) AS (
    SELECT here, there FROM links
    UNION SELECT object_id, there FROM reachable JOIN links ON reached = here
), sited AS (
    SELECT object_id, contract_id, min(reached) AS site_id FROM points JOIN reachable USING (object_id) GROUP BY ALL
)
SELECT object_id, site_id, count(*) OVER site AS site_components,
       count(DISTINCT if(trim(contract_id, ' ') <> '', contract_id, NULL)) OVER site AS site_contracts
FROM sited WINDOW site AS (PARTITION BY site_id)
