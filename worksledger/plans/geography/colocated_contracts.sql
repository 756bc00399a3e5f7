WITH points AS (
    SELECT contract_id, category, radians(latitude) AS lat, radians(longitude) AS lon,
           floor(latitude * 1000) AS band
    FROM ${current_contracts} WHERE latitude BETWEEN 4 AND 22 AND longitude BETWEEN 116 AND 127
)
SELECT a.contract_id, count(*) AS neighbours,
       count(*) FILTER (a.category = b.category) AS same_category_neighbours,
       min(b.contract_id) AS first_neighbour
FROM points a JOIN (SELECT *, band + unnest([-1, 0, 1]) AS near FROM points) b ON a.band = b.near
WHERE a.contract_id <> b.contract_id
  AND 2 * 6371000 * asin(sqrt(pow(sin((b.lat - a.lat) / 2), 2)
                              + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2))) <= 50
GROUP BY a.contract_id
