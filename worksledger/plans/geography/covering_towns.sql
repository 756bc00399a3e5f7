-- Per covered point: the number of towns that cover it, and the code if there is only one.
SELECT latitude, longitude, count(*)::INT AS towns, if(count(*) = 1, min(psgc_code), NULL) AS psgc_code
FROM ${covering_places}
WHERE regexp_matches(place_level, 'city|municipality|town')
GROUP BY latitude, longitude
