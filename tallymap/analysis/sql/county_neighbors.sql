WITH outline AS (
    SELECT DISTINCT county_key, point[1] AS lon, point[2] AS lat
    FROM (SELECT *, unnest(points) AS point FROM map_features)
)
SELECT DISTINCT here.county_key AS county_desc, there.county_key AS neighbor
FROM outline AS here
JOIN outline AS there USING (lon, lat)
WHERE here.county_key <> there.county_key
