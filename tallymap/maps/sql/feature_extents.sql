SELECT * EXCLUDE (points), len(points) AS point_count,
    list_min([point[1] FOR point IN points]) AS min_lon, list_min([point[2] FOR point IN points]) AS min_lat,
    list_max([point[1] FOR point IN points]) AS max_lon, list_max([point[2] FOR point IN points]) AS max_lat
FROM map_features
