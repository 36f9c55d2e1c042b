WITH readable AS (
    SELECT feature_id, CASE WHEN json_valid(feature_json) THEN feature_json ELSE '{}' END AS feature
    FROM county_features
)
SELECT feature_id, coalesce(feature ->> '$.properties.County', '') AS county_name, upper(county_name) AS county_key,
    feature ->> '$.geometry.type' AS geometry_type,
    CASE geometry_type
        WHEN 'Polygon' THEN json_extract(feature, '$.geometry.coordinates[*][*]')
        WHEN 'MultiPolygon' THEN json_extract(feature, '$.geometry.coordinates[*][*][*]')
        ELSE [] END::DOUBLE[][] AS points
FROM readable
