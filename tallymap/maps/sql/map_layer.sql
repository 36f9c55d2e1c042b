WITH shown AS (
    SELECT * RENAME (county_desc AS county_key)
    FROM slice_cube
    JOIN (SELECT * EXCLUDE (turnout) FROM slice_scaled_rates)
        USING (election_date, county_desc, party_cd, race_code, ethnic_code, sex_code, age_group)
    WHERE election_date = (SELECT max(election_date) FROM turnout_buckets)
), placed AS (
    -- The palette's stops and their colours.
    SELECT *, [0, 0.5, 0.6, 0.7, 1]::DOUBLE[] AS stops,
        ['#fee5d9', '#fcae91', '#fb6a4a', '#de2d26', '#a50f15'] AS palette,
        [[('0x' || color[digit:digit + 1])::INTEGER FOR digit IN [2, 4, 6]] FOR color IN palette] AS colors,
        1 + len([stop FOR stop IN stops[2:] IF stop < scaled]) AS below,
        (scaled - stops[below]) / (stops[below + 1] - stops[below]) AS share
    FROM (SELECT DISTINCT election_date, party_cd, race_code, ethnic_code, sex_code, age_group FROM shown)
    JOIN (SELECT feature_id, county_name, county_key FROM map_features) ON true
    NATURAL LEFT JOIN shown
)
SELECT election_date, party_cd, race_code, ethnic_code, sex_code, age_group, feature_id, county_name,
    registered_count, voted_count, turnout, scaled,
    CASE WHEN scaled IS NULL THEN '#cccccc' ELSE '#' || array_to_string([
        printf('%02x', floor(channel[1] + (channel[2] - channel[1]) * share + 0.5)::INTEGER)
        FOR channel IN list_zip(colors[below], colors[below + 1])
    ], '') END AS fill_color
FROM placed
