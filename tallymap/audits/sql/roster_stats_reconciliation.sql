-- For the election of 2025-11-04.
WITH live AS (
    SELECT struct_pack(county_desc, party_cd, race_code, ethnic_code, sex_code, age_group) AS cell, count(*) AS people
    FROM registrations
    JOIN age_bands ON age = least(66, greatest(17, 2025 - born))
    WHERE status_cd IS DISTINCT FROM 'R' AND (registered_on IS NULL OR registered_on <= '2025-11-04')
    GROUP BY ALL
), published AS (
    SELECT struct_pack(county_desc, party_cd, race_code, ethnic_code, sex_code, age_group) AS cell, registered_count
    FROM registered_by_bucket
    WHERE election_date = '2025-11-04'
)
SELECT unnest(coalesce(live.cell, published.cell)),
    coalesce(people, 0) AS roster_count, coalesce(registered_count, 0) AS stats_count,
    coalesce(people, 0) - coalesce(registered_count, 0) AS difference,
    CASE WHEN people IS NULL THEN 'stats_only' WHEN registered_count IS NULL THEN 'roster_only'
        WHEN people = registered_count THEN 'equal' ELSE 'differs' END AS status
FROM live
FULL JOIN published ON live.cell IS NOT DISTINCT FROM published.cell
