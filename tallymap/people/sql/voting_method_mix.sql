WITH first_records AS (
    SELECT election_date, county_desc,
        coalesce(nullif(regexp_replace(upper(trim(voting_method, ' ')), ' +', ' ', 'g'), ''), 'UNKNOWN') AS how
    FROM dated_records
    QUALIFY row_number() OVER (PARTITION BY election_date, ncid ORDER BY county_desc, loaded_at, how) = 1
)
SELECT election_date, county_desc, how AS voting_method, count(*) AS vote_count,
    count(*) / sum(count(*)) OVER (PARTITION BY election_date, county_desc) AS share
FROM first_records
GROUP BY election_date, county_desc, how
