SELECT election_date, reg_county_desc AS county_desc, party_cd, race_code, ethnic_code, sex_code, age_group,
    count(*) AS voted_count
FROM enriched_voters
WHERE age_group IS NOT NULL
GROUP BY ALL
