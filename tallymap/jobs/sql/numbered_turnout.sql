SELECT row_number() OVER (ORDER BY election_date, county_desc, party_cd, race_code, ethnic_code, sex_code, age_group)
    AS position, *
FROM turnout_buckets
