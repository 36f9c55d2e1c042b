SELECT election_date, county_desc, party_cd, race_code, ethnic_code, sex_code, age_group,
    sum(head_count)::BIGINT AS registered_count
FROM counted_stats
GROUP BY ALL
