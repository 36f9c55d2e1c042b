SELECT v.*, CASE
    WHEN v.election_date NOT IN (SELECT election_date FROM registered_by_bucket) THEN 'no_election'
    WHEN NOT EXISTS (
        SELECT 1 FROM registered_by_bucket AS r WHERE r.election_date = v.election_date
            AND r.county_desc = v.county_desc
    ) THEN 'no_county'
    WHEN (v.party_cd || v.race_code || v.ethnic_code || v.sex_code) IS NULL THEN 'null_code'
    ELSE 'no_group' END AS reason
FROM voted_by_bucket AS v
NATURAL ANTI JOIN registered_by_bucket
