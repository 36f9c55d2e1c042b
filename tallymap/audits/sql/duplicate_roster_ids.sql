WITH repeated AS (
    SELECT ncid, count(*) AS row_count, count(county_desc) AS placed,
        count(DISTINCT (county_desc, party_cd, race_code, ethnic_code, sex_code, birth_year)) AS profile_count
    FROM registrations
    GROUP BY ncid
    HAVING count(*) > 1
)
SELECT ncid, row_count, profile_count, count(election_date) AS elections_voted,
    count(election_date) * greatest(placed - 1, 0) AS surplus_votes
FROM repeated
LEFT JOIN election_voters USING (ncid)
GROUP BY ncid, row_count, profile_count, placed
