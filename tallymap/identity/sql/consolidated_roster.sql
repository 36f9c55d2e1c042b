WITH owned AS (
    SELECT *, coalesce(cluster_id, ncid) AS person_id
    FROM registrations
    LEFT JOIN duplicate_person_clusters USING (ncid)
), attendance AS (
    SELECT person_id, count(DISTINCT election_date) AS elections_voted
    FROM owned
    LEFT JOIN distinct_votes USING (ncid)
    GROUP BY person_id
)
SELECT person_id, ncid, county_desc, party_cd, race_code, ethnic_code, sex_code, birth_year,
    count(DISTINCT ncid) OVER (PARTITION BY person_id) AS id_count,
    count(*) OVER (PARTITION BY person_id) AS row_count,
    elections_voted
FROM owned
JOIN attendance USING (person_id)
QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY coalesce(status_cd = 'R', false), registered_on DESC,
    ncid, county_desc, party_cd, race_code, ethnic_code, sex_code, birth_year) = 1
