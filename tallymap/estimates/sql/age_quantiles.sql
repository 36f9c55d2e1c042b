WITH ages AS (
    SELECT election_date, party_cd, list(years_old::INTEGER ORDER BY years_old) AS sorted, count(*) AS age_count
    FROM (SELECT *, election_date[1:4]::INTEGER - born AS years_old FROM distinct_votes JOIN registrations USING (ncid))
    WHERE years_old BETWEEN 18 AND 115
    GROUP BY ALL
)
SELECT election_date, party_cd, "percent", sorted[("percent" * age_count + 99) // 100] AS age, age_count
FROM (SELECT *, unnest([10, 25, 50, 75, 90]) AS "percent" FROM ages)
