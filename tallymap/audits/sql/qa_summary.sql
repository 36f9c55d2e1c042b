WITH counts AS (
    SELECT election_date, election_lbl, count(ncid) AS pairs, count(reg_county_desc) AS placed,
        count(CASE WHEN voted_county_desc <> reg_county_desc THEN 1 END) AS elsewhere
    FROM listed_elections
    LEFT JOIN enriched_voters USING (election_date)
    GROUP BY ALL
)
SELECT election_date, election_lbl, pairs AS total_voted_ncids,
    pairs - placed AS join_mismatches_dropped, (pairs - placed) / greatest(pairs, 1) AS join_mismatch_rate,
    elsewhere AS county_mismatches_kept, elsewhere / greatest(placed, 1) AS county_mismatch_rate
FROM counts
