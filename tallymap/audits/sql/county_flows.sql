WITH flows AS (
    SELECT election_date, trim(voted_county_desc, ' ') AS from_county, trim(reg_county_desc, ' ') AS to_county,
        count(DISTINCT ncid) AS voter_count
    FROM county_conflicts
    WHERE from_county <> '' AND to_county <> '' AND from_county <> to_county
    GROUP BY ALL
)
SELECT forth.*, coalesce(back.voter_count, 0) AS reverse_count, forth.voter_count - reverse_count AS net_flow
FROM flows AS forth
LEFT JOIN flows AS back
    ON back.election_date = forth.election_date AND back.from_county = forth.to_county
        AND back.to_county = forth.from_county
