SELECT election_date, nullif(trim(county_desc, ' '), '') AS county_desc, days_after,
    count(DISTINCT ncid) FILTER (loaded_at::DATE <= election_day + days_after) AS reported_votes,
    count(DISTINCT ncid) AS final_votes, reported_votes / final_votes AS reported_share
FROM (SELECT *, unnest([1, 3, 7, 21, 90]) AS days_after FROM dated_records)
GROUP BY 1, 2, 3
