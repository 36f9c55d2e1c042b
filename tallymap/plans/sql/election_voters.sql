SELECT election_date, ncid, min(county_desc) AS voted_county_desc
FROM clean_history
JOIN listed_elections USING (election_lbl)
WHERE usable
GROUP BY ALL
