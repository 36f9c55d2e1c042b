-- Each roster row once per election from its registration on, and whether its id voted there.
SELECT e.election_date, r.*, v.ncid IS NOT NULL AS voted
FROM registrations AS r
JOIN held_elections AS e ON r.registered_on <= e.election_date
LEFT JOIN distinct_votes AS v ON v.ncid = r.ncid AND v.election_date = e.election_date
