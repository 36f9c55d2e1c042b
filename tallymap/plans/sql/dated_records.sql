-- The voting records that name a person and a real election day.
SELECT *, election_day::VARCHAR AS election_date
FROM clean_history
WHERE usable AND election_day IS NOT NULL
