-- Each vote once, however often and however late it is reported.
SELECT * FROM distinct_votes
