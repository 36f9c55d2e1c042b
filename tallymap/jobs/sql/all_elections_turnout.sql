-- Going through tab-delimited files must not change the turnout table.
SELECT * FROM turnout_buckets
