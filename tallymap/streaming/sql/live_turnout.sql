-- After the last batch, the stream has the table that a batch build gives.
SELECT * FROM turnout_buckets
