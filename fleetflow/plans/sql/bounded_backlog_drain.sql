-- A backlog drained in bounded batches ends equal to one unbounded run.
SELECT * FROM ({latest_per_device})
