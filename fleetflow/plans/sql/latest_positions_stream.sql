-- The streamed last-arrived readings end equal to the batch result.
SELECT * FROM ({latest_per_device})
