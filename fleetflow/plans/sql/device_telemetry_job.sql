-- The device table after the whole job equals the stored table merged with
-- every hub reading.
SELECT * FROM ({device_table_upsert})
