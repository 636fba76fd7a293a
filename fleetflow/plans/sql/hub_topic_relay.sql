-- The records the relay writes: one per distinct hub event.
SELECT * FROM ({relay_record})
