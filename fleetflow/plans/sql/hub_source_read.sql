-- Each distinct hub event once, in the envelope.
SELECT DISTINCT part, msg_offset, arrived_at, payload FROM hub_messages
