"""Sources: the hub capture and the message topic, batch or streaming, as envelopes."""
