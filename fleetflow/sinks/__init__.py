"""Sinks: the versioned device table, append-only audit outputs, the topic and the dashboard feed."""
