"""Restartable Structured Streaming jobs: relay, ingest, whole job, and streamed reports."""
