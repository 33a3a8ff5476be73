"""Incremental jobs on Structured Streaming: dump ingestion and title-initials matching."""
