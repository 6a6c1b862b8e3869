"""Structured Streaming jobs: first-join cohort counts, daily joins, current
event versions and landing-file ingestion."""
