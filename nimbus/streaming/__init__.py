"""Structured Streaming jobs: scoring, archiving, de-duplication and
continuously maintained tables over the observation and forecast feeds."""
