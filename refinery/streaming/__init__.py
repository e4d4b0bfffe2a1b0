"""Structured Streaming jobs that keep the zone tables up to date."""
