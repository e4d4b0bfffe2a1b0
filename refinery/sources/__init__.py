"""Data sources and sinks: landing folders, zone tables and scratch space."""
