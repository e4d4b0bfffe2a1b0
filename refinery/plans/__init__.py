"""Batch jobs and reports that apply the operators to DataFrames and zone tables."""
