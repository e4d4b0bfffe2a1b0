"""Column expressions for record identity, silver fields, the quality rule and JSON parsing.

Expressions shared by many jobs are cached because building one takes dozens of JVM calls.
"""
