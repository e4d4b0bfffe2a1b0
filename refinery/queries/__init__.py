"""Job entry points. Each takes (spark, data_dir) and returns its result as a flat DataFrame.

`data_dir` follows the layout described in `refinery.sources.datasets`. Jobs that write get new
sandbox zones in the shared directory. Where a result can be expressed in SQL, an equivalent DuckDB
query is defined next to the function as an independent reference for the tests.
"""
