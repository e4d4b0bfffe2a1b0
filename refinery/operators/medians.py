"""Exact medians from a distributed histogram."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from refinery.operators.ordered import with_running_aggregate


def median_bounds(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the `lower` and `upper` median of each key's non-null values (equal for odd counts).

    Spark's exact percentile collects all distinct values of a key in one buffer. This instead
    pre-aggregates value counts before the shuffle and finds the median from the cumulative count.
    """
    histogram = df.filter(col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    cumulative_df = with_running_aggregate(
        histogram, keys, [value_col], F.sum, "count", "so_far", overall="size"
    )
    midpoint_offset = 2 * col("so_far") - col("size")
    return cumulative_df.groupBy(*keys).agg(
        F.min(when(midpoint_offset >= 0, col(value_col))).alias("lower"),
        F.min(when(midpoint_offset > 0, col(value_col))).alias("upper"),
    )
