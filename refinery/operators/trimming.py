"""Iterative three-sigma clipping of integer values, using exact integer arithmetic."""

import math
import sys
from bisect import bisect_left, bisect_right
from itertools import accumulate

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, struct, udf

from refinery.operators.lookup import lookup
from refinery.session import task_rows
from refinery.sources.scratch import stage

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_STDDEVS = 3


def trim_outliers(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return each key's distinct values with their `count` and a `kept` flag (false for outliers).

    Values more than three standard deviations from the mean of the remaining values are excluded
    until convergence. The input is scanned once to build a histogram. If each key's distinct
    values fit in one task, each key is trimmed in memory; otherwise every iteration runs as a
    Spark aggregation over the histogram.
    """
    group_key = struct(key).alias("group")
    histogram = stage(df.groupBy(group_key, col(value_col).alias("value")).count()).rows
    max_cardinality = (
        histogram.groupBy("group").count().agg(F.max("count")).first()[0] or 0
    )
    if max_cardinality <= task_rows(df.sparkSession):
        schema = histogram.withColumn("kept", lit(True)).schema.toNullable()
        flagged_df = histogram.groupBy("group").applyInArrow(_trim_group, schema)
    else:
        flagged_df = _trim_iteratively(histogram)
    return flagged_df.select(
        f"group.{key}", col("value").alias(value_col), "count", "kept"
    )


def _allowed_range(count: int, total: int, squares: int) -> tuple[int, int]:
    """Return the smallest and largest integers within three standard deviations of the mean."""
    count = int(count)
    total = int(total)
    squares = int(squares)
    scaled_margin = math.isqrt(MAX_STDDEVS**2 * (count * squares - total**2))
    return -((scaled_margin - total) // count), (total + scaled_margin) // count


def _trim_group(histogram: pa.Table) -> pa.Table:
    histogram = histogram.sort_by("value")
    values = histogram["value"].to_pylist()
    counts = histogram["count"].to_pylist()
    moment_prefix_sums = [
        [0, *accumulate(count * value**power for value, count in zip(values, counts))]
        for power in range(3)
    ]
    start, stop = 0, len(values)
    while True:
        low, high = _allowed_range(
            *[sums[stop] - sums[start] for sums in moment_prefix_sums]
        )
        if low <= values[start] and values[stop - 1] <= high:
            inlier_mask = [start <= i < stop for i in range(len(values))]
            return histogram.append_column("kept", pa.array(inlier_mask))
        start, stop = bisect_left(values, low, start, stop), bisect_right(
            values, high, start, stop
        )


def _trim_iteratively(histogram: DataFrame) -> DataFrame:
    allowed_range_udf = udf(
        _allowed_range, "struct<low:bigint,high:bigint>", useArrow=True
    )
    weighted_value = col("count").cast("decimal(19,0)") * col("value")
    moments = (
        F.sum("count"),
        F.sum(weighted_value),
        F.sum(weighted_value * col("value")),
    )
    flagged_df = histogram.withColumn("kept", lit(True))
    while True:
        bounds = stage(
            flagged_df.filter("kept")
            .groupBy("group")
            .agg(
                F.min("value").alias("least"),
                F.max("value").alias("most"),
                allowed_range_udf(*moments).alias("allowed"),
            )
            .withColumn("low", greatest("least", "allowed.low"))
            .withColumn("high", least("most", "allowed.high"))
        )
        is_inlier = col("value").between(col("low"), col("high"))
        flagged_df = lookup(histogram, bounds, "group").withColumn("kept", is_inlier)
        if bounds.rows.filter("low > least OR high < most").isEmpty():
            return flagged_df
