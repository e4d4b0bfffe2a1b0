"""Top-N rows and most frequent values per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct

_PUSHDOWN_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top `limit` rows per group, with a one-based row number in `place`.

    Spark pushes the limit below the shuffle (a partial WindowGroupLimit), so each task shuffles
    only its local top rows. Raises ValueError if `limit` exceeds the pushdown threshold.
    """
    if limit > int(df.sparkSession.conf.get(_PUSHDOWN_LIMIT_CONF)):
        raise ValueError(
            f"raise {_PUSHDOWN_LIMIT_CONF} to {limit}, or each group is sorted in one task"
        )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def most_frequent(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return each key's mode (smallest value on ties) and distinct value count as `variants`."""
    return (
        df.groupBy(key, value_col)
        .count()
        .groupBy(key)
        .agg(
            min_by(value_col, struct(-col("count"), value_col)).alias(value_col),
            count("*").alias("variants"),
        )
    )
