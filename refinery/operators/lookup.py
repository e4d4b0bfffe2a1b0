"""Many-to-one joins that handle key skew on the many side."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from refinery.functions.fields import holds
from refinery.session import get_broadcast_threshold, task_rows
from refinery.sources.scratch import MaterializedFrame, stage

BROADCAST_ROWS = 2_000_000
_UNCOUNTED_BYTES = 256 * 1024
_SAMPLES_PER_TASK = 100
_FOUND = "_found"
_PROBE = "_probe"
_SALT = "_salt"
_WAYS = "_ways"


class KeySplit(NamedTuple):
    """Matched and unmatched rows. Each input row appears in exactly one of the two."""

    matched: DataFrame
    unmatched: DataFrame


def fits_broadcast(table: MaterializedFrame) -> bool:
    """Check the broadcast limits on both bytes and rows, since compression can hide many rows."""
    size_bytes = table.location.size()
    if size_bytes > get_broadcast_threshold(table.rows.sparkSession):
        return False
    return size_bytes <= _UNCOUNTED_BYTES or table.rows.count() <= BROADCAST_ROWS


def lookup(
    rows: DataFrame,
    table: DataFrame | MaterializedFrame,
    key: str,
    only: Column | None = None,
) -> DataFrame:
    """Left join `rows` to a lookup table that has one row per key.

    The table is materialized first so its size is measured rather than estimated. Small tables
    are broadcast to avoid a shuffle. Large tables use a shuffle join with hot keys salted.
    Rows that don't satisfy `only` get nulls and skip that shuffle, at the cost of an extra scan.
    Null keys never match.
    """
    staged = table if isinstance(table, MaterializedFrame) else stage(table)
    entries = staged.rows.withColumnRenamed(key, _PROBE)
    probe_df = rows.withColumn(
        _PROBE, col(key) if only is None else when(only, col(key))
    )

    if fits_broadcast(staged):
        joined_df = probe_df.join(broadcast(entries), _PROBE, "left")
    elif only is None:
        joined_df = _salted_join(probe_df, entries)
    else:
        joined_df = _salted_join(probe_df.filter(only), entries)
        joined_df = joined_df.unionByName(
            rows.filter(~holds(only)), allowMissingColumns=True
        )
    return joined_df.drop(_PROBE)


def shuffle_lookup(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left join like `lookup`, but always shuffle, for tables with rows too wide to broadcast."""
    entries = table.withColumnRenamed(key, _PROBE)
    return _salted_join(rows.withColumn(_PROBE, col(key)), entries).drop(_PROBE)


def matching(
    rows: DataFrame, table: DataFrame | MaterializedFrame, key: str
) -> DataFrame:
    """Inner join using the same strategy as `lookup`. The table may contain duplicate keys."""
    staged = table if isinstance(table, MaterializedFrame) else stage(table)
    flagged_table = staged._replace(rows=staged.rows.withColumn(_FOUND, lit(True)))
    return lookup(rows, flagged_table, key).filter(col(_FOUND).isNotNull()).drop(_FOUND)


def split_by_keys(
    rows: DataFrame, keys: DataFrame | MaterializedFrame, key: str
) -> KeySplit:
    """Split rows by whether their join key appears in `keys`, which must be distinct.

    Equivalent to a semi join and an anti join, with the skew handling of `lookup`.
    """
    staged = keys if isinstance(keys, MaterializedFrame) else stage(keys)
    flagged_keys = staged._replace(
        rows=staged.rows.select(key, lit(True).alias(_FOUND))
    )
    joined_df = lookup(rows, flagged_keys, key)
    is_matched = col(_FOUND).isNotNull()
    return KeySplit(
        *[
            joined_df.filter(cond).select(rows.columns)
            for cond in (is_matched, ~is_matched)
        ]
    )


def _salted_join(rows: DataFrame, entries: DataFrame) -> DataFrame:
    """Left join with hot keys salted across tasks and their lookup rows replicated per salt.

    AQE detects skew by compressed size, so it misses large numbers of identical rows. Hot keys
    are detected by sampling instead. This only affects load balancing: a missed key is joined
    unsalted. Rows with null keys never match, so they can go to any partition.
    """
    rows_per_task = task_rows(rows.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_TASK / rows_per_task)
    hot_keys = stage(
        rows.select(_PROBE)
        .sample(fraction, seed=0)
        .groupBy(_PROBE)
        .agg(ceil(count("*") / (fraction * rows_per_task)).cast("int").alias(_WAYS))
        .filter(col(_WAYS) > 1)
    )
    hot_keys_df = (
        broadcast(hot_keys.rows)
        if hot_keys.rows.count() <= BROADCAST_ROWS
        else hot_keys.rows
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(hot_keys_df, _PROBE, "left").withColumn(_SALT, salt).drop(_WAYS)

    num_salts = coalesce(col(_WAYS), lit(1))
    # Unlike a random salt, the partition ID is stable across task retries.
    partition_id = spark_partition_id()
    salted_df = with_salt(
        rows,
        when(col(_PROBE).isNull(), partition_id).otherwise(partition_id % num_salts),
    )
    replicated_df = with_salt(entries, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [_PROBE, _SALT], "left").drop(_SALT)
