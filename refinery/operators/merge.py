"""Merges as DataFrame transformations. Use `Table.overwrite` to commit the result atomically."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, raise_error, struct, when

from refinery.functions.fields import holds
from refinery.functions.identity import KEY, with_record_key, record_key
from refinery.operators.bloom import bloom_lookup
from refinery.operators.lookup import lookup


def merge_by_record(
    target: DataFrame,
    source: DataFrame,
    columns: Sequence[str],
    record_col: str = "movies",
) -> DataFrame:
    """Update `columns` from the source in every target row with a matching non-null record.

    No rows are inserted or deleted. Duplicate source rows are allowed, but the merge fails if
    they have conflicting values for a record in the target.
    """
    values = struct(*columns)
    changes_df = (
        source.filter(col(record_col).isNotNull())
        .groupBy(record_key(source, record_col))
        .agg(
            F.min(values).alias("_new"),
            (F.min(values) != F.max(values)).alias("_disputed"),
        )
    )
    conflict_error = raise_error(
        "ambiguous merge: source rows give one record different values"
    )
    updates = {
        name: when(col("_disputed"), conflict_error)
        .when(col("_new").isNotNull(), col("_new")[name])
        .otherwise(col(name))
        for name in columns
    }
    joined_df = bloom_lookup(with_record_key(target, record_col), changes_df, KEY)
    return joined_df.withColumns(updates).select(*target.columns)


def propagate_flags(
    df: DataFrame, flags: Mapping[str, Column], only: Column, record_col: str = "movies"
) -> DataFrame:
    """Add each flag as a column that is true if it is true for any row with the same record.

    This is a self-merge. Each row evaluates its own flags, so only records with mixed flag values
    are joined back, and only to rows that satisfy `only`. Null records never match and are never
    flagged.
    """
    has_record = col(record_col).isNotNull()
    row_flags = {name: has_record & holds(flag) for name, flag in flags.items()}
    is_mixed = reduce(or_, [F.max(flag) != F.min(flag) for flag in row_flags.values()])
    record_flags_df = (
        df.filter(reduce(or_, row_flags.values(), has_record & only))
        .groupBy(record_key(df, record_col))
        .agg(
            is_mixed.alias("_mixed"),
            *[F.max(flag).alias(name) for name, flag in row_flags.items()]
        )
        .filter("_mixed")
        .drop("_mixed")
    )
    joined_df = lookup(
        with_record_key(df, record_col), record_flags_df, KEY, only=has_record & only
    )
    return joined_df.withColumns(
        {name: coalesce(name, row_flags[name]) for name in row_flags}
    ).drop(KEY)


def upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace target rows that match `changes` on non-null keys, and insert unmatched changes.

    Both sides have one row per key, so the join cannot be skewed. Spark broadcasts the changed
    keys if they are small enough, which avoids shuffling the target.
    """
    return target.join(changes.select(*keys), list(keys), "left_anti").unionByName(
        changes
    )
