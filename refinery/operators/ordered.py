"""Ordered window operations that spread large keys across multiple tasks.

Each chunk of a large group is its own window partition and receives only the summary state it
needs from the other chunks. See `Chunking` for the requirements on key and order columns.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    lag,
    lead,
    least,
    lit,
    rank,
    row_number,
    struct,
    when,
)

from refinery.operators.chunks import CHUNK, SPLIT, Chunking
from refinery.sources.scratch import stage

_SIDE = "_side"
_BEFORE, _OWN, _AFTER = -1, 0, 1


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Deduplicate rows and add the previous row's value, or null for the first row of a key."""
    chunking = Chunking(df, keys, order)
    window = chunking.window()
    is_first_copy = row_number().over(window) == rank().over(window)
    new_cols = {
        output_col: lag(value).over(window),
        "_own": is_first_copy & (_position(window) > 0),
    }
    return (
        chunking.overlapping()
        .withColumns(new_cols)
        .filter("_own")
        .select(*df.columns, output_col)
    )


def collapse_runs(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value_col: str
) -> DataFrame:
    """Return the first row of each run of equal values per key. Values must be non-null.

    Adds the one-based `run` number, its `length` in distinct rows, and `following`: the sort
    values at which the next run starts, or null. Rows are shuffled once. Only keys with multiple
    chunks need a second pass, to merge runs across chunk boundaries.
    """
    chunking = Chunking(df, keys, order)
    chunked_df = chunking.overlapping()
    window = chunking.window()
    run_cols = {
        "run": row_number().over(window).cast("bigint"),
        "_next": lead("_start").over(window),
        "_size": coalesce(lead("_position").over(window), "_position"),
    }
    runs_df = (
        _run_boundaries(chunked_df, chunking, value_col)
        .withColumns(run_cols)
        .filter("_start IS NOT NULL")
    )

    run_number = col("run")
    last_end = col("_size") + 1
    last_following = lit(None)
    if chunking.has_cuts:
        offsets_df = _chunk_run_offsets(
            _run_boundaries(chunked_df.filter(SPLIT), chunking, value_col), keys
        )
        runs_df = runs_df.withColumn("_at", struct(*keys, CHUNK))
        runs_df = runs_df.join(broadcast(offsets_df), "_at", "left")
        run_number = run_number + coalesce("_runs_before", lit(0))
        last_end = coalesce("_last_end", last_end)
        last_following = col("_last_following")
    return runs_df.select(
        *df.columns,
        run_number.alias("run"),
        (coalesce("_next.position", last_end) - col("_position")).alias("length"),
        coalesce("_next.place", last_following).alias("following"),
    )


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[str], Column],
    value_col: str,
    output_col: str,
    overall: str | None = None,
) -> DataFrame:
    """Add a running sum, minimum or maximum, and optionally its final value as column `overall`.

    `order` must be unique within a key. The input is staged, so it is computed only once.
    """
    chunking = Chunking(stage(df).rows, keys, order)
    chunked_df = chunking.separate().withColumn(_SIDE, lit(_OWN))
    if chunking.has_cuts:
        # Give each chunk a summary row for preceding chunks and, if needed, one for following ones.
        totals_df = (
            chunked_df.filter(SPLIT)
            .groupBy(*keys, CHUNK)
            .agg(agg_func(value_col).alias(value_col))
        )
        for side in (_BEFORE, _AFTER) if overall else (_BEFORE,):
            summary_cols = {
                value_col: agg_func(value_col).over(_other_chunks_window(keys, side)),
                _SIDE: lit(side),
            }
            chunked_df = chunked_df.unionByName(
                totals_df.withColumns(summary_cols), allowMissingColumns=True
            )

    frame_ends = {output_col: Window.currentRow} | (
        {overall: Window.unboundedFollowing} if overall else {}
    )
    window = chunking.window(_SIDE)
    agg_cols = {
        name: agg_func(value_col).over(
            window.rowsBetween(Window.unboundedPreceding, end)
        )
        for name, end in frame_ends.items()
    }
    return (
        chunked_df.withColumns(agg_cols)
        .filter(col(_SIDE) == _OWN)
        .select(*df.columns, *frame_ends)
    )


def with_row_number(
    df: DataFrame, order: Sequence[str], output_col: str, start: int = 0
) -> DataFrame:
    """Number all rows consecutively in the given order."""
    ones_df = df.withColumns({"_all": lit(0), "_one": lit(1)})
    numbered_df = with_running_aggregate(
        ones_df, ["_all"], order, F.sum, "_one", output_col
    )
    return numbered_df.withColumn(output_col, col(output_col) - 1 + start).drop(
        "_all", "_one"
    )


def _position(window: WindowSpec) -> Column:
    """Rank a chunk's distinct rows from 1. The row shared with the previous chunk gets 0."""
    return (dense_rank().over(window) - least(CHUNK, lit(1))).cast("bigint")


def _other_chunks_window(keys: Sequence[str], side: int) -> WindowSpec:
    """Return a window over a key's preceding or following chunks. Expects one row per chunk."""
    sort_order = asc(CHUNK) if side == _BEFORE else desc(CHUNK)
    return (
        Window.partitionBy(*keys)
        .orderBy(sort_order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _run_boundaries(
    chunked_df: DataFrame, chunking: Chunking, value_col: str
) -> DataFrame:
    """Return the first row of each run, marked by `_start`, and the last row of each chunk."""
    window = chunking.window()
    position = _position(window)
    is_run_start = (position > 0) & ~lag(value_col).over(window).eqNullSafe(
        col(value_col)
    )
    start = struct(position.alias("position"), struct(*chunking.order).alias("place"))
    marker_cols = {
        "_position": position,
        "_start": when(is_run_start, start),
        "_last": lead(CHUNK).over(window).isNull(),
    }
    return chunked_df.withColumns(marker_cols).filter("_start IS NOT NULL OR _last")


def _chunk_run_offsets(run_boundaries_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each chunk's prior run count and last run end. At most two rows per chunk boundary."""
    preceding = _other_chunks_window(keys, _BEFORE)
    following = _other_chunks_window(keys, _AFTER)
    offset = col("_offset")
    next_start = F.min(offset + col("_first.position")).over(following)
    end_exclusive = F.sum("_size").over(Window.partitionBy(*keys)) + 1
    return (
        run_boundaries_df.groupBy(*keys, CHUNK)
        .agg(
            count("_start").alias("_runs"),
            F.max("_position").alias("_size"),
            F.min("_start").alias("_first"),
        )
        .withColumn("_offset", coalesce(F.sum("_size").over(preceding), lit(0)))
        .select(
            struct(*keys, CHUNK).alias("_at"),
            F.sum("_runs").over(preceding).alias("_runs_before"),
            (coalesce(next_start, end_exclusive) - offset).alias("_last_end"),
            F.min("_first.place").over(following).alias("_last_following"),
        )
    )
