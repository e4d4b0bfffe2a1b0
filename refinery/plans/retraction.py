"""Roll back bad ingest runs without rebuilding the zones."""

from collections.abc import Callable
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    count_if,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
)

from refinery.functions.fields import holds, silver_fields
from refinery.functions.identity import KEY, record_key
from refinery.operators.lookup import split_by_keys
from refinery.operators.records import clean_or_repaired, filter_by_status
from refinery.plans.lookups import LANGUAGE_COLUMN
from refinery.schema import BUDGET_FLOOR, LOADED, SILVER_COLUMNS
from refinery.session import run_concurrently, task_rows
from refinery.sources.scratch import stage
from refinery.sources.table import Table
from refinery.sources.zones import Zones


class RetractionResult(NamedTuple):
    """The rows deleted from each table."""

    bronze: DataFrame
    silver: DataFrame
    genres: DataFrame
    languages: DataFrame


def retract_runs(
    zones: Zones, start_date: date, end_date: date, floor: float = BUDGET_FLOOR
) -> RetractionResult:
    """Delete bronze rows in an ingest date range, and downstream rows derived only from them.

    The range is inclusive. Every step is derived from bronze, which is written last, so an
    interrupted job is safe to rerun. Tables with nothing to delete are not rewritten.
    """
    bronze = zones.bronze.read()
    in_range = col("ingestdate").between(start_date, end_date)
    deleted = bronze.filter(in_range)
    remaining = bronze.filter(~holds(in_range))

    def select_genres(df: DataFrame) -> DataFrame:
        return df.select(inline("movies.genres"))

    def select_languages(df: DataFrame) -> DataFrame:
        return df.select(f"movies.{LANGUAGE_COLUMN}")

    downstream_deletes = run_concurrently(
        zones.spark,
        partial(_retract_silver, zones.silver, deleted, remaining, floor),
        partial(
            _retract_lookup,
            zones.genres,
            deleted,
            remaining,
            select_genres,
            "id",
            "name",
        ),
        partial(
            _retract_lookup,
            zones.languages,
            deleted,
            remaining,
            select_languages,
            LANGUAGE_COLUMN,
        ),
    )
    if not deleted.isEmpty():
        zones.bronze.overwrite(remaining)
    return RetractionResult(deleted, *downstream_deletes)


def _retract_silver(
    silver: Table, deleted: DataFrame, remaining: DataFrame, floor: float
) -> DataFrame:
    """Cap each affected row at one copy per remaining source record; return the deleted rows."""
    row = struct(*SILVER_COLUMNS).alias("row")

    def derive_silver_rows(bronze: DataFrame) -> DataFrame:
        flat_df = filter_by_status(bronze, LOADED).select(
            record_key(bronze), *silver_fields()
        )
        return clean_or_repaired(flat_df, floor).select(row, KEY)

    affected = stage(derive_silver_rows(deleted).select("row").distinct())
    matched, unmatched = split_by_keys(silver.read().select(row), affected, "row")
    remaining_sources = split_by_keys(
        derive_silver_rows(remaining), affected, "row"
    ).matched.distinct()
    silver_count = count_if(col(KEY).isNull())
    counts = stage(
        matched.unionByName(remaining_sources, allowMissingColumns=True)
        .groupBy("row")
        .agg(
            silver_count.alias("copies"), least(silver_count, count(KEY)).alias("kept")
        )
    ).rows
    if not counts.filter("kept < copies").isEmpty():
        silver.overwrite(
            unmatched.select("row.*").union(_replicate_rows(counts, col("kept")))
        )
    return _replicate_rows(counts, col("copies") - col("kept"))


def _replicate_rows(counts: DataFrame, num_copies: Column) -> DataFrame:
    """Repeat each `row` `num_copies` times, splitting large counts across tasks to avoid skew."""
    chunk_size = task_rows(counts.sparkSession)
    remaining_copies = explode(sequence(num_copies, lit(1), lit(-chunk_size))).alias(
        "left"
    )
    chunks = (
        counts.filter(num_copies > 0)
        .select("row", remaining_copies)
        .repartition("row", "left")
    )
    copies = array_repeat("row", least("left", lit(chunk_size)).cast("int"))
    return chunks.select(inline(copies))


def _retract_lookup(
    table: Table,
    deleted: DataFrame,
    remaining: DataFrame,
    entries: Callable[[DataFrame], DataFrame],
    *columns: str,
) -> DataFrame:
    key = struct(*columns).alias("entry")
    df = table.read()
    deleted_keys, remaining_keys = (
        entries(source).select(key).distinct() for source in (deleted, remaining)
    )
    orphaned, retained = split_by_keys(
        df.select("*", key), deleted_keys.subtract(remaining_keys), "entry"
    )
    if not orphaned.isEmpty():
        table.overwrite(retained, exclude=["entry"])
    return orphaned.drop("entry")
