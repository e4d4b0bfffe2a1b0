"""Add ingest metadata to movie records, and deduplicate, flatten, split and repair them."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, lit, max_by, struct, when

from refinery.functions.fields import record_fields, silver_fields, utc_day
from refinery.functions.identity import KEY, record_key
from refinery.functions.quality import QualityRule
from refinery.schema import BRONZE_COLUMNS, BUDGET_FLOOR, DATASOURCE, NEW


class Split(NamedTuple):
    """Rows split by quality rule outcome. Each input row appears in exactly one of the three."""

    clean: DataFrame
    quarantined: DataFrame
    undecided: DataFrame


def add_ingest_metadata(
    df: DataFrame,
    source: str = DATASOURCE,
    at: Column | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build bronze rows by adding the data source, status 'new', and ingest time and date.

    `at` defaults to the current timestamp. Non-bronze columns are dropped unless listed in `keep`.
    """
    at = current_timestamp() if at is None else at
    metadata_cols = {
        "datasource": lit(source),
        "ingesttime": at,
        "status": lit(NEW),
        "ingestdate": utc_day(at),
    }
    return df.withColumns(metadata_cols).select(*BRONZE_COLUMNS, *keep)


def filter_by_status(bronze: DataFrame, status: str) -> DataFrame:
    """Return the bronze rows with exactly the given status."""
    return bronze.filter(col("status") == status)


def distinct_records(df: DataFrame, *fields: Column) -> DataFrame:
    """Deduplicate records, returning `movies` and the given fields derived from it.

    Duplicates are dropped map-side before the shuffle. The full record is shuffled only if it is
    used downstream; otherwise Spark prunes it and shuffles just the key and the derived fields.
    """
    flat_df = df.select("movies", record_key(df), *fields)
    return flat_df.dropDuplicates(flat_df.columns[1:]).drop(KEY)


def flatten(df: DataFrame, typed: bool = True) -> DataFrame:
    """Return one row per distinct record, with `movies` and the silver columns.

    Records that differ only in fields outside the silver schema remain separate rows.
    """
    return distinct_records(df, *silver_fields(typed))


def split_by_rule(flat_df: DataFrame, budget_floor: float = BUDGET_FLOOR) -> Split:
    """Split flattened rows into clean, quarantined and undecided using the quality rule."""
    rule = QualityRule.on_rows(budget_floor)
    return Split(
        flat_df.filter(rule.clean),
        flat_df.filter(rule.failing),
        flat_df.filter(rule.undecided),
    )


def repair(
    flat_df: DataFrame, budget_floor: float = BUDGET_FLOOR, only_failing: bool = False
) -> DataFrame:
    """Apply the quality rule's repairs to every row, without validating the input or output."""
    return flat_df.withColumns(QualityRule.on_rows(budget_floor).repairs(only_failing))


def repair_where(
    flat_df: DataFrame, condition: Column, budget_floor: float = BUDGET_FLOOR
) -> DataFrame:
    """Apply the standard repair to rows matching `condition` and flag them as `repaired`."""
    repairs = {
        name: when(col("repaired"), value).otherwise(col(name))
        for name, value in QualityRule.on_rows(budget_floor).repairs().items()
    }
    return flat_df.withColumn("repaired", condition).withColumns(repairs)


def clean_or_repaired(
    flat_df: DataFrame, budget_floor: float = BUDGET_FLOOR
) -> DataFrame:
    """Build silver rows in one pass: keep clean rows, and fix and flag failures as `repaired`."""
    rule = QualityRule.on_rows(budget_floor)
    return repair_where(flat_df.filter(~rule.undecided), rule.failing, budget_floor)


def recency_key() -> Column:
    """Return the sort key for a movie's deliveries: export time (nulls first), then delivery id."""
    return struct("exported_at", "delivery_id")


def get_latest_records(deliveries: DataFrame, *fields: str) -> DataFrame:
    """Return the Id and the given fields of each movie's latest record.

    Partial aggregation keeps only one candidate per Id in each task before the shuffle.
    """
    return (
        deliveries.filter(col("movies.Id").isNotNull())
        .groupBy(*record_fields("Id"))
        .agg(max_by(struct(*record_fields(*fields)), recency_key()).alias("latest"))
        .select("Id", "latest.*")
    )


def deduplicate_deliveries(deliveries: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `delivery_id` and `columns`, deduplicated. Rows sharing a delivery id are replays."""
    return deliveries.select("delivery_id", *columns).distinct()
