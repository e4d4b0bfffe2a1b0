"""Streaming jobs that maintain summary and lookup tables from deliveries.

Each is a streaming aggregation in update mode: rows are partially aggregated before the shuffle,
the state holds one value per key, and each micro-batch emits only the keys it updated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    least,
    lit,
    posexplode,
    struct,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from refinery.functions.fields import record_fields
from refinery.functions.quality import QualityRule, verdict_counts
from refinery.operators.merge import upsert
from refinery.plans.lookups import LANGUAGE_COLUMN, is_named_genre, find_new_languages
from refinery.schema import BUDGET_FLOOR, GENRE_SCHEMA, MEASURES
from refinery.session import run_concurrently
from refinery.sources.patches import PATCH_KEY
from refinery.sources.table import Table
from refinery.sources.zones import Zones
from refinery.streaming.distinct import deduplicate_stream
from refinery.streaming.runner import StreamOptions, patch_table, start_stream

LATEST_MOVIES = "latest_movies"
QUALITY_WINDOWS = "quality_windows"


def stream_latest(
    deliveries_df: DataFrame, zones: Zones, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Upsert the latest delivery for each Id into the `latest_movies` table."""
    delivery = struct("exported_at", "delivery_id", *record_fields("Title", *MEASURES))
    output_columns = [
        f"latest.{name}" for name in ("delivery_id", "exported_at", "Title", *MEASURES)
    ]
    latest_df = (
        deliveries_df.filter(col("movies.Id").isNotNull())
        .groupBy(*record_fields("Id"))
        .agg(
            F.max(delivery).alias("latest"),
            F.min("arrived_at").alias("first_arrived_at"),
        )
        .select("Id", *output_columns, "first_arrived_at")
    )
    return _start_upsert_stream(latest_df, "Id", zones, LATEST_MOVIES, options)


def stream_window_counts(
    deliveries_df: DataFrame,
    zones: Zones,
    options: StreamOptions = StreamOptions(),
    budget_floor: float = BUDGET_FLOOR,
) -> StreamingQuery:
    """Maintain verdict counts in `quality_windows`, using 24-hour windows with a 6-hour slide."""
    verdicts_df = deliveries_df.filter(col("exported_at").isNotNull()).select(
        "delivery_id",
        "exported_at",
        QualityRule.on_records(budget_floor).verdict.alias("verdict"),
    )
    window_counts_df = (
        deduplicate_stream(verdicts_df, "delivery_id")
        .groupBy(
            window("exported_at", "24 hours", "6 hours")["start"].alias("window_start")
        )
        .agg(*verdict_counts())
    )
    return _start_upsert_stream(
        window_counts_df, "window_start", zones, QUALITY_WINDOWS, options
    )


def stream_lookups(
    deliveries_df: DataFrame, zones: Zones, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Maintain the genre and language lookup tables. Language ids never change once assigned.

    Lookup tables created by this stream also record each entry's first arrival time.
    """
    # Prepend the language to the genre array so that a single explode handles both.
    language = struct(
        lit(None).alias("id"), col("movies.OriginalLanguage").alias("name")
    )
    entries = concat(
        array(language.cast(GENRE_SCHEMA)), coalesce("movies.genres", array())
    )
    entry = col("entry")
    is_genre = col("is_genre")
    first_arrivals_df = (
        deliveries_df.select(posexplode(entries).alias("place", "entry"), "arrived_at")
        .withColumn("is_genre", col("place") > 0)
        .filter(
            when(is_genre, is_named_genre(entry)).otherwise(entry["name"].isNotNull())
        )
        .groupBy("is_genre", "entry.id", "entry.name")
        .agg(F.min("arrived_at").alias("first_arrived_at"))
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        languages_df = batch_df.filter(~is_genre).select(
            col("name").alias(LANGUAGE_COLUMN), "first_arrived_at"
        )
        run_concurrently(
            zones.spark,
            lambda: _upsert_table(
                zones.genres, batch_df.filter(is_genre), ["id", "name"], label
            ),
            lambda: _upsert_languages(zones.languages, languages_df, label),
        )

    zones.genres.create(first_arrivals_df.drop("is_genre").schema)
    zones.languages.create(
        first_arrivals_df.drop("is_genre")
        .withColumnRenamed("name", LANGUAGE_COLUMN)
        .schema
    )
    tables = [zones.genres, zones.languages]
    return start_stream(
        first_arrivals_df,
        zones.checkpoint("lookups"),
        write_batch,
        options,
        "update",
        tables,
    )


def _upsert_table(
    table: Table, changes_df: DataFrame, merge_keys: list[str], label: str
) -> None:
    """Upsert changes by rewriting the table, ignoring columns that aren't in its schema."""
    existing_df = table.read()
    table.overwrite(
        upsert(existing_df, changes_df.select(existing_df.columns), merge_keys),
        label=label,
    )


def _start_upsert_stream(
    changes_df: DataFrame,
    merge_key: str,
    zones: Zones,
    table_name: str,
    options: StreamOptions,
) -> StreamingQuery:
    table = zones.table(table_name)
    table.create(changes_df.schema)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        patch_table(
            table,
            batch_df.withColumn(PATCH_KEY, col(merge_key)),
            merge_key,
            label,
            inserts=True,
        )

    return start_stream(
        changes_df,
        zones.checkpoint(table_name),
        write_batch,
        options,
        "update",
        [table],
    )


def _upsert_languages(table: Table, incoming_df: DataFrame, label: str) -> None:
    """Upsert languages. Existing ones keep their id and earliest arrival; new ones get new ids."""
    existing_df = table.read()
    new_languages_df = find_new_languages(
        incoming_df, existing_df.select("id", LANGUAGE_COLUMN)
    )
    if "first_arrived_at" not in existing_df.columns:
        table.write(new_languages_df, exclude=["first_arrived_at"], label=label)
        return
    arrivals_df = incoming_df.withColumnRenamed("first_arrived_at", "arrived_at")
    earliest_arrival = least("first_arrived_at", "arrived_at")
    updated_df = existing_df.join(arrivals_df, LANGUAGE_COLUMN, "left").withColumn(
        "first_arrived_at", earliest_arrival
    )
    table.overwrite(
        new_languages_df.unionByName(updated_df.drop("arrived_at")), label=label
    )
