"""Streaming as-of join that matches each ingest of a record to its next status mark.

Either stream can be arbitrarily late. Spark's stream-stream join would therefore hold all rows for
a record in one task and pair every ingest with every mark. Instead, both streams are written to one
narrow event table, and each micro-batch appends only the results that its events change.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from refinery.functions.fields import HOUR, SECOND, record_fields
from refinery.functions.identity import KEY, record_key
from refinery.operators.lookup import split_by_keys
from refinery.operators.ordered import with_running_aggregate
from refinery.sources.zones import Zones
from refinery.streaming.runner import StreamOptions, start_stream

MARK_EVENTS = "mark_events"
FIRST_MARKS = "first_marks"


def stream_first_marks(
    bronze_df: DataFrame,
    marks_df: DataFrame,
    zones: Zones,
    options: StreamOptions = StreamOptions(),
    tolerance_hours: int = 168,
) -> StreamingQuery:
    """Find each ingest's first mark within `tolerance_hours`. Read results with `read_first_marks`.

    Writes are append-only. Each micro-batch processes only the stored events for its record keys
    that fall within `tolerance_hours` of its event time range, so older files are skipped.
    """
    events_table = zones.table(MARK_EVENTS)
    results_table = zones.table(FIRST_MARKS)
    tolerance_micros = tolerance_hours * HOUR

    def write_batch(batch_df: DataFrame, label: str) -> None:
        events_table.write(batch_df.withColumn("batch", lit(label)), label=label)
        min_time, max_time = batch_df.agg(F.min("at"), F.max("at")).first()
        in_range_df = events_table.read().filter(
            col("at").between(min_time - tolerance_micros, max_time + tolerance_micros)
        )
        matched_df = split_by_keys(
            in_range_df, batch_df.select(KEY).distinct(), KEY
        ).matched
        results_table.write(
            _find_changed_first_marks(
                matched_df, col("batch") == label, tolerance_micros
            ),
            label=label,
        )

    mark = struct(unix_micros("marked_at").alias("at"), "mark_id", "status")
    events_df = _to_events(marks_df, "marked_at", mark).union(
        _to_events(bronze_df, "ingesttime", lit(None))
    )
    results_table.create(events_df.schema)
    return start_stream(events_df, zones.checkpoint(FIRST_MARKS), write_batch, options)


def read_first_marks(zones: Zones) -> DataFrame:
    """Return the first mark and wait time per record and ingest time, or nulls if unmatched."""
    wait_seconds = floor((col("mark.at") - col("at")) / SECOND)
    results_df = zones.table(FIRST_MARKS).read()
    return (
        results_df.groupBy(KEY, "Id", "at")
        .agg(F.min("mark").alias("mark"))
        .select(
            "Id",
            timestamp_micros("at").alias("ingesttime"),
            "mark.mark_id",
            col("mark.status").alias("mark_status"),
            wait_seconds.alias("wait_seconds"),
        )
    )


def _to_events(df: DataFrame, timestamp_col: str, mark: Column) -> DataFrame:
    """Convert non-null records to events with `at` in microseconds. Ingests have a null mark."""
    return df.filter(col("movies").isNotNull()).select(
        record_key(df),
        *record_fields("Id"),
        unix_micros(timestamp_col).alias("at"),
        mark.alias("mark")
    )


def _find_changed_first_marks(
    events_df: DataFrame, is_new: Column, tolerance_micros: int
) -> DataFrame:
    """Return each ingest with its first mark, where either the ingest or that mark is new.

    A running minimum over each record's events in reverse time order backfills the next mark.
    """
    is_ingest = col("mark").isNull()
    timeline_df = events_df.groupBy(KEY, "Id", "at").agg(
        F.max(is_ingest).alias("ingested"),
        F.max(is_ingest & is_new).alias("fresh"),
        F.min(col("mark").withField("fresh", is_new)).alias("mark"),
    )
    reverse_time_df = timeline_df.withColumn("backwards", -col("at"))
    matched_mark = when(col("next.at") - col("at") <= tolerance_micros, col("next"))
    return (
        with_running_aggregate(
            reverse_time_df, [KEY], ["backwards"], F.min, "mark", "next"
        )
        .filter(col("ingested") & (col("fresh") | matched_mark["fresh"]))
        .select(KEY, "Id", "at", matched_mark.dropFields("fresh").alias("mark"))
    )
