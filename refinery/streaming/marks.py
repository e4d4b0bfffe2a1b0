"""Streaming job for status marks: manual requests to set the status of a bronze record."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from refinery.functions.identity import KEY, record_key_sql
from refinery.plans.statuses import get_latest_marks
from refinery.session import run_concurrently
from refinery.sources.patches import PATCH_KEY
from refinery.sources.zones import Zones
from refinery.streaming.runner import StreamOptions, patch_table, start_stream

APPLIED_MARKS = "applied_marks"


def stream_marks(
    marks_df: DataFrame, zones: Zones, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Merge each micro-batch of marks into bronze and log them in the `applied_marks` table.

    The state holds each record's latest mark, so an older mark that arrives late only re-emits it.
    Batches are stored as patches of record keys and statuses to avoid reading or rewriting bronze.
    """
    audit_table = zones.table(APPLIED_MARKS)
    key_expr = record_key_sql(zones.bronze.current().schema["movies"].dataType)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        changes_df = batch_df.select(col(KEY).alias(PATCH_KEY), "mark.status")
        run_concurrently(
            zones.spark,
            lambda: patch_table(
                zones.bronze, changes_df, key_expr, label, inserts=False
            ),
            lambda: audit_table.write(batch_df, label=label),
        )

    latest_marks_df = get_latest_marks(marks_df)
    audit_table.create(latest_marks_df.schema)
    checkpoint_path = zones.checkpoint(APPLIED_MARKS)
    return start_stream(
        latest_marks_df, checkpoint_path, write_batch, options, "update", [zones.bronze]
    )
