"""Streaming ingestion of records into bronze and silver."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from refinery.functions.fields import silver_fields
from refinery.functions.identity import KEY, with_record_key
from refinery.functions.quality import record_unless_clean
from refinery.operators.lookup import split_by_keys
from refinery.operators.records import (
    clean_or_repaired,
    split_by_rule,
    add_ingest_metadata,
)
from refinery.schema import BUDGET_FLOOR, DATASOURCE
from refinery.session import run_concurrently
from refinery.sources.scratch import stage
from refinery.sources.zones import Zones
from refinery.streaming.distinct import deduplicate_stream
from refinery.streaming.runner import StreamOptions, start_stream


def stream_to_bronze(
    records_df: DataFrame,
    zones: Zones,
    options: StreamOptions = StreamOptions(),
    source: str = DATASOURCE,
) -> StreamingQuery:
    """Append deduplicated records to bronze, using the micro-batch timestamp as the ingest time.

    The deduplication state covers only this stream's records. Keys already in bronze, regardless
    of which job wrote them, are snapshotted once at each startup and excluded.
    """
    deduplicated_df = add_ingest_metadata(
        deduplicate_stream(with_record_key(records_df.select("movies")), KEY),
        source,
        keep=[KEY],
    )
    existing_keys_df = (
        stage(with_record_key(zones.bronze.read()).select(KEY)).rows
        if zones.bronze.exists()
        else None
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        if existing_keys_df is not None:
            duplicate_keys_df = split_by_keys(
                existing_keys_df, batch_df.select(KEY), KEY
            ).matched.distinct()
            batch_df = batch_df.join(duplicate_keys_df, KEY, "left_anti")
        zones.bronze.write(batch_df, exclude=[KEY], label=label)

    zones.bronze.create(deduplicated_df.drop(KEY).schema)
    return start_stream(
        deduplicated_df, zones.checkpoint("bronze"), write_batch, options
    )


def stream_to_silver(
    records_df: DataFrame,
    zones: Zones,
    options: StreamOptions = StreamOptions(),
    budget_floor: float = BUDGET_FLOOR,
) -> StreamingQuery:
    """Append deduplicated records to silver, flagging those that failed validation as `repaired`.

    Failing records are also written unchanged to the `quarantine` table. Undecided records go only
    to the `undecided` table. Clean rows drop their raw record before the shuffle. An existing
    silver table without the flag keeps its schema.
    """
    quarantine_table = zones.table("quarantine")
    undecided_table = zones.table("undecided")

    def write_batch(batch_df: DataFrame, label: str) -> None:
        split = split_by_rule(batch_df, budget_floor)
        silver_df = clean_or_repaired(batch_df, budget_floor).select(
            zones.silver.columns
        )
        run_concurrently(
            zones.spark,
            lambda: zones.silver.write(silver_df, label=label),
            lambda: quarantine_table.write(split.quarantined, label=label),
            lambda: undecided_table.write(split.undecided, label=label),
        )

    flattened_df = with_record_key(records_df).select(
        KEY, record_unless_clean(budget_floor), *silver_fields()
    )
    deduplicated_df = deduplicate_stream(flattened_df, KEY).drop(KEY)
    zones.silver.create(clean_or_repaired(deduplicated_df).drop("movies").schema)
    return start_stream(
        deduplicated_df, zones.checkpoint("silver"), write_batch, options
    )
