"""Run streaming queries with exactly-once writes to zone tables."""

from collections.abc import Callable, Sequence
from concurrent.futures import Future
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from refinery.session import settings
from refinery.sources.scratch import scratch_scope
from refinery.sources.table import Table

# Jobs must not drop late data, so state never expires and must be kept on disk, not on the heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_MIN_COMPACTION_BYTES = 32 * 1024 * 1024


@dataclass(frozen=True)
class StreamOptions:
    """Configuration for a streaming query.

    `interval` is the trigger interval, such as '1 minute'; without one, the query processes the
    available data and stops. `state_partitions` is fixed on the first run and defaults to the
    session's shuffle partitions. `kept_versions` is how many of the table versions written by the
    query are retained for long-running readers.
    """

    interval: str | None = None
    state_partitions: int | None = None
    kept_versions: int = 10


def patch_table(
    table: Table, changes_df: DataFrame, key_expr: str, label: str, inserts: bool
) -> None:
    """Write a batch as a patch, and compact once patches exceed a minimum and 10% of the table.

    This amortizes the cost of a rewrite over many changes, however small the batches are.
    """
    table.patch(changes_df, key_expr, label, inserts)
    patch_bytes = table.patches(table.current().folder).folder.size()
    if patch_bytes > max(_MIN_COMPACTION_BYTES, table.stored().location.size() // 10):
        table.overwrite(table.read())


def start_stream(
    stream_df: DataFrame,
    checkpoint_path: str,
    write_batch: Callable[[DataFrame, str], None],
    options: StreamOptions,
    output_mode: str = "append",
    tables_to_vacuum: Sequence[Table] = (),
) -> StreamingQuery:
    """Start a query that calls `write_batch` with each non-empty micro-batch and a write label.

    On restart, Spark replays the incomplete batch. Its label is unchanged, so tables that already
    committed it skip the write and the others apply it.
    """
    spark = stream_df.sparkSession
    query_id: Future[str] = Future()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # count() materializes the batch, which commits its state even if every write is skipped.
        batch_df.persist()
        try:
            if batch_df.count():
                with scratch_scope():
                    write_batch(batch_df, f"{query_id.result()}-{batch_id}")
        finally:
            batch_df.unpersist()
        for table in tables_to_vacuum:
            table.drop_own_history(options.kept_versions)

    stream_conf = {
        name: spark.conf.get(name, None) or value
        for name, value in _ROCKSDB_STATE_CONFIG.items()
    }
    if options.state_partitions:
        stream_conf["spark.sql.shuffle.partitions"] = options.state_partitions
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    with settings(spark, stream_conf):
        writer = (
            stream_df.writeStream.foreachBatch(process_batch)
            .outputMode(output_mode)
            .trigger(**trigger)
        )
        query = writer.start(checkpointLocation=checkpoint_path)
    query_id.set_result(query.id)
    return query
