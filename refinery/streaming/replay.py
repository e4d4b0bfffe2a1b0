"""Replay a stored table as a stream to backfill or test a streaming job."""

import math

from pyspark.sql import DataFrame, SparkSession

from refinery.sources.location import Location
from refinery.sources.scratch import new_scratch_folder
from refinery.streaming.runner import StreamOptions

BATCHES = 3
_BYTES_PER_CORE = 1024 * 1024
_BYTES_PER_PARTITION = 256 * 1024 * 1024


def replay(
    spark: SparkSession, path: str, schema: str, num_batches: int = BATCHES
) -> DataFrame:
    """Stream a Parquet table in roughly `num_batches` micro-batches, or more if it is large.

    A table with enough files is read in place. Otherwise it is first copied into smaller files.
    """
    df = spark.read.schema(schema).parquet(path)
    batch_bytes = _BYTES_PER_PARTITION * spark.sparkContext.defaultParallelism
    num_batches = max(num_batches, Location(spark, path).size() // batch_bytes)
    if len(df.inputFiles()) < num_batches:
        records_per_file = math.ceil(
            df.count() / (num_batches * _estimate_partition_count(spark, path))
        )
        path = new_scratch_folder(spark, "replay").path
        df.write.option("maxRecordsPerFile", records_per_file).parquet(path)
        df = spark.read.schema(schema).parquet(path)
    files_per_batch = math.ceil(len(df.inputFiles()) / num_batches)
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def build_replay_options(spark: SparkSession, path: str) -> StreamOptions:
    """Return stream options with the state partition count sized to the replay input."""
    return StreamOptions(state_partitions=_estimate_partition_count(spark, path))


def _estimate_partition_count(spark: SparkSession, path: str) -> int:
    """Size the partition count to the data, since even idle partitions commit files every batch."""
    size_bytes = Location(spark, path).size()
    usable_cores = min(
        spark.sparkContext.defaultParallelism, size_bytes // _BYTES_PER_CORE
    )
    return max(2, usable_cores, size_bytes // _BYTES_PER_PARTITION)
