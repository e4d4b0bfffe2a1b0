"""Streaming jobs, each run to completion on a replay of the stored feeds."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from refinery.functions.identity import KEY
from refinery.plans.lookups import LANGUAGE_COLUMN
from refinery.plans.statuses import with_marks
from refinery.queries import common_sql as sql
from refinery.queries.bronze import (
    MERGE_STATUS_MARKS_SQL,
    bronze_overview,
    mark_overview,
)
from refinery.schema import MEASURES
from refinery.session import tune_for_small_files, run_concurrently
from refinery.sources.archive import restore_files
from refinery.sources.datasets import (
    dataset_path,
    dataset_schema,
    read_dataset,
    create_sandbox_zones,
)
from refinery.sources.landing import watch_records
from refinery.sources.scratch import new_scratch_folder
from refinery.streaming import first_marks, marks, records, summaries
from refinery.streaming.replay import BATCHES, replay, build_replay_options
from refinery.streaming.runner import StreamOptions


def _read_replay_stream(
    spark: SparkSession, data_dir: str, name: str, *fields: str
) -> tuple[DataFrame, StreamOptions]:
    """Return a dataset's replay stream and its options, pruning records to `fields` if given."""
    path = dataset_path(data_dir, name)
    return replay(spark, path, dataset_schema(name, *fields)), build_replay_options(
        spark, path
    )


def stream_files_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream files from the landing folder and append each record to bronze once.

    New files are ingested without a full refresh that rereads the old ones. Returns bronze.
    """
    landing_path = new_scratch_folder(spark, "landing").path
    file_count = restore_files(
        read_dataset(spark, data_dir, "movie_files"), landing_path
    )
    zones = create_sandbox_zones(spark, data_dir)
    options = build_replay_options(spark, dataset_path(data_dir, "movie_files"))
    with tune_for_small_files(spark):
        raw_stream = watch_records(
            spark, landing_path, files_per_batch=math.ceil(file_count / BATCHES)
        )
        records.stream_to_bronze(raw_stream, zones, options).awaitTermination()
    return bronze_overview(zones.bronze.read())


def stream_records_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, validate and repair streamed records, and append them to silver.

    Failing and undecided records are stored in full in separate tables. Returns silver.
    """
    raw_stream, options = _read_replay_stream(spark, data_dir, "movie_raw")
    zones = create_sandbox_zones(spark, data_dir)
    records.stream_to_silver(raw_stream, zones, options).awaitTermination()
    return zones.silver.read()


STREAM_RECORDS_TO_SILVER_SQL = f"""
    WITH records AS (SELECT DISTINCT movies FROM movie_raw)
    SELECT {sql.silver_columns()}, false AS repaired FROM records WHERE {sql.CLEAN}
    UNION ALL SELECT {sql.repaired_columns()}, true FROM records WHERE {sql.FAILING}"""


def stream_status_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply streamed status marks to bronze and return the rows whose status changed.

    Marks are ordered by event time, so a late-arriving mark cannot overwrite a newer one.
    """
    marks_stream, options = _read_replay_stream(spark, data_dir, "status_marks")
    zones = create_sandbox_zones(spark, data_dir, "bronze")
    before_df = zones.bronze.read()
    marks.stream_marks(marks_stream, zones, options).awaitTermination()
    latest_marks_df = (
        zones.table(marks.APPLIED_MARKS)
        .read()
        .groupBy(KEY)
        .agg(F.max("mark").alias("mark"))
    )
    return mark_overview(with_marks(before_df, latest_marks_df)).filter(
        "status <> old_status"
    )


STREAM_STATUS_MARKS_SQL = (
    f"SELECT * FROM ({MERGE_STATUS_MARKS_SQL}) WHERE status <> old_status"
)


def stream_latest_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one current row per movie from duplicate and out-of-order deliveries.

    Keeps the record with the latest export time, regardless of arrival order. Returns the final table.
    """
    raw_stream, options = _read_replay_stream(
        spark, data_dir, "movie_raw", "Id", "Title", *MEASURES
    )
    zones = create_sandbox_zones(spark, data_dir)
    summaries.stream_latest(raw_stream, zones, options).awaitTermination()
    return zones.table(summaries.LATEST_MOVIES).read()


STREAM_LATEST_MOVIE_SQL = f"""
    SELECT movies.Id, delivery_id, exported_at, movies.Title, movies.RunTime, movies.Budget,
           movies.Revenue, movies.Price,
           (SELECT min(arrived_at) FROM movie_raw AS other
            WHERE other.movies.Id = latest.movies.Id) AS first_arrived_at
    FROM {sql.LATEST_DELIVERIES} AS latest"""


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean, failing and undecided deliveries in sliding 24-hour windows of export time.

    Windows are never finalized, because deliveries can arrive weeks late.
    """
    raw_stream, options = _read_replay_stream(
        spark, data_dir, "movie_raw", "RunTime", "Budget"
    )
    zones = create_sandbox_zones(spark, data_dir)
    summaries.stream_window_counts(raw_stream, zones, options).awaitTermination()
    return zones.table(summaries.QUALITY_WINDOWS).read()


STREAM_QUALITY_WINDOWS_SQL = f"""
    SELECT to_timestamp((floor(epoch(exported_at) / 21600) - back) * 21600) AS window_start,
           count(*) AS deliveries, count(*) FILTER {sql.CLEAN} AS clean,
           count(*) FILTER {sql.FAILING} AS failing, count(*) FILTER {sql.UNDECIDED} AS undecided
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM {sql.DELIVERIES})
    WHERE exported_at IS NOT NULL GROUP BY 1"""


def stream_lookup_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the genre and language lookups from the stream and return both.

    Bronze is not rescanned, and IDs remain stable once assigned.
    """
    raw_stream, options = _read_replay_stream(
        spark, data_dir, "movie_raw", "OriginalLanguage", "genres"
    )
    zones = create_sandbox_zones(spark, data_dir)
    summaries.stream_lookups(raw_stream, zones, options).awaitTermination()
    genres_df = zones.genres.read().select(
        lit("genre"), "id", "name", "first_arrived_at"
    )
    languages_df = zones.languages.read().select(
        lit("language"), lit(None), LANGUAGE_COLUMN, "first_arrived_at"
    )
    return genres_df.union(languages_df).toDF(
        "lookup", "genre_id", "entry", "first_arrived_at"
    )


STREAM_LOOKUP_UPKEEP_SQL = """
    SELECT 'genre' AS lookup, genre.id AS genre_id, genre.name AS entry,
           min(arrived_at) AS first_arrived_at
    FROM (SELECT unnest(movies.genres) AS genre, arrived_at FROM movie_raw)
    WHERE genre.id IS NOT NULL AND genre.name <> '' GROUP BY 2, 3
    UNION ALL
    SELECT 'language', NULL, movies.OriginalLanguage, min(arrived_at)
    FROM movie_raw WHERE movies.OriginalLanguage IS NOT NULL GROUP BY 3"""


def stream_time_to_first_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the bronze and status mark streams to measure the latency from ingestion to first mark.

    Each ingestion of a record is matched to its first mark within a week, or to nulls if it has none.
    """
    (bronze_stream, options), (marks_stream, _) = run_concurrently(
        spark,
        lambda: _read_replay_stream(spark, data_dir, "stored_bronze"),
        lambda: _read_replay_stream(spark, data_dir, "status_marks"),
    )
    zones = create_sandbox_zones(spark, data_dir)
    first_marks.stream_first_marks(
        bronze_stream, marks_stream, zones, options
    ).awaitTermination()
    return first_marks.read_first_marks(zones)


STREAM_TIME_TO_FIRST_MARK_SQL = """
    SELECT bronze.movies.Id, ingesttime, mark_id, mark.status AS mark_status,
           (epoch_us(marked_at) - epoch_us(ingesttime)) // 1000000 AS wait_seconds
    FROM (SELECT DISTINCT movies, ingesttime FROM stored_bronze WHERE movies IS NOT NULL) AS bronze
    LEFT JOIN status_marks AS mark
        ON bronze.movies = mark.movies
        AND epoch_us(marked_at) - epoch_us(ingesttime) BETWEEN 0 AND 168 * 3600000000
    QUALIFY 1 = row_number() OVER (
        PARTITION BY bronze.movies, ingesttime ORDER BY marked_at, mark_id)"""
