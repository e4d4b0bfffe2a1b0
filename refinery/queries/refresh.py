"""End-to-end pipeline runs, from raw records to silver and the lookup tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from refinery.plans.increment import load_increment
from refinery.plans.refresh import (
    RefreshResult,
    refine_folder,
    refine_in_one_pass,
    refine_records,
    count_rows_by_frame,
    count_rows_by_stage,
)
from refinery.queries import common_sql as sql
from refinery.sources.datasets import (
    read_dataset,
    create_sandbox_landing,
    create_sandbox_zones,
)
from refinery.sources.zones import TABLE_NAMES, Zones

FOURTH_QUARTER = datetime(2024, 10, 1, tzinfo=UTC)


def refine_files_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: load the landing files into all zones and return silver.

    Silver gets one row for each distinct record that is clean or could be repaired. Bronze retains
    every record in full, along with its load status.
    """
    files_df = read_dataset(spark, data_dir, "movie_files")
    return _refine_files(files_df, create_sandbox_zones(spark, data_dir)).silver


def refine_files_with_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job with schema inference and return silver.

    Undeclared fields are retained in bronze and considered during deduplication. Numbers sent as
    strings or with a fractional part reach silver, whereas the declared schema would lose them.
    """
    files_df = read_dataset(spark, data_dir, "movie_files")
    return _refine_files(
        files_df, create_sandbox_zones(spark, data_dir), infer_schema=True
    ).silver


def _refine_files(
    files_df: DataFrame, zones: Zones, infer_schema: bool = False
) -> RefreshResult:
    options = {
        "database": zones.database,
        "infer_schema": infer_schema,
        "allow_empty": True,
    }
    return refine_folder(
        zones.spark, create_sandbox_landing(files_df), zones.base.path, **options
    )


def refine_raw_with_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw records into all zones and return the row count of each stage.

    The counts come from the written tables, so they can be reconciled to detect dropped rows:
    bronze must equal silver plus the undecided records that remain 'new'.
    """
    raw_df = read_dataset(spark, data_dir, "movie_raw")
    return count_rows_by_stage(
        raw_df, refine_records(raw_df, create_sandbox_zones(spark, data_dir))
    )


REFINE_RAW_WITH_CHECKS_SQL = f"""
    WITH bronze AS (SELECT DISTINCT movies FROM movie_raw),
    silver AS (SELECT movies.OriginalLanguage FROM bronze WHERE {sql.CLEAN} OR {sql.FAILING}),
    genres AS (SELECT DISTINCT unnest(movies.genres) AS genre FROM bronze)
    SELECT 'raw' AS stage, count(*) AS row_count FROM movie_raw
    UNION ALL SELECT 'bronze', count(*) FROM bronze
    UNION ALL SELECT 'clean', count(*) FROM bronze WHERE {sql.CLEAN}
    UNION ALL SELECT 'quarantined', count(*) FROM bronze WHERE {sql.FAILING}
    UNION ALL SELECT 'silver', count(*) FROM silver
    UNION ALL SELECT 'left_new', count(*) FROM bronze WHERE {sql.UNDECIDED}
    UNION ALL SELECT 'silver_languages', count(*) FROM (SELECT DISTINCT * FROM silver)
    UNION ALL SELECT 'genre_lookup', count(genre.id) FROM genres WHERE genre.name <> ''
    UNION ALL SELECT 'language_lookup', count(DISTINCT movies.OriginalLanguage) FROM bronze"""


def refine_raw_in_one_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw records into all zones with one write per table and return silver.

    This avoids two rewrites of bronze when the intermediate quarantine state is not needed.
    """
    zones = create_sandbox_zones(spark, data_dir)
    refine_in_one_pass(read_dataset(spark, data_dir, "movie_raw"), zones)
    return zones.silver.read()


REFINE_RAW_IN_ONE_PASS_SQL = f"""
    WITH bronze AS (SELECT DISTINCT movies FROM movie_raw)
    SELECT {sql.silver_columns()} FROM bronze WHERE {sql.CLEAN}
    UNION ALL SELECT {sql.repaired_columns()} FROM bronze WHERE {sql.FAILING}"""


def load_nightly_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load new records into the existing zones, keeping history, and return silver.

    Use this as the daily job once a full refresh becomes too expensive. It also loads any records
    still pending in bronze.
    """
    zones = create_sandbox_zones(spark, data_dir, *TABLE_NAMES)
    load_increment(read_dataset(spark, data_dir, "movie_raw"), zones)
    return zones.silver.read()


LOAD_NIGHTLY_INCREMENT_SQL = f"""
    WITH bronze AS (
        SELECT movies, status FROM stored_bronze WHERE movies IS NOT NULL
        UNION ALL
        SELECT movies, 'new'
        FROM (SELECT movies FROM movie_raw EXCEPT SELECT movies FROM stored_bronze))
    {sql.SILVER_ROWS} UNION ALL {sql.loaded_and_repaired("bronze")}"""


def rerun_full_refresh(
    spark: SparkSession, data_dir: str, cutoff: datetime = FOURTH_QUARTER
) -> DataFrame:
    """Refresh the same zones from the older files, then the newer, and return row counts per run.

    The tables are read by catalog name, to show that a full refresh leaves no stale rows.
    """
    files_df = read_dataset(spark, data_dir, "movie_files")
    zones = create_sandbox_zones(spark, data_dir)

    def refresh_and_count(run_number: int, batch_df: DataFrame) -> DataFrame:
        _refine_files(batch_df, zones)
        tables = {zone: spark.table(zones.table(zone).name) for zone in TABLE_NAMES}
        return count_rows_by_frame(tables, "zone").select(
            lit(run_number).alias("run"), "*"
        )

    is_older = col("modified_at") < cutoff
    return refresh_and_count(1, files_df.filter(is_older)).union(
        refresh_and_count(2, files_df.filter(~is_older))
    )
