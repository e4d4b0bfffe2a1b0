"""Datasets in a data folder: input feeds and stored zone tables, each as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from refinery.schema import RECORD_SCHEMA
from refinery.sources.archive import restore_files
from refinery.sources.scratch import new_scratch_folder
from refinery.sources.zones import Zones

SANDBOX_DATABASE = "refinery_trial"

_COLUMNS = {
    "movie_files": "file_path string, modified_at timestamp_ltz, file_text string",
    "movie_raw": "delivery_id bigint, uploader string, exported_at timestamp_ltz, "
    "arrived_at timestamp_ltz, movies {record}",
    "status_marks": "mark_id bigint, marked_at timestamp_ltz, status string, movies {record}",
    "stored_bronze": "movies {record}, datasource string, ingesttime timestamp_ltz, status string, "
    "ingestdate date",
    "stored_silver": "movie_id int, Budget double, OriginalLanguage string, Revenue double, "
    "Price double, RunTime int",
    "stored_genres": "id bigint, name string",
    "stored_languages": "id bigint, Originallanguage string",
}


def dataset_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def dataset_schema(name: str, *fields: str) -> str:
    """Return a dataset's DDL schema, pruning the record struct to `fields` if given."""
    record_schema = (
        StructType([RECORD_SCHEMA[field] for field in fields])
        if fields
        else RECORD_SCHEMA
    )
    return _COLUMNS[name].format(record=record_schema.simpleString())


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema, so that column names match the zone tables."""
    return spark.read.schema(dataset_schema(name)).parquet(dataset_path(data_dir, name))


def create_sandbox_zones(spark: SparkSession, data_dir: str, *seed_zones: str) -> Zones:
    """Create zones in shared scratch space, initializing `seed_zones` from the stored tables.

    Jobs can safely modify them: the data folder is never written to, and the tables are registered
    in a separate database to avoid name collisions with real zones.
    """
    sql_args = {"path": new_scratch_folder(spark, "database").path}
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {SANDBOX_DATABASE} LOCATION :path", sql_args
    )
    zones = Zones(spark, new_scratch_folder(spark, "zones").path, SANDBOX_DATABASE)
    for zone in seed_zones:
        name = f"stored_{zone}"
        schema = StructType.fromDDL(dataset_schema(name))
        zones.table(zone).adopt(dataset_path(data_dir, name), schema)
    return zones


def create_sandbox_landing(files_df: DataFrame) -> str:
    """Write the given files to a new landing folder in shared scratch space and return its path."""
    landing_path = new_scratch_folder(files_df.sparkSession, "landing").path
    restore_files(files_df, landing_path)
    return landing_path
