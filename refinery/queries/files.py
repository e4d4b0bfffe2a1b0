"""Jobs that inspect files in the landing directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size

from refinery.functions.fields import record_fields
from refinery.plans import file_checks
from refinery.schema import RECORD_SCHEMA
from refinery.sources.archive import archived_path
from refinery.sources.datasets import (
    read_dataset,
    create_sandbox_landing,
    create_sandbox_zones,
)
from refinery.sources.landing import read_records_with_origin


def genre_count() -> Column:
    return array_size("movies.genres").alias("genre_count")


def select_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which files a run selects, why others are skipped, and which selections are duplicates.

    Use this to explain why an uploaded file had no effect. `copy_of` is the oldest selected file
    with identical content.
    """
    return file_checks.classify_files(read_dataset(spark, data_dir, "movie_files"))


SELECT_LANDING_FILES_SQL = """
    WITH decided AS (
        SELECT *, CASE WHEN contains(file_path, '/') THEN 'subfolder'
                       WHEN contains(file_path, 'movie_') THEN 'selected'
                       ELSE 'other_name' END AS decision
        FROM movie_files)
    SELECT file_path, decision, strlen(file_text) AS size_bytes,
           CASE WHEN decision = 'selected' THEN nullif(first_value(file_path) OVER (
               PARTITION BY decision, file_text ORDER BY modified_at, file_path), file_path)
           END AS copy_of
    FROM decided"""


def read_records_with_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all landing records, including duplicates, with their source file and position.

    The lineage columns allow a bad value in silver to be traced back to its source.
    """
    landing = create_sandbox_landing(read_dataset(spark, data_dir, "movie_files"))
    return read_records_with_origin(spark, landing).select(
        archived_path("file_path").alias("file_path"),
        "position",
        *record_fields(*[name for name in RECORD_SCHEMA.names if name != "genres"]),
        genre_count(),
    )


def reject_unusable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write files that the standard reader would fully or partially drop to a rejects table.

    The reader drops data silently, so this is the only indication of the loss. Each file is listed
    with its first error and the number of records that can still be read.
    """
    rejects = file_checks.find_unusable_files(
        read_dataset(spark, data_dir, "movie_files")
    )
    return (
        create_sandbox_zones(spark, data_dir)
        .table("rejects")
        .overwrite(rejects)
        .drop("file_text")
    )


def infer_record_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer field names and types from the landing records.

    Run this before changing the declared schema. A single value of a conflicting type widens a
    field to string. `filled_records` shows how many records populate each field.
    """
    return file_checks.infer_field_types(read_dataset(spark, data_dir, "movie_files"))


def audit_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's drift from the declared record schema.

    Counts records with unknown, missing or incorrectly typed fields, which shows when a source
    changed its export format.
    """
    return file_checks.schema_drift(read_dataset(spark, data_dir, "movie_files"))


def cast_loose_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast numeric fields leniently, accepting values sent as strings or with fractional parts.

    The standard reader returns null for such values. `rejected_values` counts the values in each
    record that still cannot be parsed or that overflow.
    """
    return file_checks.cast_numbers(read_dataset(spark, data_dir, "movie_files"))


def recover_lost_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover records the standard reader drops from trailing documents and truncated files.

    Only complete records before the first syntax error are recovered, so no values are guessed.
    """
    recovered = file_checks.recover_records(
        read_dataset(spark, data_dir, "movie_files")
    )
    return recovered.select(
        "file_path",
        "position",
        "cause",
        *record_fields("Id", "Title", "RunTime", "Budget"),
    )
