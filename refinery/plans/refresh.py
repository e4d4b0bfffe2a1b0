"""The main job: a full refresh of bronze, silver and both lookup tables."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from refinery.functions.fields import silver_fields
from refinery.operators.records import (
    clean_or_repaired,
    add_ingest_metadata,
    filter_by_status,
)
from refinery.plans.bronze import ingest
from refinery.plans.load import SilverLoad
from refinery.plans.lookups import genre_lookup, language_lookup
from refinery.plans.statuses import final_status
from refinery.schema import BUDGET_FLOOR, FILE_MARKER, NEW, QUARANTINED
from refinery.session import tune_for_small_files, run_concurrently
from refinery.sources.inference import infer_records, read_inferred_records
from refinery.sources.landing import read_listed_files, read_records, unpack_files
from refinery.sources.zones import Zones


class RefreshResult(NamedTuple):
    """Outputs of a refresh. Each DataFrame is a file-backed snapshot, unaffected by later runs."""

    bronze: DataFrame
    silver: DataFrame
    genres: DataFrame
    languages: DataFrame
    clean: DataFrame
    quarantined: DataFrame


def refine_folder(
    spark: SparkSession,
    landing: str | Sequence[str],
    base: str,
    *,
    floor: float = BUDGET_FLOOR,
    database: str | None = None,
    format: str = "parquet",
    infer_schema: bool = False,
    allow_empty: bool = False,
) -> RefreshResult:
    """Refresh the zones under `base` from the JSON files in a landing folder or a list of paths.

    With `infer_schema`, undeclared fields are preserved in bronze and included in deduplication.
    Empty input more likely means a wrong path than an empty catalog, so unless `allow_empty` is
    set, it raises ValueError before anything is overwritten.
    """
    with tune_for_small_files(spark):
        if isinstance(landing, str):
            records = (read_inferred_records if infer_schema else read_records)(
                spark, landing
            )
        else:
            files = read_listed_files(spark, landing)
            records = (infer_records if infer_schema else unpack_files)(files)
        if not allow_empty and records.isEmpty():
            raise ValueError(
                f"no record found in {landing}; file names need {FILE_MARKER!r}"
            )
        return refine_records(records, Zones(spark, base, database, format), floor)


def refine_records(
    records: DataFrame, zones: Zones, floor: float = BUDGET_FLOOR
) -> RefreshResult:
    """Overwrite and register all four zone tables from the records in the `movies` column.

    Table schemas are also replaced, and the input is read only once. The lookup tables don't depend
    on statuses, so they are built concurrently with the load and repair.
    """
    ingested = ingest(records, zones.bronze, replace_schema=True)
    (clean, bronze_after_load, _, bronze), genres, languages = run_concurrently(
        zones.spark,
        SilverLoad(zones, floor=floor, unique=True).run,
        lambda: zones.genres.overwrite(genre_lookup(ingested), replace_schema=True),
        lambda: zones.languages.overwrite(
            language_lookup(ingested), replace_schema=True
        ),
    )
    quarantined = filter_by_status(bronze_after_load, QUARANTINED)
    return RefreshResult(
        bronze, zones.silver.read(), genres, languages, clean, quarantined
    )


def refine_in_one_pass(
    records: DataFrame, zones: Zones, floor: float = BUDGET_FLOOR
) -> None:
    """Build the same four tables as `refine_records`, writing bronze once instead of three times.

    In a full refresh, the final status depends only on the record itself. The trade-off is that
    bronze never shows 'quarantined' and an interrupted run must restart from the beginning.
    """
    final_df = add_ingest_metadata(records.select("movies").distinct()).withColumn(
        "status", final_status(floor)
    )
    bronze = zones.bronze.overwrite(final_df, replace_schema=True)
    silver = clean_or_repaired(bronze.select(*silver_fields()), floor)
    run_concurrently(
        zones.spark,
        lambda: zones.silver.overwrite(
            silver, exclude=["repaired"], replace_schema=True
        ),
        lambda: zones.genres.overwrite(genre_lookup(bronze), replace_schema=True),
        lambda: zones.languages.overwrite(language_lookup(bronze), replace_schema=True),
    )


def count_rows_by_stage(records: DataFrame, result: RefreshResult) -> DataFrame:
    """Return per-stage row counts for reconciling a refresh; bronze = silver + left_new."""
    stages = {
        "raw": records,
        "bronze": result.bronze,
        "clean": result.clean,
        "quarantined": result.quarantined,
        "silver": result.silver,
        "left_new": filter_by_status(result.bronze, NEW),
        "silver_languages": result.silver.select("OriginalLanguage").distinct(),
        "genre_lookup": result.genres,
        "language_lookup": result.languages,
    }
    return count_rows_by_frame(stages, "stage")


def count_rows_by_frame(
    dataframes: Mapping[str, DataFrame], name_column: str
) -> DataFrame:
    """Return one row per DataFrame, with its name in `name_column` and its `row_count`."""
    counts = [
        df.agg(lit(name).alias(name_column), count("*").alias("row_count"))
        for name, df in dataframes.items()
    ]
    return reduce(DataFrame.union, counts)
