"""Queries that identify, inspect and repair records that do not pass the quality rule."""

from pyspark.sql import DataFrame, SparkSession

from refinery.operators.records import flatten
from refinery.plans.quarantine import (
    release_undecided,
    repair_and_recheck,
    repair_from_versions,
    split_records,
)
from refinery.queries import common_sql as sql
from refinery.sources.datasets import read_dataset, create_sandbox_zones


def split_by_quality_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the deduplicated raw records into clean, quarantined and undecided tables.

    A record with a null may match neither the clean nor the failing predicate, and would be dropped
    without the undecided table. Returns all records with their verdict and the rule they violate.
    """
    raw_df = read_dataset(spark, data_dir, "movie_raw")
    return split_records(raw_df, create_sandbox_zones(spark, data_dir)).drop("movies")


SPLIT_BY_QUALITY_RULE_SQL = f"""
    SELECT {sql.silver_columns()}, {sql.VERDICT} AS verdict,
           CASE WHEN RunTime <= 0 AND Budget < 1000000 THEN 'both' WHEN RunTime <= 0 THEN 'runtime'
                WHEN Budget < 1000000 THEN 'budget' END AS broken_rule
    FROM (SELECT DISTINCT movies FROM movie_raw)"""


def flatten_quarantined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined records as flat rows, with their invalid values unchanged.

    Use this to review the original values before a repair changes them.
    """
    bronze_table_name = create_sandbox_zones(spark, data_dir, "bronze").bronze.name
    quarantined_df = spark.sql(
        f"SELECT * FROM {bronze_table_name} WHERE status = 'quarantined'"
    )
    return flatten(quarantined_df, typed=False).drop("movies")


FLATTEN_QUARANTINED_RECORDS_SQL = f"""
    SELECT {sql.silver_columns(runtime="movies.RunTime")}
    FROM {sql.records_with_status("quarantined")}"""


def repair_failing_fields_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the quarantined records, preserving valid budgets, and hold those that still fail.

    Unlike the standard repair, this never loads an invalid row into silver. Returns each record
    with an outcome of 'loaded' or 'held'.
    """
    return repair_and_recheck(create_sandbox_zones(spark, data_dir, "bronze")).drop(
        "movies"
    )


_RAISED_BUDGET = "CASE WHEN movies.Budget < 1000000 THEN 1000000 ELSE movies.Budget END"

REPAIR_FAILING_FIELDS_ONLY_SQL = f"""
    SELECT {sql.silver_columns(_RAISED_BUDGET, sql.ABSOLUTE_RUNTIME)},
           CASE WHEN RunTime > 0 AND Budget >= 1000000 THEN 'loaded' ELSE 'held' END AS outcome
    FROM {sql.records_with_status("quarantined")}"""


def repair_from_clean_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair quarantined records using values from a clean record of the same movie.

    Run this before the standard repair, so that only the remaining records need imputed values.
    """
    return repair_from_versions(create_sandbox_zones(spark, data_dir, "bronze")).drop(
        "movies"
    )


REPAIR_FROM_CLEAN_VERSIONS_SQL = f"""
    WITH donors AS (
        SELECT movies.Id, movies.Budget AS good_budget, {sql.RUNTIME} AS good_runtime
        FROM stored_bronze WHERE {sql.CLEAN}
        QUALIFY 1 = row_number() OVER (
            PARTITION BY movies.Id ORDER BY ingesttime DESC, good_budget DESC, good_runtime DESC)),
    held AS (
        SELECT movies.Id, {sql.silver_columns()},
               coalesce(Budget, 0) < 1000000 AS bad_budget, coalesce(RunTime, 0) <= 0 AS bad_runtime
        FROM {sql.records_with_status("quarantined")})
    SELECT movie_id, if(bad_budget, good_budget, Budget) AS Budget, OriginalLanguage, Revenue,
           Price, if(bad_runtime, good_runtime, RunTime) AS RunTime,
           CASE WHEN bad_runtime AND bad_budget THEN 'both' WHEN bad_runtime THEN 'runtime'
                WHEN bad_budget THEN 'budget' END AS borrowed
    FROM held JOIN donors USING (Id)"""


def fill_undecided_from_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in undecided records with per-language medians, then load the records.

    They would otherwise stay 'new' indefinitely. `filled` indicates which values were imputed.
    """
    return release_undecided(create_sandbox_zones(spark, data_dir, "bronze"))


FILL_UNDECIDED_FROM_MEDIANS_SQL = f"""
    WITH clean AS (
        SELECT {sql.silver_columns()}
        FROM (SELECT DISTINCT movies FROM stored_bronze) WHERE {sql.CLEAN}),
    typical AS (
        SELECT OriginalLanguage, quantile_disc(Budget, 0.5) AS typical_budget,
               quantile_disc(RunTime, 0.5) AS typical_runtime
        FROM clean GROUP BY OriginalLanguage),
    stuck AS (
        SELECT {sql.silver_columns()} FROM {sql.records_with_status("new")}
        WHERE movies IS NOT NULL AND {sql.UNDECIDED})
    SELECT movie_id,
           coalesce(Budget, typical_budget, (FROM clean SELECT quantile_disc(Budget, 0.5)))
               AS Budget,
           OriginalLanguage, Revenue, Price,
           coalesce(RunTime, typical_runtime, (FROM clean SELECT quantile_disc(RunTime, 0.5)))
               AS RunTime,
           CASE WHEN stuck.Budget IS NOT NULL THEN 'runtime'
                WHEN stuck.RunTime IS NOT NULL THEN 'budget' ELSE 'both' END AS filled
    FROM stuck LEFT JOIN typical USING (OriginalLanguage)"""
