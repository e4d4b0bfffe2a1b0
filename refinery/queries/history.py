"""Change history and duplicate detection for movies delivered more than once."""

from pyspark.sql import DataFrame, SparkSession

from refinery.functions.fields import record_fields
from refinery.plans.duplicates import cluster_films, summarise_duplicate_ids
from refinery.plans.history import build_golden_records, field_changes, version_history
from refinery.queries import common_sql as sql
from refinery.schema import MEASURES
from refinery.sources.datasets import read_dataset, create_sandbox_zones
from refinery.sources.scratch import scratch_scope

_DATED_DELIVERIES = f"""
    FROM {sql.DELIVERIES} WHERE movies.Id IS NOT NULL AND exported_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY movies.Id ORDER BY exported_at, delivery_id)"""


def movie_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each movie's version history with validity intervals (SCD Type 2).

    Supports point-in-time queries. Unchanged deliveries extend a version, and the current version
    has a null `valid_to`.
    """
    table = create_sandbox_zones(spark, data_dir).table("history")
    with scratch_scope():
        history = table.overwrite(
            version_history(read_dataset(spark, data_dir, "movie_raw"))
        )
    return history.select("*", *record_fields(*MEASURES)).drop("movies")


MOVIE_VERSION_HISTORY_SQL = f"""
    WITH flagged AS (
        SELECT *, movies IS DISTINCT FROM lag(movies) OVER in_order AS starts {_DATED_DELIVERIES}),
    numbered AS (
        SELECT *, count(*) FILTER (starts) OVER (
            PARTITION BY movies.Id ORDER BY exported_at, delivery_id) AS version
        FROM flagged),
    versions AS (
        SELECT movies, version, min(exported_at) AS valid_from, count(*) AS deliveries
        FROM numbered GROUP BY ALL)
    SELECT movies.Id, version, valid_from,
           lead(valid_from) OVER (PARTITION BY movies.Id ORDER BY version) AS valid_to,
           deliveries, movies.RunTime, movies.Budget, movies.Revenue, movies.Price
    FROM versions"""


def movie_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a field-level change feed for runtime, budget, revenue and price.

    Each row is one value that differs from the movie's previous export, so consumers do not need
    to diff entire records.
    """
    return field_changes(read_dataset(spark, data_dir, "movie_raw"))


MOVIE_FIELD_CHANGES_SQL = " UNION ALL ".join(
    f"""
    SELECT delivery_id, '{field}' AS field, movies.Id, exported_at,
           earlier.{field}::DOUBLE AS old_value, movies.{field}::DOUBLE AS new_value
    FROM (SELECT *, lag(movies) OVER in_order AS earlier {_DATED_DELIVERIES})
    WHERE earlier IS NOT NULL AND earlier.{field} IS DISTINCT FROM movies.{field}"""
    for field in MEASURES
)


def consolidate_movie_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one golden record per movie from the latest valid value of each field.

    A missing value in a newer delivery does not overwrite a previously known value.
    """
    return build_golden_records(read_dataset(spark, data_dir, "movie_raw"))


CONSOLIDATE_MOVIE_RECORDS_SQL = f"""
    WITH usable AS (
        SELECT movies.Id,
               row_number() OVER (
                   PARTITION BY movies.Id ORDER BY exported_at DESC NULLS LAST, delivery_id DESC
               ) AS age,
               if(trim(movies.Title, ' ') <> '', movies.Title, NULL) AS t,
               if(trim(movies.OriginalLanguage, ' ') <> '', movies.OriginalLanguage, NULL) AS l,
               if({sql.RUNTIME} > 0, {sql.RUNTIME}, NULL) AS m,
               if(movies.Budget >= 1000000, movies.Budget, NULL) AS b,
               if(movies.Revenue > 0, movies.Revenue, NULL) AS r,
               movies.Price AS p
        FROM {sql.DELIVERIES} WHERE movies.Id IS NOT NULL)
    SELECT Id, arg_min(t, age) AS Title, arg_min(l, age) AS OriginalLanguage,
           arg_min(m, age) AS RunTime, arg_min(b, age) AS Budget, arg_min(r, age) AS Revenue,
           arg_min(p, age) AS Price,
           len([x FOR x IN [
               min(age) FILTER (t IS NOT NULL), min(age) FILTER (l IS NOT NULL),
               min(age) FILTER (m IS NOT NULL), min(age) FILTER (b IS NOT NULL),
               min(age) FILTER (r IS NOT NULL), min(age) FILTER (p IS NOT NULL)
           ] IF x > 1])::INTEGER AS older_fields
    FROM usable GROUP BY Id"""


def duplicate_movie_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report movie ids that occur more than once and how many of their rows are exact duplicates.

    Counts are progressively deduplicated: rows, deliveries, distinct records and distinct
    flattened rows. Ingestion only deduplicates down to distinct records.
    """
    return summarise_duplicate_ids(read_dataset(spark, data_dir, "movie_raw"))


DUPLICATE_MOVIE_REPORT_SQL = """
    SELECT movies.Id, count(*) AS row_count, count(DISTINCT delivery_id) AS deliveries,
           count(DISTINCT movies) AS distinct_records,
           count(DISTINCT (movies.Budget, movies.OriginalLanguage, movies.Revenue, movies.Price,
                           movies.RunTime)) AS distinct_flat,
           count(DISTINCT uploader) AS uploaders
    FROM movie_raw WHERE movies.Id IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""


def duplicate_movie_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ids that refer to the same movie, matching on shared images and titles.

    Matches are transitive: each cluster is a connected component, labelled with its smallest id.
    """
    return cluster_films(read_dataset(spark, data_dir, "movie_raw"))
