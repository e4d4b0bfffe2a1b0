"""Gold-layer business aggregates."""

from pyspark.sql import DataFrame, SparkSession

from refinery.plans import gold
from refinery.queries import common_sql as sql
from refinery.sources.datasets import read_dataset, create_sandbox_zones


def gold_language_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the gold table of financial and runtime metrics per language.

    Language codes are trimmed and lowercased first. `floor_budgets` roughly indicates how much of
    a total comes from repairs.
    """
    summary = gold.language_summary(read_dataset(spark, data_dir, "stored_silver"))
    return (
        create_sandbox_zones(spark, data_dir).table("gold/languages").overwrite(summary)
    )


GOLD_LANGUAGE_SUMMARY_SQL = """
    SELECT nullif(lower(trim(originallanguage, ' ')), '') AS language_code, count(*) AS row_count,
           count(DISTINCT movie_id) AS movies, count(*) FILTER (budget = 1000000) AS floor_budgets,
           coalesce(sum(budget) FILTER (budget > 0), 0) AS budget_sum,
           coalesce(sum(revenue) FILTER (revenue > 0), 0) AS revenue_sum,
           avg(price) AS avg_price, median(runtime::DOUBLE) FILTER (runtime > 0) AS median_runtime
    FROM (SELECT DISTINCT * FROM stored_silver) GROUP BY 1"""


def gold_genre_year_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the gold table of budget and revenue by genre and year, with subtotals.

    Summing across genres double-counts multi-genre movies, so use the 'year' and 'all' levels.
    """
    rollup = gold.genre_year_rollup(read_dataset(spark, data_dir, "movie_raw"))
    return (
        create_sandbox_zones(spark, data_dir)
        .table("gold/genre_years")
        .overwrite(rollup)
    )


_AGGREGATES = (
    "count(*) AS movies, sum(Budget) AS budget_sum, sum(takings) AS revenue_sum"
)

GOLD_GENRE_YEAR_ROLLUP_SQL = f"""
    WITH films AS (
        SELECT {sql.GENRE_IDS} AS ids, movies.Budget, greatest(movies.Revenue, 0) AS takings,
               TRY_CAST(regexp_extract(movies.ReleaseDate, '^[0-9]{{4}}') AS INT) AS release_year
        FROM {sql.LATEST_DELIVERIES} WHERE {sql.CLEAN}),
    members AS (SELECT *, unnest(if(len(ids) = 0, [NULL], ids)) AS genre_id FROM films)
    SELECT 'genre_year' AS level, genre_id, release_year, {_AGGREGATES} FROM members GROUP BY 2, 3
    UNION ALL SELECT 'genre', genre_id, NULL, {_AGGREGATES} FROM members GROUP BY 2
    UNION ALL SELECT 'year', NULL, release_year, {_AGGREGATES} FROM films GROUP BY 3
    UNION ALL SELECT 'all', NULL, NULL, {_AGGREGATES} FROM films HAVING count(*) > 0"""


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most profitable movies in each genre.

    Only movies whose latest record is clean and has positive revenue are ranked.
    """
    return gold.most_profitable(read_dataset(spark, data_dir, "movie_raw"))


TOP_MOVIES_PER_GENRE_SQL = f"""
    SELECT genre_id,
           row_number() OVER (PARTITION BY genre_id ORDER BY profit DESC, Id)::INTEGER AS place,
           Id, Title, profit
    FROM (
        SELECT unnest({sql.GENRE_IDS}) AS genre_id, movies.Id, movies.Title,
               movies.Revenue - movies.Budget AS profit
        FROM {sql.LATEST_DELIVERIES} WHERE {sql.CLEAN} AND movies.Revenue > 0)
    QUALIFY place <= 10"""


def frequent_genre_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent genre itemsets with a minimum support of 1% of movies.

    A `lift` above 1 means the genres co-occur more often than expected by chance.
    """
    return gold.genre_combinations(read_dataset(spark, data_dir, "movie_raw"))
