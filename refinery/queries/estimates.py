"""Approximate aggregations and machine learning jobs."""

from pyspark.sql import DataFrame, SparkSession

from refinery.plans import estimates, models
from refinery.sources.datasets import read_dataset, create_sandbox_zones


def approx_distinct_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct movie and record counts per arrival day, per month and overall.

    Use this to size bronze without a deduplication shuffle. The relative error is about 1%.
    """
    return estimates.distinct_volumes(read_dataset(spark, data_dir, "movie_raw"))


def approx_field_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of runtime, budget, revenue and price per language.

    Useful for choosing thresholds. Each estimate is an observed value with a rank error of at
    most 0.5%.
    """
    return estimates.field_quantiles(read_dataset(spark, data_dir, "movie_raw"))


def approx_most_resent_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter movie ids in the feed.

    Lists ids that account for at least 1 in 2000 rows, which suggests an uploader stuck in a loop.
    """
    return estimates.find_heavy_hitter_ids(read_dataset(spark, data_dir, "movie_raw"))


APPROX_MOST_RESENT_MOVIES_SQL = """
    SELECT movies.Id, count(*) AS estimated_rows, sum(count(*)) OVER ()::BIGINT AS total_rows
    FROM movie_raw WHERE movies.Id IS NOT NULL GROUP BY 1
    QUALIFY estimated_rows * 2000 >= total_rows"""


def approx_seen_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a Bloom filter of bronze records and use it to flag possible duplicate deliveries.

    A delivery that is not `maybe_seen` is definitely new and can skip the comparison with bronze.
    """
    bloom_table = create_sandbox_zones(spark, data_dir).table("bronze_summary")
    estimates.save_bronze_bloom_filter(
        read_dataset(spark, data_dir, "stored_bronze"), bloom_table
    )
    return estimates.probe_bronze_bloom_filter(
        read_dataset(spark, data_dir, "movie_raw"), bloom_table
    )


def runtime_outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute runtime outlier bounds per language to detect values in the wrong unit.

    Runtimes in seconds or milliseconds pass the quality rule but fall far outside these bounds.
    """
    return models.compute_runtime_bounds(read_dataset(spark, data_dir, "stored_silver"))


def learn_budget_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a budget for every movie, as a better repair value than the constant floor.

    The 'repair' rows need an imputed budget. The 'test' rows are held out for model evaluation.
    """
    return models.estimate_budgets(read_dataset(spark, data_dir, "movie_raw"))


def learn_missing_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre for every movie, using a model trained on movies that have genres.

    The 'missing' rows need an imputed genre. The 'test' rows are held out for model evaluation.
    """
    return models.predict_genres(read_dataset(spark, data_dir, "movie_raw"))


def learn_movie_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster movies into six segments by budget, revenue and runtime.

    Segments let reports compare a movie with its peers. Segment numbers are arbitrary labels.
    """
    return models.segment_movies(read_dataset(spark, data_dir, "movie_raw"))


def score_implausible_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag movies that pass the quality rule but are multivariate outliers.

    A flagged movie often has one value in the wrong unit. The mean score is 3.
    """
    return models.compute_outlier_scores(read_dataset(spark, data_dir, "movie_raw"))
