"""Business aggregates for the gold zone."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    grouping,
    grouping_id,
    lit,
    lower,
    nullif,
    posexplode_outer,
    product,
    size,
    sort_array,
    trim,
    when,
)

from refinery.functions.fields import genre_ids, positive_or_null, release_year, total
from refinery.functions.quality import QualityRule
from refinery.operators.lookup import lookup
from refinery.operators.medians import median_bounds
from refinery.operators.ranking import top_per_group
from refinery.operators.records import get_latest_records
from refinery.schema import BUDGET_FLOOR
from refinery.sources.scratch import stage


def clean_movies(deliveries: DataFrame, *fields: str) -> DataFrame:
    """Return movies whose latest record is clean, with Budget, Revenue, RunTime and `fields`."""
    latest = get_latest_records(deliveries, "Budget", "Revenue", "RunTime", *fields)
    return latest.filter(QualityRule.on_rows().clean)


def movies_with_revenue(deliveries: DataFrame, *fields: str) -> DataFrame:
    """Return clean movies with positive revenue."""
    return clean_movies(deliveries, *fields).filter(col("Revenue") > 0)


def language_summary(silver: DataFrame, floor: float = BUDGET_FLOOR) -> DataFrame:
    """Aggregate amounts and run times of distinct silver rows by normalised language code."""
    language_code = nullif(lower(trim("OriginalLanguage")), lit(""))
    df = silver.distinct().withColumn("language_code", language_code)
    metrics = df.groupBy("language_code").agg(
        count("*").alias("row_count"),
        count_distinct("movie_id").alias("movies"),
        count_if(col("Budget") == floor).alias("floor_budgets"),
        total(positive_or_null("Budget")).alias("budget_sum"),
        total(positive_or_null("Revenue")).alias("revenue_sum"),
        avg("Price").alias("avg_price"),
    )
    medians = median_bounds(
        df.filter(col("RunTime") > 0), ["language_code"], "RunTime"
    ).select(
        col("language_code").alias("code"),
        (col("lower") / 2 + col("upper") / 2).alias("median_runtime"),
    )
    join_condition = col("language_code").eqNullSafe(col("code"))
    return metrics.join(medians, join_condition, "left").drop("code")


def genre_year_rollup(deliveries: DataFrame) -> DataFrame:
    """Aggregate movie count, budget and revenue by genre and release year.

    Includes subtotals for each dimension and a grand total. Movies are exploded to one row per
    genre, so totals across genres use only each movie's first row to avoid double counting.
    """
    movie_genres = clean_movies(deliveries, "ReleaseDate", "genres").select(
        posexplode_outer(genre_ids()).alias("place", "genre_id"),
        release_year().alias("release_year"),
        "Budget",
        "Revenue",
    )
    is_first_genre = (coalesce("place", lit(0)) == 0).alias("first")
    partial_totals = movie_genres.groupBy(
        "genre_id", "release_year", is_first_genre
    ).agg(
        count("*").alias("movies"),
        F.sum("Budget").alias("budget_sum"),
        total(positive_or_null("Revenue")).alias("revenue_sum"),
    )

    def sum_measure(name: str) -> Column:
        deduped_sum = F.sum(when(col("first"), col(name)))
        return (
            when(grouping("genre_id") == 1, deduped_sum)
            .otherwise(F.sum(name))
            .alias(name)
        )

    level = lit(["genre_year", "genre", "year", "all"])[grouping_id().cast("int")]
    measures = ("movies", "budget_sum", "revenue_sum")
    return (
        partial_totals.cube("genre_id", "release_year")
        .agg(level.alias("level"), *map(sum_measure, measures))
        .select("level", "genre_id", "release_year", *measures)
    )


def most_profitable(deliveries: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` most profitable movies per genre, breaking ties by ascending Id."""
    profits = movies_with_revenue(deliveries, "Title", "genres").select(
        explode(genre_ids()).alias("genre_id"),
        "Id",
        "Title",
        (col("Revenue") - col("Budget")).alias("profit"),
    )
    top_movies = top_per_group(profits, ["genre_id"], [desc("profit"), "Id"], top_n)
    return top_movies.select("genre_id", "place", "Id", "Title", "profit")


def genre_combinations(deliveries: DataFrame, min_percent: int = 1) -> DataFrame:
    """Find genre itemsets that occur in at least two movies and `min_percent` of those with genres.

    `lift` is the ratio of an itemset's support to its expected support if the genres were
    independent. Parallel FP-growth compresses identical baskets into prefix trees before the
    shuffle, and never enumerates the subsets of a single large basket.
    """
    baskets = get_latest_records(deliveries, "genres").select(
        genre_ids().alias("items")
    )
    baskets = stage(baskets.filter(size("items") > 0)).rows
    movie_count = baskets.count()
    min_count = max(2, -(-movie_count * min_percent // 100))
    # Spark computes ceil(minSupport * count), so subtract 0.5 to get exactly min_count back.
    model = FPGrowth(minSupport=min(1.0, (min_count - 0.5) / max(movie_count, 1))).fit(
        baskets
    )
    itemsets = stage(model.freqItemsets.filter(col("freq") >= min_count)).rows

    support = col("freq") / max(movie_count, 1)
    genre_support = itemsets.filter(size("items") == 1).select(
        col("items")[0].alias("genre"), support.alias("share")
    )
    exploded = lookup(
        itemsets.withColumn("genre", explode("items")), genre_support, "genre"
    )
    return (
        exploded.groupBy("items", "freq")
        .agg(product("share").alias("expected"))
        .select(
            array_join(sort_array("items").cast("array<string>"), ",").alias(
                "genre_ids"
            ),
            size("items").alias("set_size"),
            col("freq").alias("movies"),
            (support / col("expected")).alias("lift"),
        )
    )
