"""Models for imputation and outlier detection. All are trained in Spark without sampling."""

import math
from itertools import groupby

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_prepend,
    avg,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    covar_pop,
    exp,
    explode,
    greatest,
    least,
    lit,
    log1p,
    lower,
    max_by,
    pmod,
    posexplode,
    regexp_extract_all,
    size,
    sqrt,
    stddev,
    struct,
    trim,
    when,
    xxhash64,
)

from refinery.functions.fields import (
    genre_ids,
    holds,
    positive_or_null,
    release_year,
    total,
)
from refinery.operators.lookup import lookup, matching
from refinery.operators.records import get_latest_records
from refinery.operators.trimming import trim_outliers
from refinery.plans.gold import movies_with_revenue
from refinery.schema import BUDGET_FLOOR
from refinery.sources.scratch import stage

TRAIN = "train"
HOLDOUT_MODULUS = 5

RIDGE_PENALTY = 1.0
# The effect of a category with this many movies is shrunk to half its mean residual.
CATEGORY_SMOOTHING = 30
# Number of standard errors by which the full budget model must outperform the baseline.
MIN_SIGNIFICANT_GAIN = 3.0
# Feature indices of the missing-revenue flag and log revenue, and a cap that keeps exp() finite.
_NO_TAKINGS, _TAKINGS = 1, 5
_MAX_LOG_VALUE = 700.0

WORD_SMOOTHING = 0.05

# The 99.9th percentile of the chi-squared distribution with three degrees of freedom.
OUTLIER_THRESHOLD = 16.27
_FEATURE_COLUMNS = ("Budget", "Revenue", "RunTime")


def estimate_budgets(deliveries: DataFrame, floor: float = BUDGET_FLOOR) -> DataFrame:
    """Predict a budget for every movie, training on budgets at or above the floor.

    The baseline is a linear regression on log revenue. The full model is a ridge regression that
    adds runtime, price and year, plus an effect for each language and genre. It is used only if it
    significantly outperforms the baseline on a validation fold of a quarter of the training set.
    Predictions are never below the floor.
    """
    fields = (
        "Budget",
        "Revenue",
        "RunTime",
        "Price",
        "ReleaseDate",
        "OriginalLanguage",
        "genres",
    )
    language = concat_ws(":", lit("language"), trim("OriginalLanguage"))
    movies = stage(
        get_latest_records(deliveries, *fields).select(
            "Id",
            "Budget",
            _split(~holds(col("Budget") >= floor), "repair"),
            (pmod(xxhash64("Id"), 4) == 0).alias("validates"),
            array_prepend(_build_budget_features(), 1.0).alias("clues"),
            array_append(genre_ids().cast("array<string>"), language).alias(
                "categories"
            ),
        )
    ).rows
    is_train = col("split") == TRAIN
    is_validation = col("validates")
    target = F.log("Budget")
    gram_by_fold = _compute_gram_matrices(movies.filter(is_train))
    prediction = (
        _fit_revenue_baseline(sum(gram_by_fold.values())) if gram_by_fold else lit(0.0)
    )

    if len(gram_by_fold) == 2:
        xtx = gram_by_fold[False][:-1, :-1]
        xty = gram_by_fold[False][:-1, -1]
        penalty = np.diag([0.0] + [RIDGE_PENALTY] * (len(xty) - 1))
        weights = np.linalg.solve(xtx + penalty, xty).tolist()
        linear = sum(weight * col("clues")[i] for i, weight in enumerate(weights))
        movies = _add_category_effects(
            movies.withColumn("linear", linear), is_train & ~is_validation
        )
        full_prediction = col("linear") + col("level")
        gain = (target - prediction) ** 2 - (target - full_prediction) ** 2
        margin = avg(gain) - MIN_SIGNIFICANT_GAIN * stddev(gain) / sqrt(F.count("*"))
        if (movies.filter(is_train & is_validation).agg(margin).first()[0] or 0) > 0:
            prediction = full_prediction
    budget = greatest(lit(float(floor)), exp(least(prediction, lit(_MAX_LOG_VALUE))))
    return movies.select("Id", "Budget", "split", budget.alias("predicted_budget"))


def _compute_gram_matrices(movies: DataFrame) -> dict[bool, np.ndarray]:
    """Return the Gram matrix of the features, with log budget appended, per `validates` fold."""
    values = array_append("clues", F.log("Budget"))
    cells = (
        movies.select(
            "validates", values.alias("all"), posexplode(values).alias("row", "a")
        )
        .select("validates", "row", "a", posexplode("all").alias("column", "b"))
        .groupBy("validates", "row", "column")
        .agg(F.sum(col("a") * col("b")))
    )
    folds = groupby(sorted(cells.collect()), key=lambda cell: cell.validates)
    sums = {
        fold: np.array([cell[-1] for cell in fold_cells]) for fold, fold_cells in folds
    }
    return {
        fold: flat.reshape(math.isqrt(len(flat)), -1) for fold, flat in sums.items()
    }


def _fit_revenue_baseline(gram: np.ndarray) -> Column:
    """Regress log budget on log revenue (OLS), using the mean log budget if revenue is missing."""
    sums = gram[0] - gram[_NO_TAKINGS]
    revenue_products = gram[_TAKINGS]
    global_mean = lit(gram[0, -1] / gram[0, 0])
    if not sums[0]:
        return global_mean
    mean_x = sums[_TAKINGS] / sums[0]
    mean_y = sums[-1] / sums[0]
    sxx = revenue_products[_TAKINGS] - mean_x * sums[_TAKINGS]
    slope = (
        (revenue_products[-1] - mean_x * sums[-1]) / sxx
        if sxx > 1e-9 * sums[0]
        else 0.0
    )
    prediction = lit(mean_y) + lit(slope) * (col("clues")[_TAKINGS] - lit(mean_x))
    return when(col("clues")[_NO_TAKINGS] == 0, prediction).otherwise(global_mean)


def _add_category_effects(movies: DataFrame, is_train: Column) -> DataFrame:
    """Add `level`, each movie's combined category effect, fitted on the residuals of `linear`.

    Mean residuals are shrunk toward 0, more strongly for rare categories. Effects are stored in a
    DataFrame, so cardinality is not limited. A movie's categories are correlated, so their sum is
    divided by the square root of their count.
    """
    exploded = movies.select("*", explode("categories").alias("category"))
    effect = F.sum(F.log("Budget") - col("linear")) / (
        F.count("*") + CATEGORY_SMOOTHING
    )
    effects = exploded.filter(is_train).groupBy("category").agg(effect.alias("level"))
    per_movie = lookup(exploded.select("Id", "category"), effects, "category").groupBy(
        "Id"
    )
    per_movie = per_movie.agg((total(col("level")) / sqrt(F.count("*"))).alias("level"))
    return stage(movies.join(per_movie, "Id").drop("categories")).rows


def _build_budget_features() -> Column:
    """Build roughly standardised numeric features, with nulls set to 0 and flagged as missing.

    Revenue is the strongest predictor. The other features matter more when it is missing, so each
    gets an interaction term for that case.
    """
    minutes = F.abs(col("RunTime").cast("double"))
    year, price = release_year(), col("Price")
    log_revenue = F.log(positive_or_null("Revenue")) - 17
    other_features = [
        when(minutes.between(20, 400), 5 * F.log(minutes / 100)),
        when(price >= 0, 3 * (log1p(price) - 2)),
        when(year.between(1880, 2100), (year - 2000) / 15),
    ]
    features = [log_revenue, *other_features]
    missing_flags = [feature.isNull().cast("double") for feature in features]
    features += [when(log_revenue.isNull(), feature) for feature in other_features]
    return array(*missing_flags, *[coalesce(feature, lit(0.0)) for feature in features])


def predict_genres(deliveries: DataFrame) -> DataFrame:
    """Predict each movie's most likely genre using naive Bayes on all words in its overview.

    The model is a word-genre co-occurrence table and scoring is a join, so neither the vocabulary
    nor the number of genres is limited. Movies with no known words get the most frequent genre.
    """
    words = regexp_extract_all(lower(coalesce("Overview", lit(""))), lit(r"\p{L}+"), 0)
    movies = stage(
        get_latest_records(deliveries, "Overview", "genres").select(
            "Id",
            _split(size(genre_ids()) == 0, "missing"),
            genre_ids().alias("genre_ids"),
            array_distinct(words).alias("words"),
        )
    ).rows
    # Scoring fans out each row by word and genre, so repartition even if the input is small.
    num_partitions = int(movies.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    movies = movies.repartition(num_partitions, "Id")
    word = explode("words").alias("word")
    share = 1 / size("genre_ids")

    # Split the weight of each movie and its words equally among its genres.
    train_df = movies.filter(col("split") == TRAIN).withColumn(
        "genre", explode("genre_ids")
    )
    counts = (
        train_df.select("*", word)
        .groupBy("word", "genre")
        .agg(F.sum(share).alias("uses"))
    )
    weight = log1p(col("uses") / WORD_SMOOTHING).alias("weight")
    weights = stage(counts.select("word", "genre", weight))
    vocab_size = weights.rows.agg(count_distinct("word")).first()[0]
    genre_stats = stage(
        train_df.groupBy("genre").agg(
            F.log(F.sum(share)).alias("prior"),
            F.log(F.sum(share * size("words")) + WORD_SMOOTHING * vocab_size).alias(
                "word_cost"
            ),
        )
    )
    default_genre = genre_stats.rows.agg(
        max_by("genre", struct("prior", "genre"))
    ).first()[0]

    word_scores = (
        matching(
            movies.select("Id", size("words").alias("n_words"), word), weights, "word"
        )
        .groupBy("Id", "n_words", "genre")
        .agg(F.sum("weight").alias("evidence"))
    )
    score = col("prior") + col("evidence") - col("n_words") * col("word_cost")
    scored = lookup(word_scores, genre_stats, "genre")
    top_genres = scored.groupBy("Id").agg(max_by("genre", score).alias("genre"))
    prediction = (
        coalesce("genre", lit(default_genre)).cast("bigint").alias("suggested_genre_id")
    )
    return movies.join(top_genres, "Id", "left").select("Id", "split", prediction)


def segment_movies(deliveries: DataFrame, num_segments: int = 6) -> DataFrame:
    """Cluster movies with revenue using k-means on standardised log budget, revenue and runtime."""
    movies = stage(movies_with_revenue(deliveries)).rows
    count, features, _ = _standardise_features(movies)
    if count:
        movies = movies.withColumn("features", array_to_vector(array(*features)))
        movies = (
            KMeans(k=num_segments, seed=0, tol=0.01, maxIter=50)
            .fit(movies)
            .transform(movies)
        )
    segment = col("prediction") if count else lit(0)
    return movies.select(
        "Id", "Budget", "Revenue", col("RunTime").cast("int"), segment.alias("segment")
    )


def compute_outlier_scores(deliveries: DataFrame) -> DataFrame:
    """Compute an outlier score from budget, revenue and runtime for each movie with revenue.

    The score is the squared Mahalanobis distance of the log features. It is null if any feature is
    constant or collinear with the others.
    """
    movies = stage(movies_with_revenue(deliveries)).rows
    _, features, correlation = _standardise_features(movies)
    score = lit(None).cast("double")
    if np.linalg.eigvalsh(correlation)[0] > 1e-12:
        whitening = np.linalg.inv(np.linalg.cholesky(correlation)).tolist()
        score = sum(
            sum(w * z for w, z in zip(weights, features)) ** 2 for weights in whitening
        )
    scored = movies.select("Id", score.alias("score"))
    return scored.withColumn("implausible", holds(col("score") > OUTLIER_THRESHOLD))


def compute_runtime_bounds(silver: DataFrame) -> DataFrame:
    """Summarise positive runtimes per language after iterative three-sigma trimming."""
    trimmed = trim_outliers(
        silver.filter(col("RunTime") > 0), "OriginalLanguage", "RunTime"
    )
    count = col("count")
    runtime = when(col("kept"), col("RunTime"))
    inlier_count = F.sum(when(col("kept"), count))
    return trimmed.groupBy("OriginalLanguage").agg(
        inlier_count.alias("kept"),
        (F.sum(count) - inlier_count).alias("dropped"),
        F.min(runtime).alias("min_runtime"),
        F.max(runtime).alias("max_runtime"),
        (F.sum(runtime * count.cast("double")) / inlier_count).alias("mean_runtime"),
    )


def _standardise_features(movies: DataFrame) -> tuple[int, list[Column], np.ndarray]:
    """Return the row count, the standardised log features and their correlation matrix."""
    logs = [F.log(name) for name in _FEATURE_COLUMNS]
    count, means, covariance = movies.agg(
        F.count("*"),
        array(*map(avg, logs)),
        array(*[array(*[covar_pop(a, b) for b in logs]) for a in logs]),
    ).first()
    covariance = np.nan_to_num(np.array(covariance, dtype=float))
    # Floating-point error can give a constant column a tiny non-zero variance.
    scales = [
        variance**-0.5 if variance > 1e-24 else 0.0
        for variance in covariance.diagonal()
    ]
    features = [
        (log - (mean or 0.0)) * scale for log, mean, scale in zip(logs, means, scales)
    ]
    return count, features, covariance * np.outer(scales, scales)


def _split(is_unlabelled: Column, split_name: str) -> Column:
    """Assign unlabelled movies to `split_name`; of the rest, hold out every fifth Id as test."""
    is_holdout = col("Id") % HOLDOUT_MODULUS == 0
    return (
        when(is_unlabelled, split_name)
        .when(is_holdout, "test")
        .otherwise(TRAIN)
        .alias("split")
    )
