"""Test queries with no SQL equivalent against brute-force results or their accuracy bounds."""

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from refinery.plans import estimates as plans
from refinery.queries import estimates, gold, history
from refinery.schema import MEASURES
from refinery.sources.datasets import read_dataset
from tests import plain_records as plain
from tests.odd_data import START, movie, write_folder
from tests.support import assert_same_rows, collect_dicts, read_rows, collect_tuples


@pytest.fixture
def deliveries(data_dir):
    return read_rows(data_dir, "movie_raw")


@pytest.fixture
def latest(deliveries):
    return plain.latest(deliveries)


@pytest.fixture
def points(latest):
    """Return log budget, revenue and runtime for each clean movie with positive revenue."""
    return {
        movie_id: np.log([record["Budget"], record["Revenue"], record["RunTime"]])
        for movie_id, record in latest.items()
        if plain.verdict(record) == "clean" and (record["Revenue"] or 0) > 0
    }


def test_distinct_counts_are_within_five_percent(spark, data_dir, deliveries):
    periods = defaultdict(list)
    for row in deliveries:
        day = row["arrived_at"].date()
        for period in [("day", day), ("month", day.replace(day=1)), ("all", None)]:
            periods[period].append(row["movies"])

    result = collect_tuples(estimates.approx_distinct_movies(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in result], [(*p, len(r)) for p, r in periods.items()]
    )
    for level, start, _, movie_count, record_count in result:
        records = [record for record in periods[level, start] if record]
        ids = {record["Id"] for record in records} - {None}
        identities = {*map(plain.identity, records)}
        assert movie_count == pytest.approx(len(ids), rel=0.05, abs=2)
        assert record_count == pytest.approx(len(identities), rel=0.05, abs=2)


def test_quantiles_are_observed_values_within_half_percent_rank_error(
    spark, data_dir, deliveries
):
    groups = defaultdict(list)
    for record in filter(None, [row["movies"] for row in deliveries]):
        for field in MEASURES:
            if record[field] is not None:
                groups[record["OriginalLanguage"], field].append(float(record[field]))

    result = collect_tuples(estimates.approx_field_quantiles(spark, data_dir))
    percentiles = (1, 5, 25, 50, 75, 95, 99)
    expected = [
        (*key, pct, len(values))
        for key, values in groups.items()
        for pct in percentiles
    ]
    assert_same_rows([row[:4] for row in result], expected)
    for language, field, pct, count, estimate in result:
        values = sorted(groups[language, field])
        assert estimate in values
        assert bisect_left(values, estimate) <= (pct / 100 + 0.005) * count
        assert bisect_right(values, estimate) >= (pct / 100 - 0.005) * count


@pytest.mark.parametrize("job", [plans.distinct_volumes, plans.field_quantiles])
def test_multi_stage_sketch_merge_matches_single_stage(
    spark, odd_dir, monkeypatch, job
):
    df = read_dataset(spark, odd_dir, "movie_raw").repartition(6)
    single_stage_rows = collect_tuples(job(df))
    monkeypatch.setattr(plans, "TASKS_PER_MERGE", 2)
    assert_same_rows(job(df), single_stage_rows)


def test_approx_seen_before_has_no_false_negatives(spark, data_dir, deliveries):
    stored_keys = {
        plain.identity(row["movies"]) for row in read_rows(data_dir, "stored_bronze")
    }
    incoming = {
        row["delivery_id"]: row["movies"] for row in deliveries if row["movies"]
    }

    result = collect_tuples(estimates.approx_seen_before(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in result],
        [(n, record["Id"]) for n, record in incoming.items()],
    )
    seen_flags = {
        (plain.identity(incoming[delivery_id]), seen) for delivery_id, _, seen in result
    }
    assert len(seen_flags) == len(dict(seen_flags))
    assert all(seen for key, seen in seen_flags if key in stored_keys)
    new_record_flags = [seen for key, seen in seen_flags if key not in stored_keys]
    assert sum(new_record_flags) <= 0.01 * len(new_record_flags) + 5


def brute_force_clusters(deliveries: list[dict]) -> list[tuple]:
    clusters, first_id_by_key = {}, {}
    for record in plain.distinct(deliveries):
        if record is None or record["Id"] is None:
            continue
        cluster = clusters.setdefault(record["Id"], {record["Id"]})
        title = (record["Title"] or "").strip(" ").lower()
        day = (record["ReleaseDate"] or "")[:10]
        for match_key in filter(
            None, [record["BackdropUrl"], title and day and (title, day)]
        ):
            cluster |= clusters[first_id_by_key.setdefault(match_key, record["Id"])]
            clusters.update(dict.fromkeys(cluster, cluster))
    return [
        (movie_id, min(cluster), len(cluster)) for movie_id, cluster in clusters.items()
    ]


def test_clusters_link_movies_by_backdrop_or_title_and_date(
    spark, data_dir, deliveries
):
    clusters_df = history.duplicate_movie_clusters(spark, data_dir)
    assert_same_rows(clusters_df, brute_force_clusters(deliveries))


def test_large_graph_clusters_match_brute_force(spark, odd_dir, as_if_large):
    clusters_df = history.duplicate_movie_clusters(spark, odd_dir)
    assert_same_rows(clusters_df, brute_force_clusters(read_rows(odd_dir, "movie_raw")))


def test_frequent_itemsets_match_apriori(spark, data_dir, latest):
    baskets = [ids for ids in map(plain.genre_ids, latest.values()) if ids]
    genres, support, level = (
        {genre for ids in baskets for genre in ids},
        {},
        [frozenset()],
    )
    while level:
        candidates = {
            itemset | {genre} for itemset in level for genre in genres - itemset
        }
        counts = {ids: sum(ids <= basket for basket in baskets) for ids in candidates}
        level = [
            ids for ids, count in counts.items() if count >= max(2, len(baskets) / 100)
        ]
        support |= {ids: counts[ids] for ids in level}

    def lift(ids: frozenset) -> float:
        item_frequencies = [support[frozenset([genre])] / len(baskets) for genre in ids]
        return support[ids] / len(baskets) / math.prod(item_frequencies)

    expected = [
        (",".join(map(str, sorted(ids))), len(ids), support[ids], lift(ids))
        for ids in support
    ]
    assert_same_rows(gold.frequent_genre_sets(spark, data_dir), expected)


def test_runtime_bounds_match_exact_sigma_clipping(spark, data_dir):
    groups = defaultdict(list)
    for row in read_rows(data_dir, "stored_silver"):
        if (row["runtime"] or 0) > 0:
            groups[row["originallanguage"]].append(Fraction(row["runtime"]))

    expected = []
    for language, values in groups.items():
        inliers, previous = values, None
        while inliers != previous:
            mean, variance, previous = (
                statistics.mean(inliers),
                statistics.pvariance(inliers),
                inliers,
            )
            inliers = [
                value for value in inliers if (value - mean) ** 2 <= 9 * variance
            ]
        stats = int(min(inliers)), int(max(inliers)), float(mean)
        expected.append((language, len(inliers), len(values) - len(inliers), *stats))
    assert_same_rows(estimates.runtime_outlier_bounds(spark, data_dir), expected)


def expected_split(movie_id: int, unlabeled_split: str | None) -> str:
    return unlabeled_split or ("test" if movie_id % 5 == 0 else "train")


def test_budget_model_beats_revenue_regression_baseline(spark, data_dir, latest):
    result = collect_dicts(estimates.learn_budget_repair(spark, data_dir))
    expected = [
        (
            n,
            record["Budget"],
            expected_split(n, "repair" if (record["Budget"] or 0) < 1e6 else None),
        )
        for n, record in latest.items()
    ]
    assert_same_rows(
        [(row["Id"], row["Budget"], row["split"]) for row in result], expected
    )
    assert all(1e6 <= row["predicted_budget"] < math.inf for row in result)

    def get_log_columns(split: str) -> np.ndarray:
        rows = [row for row in result if row["split"] == split]
        revenues = [
            max(latest[row["Id"]]["Revenue"] or 0, 0) or math.nan for row in rows
        ]
        budgets = [
            [row[name] for row in rows] for name in ("Budget", "predicted_budget")
        ]
        return np.log([revenues, *budgets])

    revenue, budget, _ = get_log_columns("train")
    test_revenue, test_budget, predicted = get_log_columns("test")
    if len(predicted) >= 200:
        has_revenue = ~np.isnan(revenue)
        linear_fit = np.polyval(
            np.polyfit(revenue[has_revenue], budget[has_revenue], 1), test_revenue
        )
        baseline = np.where(np.isnan(test_revenue), budget.mean(), linear_fit)
        assert np.mean((predicted - test_budget) ** 2) < np.mean(
            (baseline - test_budget) ** 2
        )


def test_genre_model_beats_most_frequent_baseline(spark, data_dir, latest):
    genres = {movie_id: plain.genre_ids(record) for movie_id, record in latest.items()}
    splits = {
        n: expected_split(n, None if ids else "missing") for n, ids in genres.items()
    }
    train_counts = Counter(
        genre for n, ids in genres.items() if splits[n] == "train" for genre in ids
    )

    result = collect_tuples(estimates.learn_missing_genres(spark, data_dir))
    assert_same_rows([row[:2] for row in result], splits.items())
    assert all(predicted in train_counts for _, _, predicted in result)
    test_rows = [
        (genres[n], predicted) for n, split, predicted in result if split == "test"
    ]
    if len(test_rows) >= 200:
        [(top_genre, _)] = train_counts.most_common(1)
        gain = statistics.mean(
            (predicted in ids) - (top_genre in ids) for ids, predicted in test_rows
        )
        assert gain >= 0.05


def test_segments_have_low_within_cluster_variance(spark, data_dir, points):
    segments = dict(
        collect_tuples(
            estimates.learn_movie_segments(spark, data_dir).select("Id", "segment")
        )
    )
    assert segments.keys() == points.keys()
    assert set(segments.values()) <= set(range(6))
    assignments = {
        (tuple(points[movie_id]), segment) for movie_id, segment in segments.items()
    }
    assert len(assignments) == len(dict(assignments))

    if len(assignments) >= 100:
        features = np.array([points[n] for n in segments])
        labels = np.array([*segments.values()])
        scaled = (features - features.mean(axis=0)) / features.std(axis=0)
        assert set(labels) == set(range(6))
        centroids = np.array(
            [scaled[labels == segment].mean(axis=0) for segment in range(6)]
        )
        distances = ((scaled[:, None] - centroids) ** 2).sum(axis=2)
        assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
        assert ((scaled - centroids[labels]) ** 2).sum() <= (scaled**2).sum() / 2


def test_scores_are_squared_mahalanobis_distances(spark, data_dir, points):
    expected = []
    if points:
        centred = np.array([*points.values()]) - np.mean([*points.values()], axis=0)
        inverse_cov = np.linalg.inv(np.cov(centred.T, bias=True))
        scores = np.einsum("ij,jk,ik->i", centred, inverse_cov, centred).tolist()
        expected = [
            (movie_id, score, score > 16.27) for movie_id, score in zip(points, scores)
        ]
    assert_same_rows(estimates.score_implausible_movies(spark, data_dir), expected)


def test_models_handle_degenerate_training_data(spark, tmp_path):
    records = [movie(Id=movie_id, Revenue=3e6 * movie_id) for movie_id in (5, 10, 15)]
    rows = [{"delivery_id": r["Id"], "arrived_at": START, "movies": r} for r in records]
    input_dir = write_folder(tmp_path, {"movie_raw": rows})

    def run_query(query) -> set[tuple]:
        return {row[1:] for row in collect_tuples(query(spark, input_dir))}

    assert run_query(estimates.learn_budget_repair) == {(2e6, "test", 1e6)}
    assert run_query(estimates.learn_missing_genres) == {("missing", None)}
    assert run_query(estimates.score_implausible_movies) == {(None, False)}
    assert len(run_query(estimates.learn_movie_segments)) == 3
