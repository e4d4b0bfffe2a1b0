"""Test the generic operators against brute force on their small- and large-input code paths."""

import random
import statistics
from collections import defaultdict
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, nullif, spark_partition_id, when

from refinery.operators import bloom
from refinery.operators.chunks import CHUNK, MAX_BOUNDARIES, Chunking
from refinery.operators.components import connected_components
from refinery.operators.lookup import lookup, matching, split_by_keys
from refinery.operators.medians import median_bounds
from refinery.operators.merge import merge_by_record, upsert
from refinery.operators.ordered import (
    collapse_runs,
    with_lag,
    with_row_number,
    with_running_aggregate,
)
from refinery.operators.ranking import most_frequent, top_per_group
from refinery.operators.trimming import trim_outliers
from refinery.session import TASK_ROWS, settings
from tests.odd_data import movie
from tests.support import assert_same_rows, make_df, collect_tuples


def make_skewed_rows(size: int = 300) -> list[tuple]:
    """Build (key, unique position, value) rows. Key 0 and null each get about a third of them."""
    rng = random.Random(1)
    positions = rng.sample(range(-1000, 1000), size)
    return [
        (rng.choice([0, None, rng.randrange(30)]), pos, rng.randrange(50))
        for pos in positions
    ]


@pytest.fixture
def skewed(spark):
    return spark.createDataFrame(make_skewed_rows(), "key int, place int, value int")


@pytest.fixture
def groups():
    rows_by_key = defaultdict(list)
    for key, pos, value in sorted(make_skewed_rows(), key=lambda row: row[1]):
        rows_by_key[key].append((pos, value))
    return rows_by_key


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so tests can inspect the row distribution across tasks."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def max_partition_size(df) -> int:
    return max(
        count for _, count in collect_tuples(df.groupBy(spark_partition_id()).count())
    )


def test_lookup_is_a_left_join_that_keeps_every_row(spark, skewed, either_size):
    names = {key: f"name {key}" for key in range(0, 40, 2)}
    lookup_df = spark.createDataFrame(
        [*names.items(), (None, "nobody")], "key int, name string"
    )
    joined_df = lookup(skewed, lookup_df, "key", only=nullif("value", lit(7)) < 40)
    expected = [
        (key, pos, value, names.get(key) if value < 40 and value != 7 else None)
        for key, pos, value in make_skewed_rows()
    ]
    assert_same_rows(joined_df.select("key", "place", "value", "name"), expected)


@pytest.mark.parametrize("hot", [1, None])
def test_lookup_distributes_hot_key_across_partitions(
    spark, as_if_large, uncoalesced, hot
):
    key = when(col("id") > 0, lit(hot)).otherwise(1)
    df = spark.range(0, 1000, 1, 16).select(key.cast("bigint").alias("id"))
    joined_df = lookup(df, spark.range(50).withColumn("name", col("id") * 2), "id")
    assert max_partition_size(joined_df.filter("name IS NULL OR name = 2")) < 500


def test_split_by_keys_separates_matched_and_unmatched_rows(spark, skewed, either_size):
    keys_df = spark.createDataFrame(
        [(0, "x"), (3, "y"), (None, "z")], "key int, value string"
    )
    matched_df, unmatched_df = split_by_keys(skewed, keys_df, "key")
    assert_same_rows(
        matched_df, [row for row in make_skewed_rows() if row[0] in (0, 3)]
    )
    assert_same_rows(
        unmatched_df, [row for row in make_skewed_rows() if row[0] not in (0, 3)]
    )


def chunk_sizes(chunked_df) -> list[int]:
    return [row[-1] for row in collect_tuples(chunked_df.groupBy("key", CHUNK).count())]


def test_chunking_splits_only_large_groups_into_balanced_chunks(spark):
    df = spark.range(30_000).select(
        when(col("id") % 3 > 0, col("id")).alias("key"), "id"
    )
    with settings(spark, {TASK_ROWS: 1000}):
        assert not Chunking(df.dropna(), ["key"], ["id"]).has_cuts
        assert max(chunk_sizes(Chunking(df, ["key"], ["id"]).separate())) < 2000


def test_heavily_repeated_row_is_deduplicated_before_shuffle(spark):
    df = spark.range(30_000).select(
        lit(1).alias("key"), least("id", lit(99)).alias("id")
    )
    with settings(spark, {TASK_ROWS: 1000}):
        assert sorted(chunk_sizes(Chunking(df, ["key"], ["id"]).overlapping())) == [
            1,
            100,
        ]


def test_chunk_size_grows_when_max_boundaries_is_reached(spark):
    df = spark.range(3 * MAX_BOUNDARIES).selectExpr(
        "1 AS key", "id", "id div 5 AS fifth"
    )
    with settings(spark, {TASK_ROWS: 1}):
        assert max(chunk_sizes(Chunking(df, ["key"], ["id"]).separate())) == 3
        runs_df = collapse_runs(df, ["key"], ["id"], "fifth").select(
            "id", "run", "length"
        )
        starts = range(0, 3 * MAX_BOUNDARIES, 5)
        assert_same_rows(
            runs_df, [(pos, pos // 5 + 1, min(5, starts.stop - pos)) for pos in starts]
        )


def test_collapse_runs_spans_chunks_and_ignores_duplicates(skewed, groups, either_size):
    expected = []
    for key, rows in groups.items():
        runs = [[*run] for _, run in groupby(rows, key=lambda row: row[1] < 3)]
        for run_number, (run, next_run) in enumerate(zip(runs, [*runs[1:], None]), 1):
            expected.append(
                (key, run[0][0], run_number, len(run), next_run and next_run[0][0])
            )

    rows = skewed.union(skewed.filter("place % 3 = 0")).withColumn(
        "rare", col("value") < 3
    )
    runs = collapse_runs(rows, ["key"], ["place"], "rare")
    assert_same_rows(
        runs.select("key", "place", "run", "length", "following.place"), expected
    )


def test_lag_spans_chunks(skewed, groups, either_size):
    expected = [
        (key, pos, value, previous)
        for key, rows in groups.items()
        for (pos, value), previous in zip(rows, [None, *[value for _, value in rows]])
    ]
    for df in (skewed, skewed.union(skewed)):
        assert_same_rows(
            with_lag(df, ["key"], ["place"], col("value"), "old"), expected
        )


def test_running_sum_spans_chunks(skewed, groups, either_size):
    expected = [
        (key, pos, value, running_sum, sum(value for _, value in rows))
        for key, rows in groups.items()
        for (pos, value), running_sum in zip(
            rows, accumulate(value for _, value in rows)
        )
    ]
    result_df = with_running_aggregate(
        skewed, ["key"], ["place"], F.sum, "value", "so_far", overall="total"
    )
    assert_same_rows(result_df, expected)


def test_global_row_number_is_computed_across_partitions(
    spark, as_if_large, uncoalesced
):
    numbered_df = with_row_number(spark.range(1000), ["id"], "number", start=5)
    assert_same_rows(numbered_df, [(i, i + 5) for i in range(1000)])
    assert max_partition_size(numbered_df.filter("number >= 0")) < 400


def test_median_bounds_match_exact_low_and_high_medians(skewed, groups, either_size):
    expected = [
        (key, statistics.median_low(values), statistics.median_high(values))
        for key, rows in groups.items()
        for values in [[value for _, value in rows]]
    ]
    assert_same_rows(median_bounds(skewed, ["key"], "value"), expected)


def test_top_per_group_returns_top_n_rows(skewed, groups):
    top_df = top_per_group(skewed.withColumnRenamed("place", "at"), ["key"], ["at"], 3)
    expected = [
        (key, *row, rank)
        for key, rows in groups.items()
        for rank, row in enumerate(rows[:3], 1)
    ]
    assert_same_rows(top_df, expected)
    with pytest.raises(ValueError, match="one task"):
        top_per_group(skewed, ["key"], ["value"], 10**6)


def test_most_frequent_breaks_ties_by_smallest_value(skewed, groups):
    expected = [
        (key, min(statistics.multimode(values)), len(set(values)))
        for key, rows in groups.items()
        for values in [[value for _, value in rows]]
    ]
    assert_same_rows(most_frequent(skewed, "key", "value"), expected)


def make_status_df(spark, *rows):
    marks = [{"movies": record, "status": status} for record, status in rows]
    return make_df(spark, "status_marks", marks).select("movies", "status")


def test_merge_updates_only_matching_records(spark, either_size):
    base = movie()
    retitled = movie(Title="x")
    unmatched = movie(Id=9)
    target_df = make_status_df(
        spark, (base, "new"), (base, "held"), (retitled, "new"), (None, "new")
    )
    source_df = make_status_df(
        spark, (base, "a"), (base, "a"), (None, "b"), (unmatched, "c"), (unmatched, "d")
    )
    expected = [(base, "a"), (base, "a"), (retitled, "new"), (None, "new")]
    assert_same_rows(merge_by_record(target_df, source_df, ["status"]), expected)


def test_merge_fails_on_conflicting_source_rows(spark):
    source_df = make_status_df(spark, (movie(), "a"), (movie(), "b"))
    with pytest.raises(Exception, match="ambiguous merge"):
        merge_by_record(
            make_status_df(spark, (movie(), "new")), source_df, ["status"]
        ).collect()


def test_upsert_updates_and_inserts(spark):
    target_df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, name string")
    changes_df = spark.createDataFrame([(2, "B"), (3, "C")], "id int, name string")
    assert_same_rows(
        upsert(target_df, changes_df, ["id"]), [(1, "a"), (2, "B"), (3, "C")]
    )


def test_connected_components_handles_long_chains(spark, either_size):
    chain = random.Random(2).sample(range(1000), 60)
    star = range(2000, 2030)
    pair = (-(2**63), 2**63 - 1)
    edges = [
        *zip(chain, chain[1:]),
        *[(2000, node) for node in star],
        pair,
        pair[::-1],
        (7, None),
    ]
    members = defaultdict(set)
    for node, component in collect_tuples(
        connected_components(spark.createDataFrame(edges, "a long, b long"))
    ):
        members[component].add(node)
    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, [chain, star, pair])
    )


def test_trim_outliers_iterates_until_convergence(spark, either_size):
    values = {
        "exactly three sigmas": [100] * 9 + [200],
        "just beyond": [100] * 10 + [200],
        "constant": [2**31 - 1] * 4,
        None: [*range(90, 110), 6000, 360_000, 2**31 - 1],
    }
    rows = [(key, value) for key, group in values.items() for value in group]
    trimmed_df = trim_outliers(
        spark.createDataFrame(rows, "key string, value int"), "key", "value"
    )
    outliers = [("just beyond", 200), (None, 6000), (None, 360_000), (None, 2**31 - 1)]
    assert_same_rows(trimmed_df.filter("NOT kept").select("key", "value"), outliers)
    assert trimmed_df.agg(F.sum("count")).first()[0] == len(rows)


def test_bloom_join_prefilters_most_unmatched_rows(spark, as_if_large, monkeypatch):
    def matching_spy(df, *args):
        join_input_counts.append(df.count())
        return matching(df, *args)

    join_input_counts = []
    monkeypatch.setattr(bloom, "matching", matching_spy)
    df = spark.range(5000).selectExpr("int(nullif(id, 0)) AS key")
    entries = [(key, copy) for key in range(100, 5000, 100) for copy in "ab"]
    lookup_df = spark.createDataFrame(
        [*entries, (None, "a"), (-1, "a")], "key long, copy string"
    )
    assert_same_rows(bloom.bloom_inner_join(df, lookup_df, "key"), entries)
    assert sum(join_input_counts) < 100
