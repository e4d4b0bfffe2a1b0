"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql.functions import lit

from refinery.operators import lookup as lookups
from refinery.operators.lookup import lookup
from refinery.operators.merge import merge_by_record
from refinery.operators.records import flatten, get_latest_records, filter_by_status
from refinery.plans.gold import most_profitable
from refinery.plans.history import field_changes, version_history
from refinery.plans.lookups import genre_lookup, languages
from refinery.plans.statuses import (
    advance_status,
    status_after_load,
    get_latest_marks,
    with_marks,
)
from refinery.schema import NEW
from refinery.session import BROADCAST_BYTES, settings
from refinery.sources.datasets import read_dataset
from tests.odd_data import movie
from tests.support import assert_same_rows, make_df, get_query_plan


@pytest.fixture
def bronze(spark, odd_dir):
    return read_dataset(spark, odd_dir, "stored_bronze")


@pytest.fixture
def deliveries(spark, odd_dir):
    return read_dataset(spark, odd_dir, "movie_raw")


def shuffled_columns(plan: str) -> list[str]:
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)


def test_status_filter_is_pushed_down(bronze, capsys):
    assert "EqualTo(status,new)" in get_query_plan(
        filter_by_status(bronze, NEW), capsys
    )


def test_lookups_prune_nested_schema_to_one_field(bronze, capsys):
    language_schema = "ReadSchema: struct<movies:struct<OriginalLanguage:string>>"
    genres_schema = (
        "ReadSchema: struct<movies:struct<genres:array<struct<id:bigint,name:string>>>>"
    )
    assert language_schema in get_query_plan(languages(bronze), capsys)
    assert genres_schema in get_query_plan(genre_lookup(bronze), capsys)


def test_latest_records_use_schema_pruning_and_partial_aggregation(deliveries, capsys):
    plan = get_query_plan(get_latest_records(deliveries, "Budget"), capsys)
    assert "movies:struct<Id:bigint,Budget:double>" in plan
    assert "partial_max_by" in plan


def test_flatten_shuffles_keys_instead_of_records(bronze, capsys):
    [columns] = shuffled_columns(get_query_plan(flatten(bronze).drop("movies"), capsys))
    assert "record_key" in columns and "movies" not in columns


def test_status_merge_does_not_shuffle_bronze(bronze, capsys):
    for unique in (True, False):
        plan = get_query_plan(
            advance_status(bronze, NEW, status_after_load(), unique), capsys
        )
        assert shuffled_columns(plan) == []
        assert ("Join" in plan) != unique


@pytest.mark.parametrize("marked", [True, False], ids=["marks", "set_status"])
def test_large_merge_does_not_shuffle_unmatched_rows(
    spark, as_if_large, monkeypatch, marked
):
    def salted_join_spy(df, lookup_df):
        shuffled_counts.append(df.count())
        return salted_join(df, lookup_df)

    shuffled_counts = []
    salted_join = lookups._salted_join
    monkeypatch.setattr(lookups, "_salted_join", salted_join_spy)
    rows = [{"movies": movie(Id=movie_id), "status": "new"} for movie_id in range(2000)]
    bronze_df = make_df(spark, "stored_bronze", rows)
    marks_df = make_df(spark, "status_marks", rows[:100])
    marks_df = marks_df.withColumn("status", lit("loaded"))
    if marked:
        merged_df = with_marks(bronze_df, get_latest_marks(marks_df))
    else:
        merged_df = merge_by_record(bronze_df, marks_df, ["status"])
    assert_same_rows(
        merged_df.groupBy("status").count(), [("loaded", 100), ("new", 1900)]
    )
    assert 100 <= sum(shuffled_counts) < 120


@pytest.mark.parametrize("job", [version_history, field_changes])
def test_history_uses_single_shuffle(deliveries, capsys, job):
    assert len(shuffled_columns(get_query_plan(job(deliveries), capsys))) == 1


def test_top_movies_are_limited_before_the_shuffle(deliveries, capsys):
    assert re.search(
        r"row_number\(\), 10, Partial",
        get_query_plan(most_profitable(deliveries), capsys),
    )


def test_lookup_broadcasts_only_below_size_threshold(spark, capsys):
    df = spark.range(100)
    lookup_df = spark.range(50).withColumn("name", lit("x"))
    assert "SortMergeJoin" not in get_query_plan(lookup(df, lookup_df, "id"), capsys)
    with settings(
        spark, {BROADCAST_BYTES: 100, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        assert "SortMergeJoin" in get_query_plan(lookup(df, lookup_df, "id"), capsys)
