"""Check that every query with a reference SQL statement matches the DuckDB result."""

import sys

import pytest

from refinery.cli import discover_queries
from tests.support import assert_same_rows, run_sql

QUERIES = discover_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}

# These queries choose between two execution plans based on input size.
SIZE_DEPENDENT = [
    "extend_language_lookup",
    "fill_blank_genre_names",
    "fill_undecided_from_medians",
    "gold_language_summary",
    "movie_field_changes",
    "movie_genre_bridge",
    "movie_version_history",
    "repair_from_clean_versions",
    "resume_load_after_stop",
    "select_landing_files",
    "silver_with_language_id",
    "stream_time_to_first_mark",
    "upsert_silver_by_movie",
    "validate_silver",
]


def assert_matches_sql(spark, name, data_dir):
    actual = QUERIES[name](spark, data_dir).toArrow()
    expected = run_sql(data_dir, STATEMENTS[name])
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql(spark, data_dir, name):
    assert_matches_sql(spark, name, data_dir)


@pytest.mark.parametrize("name", SIZE_DEPENDENT)
def test_large_input_plan_matches_sql(spark, odd_dir, as_if_large, name):
    assert_matches_sql(spark, name, odd_dir)
