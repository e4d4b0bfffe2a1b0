"""Test record identity, the data quality rule and repair logic on handwritten records."""

from datetime import UTC, date, datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from refinery import session
from refinery.functions.identity import record_fingerprint, record_key
from refinery.operators.records import (
    clean_or_repaired,
    flatten,
    repair,
    split_by_rule,
    add_ingest_metadata,
)
from refinery.plans.lookups import genre_lookup, language_lookup
from refinery.schema import BRONZE_COLUMNS, RECORD_SCHEMA
from tests import plain_files, plain_records
from tests.odd_data import movie
from tests.support import assert_same_rows, make_df, collect_tuples

DRAMA = {"id": 1, "name": "Drama"}
COMEDY = {"id": 2, "name": "Comedy"}


def records(spark, *movies):
    return make_df(
        spark, "movie_raw", [{"movies": record} for record in movies]
    ).select("movies")


def keys(df):
    return [key for (key,) in collect_tuples(df.select(record_key(df)))]


def test_distinct_records_have_distinct_keys(spark):
    variants = [
        *[None, dict.fromkeys(RECORD_SCHEMA.names), movie()],
        *[movie(Title=text) for text in ("", " ", "null", "a", "A", "\xe9", "e\u0301")],
        *[
            movie(Overview="a"),
            movie(Title="a", Overview="b"),
            movie(Title='a","Overview":"b'),
        ],
        *[movie(Price=0.1 + 0.2), movie(Price=0.3), movie(Revenue=0.3)],
        *[
            movie(genres=genres)
            for genres in ([], [None], [{"id": None, "name": None}], [DRAMA])
        ],
        *[
            movie(genres=genres)
            for genres in ([DRAMA, DRAMA], [DRAMA, COMEDY], [COMEDY, DRAMA])
        ],
    ]
    assert len(set(keys(records(spark, *variants)))) == len(variants)


def test_fingerprint_distinguishes_which_field_is_null(spark):
    variants = [movie(), movie(Title="a"), movie(Overview="a"), movie(genres=[])]
    variants += [movie(genres=[None]), movie(Price=0.0), movie(Revenue=0.0)]
    df = records(spark, *variants, movie(Price=-0.0), None)
    fingerprints = collect_tuples(df.select(record_fingerprint(df)))
    assert len(set(fingerprints[:-1])) == len(variants)
    assert fingerprints[-1] == (None,)


def test_record_key_normalizes_negative_zero_in_nested_fields(spark):
    df = spark.sql(
        "SELECT named_struct('a.`b', zero, 'list', array(named_struct('x', zero))) AS movies "
        "FROM VALUES (0.0D), (-0.0D) AS zeros(zero)"
    )
    assert len(set(keys(df))) == 1


def test_record_key_is_independent_of_session_config(spark):
    df = records(spark, movie())
    default_keys = keys(df)
    with session.settings(spark, {"spark.sql.jsonGenerator.ignoreNullFields": "false"}):
        assert keys(df) == default_keys


def test_ingest_metadata_uses_utc_date(spark):
    ingest_time = datetime(2024, 2, 29, 23, 59, tzinfo=UTC)
    df = add_ingest_metadata(records(spark, None), at=lit(ingest_time))
    assert tuple(df.columns) == BRONZE_COLUMNS
    assert collect_tuples(df) == [
        (None, "local_json_files", ingest_time, "new", date(2024, 2, 29))
    ]


def test_flatten_keeps_records_that_differ_only_in_dropped_fields(spark):
    df = records(
        spark, movie(), movie(), movie(Title="x"), movie(Id=2**31, RunTime=2**31)
    )
    in_range_rows = [(1, 100), (1, 100)]
    assert_same_rows(
        flatten(df).select("movie_id", "RunTime"), [*in_range_rows, (None, None)]
    )
    untyped_df = flatten(df, typed=False).select("movie_id", "RunTime")
    assert_same_rows(untyped_df, [*in_range_rows, (None, 2**31)])


def test_quality_rule_handles_boundary_values_and_nulls(spark):
    expected = {
        "clean": [(100, 2e6), (1, 1e6)],
        "quarantined": [
            (0, 2e6),
            (-90, 2e6),
            (100, 999999.99),
            (None, 5.0),
            (-1, None),
        ],
        "undecided": [(None, 2e6), (100, None), (None, None)],
    }
    pairs = [pair for rows in expected.values() for pair in rows]
    split = split_by_rule(spark.createDataFrame(pairs, "RunTime int, Budget double"))
    for outcome, df in split._asdict().items():
        assert_same_rows(df, expected[outcome])


def test_repair_overwrites_valid_budgets_unless_only_failing_is_set(spark):
    pairs = [(-5, 2e8), (0, 5.0), (None, None), (-(2**31), 5.0), (-(2**63), 5.0)]
    df = spark.createDataFrame(pairs, "RunTime bigint, Budget double")
    assert collect_tuples(repair(df)) == [(5, 1e6), (0, 1e6), *[(None, 1e6)] * 3]
    expected_only_failing = [(5, 2e8), (0, 1e6), (None, None), *[(None, 1e6)] * 2]
    assert collect_tuples(repair(df, only_failing=True)) == expected_only_failing


def test_lookups_are_case_and_whitespace_sensitive(spark):
    genres = [DRAMA, DRAMA, None, {"id": 1, "name": "drama"}, {"id": 3, "name": " "}]
    genres += [
        {"id": 2, "name": ""},
        {"id": 2, "name": None},
        {"id": None, "name": "X"},
    ]
    language_records = [
        movie(OriginalLanguage=code) for code in ("en", "en", "EN", "", "en ")
    ]
    df = records(spark, None, movie(genres=genres), movie(genres=[]), *language_records)
    assert_same_rows(genre_lookup(df), [(1, "Drama"), (1, "drama"), (3, " ")])
    assert_same_rows(language_lookup(df), enumerate(["", "EN", "en", "en "]))

    nondeterministic_df = language_lookup(df, reproducible=False)
    assert nondeterministic_df.columns == ["id", "Originallanguage"]
    assert len(dict(collect_tuples(nondeterministic_df))) == 4


MOVIES = st.builds(
    movie,
    Id=st.none() | st.integers(-(2**33), 2**33),
    RunTime=st.none() | st.integers(-2, 2) | st.integers(-(2**63), 2**63 - 1),
    Budget=st.none() | st.floats(999_999, 1_000_001) | st.floats(-1e12, 1e12),
)


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(MOVIES, min_size=10, max_size=40))
def test_silver_rows_match_reference_implementation(spark, movies):
    distinct_records = plain_records.distinct([{"movies": record} for record in movies])
    df = clean_or_repaired(flatten(records(spark, *movies, *movies)))
    assert_same_rows(
        df.drop("movies", "repaired"), plain_files.silver_rows(distinct_records)
    )
