"""Small test cases with manually calculated expected results."""

import math
import random
from datetime import timedelta

import numpy as np
import pytest

from refinery.plans.increment import load_increment
from refinery.plans.load import SilverLoad
from refinery.plans.quarantine import (
    release_undecided,
    repair_and_recheck,
    repair_from_versions,
)
from refinery.plans.silver import requeue_lost
from refinery.plans.zone_checks import reconcile
from refinery.queries import audits, estimates, gold, history
from refinery.sources.datasets import create_sandbox_zones
from tests.odd_data import START, movie, silver_row, write_folder
from tests.support import assert_same_rows, make_df, collect_tuples

DAY = START.date()


@pytest.fixture
def folder(tmp_path):
    return lambda **tables: write_folder(tmp_path, tables)


def held(status: str, *records: dict | None) -> list[dict]:
    metadata = {
        "datasource": "files",
        "ingesttime": START,
        "ingestdate": DAY,
        "status": status,
    }
    return [metadata | {"movies": record} for record in records]


def make_deliveries(
    records: list[dict | None], day_offsets: list[float] | None = None, **common_fields
) -> list[dict]:
    """Build one delivery per record in export order, arriving `day_offsets` days after START."""
    common_fields["exported_at"] = START
    return [
        {"delivery_id": n, "arrived_at": START + timedelta(day), "movies": record}
        | common_fields
        for n, (record, day) in enumerate(
            zip(records, day_offsets or [0] * len(records))
        )
    ]


def test_requeue_accounts_for_duplicate_silver_rows(spark, folder, either_size):
    title_variants = [movie(Title=title) for title in "abc"]
    other_records = [movie(Id=2), None, movie(Id=3, Budget=None)]
    tables = {
        "stored_bronze": held(
            "loaded", *title_variants, title_variants[0], *other_records
        ),
        "stored_silver": [
            silver_row(record) for record in (title_variants[0], movie(Id=2))
        ],
    }
    zones = create_sandbox_zones(spark, folder(**tables), "bronze", "silver")
    requeued_df = (
        requeue_lost(zones).filter("status = 'new'").select("movies").distinct()
    )
    assert collect_tuples(requeued_df.select("movies.Id")) == [(1,), (1,)]
    SilverLoad(zones, silver_mode="append").run()
    assert reconcile(zones.bronze.read(), zones.silver.read()).isEmpty()


@pytest.mark.parametrize(
    "mend", [repair_and_recheck, repair_from_versions, release_undecided]
)
def test_requeue_skips_repaired_records(spark, folder, mend):
    rows = held("loaded", movie(Budget=7e6), movie(Id=2, RunTime=-5))
    rows += held("quarantined", movie(RunTime=-90, Budget=5e7)) + held(
        "new", movie(Budget=None)
    )
    input_dir = folder(
        stored_bronze=rows, stored_silver=[silver_row(movie(Budget=7e6))]
    )
    zones = create_sandbox_zones(spark, input_dir, "bronze", "silver")
    mend(zones)
    assert zones.silver.read().count() == 2
    before_df = zones.bronze.read()
    changed_df = requeue_lost(zones).exceptAll(before_df)
    assert collect_tuples(changed_df.select("movies.Id", "status")) == [(2, "new")]


def test_each_requeued_record_restores_a_missing_row_and_adds_no_surplus(
    spark, data_dir
):
    def count_mismatches() -> list[int]:
        mismatches = reconcile(zones.bronze.read(), zones.silver.read()).collect()
        return [
            sum(row[name] for row in mismatches)
            for name in ("missing_rows", "surplus_rows")
        ]

    zones = create_sandbox_zones(spark, data_dir, "bronze", "silver")
    zones.bronze.overwrite(zones.bronze.read().filter("status = 'loaded'"))
    missing, surplus = count_mismatches()
    requeued = (
        requeue_lost(zones).filter("status = 'new'").select("movies").distinct().count()
    )
    SilverLoad(zones, silver_mode="append").run()
    assert count_mismatches() == [missing - requeued, surplus] and bool(
        requeued
    ) == bool(missing)
    assert requeue_lost(zones).filter("status = 'new'").isEmpty()


def test_incremental_loads_skip_quarantined_null_record(spark, folder):
    zones = create_sandbox_zones(
        spark, folder(stored_bronze=held("quarantined", None)), "bronze"
    )
    for run in range(3):
        zones.bronze.write(make_df(spark, "stored_bronze", held("new", movie(Id=run))))
        load_increment(make_df(spark, "movie_raw", []), zones)
    assert_same_rows(zones.silver.read().select("movie_id"), [(0,), (1,), (2,)])


def test_drift_flags_unit_change_but_not_skewed_movie_id(spark, folder):
    baseline = [movie(Id=n) for n in range(20)]
    skewed = baseline + [movie(Id=0, RunTime=9, Price=float(n)) for n in range(500)]
    in_seconds = [record | {"RunTime": 6000} for record in baseline]
    deliveries = make_deliveries(skewed + in_seconds, [0] * 20 + [1] * 500 + [31] * 20)
    input_dir = folder(movie_raw=deliveries, stored_bronze=held("new", *baseline))
    drift_df = audits.monthly_value_drift(spark, input_dir)
    assert collect_tuples(drift_df.filter("drifted")) == [
        (DAY.replace(month=11), "RunTime", 20, 1.0, True)
    ]


def test_audit_flags_statuses_inconsistent_with_quality_rule(spark, folder):
    rows = held("quarantined", movie(), movie(), movie(RunTime=0)) + held(
        "NEW", movie()
    )
    rows += held("loaded", movie(Budget=None), movie(Budget=1.0)) + held("new", None)
    expected = [
        ("wrongly_quarantined", "quarantined", "clean", 2, 1, DAY),
        ("unknown_status", "NEW", "clean", 1, 1, DAY),
        ("loaded_undecided", "loaded", "undecided", 1, 1, DAY),
    ]
    assert_same_rows(
        audits.audit_bronze_statuses(spark, folder(stored_bronze=rows)), expected
    )


def test_reconciliation(spark, folder):
    bronze_rows = held("loaded", *[movie(Id=n) for n in (1, 1, 2, 3, 4)]) + held(
        "new", movie(Id=5)
    )
    silver_records = [movie(Id=n) for n in (1, 3, 3, 5)] + [movie(Id=4, Price=1.0)]
    input_dir = folder(
        stored_bronze=bronze_rows, stored_silver=[*map(silver_row, silver_records)]
    )
    expected = [(2, 1, 0, 1, 0, "missing"), (3, 1, 2, 0, 1, "differs")]
    expected += [(4, 1, 1, 1, 1, "differs"), (5, 0, 1, 0, 1, "orphan")]
    assert_same_rows(audits.reconcile_bronze_with_silver(spark, input_dir), expected)


def test_uploader_scorecard(spark, folder):
    records = [movie(), movie(RunTime=0), None, movie(), movie()]
    rows = make_deliveries(records, [0, 1, 1.5, 2, 3], uploader="a")
    rows[4]["uploader"] = None
    scorecard_df = audits.uploader_quality_scorecard(
        spark, folder(movie_raw=[*rows, rows[1]])
    )
    assert_same_rows(
        scorecard_df, [("a", 4, 2, 1, 1, 0.25, 1, 2), (None, 1, 1, 0, 0, 0.0, 1, 1)]
    )


def test_alert_requires_failure_rate_over_150_percent_of_prior_week(spark, folder):
    runtimes = [0, 9, 0, 0, 0, 9, 0, 0]
    days = [0, 0, 1, 1, 1, 1, 8, 16]
    rows = make_deliveries(
        [movie(RunTime=runtime) for runtime in runtimes + [9, 9, 0]],
        days + [17, 17, 18],
    )
    expected = [(0, 2, 1, 0.5, None, False), (1, 4, 3, 0.75, 0.5, False)]
    expected += [(8, 1, 1, 1.0, 0.75, False), (16, 1, 1, 1.0, None, False)]
    expected += [(17, 2, 0, 0.0, 1.0, False), (18, 1, 1, 1.0, 1 / 3, True)]
    alerts_df = audits.daily_quarantine_alerts(spark, folder(movie_raw=rows))
    assert_same_rows(
        alerts_df, [(DAY + timedelta(day), *rest) for day, *rest in expected]
    )


def test_consolidation_uses_latest_valid_value_per_field(spark, folder):
    versions = [
        movie(Title="Old", Revenue=5.0, Price=1.0),
        movie(Title="New", Budget=3e6),
    ]
    versions += [movie(Title=" ", Budget=5.0, Revenue=-1.0, RunTime=99), movie(Id=None)]
    consolidated_df = history.consolidate_movie_records(
        spark, folder(movie_raw=make_deliveries(versions))
    )
    assert collect_tuples(consolidated_df) == [(1, "New", None, 99, 3e6, 5.0, 1.0, 4)]


def test_language_summary(spark, folder):
    first = movie(
        OriginalLanguage="en", Budget=1e6, Revenue=-1.0, Price=2.0, RunTime=90
    )
    second = movie(OriginalLanguage=" EN", Revenue=8.0, Price=4.0, RunTime=95)
    rows = [
        *map(silver_row, [first, first, second, movie(OriginalLanguage="", RunTime=0)])
    ]
    expected = [
        ("en", 2, 1, 1, 3e6, 8.0, 3.0, 92.5),
        (None, 1, 1, 0, 2e6, 0.0, None, None),
    ]
    assert_same_rows(
        gold.gold_language_summary(spark, folder(stored_silver=rows)), expected
    )


def test_rollup_counts_a_movie_once_across_genres(spark, folder):
    genres = [{"id": n, "name": "g"} for n in (1, 2, 2)]
    movies = [
        movie(ReleaseDate="1999", genres=genres, Revenue=5.0),
        movie(Id=3, RunTime=0),
    ]
    movies.append(movie(Id=2, ReleaseDate="1999-02-30", genres=genres[:1]))
    combined_totals = (2, 4e6, 5.0)
    single_totals = (1, 2e6, 5.0)
    expected = [
        ("genre_year", 1, 1999, *combined_totals),
        ("genre_year", 2, 1999, *single_totals),
    ]
    expected += [
        ("genre", 1, None, *combined_totals),
        ("genre", 2, None, *single_totals),
    ]
    expected += [
        ("year", None, 1999, *combined_totals),
        ("all", None, None, *combined_totals),
    ]
    assert_same_rows(
        gold.gold_genre_year_rollup(spark, folder(movie_raw=make_deliveries(movies))),
        expected,
    )


def test_estimates_distinguish_null_position_in_genre_array(spark, folder):
    genres = [None, {"id": 1, "name": "Drama"}]
    stored, reordered = (
        [movie(Id=n, genres=genres[::step]) for n in range(200)] for step in (1, -1)
    )
    input_dir = folder(
        stored_bronze=held("new", *stored),
        movie_raw=make_deliveries(stored + reordered),
    )
    assert (
        200
        <= estimates.approx_seen_before(spark, input_dir).filter("maybe_seen").count()
        <= 207
    )
    overall = (
        estimates.approx_distinct_movies(spark, input_dir)
        .filter("level = 'all'")
        .first()
    )
    assert overall["records"] == pytest.approx(400, rel=0.05)


def test_genre_model_handles_high_cardinality_labels(spark, folder):
    def make_movie(movie_id: int) -> dict:
        genre_id = movie_id % 701
        word = "".join("abcdefghij"[int(digit)] for digit in str(genre_id))
        return movie(
            Id=movie_id,
            Overview=f"the {word} story",
            genres=[{"id": genre_id, "name": "g"}],
        )

    input_dir = folder(movie_raw=make_deliveries([*map(make_movie, range(3505))]))
    predictions_df = estimates.learn_missing_genres(spark, input_dir)
    assert predictions_df.filter("suggested_genre_id = Id % 701").count() == 3505


def test_budget_model_handles_high_cardinality_language_feature(spark, folder):
    def make_movie(movie_id: int) -> dict:
        return movie(
            Id=movie_id,
            OriginalLanguage=str(movie_id % 401),
            Budget=1e8 if movie_id % 401 % 2 else 4e6,
        )

    input_dir = folder(movie_raw=make_deliveries([*map(make_movie, range(16_040))]))
    predictions_df = estimates.learn_budget_repair(spark, input_dir)
    assert predictions_df.filter("(predicted_budget > 2e7) <> (Budget > 2e7)").isEmpty()


@pytest.mark.parametrize("seed", range(3))
def test_budget_model_falls_back_to_linear_fit_when_residuals_are_noise(
    spark, folder, seed
):
    rng = random.Random(seed)
    log_revenues = np.array([rng.uniform(16, 20) for _ in range(1500)])
    log_budgets = log_revenues + [rng.uniform(-1, 1) for _ in log_revenues]
    movies = [
        movie(
            Id=n, Revenue=math.exp(x), Budget=math.exp(y), RunTime=rng.randint(60, 180)
        )
        | {"OriginalLanguage": str(rng.randrange(30))}
        for n, (x, y) in enumerate(zip(log_revenues, log_budgets))
    ]
    train_mask = np.arange(1500) % 5 > 0
    linear_fit = np.polyval(
        np.polyfit(log_revenues[train_mask], log_budgets[train_mask], 1), log_revenues
    )
    predictions_df = estimates.learn_budget_repair(
        spark, folder(movie_raw=make_deliveries(movies))
    )
    assert_same_rows(
        predictions_df.select("Id", "predicted_budget"),
        enumerate(np.exp(linear_fit).tolist()),
    )
