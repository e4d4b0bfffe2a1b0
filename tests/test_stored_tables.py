"""Tests for the persisted output and idempotency of the maintenance jobs."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from refinery.plans import lookups, statuses
from refinery.plans.genre_names import fill_genre_names
from refinery.plans.history import version_history
from refinery.plans.quarantine import (
    release_undecided,
    repair_and_recheck,
    repair_from_versions,
    split_records,
)
from refinery.plans.silver import load_export_days, replay_bronze, upsert_latest
from refinery.schema import BRONZE_COLUMNS, SILVER_COLUMNS
from refinery.sources.datasets import read_dataset, create_sandbox_zones
from tests import plain_records as plain
from tests.odd_data import START, movie
from tests.support import (
    assert_same_rows,
    data_files,
    collect_dicts,
    make_df,
    read_rows,
    collect_tuples,
)


@pytest.fixture
def stored(spark, odd_dir):
    return create_sandbox_zones(spark, odd_dir, "bronze", "silver")


@pytest.fixture
def bronze(odd_dir):
    return read_rows(odd_dir, "stored_bronze")


@pytest.fixture
def deliveries(spark, odd_dir):
    return read_dataset(spark, odd_dir, "movie_raw")


def assert_bronze(zones, expected_rows: list[dict]) -> None:
    assert tuple(zones.bronze.columns) == BRONZE_COLUMNS
    assert_same_rows(
        zones.spark.table(zones.bronze.name), plain.bronze_rows(expected_rows)
    )


def mark_loaded(bronze: list[dict], records: list[dict]) -> list[dict]:
    return plain.merge_statuses(
        bronze, dict.fromkeys(map(plain.identity, records), "loaded")
    )


def test_write_final_statuses_matches_full_run(stored, bronze):
    statuses.write_final_statuses(stored.bronze)
    assert_bronze(stored, plain.after_repair(plain.after_load(bronze)))
    assert (
        statuses.write_final_statuses(stored.bronze)
        .filter("status <> status_after_repair")
        .isEmpty()
    )


def test_apply_marks_updates_only_statuses(spark, odd_dir, stored, bronze):
    latest_marks_df = statuses.get_latest_marks(
        read_dataset(spark, odd_dir, "status_marks")
    )
    statuses.apply_marks(stored.bronze, latest_marks_df)
    assert_bronze(stored, plain.after_marks(bronze, read_rows(odd_dir, "status_marks")))


def test_replay_resets_statuses_and_silver(stored, bronze):
    replayed_df = replay_bronze(stored, floor=5e5)
    undecided = [plain.verdict(row["movies"], 5e5) == "undecided" for row in bronze]
    expected = [
        row | {"status": "new" if u else "loaded"} for row, u in zip(bronze, undecided)
    ]
    assert_bronze(stored, expected)
    assert_same_rows(stored.silver.read(), replayed_df.drop("repaired"))


def test_repair_and_recheck_quarantines_still_invalid_records(stored, bronze):
    before_df = stored.silver.read()
    checked_df = repair_and_recheck(stored, run_id="monday")
    repair_and_recheck(stored, run_id="monday")

    loaded_df = checked_df.filter("outcome = 'loaded'")
    assert_same_rows(
        stored.silver.read(), before_df.union(loaded_df.select(*SILVER_COLUMNS))
    )
    assert_bronze(
        stored, mark_loaded(bronze, [row["movies"] for row in collect_dicts(loaded_df)])
    )
    quarantined_df = checked_df.filter("outcome = 'held'").drop("outcome")
    assert not quarantined_df.isEmpty()
    assert_same_rows(stored.table("quarantine").read(), quarantined_df)


def test_repair_from_versions_loads_valid_records_once(stored, bronze):
    before_df = stored.silver.read()
    repaired_df = repair_from_versions(stored)
    assert repair_from_versions(stored).isEmpty()

    assert (
        repaired_df.filter("RunTime > 0 AND Budget >= 1e6").count()
        == repaired_df.count()
        > 0
    )
    assert_same_rows(
        stored.silver.read(), before_df.union(repaired_df.select(*SILVER_COLUMNS))
    )
    assert_bronze(
        stored,
        mark_loaded(bronze, [row["movies"] for row in collect_dicts(repaired_df)]),
    )


def test_released_records_are_appended_to_silver_and_marked_loaded(stored, bronze):
    before_df = stored.silver.read()
    released_df = release_undecided(stored)
    new_records = filter(None, plain.records_with_status(bronze, "new"))
    undecided = [
        record for record in new_records if plain.verdict(record) == "undecided"
    ]
    assert released_df.count() == len(undecided) > 0
    assert_same_rows(stored.silver.read(), before_df.union(released_df.drop("filled")))
    assert_bronze(stored, mark_loaded(bronze, undecided))


def test_split_tables_are_independently_readable(odd_dir, zones, deliveries):
    split_records(deliveries, zones)
    expected = defaultdict(list)
    for record in plain.distinct(read_rows(odd_dir, "movie_raw")):
        expected[plain.verdict(record)].append((record,))

    clean_df = zones.table("split/clean").read()
    assert "movies" not in clean_df.columns
    assert clean_df.count() == len(expected["clean"])
    for verdict in ("quarantined", "undecided"):
        assert_same_rows(
            zones.table(f"split/{verdict}").read().select("movies"), expected[verdict]
        )


def test_upsert_is_idempotent(stored, deliveries):
    first_upsert_df = upsert_latest(deliveries, stored.silver).drop("action")
    upsert_latest(deliveries, stored.silver)
    assert tuple(stored.silver.columns) == SILVER_COLUMNS
    assert_same_rows(stored.silver.read(), first_upsert_df)


def test_backfill_preserves_existing_files(zones, deliveries):
    path = zones.path("by_day")
    is_early = col("arrived_at") < START
    load_export_days(deliveries.filter(is_early), path)
    files = data_files(path)
    backfilled_df = load_export_days(deliveries.filter(~is_early), path)
    assert files.items() < data_files(path).items()
    assert all(file.parent.name.startswith("export_day=") for file in files)
    assert_same_rows(backfilled_df, load_export_days(deliveries, zones.path("at_once")))


def test_lookups_are_extended_once_and_upserted_in_place(spark, odd_dir):
    zones = create_sandbox_zones(spark, odd_dir, "genres", "languages")
    bronze_df = read_dataset(spark, odd_dir, "stored_bronze")
    before_df = zones.languages.read()
    added_df = lookups.extend_languages(bronze_df, zones.languages)
    assert lookups.extend_languages(bronze_df, zones.languages).isEmpty()
    assert_same_rows(spark.table(zones.languages.name), before_df.union(added_df))

    report_df = lookups.upsert_genres(bronze_df, zones.genres)
    assert_same_rows(spark.table(zones.genres.name), report_df.select("id", "name"))


def test_language_ids_resolve_to_original_silver_values(stored):
    silver_df = stored.silver.read()
    normalised = collect_tuples(
        lookups.normalise_languages(silver_df, stored.languages)
    )
    lookup = dict(collect_tuples(stored.languages.read()))
    assert_same_rows(
        [(*row[:2], lookup.get(row[2]), *row[3:]) for row in normalised], silver_df
    )


def test_fill_genre_names_preserves_other_fields(odd_dir, zones, deliveries):
    table = zones.table("named")
    filled_df = fill_genre_names(deliveries, table).dropna(subset="name")
    expected = {row["delivery_id"]: row for row in read_rows(odd_dir, "movie_raw")}
    for delivery_id, pos, name in collect_tuples(
        filled_df.select("delivery_id", "position", "name")
    ):
        expected[delivery_id]["movies"]["genres"][pos]["name"] = name
    assert_same_rows(table.read(), [row.values() for row in expected.values()])


def test_reverted_record_starts_new_version(spark):
    old, new = movie(Title="a"), movie(Title="b")
    export_times = [START.replace(day=day) for day in (1, 2, 3, 3)]
    rows = [
        {"delivery_id": delivery_id, "exported_at": exported_at, "movies": record}
        for delivery_id, (exported_at, record) in enumerate(
            zip(export_times, [old, old, new, old])
        )
    ]
    history_df = version_history(make_df(spark, "movie_raw", rows[::-1] + rows))
    expected = [
        (1, 1, export_times[0], export_times[2], 2, old),
        (1, 2, export_times[2], export_times[3], 1, new),
        (1, 3, export_times[3], None, 1, old),
    ]
    assert_same_rows(history_df, expected)
