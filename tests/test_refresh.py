"""End-to-end tests for the full refresh, resumable silver load and nightly incremental load."""

import json
from datetime import UTC, datetime

import pytest

from refinery import Zones, refine_folder, refine_records
from refinery.operators.records import flatten
from refinery.plans.increment import load_increment
from refinery.plans.load import SilverLoad
from refinery.plans.refresh import refine_in_one_pass
from refinery.queries import catalog, common_sql
from refinery.sources.datasets import read_dataset, create_sandbox_zones
from refinery.sources.zones import TABLE_NAMES
from tests import plain_files
from tests import plain_records as plain
from tests.odd_data import START, movie
from tests.support import (
    assert_same_rows,
    data_files,
    make_df,
    read_rows,
    run_sql,
    collect_tuples,
)

CLEAN = movie(Id=1, OriginalLanguage="fr", genres=[{"id": 1, "name": "Drama"}])
FAILING = movie(Id=2, RunTime=-90, Budget=5e7, OriginalLanguage="en")
UNDECIDED = movie(
    Id=3, Budget=None, OriginalLanguage="de", genres=[{"id": 2, "name": "War"}]
)


def write_landing_files(folder, **files) -> str:
    folder.mkdir()
    for name, records in files.items():
        (folder / f"{name}.json").write_text(json.dumps({"movie": records}, indent=2))
    return str(folder)


def test_refresh_populates_and_registers_all_four_tables(spark, tmp_path):
    landing_dir = write_landing_files(
        tmp_path / "landing",
        movie_0=[CLEAN, FAILING, CLEAN],
        movie_1=[UNDECIDED, FAILING, None],
        films=[movie(Id=4)],
    )
    start_time = datetime.now(UTC)
    refresh = refine_folder(spark, landing_dir, str(tmp_path / "zones"))

    bronze_df = spark.table("movie_bronze")
    statuses = [
        (CLEAN, "loaded"),
        (FAILING, "loaded"),
        (UNDECIDED, "new"),
        (None, "new"),
    ]
    assert_same_rows(bronze_df.select("movies", "status"), statuses)
    [(source, ingest_time, ingest_date)] = collect_tuples(
        bronze_df.drop("movies", "status").distinct()
    )
    assert (source, ingest_date) == ("local_json_files", ingest_time.date())
    assert start_time <= ingest_time <= datetime.now(UTC)

    expected_silver = [(1, 2e6, "fr", None, None, 100), (2, 1e6, "en", None, None, 90)]
    assert_same_rows(spark.table("movie_silver"), expected_silver)
    assert_same_rows(spark.table("genre_silver"), [(1, "Drama"), (2, "War")])
    assert_same_rows(spark.table("language_silver"), enumerate(["de", "en", "fr"]))
    assert_same_rows(refresh.quarantined.select("movies"), [(FAILING,)])


def test_inferred_refresh_includes_undeclared_fields_in_deduplication(spark, tmp_path):
    records = [CLEAN | {"Rating": 7, "Price": 2}, CLEAN | {"Rating": 8.5, "Price": 2}]
    landing_dir = write_landing_files(tmp_path / "landing", movie_0=records)
    zones_dir = str(tmp_path / "zones")
    assert refine_folder(spark, landing_dir, zones_dir).silver.count() == 1
    refine_folder(spark, landing_dir, zones_dir, infer_schema=True)
    assert_same_rows(
        spark.sql("SELECT movies.Rating FROM movie_bronze"), [(7.0,), (8.5,)]
    )
    assert_same_rows(spark.table("movie_silver"), [(1, 2e6, "fr", None, 2.0, 100)] * 2)


def test_inferred_fields_that_differ_only_in_case_are_preserved(spark, tmp_path):
    record = CLEAN | {
        "ID": "x",
        "runtime": 7,
        "genres": [{"id": 1, "name": "a", "Name": "b"}],
    }
    landing_dir = write_landing_files(tmp_path / "landing", movie_0=[record])
    refresh = refine_folder(
        spark, landing_dir, str(tmp_path / "zones"), infer_schema=True
    )
    renamed_df = refresh.bronze.select(
        "movies.ID_2", "movies.runtime_2", "movies.genres.Name_2"
    )
    assert collect_tuples(renamed_df) == [("x", 7, ["b"])]
    assert_same_rows(refresh.silver, plain_files.silver_rows([CLEAN]))
    assert_same_rows(refresh.genres, [(1, "a")])


def test_inferred_refresh_handles_loosely_typed_numbers_and_missing_fields(
    spark, tmp_path
):
    # Synthetic file with numeric strings, a duplicate JSON key, and no genre or language values.
    (file := tmp_path / "any [name].gz").write_text("""{"movie": [
        {"Id": " 1 ", "RunTime": 95.5, "Budget": 30000000.0, "genres": []},
        {"Id": " 1 ", "RunTime": "95.5", "Budget": "30000000.0", "genres": [], "Price": null},
        {"Id": 2.9, "RunTime": 95.50, "Budget": 3e7}, {"Id": 2.9, "RunTime": 95.5, "Budget": 3e7},
        {"Id": 3, "RunTime": "-80.7", "Budget": "1,500", "Cut": 0, "Cut": 1},
        {"Id": 3, "RunTime": "-80.7", "Budget": "1,500", "Cut": 0, "Cut": 2}]}""")
    refresh = refine_folder(
        spark, [str(file)] * 2, str(tmp_path / "zones"), infer_schema=True
    )
    expected = [(1, 3e7, 95), *[(2, 3e7, 95), (3, 1e6, 80)] * 2]
    assert_same_rows(refresh.silver.select("movie_id", "Budget", "RunTime"), expected)
    assert_same_rows(refresh.bronze.select("movies.Cut").dropna(), [(1,), (2,)])
    assert refresh.genres.dtypes == [("id", "bigint"), ("name", "string")]


@pytest.mark.parametrize("misshapen", ["Drama", ["Drama"]])
def test_inferred_refresh_tolerates_malformed_genres(spark, tmp_path, misshapen):
    landing_dir = write_landing_files(
        tmp_path / "landing", movie_0=[CLEAN, movie(genres=misshapen)]
    )
    refresh = refine_folder(
        spark, landing_dir, str(tmp_path / "zones"), infer_schema=True
    )
    assert_same_rows(refresh.genres, [(1, "Drama")])


def test_empty_input_does_not_overwrite_tables_by_default(spark, tmp_path, zones):
    refine_folder(
        spark, write_landing_files(tmp_path / "right", movie_0=[CLEAN]), zones.base.path
    )
    wrong_dir = write_landing_files(tmp_path / "wrong", films=[CLEAN])
    files_before = data_files(zones.base.path)
    with pytest.raises(ValueError, match="no record"):
        refine_folder(spark, wrong_dir, zones.base.path)
    assert data_files(zones.base.path) == files_before
    assert refine_folder(
        spark, wrong_dir, zones.base.path, allow_empty=True
    ).silver.isEmpty()


def test_catalog_queries_do_not_replace_registered_zone_tables(spark, odd_dir, zones):
    refine_records(make_nightly_batch(spark, CLEAN), zones)
    catalog.silver_distinct_languages(spark, odd_dir)
    catalog.register_zone_tables(spark, odd_dir)
    assert [spark.table(name).count() for name in TABLE_NAMES.values()] == [1] * 4


def test_single_pass_refresh_matches_stepwise_refresh(spark, odd_dir, zones):
    raw_df = read_dataset(spark, odd_dir, "movie_raw")
    stepwise = refine_records(raw_df, zones, floor=5e5)
    refine_in_one_pass(raw_df, zones, floor=5e5)
    for zone in TABLE_NAMES:
        pair = zones.table(zone).read(), getattr(stepwise, zone)
        assert_same_rows(*[df.drop("ingesttime", "ingestdate") for df in pair])


@pytest.mark.parametrize("steps_done", range(5))
def test_load_resumed_from_any_step_produces_same_tables(spark, odd_dir, steps_done):
    interrupted_load = SilverLoad(create_sandbox_zones(spark, odd_dir, "bronze"))
    for step in interrupted_load.steps[:steps_done]:
        step()
    files_before = data_files(interrupted_load.zones.base.path)

    zones = Zones(spark, interrupted_load.zones.base.path)
    SilverLoad(zones).resumed().run()

    expected_bronze = plain.after_repair(
        plain.after_load(read_rows(odd_dir, "stored_bronze"))
    )
    assert_same_rows(spark.table("movie_bronze"), plain.bronze_rows(expected_bronze))
    expected_silver = run_sql(odd_dir, common_sql.loaded_and_repaired("stored_bronze"))
    assert_same_rows(spark.table("movie_silver"), expected_silver)
    assert (data_files(zones.base.path) == files_before) == (steps_done == 4)


def test_load_updates_status_of_all_duplicate_rows(spark, odd_dir, either_size):
    updated_df = SilverLoad(
        create_sandbox_zones(spark, odd_dir, "bronze")
    ).mark_checked()
    expected_bronze = plain.after_load(read_rows(odd_dir, "stored_bronze"))
    assert_same_rows(updated_df, plain.bronze_rows(expected_bronze))


def make_nightly_batch(spark, *records):
    return make_df(
        spark,
        "movie_raw",
        [{"arrived_at": START, "movies": record} for record in records],
    )


def test_incremental_load_appends_without_rewriting_files(spark, zones):
    load_increment(make_nightly_batch(spark, CLEAN, None, CLEAN), zones)
    files_before = set(zones.bronze.read().inputFiles())
    load_increment(make_nightly_batch(spark, CLEAN, FAILING, UNDECIDED), zones)
    SilverLoad(zones, silver_mode="append").run()

    assert files_before < set(zones.bronze.read().inputFiles())
    statuses = [(CLEAN, "loaded"), (FAILING, "loaded"), (UNDECIDED, "new")]
    assert_same_rows(zones.bronze.read().select("movies", "status"), statuses)
    assert_same_rows(zones.silver.read(), plain_files.silver_rows([CLEAN, FAILING]))
    assert_same_rows(zones.languages.read(), enumerate(["fr", "de", "en"]))
    assert_same_rows(zones.genres.read(), [(1, "Drama"), (2, "War")])


@pytest.mark.parametrize("table", ["languages", "bronze"])
def test_interrupted_incremental_load_is_completed_by_next_run(
    spark, zones, stop_before_write, table
):
    with stop_before_write(table):
        load_increment(make_nightly_batch(spark, CLEAN, FAILING), zones)
    load_increment(
        make_nightly_batch(spark, FAILING, UNDECIDED), Zones(spark, zones.base.path)
    )

    assert_same_rows(
        zones.bronze.read().select("movies"), [(CLEAN,), (FAILING,), (UNDECIDED,)]
    )
    assert_same_rows(zones.silver.read(), plain_files.silver_rows([CLEAN, FAILING]))
    assert_same_rows(zones.languages.read(), enumerate(["en", "fr", "de"]))


@pytest.mark.parametrize("nth", [1, 2])
def test_backlog_is_loaded_exactly_once_after_interruption(
    spark, odd_dir, stop_before_write, nth
):
    zones = create_sandbox_zones(spark, odd_dir, "bronze")
    with stop_before_write("bronze", nth):
        load_increment(make_nightly_batch(spark), zones)
    load_increment(make_nightly_batch(spark), Zones(spark, zones.base.path))

    expected_bronze = plain.after_repair(
        plain.after_load(read_rows(odd_dir, "stored_bronze"))
    )
    assert_same_rows(zones.bronze.read(), plain.bronze_rows(expected_bronze))
    records_sql = "(FROM stored_bronze WHERE movies IS NOT NULL)"
    assert_same_rows(
        zones.silver.read(),
        run_sql(odd_dir, common_sql.loaded_and_repaired(records_sql)),
    )
