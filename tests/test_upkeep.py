"""Tests for table format migration, patches, maintenance and run retraction."""

from datetime import date
from pathlib import Path

import pytest

from refinery import Table, Zones
from refinery.plans import upkeep
from refinery.plans.load import SilverLoad
from refinery.plans.retraction import retract_runs
from refinery.queries import common_sql
from refinery.sources import table as tables
from refinery.sources.datasets import create_sandbox_zones
from refinery.sources.names import get_registered_format
from refinery.sources.zones import TABLE_NAMES
from tests import plain_records as plain
from tests.odd_data import movie, silver_row, write_folder
from tests.support import (
    assert_same_rows,
    data_files,
    read_rows,
    run_sql,
    collect_tuples,
)


@pytest.fixture
def table(spark, tmp_path):
    """Create a table with three versions; the latest has one large and two small data files."""
    table = Table(spark, str(tmp_path / "table"), "numbers")
    for row_count in (1, 2, 50_000):
        table.overwrite(spark.range(0, row_count, 1, 1), label=f"load-{row_count}")
    for batch_id in (1, 2):
        table.write(spark.range(0, 1, 1, 1), label=f"night-{batch_id}")
    return table


def count_rows_by_version(table: Table) -> dict[int, int]:
    return {version.number: table.read(version).count() for version in table.versions()}


def test_maintenance_compacts_only_small_files(spark, table):
    large_files = set(table.written("load-50000").inputFiles())
    assert upkeep.maintain(table, keep=2, small_bytes=10_000) == []
    assert (
        count_rows_by_version(table) == {2: 2, 3: 50_002}
        and spark.table("numbers").count() == 50_002
    )
    assert large_files < set(table.read().inputFiles())
    assert len(files := data_files(table.folder.path)) == 3
    assert table.last_label("*-*") == "night-2"

    upkeep.maintain(table, keep=2, small_bytes=10_000)
    for label in ("load-1", "night-2"):
        table.write(spark.range(9), label=label)
    assert data_files(table.folder.path) == files

    table.write(spark.range(3))
    upkeep.maintain(table, keep=1, small_bytes=10_000)
    assert (
        count_rows_by_version(table) == {3: 50_005}
        and table.stored().location.size() > 10_000
    )
    table.overwrite(spark.range(0, 4, 1, 1))
    upkeep.maintain(table, keep=1)
    assert (
        count_rows_by_version(table) == {4: 4}
        and len(data_files(table.folder.path)) == 1
    )


def test_drop_own_history_preserves_referenced_files(table):
    upkeep.maintain(table, keep=1, small_bytes=10_000)
    table.drop_own_history(keep=1)
    assert table.read().count() == 50_002


def test_obsolete_folders_from_earlier_runs_are_reported_not_deleted(
    table, monkeypatch
):
    files = data_files(table.folder.path)
    monkeypatch.setattr(tables, "_published", set())
    obsolete_folders = upkeep.maintain(table, keep=2)
    assert [Path(folder).name for folder in obsolete_folders] == [
        "v00000001",
        "v00000003",
    ]
    assert files.items() < data_files(table.folder.path).items()
    assert not any("v00000003" in file for file in table.read().inputFiles())


def test_interrupted_maintenance_leaves_table_readable(spark, table, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            upkeep, "remove_if_own", lambda folder: tables.remove_if_own(folder) / 0
        )
        upkeep.maintain(table, keep=1)
    assert spark.table("numbers").count() == 50_002
    upkeep.maintain(table, keep=1)
    assert count_rows_by_version(table) == {3: 50_002}
    with pytest.raises(ValueError):
        upkeep.maintain(table, keep=0)


def test_interrupted_load_resumes_after_maintenance(spark, odd_dir):
    zones = create_sandbox_zones(spark, odd_dir, "bronze")
    for step in SilverLoad(zones).steps[:3]:
        step()
    for table in (zones.bronze, zones.silver):
        upkeep.maintain(table, keep=1)
    SilverLoad(zones).resumed().run()
    expected = run_sql(odd_dir, common_sql.loaded_and_repaired("stored_bronze"))
    assert_same_rows(zones.silver.read(), expected)


def test_patches_are_visible_in_catalog_before_and_after_compaction(spark, tmp_path):
    def make_words_df(*rows: tuple):
        return spark.createDataFrame(rows, "id long, word string")

    table = Table(spark, str(tmp_path), "words")
    table.write(make_words_df((1, "a"), (2, "b")))
    for label, row in [
        ("z", (2, "x")),
        ("y", (2, None)),
        ("x", (3, "c")),
        ("z", (2, "x")),
    ]:
        table.patch(
            make_words_df(row).selectExpr("*", "id AS patch_key"),
            "id",
            label,
            inserts=True,
        )
    expected = [(1, "a"), (2, None), (3, "c")]
    assert_same_rows(spark.table("words"), expected)
    upkeep.maintain(table, keep=1)
    assert spark.catalog.getTable("words").tableType == "EXTERNAL"
    assert not spark.catalog.tableExists("words_patches")
    assert_same_rows(spark.table("words"), expected)

    table.patch(spark.sql("SELECT 4L AS patch_key, 'x' AS word"), "id", "unmatched")
    table.write(make_words_df((4, "d")))
    assert_same_rows(spark.table("words"), [*expected, (4, "d")])


def test_format_migration_round_trips_and_supports_loads(spark, odd_dir):
    zones = create_sandbox_zones(spark, odd_dir, *TABLE_NAMES)
    rows_by_zone = {
        zone: collect_tuples(zones.table(zone).read()) for zone in TABLE_NAMES
    }
    for file_format in ("orc", "parquet", "ORC"):
        upkeep.migrate_zones(zones, file_format)
        for zone, rows in rows_by_zone.items():
            assert_same_rows(spark.table(zones.table(zone).name), rows)

    SilverLoad(Zones(spark, zones.base.path), silver_mode="append").run()
    expected = plain.after_repair(plain.after_load(read_rows(odd_dir, "stored_bronze")))
    assert_same_rows(spark.table("movie_bronze"), plain.bronze_rows(expected))
    for name in ("movie_bronze", "movie_silver"):
        assert get_registered_format(spark, name) == "orc"
        assert all(file.endswith(".orc") for file in spark.table(name).inputFiles())


@pytest.mark.parametrize("format", ["nonesuch", "csv", "json"])
def test_migration_rejects_unknown_or_lossy_format(spark, odd_dir, format):
    zones = create_sandbox_zones(spark, odd_dir, *TABLE_NAMES)
    with pytest.raises(Exception, match=f"(?i){format}"):
        upkeep.migrate_zones(zones, format)
    assert {
        get_registered_format(spark, zones.table(zone).name) for zone in TABLE_NAMES
    } == {"parquet"}


def test_retraction_deletes_only_rows_exclusive_to_retracted_runs(
    spark, tmp_path, either_size
):
    march, april = date(2024, 3, 31), date(2024, 4, 1)
    drama, war, noir = (
        {"id": n, "name": name} for n, name in enumerate(["Drama", "War", "Noir"])
    )
    unique = movie(
        Id=1, RunTime=-100, Budget=1e6, OriginalLanguage="eo", genres=[drama, war]
    )
    dup_a, dup_b = (
        movie(Id=2, Title=t, OriginalLanguage="en", genres=[drama]) for t in "ab"
    )
    bronze = [
        (unique, march, "loaded"),
        (dup_a, march, "loaded"),
        (movie(Id=3), march, "new"),
    ]
    bronze += [(dup_b, april, "loaded")] * 2
    datasets = {
        "stored_bronze": [
            dict(zip(["movies", "ingestdate", "status"], row)) for row in bronze
        ],
        "stored_silver": [
            *map(silver_row, [unique | {"RunTime": 100}, *[dup_a] * 25, movie(Id=3)])
        ],
        "stored_genres": [drama, war, noir],
        "stored_languages": [
            {"id": 7, "originallanguage": code} for code in ("en", "eo", "la")
        ],
    }
    zones = create_sandbox_zones(spark, write_folder(tmp_path, datasets), *TABLE_NAMES)
    deleted_dfs = retract_runs(zones, date(2024, 3, 1), march)

    assert [df.count() for df in deleted_dfs] == [3, 25, 1, 1]
    assert_same_rows(zones.bronze.read().select("movies"), [(dup_b,)] * 2)
    assert_same_rows(zones.silver.read().select("movie_id"), [(2,), (3,)])
    assert_same_rows(zones.genres.read(), [(0, "Drama"), (2, "Noir")])
    assert_same_rows(zones.languages.read(), [(7, "en"), (7, "la")])
    files = data_files(zones.base.path)
    assert all(df.isEmpty() for df in retract_runs(zones, date(2024, 3, 1), march))
    assert data_files(zones.base.path) == files
