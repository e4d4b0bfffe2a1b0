"""Tests for table writes, overwrites and catalog registration."""

import pytest
from pyspark.sql.functions import col, raise_error, when

from refinery import Table, Zones
from refinery.sources.table import SchemaMismatchError
from tests.support import assert_same_rows, data_files

INITIAL_ROWS = [(1, 2.0), (1, 2.0), (None, None)]


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, str(tmp_path / "a table"), "films")
    table.write(spark.createDataFrame(INITIAL_ROWS, "id int, Budget double"))
    return table


def test_write_defaults_to_append_and_matches_columns_by_name(spark, table):
    df = spark.sql("SELECT 5D AS BUDGET, 'x' AS movies, 4 AS id")
    table.write(df, exclude=["movies", "absent"])
    assert table.columns == ["id", "Budget"]
    assert_same_rows(spark.table("films"), [*INITIAL_ROWS, (4, 5.0)])


@pytest.mark.parametrize("mode", ["append", "overwrite"])
@pytest.mark.parametrize(
    "row", ["1 AS id, 2D AS Budget, 3 AS more", "1L AS id, 2D AS Budget", "1"]
)
def test_write_rejects_schema_mismatch(spark, table, mode, row):
    files = data_files(table.folder.path)
    with pytest.raises(SchemaMismatchError):
        table.write(spark.sql(f"SELECT {row}"), mode=mode)
    assert data_files(table.folder.path) == files


@pytest.mark.parametrize(
    "arguments",
    [{"mode": "ignore"}, {"replace_schema": True}, {"label": "../elsewhere"}],
)
def test_write_rejects_invalid_arguments(table, arguments):
    with pytest.raises(ValueError):
        table.write(table.read(), **arguments)


def test_self_overwrite_updates_registered_table(spark, table):
    before_df = spark.table("films")
    table.overwrite(
        before_df.select(col("id").cast("string").alias("code")), replace_schema=True
    )
    assert spark.table("films").dtypes == [("code", "string")]
    assert_same_rows(spark.table("films"), [("1",), ("1",), (None,)])
    assert_same_rows(before_df, INITIAL_ROWS)


def test_read_snapshot_is_unaffected_by_append(table):
    snapshot_df = table.read()
    table.write(snapshot_df)
    assert (snapshot_df.count(), table.read().count()) == (3, 6)


@pytest.mark.parametrize("mode", ["append", "overwrite"])
def test_partial_write_is_not_visible_to_readers(spark, table, mode):
    files = data_files(table.folder.path)
    budget = when(col("id") == 99, raise_error("lost")).otherwise(1.0)
    failing_df = spark.range(0, 100, 1, 4).select(
        col("id").cast("int"), budget.alias("Budget")
    )
    with pytest.raises(Exception, match="lost"):
        table.write(failing_df, mode=mode)
    assert_same_rows(table.by_name(), INITIAL_ROWS)
    assert set(files) <= set(data_files(table.folder.path))


def test_labelled_write_is_idempotent_across_writers(spark, table):
    df = spark.sql("SELECT 4 AS id, 5D AS Budget")
    table.write(df, label="night-1")
    retry_df = Table(spark, table.folder.path).write(table.read(), label="night-1")
    assert_same_rows(retry_df, [(4, 5.0)])
    assert table.read().count() == 4
    assert table.last_label("night-*") == "night-1"


def test_concurrent_overwrite_rejects_stale_writer(spark, table, monkeypatch):
    stale_writer = Table(spark, table.folder.path)
    stale_version = stale_writer._current()
    monkeypatch.setattr(stale_writer, "_current", lambda: stale_version)
    table.overwrite(table.read().limit(1))
    with pytest.raises(FileExistsError):
        stale_writer.overwrite(stale_writer.read())
    assert table.read().count() == 1


def test_unregister_preserves_data(spark, table):
    table.unregister()
    table.unregister()
    assert not spark.catalog.tableExists("films")
    assert_same_rows(table.by_name(), INITIAL_ROWS)
    assert spark.catalog.getTable("films").tableType == "EXTERNAL"


def test_managed_table_of_the_same_name_is_not_dropped(spark, tmp_path):
    spark.range(3).write.saveAsTable("precious")
    with pytest.raises(ValueError, match="not an external table"):
        Table(spark, str(tmp_path), "precious").write(spark.range(1))
    assert spark.table("precious").count() == 3


def test_adopt_never_modifies_source_files(spark, tmp_path):
    source_path = str(tmp_path / "origin")
    spark.range(3).write.parquet(source_path)
    files = data_files(source_path)
    table = Table(spark, str(tmp_path / "table"))
    table.adopt(source_path, spark.range(0).schema)
    table.write(spark.range(3, 5))
    assert_same_rows(table.read(), [(i,) for i in range(5)])
    table.overwrite(spark.range(1))
    table.drop_own_history(keep=1)
    assert data_files(source_path) == files


def test_drop_own_history_preserves_versions_from_other_runs(spark, table):
    initial_df = table.read()
    second_writer = Table(spark, table.folder.path)
    second_writer.overwrite(initial_df.limit(2), label="second")
    second_writer.overwrite(initial_df.limit(1), label="third")
    second_writer.drop_own_history(keep=1)
    assert second_writer.written("second") is None
    assert (initial_df.count(), second_writer.read().count()) == (3, 1)


def test_missing_table_error_includes_path(zones):
    with pytest.raises(FileNotFoundError, match="zones/silver"):
        zones.silver.read()


def test_table_names_are_scoped_by_database(spark, tmp_path):
    for row_count, database in enumerate(["east", "west"], 1):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        Zones(spark, str(tmp_path / database), database).silver.write(
            spark.range(row_count)
        )
    assert [
        spark.table(f"{name}.movie_silver").count() for name in ("east", "west")
    ] == [1, 2]
