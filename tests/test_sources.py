"""Tests for landing folder ingestion, the shared scratch directory and the CLI."""

import gzip
import json
from pathlib import Path
from unittest.mock import Mock

import pytest

from refinery import cli
from refinery.session import settings
from refinery.sources import scratch
from tests.odd_data import START, movie, write_folder
from tests.support import assert_same_rows, collect_tuples


@pytest.fixture
def folder(tmp_path):
    """Create a landing folder with the filename marker in its own name.

    The folder name must not cause every file in it to match.
    """
    folder = tmp_path / "movie_ drop"
    paths = [
        "movie_1.json",
        "eu_movie_2.txt",
        "film.json",
        "Movie_4.json",
        "year=1/movie_5.json",
    ]
    for movie_id, path in enumerate(paths, 1):
        (folder / path).parent.mkdir(exist_ok=True, parents=True)
        (folder / path).write_text(
            json.dumps({"movie": [movie(Id=movie_id)]}, indent=1)
        )
    # Simulate a truncated JSON file.
    (folder / "movie_6.json").write_text('{"movie": [{"Id": 6}, {')
    return folder


def test_edge_case_files_are_read_or_reported_without_failing(
    spark, run, tmp_path, zones, caplog
):
    (folder := tmp_path / "landing").mkdir()
    names = [
        "movie_0.json",
        "movie_1.gz",
        "movie_2.json.gz",
        "_movie_3.json",
        ".movie_4",
    ]
    for movie_id, name in enumerate(names):
        payload = json.dumps({"movie": [movie(Id=movie_id)]}).encode()
        (folder / name).write_bytes(
            gzip.compress(payload) if movie_id == 2 else payload
        )
    (folder / "movie_5.json").touch()
    path_args = ["--landing", folder, "--base", zones.base.path]

    run("watch", *path_args)
    assert_same_rows(zones.bronze.read().select("movies.Id"), zip(range(3)))
    assert "_movie_3.json" in caplog.text
    for options in ([], ["--infer-schema"]):
        run("refresh", *path_args, *options)
        assert_same_rows(zones.silver.read().select("movie_id"), zip(range(5)))
    run("rejects", *path_args)
    rejects_df = zones.table("rejects").read().select("file_path", "problem")
    assert collect_tuples(rejects_df) == [("movie_5.json", "blank")]


def test_watch_after_refresh_creates_no_duplicates(run, folder, zones):
    path_args = ["--landing", folder, "--base", zones.base.path]
    run("refresh", *path_args)
    (folder / "movie_7.json").write_text(
        json.dumps({"movie": [movie(Id=1), movie(Id=7)]})
    )
    run("watch", *path_args)
    run("load", *path_args[2:])
    assert zones.bronze.read().count() == 3
    assert_same_rows(zones.silver.read().select("movie_id"), [(1,), (2,), (7,)])


def test_cli_ingests_file_list_and_maintains_storage(run, folder, tmp_path, zones):
    base_args = ["--base", zones.base.path]
    run("refresh", "--landing", folder, *base_args, "--format", "orc")
    (tmp_path / "list").write_text("film.json\nmovie_1.json\n")
    run("ingest", "--landing", folder, "--list", tmp_path / "list", *base_args)
    assert zones.bronze.current().format == "orc"
    for command in (
        ["requeue"],
        ["migrate", "--to", "parquet"],
        ["maintain", "--keep", 1],
    ):
        run(*command, *base_args)
    assert [version.format for version in zones.bronze.versions()] == ["parquet"]
    assert_same_rows(zones.bronze.read().select("movies.Id"), [(1,), (3,)])
    run("retract", "--first", "2000-01-01", "--last", "2999-01-01", *base_args)
    assert zones.bronze.read().isEmpty()


def test_scratch_scope_removes_only_data_staged_in_scope(spark):
    outside = scratch.stage(spark.range(2))
    with scratch.scratch_scope():
        inside = scratch.stage(spark.range(3))
        assert inside.rows.count() == 3
    assert outside.location.exists() and not inside.location.exists()


def session(master: str, checkpoint_dir: str | None) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_cluster_requires_shared_checkpoint_dir():
    assert scratch.get_shared_root(session("yarn", "hdfs:/shared")) == "hdfs:/shared"
    assert scratch.get_shared_root(session("local[2]", None)).startswith("file:")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(session("yarn", None))


def test_settings_are_restored_on_exit(spark):
    with settings(
        spark, {"spark.sql.shuffle.partitions": 3, "spark.refinery.unset": "x"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.refinery.unset", None) is None


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_cli_loads_landing_folder_end_to_end(spark, run, folder, tmp_path, zones):
    path_args = ["--landing", folder, "--base", zones.base.path]
    run("watch", *path_args)
    run("load", "--base", zones.base.path, "--floor", 3e6)
    assert_same_rows(
        zones.silver.read().select("movie_id", "Budget"), [(1, 3e6), (2, 3e6)]
    )

    write_folder(
        tmp_path, {"movie_raw": [{"arrived_at": START, "movies": movie(Id=7)}]}
    )
    run(
        "increment",
        "--base",
        zones.base.path,
        "--deliveries",
        tmp_path / "movie_raw.parquet",
    )
    assert zones.silver.read().count() == 3

    run("refresh", *path_args)
    assert_same_rows(
        zones.silver.read().select("movie_id", "Budget"), [(1, 2e6), (2, 2e6)]
    )
    run("rejects", *path_args)
    rejects_df = zones.table("rejects").read().select("file_path", "problem")
    assert collect_tuples(rejects_df) == [("movie_6.json", "unparsable")]


def test_cli_maintains_and_validates_stored_zones(spark, run, folder, tmp_path, zones):
    base_args = ["--base", zones.base.path]
    run("refresh", "--landing", folder, *base_args)
    run("recover", "--landing", folder, *base_args)
    mark = {
        "mark_id": 1,
        "marked_at": START,
        "status": "on_hold",
        "movies": movie(Id=2),
    }
    write_folder(tmp_path, {"status_marks": [mark]})
    run("mark", "--marks", tmp_path / "status_marks.parquet", *base_args)
    zones.bronze.write(zones.bronze.read())
    run("compact", *base_args)
    statuses_df = zones.bronze.read().select("movies.Id", "status")
    assert_same_rows(statuses_df, [(1, "loaded"), (2, "on_hold"), (6, "new")])

    run("validate", *base_args)
    with pytest.raises(SystemExit, match=r"budget_invalid \(2 rows\)"):
        run("validate", *base_args, "--floor", 3e6)


def test_query_command_writes_result_to_output_dir(spark, run, odd_dir, tmp_path):
    run("query", "validate_silver", "--data", odd_dir, "--out", tmp_path / "checks")
    assert spark.read.parquet(str(tmp_path / "checks")).count() == 6


def test_every_query_is_listed_and_documented(run, capsys):
    run("list")
    query_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    docs = (Path(__file__).parent.parent / "docs" / "queries.md").read_text()
    assert query_names == list(cli.discover_queries())
    assert [name for name in query_names if f"`{name}`" not in docs] == []
