import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from refinery import Table, Zones, build_session
from refinery.session import BROADCAST_BYTES, TASK_ROWS, settings
from tests import odd_data

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        # Most plans run against three datasets, so their generated classes are worth caching.
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to catch jobs that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Return the directories of the sample, edge-case and empty datasets, keyed by name."""
    return {
        "sample": str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"),
        "odd": odd_data.write_folder(tmp_path_factory.mktemp("odd"), odd_data.tables()),
        "empty": odd_data.write_folder(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request, data_dirs):
    return data_dirs[request.param]


@pytest.fixture
def odd_dir(data_dirs):
    return data_dirs["odd"]


@pytest.fixture
def zones(spark, tmp_path):
    return Zones(spark, str(tmp_path / "zones"))


@pytest.fixture
def as_if_large(spark):
    """Lower size thresholds so small tables use the salted, chunked and iterative code paths."""
    thresholds = {
        BROADCAST_BYTES: -1,
        TASK_ROWS: 10,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, thresholds):
        yield


@pytest.fixture(params=["small", "as_if_large"])
def either_size(request):
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def stop_before_write():
    """Simulate a crash just before a job's nth write to the table in the given folder."""

    @contextmanager
    def inject_failure(folder: str, nth: int = 1):
        original_write, write_calls = Table.write, []

        def write_or_fail(table, *args, **kwargs):
            if (
                table.folder.name == folder
                or f"/{folder}/patches/" in table.folder.path
            ):
                write_calls.append(table)
                if len(write_calls) == nth:
                    raise ConnectionAbortedError("stopped by the test")
            return original_write(table, *args, **kwargs)

        with pytest.MonkeyPatch.context() as monkeypatch:
            monkeypatch.setattr(Table, "write", write_or_fail)
            with pytest.raises(Exception, match="stopped by the test"):
                yield

    return inject_failure
