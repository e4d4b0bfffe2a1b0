"""Scratch space on shared storage, so that intermediate results survive executor loss.

Each process uses its own subfolder and deletes it on exit.
"""

import atexit
import logging
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from refinery.sources.location import Location

log = logging.getLogger(__name__)

_PROCESS_FOLDER = f"refinery-{uuid4().hex}"
_roots_in_use: set[str] = set()
_scoped_folders: ContextVar[list[Location]] = ContextVar("scratch_folders")


class MaterializedFrame(NamedTuple):
    """A file-backed DataFrame that is cheap to reread and has a known size."""

    rows: DataFrame
    location: Location


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def new_scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """Return a unique scratch location under the shared root."""
    process_root = f"{get_shared_root(spark)}/{_PROCESS_FOLDER}"
    if process_root not in _roots_in_use:
        _roots_in_use.add(process_root)
        atexit.register(_clean_up, Location(spark, process_root))
    folder = Location(spark, f"{process_root}/{prefix}-{uuid4().hex}")
    _scoped_folders.get([]).append(folder)
    return folder


def stage(df: DataFrame) -> MaterializedFrame:
    """Materialize a DataFrame in scratch space to avoid recomputation and truncate its lineage."""
    return _materialize(df, new_scratch_folder(df.sparkSession, "stage"))


def stage_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> MaterializedFrame:
    """Stage the result of `compute`, then delete any intermediate results it staged."""
    folder = new_scratch_folder(spark, "stage")
    with scratch_scope():
        return _materialize(compute(), folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in the block on exit. Results must be stored elsewhere."""
    created_folders: list[Location] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            _clean_up(folder)


def _materialize(df: DataFrame, folder: Location) -> MaterializedFrame:
    df.write.parquet(folder.path, compression="snappy")
    return MaterializedFrame(
        df.sparkSession.read.schema(df.schema).parquet(folder.path), folder
    )


def _clean_up(own_folder: Location) -> None:
    """Delete a folder, logging errors so that cleanup never fails a job or masks its exception."""
    try:
        own_folder.remove()
    except Exception as error:
        log.warning("could not remove %s: %s", own_folder.path, error)
