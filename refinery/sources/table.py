"""Versioned, file-based tables that can be safely overwritten by a job that reads them.

Spark's overwrite mode deletes the target before writing, and append mode doesn't validate the
schema. Here, every write is staged in a hidden folder and committed with a single rename:

    <table>/v00000002/_table.json         schema and file format
    <table>/v00000002/<label>/part-...    the overwrite that created this version
    <table>/v00000002/<label>/part-...    one additional segment per append
    <table>/patches/v00000002/            narrow table of row-level changes, if any

The highest version is the current one. A table supports one writer at a time and any number of
readers.
"""

import json
import logging
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from refinery.session import run_concurrently
from refinery.sources import names
from refinery.sources.location import Location
from refinery.sources.patches import build_patch_rows, build_merge_on_read_sql
from refinery.sources.scratch import MaterializedFrame

log = logging.getLogger(__name__)

VERSIONS = "v" + "[0-9]" * 8
_DESCRIPTION = "_table.json"
_LABEL = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")

# Folders committed by this process. These are the only ones it may delete.
_published: set[str] = set()


class SchemaMismatchError(ValueError):
    """Raised when the columns being written don't match the table schema."""


class Version(NamedTuple):
    """Metadata for one version of a table.

    Data files are in `folder`, or at `origin` if they were imported in place. A folder that only
    compacts small segments keeps the previous version's `number`, and lists in `borrowed` the
    existing segments that it references without moving them.
    """

    number: int
    folder: Location
    schema: StructType
    format: str = "parquet"
    origin: str | None = None
    borrowed: Sequence[str] = ()

    def pieces(self) -> list[Location]:
        """Return this version's segment folders, one per write."""
        return [
            self.folder.parent / segment for segment in self.borrowed
        ] + self.folder.all("[^_]*")


class Table:
    """A versioned table at `path`, kept registered as an external table if `name` is given.

    `format` can be any Spark file format and applies only to new tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str | None = None,
        format: str = "parquet",
    ):
        self.spark = spark
        self.folder = Location(spark, path)
        self.name = name
        self._first_format = format.lower()
        self._own_versions: list[Location] = []

    def exists(self) -> bool:
        return self.folder.last(VERSIONS) is not None

    def current(self) -> Version:
        version = self._current()
        if version is None:
            raise FileNotFoundError(f"no table has been written to {self.folder.path}")
        return version

    def versions(self) -> list[Version]:
        """Return the retained versions, oldest first."""
        stored_versions = [
            _read_version(file.parent) for file in self.folder.all(f"v*/{_DESCRIPTION}")
        ]
        return list({version.number: version for version in stored_versions}.values())

    @property
    def columns(self) -> list[str]:
        return self.current().schema.names

    def last_label(self, pattern: str) -> str | None:
        """Return the last committed write label matching a glob, ordered by version, then name."""
        segment = self.folder.last(f"{VERSIONS}/{pattern}")
        return segment and segment.name

    def written(self, label: str) -> DataFrame | None:
        """Return the rows committed under `label`, or None. Empty once maintenance removes them."""
        folder = self.folder.last(f"{VERSIONS}/{label}")
        if folder is None:
            return None
        has_metadata = (folder.parent / _DESCRIPTION).exists()
        return self._scan(
            folder, _read_version(folder.parent) if has_metadata else self.current()
        )

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a snapshot of the current or given version. Later writes don't affect the result."""
        version = version or self.current()
        base_df = self._scan(self._data(version), version)
        patches = self.patches(version.folder)
        if not patches.exists():
            return base_df
        query = build_merge_on_read_sql(version.schema, patches.current().schema)
        return self.spark.sql(query, stored=base_df, patches=patches.read())

    def stored(self) -> MaterializedFrame:
        """Return the current rows and their location, for size-aware operators."""
        version = self.current()
        return MaterializedFrame(self.read(version), self._data(version))

    def by_name(self) -> DataFrame:
        """Register the current version and read it through the catalog."""
        self.register()
        return self.spark.table(self.name)

    def write(
        self,
        rows: DataFrame,
        exclude: Sequence[str] = (),
        mode: str = "append",
        *,
        replace_schema: bool = False,
        label: str | None = None,
        notes: Sequence[str] = (),
    ) -> DataFrame:
        """Append to or overwrite the table, and return the written rows read back from storage.

        Columns in `exclude` are dropped; the rest are resolved by name, ignoring order and case.
        Mismatched names or types are rejected unless an overwrite sets `replace_schema`. A write
        whose `label` is already committed is skipped, which makes retries idempotent.

        Columns in `notes` are not part of the table schema but are returned with the written rows,
        so that a job can report on them without recomputing them.
        """
        if mode not in ("append", "overwrite"):
            raise ValueError(f"mode must be 'append' or 'overwrite', not {mode!r}")
        if replace_schema and mode == "append":
            raise ValueError("only an overwrite can replace the schema")
        if label is not None and not _LABEL.fullmatch(label):
            raise ValueError(f"{label!r} is not usable as a folder name")

        if label and (committed_df := self.written(label)) is not None:
            log.info("%s already has the write %s", self.folder.path, label)
            self._announce()
            return committed_df

        rows = rows.drop(*exclude) if exclude else rows
        current = self._current()
        if current and not replace_schema:
            rows = _conform_to_schema(
                rows, StructType([*current.schema, *[rows.schema[n] for n in notes]])
            )
        label = label or uuid4().hex
        is_append = current is not None and mode == "append"
        if (
            is_append
            and not current.origin
            and not self.patches(current.folder).exists()
        ):
            version = current
            with self._publishing(current.folder / label) as staging_folder:
                rows.write.save(staging_folder.path, current.format)
            self._announce()
        else:
            # Imported files are externally owned, and existing patches must not apply to new rows.
            existing_writes = {uuid4().hex: self.read(current)} if is_append else {}
            schema = StructType(
                [field for field in rows.schema if field.name not in notes]
            )
            version = self._following(current, schema)
            self.publish(version, {label: rows} | existing_writes)
        log.info("stored the %s %s in %s", mode, label, version.folder.path)
        return self._scan(version.folder / label, version._replace(schema=rows.schema))

    def overwrite(
        self, rows: DataFrame, exclude: Sequence[str] = (), **options
    ) -> DataFrame:
        """Replace the table's contents; see `write`."""
        return self.write(rows, exclude, "overwrite", **options)

    def patch(
        self, changes_df: DataFrame, key: str, label: str, inserts: bool = False
    ) -> None:
        """Update rows without rewriting the table; the next overwrite compacts the patches.

        `changes_df` has one row per `patch_key`. Its other columns update the rows where the SQL
        expression `key` equals that value. With `inserts`, it must hold complete rows, which are
        upserted. Until compaction, the table is registered as a merge-on-read view.
        """
        patches = self.patches(self.current().folder)
        patch_number = patches.folder.count(f"{VERSIONS}/[^_]*")
        patches.write(
            build_patch_rows(changes_df, key, inserts, patch_number), label=label
        )
        self._announce()

    def patches(self, version_folder: Location) -> "Table":
        folder = self.folder / f"patches/{version_folder.name}"
        return Table(
            self.spark,
            folder.path,
            self.name and names.get_backing_table_names(self.name)["patches"],
        )

    def create(self, schema: StructType) -> None:
        """Create an empty table if it doesn't exist."""
        if not self.exists():
            self.publish(self._following(None, schema), {})

    def adopt(self, path: str, schema: StructType) -> None:
        """Import existing Parquet files as a new version without copying or ever modifying them."""
        source_path = Location(self.spark, path).path
        version = self._following(self._current(), schema)
        self.publish(version._replace(format="parquet", origin=source_path), {})

    def next_version(self) -> Version:
        current = self.current()
        return self._following(current, current.schema)

    def publish(
        self,
        version: Version,
        writes: Mapping[str, DataFrame | None],
        validate: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Commit labeled DataFrames as a new version, unless `validate` raises on the staged data.

        A label mapped to None is recorded as committed without writing any data.
        """
        with self._publishing(version.folder) as staging_folder:
            write_tasks = []
            for label, df in writes.items():
                if df is None:
                    (staging_folder / label).make_folder()
                else:
                    write_tasks.append(
                        partial(
                            df.write.save, (staging_folder / label).path, version.format
                        )
                    )
            if write_tasks:
                run_concurrently(self.spark, *write_tasks)
            _write_version_metadata(staging_folder, version)
            if validate:
                validate(self._scan(staging_folder, version))
        _published.update((version.folder / label).path for label in writes)
        self._own_versions.append(version.folder)
        self._announce()

    def register(self) -> None:
        """Register the table's current version in the catalog."""
        version = self.current()
        table_spec = self._data(version).path, version.schema, version.format
        patches = self.patches(version.folder)
        if not patches.exists():
            names.register_external_table(self.spark, self.name, *table_spec)
            return
        names.register_external_table(
            self.spark, names.get_backing_table_names(self.name)["stored"], *table_spec
        )
        patches.register()
        query = build_merge_on_read_sql(version.schema, patches.current().schema)
        names.register_view(self.spark, self.name, query)

    def unregister(self) -> None:
        """Drop the table's catalog entry, if it exists, without deleting its data."""
        names.unregister(self.spark, self.name)

    def drop_own_history(self, keep: int) -> None:
        """Delete all but the latest `keep` versions written by this instance.

        Versions whose segments are referenced by a later version are left to table maintenance.
        """
        while len(self._own_versions) > max(keep, 1):
            folder = self._own_versions.pop(0)
            referenced = [
                segment for version in self.versions() for segment in version.borrowed
            ]
            if not any(segment.startswith(folder.name) for segment in referenced):
                for expired_folder in [
                    folder,
                    *self.patches(folder).folder.all(VERSIONS),
                ]:
                    remove_if_own(expired_folder)

    def _current(self) -> Version | None:
        folder = self.folder.last(VERSIONS)
        return folder and _read_version(folder)

    def _following(self, current: Version | None, schema: StructType) -> Version:
        if current is None:
            return Version(1, self.folder / "v00000001", schema, self._first_format)
        folder = self.folder / f"v{int(current.folder.name[1:]) + 1:08d}"
        return Version(current.number + 1, folder, schema, current.format)

    def _data(self, version: Version) -> Location:
        if version.origin:
            return Location(self.spark, version.origin)
        if version.borrowed:
            return (
                self.folder
                / f"{{{','.join([version.folder.name, *version.borrowed])}}}"
            )
        return version.folder

    def _scan(self, data: Location, version: Version) -> DataFrame:
        reader = self.spark.read.option("recursiveFileLookup", True)
        return reader.load(data.path, version.format, version.schema)

    def _announce(self) -> None:
        if self.name:
            self.register()

    @contextmanager
    def _publishing(self, target: Location) -> Iterator[Location]:
        """Yield a hidden staging folder that is renamed to `target` if the block succeeds."""
        staging_folder = self.folder / f"_pending-{uuid4().hex}"
        try:
            yield staging_folder
            staging_folder.rename(target)
        except Exception:
            staging_folder.remove()
            raise
        _published.add(target.path)


def remove_if_own(folder: Location) -> bool:
    """Delete a version or segment if this process wrote it. Return whether it was deleted."""
    is_owned = folder.path in _published
    if is_owned:
        folder.remove()
        _published.remove(folder.path)
    return is_owned


def _write_version_metadata(folder: Location, version: Version) -> None:
    metadata = version._replace(schema=version.schema.jsonValue())._asdict()
    del metadata["folder"]
    (folder / _DESCRIPTION).write_text(json.dumps(metadata))


def _read_version(folder: Location) -> Version:
    metadata = {"number": int(folder.name[1:])} | json.loads(
        (folder / _DESCRIPTION).read_text()
    )
    return Version(
        folder=folder, **metadata | {"schema": StructType.fromJson(metadata["schema"])}
    )


def _conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Validate column names and types, then match the schema's column order and casing."""

    def normalize_fields(struct: StructType) -> list[str]:
        return sorted(field.simpleString().lower() for field in struct)

    if rows.schema.simpleString() == schema.simpleString():
        return rows
    actual = normalize_fields(rows.schema)
    expected = normalize_fields(schema)
    if actual != expected:
        raise SchemaMismatchError(
            f"the table has no {[column for column in actual if column not in expected]}, "
            f"the rows have no {[column for column in expected if column not in actual]}"
        )
    column_indices = {name.lower(): index for index, name in enumerate(rows.columns)}
    return rows.select(
        *[rows[column_indices[name.lower()]].alias(name) for name in schema.names]
    )
