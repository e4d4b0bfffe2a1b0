"""Table maintenance: compaction, version retention and format migration. Rows are not modified."""

import re
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_json, xxhash64

from refinery.session import run_concurrently
from refinery.sources.location import Location
from refinery.sources.table import VERSIONS, Table, remove_if_own
from refinery.sources.zones import TABLE_NAMES, Zones

SMALL_PIECE_BYTES = 128 * 1024 * 1024

# Sorts before every version. Its empty subfolders preserve labels after their data is removed.
_PAST_LABELS = "v00000000"
_UNLABELLED = re.compile("[0-9a-f]{32}")


def maintain(
    table: Table, keep: int, small_bytes: int = SMALL_PIECE_BYTES
) -> list[str]:
    """Compact small files in the current version and expire all but the latest `keep` versions.

    Large data folders stay in place, and patches are merged in. Labels are preserved after their
    data is removed, so a restarted load or stream still skips its completed writes. Safe to rerun
    if interrupted.

    The library deletes only what the current process wrote. Returns the paths of obsolete folders
    from earlier runs, for the storage owner to remove.
    """
    if keep < 1:
        raise ValueError("the current version must be kept")
    _compact_small_files(table, small_bytes)
    if table.name:
        table.register()

    retained_versions = table.versions()[-keep:]
    retained_folders = {version.folder.name for version in retained_versions} | {
        _PAST_LABELS
    }
    referenced = {path for version in retained_versions for path in version.borrowed}
    obsolete: list[Location] = []
    for folder in table.folder.all(VERSIONS):
        if folder.name in retained_folders:
            continue
        data_dirs = folder.all("[^_]*")
        unreferenced = [
            d for d in data_dirs if f"{folder.name}/{d.name}" not in referenced
        ]
        for label in _get_labels(unreferenced):
            (table.folder / _PAST_LABELS / label).make_folder()
        obsolete += [folder] if len(unreferenced) == len(data_dirs) else unreferenced
        obsolete += table.patches(folder).folder.all(VERSIONS)
    return [folder.path for folder in obsolete if not remove_if_own(folder)]


def migrate_zones(zones: Zones, format: str) -> None:
    """Migrate the four zone tables to another file format, keeping their names.

    Bronze has the most complex types and is migrated first, so an unavailable or incompatible
    format fails before anything changes. Rerunning resumes an interrupted migration.
    """
    tables = [table for table in map(zones.table, TABLE_NAMES) if table.exists()]
    for batch in filter(None, [tables[:1], tables[1:]]):
        run_concurrently(
            zones.spark, *[partial(migrate, table, format) for table in batch]
        )


def migrate(table: Table, format: str) -> None:
    """Rewrite a table in `format` if all values are preserved. Later writes use the new format."""
    version = table.next_version()
    source_df = table.read()

    def validate_copy(migrated_df: DataFrame) -> None:
        hashes = _hash_rows(source_df, 1).union(_hash_rows(migrated_df, -1))
        if any(hashes.agg(F.sum("side"), F.sum(col("side") * col("hash"))).first()):
            raise ValueError(
                f"{format} does not keep the values of {table.folder.path}"
            )

    if version.format != format.lower():
        table.publish(
            version._replace(format=format.lower()),
            {uuid4().hex: source_df},
            validate_copy,
        )


def _hash_rows(rows: DataFrame, side: int) -> DataFrame:
    row_json = to_json(
        struct("*"), {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"}
    )
    return rows.select(lit(side), xxhash64(row_json).cast("decimal(20)")).toDF(
        "side", "hash"
    )


def _compact_small_files(table: Table, small_bytes: int) -> None:
    """Compact small files and patches, carrying over all labels so the latest run is unchanged."""
    current = table.current()
    compacted = table.next_version()._replace(number=current.number)
    data_dirs = current.pieces()
    labels = dict.fromkeys(_get_labels(data_dirs))
    if table.patches(current.folder).exists():
        table.publish(compacted, labels | {uuid4().hex: table.read()})
        return

    sizes = {
        f"{data_dir.parent.name}/{data_dir.name}": data_dir.size()
        for data_dir in data_dirs
    }
    small_dirs = [
        data_dir for data_dir, size in sizes.items() if 0 < size < small_bytes
    ]
    large_dirs = [data_dir for data_dir, size in sizes.items() if size >= small_bytes]
    if len(small_dirs) > 1:
        paths = [(table.folder / data_dir).path for data_dir in small_dirs]
        df = table.spark.read.load(paths, current.format, current.schema)
        df = df.coalesce(sum(map(sizes.get, small_dirs)) // small_bytes + 1)
        table.publish(
            compacted._replace(borrowed=large_dirs), labels | {uuid4().hex: df}
        )


def _get_labels(data_dirs: list[Location]) -> list[str]:
    return [
        data_dir.name
        for data_dir in data_dirs
        if not _UNLABELLED.fullmatch(data_dir.name)
    ]
