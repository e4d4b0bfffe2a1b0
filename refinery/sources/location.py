"""Path operations on any file system accessible to the Spark session."""

from collections.abc import Sequence
from copy import copy
from typing import Self

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Location:
    """A file or folder accessed through the Hadoop FileSystem API. Intended for metadata only."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self.path: str = self._path.toString()

    def __truediv__(self, name: str) -> Self:
        return self._at(self._new_path(f"{self.path}/{name}"))

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> Self:
        return self._at(self._path.getParent())

    @property
    def depth(self) -> int:
        """The number of path components below the file system root."""
        return self._path.depth()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes of files at or under this path. Supports `{a,b}` globs."""
        is_brace_glob = "{" in self.path
        paths = (
            [status.getPath() for status in self._fs.globStatus(self._path)]
            if is_brace_glob
            else []
        )
        return sum(
            self._fs.getContentSummary(path).getLength()
            for path in paths or [self._path]
        )

    def last(self, pattern: str) -> Self | None:
        """Return the last glob match under this path in name order, or None if nothing matches."""
        matches = self._glob(pattern)
        return self._at(matches[len(matches) - 1].getPath()) if matches else None

    def all(self, pattern: str) -> list[Self]:
        return [self._at(match.getPath()) for match in self._glob(pattern)]

    def files(self, pattern: str) -> list[Self]:
        return [
            self._at(match.getPath()) for match in self._glob(pattern) if match.isFile()
        ]

    def count(self, pattern: str) -> int:
        return len(self._glob(pattern))

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write text to a new file, failing if the file already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, target: Self) -> None:
        """Rename this folder to `target`, which must not already exist."""
        if target.exists():
            raise FileExistsError(f"{target.path} was written by another run")
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self.path} to {target.path}")
        # Detect a race: if the target was created after the check above, Hadoop moves the source into it.
        if (target / self.name).exists():
            raise FileExistsError(f"{target.path} was written by another run")

    def remove(self) -> None:
        """Recursively delete this folder. Use only on folders created by the current job."""
        self._fs.delete(self._path, True)

    def _glob(self, pattern: str) -> Sequence[JavaObject]:
        return self._fs.globStatus((self / pattern)._path) or []

    def _at(self, path: JavaObject) -> Self:
        """Return a Location for another qualified path on the same file system."""
        location = copy(self)
        location._path, location.path = path, path.toString()
        return location
