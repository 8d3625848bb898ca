"""Folders on any Hadoop-compatible file system, with atomically committed versions.

This module never deletes or overwrites data. To replace a result, a job writes a new numbered
version next to the old one and commits it with a marker file. Readers use the latest committed
version, so they never see partial or mixed output, and a failed job leaves the previous one intact.
"""

import json
import re
import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

COMMIT_MARKER = "_COMMITTED"

_VERSION_PATTERN = re.compile(r"v(\d+)")
_GLOB_CHARACTER = re.compile(r"([\\*?\[\]{}])")
_version_lock = threading.Lock()


@dataclass(frozen=True)
class Folder:
    """A file system path and the Spark session used to read and write it."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _location(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def _qualified(self):
        return self._files.makeQualified(self._location)

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI."""
        return self._qualified.toUri().toString()

    @property
    def depth(self) -> int:
        """The number of components in the absolute path."""
        return self._qualified.depth()

    @property
    def literal_path(self) -> str:
        """The path with glob characters escaped, so that Spark's readers match it literally."""
        return _GLOB_CHARACTER.sub(r"\\\1", self.path)

    def contains(self, path: str) -> bool:
        """Return whether ``path`` is a descendant of this folder."""
        return (
            Folder(self.spark, path)
            ._qualified.toString()
            .startswith(self._qualified.toString().rstrip("/") + "/")
        )

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._location)

    def names(self) -> list[str]:
        """List the names of this folder's entries in sorted order."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )

    def subfolders(self) -> list["Folder"]:
        """List the immediate subfolders, sorted by name."""
        statuses = self._files.listStatus(self._location)
        names = (
            status.getPath().getName() for status in statuses if status.isDirectory()
        )
        return [self / name for name in sorted(names)]

    def write_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small file by writing a temporary file and renaming it."""
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        target_file = self / name
        if target_file.exists():
            raise FileExistsError(target_file.path)
        stream = self._files.create(temp_file._location, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._files.rename(temp_file._location, target_file._location):
            raise OSError(f"Could not create {target_file.path}")

    def write_json(self, name: str, value: Any) -> None:
        """Create a small JSON file."""
        self.write_bytes(name, json.dumps(value).encode())

    def read_json(self, name: str) -> Any:
        """Read and parse a small JSON file."""
        stream = self._files.open((self / name)._location)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a DataFrame as Parquet and return a DataFrame backed by the written files."""
        table_folder = self / name
        df.write.partitionBy(*partition_by).parquet(table_folder.path)
        return self.spark.read.schema(df.schema).parquet(table_folder.literal_path)

    def read_table(self, name: str) -> DataFrame:
        """Read a Parquet table from this folder."""
        return self.spark.read.parquet((self / name).literal_path)

    def _version_numbers(self) -> list[int]:
        matches = map(_VERSION_PATTERN.fullmatch, self.names())
        return sorted((int(match[1]) for match in matches if match), reverse=True)

    def _version(self, number: int) -> "Folder":
        return self / f"v{number:06d}"

    def versions(self) -> Iterator["Folder"]:
        """Iterate over the committed versions, latest first."""
        candidates = map(self._version, self._version_numbers())
        return (version for version in candidates if (version / COMMIT_MARKER).exists())

    def has_version(self) -> bool:
        """Return whether any version has been committed."""
        return next(self.versions(), None) is not None

    def latest_version(self) -> "Folder":
        """Return the latest committed version."""
        for version in self.versions():
            return version
        raise FileNotFoundError(f"{self.path} holds no committed version")

    def commit_note(self) -> dict[str, Any]:
        """Return the metadata stored in this version's commit marker."""
        return self.read_json(COMMIT_MARKER)

    @contextmanager
    def new_version(
        self, metadata: Mapping[str, Any] | None = None
    ) -> Iterator["Folder"]:
        """Yield an empty version folder and commit it with ``metadata`` if the block succeeds.

        Only one application may write to a folder at a time.
        """
        with _version_lock:
            version = self._version(max(self._version_numbers(), default=0) + 1)
            self._files.mkdirs(version._location)
        yield version
        version.write_json(COMMIT_MARKER, dict(metadata or {}))
