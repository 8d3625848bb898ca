"""A copy-on-write Parquet table: each version rewrites some partitions and reuses the rest."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from curvefold.functions.columns import named, quoted
from curvefold.plans.bounded import create_local_table
from curvefold.sources.folders import Folder

# Partition numbers wrap around at this limit, which bounds the size of each version's metadata.
MAX_PARTITIONS = 1 << 16
_HASH_PARTITIONS = 256

_PARTITION_COLUMN = "partition_no"


@dataclass(frozen=True)
class PartitionedTable:
    """A table partitioned by ranges of ``span`` values for integer keys, otherwise by key hash."""

    folder: Folder
    schema: StructType
    key: str
    span: int

    @property
    def partition(self) -> Column:
        """The expression that computes a row's partition number from its key."""
        if isinstance(self.schema[self.key].dataType, IntegralType):
            return F.expr(f"pmod({quoted(self.key)} DIV {self.span}, {MAX_PARTITIONS})")
        return F.pmod(F.xxhash64(named(self.key)), F.lit(_HASH_PARTITIONS))

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the sorted, distinct partition numbers of the rows in ``df``."""
        return sorted(
            partition_no
            for (partition_no,) in df.select(self.partition).distinct().collect()
        )

    def note(self) -> dict[str, Any]:
        """Return the latest commit metadata, with ``rewritten`` partitions and custom entries."""
        metadata = (
            self.folder.latest_version().commit_note()
            if self.folder.has_version()
            else {}
        )
        if metadata.get("span", self.span) != self.span:
            raise ValueError(
                f"{self.folder.path} is partitioned in spans of {metadata['span']}"
            )
        return metadata

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the given partitions, or all by default, without listing any other files."""
        manifest = self.note().get("homes", {})
        selected_partitions = (
            manifest.keys()
            if partitions is None
            else manifest.keys() & map(str, partitions)
        )
        paths = [
            self.folder / f"{manifest[p]}/rows/{_PARTITION_COLUMN}={p}"
            for p in sorted(selected_partitions)
        ]
        if not paths:
            return create_local_table(self.folder.spark, [], self.schema.toDDL())
        reader = self.folder.spark.read.schema(self.schema)
        return reader.parquet(*(path.literal_path for path in paths))

    def rewrite(
        self,
        partitions: Collection[int],
        df: DataFrame,
        metadata: Mapping[str, Any] | None = None,
    ) -> None:
        """Commit ``df``, overwriting ``partitions`` and any other partition it has rows in."""
        manifest = self.note().get("homes", {})
        manifest = {p: manifest[p] for p in manifest.keys() - map(str, partitions)}
        commit_metadata = {
            **(metadata or {}),
            "span": self.span,
            "rewritten": partitions,
            "homes": manifest,
        }
        with self.folder.new_version(commit_metadata) as version:
            version.write_table(
                "rows",
                df.withColumn(_PARTITION_COLUMN, self.partition),
                [_PARTITION_COLUMN],
            )
            for partition_folder in (version / "rows").subfolders():
                manifest[partition_folder.path.rpartition("=")[2]] = (
                    version.path.rpartition("/")[2]
                )
