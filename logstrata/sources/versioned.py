"""Versioned Parquet tables for incremental and streaming jobs.

Overwriting a directory is not atomic, and a job that fails midway cannot tell which changes it has applied. Instead,
Spark always writes to a new directory, and a small JSON manifest then lists the directories that make up the table,
along with the job's progress metadata::

    TABLE/data-4f1c.../day=2024-03-05/part-....parquet
    TABLE/_versions/000000000007.json

A table supports one writer at a time. To use a table format such as Delta Lake or Iceberg, only this module needs
to be replaced.
"""

import json
from collections import deque
from collections.abc import Iterable, Mapping
from copy import copy
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logstrata.schemas import without
from logstrata.session import limit_listing_parallelism
from logstrata.sources.files import Folder, OwnedFolder
from logstrata.sources.partitioning import UNPARTITIONED, Partitioning, use_small_tasks


def partition_of(folder: str) -> str:
    """Extract the partition value from a partition directory path."""
    return folder.rpartition("=")[2]


def contains_versioned_tables(folder: Folder) -> bool:
    """Return whether any subdirectory is a versioned table."""
    return folder.count("*/_versions") > 0


class VersionedTable:
    """A partitioned Parquet table with atomic commits."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partitioning: Partitioning = UNPARTITIONED,
    ):
        """Open the table at ``path``, or start an empty one with the given schema and partitioning if none exists."""
        self.spark = spark
        self._root = Folder(spark, path)
        self._versions = Folder(spark, f"{path}/_versions")
        self._own_folders: dict[str, OwnedFolder] = {}
        # Versions superseded by this instance's commits, each with the directories that commit dropped from the table.
        self._replaced: deque[tuple[int, set[str]]] = deque()
        manifest = _latest_version(self._versions)
        if (
            manifest
            and StructType.fromJson(manifest["schema"]).simpleString()
            != schema.simpleString()
        ):
            raise ValueError(f"{path} holds a table with other columns")
        self.schema = schema
        self.partitioning = Partitioning(*manifest.get("partitioning", partitioning))
        self.version: int = manifest.get("version", 0)
        self.folders: dict[str, list[str]] = manifest.get("folders", {})
        self.notes: dict[str, Any] = manifest.get("notes", {})

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open an existing table. Raises ``FileNotFoundError`` if there is none."""
        manifest = _latest_version(Folder(spark, f"{path}/_versions"))
        if not manifest:
            raise FileNotFoundError(f"no table at {path}")
        return cls(spark, path, StructType.fromJson(manifest["schema"]))

    @property
    def path(self) -> str:
        """The table's root path."""
        return self._root.path

    @property
    def partitions(self) -> set[str]:
        """The table's non-empty partitions."""
        return set(self.folders)

    def folders_of(self, partitions: Iterable[str] | None = None) -> list[str]:
        """List current directories of ``partitions`` (default: all), relative to the table and oldest first in each."""
        selected = sorted(self.folders if partitions is None else partitions)
        return [
            folder
            for partition in selected
            for folder in self.folders.get(partition, [])
        ]

    def size_of(self, folders: Iterable[str]) -> int:
        """Return the total size in bytes of the given table directories."""
        return sum(self._root.size(folder) for folder in folders)

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current version of ``partitions`` (default: all). Other partitions are not listed or opened."""
        return self.read_folders(self.folders_of(partitions))

    def read_folders(self, folders: Iterable[str]) -> DataFrame:
        """Read the given table directories, whether committed or staged."""
        paths = [f"{self.path}/{folder}" for folder in folders]
        with limit_listing_parallelism(self.spark):
            df = self.spark.read.schema(self.schema).parquet(*paths)
        return df if paths else df.limit(0)

    def without(self, *columns: str) -> Self:
        """Return a view of the current version that excludes ``columns``, intended for reading only."""
        view = copy(self)
        view.schema = without(self.schema, *columns)
        return view

    def write(
        self,
        rows: DataFrame,
        replacing: Iterable[str] = (),
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically truncate the partitions in ``replacing``, append ``rows`` and record ``notes`` as metadata."""
        self.commit(self.stage(rows, arrange=True), replacing, notes)

    def stage(
        self,
        rows: DataFrame,
        rows_per_file: int = 0,
        arrange: bool = False,
        label: str = "data",
    ) -> list[str]:
        """Write ``rows`` without committing them and return the new directories, prefixed with ``label``.

        If ``arrange`` is set, rows are rebalanced by partition and sorted by ``slot`` when that column exists.
        """
        target = OwnedFolder(self.spark, self.path, label)
        partition_col = self.partitioning.name
        rows = rows.select(*self.schema.names)
        output_df = (
            self.partitioning.gather(rows) if arrange else self.partitioning.label(rows)
        )
        if arrange and "slot" in self.schema.names:
            output_df = output_df.sortWithinPartitions(partition_col, "slot")
        with use_small_tasks(rows.sparkSession):
            output_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
                partition_col
            ).parquet(target.path)
        staged = [
            f"{target.name}/{folder}" for folder in target.names(f"{partition_col}=")
        ]
        self._own_folders.update(dict.fromkeys(staged, target))
        if not staged:
            target.remove()
        return staged

    def commit(
        self,
        staged: Iterable[str] = (),
        replacing: Iterable[str] = (),
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Commit the next version. Fails if another writer has committed since this instance's current version."""
        staged, truncated = list(staged), set(replacing)
        folders = {
            partition: list(self.folders[partition])
            for partition in self.partitions - truncated
        }
        for folder in staged:
            folders.setdefault(partition_of(folder), []).append(folder)
        state = {
            "version": self.version + 1,
            "folders": folders,
            "notes": {**self.notes, **(notes or {})},
        }
        layout = {"schema": self.schema.jsonValue(), "partitioning": self.partitioning}
        if (self._versions.last_name("*.json") or "") > _version_file(self.version):
            raise FileExistsError(f"another writer has changed {self.path}")
        self._versions.publish_text(
            _version_file(state["version"]), json.dumps(state | layout, sort_keys=True)
        )
        self._replaced.append(
            (self.version, set(self.folders_of(truncated)).difference(staged))
        )
        self.version, self.folders, self.notes = (
            state["version"],
            state["folders"],
            state["notes"],
        )

    def sweep(self, keep_versions: int = 0) -> None:
        """Vacuum files this instance wrote and later replaced, retaining the last ``keep_versions`` prior versions."""
        while len(self._replaced) > keep_versions:
            version, folders = self._replaced.popleft()
            self._versions.withdraw(_version_file(version))
            for folder in self._own_folders.keys() & folders:
                parent_dir = self._own_folders.pop(folder)
                is_referenced = parent_dir in self._own_folders.values()
                parent_dir.remove(folder.partition("/")[2] if is_referenced else "")

    def unused_folders(self) -> list[str]:
        """List paths the current version does not reference. Their owner may delete them if no job uses the table."""
        all_folders = {
            f"{data_dir}/{folder}"
            for data_dir in self._root.names("data-")
            for folder in self._root.names(
                f"{self.partitioning.name}=", within=data_dir
            )
        }
        return [
            f"{self.path}/{folder}"
            for folder in sorted(all_folders.difference(self.folders_of()))
        ]


def _version_file(version: int) -> str:
    return f"{version:012d}.json"


def _latest_version(versions_dir: Folder) -> dict[str, Any]:
    name = versions_dir.last_name("*.json")
    return json.loads(versions_dir.read_text(name)) if name else {}
