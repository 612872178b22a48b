"""Versioned output store for tables, reports and models.

Overwriting a directory in place exposes partial data to readers while the job runs, and loses the table if it
fails. Instead, each publish writes to a new directory, ``<root>/<name>/v<number>-<id>``, which becomes the current
version once its commit file is written. Tables that share a version are committed atomically.
Versions from previous runs are never deleted; ``Store.superseded`` lists those a retention policy may expire.
Tables can also be overwritten by partition, with the commit referencing earlier versions for unchanged partitions.
"""

from __future__ import annotations

import json
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import groupby
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskscope.session import fills_cluster, new_checkpoint_path, create_literal_df
from deskscope.sources.files import HadoopFileSystem, MissingInputError

_COMMIT_FILE = "_COMMIT.json"
_PART = "part"
_VERSION_FOLDER = re.compile(r"v([0-9]{9})-[0-9a-f]{8}")

# Perfectly clustered data yields about one file per task plus one per partition. Allow up to this multiple of that.
_MAX_FILE_FACTOR = 4
_CLUSTERING_SAMPLE_ROWS = 10_000


def _is_head_unclustered(df: DataFrame, partition_by: Sequence[str]) -> bool:
    """Return whether the first rows of ``df`` are poorly clustered by the partition columns."""
    key_hashes = df.select(F.xxhash64(*partition_by)).head(_CLUSTERING_SAMPLE_ROWS)
    return sum(1 for _ in groupby(key_hashes)) > _MAX_FILE_FACTOR * len(set(key_hashes))


def _rebalance_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance ``df`` so each output partition gets a few well-sized files, regardless of its size.

    Skips the shuffle for large inputs already clustered by the partition columns, such as time-ordered exports.
    Verifying the clustering requires a full scan, which is skipped if the first rows are already unclustered.
    """
    if fills_cluster(df) and not _is_head_unclustered(df, partition_by):
        files_df = df.select(
            F.spark_partition_id().alias("task"),
            F.struct(*partition_by).alias("folder"),
        ).distinct()
        num_files, num_tasks, num_partitions = files_df.agg(
            F.count("task"), F.countDistinct("task"), F.countDistinct("folder")
        ).first()
        if num_files <= _MAX_FILE_FACTOR * (num_tasks + num_partitions):
            return df
    return df.hint("rebalance", *partition_by)


@dataclass
class Version:
    """A dataset version: a directory of tables, plus the schemas and metadata (``notes``) committed with them."""

    spark: SparkSession
    folder: str
    tables: dict[str, dict[str, Any]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def path(self, name: str) -> str:
        """Return the path of the table, report or model ``name`` in this version."""
        return f"{self.folder}/{name}"

    def write(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write ``df`` to this version as a Parquet table."""
        output_df = _rebalance_for_write(df, partition_by) if partition_by else df
        output_df.write.partitionBy(*partition_by).parquet(self.path(table))
        self.tables[table] = {"format": "parquet", "schema": df.schema.jsonValue()}

    def write_parts(
        self,
        table: str,
        df: DataFrame,
        partition_col: str,
        prev_version: Version | None,
    ) -> None:
        """Write a partitioned Parquet table, inheriting partitions absent from ``df`` from ``prev_version``."""
        self.write(table, df.withColumn(_PART, F.col(partition_col)), [_PART])
        partition_dirs = [
            entry
            for entry in HadoopFileSystem(self.spark).children(self.path(table))
            if entry.startswith(f"{_PART}=")
        ]
        new_partitions = {
            entry.partition("=")[2]: self.folder.rpartition("/")[2]
            for entry in partition_dirs
        }
        partition_versions = (
            prev_version.tables[table]["parts"] if prev_version else {}
        ) | new_partitions
        self.tables[table] |= {
            "schema": df.schema.jsonValue(),
            "parts": partition_versions,
        }

    def read_parts(self, table: str, values: Iterable[str]) -> DataFrame:
        """Read the partitions of ``table`` that match ``values``, given as strings."""
        metadata = self.tables[table]
        dataset_dir = self.folder.rpartition("/")[0]
        schema = StructType.fromJson(metadata["schema"])
        partition_versions = metadata["parts"]
        paths = [
            f"{dataset_dir}/{partition_versions[value]}/{table}/{_PART}={value}"
            for value in values
            if value in partition_versions
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_literal_df(self.spark, [], schema.toDDL())
        )

    def folders_used(self) -> set[str]:
        """Return the directories of this version and any earlier versions whose partitions it references."""
        version_names = {
            name
            for metadata in self.tables.values()
            for name in metadata.get("parts", {}).values()
        }
        return {
            self.folder,
            *[f"{self.folder.rpartition('/')[0]}/{name}" for name in version_names],
        }

    def write_json(self, table: str, df: DataFrame) -> None:
        """Write ``df`` to this version as JSON Lines, including null fields."""
        df.write.option("ignoreNullFields", False).json(self.path(table))
        self.tables[table] = {"format": "json", "schema": df.schema.jsonValue()}

    def read(self, table: str) -> DataFrame:
        """Read a table with its original schema and column order."""
        metadata = self.tables[table]
        if "parts" in metadata:
            return self.read_parts(table, metadata["parts"])
        schema = StructType.fromJson(metadata["schema"])
        return self.spark.read.load(
            self.path(table), metadata["format"], schema
        ).select(*schema.names)


class Store:
    """Named, versioned datasets under ``root``, which defaults to a new path in the checkpoint directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root) if root else new_checkpoint_path(spark)
        self._files = HadoopFileSystem(spark)
        self._own_versions: dict[str, list[Version]] = defaultdict(list)

    def _version_names(self, name: str) -> list[str]:
        return [
            entry
            for entry in self._files.children(self.folder(name))
            if _VERSION_FOLDER.fullmatch(entry)
        ]

    def folder(self, name: str) -> str:
        """Return the base directory of the dataset ``name``."""
        return f"{self.root}/{name}"

    def find(self, name: str) -> Version | None:
        """Return the latest committed version, or ``None`` if there isn't one."""
        for version_name in reversed(self._version_names(name)):
            version_dir = f"{self.folder(name)}/{version_name}"
            if self._files.exists(f"{version_dir}/{_COMMIT_FILE}"):
                commit = json.loads(
                    self._files.read_text(f"{version_dir}/{_COMMIT_FILE}")
                )
                return Version(
                    self.spark, version_dir, commit["tables"], commit["notes"]
                )
        return None

    def current(self, name: str) -> Version:
        """Return the latest committed version, raising ``MissingInputError`` if there isn't one."""
        version = self.find(name)
        if version is None:
            raise MissingInputError(
                f"Nothing has been published as {name} under {self.root} yet"
            )
        return version

    def superseded(self, name: str) -> list[str]:
        """List older version directories not referenced by the current one. Only in-flight readers may need them."""
        version_dirs = [
            f"{self.folder(name)}/{entry}" for entry in self._version_names(name)
        ]
        current = self.current(name)
        return sorted(
            set(version_dirs[: version_dirs.index(current.folder)])
            - current.folders_used()
        )

    @contextmanager
    def publishing(self, name: str) -> Iterator[Version]:
        """Yield a new version to write to, and commit it only if the block exits without an exception."""
        version_numbers = [
            int(_VERSION_FOLDER.fullmatch(entry)[1])
            for entry in self._version_names(name)
        ]
        version_name = (
            f"v{max(version_numbers, default=0) + 1:09d}-{uuid.uuid4().hex[:8]}"
        )
        version = Version(self.spark, f"{self.folder(name)}/{version_name}")
        yield version
        commit = json.dumps({"tables": version.tables, "notes": version.notes})
        self._files.create_text(version.path(_COMMIT_FILE), commit)
        self._own_versions[name].append(version)

    def discard_own_versions(self, name: str, keep: int) -> None:
        """Delete versions published by this instance, except the latest ``keep`` and any versions they reference."""
        published_versions = self._own_versions[name]
        retained_dirs = {
            path
            for version in published_versions[-max(keep, 1) :]
            for path in version.folders_used()
        }
        for version in published_versions:
            if version.folder not in retained_dirs:
                self._files.remove_folder(version.folder)
        self._own_versions[name] = [
            version for version in published_versions if version.folder in retained_dirs
        ]

    def read(self, name: str) -> DataFrame:
        """Read the current version of a single-table dataset."""
        return self.current(name).read(name)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Publish ``df`` as a new version of ``name`` and return the stored table."""
        with self.publishing(name) as version:
            version.write(name, df)
        return version.read(name)

    def publish_once(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Return the stored table, building and publishing it first if it doesn't exist."""
        version = self.find(name)
        return version.read(name) if version else self.publish(name, build_fn())

    def export_json(self, name: str, df: DataFrame) -> None:
        """Publish ``df`` as a new version of the JSON export ``name``."""
        with self.publishing(name) as version:
            version.write_json(name, df)
