"""Keyed tables in hash partitions, whose versions share the partitions that did not change.

Rows lie in folders by the hash of their key. A version is a small table that lists the
folders of each partition, so a change writes the partitions that its keys fall in and a new
list. A lookup reads those partitions alone. Nothing is overwritten: who reads an earlier
version goes on undisturbed, and a write that stops before its list is committed has no effect.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chanalytics.sources.tables import committed_versions, subfolders

# Appended folders that a partition may have before they are merged into one.
MAX_FOLDERS = 16


@dataclass(frozen=True)
class PartitionedTable:
    """A table of ``schema`` under ``folder``; ``n_partitions`` holds for its whole life."""

    spark: SparkSession
    folder: str
    keys: tuple[str, ...]
    schema: StructType
    n_partitions: int = 64

    def _partition(self) -> F.Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.n_partitions)).cast("int")

    def has_version(self, prefix: str = "v") -> bool:
        """Whether a version whose name begins with ``prefix`` is committed."""
        return bool(committed_versions(self.spark, self.folder, prefix))

    def folders(self, before: str | None = None) -> dict[int, list[str]]:
        """The folders of each partition in the newest version (of those named before ``before``)."""
        versions = [path for name, path in committed_versions(self.spark, self.folder) if not before or name < before]
        if not versions:
            return {}
        return {row["partition"]: row["folders"] for row in self.spark.read.parquet(versions[-1]).collect()}

    def touched_by(self, rows: DataFrame) -> list[int]:
        """The partitions that the keys of ``rows`` fall in."""
        return [row[0] for row in rows.select(self._partition()).distinct().collect()]

    def read(self, partitions: Collection[int] | None = None, before: str | None = None) -> DataFrame:
        """The rows of some partitions, or of all."""
        return self._rows(self.folders(before), partitions)

    def _rows(self, folders: dict[int, list[str]], partitions: Collection[int] | None) -> DataFrame:
        paths = [path for number, own in folders.items() if partitions is None or number in partitions for path in own]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def append(self, rows: DataFrame, version: str) -> None:
        """Commit a version with ``rows`` added. Partitions of many folders are written anew as one."""
        folders = self.folders(before=version)
        crowded = [number for number, own in folders.items() if len(own) >= MAX_FOLDERS]
        if crowded:
            rows = rows.select(*self.schema.names).unionByName(self._rows(folders, crowded))
        self._commit(rows, {number: own for number, own in folders.items() if number not in crowded}, version)

    def replace(self, rows: DataFrame, partitions: Collection[int] | None, version: str) -> None:
        """Commit a version in which ``rows`` stand in place of some partitions, or of all."""
        kept = self.folders(before=version) if partitions is not None else {}
        self._commit(rows, {number: own for number, own in kept.items() if number not in partitions}, version)

    def _commit(self, rows: DataFrame, kept: dict[int, list[str]], version: str) -> None:
        attempt = uuid.uuid4().hex[:8]
        data = os.path.join(self.folder, "data", f"{version}-{attempt}")
        # Rebalancing gathers a partition in few files and splits one that is large.
        (rows.select(*self.schema.names, self._partition().alias("_partition")).hint("rebalance", "_partition")
         .write.partitionBy("_partition").parquet(data))
        folders = {number: list(own) for number, own in kept.items()}
        for name, path in subfolders(self.spark, data, "_partition="):
            folders.setdefault(int(name.partition("=")[2]), []).append(path)
        listed = self.spark.createDataFrame(sorted(folders.items()), "partition int, folders array<string>")
        listed.coalesce(1).write.parquet(os.path.join(self.folder, f"{version}-{attempt}"))
