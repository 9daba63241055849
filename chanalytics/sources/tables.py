"""Parquet tables of the warehouse.

Input tables are addressed by a folder and a table name. Tables the jobs
write are *versioned*: every write goes to a new ``v<...>`` folder inside the
table's folder and is never overwritten, and readers take the newest version
that Spark has committed (the one holding ``_SUCCESS``). Replacing a table is
therefore writing a new version; nothing is deleted.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Path of an input table's Parquet file or folder."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one input table; Catalyst prunes its columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path, jvm


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system."""
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder on its file system."""
    fs, p, _ = _fs(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())


def committed_versions(spark: SparkSession, table_dir: str, prefix: str = "v") -> list[tuple[str, str]]:
    """``(name, path)`` of the committed version folders of a versioned table, sorted by name.

    One pattern finds them all by their ``_SUCCESS`` file; ``prefix`` narrows it to some versions.
    """
    fs, p, jvm = _fs(spark, table_dir)
    marks = fs.globStatus(jvm.org.apache.hadoop.fs.Path(p, f"{prefix}*/_SUCCESS"))
    folders = [mark.getPath().getParent() for mark in marks or []]
    return sorted((folder.getName(), folder.toString()) for folder in folders)


def subfolders(spark: SparkSession, path: str, prefix: str) -> list[tuple[str, str]]:
    """``(name, path)`` of the folders in ``path`` whose names begin with ``prefix``, sorted by name."""
    fs, p, jvm = _fs(spark, path)
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(p, f"{prefix}*"))
    return sorted((status.getPath().getName(), status.getPath().toString()) for status in found or [])


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """Folder of the newest committed version, or None."""
    versions = committed_versions(spark, table_dir)
    return versions[-1][1] if versions else None


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest committed version of a versioned table."""
    latest = current_version(spark, table_dir)
    if latest is None:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    return spark.read.parquet(latest)


def new_version_name() -> str:
    """A version folder name that sorts after earlier ones."""
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, table_dir: str, fmt: str = "parquet", **options) -> str:
    """Write ``df`` as a new version of the table in ``table_dir``; returns its folder."""
    path = os.path.join(table_dir, new_version_name())
    writer = df.write.mode("errorifexists").format(fmt)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save(path)
    return path


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a Parquet table at ``path`` (``append`` adds files; the default never replaces)."""
    df.write.mode(mode).parquet(path)
