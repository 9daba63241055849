"""Streaming reads of warehouse tables and landing folders."""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chanalytics.sources.lake import uri_to_path
from chanalytics.sources.tables import is_folder


def stream_files(spark: SparkSession, folder: str, schema: StructType, fmt: str = "parquet",
                 name_glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over ``folder``: each new file is read whole, in arrival order."""
    reader = spark.readStream.schema(schema).format(fmt)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.load(folder)


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """Stream the files of one table: ``<name>.parquet`` in ``tables_dir``, or the
    part files of a ``<name>.parquet/`` folder."""
    path = os.path.join(tables_dir, f"{name}.parquet")
    schema = spark.read.parquet(path).schema
    if is_folder(spark, path):
        return stream_files(spark, path, schema, files_per_batch=files_per_batch)
    return stream_files(spark, tables_dir, schema, name_glob=f"{name}.parquet",
                        files_per_batch=files_per_batch)


def stream_landed_files(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Newly landed lake files (``*.json`` at any depth) as ``source_file, body, modified_at``.

    Each file is read whole and once: landed files are immutable, which is what
    a file stream source needs (it never re-reads a rewritten file).
    """
    reader = (spark.readStream.format("text").option("wholetext", True)
              .option("recursiveFileLookup", True).option("pathGlobFilter", "*.json"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    base = folder.rstrip("/").split(":", 1)[-1].lstrip("/") + "/"
    full = uri_to_path(F.col("_metadata.file_path"))
    return reader.load(folder).select(
        F.regexp_replace(full, r"^.*?" + _escape(base), "").alias("source_file"),
        F.col("value").alias("body"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    )


def _escape(text: str) -> str:
    return re.escape(text)
