"""Intermediate tables and binary files in the cluster's shared folder.

Executors share only the folder that ``spark.checkpoint.dir`` names. Binary
files get a fresh name on every task attempt; a file counts only once its name
stands in a committed Spark table, so a lost executor or a repeated task leaves
unused files, never wrong results.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from chanalytics.session import scratch_path

# Where each table that ``stored`` wrote lies, and lists of the tables written while ``stored_alone`` waits.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_waiting: list[list[DataFrame]] = []


# Whole texts are wide rows, so fewer than usual go to a Python worker at a time.
TEXTS_PER_BATCH = 1000
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Send at most ``TEXTS_PER_BATCH`` rows at a time to Python from now on in this session."""
    rows = int(spark.conf.get(_BATCH_ROWS))
    if not 0 < rows <= TEXTS_PER_BATCH:
        spark.conf.set(_BATCH_ROWS, str(TEXTS_PER_BATCH))


@contextmanager
def frugal(spark: SparkSession):
    """Run the queries inside with less memory and disk; the session's settings are as before afterwards."""
    settings = {
        _BATCH_ROWS: str(TEXTS_PER_BATCH),
        # Nobody reads a query's shuffle files once its result is there.
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder once and read it back, which cuts its lineage."""
    spark = df.sparkSession
    path = f"{scratch_path(spark, name)}-{uuid.uuid4().hex[:8]}"
    with frugal(spark):
        df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    for made in _waiting:
        made.append(table)
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` wrote, once nothing that reads them is left to run; others stay."""
    for table in tables:
        if table in _folders:
            spark = table.sparkSession
            path = spark._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def stored_alone(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """Store what ``make`` returns, then delete the tables that it stored on the way."""
    on_the_way: list[DataFrame] = []
    _waiting.append(on_the_way)
    try:
        df = make()
    finally:
        _waiting.remove(on_the_way)
    result = stored(df, name)
    discard(*on_the_way)
    return result


def new_folder(spark: SparkSession, name: str) -> str:
    """An unused folder name under the shared folder."""
    return f"{scratch_path(spark, name)}-{uuid.uuid4().hex[:8]}"


def _file_system(uri: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri)


def create_file(folder: str, suffix: str):
    """Open a new, uniquely named file in ``folder``; returns its URI and a binary stream."""
    uri = posixpath.join(folder, uuid.uuid4().hex + suffix)
    system, path = _file_system(uri)
    system.create_dir(posixpath.dirname(path), recursive=True)
    return uri, system.open_output_stream(path, compression=None)


def open_file(uri: str):
    """Open a file for random access."""
    system, path = _file_system(uri)
    return system.open_input_file(path)


def one_task_per_file(files: DataFrame) -> DataFrame:
    """Spread the rows of a small table of file names evenly over tasks."""
    return files.repartition(max(1, files.count()))
