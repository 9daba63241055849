"""Streaming jobs: incremental message load, daily activity totals, detection upserts."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanalytics.operators.loads import insert_new, keep_first, upsert
from chanalytics.plans.ingest import (
    CSV_ORDER,
    DETECTION_COLUMNS,
    DETECTION_KEY,
    LAKE_ORDER,
    MESSAGE_KEY,
    RAW_MESSAGE_COLUMNS,
)
from chanalytics.plans.staging import stage_messages
from chanalytics.sources.lake import (
    classify_lake_files,
    drops_as_lake_rows,
    flatten_messages,
    read_lake_drops,
)
from chanalytics.sources.partitions import PartitionedTable
from chanalytics.sources.tables import committed_versions


def _batch_prefix(batch_id: int) -> str:
    return f"v{batch_id:012d}"


def committed_batches(spark: SparkSession, target: str) -> dict[int, str]:
    """Folder of each committed micro-batch output (the first committed attempt per batch)."""
    out: dict[int, str] = {}
    for name, path in committed_versions(spark, target):
        batch_id = int(name[1:13])
        out.setdefault(batch_id, path)
    return out


def write_batch_once(df: DataFrame, target: str, batch_id: int) -> None:
    """Write a micro-batch's output unless an earlier attempt already committed it.

    A retried batch whose output was committed does nothing; an attempt that
    failed before committing leaves an uncommitted folder that readers skip,
    and the retry writes a fresh attempt folder. Nothing is overwritten.
    """
    if committed_versions(df.sparkSession, target, _batch_prefix(batch_id)):
        return
    name = f"{_batch_prefix(batch_id)}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(os.path.join(target, name))


def appended_rows(spark: SparkSession, target: str, schema, exclude_batch: int | None = None) -> DataFrame:
    """Rows appended so far by a stream: one committed folder per batch."""
    paths = [p for b, p in sorted(committed_batches(spark, target).items()) if b != exclude_batch]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def known_keys(spark: SparkSession, stored: DataFrame, target: str) -> PartitionedTable:
    """The keys of all stored and appended posts, kept beside ``target`` in hash partitions."""
    return PartitionedTable(spark, f"{target.rstrip('/')}-keys", MESSAGE_KEY, stored.select(*MESSAGE_KEY).schema)


def _keyed(rows: DataFrame) -> DataFrame:
    return rows.select(*MESSAGE_KEY).dropna()


def load_batch(stored: DataFrame, records: DataFrame, target: str, batch_id: int) -> None:
    """Append the posts of a micro-batch of lake records whose keys are new.

    Only those partitions of the known keys are read that the batch's keys fall in. The
    keys of the appended rows are added last, taken from what was written: a batch that
    stopped in between finds its rows committed and adds their keys.
    """
    spark, version = records.sparkSession, _batch_prefix(batch_id)
    schema = stored.select(*RAW_MESSAGE_COLUMNS).schema
    keys = known_keys(spark, stored, target)
    if keys.has_version(version):
        return
    if not keys.has_version():
        earlier = appended_rows(spark, target, schema, exclude_batch=batch_id)
        keys.append(_keyed(stored).unionByName(_keyed(earlier)), _batch_prefix(-1))
    if batch_id not in committed_batches(spark, target):
        flat = flatten_messages(records)
        known = keys.read(keys.touched_by(_keyed(flat)))
        fresh = insert_new(known, flat, MESSAGE_KEY, LAKE_ORDER)
        stamp = dt.datetime.now(dt.timezone.utc)
        write_batch_once(fresh.withColumn("loaded_at", F.lit(stamp)).select(*RAW_MESSAGE_COLUMNS), target, batch_id)
    written = spark.read.schema(schema).parquet(committed_batches(spark, target)[batch_id])
    keys.append(_keyed(written), version)


def ingest_messages_stream(spark: SparkSession, lake_stream: DataFrame, stored: DataFrame,
                           target: str, checkpoint: str, once: bool = True):
    """Start the incremental message load over a stream of lake record files.

    Each micro-batch is flattened, reduced to its first row per key (file,
    then position), anti-joined with the stored keys and those that
    earlier batches appended, and written once as its own folder: a retried
    batch either finds its output committed or writes a fresh attempt, so no
    key is inserted twice. The stored table itself is never rewritten.
    """
    writer = lake_stream.writeStream.foreachBatch(
        lambda batch, batch_id: load_batch(stored, batch, target, batch_id)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def ingest_landed_files_stream(spark: SparkSession, landed: DataFrame, stored: DataFrame,
                               target: str, rejected_target: str, checkpoint: str, once: bool = True):
    """Start the incremental message load over a stream of landed lake files.

    Each micro-batch validates its files: rejected ones are listed (with the
    reason) in ``rejected_target`` and otherwise left untouched; the records of
    accepted ones are loaded as in ``ingest_messages_stream``.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        checked = classify_lake_files(batch).persist()
        try:
            write_batch_once(checked.filter(F.col("reason").isNotNull()).select("source_file", "reason"),
                             rejected_target, batch_id)
            records = drops_as_lake_rows(read_lake_drops(checked.drop("reason")))
            load_batch(stored, records, target, batch_id)
        finally:
            checked.unpersist()

    writer = landed.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def raw_table_after_stream(spark: SparkSession, stored: DataFrame, target: str) -> DataFrame:
    """The raw message table: stored rows plus every row the stream appended."""
    schema = stored.select(*RAW_MESSAGE_COLUMNS).schema
    return stored.select(*RAW_MESSAGE_COLUMNS).unionByName(appended_rows(spark, target, schema))


def daily_activity_stream(spark: SparkSession, raw_stream: DataFrame, target: str,
                          checkpoint: str, as_of=None, once: bool = True):
    """Keep per-channel daily post counts current as raw messages arrive.

    The running totals live in the streaming state store (one entry per
    channel and day), so late posts update their day's row whatever their
    delay; there is no watermark because no post may be dropped. Each batch
    writes the complete (small) totals as a new version of the result table.
    """
    staged = stage_messages(raw_stream, as_of)
    totals = staged.groupBy(
        "channel_name", F.col("message_date_day").alias("activity_date")
    ).agg(
        F.count(F.lit(1)).alias("message_count"),
        F.sum(F.col("view_count").cast("bigint")).alias("total_views"),
        F.count_if("has_image").alias("image_count"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, target, batch_id)

    writer = (totals.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


# ------------------------------------------------------------------ detections

def current_result(spark: SparkSession, target: str, before: int | None = None) -> str | None:
    """Folder of the newest committed batch output (older than ``before`` when given)."""
    batches = {b: p for b, p in committed_batches(spark, target).items() if before is None or b < before}
    return batches[max(batches)] if batches else None


def collapse_detection_files(rows: DataFrame) -> DataFrame:
    """One row per key from several detector files applied in file order.

    Per file the first row per key (by line) counts; across files, score and
    category come from the last file holding the key, and the descriptive
    columns from the first.
    """
    complete = F.lit(True)
    for c in DETECTION_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    per_file = keep_first(rows.filter(complete).select(*CSV_ORDER, *DETECTION_COLUMNS),
                          ["csv_file", *DETECTION_KEY], CSV_ORDER)
    rest = [c for c in DETECTION_COLUMNS if c not in DETECTION_KEY]
    agg = per_file.groupBy(*DETECTION_KEY).agg(
        F.min(F.struct("csv_file", *rest)).alias("_first"),
        F.max(F.struct("csv_file", "confidence", "image_category")).alias("_last"),
    )
    return agg.select(
        "image_path",
        F.col("_first.channel_name").alias("channel_name"),
        F.col("_first.message_id").alias("message_id"),
        "detected_class",
        F.col("_last.confidence").alias("confidence"),
        F.col("_last.image_category").alias("image_category"),
        F.col("_first.model_name").alias("model_name"),
    )


def upsert_detections_stream(spark: SparkSession, csv_stream: DataFrame, stored: DataFrame,
                             table: str, checkpoint: str, once: bool = True):
    """Apply detector output files to the detections table as they arrive.

    Every micro-batch merges its files into the hash partitions that their keys fall in and
    commits a version for its batch id, which shares all other partitions with the one
    before. A retried batch finds its version committed, or writes a fresh attempt.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        session, version = batch.sparkSession, _batch_prefix(batch_id)
        detections = _detections(session, stored, table)
        if detections.has_version(version):
            return
        changes = collapse_detection_files(batch)
        # The first version takes in the stored rows, so it writes every partition.
        first = not detections.has_version()
        touched = None if first else detections.touched_by(changes)
        base = stored.select(*detections.schema.names) if first else detections.read(touched)
        stamp = dt.datetime.now(dt.timezone.utc)
        merged = upsert(base, changes, DETECTION_KEY, ("confidence", "image_category"), "detected_at", stamp)
        detections.replace(merged, touched, version)

    writer = csv_stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def _detections(spark: SparkSession, stored: DataFrame, table: str) -> PartitionedTable:
    schema = stored.select(*DETECTION_COLUMNS, "detected_at").schema
    return PartitionedTable(spark, table, DETECTION_KEY, schema)


def detections_table(spark: SparkSession, stored: DataFrame, table: str) -> DataFrame:
    """The current detections table: the newest committed version, else the stored rows."""
    detections = _detections(spark, stored, table)
    return detections.read() if detections.has_version() else stored.select(*detections.schema.names)
