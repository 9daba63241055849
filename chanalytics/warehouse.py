"""Warehouse jobs that write tables: refresh the marts, refresh the detection
fact alone, and the weekly end-to-end run.

Tables are versioned Parquet folders under a warehouse folder: a refresh
writes a new version of each mart and readers switch to it once Spark has
committed it. Each mart is read back after writing, which cuts the lineage;
the staged set stays a view over the raw table, as it is cheap to recompute
(a filter and a projection).
"""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chanalytics.functions.time import utc_date
from chanalytics.operators import vision
from chanalytics.operators.key_filter import may_match
from chanalytics.plans import checks, ingest, marts, reports, staging
from chanalytics.session import scratch_path
from chanalytics.sources import lake as lake_io
from chanalytics.sources.detections_csv import (
    CSV_READ_ORDER,
    read_detections_csv,
    write_detections_csv,
)
from chanalytics.sources.tables import (
    committed_versions,
    current_version,
    new_version_name,
    read_current,
    table_exists,
    write_table,
    write_version,
)

MART_NAMES = ("dim_channels", "dim_dates", "fct_messages", "fct_image_detections")
DETECTIONS_SCHEMA = T.StructType([
    T.StructField("image_path", T.StringType()),
    T.StructField("channel_name", T.StringType()),
    T.StructField("message_id", T.LongType()),
    T.StructField("detected_class", T.StringType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("image_category", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("detected_at", T.TimestampType()),
])
TALLY_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("failed_checks", T.LongType()),
])


class DataCheckError(RuntimeError):
    """A data check of error severity returned rows."""


def mart_path(warehouse_dir: str, name: str) -> str:
    """Folder of a mart's versions inside the warehouse folder."""
    return os.path.join(warehouse_dir, name)


def read_mart(spark: SparkSession, warehouse_dir: str, name: str) -> DataFrame:
    """The current version of a mart."""
    return read_current(spark, mart_path(warehouse_dir, name))


def has_mart(spark: SparkSession, warehouse_dir: str, name: str) -> bool:
    """Whether the mart has a committed version."""
    return current_version(spark, mart_path(warehouse_dir, name)) is not None


def write_mart(df: DataFrame, warehouse_dir: str, name: str) -> str:
    """Write a new version of a mart (the earlier versions stay until removed by an operator)."""
    return write_version(df, mart_path(warehouse_dir, name))


def detections_or_empty(spark: SparkSession, detections: DataFrame | None) -> DataFrame:
    """The raw detections, or an empty table when none exist yet."""
    return detections if detections is not None else spark.createDataFrame([], DETECTIONS_SCHEMA)


def _stop_on_errors(outcome: list) -> None:
    """Raise ``DataCheckError`` if any check of severity error failed."""
    failed = [(r["check_name"], r["model"], r["column_name"], r["failures"]) for r in outcome if r["status"] == "error"]
    if failed:
        raise DataCheckError(f"data checks failed: {failed}")


def count_rows(frames: dict[str, DataFrame]) -> dict[str, int]:
    """Row counts of several frames in one Spark job (a union of one-row aggregates)."""
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("name"), "n")
             for name, df in frames.items()]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return {r["name"]: r["n"] for r in union.collect()}


def refresh_marts(spark: SparkSession, raw: DataFrame, detections: DataFrame | None,
                  warehouse_dir: str, as_of=None, channel_rules: dict | None = None,
                  severity: dict | None = None) -> DataFrame:
    """Rebuild the staged view and the four marts, then run the declared checks.

    Order: the channel dimension (one aggregate over the staged rows), the
    calendar from its first and last days (no second scan), the message fact
    (a narrow projection of the staged rows), then the detection fact against
    the written marts. Returns one row per model with its row count and the
    number of failed column checks. A failed check of severity error raises
    ``DataCheckError`` after the tables are written; warnings never fail.
    ``severity`` is as in ``checks.quality_report``.
    """
    staged = staging.stage_messages(raw, as_of, channel_rules)
    staged.createOrReplaceTempView("stg_messages")

    write_mart(marts.dim_channels(staged), warehouse_dir, "dim_channels")
    channels = read_mart(spark, warehouse_dir, "dim_channels")
    write_mart(marts.dim_dates_from_channels(channels, as_of), warehouse_dir, "dim_dates")
    dates = read_mart(spark, warehouse_dir, "dim_dates")
    # Sorted within each task by time: Parquet row-group statistics then let
    # time-window filters on the written fact skip most row groups.
    write_mart(marts.fct_messages(staged, as_of).sortWithinPartitions("message_date"),
               warehouse_dir, "fct_messages")
    messages = read_mart(spark, warehouse_dir, "fct_messages")
    detection_fact = marts.fct_image_detections(detections_or_empty(spark, detections), channels, messages)
    write_mart(detection_fact, warehouse_dir, "fct_image_detections")

    outcome = checks.quality_report(staged, channels, dates, messages, read_mart(
        spark, warehouse_dir, "fct_image_detections"), as_of, severity).collect()
    _stop_on_errors(outcome)
    failed = Counter(r["model"] for r in outcome if r["column_name"] and r["status"] != "pass")
    counts = count_rows({name: read_mart(spark, warehouse_dir, name) for name in MART_NAMES})
    counts["stg_messages"] = counts["fct_messages"]
    tally = [(m, counts[m], failed[m])
             for m in ("stg_messages", "dim_channels", "dim_dates", "fct_messages", "fct_image_detections")]
    return spark.createDataFrame(tally, TALLY_SCHEMA)


def refresh_detection_fact(spark: SparkSession, detections: DataFrame | None, warehouse_dir: str,
                           severity: dict | None = None) -> DataFrame:
    """Rebuild only the detection fact from the detections and the marts as they stand.

    The detection checks run after the rebuild; a failed one of severity error
    raises ``DataCheckError``.
    """
    channels = read_mart(spark, warehouse_dir, "dim_channels")
    messages = read_mart(spark, warehouse_dir, "fct_messages")
    fact = marts.fct_image_detections(detections_or_empty(spark, detections), channels, messages)
    write_mart(fact, warehouse_dir, "fct_image_detections")
    rebuilt = read_mart(spark, warehouse_dir, "fct_image_detections")
    _stop_on_errors(checks.detection_report(
        rebuilt, channels, read_mart(spark, warehouse_dir, "dim_dates"), severity).collect())
    return rebuilt


def load_messages(spark: SparkSession, stored: DataFrame, lake_batch: DataFrame, load_dir: str,
                  rejected_files: DataFrame | None = None) -> DataFrame:
    """Incremental load: append the batch's new rows to ``load_dir``.

    Rows appended by earlier loads count as stored, so a rerun after a stop
    inserts each remaining key once. The stored table is never rewritten and
    the append is committed by Spark's commit protocol, so a failed load
    leaves nothing behind. Returns the load's statistics.
    """
    stored = stored.select(*ingest.RAW_MESSAGE_COLUMNS)
    if table_exists(spark, load_dir):
        # The schema is given: a load stopped before its first commit leaves a folder without files.
        stored = stored.unionByName(spark.read.schema(stored.schema).parquet(load_dir))
    stats = ingest.ingest_load_stats(stored, lake_batch, rejected_files).collect()
    inserted = ingest.new_messages(stored, lake_batch).withColumn("loaded_at", F.lit(ingest.now_utc()))
    write_table(inserted.select(*ingest.RAW_MESSAGE_COLUMNS), load_dir, mode="append")
    return spark.createDataFrame(stats)


def load_landed_files(spark: SparkSession, stored: DataFrame, files: DataFrame, load_dir: str) -> DataFrame:
    """Load a landing folder: insert new posts, set rejected files aside unchanged, report every file.

    The three tables of a load (``rows``, ``rejected``, ``report``) count from the moment that one
    small table lists their folder, so a load that stops has no effect and a rerun does all of it.
    Files with a place in an earlier report are left out, rejected ones too; posts of earlier loads
    count as stored. Returns the report: ``source_file``, ``status``, ``records``, ``inserted``, ``skipped``.
    """
    files = files.withColumn("body_sha256", F.sha2("body", 256))
    settled = landed_table(spark, load_dir, "report")
    if settled is not None:
        files = files.join(settled, ["source_file", "body_sha256"], "left_anti")
        stored = stored.select(*ingest.RAW_MESSAGE_COLUMNS).unionByName(landed_table(spark, load_dir, "rows"))
    folder = os.path.join(load_dir, "data", new_version_name())
    rejected = lake_io.classify_lake_files(files, check_times=True).filter(F.col("reason").isNotNull())
    write_table(rejected, os.path.join(folder, "rejected"))
    inserted = ingest.new_messages(stored, ingest.landed_batch(files)).withColumn("loaded_at", F.lit(ingest.now_utc()))
    write_table(inserted.select("source_file", *ingest.RAW_MESSAGE_COLUMNS), os.path.join(folder, "rows"))
    # The report counts the rows as they were written.
    report = ingest.landed_file_outcomes(files, spark.read.parquet(os.path.join(folder, "rows")))
    write_table(report.join(files.select("source_file", "body_sha256"), "source_file"), os.path.join(folder, "report"))
    write_version(spark.createDataFrame([(folder,)], "folder string"), load_dir)
    return spark.read.parquet(os.path.join(folder, "report")).drop("body_sha256")


def landed_table(spark: SparkSession, load_dir: str, name: str) -> DataFrame | None:
    """``rows``, ``rejected`` or ``report`` of all committed loads of a landing folder; None before the first."""
    loads = [path for _, path in committed_versions(spark, load_dir)]
    if not loads:
        return None
    folders = sorted(row["folder"] for row in spark.read.parquet(*loads).collect())
    table = spark.read.parquet(*(os.path.join(folder, name) for folder in folders))
    return table.select(*ingest.RAW_MESSAGE_COLUMNS) if name == "rows" else table


def apply_view_counts(spark: SparkSession, stored: DataFrame, fetches: DataFrame, table_dir: str) -> int:
    """Bring view and forward counts up to the latest fetches and switch to the new table; returns the changed rows.

    The counters as stored are carried along, so that changed rows are counted in the written table.
    """
    old = [F.col(c).alias(f"stored_{c}") for c in ("views", "forwards")]
    updated = ingest.refresh_view_counts(stored.select("*", *old), fetches, keep=("stored_views", "stored_forwards"))
    path = write_version(updated, table_dir)
    changed = ~F.col("views").eqNullSafe(F.col("stored_views")) | ~F.col("forwards").eqNullSafe(F.col("stored_forwards"))
    return spark.read.parquet(path).filter(changed).count()


def daily_update(spark: SparkSession, raw: DataFrame, files: DataFrame, detections: DataFrame | None,
                 warehouse_dir: str, severity: dict | None = None) -> DataFrame:
    """The daily run as one job; returns the days whose posts or views it changed.

    Loads a landing folder, refreshes the counters of all posts from its records, writes the raw
    table (``raw_messages``), rebuilds the marts and runs their checks; a failed one of severity
    error raises ``DataCheckError``. A later run starts from the raw table that the last one
    wrote (``raw`` before the first) and takes only files it has not seen, so a second run over
    the same folder changes nothing. ``daily_updates`` gets a row per run: files loaded and
    failed, rows inserted and updated.
    """
    table_dir, load_dir = mart_path(warehouse_dir, "raw_messages"), os.path.join(warehouse_dir, "landed_files")
    before = (read_current(spark, table_dir) if current_version(spark, table_dir) else raw).select(*ingest.RAW_MESSAGE_COLUMNS)
    report = load_landed_files(spark, raw, files, load_dir)
    # Posts of a load whose run stopped before the raw table was written are still missing there.
    loaded = landed_table(spark, load_dir, "rows")
    missing = loaded.join(before.select("loaded_at").distinct(), "loaded_at", "left_anti").select(*before.columns)
    updated = apply_view_counts(spark, before.unionByName(missing), ingest.landed_batch(files), table_dir)
    after = read_current(spark, table_dir).select(*ingest.RAW_MESSAGE_COLUMNS)
    refresh_marts(spark, after, detections, warehouse_dir, severity=severity)
    outcome = report.agg(
        F.count_if(F.col("status") != "failed").alias("files_loaded"), F.count_if(F.col("status") == "failed").alias("files_failed"),
        F.coalesce(F.sum("inserted"), F.lit(0)).alias("rows_inserted"), F.lit(updated).cast("bigint").alias("rows_updated"))
    write_version(outcome, mart_path(warehouse_dir, "daily_updates"))
    return reports.changed_days(staging.stage_messages(before), staging.stage_messages(after))


def reload_detections_table(spark: SparkSession, csv_rows: DataFrame, table_dir: str,
                            order=ingest.CSV_ORDER) -> DataFrame:
    """Replace the raw detections table (a new version) from the detector's CSV rows.

    Returns rows read, kept, repeated and rejected.
    """
    write_version(ingest.reload_detections(csv_rows, order=order), table_dir)
    return ingest.reload_stats(csv_rows)


def apply_detection_run(spark: SparkSession, csv_rows: DataFrame, table_dir: str,
                        stored: DataFrame | None = None) -> str:
    """Merge a detector run into the detections table and switch to the merged version.

    The current version is the base (``stored`` before the first merge).
    Repeated keys in the run are reduced to their first row, so the merge
    never fails on them. Returns the new version's folder.
    """
    base = read_current(spark, table_dir) if current_version(spark, table_dir) else stored
    if base is None:
        base = spark.createDataFrame([], DETECTIONS_SCHEMA)
    return write_version(ingest.upsert_detections(base, csv_rows), table_dir)


def land_batch(spark: SparkSession, lake_dir: str, existing: DataFrame, new_records: DataFrame) -> DataFrame:
    """Append the new records of a landed batch to the day-and-channel lake.

    ``new_records`` come from ``landed_records``. Those whose (day, channel, id) the
    lake lacks are written with all their fields, as UTF-8 JSON in ``day=/channel=``
    folders; existing files and rejected landed files are left untouched. Returns
    the appended rows.
    """
    appended = ingest.new_lake_records(existing, new_records).drop("source_file", "file_pos")
    lake_io.write_message_lake(appended, lake_dir, mode="append")
    return appended


def build_term_counts(spark: SparkSession, raw: DataFrame, warehouse_dir: str, as_of=None) -> str:
    """Tokenize all post texts once and write daily term counts per channel (a new version).

    Term reports then aggregate this table instead of re-reading every text:
    ``reports.top_terms_from_counts``, ``top_terms_per_channel_from_counts``,
    ``monthly_top_terms_from_counts``.
    """
    counts = reports.term_counts(staging.stage_messages(raw, as_of))
    return write_mart(counts, warehouse_dir, "term_counts")


def build_term_sketches(staged: DataFrame, warehouse_dir: str, day: dt.date | None = None) -> str:
    """Write the distinct-term sketches of all days, or add those of one new ``day`` (a new version).

    Adding reads only that day's posts; the sketches of the other days are copied.
    """
    spark = staged.sparkSession
    if day is None:
        return write_mart(reports.term_sketches(staged), warehouse_dir, "term_sketches")
    others = read_mart(spark, warehouse_dir, "term_sketches").filter(F.col("message_date_day") != F.lit(day))
    fresh = reports.term_sketches(staged.filter(F.col("message_date_day") == F.lit(day)))
    return write_mart(others.unionByName(fresh), warehouse_dir, "term_sketches")


def staged_from_marts(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Staged-shaped rows rebuilt from the written marts, for running reports on the warehouse.

    The message fact is joined to the channel dimension on its key; the
    dimension is a small written table whose size Spark reads from its files,
    so the join is planned as a broadcast only when that size allows.
    """
    facts = read_mart(spark, warehouse_dir, "fct_messages")
    channels = read_mart(spark, warehouse_dir, "dim_channels").select(
        "channel_key", "channel_name", "channel_type")
    return facts.join(channels, "channel_key").withColumn("message_date_day", utc_date("message_date"))


def pending_images(spark: SparkSession, images: DataFrame, done: DataFrame | None) -> DataFrame:
    """Images a run has to detect: those with a message id and no result among ``done``.

    Names are tested in the scan. The list of pending paths is written first, so Spark
    knows its size and moves the paths to the image bytes while it is small.
    """
    wanted = vision.processed_images(vision.image_keys(vision.read_images(images)))
    if done is None:
        return images.filter(vision.is_processed_path("path"))
    path = scratch_path(spark, "pending-images")
    write_table(wanted.select("path").join(done.select("path"), "path", "left_anti"), path)
    pending = spark.read.parquet(path)
    # However long the list, images that are done leave before their bytes are moved.
    named = may_match(images.filter(vision.is_processed_path("path")), pending, ["path"])
    return named.join(pending, "path", "left_semi")


def run_all(spark: SparkSession, raw: DataFrame, lake_batch: DataFrame, images: DataFrame,
            detector_factory, warehouse_dir: str, as_of=None, threshold: float = vision.DEFAULT_THRESHOLD,
            model_name: str = vision.DEFAULT_MODEL_NAME, severity: dict | None = None,
            skip_done: bool = True) -> DataFrame:
    """Weekly run: load messages, build and check the marts, detect objects in the
    stored images, reload the detections from the detector's CSV, rebuild their fact.

    Results are kept with the model and threshold that made them. With ``skip_done``
    images that already have a result for both are not sent to the model again; a
    changed model or threshold detects all images anew. The detections in use stay
    until the new ones are complete.

    Returns ``(step, count)`` rows. Newly loaded messages are appended as their
    own folder next to the stored raw table, which is never rewritten.
    """
    load_dir = os.path.join(warehouse_dir, "raw_messages_loaded")
    load_stats = load_messages(spark, raw, lake_batch, load_dir).first()
    full_raw = raw.select(*ingest.RAW_MESSAGE_COLUMNS).unionByName(spark.read.parquet(load_dir))

    present = stored_detections_or_none(spark, mart_path(warehouse_dir, "raw_detections"))
    tally = refresh_marts(spark, full_raw, present, warehouse_dir, as_of, severity=severity)

    keys = vision.image_keys(vision.read_images(images))
    output_dir = os.path.join(warehouse_dir, "detector_output")
    previous = stored_detections_or_none(spark, output_dir)
    settings = (F.col("model_name") == model_name) & (F.col("threshold") == threshold)
    done = previous.filter(settings & F.col("error").isNull()) if previous is not None and skip_done else None
    detected = vision.detect_objects(pending_images(spark, images, done), detector_factory, threshold)
    new_path = write_version(
        detected.withColumns({"model_name": F.lit(model_name), "threshold": F.lit(float(threshold))}),
        os.path.join(warehouse_dir, "detector_runs"))
    fresh = spark.read.parquet(new_path)
    combined = fresh
    if previous is not None:
        combined = fresh.unionByName(previous.join(
            fresh.select("path", "model_name", "threshold"), ["path", "model_name", "threshold"], "left_anti"))
    detected_path = write_version(combined, output_dir)
    detector_out = spark.read.parquet(detected_path).filter(settings).join(keys.select("path"), "path", "left_semi")
    boxes = vision.boxes_from_detections(detector_out)
    # An image whose inference failed is skipped: it gets no detection rows.
    failed_paths = detector_out.filter(F.col("error").isNotNull()).select("path")
    rows = vision.detection_rows(keys.join(failed_paths, "path", "left_anti"), boxes, threshold, model_name)
    csv_path = write_detections_csv(rows, os.path.join(warehouse_dir, "detections_csv"))
    reloaded = ingest.reload_detections(read_detections_csv(spark, csv_path), order=CSV_READ_ORDER)
    write_mart(reloaded, warehouse_dir, "raw_detections")
    detections = read_mart(spark, warehouse_dir, "raw_detections")
    fact = refresh_detection_fact(spark, detections, warehouse_dir, severity=severity)

    tallied = {r["model"]: r for r in tally.collect()}
    steps = ("images_processed", "images_skipped", "images_detected", "images_failed",
             "detection_rows", "detections_loaded", "detection_fact_rows")
    counted = count_rows({
        "images_processed": keys.filter(F.col("skip_reason").isNull()),
        "images_skipped": keys.filter(F.col("skip_reason").isNotNull()),
        "images_detected": fresh,
        "images_failed": detector_out.filter(F.col("error").isNotNull()),
        "detection_rows": spark.read.option("header", True).csv(csv_path),
        "detections_loaded": detections,
        "detection_fact_rows": fact,
    })
    counts = [
        ("messages_inserted", load_stats["rows_inserted"]),
        ("staged_messages", tallied["stg_messages"]["row_count"]),
        *[(name, counted[name]) for name in steps],
        ("failed_checks", int(sum(r["failed_checks"] for r in tallied.values()))),
    ]
    schema = T.StructType([T.StructField("step", T.StringType()), T.StructField("count", T.LongType())])
    return spark.createDataFrame(counts, schema)


def stored_detections_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The raw detections table when it exists; a first run has none."""
    return read_current(spark, path) if current_version(spark, path) else None
