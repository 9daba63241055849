"""Incremental loads into the raw tables and the lake."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanalytics.functions.text import day_folder, file_stem
from chanalytics.functions.time import day_string, parse_instant
from chanalytics.operators.loads import insert_new, keep_first, upsert
from chanalytics.sources.lake import (
    classify_lake_files,
    drops_as_lake_rows,
    flatten_messages,
    read_lake_drops,
)

MESSAGE_KEY = ("message_id", "channel_name")
LAKE_ORDER = ("source_file", "file_pos")
RAW_MESSAGE_COLUMNS = (
    "message_id", "channel_name", "message_date", "message_text", "views", "forwards",
    "reply_to_msg_id", "from_id", "has_photo", "media_type", "image_local_path",
    "raw_channel", "scraped_at", "loaded_at",
)
DETECTION_KEY = ("image_path", "detected_class")
CSV_ORDER = ("csv_file", "line_no")
DETECTION_COLUMNS = (
    "image_path", "channel_name", "message_id", "detected_class", "confidence",
    "image_category", "model_name",
)


def now_utc() -> dt.datetime:
    """The current time in UTC, used to stamp loads and detector runs."""
    return dt.datetime.now(dt.timezone.utc)


def new_messages(stored: DataFrame, lake_batch: DataFrame) -> DataFrame:
    """Flattened batch rows the load inserts, still carrying their file and position.

    A keyed row is inserted when no stored row and no earlier batch row (by
    file, then position) has the same id and exactly the same channel text;
    rows without an id are always inserted.
    """
    flat = flatten_messages(lake_batch)
    return insert_new(stored, flat, MESSAGE_KEY, LAKE_ORDER)


def ingest_messages(stored: DataFrame, lake_batch: DataFrame, load_time: dt.datetime | None = None) -> DataFrame:
    """The raw message table after the load: every stored row, then the inserted rows.

    All inserted rows carry one load time. Stored rows are never changed, so
    view counts of known posts do not refresh.
    """
    stamp = load_time or now_utc()
    inserted = new_messages(stored, lake_batch).withColumn("loaded_at", F.lit(stamp))
    return stored.select(*RAW_MESSAGE_COLUMNS).unionByName(inserted.select(*RAW_MESSAGE_COLUMNS))


def _one_row(*frames: DataFrame) -> DataFrame:
    """Combine one-row aggregates into one row (a union and a max, not a cross join)."""
    merged = frames[0]
    for f in frames[1:]:
        merged = merged.unionByName(f, allowMissingColumns=True)
    return merged.agg(*[F.max(c).alias(c) for c in merged.columns])


def ingest_load_stats(stored: DataFrame, lake_batch: DataFrame,
                      rejected_files: DataFrame | None = None) -> DataFrame:
    """Files and rows read, rows inserted and skipped, files failed, for one load.

    Inserted rows are the null-id rows plus one row per batch key absent from
    the stored table, so the count needs only distinct keys, not the rows.
    """
    flat = flatten_messages(lake_batch)
    has_key = F.col("message_id").isNotNull() & F.col("channel_name").isNotNull()
    read = flat.agg(
        F.countDistinct("source_file").alias("files_read"),
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(~has_key).alias("_unkeyed"),
    )
    batch_keys = flat.filter(has_key).select(*MESSAGE_KEY).distinct()
    fresh = batch_keys.join(stored.select(*MESSAGE_KEY), list(MESSAGE_KEY), "left_anti").agg(
        F.count(F.lit(1)).alias("_fresh"))
    parts = [read, fresh]
    if rejected_files is not None:
        parts.append(rejected_files.agg(F.count(F.lit(1)).alias("files_failed")))
    row = _one_row(*parts)
    inserted = F.coalesce(F.col("_unkeyed"), F.lit(0)) + F.coalesce(F.col("_fresh"), F.lit(0))
    failed = F.col("files_failed") if rejected_files is not None else F.lit(0)
    return row.select(
        F.col("files_read").cast("bigint"),
        F.col("rows_read").cast("bigint"),
        inserted.cast("bigint").alias("rows_inserted"),
        (F.col("rows_read") - inserted).cast("bigint").alias("rows_skipped"),
        F.coalesce(failed, F.lit(0)).cast("bigint").alias("files_failed"),
    )


def detection_batch(csv_rows: DataFrame, order=CSV_ORDER) -> DataFrame:
    """Complete CSV rows reduced to the first row per image and class (file, then line order)."""
    complete = F.lit(True)
    for c in DETECTION_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    rows = csv_rows.filter(complete).select(*order, *DETECTION_COLUMNS)
    return keep_first(rows, DETECTION_KEY, order)


def reload_detections(csv_rows: DataFrame, load_time: dt.datetime | None = None,
                      order=CSV_ORDER) -> DataFrame:
    """The raw detections table rebuilt from the detector's CSV rows, first row per key."""
    stamp = load_time or now_utc()
    return detection_batch(csv_rows, order).select(
        *DETECTION_COLUMNS, F.lit(stamp).alias("detected_at"))


def reload_stats(csv_rows: DataFrame) -> DataFrame:
    """Rows read, kept, repeated (a later row of a kept key) and rejected (a null field)."""
    complete = F.lit(True)
    for c in DETECTION_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    per_key = csv_rows.filter(complete).groupBy(*DETECTION_KEY).agg(F.count(F.lit(1)).alias("n"))
    kept = per_key.agg(F.count(F.lit(1)).alias("rows_kept"), F.sum("n").alias("_complete"))
    read = csv_rows.agg(F.count(F.lit(1)).alias("rows_read"), F.count_if(~complete).alias("rows_rejected"))
    both = _one_row(read, kept)
    kept_rows = F.coalesce(F.col("rows_kept"), F.lit(0))
    return both.select(
        F.col("rows_read").cast("bigint"), kept_rows.cast("bigint").alias("rows_kept"),
        (F.coalesce(F.col("_complete"), F.lit(0)) - kept_rows).cast("bigint").alias("rows_repeated"),
        F.col("rows_rejected").cast("bigint"))


def upsert_detections(stored: DataFrame, csv_rows: DataFrame, run_time: dt.datetime | None = None) -> DataFrame:
    """Stored detections after merging a detector run.

    Known keys take the run's confidence and category and the run time; new
    keys are inserted; keys absent from the run keep their row. Repeated keys
    in the run are reduced to their first row, so the merge never fails.
    """
    stamp = run_time or now_utc()
    batch = detection_batch(csv_rows).select(*DETECTION_COLUMNS)
    columns = list(DETECTION_COLUMNS) + ["detected_at"]
    return upsert(stored.select(*columns), batch, DETECTION_KEY,
                  ("confidence", "image_category"), "detected_at", stamp)


def new_lake_records(lake: DataFrame, new_records: DataFrame) -> DataFrame:
    """New records, all fields kept, whose (day, channel, id) the lake lacks.

    Records take their day from their own UTC time; records with no time or no id are
    dropped; among repeats the first by file and position wins, and a stored record
    always wins over a new one.
    """
    key = ["day", "channel", "message_id"]
    stored = lake.select(day_folder("source_file").alias("day"), file_stem("source_file").alias("channel"),
                         F.col("message_id").cast("bigint"))
    fresh = (new_records.withColumn("day", day_string(parse_instant("date")))
             .withColumnRenamed("channel_name", "channel")
             .filter(F.col("day").isNotNull() & F.col("message_id").isNotNull()))
    return insert_new(stored, fresh, key, LAKE_ORDER).filter(F.col("channel").isNotNull())


def land_message_batch(lake: DataFrame, new_records: DataFrame) -> DataFrame:
    """Existing lake rows, then the records of ``new_lake_records``, marked ``is_new``."""
    columns = ["day", "channel", "message_id", "date", "text", "views"]
    existing = lake.select(
        day_folder("source_file").alias("day"),
        file_stem("source_file").alias("channel"),
        F.col("message_id").cast("bigint"), "date", "text", F.col("views").cast("int"),
        F.lit(False).alias("is_new"))
    return existing.unionByName(
        new_lake_records(lake, new_records).select(*columns, F.lit(True).alias("is_new")))


def landed_batch(files: DataFrame) -> DataFrame:
    """The records of the acceptable files of a landing folder, in the shape of lake rows."""
    return drops_as_lake_rows(read_lake_drops(files, check_times=True))


def load_landing_folder(stored: DataFrame, files: DataFrame, load_time: dt.datetime | None = None) -> DataFrame:
    """The raw message table after loading a landing folder: bad files are skipped whole."""
    return ingest_messages(stored, landed_batch(files), load_time)


def landed_file_outcomes(files: DataFrame, inserted: DataFrame) -> DataFrame:
    """Outcome per landed file: loaded, empty or failed, with records read, inserted and skipped.

    ``inserted`` are the rows that the load of these files inserts, with their ``source_file``.
    """
    per_file = inserted.groupBy("source_file").agg(F.count(F.lit(1)).alias("_inserted"))
    checked = classify_lake_files(files, check_times=True).select(
        "source_file", F.col("reason").isNotNull().alias("_failed"),
        F.when(F.col("reason").isNull(), F.size(F.from_json("body", "array<string>"))).otherwise(0)
        .cast("bigint").alias("records"))
    n_inserted = F.coalesce(F.col("_inserted"), F.lit(0)).cast("bigint")
    return checked.join(per_file, "source_file", "left").select(
        "source_file",
        F.when(F.col("_failed"), "failed").when(F.col("records") == 0, "empty").otherwise("loaded").alias("status"),
        "records", n_inserted.alias("inserted"), (F.col("records") - n_inserted).alias("skipped"))


def landing_load_report(stored: DataFrame, files: DataFrame) -> DataFrame:
    """Outcome per landed file of a load into the stored table."""
    return landed_file_outcomes(files, new_messages(stored, landed_batch(files)))


def refresh_view_counts(stored: DataFrame, lake: DataFrame, keep=()) -> DataFrame:
    """The raw message table with views and forwards of each post brought up to its latest fetch.

    A counter comes from the latest fetch that holds a non-negative value, if that fetch
    is later than the stored row's own; otherwise the stored value stays. Fetches are
    reduced to one row per post first. ``keep`` names further columns to return.
    """
    def name(column):
        return F.lower(F.trim(column))

    def latest(counter):
        valid = F.col("_fetched").isNotNull() & (F.col(counter) >= 0)
        return F.max(F.when(valid, F.struct("_fetched", F.col(counter).cast("int").alias("n")))).alias(f"_{counter}")

    fetches = lake.filter(F.col("message_id").isNotNull()).select(
        F.col("message_id").cast("bigint").alias("_id"), name(file_stem("source_file")).alias("_channel"),
        parse_instant("scraped_at").alias("_fetched"), "views", "forwards"
    ).groupBy("_id", "_channel").agg(latest("views"), latest("forwards"))

    def current(counter):
        fetch = F.col(f"_{counter}")
        later = fetch.isNotNull() & (F.col("scraped_at").isNull() | (fetch["_fetched"] > F.col("scraped_at")))
        return F.when(later, fetch["n"]).otherwise(F.col(counter)).alias(counter)

    joined = stored.join(fetches, (F.col("message_id") == F.col("_id"))
                         & (name("channel_name") == F.col("_channel")), "left")
    return joined.select(*(current(c) if c in ("views", "forwards") else c for c in (*RAW_MESSAGE_COLUMNS, *keep)))
