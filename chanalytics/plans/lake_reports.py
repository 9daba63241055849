"""Reports over the message lake and the scrape log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chanalytics.functions.text import day_folder, file_stem, normalize_handle
from chanalytics.functions.time import parse_instant
from chanalytics.operators.loads import latest_per_group, rows_with_keys
from chanalytics.session import checkpoint_dir
from chanalytics.sources.lake import flatten_messages


def _floor_div(a, b):
    return F.call_function("div", a - F.pmod(a, b), b)


def late_posts(lake: DataFrame, min_days: int = 3) -> DataFrame:
    """Records fetched at least ``min_days`` whole days after they were posted."""
    posted = parse_instant("date")
    fetched = parse_instant("scraped_at")
    lag = _floor_div(F.unix_micros(fetched) - F.unix_micros(posted), F.lit(86_400_000_000))
    rows = lake.select(
        "source_file",
        F.col("file_pos").cast("int"),
        file_stem("source_file").alias("channel"),
        day_folder("source_file").alias("day"),
        F.col("message_id").cast("bigint"),
        lag.cast("int").alias("lag_days"),
    )
    return rows.filter(F.col("lag_days").isNotNull() & (F.col("lag_days") >= min_days))


def latest_posts_per_channel(lake: DataFrame, n: int = 500) -> DataFrame:
    """The newest ``n`` distinct post ids per channel (file stem), newest first."""
    rows = lake.select(file_stem("source_file").alias("channel"), F.col("message_id").cast("bigint"))
    return latest_per_group(rows, "channel", "message_id", n).select("channel", "message_id", "rank")


def repeated_post_keys(lake: DataFrame) -> DataFrame:
    """Post keys held more than once in the lake; the first copy is the one a load keeps.

    Repeated keys are a small share of all keys, so they are found first with
    one compact aggregate (checkpointed), and only the lake rows holding them
    are read again for the per-key detail (distinct views and files, first copy).
    """
    rows = lake.filter(F.col("message_id").isNotNull()).select(
        file_stem("source_file").alias("channel"), "message_id", "views", "source_file",
        F.col("file_pos").cast("int").alias("file_pos"))
    checkpoint_dir(lake.sparkSession)
    repeated = (rows.groupBy("channel", "message_id").agg(F.count(F.lit(1)).alias("copies"))
                .filter(F.col("copies") > 1).select("channel", "message_id").checkpoint(eager=True))
    held = rows_with_keys(rows, repeated, ["channel", "message_id"])
    agg = held.groupBy("channel", "message_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("views").alias("distinct_views"),
        F.min(F.struct("source_file", "file_pos")).alias("_first"),
        F.countDistinct("source_file").alias("files"),
    )
    return agg.select(
        "channel", "message_id", "copies", "distinct_views",
        F.col("_first.source_file").alias("first_file"),
        F.col("_first.file_pos").alias("first_pos"), "files")


def normalize_channel_handles(scrape_log: DataFrame) -> DataFrame:
    """Each distinct configured handle and its bare lower-case channel name."""
    return scrape_log.select("handle").distinct().select(
        "handle", normalize_handle("handle").alias("channel_name"))


def scrape_failures(scrape_log: DataFrame) -> DataFrame:
    """Per channel with failures: failed and total runs, last failure, distinct reasons."""
    log = scrape_log.withColumn("channel", normalize_handle("handle"))
    failed = F.col("status") == "error"
    agg = log.groupBy("channel").agg(
        F.count_if(failed).alias("failed_runs"),
        F.count(F.lit(1)).alias("runs"),
        F.max(F.when(failed, F.col("started_at"))).alias("last_failure"),
        F.sort_array(F.collect_set(F.when(failed, F.col("reason")))).alias("reasons"),
    )
    return agg.filter(F.col("failed_runs") > 0)


def ingest_summary(lake: DataFrame, scrape_log: DataFrame) -> DataFrame:
    """Per channel: latest scrape status and reason, messages, stored images, errors, days.

    The lake and the log are each aggregated per channel, and only the two
    per-channel aggregates are joined (full outer: a channel may appear in
    either source only).
    """
    log = scrape_log.withColumn("channel", normalize_handle("handle"))
    latest = F.max_by(F.struct("status", "reason"), F.struct("run_id", "started_at"))
    log_agg = log.groupBy("channel").agg(
        latest.alias("_latest"),
        F.count_if(F.col("status") == "error").alias("_errors"),
    )
    lake_agg = lake.select(
        file_stem("source_file").alias("channel"),
        day_folder("source_file").alias("_day"),
        F.col("media.local_path").alias("_path"),
    ).groupBy("channel").agg(
        F.count(F.lit(1)).alias("_messages"),
        F.count("_path").alias("_images"),
        F.sort_array(F.collect_set("_day")).alias("_days"),
    )
    joined = log_agg.join(lake_agg, "channel", "full_outer")
    return joined.select(
        "channel",
        F.coalesce(F.col("_latest.status"), F.lit("success")).alias("status"),
        F.col("_latest.reason").alias("reason"),
        F.coalesce("_messages", F.lit(0)).cast("bigint").alias("total_messages"),
        F.coalesce("_images", F.lit(0)).cast("bigint").alias("total_images"),
        F.coalesce("_errors", F.lit(0)).cast("bigint").alias("errors"),
        F.coalesce("_days", F.array().cast("array<string>")).alias("dates_scraped"),
    )


def ingest_totals(summary: DataFrame) -> DataFrame:
    """Messages and images over all channels; channels that succeeded and failed."""
    return summary.agg(
        F.coalesce(F.sum("total_messages"), F.lit(0)).cast("bigint").alias("total_messages"),
        F.coalesce(F.sum("total_images"), F.lit(0)).cast("bigint").alias("total_images"),
        F.count_if(F.col("status") == "success").alias("channels_succeeded"),
        F.count_if(F.col("status") == "error").alias("channels_failed"),
    )


# Post ids are looked at in blocks of this many, so that no channel is one task's work.
ID_BLOCK = 1 << 16


def missing_post_ranges(raw: DataFrame, lake: DataFrame) -> DataFrame:
    """Holes in each channel's stored post ids, and how many of their ids the lake holds."""
    def ids(table, channel, stored):
        name = F.lower(F.trim(channel))
        return table.filter(F.col("message_id").isNotNull() & (name != "")).select(
            name.alias("channel_name"), F.col("message_id").cast("bigint").alias("id"), F.lit(stored).alias("stored"))

    known = (ids(raw, "channel_name", True).unionByName(ids(lake, file_stem("source_file"), False))
             .groupBy("channel_name", "id").agg(F.max("stored").alias("stored"))
             .withColumn("block", F.floor(F.col("id") / ID_BLOCK)).withColumn("kept", F.expr("if(stored, id, null)")))
    blocks = known.groupBy("channel_name", "block").agg(F.max("kept").alias("last"))
    earlier = Window.partitionBy("channel_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("channel_name", "block", F.max("last").over(earlier).alias("last_before"))
    within = Window.partitionBy("channel_name", "block").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    # Each id with the stored id before it, from its own block or an earlier one.
    placed = (known.withColumn("in_block", F.max("kept").over(within)).join(before, ["channel_name", "block"])
              .withColumn("previous", F.coalesce("in_block", "last_before")).filter("previous IS NOT NULL"))
    return placed.groupBy("channel_name", (F.col("previous") + 1).alias("first_id")).agg(
        (F.max("kept") - 1).alias("last_id"), F.count_if(~F.col("stored")).alias("in_lake")
    ).filter("last_id >= first_id").select(
        "channel_name", "first_id", "last_id", (F.col("last_id") - F.col("first_id") + 1).alias("missing"), "in_lake")


# Fields that a load copies and later fetches don't change.
COPIED_FIELDS = ("from_id", "has_photo", "image_local_path", "media_type", "message_date", "message_text", "reply_to_msg_id")


def reconcile_raw_messages(raw: DataFrame, lake: DataFrame) -> DataFrame:
    """Posts that only the raw table or only the lake holds, or that are stored with other content.

    Equal copies of a post are counted first, with a digest in place of the text. Fields are
    compared one by one only for posts with a raw row that no lake record equals.
    """
    key = ["channel_name", "message_id"]

    def versions(rows: DataFrame, in_raw: int) -> DataFrame:
        values = [(F.md5(name) if name == "message_text" else F.col(name).cast("string")).alias(name) for name in COPIED_FIELDS]
        return rows.select(
            F.lower(F.trim("channel_name")).alias("channel_name"), F.col("message_id").cast("bigint").alias("message_id"),
            *values, F.lit(in_raw).alias("in_raw")).filter("message_id IS NOT NULL AND channel_name <> ''")

    post = Window.partitionBy(*key)
    counted = (versions(raw, 1).unionByName(versions(flatten_messages(lake), 0))
               .groupBy(*key, *COPIED_FIELDS).agg(F.sum("in_raw").alias("raw"), F.sum(1 - F.col("in_raw")).alias("lake")))
    unmatched = F.max((F.col("raw") > 0) & (F.col("lake") == 0)).over(post)
    counted = counted.select(
        "*", F.sum("raw").over(post).alias("raw_rows"), F.sum("lake").over(post).alias("lake_records"),
        unmatched.alias("unmatched")).filter("raw_rows = 0 OR unmatched")
    both = (F.col("raw_rows") > 0) & (F.col("lake_records") > 0)
    values = F.array(*(F.struct(F.lit(name).alias("field"), F.col(name).alias("value")) for name in COPIED_FIELDS))
    # A post on one side only needs no comparison, but one row to report it.
    nothing = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("value")))
    fields = (counted.select(*key, "raw_rows", "lake_records", "raw", "lake",
                             F.inline(F.when(both, values).otherwise(nothing)))
              .groupBy(*key, "raw_rows", "lake_records", "field", "value")
              .agg((F.sum("raw").alias("raw")), F.sum("lake").alias("lake"))
              .groupBy(*key, "raw_rows", "lake_records")
              .agg(F.sort_array(F.collect_set(F.when((F.col("raw") > 0) & (F.col("lake") == 0), F.col("field")))).alias("fields")))
    status = F.when(F.col("raw_rows") == 0, "not_loaded").when(F.col("lake_records") == 0, "not_in_lake").otherwise("differs")
    return fields.select(*key, status.alias("status"), "fields", "raw_rows", "lake_records").filter(
        "status <> 'differs' OR size(fields) > 0")
