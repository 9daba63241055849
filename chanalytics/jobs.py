"""Runnable jobs over a folder of warehouse tables.

Each function takes a session and the folder that holds the warehouse's
Parquet tables (``raw_messages.parquet``, ``stored_detections.parquet``, ...)
and returns a DataFrame. Reports are lazy; loads that write tables, key reports,
sketches, threads and streams run Spark jobs while they are built. Optional keyword
parameters carry the report arguments and the as-of time ``as_of``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from chanalytics import warehouse
from chanalytics.operators import vision
from chanalytics.plans import checks, ingest, insights, lake_reports, marts, reports, staging
from chanalytics.session import scratch_path, use_utc
from chanalytics.sources import lake
from chanalytics.sources.tables import read_table
from chanalytics.streaming import jobs as streams
from chanalytics.streaming.sources import stream_table


def raw_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw message table, with the session pinned to UTC."""
    use_utc(spark)
    return read_table(spark, tables_dir, "raw_messages")


def staged_messages(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The staged message set built from the raw message table."""
    return staging.stage_messages(raw_messages(spark, tables_dir), as_of)


def detection_fact(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The detection fact built from the stored detections and the marts of the raw table."""
    staged = staged_messages(spark, tables_dir, as_of)
    return marts.fct_image_detections(
        read_table(spark, tables_dir, "stored_detections"),
        marts.dim_channels(staged),
        marts.fct_messages(staged, as_of),
    )


# ----------------------------------------------------------------- models

def stage_messages(spark, tables_dir, as_of=None):
    """Cleaned, validated posts (16 columns) from the raw message table."""
    return staged_messages(spark, tables_dir, as_of)


def dim_channels(spark, tables_dir, as_of=None):
    """One row per channel: key, display name, first and last day, post, view, image and text measures."""
    return marts.dim_channels(staged_messages(spark, tables_dir, as_of))


def dim_dates(spark, tables_dir, as_of=None):
    """Contiguous calendar around the posting period with integer day keys."""
    return marts.dim_dates(staged_messages(spark, tables_dir, as_of), as_of)


def fct_messages(spark, tables_dir, as_of=None):
    """One row per staged post with channel and date keys and engagement measures."""
    return marts.fct_messages(staged_messages(spark, tables_dir, as_of), as_of)


def fct_image_detections(spark, tables_dir, as_of=None):
    """One row per detection and matching post, with channel, date and engagement context."""
    return detection_fact(spark, tables_dir, as_of)


# ----------------------------------------------------------------- reports

def top_terms(spark, tables_dir, limit=10, channel=None, as_of=None):
    """Most mentioned terms with their channel count and mean views of mentioning posts."""
    return reports.top_terms(staged_messages(spark, tables_dir, as_of), limit, channel)


def top_terms_per_channel(spark, tables_dir, k=10, as_of=None):
    """Each channel's k most mentioned terms, ranked."""
    return reports.top_terms_per_channel(staged_messages(spark, tables_dir, as_of), k)


def monthly_top_terms(spark, tables_dir, k=10, as_of=None):
    """Each calendar month's k most mentioned terms, ranked."""
    return reports.monthly_top_terms(staged_messages(spark, tables_dir, as_of), k)


def channel_daily_activity(spark, tables_dir, channel="dailypharma", days=30, as_of=None):
    """Posts, views and image posts per day for one channel over a recent window.

    By default the window ends with the latest staged post of any channel.
    """
    staged = staged_messages(spark, tables_dir, as_of)
    return reports.channel_daily_activity(staged, channel, days, as_of or reports.latest_post_time(staged))


def all_channels_daily_activity(spark, tables_dir, as_of=None):
    """Posts, views, image and text posts per channel and day over the whole history."""
    return reports.all_channels_daily_activity(staged_messages(spark, tables_dir, as_of))


def channel_profile(spark, tables_dir, channel="dailypharma", as_of=None):
    """All-time profile of one channel (no row for an unknown channel)."""
    return reports.channel_profile(staged_messages(spark, tables_dir, as_of), channel)


def weekly_channel_activity(spark, tables_dir, as_of=None):
    """Posts, views and image share per channel and Monday-starting week."""
    return reports.weekly_channel_activity(staged_messages(spark, tables_dir, as_of), as_of)


def monthly_channel_summary(spark, tables_dir, as_of=None):
    """Posts, text and image posts and mean views and forwards per channel and month."""
    return reports.monthly_channel_summary(staged_messages(spark, tables_dir, as_of), as_of)


def channel_type_summary(spark, tables_dir, as_of=None):
    """Channels, posts, views and image posts per channel type."""
    return reports.channel_type_summary(staged_messages(spark, tables_dir, as_of))


def media_type_engagement(spark, tables_dir, as_of=None):
    """Posts, mean views and forwards and share of posts per media type."""
    return reports.media_type_engagement(staged_messages(spark, tables_dir, as_of))


def weekday_engagement(spark, tables_dir, as_of=None):
    """Posting volume, mean views and image rate by day of week."""
    return reports.weekday_engagement(staged_messages(spark, tables_dir, as_of), as_of)


def search_messages(spark, tables_dir, query="discount", limit=20, channel=None, as_of=None):
    """Posts whose text matches a keyword, most viewed first."""
    return reports.search_messages(staged_messages(spark, tables_dir, as_of), query, limit, channel)


def search_total(spark, tables_dir, query="discount", channel=None, as_of=None):
    """Number of posts matching a keyword search, before any limit."""
    return reports.search_total(staged_messages(spark, tables_dir, as_of), query, channel)


def visual_content(spark, tables_dir, as_of=None):
    """Per channel image use, counted per detected-class row, with the image view lift."""
    staged = staged_messages(spark, tables_dir, as_of)
    return reports.visual_content(staged, marts.located_detections(
        read_table(spark, tables_dir, "stored_detections"), marts.dim_channels(staged)), per_post=False)


def visual_content_by_image(spark, tables_dir, as_of=None):
    """Per channel image use, counted per image."""
    staged = staged_messages(spark, tables_dir, as_of)
    return reports.visual_content_by_image(staged, marts.located_detections(
        read_table(spark, tables_dir, "stored_detections"), marts.dim_channels(staged)))


def visual_totals(spark, tables_dir, as_of=None):
    """Photo posts over all channels and the overall image rate."""
    return reports.visual_totals(staged_messages(spark, tables_dir, as_of))


def detection_summary(spark, tables_dir, as_of=None):
    """Per image category: distinct images, share, mean confidence and mean views."""
    return reports.detection_summary(detection_fact(spark, tables_dir, as_of))


def class_counts_by_channel(spark, tables_dir, as_of=None):
    """Real detections per channel and class: rows, images, mean confidence."""
    return reports.class_counts_by_channel(detection_fact(spark, tables_dir, as_of))


def daily_image_category_mix(spark, tables_dir, as_of=None):
    """Distinct images per post day and category, with the day's share."""
    return reports.daily_image_category_mix(detection_fact(spark, tables_dir, as_of))


# ----------------------------------------------------------------- data checks

def _models(spark, tables_dir, as_of=None):
    staged = staged_messages(spark, tables_dir, as_of)
    return (staged, marts.dim_channels(staged), marts.dim_dates(staged, as_of),
            marts.fct_messages(staged, as_of))


def not_null_violations(spark, tables_dir, as_of=None):
    """Declared not-null columns of the staged set and marts that hold nulls."""
    return checks.not_null_violations(*_models(spark, tables_dir, as_of))


def unique_violations(spark, tables_dir, as_of=None):
    """Declared unique mart columns whose values repeat."""
    _, channels, dates, messages = _models(spark, tables_dir, as_of)
    return checks.unique_violations(channels, dates, messages)


def accepted_values_violations(spark, tables_dir, as_of=None):
    """Declared enumerated columns holding values outside their lists."""
    staged, channels, _, _ = _models(spark, tables_dir, as_of)
    return checks.accepted_values_violations(staged, channels)


def relationship_violations(spark, tables_dir, as_of=None):
    """Message fact keys with no channel or date dimension row."""
    _, channels, dates, messages = _models(spark, tables_dir, as_of)
    return checks.relationship_violations(messages, channels, dates)


def future_messages(spark, tables_dir, as_of=None):
    """Raw posts dated after the as-of time, with seconds ahead."""
    return checks.future_messages(raw_messages(spark, tables_dir), as_of)


def negative_views(spark, tables_dir):
    """Raw posts with a view count below zero."""
    return checks.negative_views(raw_messages(spark, tables_dir))


def orphan_channel_facts(spark, tables_dir, as_of=None):
    """Message facts whose channel key is null or unknown."""
    _, channels, _, messages = _models(spark, tables_dir, as_of)
    return checks.orphan_channel_facts(messages, channels)


def invalid_confidence(spark, tables_dir, as_of=None):
    """Real detections scored outside zero to one."""
    return checks.invalid_confidence(detection_fact(spark, tables_dir, as_of))


def quality_report(spark, tables_dir, as_of=None, severity=None):
    """Every declared data check with its failures, severity and status."""
    staged = staged_messages(spark, tables_dir, as_of)
    channels, messages = marts.dim_channels(staged), marts.fct_messages(staged, as_of)
    return checks.quality_report(staged, channels, marts.dim_dates(staged, as_of), messages,
                                 detection_fact(spark, tables_dir, as_of), as_of, severity)


def duplicate_staged_messages(spark, tables_dir, as_of=None):
    """Staged post keys held by several rows, and the stored names behind them."""
    return checks.duplicate_staged_messages(raw_messages(spark, tables_dir), as_of)


def detection_fact_checks(spark, tables_dir, as_of=None):
    """Key, foreign-key and category checks on the detection fact."""
    staged, channels, dates, messages = _models(spark, tables_dir, as_of)
    detections = marts.fct_image_detections(
        read_table(spark, tables_dir, "stored_detections"), channels, messages)
    return checks.detection_fact_checks(detections, channels, dates)


def orphan_detections(spark, tables_dir, as_of=None):
    """Detection fact rows without a post day, with the reason."""
    return checks.orphan_detections(detection_fact(spark, tables_dir, as_of))


# ----------------------------------------------------------------- lake and scrape log

def _lake(spark, tables_dir):
    use_utc(spark)
    return read_table(spark, tables_dir, "lake_posts")


def _scrape_log(spark, tables_dir):
    use_utc(spark)
    return read_table(spark, tables_dir, "scrape_log")


def flatten_messages(spark, tables_dir):
    """Nested lake records as the raw message columns, keyed by file and position."""
    return lake.flatten_messages(_lake(spark, tables_dir))


def partition_day(spark, tables_dir):
    """Each lake record's UTC day and whether it sits in another day's folder."""
    return lake.partition_day(_lake(spark, tables_dir))


def late_posts(spark, tables_dir, min_days=3):
    """Lake records fetched at least min_days after they were posted."""
    return lake_reports.late_posts(_lake(spark, tables_dir), min_days)


def latest_posts_per_channel(spark, tables_dir, n=500):
    """The newest n distinct post ids per channel."""
    return lake_reports.latest_posts_per_channel(_lake(spark, tables_dir), n)


def repeated_post_keys(spark, tables_dir):
    """Post keys held more than once in the lake, with the copy a load keeps."""
    return lake_reports.repeated_post_keys(_lake(spark, tables_dir))


def normalize_channel_handles(spark, tables_dir):
    """Configured handles and their bare lower-case channel names."""
    return lake_reports.normalize_channel_handles(_scrape_log(spark, tables_dir))


def scrape_failures(spark, tables_dir):
    """Per channel with failed fetch runs: counts, last failure, distinct reasons."""
    return lake_reports.scrape_failures(_scrape_log(spark, tables_dir))


def ingest_summary(spark, tables_dir):
    """Per channel fetch summary: latest status, messages, images, errors, days."""
    return lake_reports.ingest_summary(_lake(spark, tables_dir), _scrape_log(spark, tables_dir))


def ingest_totals(spark, tables_dir):
    """Grand totals of the fetch summary."""
    return lake_reports.ingest_totals(ingest_summary(spark, tables_dir))


def _drops(spark, tables_dir):
    use_utc(spark)
    return read_table(spark, tables_dir, "lake_drops")


def rejected_lake_files(spark, tables_dir):
    """Landed lake files that cannot be read as record arrays, with the reason."""
    return lake.rejected_lake_files(_drops(spark, tables_dir))


def read_lake_drops(spark, tables_dir):
    """Records of accepted landed lake files, with file and position."""
    return lake.read_lake_drops(_drops(spark, tables_dir))


def land_message_batch(spark, tables_dir):
    """The lake after merging landed records whose (day, channel, id) it lacks."""
    return ingest.land_message_batch(_lake(spark, tables_dir), read_lake_drops(spark, tables_dir))


# ----------------------------------------------------------------- loads

def _landing_files(spark, tables_dir):
    use_utc(spark)
    return read_table(spark, tables_dir, "landing_files")


def load_landing_folder(spark, tables_dir, load_time=None):
    """The raw message table after loading a folder of landed lake files."""
    return ingest.load_landing_folder(raw_messages(spark, tables_dir), _landing_files(spark, tables_dir), load_time)


def landing_load_report(spark, tables_dir):
    """Outcome of a landing-folder load per file."""
    return ingest.landing_load_report(raw_messages(spark, tables_dir), _landing_files(spark, tables_dir))


def refresh_view_counts(spark, tables_dir):
    """The raw message table with view and forward counts of the latest fetches."""
    return ingest.refresh_view_counts(raw_messages(spark, tables_dir), _lake(spark, tables_dir))


def missing_post_ranges(spark, tables_dir):
    """Ranges of post ids missing from the raw table, and how many of them the lake holds."""
    return lake_reports.missing_post_ranges(raw_messages(spark, tables_dir), _lake(spark, tables_dir))


def ingest_messages(spark, tables_dir, load_time=None):
    """The raw message table after an incremental load of the lake."""
    return ingest.ingest_messages(raw_messages(spark, tables_dir), _lake(spark, tables_dir), load_time)


def ingest_load_stats(spark, tables_dir):
    """Files and rows read, inserted and skipped by an incremental load."""
    return ingest.ingest_load_stats(raw_messages(spark, tables_dir), _lake(spark, tables_dir))


def reload_detections(spark, tables_dir, load_time=None):
    """The raw detections table rebuilt from detector CSV rows, first row per key."""
    use_utc(spark)
    return ingest.reload_detections(read_table(spark, tables_dir, "detection_csv"), load_time)


def upsert_detections(spark, tables_dir, run_time=None):
    """Stored detections after merging a detector run."""
    use_utc(spark)
    return ingest.upsert_detections(
        read_table(spark, tables_dir, "stored_detections"),
        read_table(spark, tables_dir, "detection_csv"), run_time)


# ----------------------------------------------------------------- images

def _image_keys(spark, tables_dir):
    use_utc(spark)
    return vision.image_keys(vision.read_images(read_table(spark, tables_dir, "image_files")))


def _boxes(spark, tables_dir):
    return read_table(spark, tables_dir, "box_outputs")


def read_images(spark, tables_dir):
    """Stored files with an accepted image suffix."""
    use_utc(spark)
    return vision.read_images(read_table(spark, tables_dir, "image_files"))


def image_keys(spark, tables_dir):
    """Each image's channel and post id from its path, marking names that are not ids."""
    return _image_keys(spark, tables_dir)


def missing_images(spark, tables_dir):
    """Photo posts with no stored image file: the download work list."""
    return vision.missing_images(_lake(spark, tables_dir), _image_keys(spark, tables_dir))


def images_pending_detection(spark, tables_dir):
    """Processable images with no stored detection yet."""
    return vision.images_pending_detection(
        _image_keys(spark, tables_dir), read_table(spark, tables_dir, "stored_detections"))


def classify_images(spark, tables_dir, threshold=vision.DEFAULT_THRESHOLD):
    """Each processed image's distinct kept classes and its category."""
    return vision.classify_images(_image_keys(spark, tables_dir), _boxes(spark, tables_dir), threshold)


def detection_rows(spark, tables_dir, threshold=vision.DEFAULT_THRESHOLD,
                   model_name=vision.DEFAULT_MODEL_NAME):
    """Detection output rows: one per kept box, or a placeholder per image without one."""
    return vision.detection_rows(
        _image_keys(spark, tables_dir), _boxes(spark, tables_dir), threshold, model_name)


def detection_run_stats(spark, tables_dir, threshold=vision.DEFAULT_THRESHOLD):
    """Images per category and share, with images processed, skipped and rows emitted."""
    return vision.detection_run_stats(_image_keys(spark, tables_dir), _boxes(spark, tables_dir), threshold)


# ----------------------------------------------------------------- streams

def redetect_images(spark, tables_dir, model_name="yolov8s.pt", threshold=vision.DEFAULT_THRESHOLD):
    """The detections table after a change of model or threshold."""
    return vision.redetected(_image_keys(spark, tables_dir), read_table(spark, tables_dir, "detector_runs"),
                             _boxes(spark, tables_dir), model_name, threshold)


def detection_model_comparison(spark, tables_dir, model_a="yolov8n.pt", model_b="yolov8s.pt",
                               threshold=vision.DEFAULT_THRESHOLD):
    """Two detector models side by side per image and class, with agreement rates."""
    use_utc(spark)
    return vision.compare_models(read_table(spark, tables_dir, "detector_runs"), model_a, model_b, threshold)


def detector_drift(spark, tables_dir, model_a="yolov8n.pt", model_b="yolov8s.pt", threshold=vision.DEFAULT_THRESHOLD):
    """Per image and month how far two models' scores lie apart, and how that shifts over time."""
    use_utc(spark)
    return vision.detector_drift(read_table(spark, tables_dir, "detector_history"), model_a, model_b, threshold)


def _run_folder(spark, name, run_dir):
    return run_dir or scratch_path(spark, name)


def ingest_messages_stream(spark, tables_dir, run_dir=None, files_per_batch=None):
    """Run the incremental message load as a stream over the lake's files to completion."""
    run_dir = _run_folder(spark, "ingest-stream", run_dir)
    stored = raw_messages(spark, tables_dir)
    source = stream_table(spark, tables_dir, "lake_posts", files_per_batch)
    query = streams.ingest_messages_stream(
        spark, source, stored, os.path.join(run_dir, "appended"), os.path.join(run_dir, "checkpoint"))
    query.awaitTermination()
    return streams.raw_table_after_stream(spark, stored, os.path.join(run_dir, "appended"))


def daily_activity_stream(spark, tables_dir, run_dir=None, as_of=None, files_per_batch=None):
    """Run the daily activity totals as a stream over the raw message files to completion."""
    run_dir = _run_folder(spark, "activity-stream", run_dir)
    use_utc(spark)
    source = stream_table(spark, tables_dir, "raw_messages", files_per_batch)
    target = os.path.join(run_dir, "daily_activity")
    query = streams.daily_activity_stream(
        spark, source, target, os.path.join(run_dir, "checkpoint"), as_of)
    query.awaitTermination()
    return spark.read.parquet(streams.current_result(spark, target))


def upsert_detections_stream(spark, tables_dir, run_dir=None, files_per_batch=None):
    """Apply the detector's CSV rows as a stream of upserts to completion."""
    run_dir = _run_folder(spark, "upsert-stream", run_dir)
    use_utc(spark)
    stored = read_table(spark, tables_dir, "stored_detections")
    source = stream_table(spark, tables_dir, "detection_csv", files_per_batch)
    table = os.path.join(run_dir, "detections")
    query = streams.upsert_detections_stream(
        spark, source, stored, table, os.path.join(run_dir, "checkpoint"))
    query.awaitTermination()
    return streams.detections_table(spark, stored, table)


# ----------------------------------------------------------------- warehouse jobs

def refresh_marts(spark, tables_dir, warehouse_dir=None, as_of=None, severity=None):
    """Rebuild the marts from the raw tables into ``warehouse_dir`` and tally the checks."""
    warehouse_dir = warehouse_dir or scratch_path(spark, "warehouse")
    return warehouse.refresh_marts(
        spark, raw_messages(spark, tables_dir),
        read_table(spark, tables_dir, "stored_detections"), warehouse_dir, as_of, severity=severity)


def refresh_detection_fact(spark, tables_dir, warehouse_dir=None, as_of=None, severity=None):
    """Rebuild only the detection fact; the other marts are built first when absent."""
    warehouse_dir = warehouse_dir or scratch_path(spark, "warehouse")
    if not warehouse.has_mart(spark, warehouse_dir, "fct_messages"):
        warehouse.refresh_marts(spark, raw_messages(spark, tables_dir), None, warehouse_dir, as_of)
    return warehouse.refresh_detection_fact(
        spark, read_table(spark, tables_dir, "stored_detections"), warehouse_dir, severity)


def daily_update(spark, tables_dir, warehouse_dir=None, severity=None):
    """The daily run: load the landing folder, refresh view counts, rebuild the marts; returns the changed days."""
    return warehouse.daily_update(
        spark, raw_messages(spark, tables_dir), _landing_files(spark, tables_dir),
        read_table(spark, tables_dir, "stored_detections"), warehouse_dir or scratch_path(spark, "warehouse"), severity)


# ----------------------------------------------------------------- comparisons of posts

def rising_terms(spark, tables_dir, k=10, as_of=None):
    """Per week the k terms whose share of posts rose most against the week before."""
    return insights.rising_terms(staged_messages(spark, tables_dir, as_of), k)


def standout_posts(spark, tables_dir, factor=5, days=30, as_of=None):
    """Posts with many times the views that their channel's posts usually had in the days before."""
    return insights.standout_posts(staged_messages(spark, tables_dir, as_of), factor, days)


def copied_posts(spark, tables_dir, as_of=None):
    """Which channels repeat texts that another channel posted first, how many and how fast."""
    return insights.copied_posts(staged_messages(spark, tables_dir, as_of))


def product_prices(spark, tables_dir, as_of=None):
    """Least, median and greatest asked price per product term and channel."""
    return insights.product_prices(staged_messages(spark, tables_dir, as_of))


def reconcile_raw_messages(spark, tables_dir):
    """Posts on which the raw message table and the lake disagree."""
    return lake_reports.reconcile_raw_messages(
        raw_messages(spark, tables_dir), read_table(spark, tables_dir, "lake_posts"))


# ----------------------------------------------------------------- sketches

def approx_top_terms(spark, tables_dir, epsilon=0.001, as_of=None):
    """Frequent terms with over-estimated counts, error at most epsilon times all occurrences."""
    return reports.approx_top_terms(staged_messages(spark, tables_dir, as_of), epsilon)


def approx_distinct_terms_per_channel(spark, tables_dir, as_of=None):
    """Estimated number of distinct terms each channel uses."""
    return reports.approx_distinct_terms_per_channel(staged_messages(spark, tables_dir, as_of))


def to_lake_records(spark, tables_dir, fetched_at=None):
    """Stored posts reshaped as nested lake records (the raw table is a flat post export)."""
    return lake.to_lake_records(raw_messages(spark, tables_dir), fetched_at)


def reply_engagement(spark, tables_dir, as_of=None):
    """Per channel replies, their share, and mean views of replies against other posts."""
    return reports.reply_engagement(staged_messages(spark, tables_dir, as_of))


def posting_hour_profile(spark, tables_dir, as_of=None):
    """Posts, mean views and image share by channel type and UTC hour."""
    return reports.posting_hour_profile(staged_messages(spark, tables_dir, as_of))


def image_category_drift(spark, tables_dir, as_of=None):
    """Per channel and month: distinct images per image category and their share."""
    return reports.image_category_drift(detection_fact(spark, tables_dir, as_of))


def reply_threads(spark, tables_dir, as_of=None):
    """Per channel reply threads: count, mean size, deepest chain, views in threads vs single posts."""
    return reports.reply_threads(staged_messages(spark, tables_dir, as_of))
