"""Reports in their response shape: one row with header fields and a nested list.

Each builder composes the flat report plans and packs the rows with
``nest_report``; the rows of a report are few (a top-k, one row per channel
or category), so packing them into one array is bounded by the report itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanalytics.plans import reports
from chanalytics.sources.reports import nest_report


def top_terms_response(staged: DataFrame, limit: int = 10, channel: str | None = None) -> DataFrame:
    """``total_results`` (rows returned), ``limit`` and the ranked ``results``."""
    rows = reports.top_terms(staged, limit, channel)
    header = rows.agg(F.count(F.lit(1)).alias("total_results")).withColumn("limit", F.lit(limit))
    ordered = rows.withColumn("_rank", -F.col("mention_count"))
    return nest_report(ordered, header, ["_rank", "term"], keep=rows.columns)


def channel_activity_response(staged: DataFrame, channel: str, days: int = 30, as_of=None) -> DataFrame:
    """The channel profile as header and its recent daily activity, newest first.

    No row for an unknown channel.
    """
    profile = reports.channel_profile(staged, channel)
    daily = reports.channel_daily_activity(staged, channel, days, as_of)
    ordered = daily.withColumn("_newest_first", -F.unix_date("activity_date"))
    packed = nest_report(ordered, profile, ["_newest_first"], "daily_activity", keep=daily.columns)
    return packed.filter(F.col("channel_name").isNotNull())


def search_response(staged: DataFrame, query: str, limit: int = 20, channel: str | None = None) -> DataFrame:
    """``query``, ``total_results`` (all matches), ``limit`` and the matching posts."""
    header = reports.search_total(staged, query, channel).select(
        F.lit(query).alias("query"), "total_results", F.lit(limit).alias("limit"))
    rows = reports.search_messages(staged, query, limit, channel)
    ordered = rows.withColumn("_by_views", -F.col("view_count"))
    return nest_report(ordered, header, ["_by_views", "channel_name", "message_id"], keep=rows.columns)


def visual_content_response(staged: DataFrame, detections: DataFrame) -> DataFrame:
    """Image-report totals as header and the per channel rows (most posts first)."""
    header = reports.visual_totals(staged)
    rows = reports.visual_content(staged, detections)
    ordered = rows.withColumn("_by_posts", -F.col("total_messages"))
    return nest_report(ordered, header, ["_by_posts", "channel_name"], "channels", keep=rows.columns)


def detection_summary_response(detections: DataFrame) -> DataFrame:
    """``total_images_processed`` and ``model_used`` as header and the category rows."""
    rows = reports.detection_summary(detections)
    header = rows.agg(F.max("total_images_processed").alias("total_images_processed"),
                      F.max("model_used").alias("model_used"))
    items = ["image_category", "count", "percentage", "avg_views", "avg_confidence"]
    ordered = rows.withColumn("_by_count", -F.col("count"))
    return nest_report(ordered, header, ["_by_count", "image_category"], "categories", keep=items)
