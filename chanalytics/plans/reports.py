"""Engagement reports over the staged messages and the detection fact.

Every report aggregates the facts first (partial aggregation on the map side,
so a channel holding a third of all posts costs one row per task) and only
then combines the small per-key aggregates. Channel names and types are
carried by the staged rows themselves, so no report joins the 100 TB message
set to a dimension: a message fact row inner-joined to ``dim_channels`` is
exactly a staged row of that channel.
"""

from __future__ import annotations

import re

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chanalytics.functions.rounding import (
    percent_half_up,
    ratio_half_up,
    ratio_half_up_decimal,
)
from chanalytics.functions.text import STOP_WORDS, TERM_PATTERN
from chanalytics.functions.time import as_of_value, utc_date
from chanalytics.operators.key_filter import may_match
from chanalytics.operators.sketches import approx_distinct, heavy_hitters
from chanalytics.operators.threads import thread_roots
from chanalytics.plans.marts import CALENDAR_FLOOR, NO_DETECTION, date_key_of, dim_channels, fct_messages

DEFAULT_MODEL_NAME = "yolov8n.pt"
IMAGE_CATEGORIES = ("promotional", "product_display", "lifestyle", "other")


# --------------------------------------------------------------------------- terms

def term_occurrences(staged: DataFrame) -> DataFrame:
    """One row per term occurrence in posts with text: channel, day, views, term.

    Tokens are exploded first and stop words dropped with ``isin``, which Spark
    compiles to a hash-set lookup per token.
    """
    tokens = staged.filter(F.col("has_text")).select(
        "channel_name",
        "message_date_day",
        "view_count",
        F.explode(F.regexp_extract_all("message_text", F.lit(TERM_PATTERN), 0)).alias("_token"),
    )
    return tokens.select(
        "channel_name", "message_date_day", "view_count", F.lower("_token").alias("term")
    ).filter(~F.col("term").isin(STOP_WORDS))


def term_counts(staged: DataFrame, by=("channel_name", "message_date_day")) -> DataFrame:
    """Term occurrences and their summed views per ``by`` columns and term.

    At the default (channel, day) grain this is the warehouse's reusable term
    table: texts are tokenized once, and every term report aggregates it.
    """
    return term_occurrences(staged).groupBy(*by, "term").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.sum(F.col("view_count").cast("bigint")).alias("views"),
    )


def top_terms_from_counts(counts: DataFrame, limit: int = 10, channel: str | None = None) -> DataFrame:
    """``top_terms`` over a term-count table (any grain that includes the channel).

    Two-level aggregation (term and channel, then term) keeps every step a
    partial-plus-final aggregate; the top-k is a ``TakeOrderedAndProject``.
    """
    if not 1 <= limit <= 50:
        raise ValueError("limit must be between 1 and 50")
    if channel:
        counts = counts.filter(F.col("channel_name") == channel.lower())
    per_channel = counts.groupBy("term", "channel_name").agg(
        F.sum("mentions").alias("n"), F.sum("views").alias("views"))
    per_term = per_channel.groupBy("term").agg(
        F.sum("n").alias("mention_count"),
        F.count(F.lit(1)).alias("channel_count"),
        F.sum("views").alias("_views"),
    )
    return per_term.orderBy(F.desc("mention_count"), F.asc("term")).limit(limit).select(
        "term",
        F.col("mention_count").cast("bigint").alias("mention_count"),
        "channel_count",
        ratio_half_up_decimal("_views", "mention_count", 1, 12).alias("avg_views"),
    )


def top_terms(staged: DataFrame, limit: int = 10, channel: str | None = None) -> DataFrame:
    """Most mentioned terms: occurrences, distinct channels, mean views over occurrences."""
    rows = staged.filter(F.col("channel_name") == channel.lower()) if channel else staged
    return top_terms_from_counts(term_counts(rows, by=("channel_name",)), limit)


def _ranked(df: DataFrame, group: str, k: int) -> DataFrame:
    """Keep the ``k`` rows per group with the most mentions, ties by term.

    ``row_number() <= k`` lets Spark insert a partial per-group limit before
    the shuffle, so a hot group sends at most ``k`` rows per task.
    """
    w = Window.partitionBy(group).orderBy(F.desc("mention_count"), F.asc("term"))
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def top_terms_per_channel_from_counts(counts: DataFrame, k: int = 10) -> DataFrame:
    """``top_terms_per_channel`` over a term-count table."""
    per = counts.groupBy("channel_name", "term").agg(
        F.sum("mentions").cast("bigint").alias("mention_count"),
        F.sum("views").alias("_views"),
    )
    return _ranked(per, "channel_name", k).select(
        "channel_name",
        F.col("rank").cast("int").alias("rank"),
        "term",
        "mention_count",
        ratio_half_up_decimal("_views", "mention_count", 1, 12).alias("avg_views"),
    )


def top_terms_per_channel(staged: DataFrame, k: int = 10) -> DataFrame:
    """For every channel its ``k`` top terms, ranked, in one pass."""
    return top_terms_per_channel_from_counts(term_counts(staged, by=("channel_name",)), k)


def monthly_top_terms_from_counts(counts: DataFrame, k: int = 10) -> DataFrame:
    """``monthly_top_terms`` over a term-count table at day (or month) grain."""
    monthly = counts.withColumn("month_start_date", F.trunc("message_date_day", "month"))
    per_channel = monthly.groupBy("month_start_date", "term", "channel_name").agg(
        F.sum("mentions").alias("n"))
    per = per_channel.groupBy("month_start_date", "term").agg(
        F.sum("n").cast("bigint").alias("mention_count"), F.count(F.lit(1)).alias("channel_count")
    )
    return _ranked(per, "month_start_date", k).select(
        "month_start_date",
        F.col("rank").cast("int").alias("rank"),
        "term",
        "mention_count",
        "channel_count",
    )


def monthly_top_terms(staged: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most mentioned terms of each UTC calendar month."""
    by_month = staged.withColumn("message_date_day", F.trunc("message_date_day", "month"))
    return monthly_top_terms_from_counts(term_counts(by_month), k)


def approx_top_terms_from_counts(counts: DataFrame, epsilon: float = 0.001) -> DataFrame:
    """``approx_top_terms`` over a term-count table: each row weighs its mentions."""
    found = heavy_hitters(counts, "term", epsilon, weight="mentions")
    return found.select(F.col("item").alias("term"), "est_count")


def approx_top_terms(staged: DataFrame, epsilon: float = 0.001) -> DataFrame:
    """Frequent terms with over-estimated counts, error at most ``epsilon`` times all occurrences."""
    found = heavy_hitters(term_occurrences(staged), "term", epsilon)
    return found.select(F.col("item").alias("term"), "est_count")


def approx_distinct_terms_per_channel_from_counts(counts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``approx_distinct_terms_per_channel`` over a term-count table."""
    est = approx_distinct(counts, "channel_name", "term", rsd)
    return est.select("channel_name", F.col("distinct_count").alias("distinct_terms"))


def approx_distinct_terms_per_channel(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated vocabulary size of each channel (channels without terms are absent)."""
    est = approx_distinct(term_occurrences(staged), "channel_name", "term", rsd)
    return est.select("channel_name", F.col("distinct_count").alias("distinct_terms"))


def term_sketches(staged: DataFrame, log_size: int = 14) -> DataFrame:
    """A mergeable sketch of the distinct terms of each channel and day.

    Written once per day, the sketches answer for any range of days without reading a text
    again. ``log_size`` 14 estimates within about 0.8 % (one standard error), in 16 KB at most.
    """
    return term_occurrences(staged).groupBy("channel_name", "message_date_day").agg(
        F.hll_sketch_agg("term", F.lit(log_size)).alias("terms"))


def distinct_terms_from_sketches(sketches: DataFrame, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Estimated number of distinct terms per channel from day ``first`` to ``last``, both included."""
    if first is not None:
        sketches = sketches.filter(F.col("message_date_day") >= F.lit(first))
    if last is not None:
        sketches = sketches.filter(F.col("message_date_day") <= F.lit(last))
    return sketches.groupBy("channel_name").agg(F.hll_sketch_estimate(F.hll_union_agg("terms")).alias("distinct_terms"))


# --------------------------------------------------------------------------- activity

def _window_start(days: int, as_of=None) -> dt.datetime:
    """Midnight UTC of the as-of day minus ``days`` (the window spans days + 1 dates)."""
    day = as_of_value(as_of).date() - dt.timedelta(days=days)
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def latest_post_time(staged: DataFrame) -> dt.datetime | None:
    """The time of the latest staged post, or None without posts."""
    micros = staged.agg(F.max(F.unix_micros("message_date"))).first()[0]
    return None if micros is None else dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def channel_daily_activity(staged: DataFrame, channel: str, days: int = 30,
                           as_of=None) -> DataFrame:
    """Posts, views and image posts per day for one channel, newest day first."""
    if not 1 <= days <= 365:
        raise ValueError("days must be between 1 and 365")
    rows = staged.filter(
        (F.col("channel_name") == channel.lower())
        & (F.col("message_date") >= F.lit(_window_start(days, as_of)))
    )
    return (
        rows.groupBy(F.col("message_date_day").alias("activity_date"))
        .agg(
            F.count(F.lit(1)).alias("message_count"),
            F.sum(F.col("view_count").cast("bigint")).alias("total_views"),
            F.count_if("has_image").alias("image_count"),
        )
        .orderBy(F.desc("activity_date"))
    )


def all_channels_daily_activity(staged: DataFrame) -> DataFrame:
    """Daily posts, views, image and text posts for every channel over the whole history."""
    return staged.groupBy(
        "channel_name", F.col("message_date_day").alias("activity_date")
    ).agg(
        F.count(F.lit(1)).alias("message_count"),
        F.sum(F.col("view_count").cast("bigint")).alias("total_views"),
        F.count_if("has_image").alias("image_count"),
        F.count_if("has_text").alias("text_count"),
    )


def channel_profile(staged: DataFrame, channel: str) -> DataFrame:
    """All-time profile of one channel; no row when the channel is unknown.

    The channel filter runs before the aggregate, so only that channel's rows
    reach a single-group aggregation. Mean views and forwards are the channel
    dimension's two-place means, rounded again to one place.
    """
    rows = staged.filter(F.col("channel_name") == channel.lower())
    agg = rows.groupBy("channel_name", "channel_type").agg(
        F.count(F.lit(1)).alias("total_posts"),
        F.sum(F.col("view_count").cast("bigint")).alias("total_views"),
        F.sum(F.col("forward_count").cast("bigint")).alias("_forwards"),
        F.count_if("has_image").alias("_images"),
        F.min("message_date").alias("_first"),
        F.max("message_date").alias("_last"),
    )
    return agg.select(
        "channel_name",
        "channel_type",
        "total_posts",
        "total_views",
        F.round(ratio_half_up_decimal("total_views", "total_posts", 2), 1)
        .cast("double").alias("avg_views_per_post"),
        F.round(ratio_half_up_decimal("_forwards", "total_posts", 2), 1)
        .cast("double").alias("avg_forwards_per_post"),
        utc_date("_first").alias("first_post_date"),
        utc_date("_last").alias("last_post_date"),
        percent_half_up("_images", "total_posts").alias("image_rate_pct"),
    )


def weekly_channel_activity(staged: DataFrame, as_of=None, floor=CALENDAR_FLOOR) -> DataFrame:
    """Posts, views and image share per channel and Monday-starting week (calendar days only)."""
    rows = staged.filter(date_key_of("message_date_day", as_of, floor).isNotNull())
    agg = rows.groupBy(
        "channel_name", F.trunc("message_date_day", "week").alias("week_start_date")
    ).agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum(F.col("view_count").cast("bigint")).alias("total_views"),
        F.count_if("has_image").alias("_images"),
    )
    return agg.select(
        "channel_name",
        "week_start_date",
        "posts",
        "total_views",
        ratio_half_up("total_views", "posts", 1).alias("avg_views"),
        percent_half_up("_images", "posts").alias("image_rate_pct"),
    )


def monthly_channel_summary(staged: DataFrame, as_of=None, floor=CALENDAR_FLOOR) -> DataFrame:
    """Per channel and calendar month: posts, text and image posts, mean views and forwards."""
    rows = staged.filter(date_key_of("message_date_day", as_of, floor).isNotNull())
    agg = rows.groupBy(
        "channel_name", F.trunc("message_date_day", "month").alias("month_start_date")
    ).agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if("has_text").alias("text_posts"),
        F.count_if("has_image").alias("image_posts"),
        F.sum(F.col("view_count").cast("bigint")).alias("_views"),
        F.sum(F.col("forward_count").cast("bigint")).alias("_forwards"),
    )
    return agg.select(
        "channel_name",
        "month_start_date",
        "posts",
        "text_posts",
        "image_posts",
        ratio_half_up_decimal("_views", "posts", 2, 12).alias("avg_views"),
        ratio_half_up_decimal("_forwards", "posts", 2, 12).alias("avg_forwards"),
    )


def channel_type_summary(staged: DataFrame) -> DataFrame:
    """Channels, posts, views and image posts per channel type."""
    per_channel = staged.groupBy("channel_type", "channel_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("view_count").cast("bigint")).alias("v"),
        F.count_if("has_image").alias("i"),
    )
    agg = per_channel.groupBy("channel_type").agg(
        F.count(F.lit(1)).alias("channels"),
        F.sum("n").alias("posts"),
        F.sum("v").alias("total_views"),
        F.sum("i").alias("images"),
    )
    return agg.select(
        "channel_type",
        "channels",
        "posts",
        "total_views",
        "images",
        F.coalesce(ratio_half_up("total_views", "posts", 1), F.lit(0.0)).alias("avg_views"),
    )


def media_type_engagement(staged: DataFrame) -> DataFrame:
    """Posts, mean views and forwards and share of posts per media type.

    The share divides by a total taken over the per-type aggregate, whose size
    is the number of media types, not the number of posts.
    """
    agg = staged.groupBy("media_type").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum(F.col("view_count").cast("bigint")).alias("_views"),
        F.sum(F.col("forward_count").cast("bigint")).alias("_forwards"),
    )
    total = F.sum("posts").over(Window.partitionBy())
    return agg.select(
        "media_type",
        "posts",
        ratio_half_up("_views", "posts", 1).alias("avg_views"),
        ratio_half_up("_forwards", "posts", 1).alias("avg_forwards"),
        percent_half_up("posts", total).alias("share_pct"),
    )


def weekday_engagement(staged: DataFrame, as_of=None, floor=CALENDAR_FLOOR) -> DataFrame:
    """Posting volume, mean views and image rate by day of week (0 Sunday .. 6 Saturday)."""
    rows = staged.filter(date_key_of("message_date_day", as_of, floor).isNotNull())
    agg = rows.groupBy((F.dayofweek("message_date_day") - 1).alias("day_of_week")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum(F.col("view_count").cast("bigint")).alias("_views"),
        F.count_if("has_image").alias("_images"),
        F.min("message_date_day").alias("_a_day"),
    )
    return agg.select(
        F.col("day_of_week").cast("int").alias("day_of_week"),
        F.date_format("_a_day", "EEE").alias("day_name_short"),
        "posts",
        ratio_half_up("_views", "posts", 1).alias("avg_views"),
        percent_half_up("_images", "posts").alias("image_rate_pct"),
    )


def reply_engagement(staged: DataFrame) -> DataFrame:
    """Per channel: replies to earlier posts, their share of posts, and mean views of
    replies against other posts (half-up to 1 place; null when there are none)."""
    is_reply = F.col("reply_to_msg_id").isNotNull()
    agg = staged.groupBy("channel_name").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(is_reply).alias("replies"),
        F.sum(F.when(is_reply, F.col("view_count").cast("bigint"))).alias("_reply_views"),
        F.sum(F.when(~is_reply, F.col("view_count").cast("bigint"))).alias("_other_views"),
    )
    return agg.select(
        "channel_name",
        "posts",
        "replies",
        percent_half_up("replies", "posts").alias("reply_share_pct"),
        ratio_half_up("_reply_views", "replies", 1).alias("avg_views_replies"),
        ratio_half_up("_other_views", F.col("posts") - F.col("replies"), 1).alias("avg_views_other"),
    )


def posting_hour_profile(staged: DataFrame) -> DataFrame:
    """Posts, mean views and image share by channel type and UTC hour of posting."""
    hour = F.hour(F.col("message_date")).alias("hour_utc")
    agg = staged.groupBy("channel_type", hour).agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum(F.col("view_count").cast("bigint")).alias("_views"),
        F.count_if("has_image").alias("_images"),
    )
    return agg.select(
        "channel_type",
        F.col("hour_utc").cast("int").alias("hour_utc"),
        "posts",
        ratio_half_up("_views", "posts", 1).alias("avg_views"),
        percent_half_up("_images", "posts").alias("image_rate_pct"),
    )


# --------------------------------------------------------------------------- search

def like_pattern(query: str) -> str:
    """A ``%query%`` pattern for ``ilike`` with backslash as the escape character.

    ``%`` and ``_`` stay wildcards; a backslash makes the next character
    literal, so one at the end of the query makes the closing ``%`` literal: the
    text must end with it. Spark rejects a backslash before an ordinary
    character, so such pairs are written as the plain character.
    """
    def plain(pair):
        escaped = pair[1]
        return pair[0] if escaped in "%_\\" else escaped

    return re.sub(r"\\(.)", plain, f"%{query}%", flags=re.DOTALL)


def _search_filter(staged: DataFrame, query: str, channel: str | None) -> DataFrame:
    if not 2 <= len(query) <= 100:
        raise ValueError("query must be 2 to 100 characters")
    rows = staged.filter(F.col("has_text") & F.col("message_text").ilike(like_pattern(query)))
    if channel:
        rows = rows.filter(F.col("channel_name") == channel.lower())
    return rows


def search_messages(staged: DataFrame, query: str, limit: int = 20,
                    channel: str | None = None) -> DataFrame:
    """Matching posts with text, most viewed first (ties by channel, then id)."""
    if not 1 <= limit <= 100:
        raise ValueError("limit must be between 1 and 100")
    rows = _search_filter(staged, query, channel)
    top = rows.orderBy(
        F.desc("view_count"), F.asc("channel_name"), F.asc("message_id")
    ).limit(limit)
    return top.select(
        "message_id",
        "channel_name",
        "message_date",
        F.substring("message_text", 1, 500).alias("message_text"),
        "view_count",
        "forward_count",
        "has_image",
        "channel_type",
    )


def search_total(staged: DataFrame, query: str, channel: str | None = None) -> DataFrame:
    """Number of posts matching the search, before any limit."""
    return _search_filter(staged, query, channel).agg(F.count(F.lit(1)).alias("total_results"))


# --------------------------------------------------------------------------- images

def _per_message_detections(detections: DataFrame) -> DataFrame:
    """Real detections per post key: row count and rows per image category."""
    real = detections.filter((F.col("detected_class") != NO_DETECTION)
                             & F.col("channel_key").isNotNull() & F.col("message_id").isNotNull())
    return real.groupBy("channel_key", "message_id").agg(
        F.count(F.lit(1)).alias("_det_rows"),
        *[F.count_if(F.col("image_category") == c).alias(f"_{c}") for c in IMAGE_CATEGORIES],
    )


def _channel_frame(staged: DataFrame) -> DataFrame:
    dim = dim_channels(staged)
    return dim.select("channel_key", "channel_name", "channel_type", "total_posts", "total_images")


def _visual_select(df: DataFrame) -> DataFrame:
    w = ratio_half_up("_with_views", "_with_rows", 1)
    wo = ratio_half_up("_without_views", "_without_rows", 1)
    w0 = F.coalesce(w, F.lit(0.0))
    wo0 = F.coalesce(wo, F.lit(0.0))
    # Lift from the rounded means: (w - wo) / wo * 100, in exact tenths.
    lift_num = (F.round(w0 * 10).cast("bigint") - F.round(wo0 * 10).cast("bigint")) * F.lit(100)
    lift = F.when(wo0 > 0, ratio_half_up(lift_num, F.round(wo0 * 10).cast("bigint"), 1)).otherwise(0.0)
    return df.select(
        "channel_name",
        "channel_type",
        F.col("total_posts").alias("total_messages"),
        "total_images",
        percent_half_up("total_images", "total_posts").alias("image_rate_pct"),
        *[F.coalesce(F.col(f"_{c}"), F.lit(0)).cast("bigint").alias(f"{c}_count")
          for c in IMAGE_CATEGORIES],
        w.alias("avg_views_with_image"),
        wo.alias("avg_views_without_image"),
        lift.alias("image_views_lift_pct"),
    ).orderBy(F.desc("total_messages"), F.asc("channel_name"))


def _view_sums(weight=1) -> list:
    """Rows and views of posts with and without an image, each post counted ``weight`` times."""
    image, views = F.col("has_image"), F.col("view_count").cast("bigint")
    return [F.sum(F.when(image, weight)).alias("_with_rows"), F.sum(F.when(image, views * weight)).alias("_with_views"),
            F.sum(F.when(~image, weight)).alias("_without_rows"), F.sum(F.when(~image, views * weight)).alias("_without_views")]


def visual_content(staged: DataFrame, detections: DataFrame, per_post: bool = True) -> DataFrame:
    """Per channel image use, counted per detected-class row.

    A post joined to its detections fans out once per real detection row. That fan-out is
    never made: every post is counted once in its channel's totals, and only posts with real
    detections are joined, to add what they count beyond that. The others leave in the scan.

    ``detections`` is the detection fact, which holds a detection once for each post of its key,
    or with ``per_post`` false the located detections, which hold it once.
    """
    msgs = fct_messages(staged).select("channel_key", "message_id", "view_count", "has_image")
    key = ["channel_key", "message_id"]
    found = _per_message_detections(detections)
    posts = may_match(msgs, found, key).groupBy(*key).agg(F.count(F.lit(1)).alias("_posts"), *_view_sums())
    fans = F.lit(1) if per_post else F.col("_posts")
    further = posts.join(found, key).select(
        "channel_key",
        *[(F.col(c) * (F.col("_det_rows") * fans - 1)).alias(c)
          for c in ("_with_rows", "_with_views", "_without_rows", "_without_views")],
        *[(F.col("_posts") * F.col(f"_{c}") * fans).alias(f"_{c}") for c in IMAGE_CATEGORIES])
    once = msgs.groupBy("channel_key").agg(*_view_sums())
    sums = once.unionByName(further, allowMissingColumns=True)
    per_channel = sums.groupBy("channel_key").agg(*[F.sum(c).alias(c) for c in sums.columns if c != "channel_key"])
    return _visual_select(_channel_frame(staged).join(per_channel, "channel_key", "left"))


def visual_content_by_image(staged: DataFrame, detections: DataFrame) -> DataFrame:
    """Per channel image use, counted per image.

    ``detections`` need only their channel key, category and path
    (``marts.located_detections``): no post is joined.
    """
    msgs = fct_messages(staged)
    views = msgs.groupBy("channel_key").agg(
        F.count_if("has_image").alias("_with_rows"),
        F.sum(F.when(F.col("has_image"), F.col("view_count"))).alias("_with_views"),
        F.count_if(~F.col("has_image")).alias("_without_rows"),
        F.sum(F.when(~F.col("has_image"), F.col("view_count"))).alias("_without_views"),
    )
    per_cat = (
        detections.filter(F.col("channel_key").isNotNull())
        .groupBy("channel_key", "image_category")
        .agg(F.countDistinct("image_path").alias("_images"))
    )
    cats = per_cat.groupBy("channel_key").agg(
        *[F.sum(F.when(F.col("image_category") == c, F.col("_images"))).alias(f"_{c}")
          for c in IMAGE_CATEGORIES]
    )
    frame = _channel_frame(staged).join(views, "channel_key", "left").join(cats, "channel_key", "left")
    return _visual_select(frame)


def visual_totals(staged: DataFrame) -> DataFrame:
    """Photo posts over all channels and the overall image rate; zeros when empty."""
    agg = staged.agg(
        F.count(F.lit(1)).alias("_posts"),
        F.count_if("has_image").alias("_images"),
    )
    return agg.select(
        F.coalesce(F.col("_images"), F.lit(0)).cast("bigint").alias("total_images_analyzed"),
        percent_half_up("_images", "_posts").alias("overall_image_rate_pct"),
    )


def detection_summary(detections: DataFrame, default_model: str = DEFAULT_MODEL_NAME) -> DataFrame:
    """Per image category: distinct images, share, mean confidence and mean views.

    Mean confidence is over rows, placeholders at 0 included; mean views
    ignores null views. Totals and the model name come from window sums over
    the per-category aggregate (a handful of rows), not over the fact.
    """
    agg = detections.groupBy("image_category").agg(
        F.countDistinct("image_path").alias("count"),
        F.count(F.lit(1)).alias("_rows"),
        F.sum("confidence_score").alias("_conf"),
        F.count("confidence_score").alias("_conf_n"),
        F.sum(F.col("view_count").cast("bigint")).alias("_views"),
        F.count("view_count").alias("_views_n"),
        F.min("model_name").alias("_model"),
    )
    everything = Window.partitionBy()
    total = F.sum("count").over(everything)
    model = F.coalesce(F.min("_model").over(everything), F.lit(default_model))
    return agg.select(
        "image_category",
        "count",
        percent_half_up("count", total).alias("percentage"),
        F.coalesce(ratio_half_up("_conf", "_conf_n", 3, num_scale=4), F.lit(0.0)).alias("avg_confidence"),
        F.coalesce(ratio_half_up("_views", "_views_n", 1), F.lit(0.0)).alias("avg_views"),
        total.cast("bigint").alias("total_images_processed"),
        model.alias("model_used"),
    ).orderBy(F.desc("count"), F.asc("image_category"))


def class_counts_by_channel(detections: DataFrame) -> DataFrame:
    """Real detections per channel and class: rows, distinct images, mean confidence."""
    real = detections.filter(F.col("has_detection"))
    agg = real.groupBy("channel_name", "detected_class").agg(
        F.count(F.lit(1)).alias("detections"),
        F.countDistinct("image_path").alias("images"),
        F.sum("confidence_score").alias("_conf"),
        F.count("confidence_score").alias("_conf_n"),
    )
    return agg.select(
        "channel_name",
        "detected_class",
        "detections",
        "images",
        ratio_half_up_decimal("_conf", "_conf_n", 3, 8, num_scale=4).alias("avg_confidence"),
    )


def _category_shares(rows: DataFrame, *group: str) -> DataFrame:
    """Distinct images per ``group`` and category, and their share of the group's images.

    Each image is reduced to one row with its categories; its first one also counts
    the image for the group, so one reading of the rows serves both numbers.
    """
    # A null category is a category of its own, and collect_set would drop it.
    images = rows.groupBy(*group, "image_path").agg(F.collect_set(F.struct("image_category")).alias("_categories"))
    counted = images.select(*group, (F.col("image_path").isNotNull()).alias("_known"),
                            F.posexplode("_categories").alias("_pos", "_c"))
    per_category = counted.groupBy(*group, F.col("_c.image_category").alias("image_category")).agg(
        F.count_if("_known").alias("images"), F.count_if(F.col("_known") & (F.col("_pos") == 0)).alias("_first"))
    whole = F.sum("_first").over(Window.partitionBy(*group))
    return per_category.select(*group, "image_category", "images", percent_half_up("images", whole).alias("share_pct"))


def daily_image_category_mix(detections: DataFrame) -> DataFrame:
    """Distinct images per post day and category, and their share of the day's images."""
    rows = detections.filter(F.col("date_key").isNotNull()).select(
        F.to_date(F.col("date_key").cast("string"), "yyyyMMdd").alias("full_date"),
        "image_category",
        "image_path",
    )
    return _category_shares(rows, "full_date")


def image_category_drift(detections: DataFrame) -> DataFrame:
    """Per channel and post month: distinct images per image category and their share
    of the channel's images that month (half-up to 1 place), to follow the content mix."""
    rows = detections.filter(F.col("date_key").isNotNull() & F.col("channel_name").isNotNull()).select(
        "channel_name",
        F.trunc(F.to_date(F.col("date_key").cast("string"), "yyyyMMdd"), "month").alias("month_start_date"),
        "image_category",
        "image_path",
    )
    return _category_shares(rows, "channel_name", "month_start_date")


def reply_threads(staged: DataFrame) -> DataFrame:
    """Per channel: threads (root posts with at least one reply), their mean size and
    deepest reply chain, and mean views of posts in threads against single posts."""
    roots = thread_roots(staged)
    sizes = roots.filter(F.col("root").isNotNull()).groupBy("channel", "root").agg(
        F.count(F.lit(1)).alias("_size"), F.max("depth").alias("_depth"))
    in_thread = sizes.filter(F.col("_size") > 1).select("channel", "root", "_size")
    posts = staged.select(F.col("channel_name").alias("channel"), F.col("message_id").alias("id"),
                          "view_count")
    marked = posts.join(roots, ["channel", "id"], "left").join(
        in_thread.select("channel", "root", F.lit(True).alias("_threaded")), ["channel", "root"], "left")
    threaded = F.coalesce(F.col("_threaded"), F.lit(False))
    views = marked.groupBy("channel").agg(
        F.count_if(threaded).alias("_t_posts"),
        F.sum(F.when(threaded, F.col("view_count").cast("bigint"))).alias("_t_views"),
        F.count_if(~threaded).alias("_s_posts"),
        F.sum(F.when(~threaded, F.col("view_count").cast("bigint"))).alias("_s_views"),
    )
    shape = sizes.groupBy("channel").agg(
        F.count_if(F.col("_size") > 1).alias("threads"),
        F.sum(F.when(F.col("_size") > 1, F.col("_size"))).alias("_thread_posts"),
        F.max("_depth").alias("max_depth"),
    )
    return views.join(shape, "channel", "left").select(
        F.col("channel").alias("channel_name"),
        F.coalesce("threads", F.lit(0)).cast("bigint").alias("threads"),
        ratio_half_up("_thread_posts", "threads", 1).alias("avg_thread_size"),
        F.coalesce("max_depth", F.lit(0)).cast("int").alias("max_depth"),
        ratio_half_up("_t_views", "_t_posts", 1).alias("avg_views_thread_posts"),
        ratio_half_up("_s_views", "_s_posts", 1).alias("avg_views_single_posts"),
    )


def changed_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Days of channels whose posts or views differ between two staged sets; a day without posts counts 0."""
    def days(staged, name):
        return all_channels_daily_activity(staged).select(
            "channel_name", "activity_date", F.col("message_count").alias(f"posts_{name}"),
            F.col("total_views").alias(f"views_{name}"))

    measures = ["posts_before", "posts_after", "views_before", "views_after"]
    both = days(before, "before").join(days(after, "after"), ["channel_name", "activity_date"], "full_outer")
    return both.select("channel_name", "activity_date", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in measures]
                       ).filter("posts_before <> posts_after OR views_before <> views_after")
