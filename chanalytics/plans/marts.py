"""The star schema: channel and date dimensions, message and detection facts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanalytics.functions.keys import surrogate_key
from chanalytics.functions.rounding import ratio_half_up_decimal
from chanalytics.functions.text import display_name
from chanalytics.functions.time import as_of_value, utc_date

# The calendar never starts before this day.
CALENDAR_FLOOR = dt.date(2020, 1, 1)
# Days kept before the first post and after the last one.
DAYS_BEFORE_FIRST_POST = 1
DAYS_AFTER_LAST_POST = 30

# Object classes grouped as products in the detection fact (person and the
# placeholder class have their own groups; everything else is another object).
PRODUCT_RELATED_CLASSES = (
    "bottle", "cup", "bowl", "vase", "book", "scissors", "toothbrush",
    "hair drier", "handbag", "backpack", "suitcase", "umbrella", "laptop", "cell phone",
)
NO_DETECTION = "no_detection"


def dim_channels(staged: DataFrame) -> DataFrame:
    """One row per channel with its key and pre-aggregated measures.

    A single grouped aggregate: Spark combines map-side, so the shuffle carries
    one row per channel per task whatever the skew between channels.
    """
    agg = staged.groupBy("channel_name", "channel_type").agg(
        F.min("message_date").alias("_first_ts"),
        F.max("message_date").alias("_last_ts"),
        F.count(F.lit(1)).alias("total_posts"),
        F.sum(F.col("view_count").cast("bigint")).alias("_views"),
        F.sum(F.col("forward_count").cast("bigint")).alias("_forwards"),
        F.count_if("has_image").alias("total_images"),
        F.count_if("has_text").alias("total_text_posts"),
    )
    first = utc_date("_first_ts")
    last = utc_date("_last_ts")
    return agg.select(
        surrogate_key("channel_name").alias("channel_key"),
        "channel_name",
        "channel_type",
        display_name("channel_name").alias("channel_display_name"),
        first.alias("first_post_date"),
        last.alias("last_post_date"),
        F.datediff(last, first).cast("int").alias("active_days"),
        "total_posts",
        ratio_half_up_decimal("_views", "total_posts", 2, 12).alias("avg_views"),
        ratio_half_up_decimal("_forwards", "total_posts", 2, 12).alias("avg_forwards"),
        "total_images",
        "total_text_posts",
        F.current_timestamp().alias("dbt_updated_at"),
    )


def calendar_end(as_of=None) -> dt.date:
    """First day after the calendar spine: the as-of day plus one year."""
    day = as_of_value(as_of).date()
    try:
        return day.replace(year=day.year + 1)
    except ValueError:  # 29 February
        return day.replace(year=day.year + 1, day=28)


def date_spine(bounds: DataFrame) -> DataFrame:
    """One row per day from ``_start`` to ``_stop`` of each row; none if a bound is null or they are reversed."""
    return bounds.filter("_start <= _stop").select(F.explode(F.sequence("_start", "_stop")).alias("full_date"))


def _date_attributes(days: DataFrame, as_of=None) -> DataFrame:
    d = F.col("full_date")
    today = as_of_value(as_of).date()
    dow = (F.dayofweek(d) - 1).cast("int")
    return days.select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"),
        d.alias("full_date"),
        F.dayofmonth(d).alias("day_of_month"),
        dow.alias("day_of_week"),
        F.rpad(F.date_format(d, "EEEE"), 9, " ").alias("day_name"),
        F.date_format(d, "EEE").alias("day_name_short"),
        F.weekofyear(d).alias("week_of_year"),
        F.trunc(d, "week").alias("week_start_date"),
        F.month(d).alias("month_number"),
        F.rpad(F.date_format(d, "MMMM"), 9, " ").alias("month_name"),
        F.date_format(d, "MMM").alias("month_name_short"),
        F.trunc(d, "month").alias("month_start_date"),
        F.quarter(d).alias("quarter_number"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter_name"),
        F.trunc(d, "quarter").alias("quarter_start_date"),
        F.year(d).alias("year_number"),
        dow.isin(0, 6).alias("is_weekend"),
        (~dow.isin(0, 6)).alias("is_weekday"),
        (d == F.lit(today)).alias("is_today"),
    )


def calendar_from_bounds(bounds: DataFrame, as_of=None, floor: dt.date = CALENDAR_FLOOR) -> DataFrame:
    """Calendar rows for a one-row frame of the first and last staged day (``_first``, ``_last``)."""
    end_exclusive = calendar_end(as_of)
    start = F.greatest(F.date_sub("_first", DAYS_BEFORE_FIRST_POST), F.lit(floor))
    stop = F.least(F.date_add("_last", DAYS_AFTER_LAST_POST), F.date_sub(F.lit(end_exclusive), 1))
    days = date_spine(bounds.filter(F.col("_first").isNotNull()).select(start.alias("_start"), stop.alias("_stop")))
    return _date_attributes(days, as_of)


def dim_dates(staged: DataFrame, as_of=None, floor: dt.date = CALENDAR_FLOOR) -> DataFrame:
    """Contiguous calendar around the posting period.

    Days from the first staged day minus one to the last plus thirty, clipped
    to the spine ``[floor, as_of + 1 year)``. The data range comes from one
    global min/max aggregate (a single partial-aggregate row per task), and
    ``sequence`` expands it; no join against the facts is needed. Empty
    staging, or a range outside the spine, gives an empty calendar.
    """
    bounds = staged.agg(
        F.min("message_date_day").alias("_first"),
        F.max("message_date_day").alias("_last"),
    )
    return calendar_from_bounds(bounds, as_of, floor)


def dim_dates_from_channels(channels: DataFrame, as_of=None, floor: dt.date = CALENDAR_FLOOR) -> DataFrame:
    """The same calendar from a built channel dimension (its first and last post days)."""
    bounds = channels.agg(
        F.min("first_post_date").alias("_first"),
        F.max("last_post_date").alias("_last"),
    )
    return calendar_from_bounds(bounds, as_of, floor)


def calendar_max_rows(as_of=None, floor: dt.date = CALENDAR_FLOOR) -> int:
    """Upper bound on ``dim_dates`` rows: the length of its spine."""
    return max((calendar_end(as_of) - floor).days, 0)


def date_key_of(day, as_of=None, floor: dt.date = CALENDAR_FLOOR):
    """The ``dim_dates`` key of a staged day, null when the calendar lacks the day.

    Every staged day lies between the first and last staged day, so it is in
    the calendar exactly when it is inside the spine ``[floor, as_of + 1 year)``.
    """
    c = F.col(day) if isinstance(day, str) else day
    inside = (c >= F.lit(floor)) & (c < F.lit(calendar_end(as_of)))
    return F.when(inside, F.date_format(c, "yyyyMMdd").cast("int"))


def fct_messages(staged: DataFrame, as_of=None, floor: dt.date = CALENDAR_FLOOR) -> DataFrame:
    """One row per staged message, with channel and date keys.

    Both dimensions are built from these same staged rows, so each row's
    channel is always in ``dim_channels`` (key = hash of the name) and its day
    is in ``dim_dates`` exactly when it falls inside the spine. The keys are
    therefore derived in place: the fact is a narrow projection of the scan,
    with no shuffle and no dimension join.
    """
    return staged.select(
        surrogate_key("message_id", "channel_name").alias("message_key"),
        "message_id",
        surrogate_key("channel_name").alias("channel_key"),
        date_key_of("message_date_day", as_of, floor).alias("date_key"),
        "message_text",
        "message_length",
        "view_count",
        "forward_count",
        "has_image",
        "has_text",
        "media_type",
        "reply_to_msg_id",
        "message_date",
        "scraped_at",
        "loaded_at",
    )


def clean_detections(raw_detections: DataFrame) -> DataFrame:
    """Trim and lower-case channel, class and category; drop unusable rows."""
    def norm(c):
        return F.lower(F.trim(F.col(c)))

    return raw_detections.select(
        "image_path",
        norm("channel_name").alias("channel_name"),
        F.col("message_id").cast("bigint").alias("message_id"),
        norm("detected_class").alias("detected_class"),
        "confidence",
        norm("image_category").alias("image_category"),
        "model_name",
        "detected_at",
    ).filter(
        F.col("detected_class").isNotNull()
        & F.col("image_path").isNotNull()
        & F.col("confidence").isNotNull()
        & (F.col("confidence") >= 0)
    )


def object_group(cls) -> F.Column:
    """Group of a detected class: person, product_related, no_detection or other_object."""
    c = F.col(cls) if isinstance(cls, str) else cls
    return (
        F.when(c == "person", "person")
        .when(c.isin(list(PRODUCT_RELATED_CLASSES)), "product_related")
        .when(c == NO_DETECTION, NO_DETECTION)
        .otherwise("other_object")
    )


def round_confidence(col) -> F.Column:
    """Detector score to ``decimal(10,4)``, half away from zero."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c.cast("decimal(38,18)"), 4).cast("decimal(10,4)")


def located_detections(raw_detections: DataFrame, channels: DataFrame) -> DataFrame:
    """Cleaned detections with the key and type of their channel, null for unknown ones."""
    return clean_detections(raw_detections).join(
        channels.select("channel_name", "channel_key", "channel_type"), "channel_name", "left")


def fct_image_detections(raw_detections: DataFrame, channels: DataFrame,
                         messages: DataFrame) -> DataFrame:
    """One row per detection and matching message; orphans keep null context.

    The channel lookup is a left join against the channel dimension, which AQE
    turns into a broadcast once it has measured it (a shuffle join otherwise).
    The post lookup is a left equi-join on ``(message_id, channel_key)`` that
    Spark plans as a shuffle join; a post held twice fans the detection out.
    """
    msg = messages.select(
        "message_id", "channel_key", "date_key", "view_count", "forward_count"
    )
    located = located_detections(raw_detections, channels)
    # Rows without a full post key can match no post; they bypass the shuffle
    # join so that a mass of unknown channels cannot pile up in one task.
    has_key = F.col("message_id").isNotNull() & F.col("channel_key").isNotNull()
    matched = located.filter(has_key).join(msg, ["message_id", "channel_key"], "left")
    unmatched = located.filter(~has_key).select(
        "*",
        F.lit(None).cast("int").alias("date_key"),
        F.lit(None).cast("int").alias("view_count"),
        F.lit(None).cast("int").alias("forward_count"),
    )
    joined = matched.unionByName(unmatched)
    return joined.select(
        surrogate_key("image_path", "detected_class").alias("detection_key"),
        "message_id",
        "channel_key",
        "date_key",
        "image_path",
        "channel_name",
        "detected_class",
        round_confidence("confidence").alias("confidence_score"),
        "image_category",
        (F.col("detected_class") != NO_DETECTION).alias("has_detection"),
        object_group("detected_class").alias("object_group"),
        "view_count",
        "forward_count",
        "model_name",
        "detected_at",
        "channel_type",
    )
