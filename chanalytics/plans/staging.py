"""Staged messages: the cleaned, validated post set that every mart reads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chanalytics.functions.time import as_of_literal, utc_date

# Channel types by cleaned channel name; any other channel is the default type.
DEFAULT_CHANNEL_TYPES = {
    "Pharmaceutical": ("dailypharma", "pharma_hub", "pharmaline"),
    "Cosmetics": ("dermahub",),
}
DEFAULT_CHANNEL_TYPE = "Medical"


def clean_channel(name) -> Column:
    """Stored channel name to warehouse name: spaces trimmed, lower case."""
    c = F.col(name) if isinstance(name, str) else name
    return F.lower(F.trim(c))


def channel_type(name, rules: dict | None = None, default: str = DEFAULT_CHANNEL_TYPE) -> Column:
    """Type of a cleaned channel name from ``{type: names}`` rules."""
    c = F.col(name) if isinstance(name, str) else name
    rules = DEFAULT_CHANNEL_TYPES if rules is None else rules
    expr = None
    for kind, names in rules.items():
        cond = c.isin(list(names))
        expr = F.when(cond, F.lit(kind)) if expr is None else expr.when(cond, F.lit(kind))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def valid_messages(raw: DataFrame, as_of=None) -> DataFrame:
    """Rows with an id, a date not after ``as_of``, a non-blank channel and views null or >= 0."""
    return raw.filter(
        F.col("message_id").isNotNull()
        & F.col("message_date").isNotNull()
        & (F.col("message_date") <= as_of_literal(as_of))
        & F.col("channel_name").isNotNull()
        & (F.trim(F.col("channel_name")) != "")
        & (F.col("views").isNull() | (F.col("views") >= 0))
    )


def stage_messages(raw: DataFrame, as_of=None, channel_rules: dict | None = None,
                   default_type: str = DEFAULT_CHANNEL_TYPE) -> DataFrame:
    """Clean raw messages into the 16 staged columns.

    One narrow ``filter().select()``: it fuses into the scan's code-generated
    stage, the validity predicates reach the Parquet reader, and no rows are
    deduplicated (repeats stay, as the marts count them).
    """
    name = clean_channel("channel_name")
    text = F.trim(F.col("message_text"))
    length = F.coalesce(F.length(text), F.lit(0))
    return valid_messages(raw, as_of).select(
        F.col("message_id").cast("bigint").alias("message_id"),
        name.alias("channel_name"),
        F.col("message_date"),
        utc_date("message_date").alias("message_date_day"),
        text.alias("message_text"),
        length.cast("int").alias("message_length"),
        F.coalesce(F.col("views"), F.lit(0)).cast("int").alias("view_count"),
        F.coalesce(F.col("forwards"), F.lit(0)).cast("int").alias("forward_count"),
        F.coalesce(F.col("has_photo"), F.lit(False)).alias("has_image"),
        F.coalesce(F.col("media_type"), F.lit("none")).alias("media_type"),
        F.col("image_local_path"),
        F.col("reply_to_msg_id").cast("bigint").alias("reply_to_msg_id"),
        channel_type(name, channel_rules, default_type).alias("channel_type"),
        (length > 0).alias("has_text"),
        F.col("scraped_at"),
        F.col("loaded_at"),
    )
