"""The warehouse's declared data checks over the staged set and the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanalytics.functions.time import as_of_literal
from chanalytics.operators.loads import rows_with_keys
from chanalytics.operators.quality import (
    accepted_values,
    null_counts,
    relationships,
    union_all,
    unique,
    value_text,
)
from chanalytics.plans.staging import clean_channel, valid_messages
from chanalytics.session import checkpoint_dir

CHANNEL_TYPES = ("Pharmaceutical", "Cosmetics", "Medical")
IMAGE_CATEGORIES = ("promotional", "product_display", "lifestyle", "other")

# Columns declared not null, per model.
NOT_NULL_COLUMNS = {
    "stg_messages": ("message_id", "channel_name", "message_date", "message_date_day",
                     "message_length", "view_count", "forward_count", "has_image", "channel_type"),
    "dim_channels": ("channel_key", "channel_name", "channel_type", "first_post_date",
                     "last_post_date", "total_posts"),
    "dim_dates": ("date_key", "full_date", "is_weekend"),
    "fct_messages": ("message_key", "message_id", "channel_key", "date_key", "view_count",
                     "has_image", "message_date"),
}

# Columns declared unique, per model.
UNIQUE_COLUMNS = {
    "dim_channels": ("channel_key", "channel_name"),
    "dim_dates": ("date_key", "full_date"),
    "fct_messages": ("message_key",),
}


def not_null_violations(staged: DataFrame, channels: DataFrame, dates: DataFrame,
                        messages: DataFrame) -> DataFrame:
    """``(model, column_name, null_rows)`` for declared not-null columns holding nulls."""
    models = {"stg_messages": staged, "dim_channels": channels,
              "dim_dates": dates, "fct_messages": messages}
    return union_all(null_counts(models[m], m, cols) for m, cols in NOT_NULL_COLUMNS.items())


def unique_violations(channels: DataFrame, dates: DataFrame, messages: DataFrame) -> DataFrame:
    """``(model, column_name, value, copies)`` for declared unique columns whose values repeat."""
    models = {"dim_channels": channels, "dim_dates": dates, "fct_messages": messages}
    frames = []
    for model, cols in UNIQUE_COLUMNS.items():
        for c in cols:
            frames.append(unique(models[model], c).select(
                F.lit(model).alias("model"), F.lit(c).alias("column_name"),
                value_text(c).alias("value"), F.col("copies").cast("bigint")))
    return union_all(frames)


def accepted_values_violations(staged: DataFrame, channels: DataFrame) -> DataFrame:
    """``(model, column_name, value, rows)`` for enumerated columns with unlisted values."""
    checks = [
        ("stg_messages", staged, "has_image", (True, False)),
        ("stg_messages", staged, "channel_type", CHANNEL_TYPES),
        ("dim_channels", channels, "channel_type", CHANNEL_TYPES),
    ]
    return union_all(
        accepted_values(df, col, values).select(
            F.lit(model).alias("model"), F.lit(col).alias("column_name"),
            value_text(col).alias("value"), F.col("rows").cast("bigint"))
        for model, df, col, values in checks
    )


def relationship_violations(messages: DataFrame, channels: DataFrame, dates: DataFrame) -> DataFrame:
    """``(column_name, value, rows)`` for message fact keys with no dimension row."""
    return union_all([
        relationships(messages, "channel_key", channels, "channel_key").select(
            F.lit("channel_key").alias("column_name"), value_text("channel_key").alias("value"),
            F.col("rows").cast("bigint")),
        relationships(messages, "date_key", dates, "date_key").select(
            F.lit("date_key").alias("column_name"), value_text("date_key").alias("value"),
            F.col("rows").cast("bigint")),
    ])


def future_messages(raw: DataFrame, as_of=None) -> DataFrame:
    """Raw posts dated after ``as_of``, with whole seconds ahead (rounded down)."""
    ref = as_of_literal(as_of)
    ahead = F.call_function(
        "div", F.unix_micros("message_date") - F.unix_micros(ref), F.lit(1_000_000))
    return raw.filter(F.col("message_date") > ref).select(
        "message_id", "channel_name", "message_date", ahead.cast("bigint").alias("ahead_seconds"))


def negative_views(raw: DataFrame) -> DataFrame:
    """Raw posts whose view count is below zero (null and zero pass)."""
    return raw.filter(F.col("views") < 0).select("message_id", "channel_name", "views")


def orphan_channel_facts(messages: DataFrame, channels: DataFrame) -> DataFrame:
    """Fact rows whose channel key is null or absent from the channel dimension.

    The dimension side is a small aggregate that AQE broadcasts after
    measuring it.
    """
    facts = messages.select("message_key", "message_id", "channel_key")
    keyed = facts.filter(F.col("channel_key").isNotNull()).join(
        channels.select("channel_key"), "channel_key", "left_anti")
    # Null keys are orphans without a join (and never gather in one shuffle task).
    return keyed.select("message_key", "message_id", "channel_key").unionByName(
        facts.filter(F.col("channel_key").isNull()))


def invalid_confidence(detections: DataFrame) -> DataFrame:
    """Real detections whose rounded score lies outside zero to one."""
    score = F.col("confidence_score")
    return detections.filter(F.col("has_detection") & ((score < 0) | (score > 1))).select(
        "detection_key", "image_path", "detected_class", "confidence_score")


def duplicate_staged_messages(raw: DataFrame, as_of=None) -> DataFrame:
    """Staged post keys held by several rows, and how many stored names collapse into them.

    Duplicated keys are found first with one compact aggregate (checkpointed);
    only their rows are read again to count the distinct stored names.
    """
    rows = valid_messages(raw, as_of).select(
        "message_id", clean_channel("channel_name").alias("channel_name"),
        F.col("channel_name").alias("_raw_name"))
    checkpoint_dir(raw.sparkSession)
    repeated = (rows.groupBy("message_id", "channel_name").agg(F.count(F.lit(1)).alias("copies"))
                .filter(F.col("copies") > 1).select("message_id", "channel_name").checkpoint(eager=True))
    held = rows_with_keys(rows, repeated, ["message_id", "channel_name"])
    return held.groupBy("message_id", "channel_name").agg(
        F.count(F.lit(1)).alias("copies"), F.countDistinct("_raw_name").alias("raw_names"))


def detection_fact_checks(detections: DataFrame, channels: DataFrame, dates: DataFrame) -> DataFrame:
    """Key present and unique, foreign keys valid, category accepted, on the detection fact."""
    null_keys = (
        detections.filter(F.col("detection_key").isNull())
        .agg(F.count(F.lit(1)).alias("count"))
        .filter(F.col("count") > 0)
        .select(F.lit("detection_key_not_null").alias("check"),
                F.lit(None).cast("string").alias("value"), "count")
    )
    dup = unique(detections, "detection_key").select(
        F.lit("detection_key_unique").alias("check"), F.col("detection_key").alias("value"),
        F.col("copies").alias("count"))
    chan = relationships(detections, "channel_key", channels, "channel_key").select(
        F.lit("channel_key_exists").alias("check"), value_text("channel_key").alias("value"),
        F.col("rows").alias("count"))
    day = relationships(detections, "date_key", dates, "date_key").select(
        F.lit("date_key_exists").alias("check"), value_text("date_key").alias("value"),
        F.col("rows").alias("count"))
    cat = accepted_values(detections, "image_category", IMAGE_CATEGORIES).select(
        F.lit("image_category_accepted").alias("check"), value_text("image_category").alias("value"),
        F.col("rows").alias("count"))
    return union_all([null_keys, dup, chan, day, cat]).select(
        "check", "value", F.col("count").cast("bigint"))


def orphan_detections(detections: DataFrame) -> DataFrame:
    """Detection fact rows with no post day, and why.

    A detection that matched a post always carries its (staged, never null)
    view and forward counts, so null counts identify a detection with no post.
    """
    rows = detections.filter(F.col("date_key").isNull())
    reason = (
        F.when(F.col("channel_key").isNull(), "no_channel")
        .when(F.col("view_count").isNull() & F.col("forward_count").isNull(), "no_message")
        .otherwise("no_date")
    )
    return rows.select("detection_key", "image_path", "channel_name", "message_id",
                       "detected_class", reason.alias("reason"))


# Every declared check: name, model, column ('' for a check of whole rows).
DETECTION_CHECKS = [(name, "fct_image_detections", "") for name in (
    "detection_key_not_null", "detection_key_unique", "channel_key_exists", "date_key_exists",
    "image_category_accepted", "valid_confidence")]
MODEL_CHECKS = [
    *(("not_null", model, column) for model, columns in NOT_NULL_COLUMNS.items() for column in columns),
    *(("unique", model, column) for model, columns in UNIQUE_COLUMNS.items() for column in columns),
    ("accepted_values", "stg_messages", "has_image"), ("accepted_values", "stg_messages", "channel_type"),
    ("accepted_values", "dim_channels", "channel_type"),
    ("relationships", "fct_messages", "channel_key"), ("relationships", "fct_messages", "date_key"),
    ("no_orphan_channels", "fct_messages", ""), ("no_future_messages", "stg_messages", ""),
    ("positive_views", "stg_messages", ""),
]
# Checks that stored posts are known to break; all others stop a refresh.
DEFAULT_SEVERITY = {
    ("unique", "fct_messages", "message_key"): "warn",
    ("not_null", "fct_messages", "date_key"): "warn",
    ("detection_key_unique", "fct_image_detections", ""): "warn",
}


def _report(declared: list[tuple[str, str, str]], failures: DataFrame, severity: dict | None) -> DataFrame:
    """One row per declared check from the rows of those that failed."""
    levels = DEFAULT_SEVERITY | (severity or {})
    unknown = set(levels) - set(MODEL_CHECKS) - set(DETECTION_CHECKS)
    if unknown:
        raise ValueError(f"no such check: {sorted(unknown)}")
    table = failures.sparkSession.createDataFrame(
        [(*check, levels.get(check, "error")) for check in declared],
        "check_name string, model string, column_name string, severity string")
    count = F.coalesce("failures", F.lit(0)).cast("bigint")
    return table.join(failures, ["check_name", "model", "column_name"], "left").select(
        "check_name", "model", "column_name", count.alias("failures"), "severity",
        F.when(count == 0, "pass").otherwise(F.col("severity")).alias("status"))


def _rows_of(check: str, model: str, rows: DataFrame) -> DataFrame:
    return rows.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(check).alias("check_name"), F.lit(model).alias("model"), F.lit("").alias("column_name"), "failures")


def detection_report(detections: DataFrame, channels: DataFrame, dates: DataFrame,
                     severity: dict | None = None) -> DataFrame:
    """Outcome of each check on the detection fact."""
    keys = detection_fact_checks(detections, channels, dates).groupBy(F.col("check").alias("check_name")).agg(
        F.count(F.lit(1)).alias("failures")).select(
        "check_name", F.lit("fct_image_detections").alias("model"), F.lit("").alias("column_name"), "failures")
    scores = _rows_of("valid_confidence", "fct_image_detections", invalid_confidence(detections))
    return _report(DETECTION_CHECKS, keys.unionByName(scores), severity)


def model_report(staged: DataFrame, channels: DataFrame, dates: DataFrame, messages: DataFrame,
                 as_of=None, severity: dict | None = None) -> DataFrame:
    """Outcome of each check on the staged messages, the dimensions and the message fact."""
    def per_column(name, rows, failures):
        return rows.groupBy("model", "column_name").agg(failures.alias("failures")).select(
            F.lit(name).alias("check_name"), "model", "column_name", "failures")

    values = F.count(F.lit(1))
    orphans = relationship_violations(messages, channels, dates).withColumn("model", F.lit("fct_messages"))
    failures = union_all([
        per_column("not_null", not_null_violations(staged, channels, dates, messages), F.sum("null_rows")),
        per_column("unique", unique_violations(channels, dates, messages), values),
        per_column("accepted_values", accepted_values_violations(staged, channels), values),
        per_column("relationships", orphans, F.sum("rows")),
        _rows_of("no_orphan_channels", "fct_messages", orphan_channel_facts(messages, channels)),
        _rows_of("no_future_messages", "stg_messages", staged.filter(F.col("message_date") > as_of_literal(as_of))),
        _rows_of("positive_views", "stg_messages", staged.filter(F.col("view_count") < 0)),
    ])
    return _report(MODEL_CHECKS, failures, severity)


def quality_report(staged: DataFrame, channels: DataFrame, dates: DataFrame, messages: DataFrame,
                   detections: DataFrame, as_of=None, severity: dict | None = None) -> DataFrame:
    """Outcome of every declared check: failures, severity and status (pass, warn or error).

    ``severity`` maps ``(check_name, model, column_name)`` to ``'warn'`` or ``'error'``.
    """
    return model_report(staged, channels, dates, messages, as_of, severity).unionByName(
        detection_report(detections, channels, dates, severity))

