"""Small hand-built tables with the warehouse schemas."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

UTC = dt.timezone.utc

RAW_MESSAGES = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("channel_name", T.StringType()),
    T.StructField("message_date", T.TimestampType()),
    T.StructField("message_text", T.StringType()),
    T.StructField("views", T.IntegerType()),
    T.StructField("forwards", T.IntegerType()),
    T.StructField("reply_to_msg_id", T.LongType()),
    T.StructField("from_id", T.StringType()),
    T.StructField("has_photo", T.BooleanType()),
    T.StructField("media_type", T.StringType()),
    T.StructField("image_local_path", T.StringType()),
    T.StructField("raw_channel", T.StringType()),
    T.StructField("scraped_at", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
])

STORED_DETECTIONS = T.StructType([
    T.StructField("image_path", T.StringType()),
    T.StructField("channel_name", T.StringType()),
    T.StructField("message_id", T.LongType()),
    T.StructField("detected_class", T.StringType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("image_category", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("detected_at", T.TimestampType()),
])

LAKE_POSTS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("file_pos", T.IntegerType()),
    T.StructField("message_id", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("views", T.IntegerType()),
    T.StructField("forwards", T.IntegerType()),
    T.StructField("reply_to_msg_id", T.LongType()),
    T.StructField("from_id", T.StringType()),
    T.StructField("media", T.StructType([
        T.StructField("has_photo", T.BooleanType()),
        T.StructField("local_path", T.StringType()),
        T.StructField("type", T.StringType()),
    ])),
    T.StructField("entities", T.ArrayType(T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("offset", T.IntegerType()),
        T.StructField("length", T.IntegerType()),
    ]))),
    T.StructField("raw_channel", T.StringType()),
    T.StructField("scraped_at", T.StringType()),
])

BOX_OUTPUTS = T.StructType([
    T.StructField("image_path", T.StringType()),
    T.StructField("box_index", T.IntegerType()),
    T.StructField("class_name", T.StringType()),
    T.StructField("confidence", T.DoubleType()),
])

IMAGE_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("length", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
])

DETECTION_CSV = T.StructType([
    T.StructField("csv_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("image_path", T.StringType()),
    T.StructField("channel_name", T.StringType()),
    T.StructField("message_id", T.LongType()),
    T.StructField("detected_class", T.StringType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("image_category", T.StringType()),
    T.StructField("model_name", T.StringType()),
])


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def frame(spark, schema: T.StructType, rows: list[dict]):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def raw(spark, rows):
    base = {"message_text": "", "has_photo": False, "views": 0, "forwards": 0,
            "loaded_at": ts("2024-06-02 00:00:00"), "scraped_at": ts("2024-06-01 13:00:00")}
    return frame(spark, RAW_MESSAGES, [{**base, **r} for r in rows])


def detections(spark, rows):
    base = {"model_name": "yolov8n.pt", "detected_at": ts("2024-06-03 00:00:00")}
    return frame(spark, STORED_DETECTIONS, [{**base, **r} for r in rows])
