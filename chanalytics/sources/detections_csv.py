"""The detector's CSV output: a header line and seven columns per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chanalytics.sources.tables import write_version

CSV_SCHEMA = T.StructType([
    T.StructField("image_path", T.StringType()),
    T.StructField("channel_name", T.StringType()),
    T.StructField("message_id", T.LongType()),
    T.StructField("detected_class", T.StringType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("image_category", T.StringType()),
    T.StructField("model_name", T.StringType()),
])

# Image paths are keys, so their spaces, quotes and line breaks must survive.
CSV_FORMAT = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_detections_csv(rows: DataFrame, path: str) -> str:
    """Write ``rows`` as a new version of the CSV output in image and box order.

    The new version replaces the previous output for readers of the current
    version; the global sort range-partitions the rows, so part files follow
    each other in that order and every file carries its own header. Returns
    the version folder.
    """
    ordered = rows.orderBy("image_path", F.col("box_index").asc_nulls_first())
    return write_version(ordered.select(*CSV_SCHEMA.fieldNames()), path, fmt="csv", header=True, **CSV_FORMAT)


# Columns that give a CSV row's place: file, start offset of its split, and
# position inside the split (a split is read in line order by one task).
CSV_READ_ORDER = ("csv_file", "csv_block", "csv_row")


def read_detections_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read detection CSV files with a fixed schema, keeping each row's place in its file."""
    df = spark.read.schema(CSV_SCHEMA).option("header", True).options(
        mode="FAILFAST", multiLine=True, **CSV_FORMAT).csv(path)
    return df.select(
        F.col("_metadata.file_path").alias("csv_file"),
        F.col("_metadata.file_block_start").alias("csv_block"),
        F.monotonically_increasing_id().alias("csv_row"),
        *CSV_SCHEMA.fieldNames(),
    )
