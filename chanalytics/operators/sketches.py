"""Bounded-memory summaries of term streams, from Spark's mergeable sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(items: DataFrame, column: str, epsilon: float = 0.001, weight: str | None = None) -> DataFrame:
    """``(item, est_count)`` of every item with a count above ``2 epsilon N``, and none at or below ``epsilon N``.

    ``N`` is the number of rows. One pass of the frequent-items sketch over-counts an item by
    at most ``epsilon N``. With ``weight`` each row counts that many times; such
    rows are summed exactly, since they are aggregates already.
    """
    item = F.col(column).cast("string").alias("item")
    if weight:
        counts = items.select(item, F.col(weight).alias("n")).groupBy("item").agg(F.sum("n").cast("double").alias("est_count"))
        n_items = items.filter(F.col(column).isNotNull()).agg(F.sum(weight)).first()[0] or 0
        found = counts.filter("item IS NOT NULL").withColumn("n_items", F.lit(n_items))
    else:
        # A sketch of s slots errs by at most 3.5 N / s and fills three quarters of them.
        tracked = math.ceil(0.75 * 3.5 / epsilon)
        found = items.select(item).filter("item IS NOT NULL").agg(
            F.expr(f"approx_top_k(item, {math.ceil(1 / epsilon)}, {tracked})").alias("top"),
            F.count(F.lit(1)).alias("n_items")).select("n_items", F.inline("top")).select(
            "item", F.col("count").cast("double").alias("est_count"), "n_items")
    return found.filter(F.col("est_count") > F.lit(2 * epsilon) * F.col("n_items")).select("item", "est_count")


def approx_distinct(df: DataFrame, group: str, column: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``column`` values per ``group`` (partial aggregates merge)."""
    return df.groupBy(group).agg(F.approx_count_distinct(column, rsd).cast("double").alias("distinct_count"))
