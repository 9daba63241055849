"""Data-quality checks. Each returns its violating rows; no rows means it passes.

The checks aggregate first and compare afterwards: a null count is one global
aggregate, a uniqueness test a grouped count, and a foreign-key test groups
the child's keys before the anti join, so the join only sees distinct keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` held by more than one row, with their row count."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """Non-null values outside ``values`` (exact comparison), with their row count."""
    return (
        df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Non-null child keys with no parent row, with the number of child rows holding them."""
    keys = (
        child.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    parents = parent.select(F.col(field).alias(column)).filter(F.col(column).isNotNull())
    return keys.join(parents, column, "left_anti")


def null_counts(df: DataFrame, model: str, columns) -> DataFrame:
    """``(model, column_name, null_rows)`` for declared columns holding nulls.

    One global aggregate counts the nulls of every column in a single pass;
    ``stack`` turns the one-row result into one row per column.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    long = counts.selectExpr(f"stack({len(columns)}, {pairs}) as (column_name, null_rows)")
    return long.filter(F.col("null_rows") > 0).select(
        F.lit(model).alias("model"), "column_name", F.col("null_rows").cast("bigint")
    )


def value_text(col) -> F.Column:
    """Text form of a key value: dates as ``YYYY-MM-DD``, numbers as digits."""
    return (F.col(col) if isinstance(col, str) else col).cast("string")


def union_all(frames) -> DataFrame:
    """Union of frames with the same columns, matched by name."""
    return reduce(lambda a, b: a.unionByName(b), frames)
