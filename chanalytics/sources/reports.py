"""Report output: a header plus a nested list of rows, as JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanalytics.sources.tables import write_version


def nest_report(rows: DataFrame, header: DataFrame, order_by: list[str], list_name: str = "results",
                keep: list[str] | None = None) -> DataFrame:
    """One row: the header's columns plus ``list_name``, the report rows in order.

    Rows are sorted ascending by ``order_by`` (pass a negated column for a
    descending order); the list items carry ``keep`` (default: every column of
    ``rows``). Reports are small (a top-k, one row per channel or category),
    so their rows fit in one array.
    """
    keep = list(keep or rows.columns)
    fields = order_by + [c for c in rows.columns if c not in order_by]
    packed = rows.agg(F.sort_array(F.collect_list(F.struct(*fields))).alias(list_name))
    items = F.transform(list_name, lambda r: F.struct(*[r[c].alias(c) for c in keep]))
    body = packed.select(items.alias(list_name))
    return header.unionByName(body, allowMissingColumns=True).agg(
        *[F.first(c, ignorenulls=True).alias(c) for c in header.columns + [list_name]])


def write_report(report: DataFrame, path: str) -> str:
    """Write a nested report as a new JSON version under ``path``; returns its folder."""
    return write_version(report.coalesce(1), path, fmt="json")
