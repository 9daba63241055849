"""Readers over files written by the tests themselves."""

import json
import os
import tempfile
from chanalytics.sources.reports import nest_report, write_report


def test_nested_report_round_trip(spark):
    rows = spark.createDataFrame([("b", 2), ("a", 5), ("c", 2)], "term string, mention_count long")
    header = spark.createDataFrame([(3, 10)], "total_results long, limit long")
    report = nest_report(rows, header, ["term"])
    out = tempfile.mkdtemp(prefix="report-")
    back = spark.read.json(write_report(report, out)).first()
    assert back["total_results"] == 3 and [r["term"] for r in back["results"]] == ["a", "b", "c"]
