"""Distinct terms of any range of days from stored sketches, against exact counts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chanalytics import jobs, warehouse
from chanalytics.plans import reports


@pytest.mark.parametrize("first, last", [(None, None), (dt.date(2024, 2, 1), dt.date(2024, 4, 30)), (dt.date(2030, 1, 1), None)])
def test_ranges_of_days_stay_within_the_error(spark, sf_small, tmp_path, first, last):
    staged, folder = jobs.stage_messages(spark, sf_small), str(tmp_path)
    day = dt.date(2024, 3, 5)
    warehouse.build_term_sketches(staged.filter(F.col("message_date_day") != F.lit(day)), folder)
    warehouse.build_term_sketches(staged, folder, day)
    sketches = warehouse.read_mart(spark, folder, "term_sketches")
    days = F.col("message_date_day").between(first or dt.date(1900, 1, 1), last or dt.date(2100, 1, 1))
    exact = dict(map(tuple, reports.term_occurrences(staged).filter(days).groupBy("channel_name").agg(
        F.countDistinct("term")).collect()))
    found = dict(map(tuple, reports.distinct_terms_from_sketches(sketches, first, last).collect()))
    assert found.keys() == exact.keys()
    assert all(abs(found[name] - n) <= max(1, 0.04 * n) for name, n in exact.items())
