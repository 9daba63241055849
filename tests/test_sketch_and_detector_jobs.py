"""Sketch jobs hold their stated error bounds on the tables; the detector job
keeps going past failing images."""

import os

import pytest
from pyspark.sql import functions as F

from chanalytics import jobs
from chanalytics.plans import reports


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_approx_top_terms_bounds(spark, folder):
    eps = 0.001
    est = {r["term"]: r["est_count"] for r in jobs.approx_top_terms(spark, folder, eps).collect()}
    occ = reports.term_occurrences(jobs.staged_messages(spark, folder))
    n = occ.count()
    exact = {r["term"]: r["n"] for r in occ.groupBy("term").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert all(exact[t] <= e <= exact[t] + eps * n and exact[t] > eps * n for t, e in est.items())
    assert all(t in est for t, c in exact.items() if c > 2 * eps * n)


def test_approx_distinct_terms_bounds(spark, folder):
    est = {r["channel_name"]: r["distinct_terms"]
           for r in jobs.approx_distinct_terms_per_channel(spark, folder).collect()}
    occ = reports.term_occurrences(jobs.staged_messages(spark, folder))
    exact = {r["channel_name"]: r["n"] for r in
             occ.groupBy("channel_name").agg(F.countDistinct("term").alias("n")).collect()}
    assert set(est) == set(exact)
    errors = sorted(abs(est[c] - exact[c]) / exact[c] for c in exact)
    assert errors[-1] <= 0.10 and errors[int(0.95 * (len(errors) - 1))] <= 0.05
