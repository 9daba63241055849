"""Jobs that write tables, on small rows built here."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from chanalytics import warehouse
from chanalytics.plans import checks, marts
from chanalytics.plans.staging import stage_messages
from tests.builders import LAKE_POSTS, detections, frame, raw, ts


def _lake(rows):
    return [{"source_file": f, "file_pos": p, "message_id": m, "date": "2024-06-01T10:00:00+00:00",
             "text": "t", "views": 1, "raw_channel": "@c", "scraped_at": "2024-06-02T00:00:00+00:00"}
            for f, p, m in rows]


def test_load_twice_inserts_keyed_rows_once(spark):
    stored = raw(spark, [{"message_id": 1, "channel_name": "c", "message_date": ts("2024-05-01 10:00:00")}])
    batch = frame(spark, LAKE_POSTS, _lake([("b/2024-06-01/c.json", 0, 1), ("b/2024-06-01/c.json", 1, 2),
                                            ("b/2024-06-01/c.json", 2, None)]))
    load_dir = os.path.join(tempfile.mkdtemp(prefix="load-"), "loaded")
    first = warehouse.load_messages(spark, stored, batch, load_dir).first()
    assert (first["rows_read"], first["rows_inserted"], first["rows_skipped"]) == (3, 2, 1)
    second = warehouse.load_messages(spark, stored, batch, load_dir).first()
    assert second["rows_inserted"] == 1
    final = stored.unionByName(spark.read.parquet(load_dir))
    assert final.filter("message_id = 2").count() == 1 and final.filter("message_id is null").count() == 2


def test_refresh_writes_marts_and_tallies_checks(spark):
    rows = raw(spark, [
        {"message_id": 1, "channel_name": "c", "message_date": ts("2019-12-31 10:00:00")},
        {"message_id": 2, "channel_name": "c", "message_date": ts("2024-01-02 10:00:00"), "has_photo": True},
        {"message_id": 2, "channel_name": " C", "message_date": ts("2024-01-02 10:00:00")},
    ])
    det = detections(spark, [{"image_path": "c/2.jpg", "channel_name": "c", "message_id": 2,
                              "detected_class": "cup", "confidence": 0.5, "image_category": "product_display"}])
    wh = tempfile.mkdtemp(prefix="wh-")
    tally = {r["model"]: (r["row_count"], r["failed_checks"])
             for r in warehouse.refresh_marts(spark, rows, det, wh).collect()}
    assert tally["stg_messages"] == (3, 0) and tally["dim_channels"] == (1, 0)
    assert tally["fct_messages"] == (3, 2)
    assert tally["fct_image_detections"] == (2, 0)
    assert tally["dim_dates"][0] == (ts("2024-02-01 00:00:00").date() - ts("2020-01-01 00:00:00").date()).days + 1
    with pytest.raises(warehouse.DataCheckError):
        warehouse.refresh_marts(spark, rows, det, wh, severity={("unique", "fct_messages", "message_key"): "error"})
    fact = warehouse.refresh_detection_fact(spark, None, wh)
    assert fact.count() == 0


def test_bad_scores_stop_the_detection_refresh_unless_they_only_warn(spark):
    rows = raw(spark, [{"message_id": 2, "channel_name": "c", "message_date": ts("2024-01-02 10:00:00")}])
    wh = tempfile.mkdtemp(prefix="wh-")
    warehouse.refresh_marts(spark, rows, None, wh)
    det = detections(spark, [{"image_path": "c/2.jpg", "channel_name": "c", "message_id": 2,
                              "detected_class": "cup", "confidence": 1.5, "image_category": "other"}])
    with pytest.raises(warehouse.DataCheckError):
        warehouse.refresh_detection_fact(spark, det, wh)
    lenient = {("valid_confidence", "fct_image_detections", ""): "warn"}
    assert warehouse.refresh_detection_fact(spark, det, wh, severity=lenient).count() == 1


def test_quality_report_lists_every_check(spark):
    staged = stage_messages(raw(spark, [
        {"message_id": 1, "channel_name": "c", "views": 3, "message_date": ts("2024-01-01 00:00:00")},
        {"message_id": 1, "channel_name": "C", "views": 3, "message_date": ts("2024-01-01 00:00:00")}]))
    channels, messages = marts.dim_channels(staged), marts.fct_messages(staged)
    fact = marts.fct_image_detections(detections(spark, []), channels, messages)
    report = {(r["check_name"], r["model"], r["column_name"]): (r["failures"], r["status"]) for r in
              checks.quality_report(staged, channels, marts.dim_dates(staged), messages, fact).collect()}
    assert set(report) == {*checks.MODEL_CHECKS, *checks.DETECTION_CHECKS}
    failed = {k: v for k, v in report.items() if v[1] != "pass"}
    assert failed == {("unique", "fct_messages", "message_key"): (1, "warn")}


def test_reports_from_marts_match_reports_from_raw(spark, sf_small):
    from chanalytics import jobs
    from chanalytics.plans import reports

    wh = tempfile.mkdtemp(prefix="wh-")
    warehouse.refresh_marts(spark, jobs.raw_messages(spark, sf_small), None, wh)
    from_marts = warehouse.staged_from_marts(spark, wh)
    staged = jobs.staged_messages(spark, sf_small)
    for build in (reports.all_channels_daily_activity, reports.channel_type_summary,
                  lambda s: reports.top_terms(s, 20)):
        a, b = build(from_marts), build(staged)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_detection_run_versions_and_reload_stats(spark):
    from tests.builders import DETECTION_CSV

    table = os.path.join(tempfile.mkdtemp(prefix="det-"), "detections")
    rows = frame(spark, DETECTION_CSV, [
        {"csv_file": "a.csv", "line_no": 2, "image_path": "c/1.jpg", "channel_name": "c", "message_id": 1,
         "detected_class": "cup", "confidence": 0.4, "image_category": "other", "model_name": "m"},
        {"csv_file": "a.csv", "line_no": 3, "image_path": "c/1.jpg", "channel_name": "c", "message_id": 1,
         "detected_class": "cup", "confidence": 0.8, "image_category": "other", "model_name": "m"},
    ])
    stats = warehouse.reload_detections_table(spark, rows, table).first()
    assert (stats["rows_read"], stats["rows_kept"], stats["rows_repeated"]) == (2, 1, 1)
    later = rows.filter("line_no = 3").withColumn("csv_file", F.lit("b.csv"))
    warehouse.apply_detection_run(spark, later, table)
    from chanalytics.sources.tables import committed_versions, read_current
    assert len(committed_versions(spark, table)) == 2
    assert [r["confidence"] for r in read_current(spark, table).collect()] == [0.8]


def test_load_after_a_stop_that_left_an_empty_folder(spark):
    stored = raw(spark, [])
    batch = frame(spark, LAKE_POSTS, _lake([("b/2024-06-01/c.json", 0, 1)]))
    load_dir = os.path.join(tempfile.mkdtemp(prefix="load-"), "loaded")
    os.makedirs(os.path.join(load_dir, "_temporary", "0"))
    assert warehouse.load_messages(spark, stored, batch, load_dir).first()["rows_inserted"] == 1
    assert warehouse.load_messages(spark, stored, batch, load_dir).first()["rows_inserted"] == 0


def test_weekly_run_skips_images_already_detected(spark, sf_small):
    from chanalytics import jobs
    from chanalytics.sources.tables import read_table

    def factory():
        # A made-up detector: one cup per non-empty image, failing on empty files.
        def detect(content):
            if not content:
                raise ValueError("empty")
            return [("cup", 0.5 + (len(content) % 40) / 100.0)]
        return detect

    wh = tempfile.mkdtemp(prefix="weekly-")
    args = (jobs.raw_messages(spark, sf_small), read_table(spark, sf_small, "lake_posts"),
            read_table(spark, sf_small, "image_files"), factory, wh)
    first = {r["step"]: r["count"] for r in warehouse.run_all(spark, *args).collect()}
    second = {r["step"]: r["count"] for r in warehouse.run_all(spark, *args).collect()}
    assert first["images_detected"] == first["images_processed"]
    assert second["images_detected"] == first["images_failed"]
    assert second["detection_fact_rows"] == first["detection_fact_rows"]
    unkeyed = read_table(spark, sf_small, "lake_posts").filter("message_id is null").count()
    assert second["messages_inserted"] == unkeyed < first["messages_inserted"]
    other = {r["step"]: r["count"] for r in warehouse.run_all(spark, *args, model_name="new.pt").collect()}
    assert other["images_detected"] == first["images_detected"]
    models = warehouse.read_mart(spark, wh, "raw_detections").select("model_name").distinct().collect()
    assert [r["model_name"] for r in models] == ["new.pt"]


def test_term_reports_from_the_term_table_match(spark, sf_small):
    from chanalytics import jobs
    from chanalytics.plans import reports

    wh = tempfile.mkdtemp(prefix="terms-")
    warehouse.build_term_counts(spark, jobs.raw_messages(spark, sf_small), wh)
    counts = warehouse.read_mart(spark, wh, "term_counts")
    staged = jobs.staged_messages(spark, sf_small)
    pairs = [
        (reports.top_terms_from_counts(counts, 25), reports.top_terms(staged, 25)),
        (reports.top_terms_from_counts(counts, 10, "DailyPharma"), reports.top_terms(staged, 10, "dailypharma")),
        (reports.top_terms_per_channel_from_counts(counts, 5), reports.top_terms_per_channel(staged, 5)),
        (reports.monthly_top_terms_from_counts(counts, 5), reports.monthly_top_terms(staged, 5)),
    ]
    for a, b in pairs:
        assert a.columns == b.columns
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    a = reports.approx_distinct_terms_per_channel_from_counts(counts)
    b = reports.approx_distinct_terms_per_channel(staged)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    exact = {r["term"]: r["n"] for r in counts.groupBy("term").agg(F.sum("mentions").alias("n")).collect()}
    n, eps = sum(exact.values()), 0.001
    est = {r["term"]: r["est_count"] for r in reports.approx_top_terms_from_counts(counts, eps).collect()}
    assert est and all(exact[t] <= e <= exact[t] + eps * n and exact[t] > eps * n for t, e in est.items())
    assert all(t in est for t, c in exact.items() if c > 2 * eps * n)


def test_first_detection_run_merges_into_the_stored_rows(spark):
    from tests.builders import DETECTION_CSV
    from chanalytics.sources.tables import committed_versions, read_current

    table = os.path.join(tempfile.mkdtemp(prefix="det0-"), "detections")
    assert warehouse.stored_detections_or_none(spark, table) is None
    stored = detections(spark, [{"image_path": "c/1.jpg", "channel_name": "c", "message_id": 1,
                                 "detected_class": "cup", "confidence": 0.2, "image_category": "other"}])
    run = frame(spark, DETECTION_CSV, [
        {"csv_file": "a.csv", "line_no": 2, "image_path": "c/2.jpg", "channel_name": "c", "message_id": 2,
         "detected_class": "dog", "confidence": 0.5, "image_category": "other", "model_name": "m"}])
    warehouse.apply_detection_run(spark, run, table, stored=stored)
    assert len(committed_versions(spark, table)) == 1
    assert sorted(r["image_path"] for r in read_current(spark, table).collect()) == ["c/1.jpg", "c/2.jpg"]
    assert warehouse.stored_detections_or_none(spark, table).count() == 2
