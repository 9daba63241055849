"""Nested report responses agree with the flat reports."""

from chanalytics import jobs
from chanalytics.plans import reports, responses


def test_top_terms_response(spark, sf_small):
    staged = jobs.staged_messages(spark, sf_small)
    row = responses.top_terms_response(staged, 5).first()
    flat = [tuple(r) for r in reports.top_terms(staged, 5).collect()]
    assert row["total_results"] == 5 and row["limit"] == 5
    assert [tuple(r) for r in row["results"]] == flat


def test_channel_activity_response(spark, sf_small):
    staged = jobs.staged_messages(spark, sf_small)
    row = responses.channel_activity_response(staged, "dailypharma", days=120).first()
    flat = [tuple(r) for r in reports.channel_daily_activity(staged, "dailypharma", 120).collect()]
    assert row["channel_name"] == "dailypharma" and [tuple(r) for r in row["daily_activity"]] == flat
    assert responses.channel_activity_response(staged, "no_such_channel").count() == 0


def test_search_visual_and_summary_responses(spark, sf_small):
    staged = jobs.staged_messages(spark, sf_small)
    detections = jobs.detection_fact(spark, sf_small)
    search = responses.search_response(staged, "discount", 7).first()
    assert search["total_results"] == reports.search_total(staged, "discount").first()[0]
    assert [tuple(r) for r in search["results"]] == [tuple(r) for r in reports.search_messages(staged, "discount", 7).collect()]
    visual = responses.visual_content_response(staged, detections).first()
    assert visual["total_images_analyzed"] == reports.visual_totals(staged).first()[0]
    assert [r["channel_name"] for r in visual["channels"]] == [
        r["channel_name"] for r in reports.visual_content(staged, detections).collect()]
    summary = responses.detection_summary_response(detections).first()
    assert summary["model_used"] == "yolov8n.pt"
    assert [r["image_category"] for r in summary["categories"]] == [
        r["image_category"] for r in reports.detection_summary(detections).collect()]
