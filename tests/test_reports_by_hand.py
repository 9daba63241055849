"""Reports on a few posts whose results are worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from chanalytics.plans import lake_reports, marts, reports
from chanalytics.plans.staging import stage_messages
from tests.builders import LAKE_POSTS, detections, frame, raw, ts


@pytest.fixture(scope="module")
def staged(spark):
    return stage_messages(raw(spark, [
        {"message_id": 1, "channel_name": "a", "message_date": ts("2024-01-01 10:00:00"), "message_text": "fresh bandages bandages",
         "views": 10, "forwards": 1},
        {"message_id": 2, "channel_name": "a", "message_date": ts("2024-01-07 23:59:59"), "message_text": "Bandages",
         "views": 21, "forwards": 2, "has_photo": True, "media_type": "photo"},
        {"message_id": 3, "channel_name": "a", "message_date": ts("2024-01-08 00:00:00"), "views": 5},
        {"message_id": 4, "channel_name": "b", "message_date": ts("2024-02-01 12:00:00"), "message_text": "syrup",
         "views": 4, "has_photo": True, "media_type": "photo"}])).cache()


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def day(text):
    return dt.date.fromisoformat(text)


def test_weeks_start_on_monday(staged):
    assert rows(reports.weekly_channel_activity(staged)) == [
        ("a", day("2024-01-01"), 2, 31, 15.5, 50.0), ("a", day("2024-01-08"), 1, 5, 5.0, 0.0),
        ("b", day("2024-01-29"), 1, 4, 4.0, 100.0)]


def test_months(staged):
    assert rows(reports.monthly_channel_summary(staged)) == [
        ("a", day("2024-01-01"), 3, 2, 1, Decimal("12.00"), Decimal("1.00")),
        ("b", day("2024-02-01"), 1, 1, 1, Decimal("4.00"), Decimal("0.00"))]


def test_weekdays_count_from_sunday(staged):
    assert rows(reports.weekday_engagement(staged)) == [
        (0, "Sun", 1, 21.0, 100.0), (1, "Mon", 2, 7.5, 0.0), (4, "Thu", 1, 4.0, 100.0)]


def test_media_types(staged):
    assert rows(reports.media_type_engagement(staged)) == [
        ("none", 2, 7.5, 0.5, 50.0), ("photo", 2, 12.5, 1.0, 50.0)]


def test_channel_types_add_up(staged):
    found = rows(reports.channel_type_summary(staged))
    assert [sum(column) for column in zip(*(r[1:5] for r in found))] == [2, 4, 40, 2]


def test_monthly_terms_count_every_mention(staged):
    assert rows(reports.monthly_top_terms(staged, 1)) == [
        (day("2024-01-01"), 1, "bandages", 3, 1), (day("2024-02-01"), 1, "syrup", 1, 1)]


def test_an_image_in_two_categories_counts_in_both(spark, staged):
    base = {"channel_name": "a", "message_id": 2, "confidence": 0.5}
    fact = marts.fct_image_detections(detections(spark, [
        {**base, "image_path": "a/2.jpg", "detected_class": "cup", "image_category": "promotional"},
        {**base, "image_path": "a/2.jpg", "detected_class": "dog", "image_category": "other"},
        {**base, "image_path": "a/2b.jpg", "detected_class": "cup", "image_category": "other", "confidence": 0.6005}]),
        marts.dim_channels(staged), marts.fct_messages(staged))
    assert rows(reports.daily_image_category_mix(fact)) == [
        (day("2024-01-07"), "other", 2, 100.0), (day("2024-01-07"), "promotional", 1, 50.0)]
    assert rows(reports.class_counts_by_channel(fact)) == [
        ("a", "cup", 2, 2, Decimal("0.550")), ("a", "dog", 1, 1, Decimal("0.500"))]


def _lake(spark):
    photo = (True, "a/7.jpg", "photo")
    return frame(spark, LAKE_POSTS, [
        {"source_file": "x/2024-01-01/a.json", "file_pos": 0, "message_id": 7, "date": "2024-01-01T00:00:00",
         "media": photo, "raw_channel": "a", "scraped_at": "2024-01-04T00:00:00+00:00"},
        {"source_file": "x/2024-01-02/a.json", "file_pos": 0, "message_id": 7, "date": "2024-01-01T00:00:01",
         "media": photo, "raw_channel": "a", "scraped_at": "2024-01-04T00:00:00+00:00"},
        {"source_file": "x/2024-01-02/a.json", "file_pos": 1, "message_id": 8, "date": None,
         "media": photo, "raw_channel": "a", "scraped_at": "2024-01-04T00:00:00+00:00"}])


def test_late_posts_are_whole_days_late(spark):
    assert rows(lake_reports.late_posts(_lake(spark), 3)) == [("x/2024-01-01/a.json", 0, "a", "2024-01-01", 7, 3)]


def test_fetch_log_summaries(spark):
    log = spark.createDataFrame([
        (1, "@A", ts("2024-01-01 01:00:00"), "error", "late"), (2, " a", ts("2024-01-02 01:00:00"), "error", "closed"),
        (3, "a", ts("2024-01-03 01:00:00"), "success", None), (3, "gone", ts("2024-01-03 01:00:00"), "success", None)],
        "run_id long, handle string, started_at timestamp, status string, reason string")
    failures = rows(lake_reports.scrape_failures(log))
    assert [(r[0], r[1], r[2], r[4]) for r in failures] == [("a", 2, 3, ["closed", "late"])]
    summary = {r["channel"]: tuple(r)[1:] for r in lake_reports.ingest_summary(_lake(spark), log).collect()}
    assert summary == {"a": ("success", None, 3, 3, 2, ["2024-01-01", "2024-01-02"]), "gone": ("success", None, 0, 0, 0, [])}


def test_visual_content_equals_the_fan_out_it_never_makes(spark):
    import random

    from chanalytics.plans import marts, reports, staging
    from tests.builders import detections, raw, ts

    rng = random.Random(4)
    posts = [{"message_id": rng.randint(1, 12), "channel_name": rng.choice("ab"), "message_date": ts("2024-03-01 10:00:00"),
              "has_photo": rng.random() < 0.5, "message_text": "x", "views": rng.randint(0, 50)} for _ in range(40)]
    found = [{"image_path": f"{k}.jpg", "channel_name": rng.choice("abz"), "message_id": rng.randint(1, 14), "confidence": 0.5,
              "detected_class": rng.choice(["cup", "no_detection"]), "image_category": rng.choice(["lifestyle", "other"])}
             for k in range(40)]
    staged, raw_detections = staging.stage_messages(raw(spark, posts)), detections(spark, found)
    channels = marts.dim_channels(staged)
    fact = marts.fct_image_detections(raw_detections, channels, marts.fct_messages(staged))
    located = marts.located_detections(raw_detections, channels)
    for rows in (reports.visual_content(staged, fact), reports.visual_content(staged, located, per_post=False)):
        for row in rows.collect():
            own = [p for p in posts if p["channel_name"] == row["channel_name"]]
            real = [d for d in found if d["channel_name"] == row["channel_name"] and d["detected_class"] == "cup"]
            # The fact holds a detection once for each post of its key, and every post meets all of these rows.
            facts = [d for d in real for p in own if p["message_id"] == d["message_id"]]
            fan = [(p, d) for p in own for d in [d for d in facts if d["message_id"] == p["message_id"]] or [None]]
            assert row["lifestyle_count"] == sum(d is not None and d["image_category"] == "lifestyle" for _, d in fan)
            for name, image in (("avg_views_with_image", True), ("avg_views_without_image", False)):
                views = [p["views"] for p, _ in fan if p["has_photo"] == image]
                assert row[name] == int(10 * sum(views) / len(views) + 0.5) / 10
