"""Hand-built cases for the rules that are easy to get wrong.

All channels, posts and detections here are made up for the tests.
"""

import datetime as dt
from chanalytics.plans import checks, ingest, marts, reports, staging
from tests.builders import (
    DETECTION_CSV, LAKE_POSTS, detections, frame, raw, ts,
)


def staged_of(spark, rows):
    return staging.stage_messages(raw(spark, rows))


def test_terms_split_on_non_ascii_and_count_occurrences(spark):
    staged = staged_of(spark, [
        {"message_id": 1, "channel_name": "c", "message_date": ts("2024-01-01 10:00:00"),
         "message_text": "Cream, CREAM! with 500mg gel café", "views": 10},
    ])
    rows = {r["term"]: r["mention_count"] for r in reports.top_terms(staged, 50).collect()}
    assert rows == {"cream": 2, "500mg": 1}


def _visual_inputs(spark):
    day = ts("2024-03-01 10:00:00")
    staged = staged_of(spark, [
        {"message_id": 1, "channel_name": "shop", "message_date": day, "has_photo": True, "views": 100},
        {"message_id": 2, "channel_name": "shop", "message_date": day, "has_photo": True, "views": 40},
        {"message_id": 3, "channel_name": "shop", "message_date": day, "message_text": "hi", "views": 50},
        {"message_id": 1, "channel_name": "textonly", "message_date": day, "message_text": "x", "views": 50},
    ])
    det = detections(spark, [
        {"image_path": "shop/1.jpg", "channel_name": "shop", "message_id": 1, "detected_class": "person",
         "confidence": 0.9, "image_category": "promotional"},
        {"image_path": "shop/1.jpg", "channel_name": "shop", "message_id": 1, "detected_class": "bottle",
         "confidence": 0.8, "image_category": "promotional"},
        {"image_path": "shop/2.jpg", "channel_name": "shop", "message_id": 2, "detected_class": "no_detection",
         "confidence": 0.0, "image_category": "other"},
    ])
    fact = marts.fct_image_detections(det, marts.dim_channels(staged), marts.fct_messages(staged))
    return staged, fact


def test_visual_content_counts_class_rows_and_weights_views(spark):
    staged, fact = _visual_inputs(spark)
    rows = {r["channel_name"]: r for r in reports.visual_content(staged, fact).collect()}
    shop = rows["shop"]
    assert shop["promotional_count"] == 2 and shop["other_count"] == 0
    assert shop["avg_views_with_image"] == 80.0 and shop["avg_views_without_image"] == 50.0
    assert shop["image_views_lift_pct"] == 60.0
    assert rows["textonly"]["image_views_lift_pct"] == -100.0
    assert rows["textonly"]["avg_views_with_image"] is None


def test_visual_content_by_image_counts_placeholders_as_other(spark):
    staged, fact = _visual_inputs(spark)
    shop = [r for r in reports.visual_content_by_image(staged, fact).collect() if r["channel_name"] == "shop"][0]
    assert shop["promotional_count"] == 1 and shop["other_count"] == 1
    assert shop["avg_views_with_image"] == 70.0


def test_detection_summary_averages_over_rows_with_placeholders(spark):
    staged = staged_of(spark, [])
    det = detections(spark, [
        {"image_path": "c/1.jpg", "channel_name": "c", "message_id": 1, "detected_class": "car",
         "confidence": 0.8, "image_category": "other"},
        {"image_path": "c/2.jpg", "channel_name": "c", "message_id": 2, "detected_class": "no_detection",
         "confidence": 0.0, "image_category": "other"},
    ])
    fact = marts.fct_image_detections(det, marts.dim_channels(staged), marts.fct_messages(staged))
    row = reports.detection_summary(fact).first()
    assert (row["image_category"], row["count"], row["avg_confidence"]) == ("other", 2, 0.4)
    assert row["avg_views"] == 0.0 and row["percentage"] == 100.0


def _lake_row(source_file, pos, message_id, views, date="2024-06-01T10:00:00+00:00"):
    return {"source_file": source_file, "file_pos": pos, "message_id": message_id, "date": date,
            "text": "t", "views": views, "forwards": 0, "raw_channel": "@c",
            "scraped_at": "2024-06-02T00:00:00+00:00", "media": {"has_photo": False}}


def test_first_load_wins_and_later_views_do_not_refresh(spark):
    stored = raw(spark, [])
    first = frame(spark, LAKE_POSTS, [_lake_row("b/2024-06-01/c.json", 0, 1, 10)])
    table = ingest.ingest_messages(stored, first)
    again = frame(spark, LAKE_POSTS, [_lake_row("b/2024-06-02/c.json", 0, 1, 99)])
    after = ingest.ingest_messages(table, again)
    assert [r["views"] for r in after.collect()] == [10]
    stats = ingest.ingest_load_stats(table, again).first()
    assert (stats["rows_read"], stats["rows_inserted"], stats["rows_skipped"]) == (1, 0, 1)


def test_null_ids_are_inserted_on_every_load(spark):
    batch = frame(spark, LAKE_POSTS, [_lake_row("b/2024-06-01/c.json", 0, None, 5),
                                      _lake_row("b/2024-06-01/c.json", 1, 7, 5),
                                      _lake_row("b/2024-06-01/c.json", 2, 7, 6)])
    once = ingest.ingest_messages(raw(spark, []), batch)
    twice = ingest.ingest_messages(once, batch)
    assert once.count() == 2 and twice.count() == 3
    assert {r["views"] for r in once.filter("message_id = 7").collect()} == {5}


def test_reload_keeps_the_first_row_per_image_and_class(spark):
    rows = frame(spark, DETECTION_CSV, [
        {"csv_file": "a.csv", "line_no": 2, "image_path": "c/1.jpg", "channel_name": "c", "message_id": 1,
         "detected_class": "bottle", "confidence": 0.4, "image_category": "product_display",
         "model_name": "m"},
        {"csv_file": "a.csv", "line_no": 3, "image_path": "c/1.jpg", "channel_name": "c", "message_id": 1,
         "detected_class": "bottle", "confidence": 0.9, "image_category": "product_display",
         "model_name": "m"},
        {"csv_file": "a.csv", "line_no": 4, "image_path": "c/2.jpg", "channel_name": "c", "message_id": 2,
         "detected_class": None, "confidence": 0.9, "image_category": "other", "model_name": "m"},
    ])
    out = ingest.reload_detections(rows).collect()
    assert [(r["image_path"], r["confidence"]) for r in out] == [("c/1.jpg", 0.4)]
    stats = ingest.reload_stats(rows).first()
    assert (stats["rows_read"], stats["rows_kept"], stats["rows_repeated"], stats["rows_rejected"]) == (3, 1, 1, 1)


def test_upsert_updates_score_keeps_descriptive_columns_and_inserts_new(spark):
    stored = detections(spark, [
        {"image_path": "c/1.jpg", "channel_name": "c", "message_id": 1, "detected_class": "cup",
         "confidence": 0.3, "image_category": "product_display", "model_name": "old.pt"},
        {"image_path": "c/9.jpg", "channel_name": "c", "message_id": 9, "detected_class": "dog",
         "confidence": 0.5, "image_category": "other", "model_name": "old.pt"},
    ])
    batch = frame(spark, DETECTION_CSV, [
        {"csv_file": "a.csv", "line_no": 2, "image_path": "c/1.jpg", "channel_name": "x", "message_id": 1,
         "detected_class": "cup", "confidence": 0.7, "image_category": "promotional", "model_name": "new.pt"},
        {"csv_file": "a.csv", "line_no": 3, "image_path": "c/1.jpg", "channel_name": "x", "message_id": 1,
         "detected_class": "cup", "confidence": 0.1, "image_category": "other", "model_name": "new.pt"},
        {"csv_file": "a.csv", "line_no": 4, "image_path": "c/2.jpg", "channel_name": "c", "message_id": 2,
         "detected_class": "car", "confidence": 0.6, "image_category": "other", "model_name": "new.pt"},
    ])
    run = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    out = {r["image_path"]: r for r in ingest.upsert_detections(stored, batch, run).collect()}
    assert (out["c/1.jpg"]["confidence"], out["c/1.jpg"]["image_category"]) == (0.7, "promotional")
    assert (out["c/1.jpg"]["channel_name"], out["c/1.jpg"]["model_name"]) == ("c", "old.pt")
    assert out["c/9.jpg"]["confidence"] == 0.5 and out["c/2.jpg"]["model_name"] == "new.pt"
    empty = batch.limit(0)
    assert ingest.upsert_detections(stored, empty, run).count() == 2


def test_posts_before_the_calendar_get_no_date_key(spark):
    staged = staged_of(spark, [
        {"message_id": 1, "channel_name": "c", "message_date": ts("2019-12-31 10:00:00")},
        {"message_id": 2, "channel_name": "c", "message_date": ts("2024-01-02 10:00:00")},
    ])
    fact = {r["message_id"]: r["date_key"] for r in marts.fct_messages(staged).collect()}
    assert fact == {1: None, 2: 20240102}
    dims = marts.dim_channels(staged), marts.dim_dates(staged), marts.fct_messages(staged)
    nulls = checks.not_null_violations(staged, *dims).collect()
    assert [(r["model"], r["column_name"], r["null_rows"]) for r in nulls] == [("fct_messages", "date_key", 1)]


def test_activity_window_starts_at_midnight(spark):
    staged = staged_of(spark, [
        {"message_id": 1, "channel_name": "c", "message_date": ts("2024-06-01 00:00:00")},
        {"message_id": 2, "channel_name": "c", "message_date": ts("2024-05-31 23:59:59")},
    ])
    rows = reports.channel_daily_activity(staged, "C", days=30).collect()
    assert [(r["activity_date"], r["message_count"]) for r in rows] == [(dt.date(2024, 6, 1), 1)]


def test_search_keeps_like_wildcards(spark):
    staged = staged_of(spark, [
        {"message_id": 1, "channel_name": "c", "message_date": ts("2024-01-01 10:00:00"), "message_text": "ABC"},
        {"message_id": 2, "channel_name": "c", "message_date": ts("2024-01-01 10:00:00"), "message_text": "ac"},
    ])
    assert [r["message_id"] for r in reports.search_messages(staged, "a_c").collect()] == [1]
    assert reports.search_total(staged, "a\\_c").first()[0] == 0
    # An escaped ordinary character is that character: "a\\bc" searches for "abc".
    assert reports.search_total(staged, "a\\bc").first()[0] == 1


def test_empty_staging_gives_empty_dimensions_and_zero_totals(spark):
    staged = staged_of(spark, [])
    assert marts.dim_channels(staged).count() == 0
    assert marts.dim_dates(staged).count() == 0
    totals = reports.visual_totals(staged).first()
    assert (totals["total_images_analyzed"], totals["overall_image_rate_pct"]) == (0, 0.0)


def test_padded_names_share_one_channel_and_type(spark):
    staged = staged_of(spark, [
        {"message_id": 1, "channel_name": " DailyPharma ", "message_date": ts("2024-01-01 10:00:00")},
        {"message_id": 2, "channel_name": "dailypharma", "message_date": ts("2024-01-01 11:00:00")},
        {"message_id": 3, "channel_name": "   ", "message_date": ts("2024-01-01 11:00:00")},
        {"message_id": 4, "channel_name": "x", "message_date": ts("2024-01-01 11:00:00"), "views": -1},
    ])
    dims = marts.dim_channels(staged).collect()
    assert [(r["channel_name"], r["channel_type"], r["total_posts"]) for r in dims] == [
        ("dailypharma", "Pharmaceutical", 2)]


def test_display_name_capitalizes_each_alphanumeric_run(spark):
    from chanalytics.functions.text import display_name

    df = spark.createDataFrame([("cura_mart24",), ("med-hub.2go",)], ["n"])
    assert [r[0] for r in df.select(display_name("n")).collect()] == ["Cura Mart24", "Med-Hub.2go"]
