"""Every data check catches a violation seeded into small rows built here."""

from pyspark.sql import functions as F

from chanalytics.plans import checks, marts, staging
from tests.builders import detections, raw, ts

DAY = ts("2024-03-01 10:00:00")


def _models(spark, rows, rules=None):
    staged = staging.stage_messages(raw(spark, rows), channel_rules=rules)
    return staged, marts.dim_channels(staged), marts.dim_dates(staged), marts.fct_messages(staged)


def test_unique_catches_a_repeated_message_key(spark):
    _, channels, dates, messages = _models(spark, [
        {"message_id": 1, "channel_name": "c", "message_date": DAY},
        {"message_id": 1, "channel_name": "C ", "message_date": DAY},
    ])
    rows = checks.unique_violations(channels, dates, messages).collect()
    assert [(r["model"], r["column_name"], r["copies"]) for r in rows] == [("fct_messages", "message_key", 2)]


def test_accepted_values_catches_an_unlisted_type(spark):
    staged, channels, _, _ = _models(spark, [{"message_id": 1, "channel_name": "c", "message_date": DAY}],
                                     rules={"Wellness": ("c",)})
    rows = sorted((r["model"], r["value"], r["rows"]) for r in
                  checks.accepted_values_violations(staged, channels).collect())
    assert rows == [("dim_channels", "Wellness", 1), ("stg_messages", "Wellness", 1)]


def test_relationships_and_orphans_catch_unknown_keys(spark):
    _, channels, dates, messages = _models(spark, [{"message_id": 1, "channel_name": "c", "message_date": DAY}])
    broken = messages.unionByName(messages.withColumn("channel_key", F.lit("nope"))
                                  .withColumn("date_key", F.lit(19990101)))
    broken = broken.unionByName(messages.withColumn("channel_key", F.lit(None).cast("string")))
    rel = sorted((r["column_name"], r["value"], r["rows"]) for r in
                 checks.relationship_violations(broken, channels, dates).collect())
    assert rel == [("channel_key", "nope", 1), ("date_key", "19990101", 1)]
    orphans = checks.orphan_channel_facts(broken, channels).collect()
    assert sorted(str(r["channel_key"]) for r in orphans) == ["None", "nope"]


def test_future_and_negative_views(spark):
    rows = raw(spark, [
        {"message_id": 1, "channel_name": "c", "message_date": ts("2024-07-01 00:00:10"), "views": -1},
        {"message_id": 2, "channel_name": "c", "message_date": ts("2024-07-01 00:00:00"), "views": 0},
        {"message_id": 3, "channel_name": "c", "message_date": None, "views": None},
    ])
    fut = [(r["message_id"], r["ahead_seconds"]) for r in checks.future_messages(rows).collect()]
    assert fut == [(1, 10)]
    assert [r["message_id"] for r in checks.negative_views(rows).collect()] == [1]
    staged = staging.stage_messages(rows)
    assert checks.future_messages(staged).count() == 0


def test_duplicate_staged_messages_counts_raw_names(spark):
    rows = raw(spark, [
        {"message_id": 5, "channel_name": "c", "message_date": DAY},
        {"message_id": 5, "channel_name": " C", "message_date": DAY},
        {"message_id": 5, "channel_name": "c", "message_date": DAY},
    ])
    r = checks.duplicate_staged_messages(rows).first()
    assert (r["message_id"], r["channel_name"], r["copies"], r["raw_names"]) == (5, "c", 3, 2)


def _fact(spark, det_rows, msg_rows):
    staged = staging.stage_messages(raw(spark, msg_rows))
    channels = marts.dim_channels(staged)
    fact = marts.fct_image_detections(detections(spark, det_rows), channels, marts.fct_messages(staged))
    return fact, channels, marts.dim_dates(staged)


def test_detection_checks_and_orphans(spark):
    msgs = [{"message_id": 1, "channel_name": "c", "message_date": DAY},
            {"message_id": 2, "channel_name": "c", "message_date": ts("2019-06-01 10:00:00")}]
    det = [
        {"image_path": "c/1.jpg", "channel_name": "c", "message_id": 1, "detected_class": "cup",
         "confidence": 1.5, "image_category": "product_display"},
        {"image_path": "c/1.jpg", "channel_name": "c", "message_id": 1, "detected_class": "cup",
         "confidence": 0.5, "image_category": "weird"},
        {"image_path": "x/3.jpg", "channel_name": "x", "message_id": 3, "detected_class": "dog",
         "confidence": 0.5, "image_category": "other"},
        {"image_path": "c/9.jpg", "channel_name": "c", "message_id": 9, "detected_class": "dog",
         "confidence": 0.5, "image_category": "other"},
        {"image_path": "c/2.jpg", "channel_name": "c", "message_id": 2, "detected_class": "dog",
         "confidence": 0.5, "image_category": "other"},
    ]
    fact, channels, dates = _fact(spark, det, msgs)
    found = {(r["check"], r["value"]): r["count"] for r in checks.detection_fact_checks(fact, channels, dates).collect()}
    assert found[("image_category_accepted", "weird")] == 1
    assert ("detection_key_unique", None) not in found
    assert [k for k in found if k[0] == "detection_key_unique"] and len(found) == 2
    bad = checks.invalid_confidence(fact).collect()
    assert [(r["image_path"], float(r["confidence_score"])) for r in bad] == [("c/1.jpg", 1.5)]
    reasons = sorted((r["image_path"], r["reason"]) for r in checks.orphan_detections(fact).collect())
    assert reasons == [("c/2.jpg", "no_date"), ("c/9.jpg", "no_message"), ("x/3.jpg", "no_channel")]
