"""Streams stopped and restarted as new files land."""

import os
import tempfile

from chanalytics.plans import reports, staging
from chanalytics.streaming import jobs as streams
from chanalytics.sources.tables import committed_versions
from tests.builders import DETECTION_CSV, RAW_MESSAGES, detections, frame, raw, ts


def _land(df, folder, name):
    df.coalesce(1).write.parquet(os.path.join(folder, name))


def _source(spark, folder, schema):
    return (spark.readStream.schema(schema).option("recursiveFileLookup", "true")
            .option("maxFilesPerTrigger", 1).parquet(folder))


def test_activity_totals_take_late_posts_after_a_restart(spark):
    run = tempfile.mkdtemp(prefix="activity-")
    landing, target, ckpt = (os.path.join(run, x) for x in ("landing", "totals", "ckpt"))
    first = raw(spark, [
        {"message_id": 1, "channel_name": "c", "message_date": ts("2024-03-01 10:00:00"), "views": 5},
        {"message_id": 2, "channel_name": "c", "message_date": ts("2024-03-02 10:00:00"), "views": 7},
    ])
    late = raw(spark, [
        {"message_id": 3, "channel_name": " C", "message_date": ts("2024-03-01 23:00:00"), "views": 1,
         "has_photo": True},
    ])
    _land(first, landing, "a")
    streams.daily_activity_stream(spark, _source(spark, landing, RAW_MESSAGES), target, ckpt).awaitTermination()
    _land(late, landing, "b")
    streams.daily_activity_stream(spark, _source(spark, landing, RAW_MESSAGES), target, ckpt).awaitTermination()
    got = spark.read.parquet(streams.current_result(spark, target))
    want = reports.all_channels_daily_activity(staging.stage_messages(first.unionByName(late))).drop("text_count")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    day = got.filter("activity_date = '2024-03-01'").first()
    assert (day["message_count"], day["total_views"], day["image_count"]) == (2, 6, 1)


def _csv(spark, name, rows):
    return frame(spark, DETECTION_CSV, [
        {"csv_file": name, "line_no": i + 2, "channel_name": "c", "image_category": "other", "model_name": name,
         **r} for i, r in enumerate(rows)])


def test_upsert_stream_later_files_win_after_a_restart(spark):
    run = tempfile.mkdtemp(prefix="upsert-")
    landing, table, ckpt = (os.path.join(run, x) for x in ("landing", "detections", "ckpt"))
    stored = detections(spark, [{"image_path": "c/1.jpg", "channel_name": "c", "message_id": 1,
                                 "detected_class": "cup", "confidence": 0.3, "image_category": "other",
                                 "model_name": "stored.pt"}])
    _land(_csv(spark, "f1.csv", [
        {"image_path": "c/1.jpg", "message_id": 1, "detected_class": "cup", "confidence": 0.6},
        {"image_path": "c/2.jpg", "message_id": 2, "detected_class": "dog", "confidence": 0.4},
    ]), landing, "a")
    streams.upsert_detections_stream(spark, _source(spark, landing, DETECTION_CSV), stored, table, ckpt).awaitTermination()
    _land(_csv(spark, "f2.csv", [
        {"image_path": "c/2.jpg", "message_id": 2, "detected_class": "dog", "confidence": 0.9},
    ]), landing, "b")
    streams.upsert_detections_stream(spark, _source(spark, landing, DETECTION_CSV), stored, table, ckpt).awaitTermination()
    out = {r["image_path"]: r for r in streams.detections_table(spark, stored, table).collect()}
    assert (out["c/1.jpg"]["confidence"], out["c/1.jpg"]["model_name"]) == (0.6, "stored.pt")
    assert (out["c/2.jpg"]["confidence"], out["c/2.jpg"]["model_name"]) == (0.9, "f1.csv")
    assert len(committed_versions(spark, table)) == 2


def test_a_committed_batch_is_written_once(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="once-"), "out")
    df = spark.createDataFrame([(1,)], "x int")
    streams.write_batch_once(df, target, 0)
    streams.write_batch_once(df, target, 0)
    os.makedirs(os.path.join(target, "v000000000001-unfinished"))
    assert sorted(streams.committed_batches(spark, target)) == [0]
    assert streams.appended_rows(spark, target, df.schema).count() == 1
