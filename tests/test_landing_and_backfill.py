"""Landing-folder loads, view refreshes, missing posts and model comparison on small hand-made rows."""

import json
from chanalytics.plans import ingest, lake_reports
from chanalytics.sources import detections_csv
from tests.builders import LAKE_POSTS, frame, raw, ts


def _files(spark, bodies):
    return spark.createDataFrame(
        [(f"l/2024-06-0{i + 1}/c.json", b) for i, b in enumerate(bodies)], "source_file string, body string")


def test_landing_folder_skips_bad_files_and_known_posts(spark):
    stored = raw(spark, [{"message_id": 1, "channel_name": "c", "message_date": ts("2024-05-01 10:00:00")}])
    # Made-up landed files: two good ones, an empty one, and one each with a bad time and text after the array.
    files = _files(spark, [
        json.dumps([{"message_id": 1}, {"message_id": 2, "date": "2024-06-01T10:30"}, {"message_id": None}]),
        json.dumps([{"message_id": 2, "text": "later copy"}, {"message_id": 3, "media": {"has_photo": True}}]),
        "[]", '[{"message_id": 4, "date": "yesterday"}]', '[{"message_id": 5}] end'])
    table = ingest.load_landing_folder(stored, files)
    assert sorted((r["message_id"] or 0) for r in table.collect()) == [0, 1, 2, 3]
    assert table.filter("message_id = 2").first()["message_date"] == ts("2024-06-01 10:30:00").replace(tzinfo=None)
    report = sorted(tuple(r) for r in ingest.landing_load_report(stored, files).collect())
    assert [r[1:] for r in report] == [("loaded", 3, 2, 1), ("loaded", 2, 1, 1), ("empty", 0, 0, 0),
                                       ("failed", 0, 0, 0), ("failed", 0, 0, 0)]


def test_views_follow_the_latest_later_fetch(spark):
    stored = raw(spark, [
        {"message_id": 1, "channel_name": " C", "views": 5, "forwards": 1, "scraped_at": ts("2024-06-01 00:00:00")},
        {"message_id": 2, "channel_name": "c", "views": 7, "forwards": 2, "scraped_at": ts("2024-06-09 00:00:00")},
        {"message_id": None, "channel_name": "c", "views": 3, "forwards": 0, "scraped_at": None}])
    fetches = [(1, 10, None, "2024-06-02T00:00:00+00:00"), (1, -1, 4, "2024-06-03T00:00:00+00:00"),
               (2, 99, 99, "2024-06-08T00:00:00+00:00")]
    lake = frame(spark, LAKE_POSTS, [
        {"source_file": "b/2024-06-01/c.json", "file_pos": i, "message_id": m, "views": v, "forwards": f,
         "raw_channel": "c", "scraped_at": at} for i, (m, v, f, at) in enumerate(fetches)])
    got = {r["message_id"]: (r["views"], r["forwards"]) for r in ingest.refresh_view_counts(stored, lake).collect()}
    assert got == {1: (10, 4), 2: (7, 2), None: (3, 0)}


def test_missing_ranges_reach_over_blocks_of_ids(spark):
    far = 3 * lake_reports.ID_BLOCK
    stored = raw(spark, [{"message_id": i, "channel_name": "c"} for i in (2, 3, 7, far)])
    lake = frame(spark, LAKE_POSTS, [
        {"source_file": "b/2024-06-01/C.json", "file_pos": i, "message_id": m, "raw_channel": "c", "scraped_at": ""}
        for i, m in enumerate((1, 4, 4, 6, lake_reports.ID_BLOCK + 5, far + 1))])
    got = sorted(tuple(r) for r in lake_reports.missing_post_ranges(stored, lake).collect())
    assert got == [("c", 4, 6, 3, 2), ("c", 8, far - 1, far - 8, 1)]


def test_detection_csv_keeps_odd_paths(spark, tmp_path):
    # Made-up paths: a leading space, quotes and a line break.
    paths = [" c/1.jpg", 'c/"2".jpg', "c/3\n.jpg", "c/4,5 .jpg", "c\\6.jpg"]
    rows = spark.createDataFrame([(p, 0, "c ", 1, "cup", 0.5, "other", "m") for p in paths],
                                 "image_path string, box_index int, channel_name string, message_id long, "
                                 "detected_class string, confidence double, image_category string, model_name string")
    folder = detections_csv.write_detections_csv(rows, str(tmp_path / "csv"))
    back = detections_csv.read_detections_csv(spark, folder).collect()
    assert sorted(r["image_path"] for r in back) == sorted(paths) and {r["channel_name"] for r in back} == {"c "}


def test_stream_reads_folders_by_plain_path_and_uri(spark, tmp_path):
    from chanalytics.streaming.sources import stream_table

    spark.range(100).repartition(3).write.parquet(str(tmp_path / "numbers.parquet"))
    for k, folder in enumerate((str(tmp_path), f"file://{tmp_path}")):
        query = (stream_table(spark, folder, "numbers").writeStream.format("memory").queryName(f"numbers_{k}")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        assert spark.table(f"numbers_{k}").count() == 100
