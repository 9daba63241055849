"""File round trips, landed-file validation and streaming runs."""

import json
import os
import tempfile
from chanalytics.plans import ingest
from chanalytics.sources.detections_csv import CSV_READ_ORDER, read_detections_csv, write_detections_csv
from chanalytics.streaming import jobs as streams
from tests.builders import LAKE_POSTS, frame


def _record(mid, views=1, **extra):
    rec = {"message_id": mid, "date": "2024-06-28T10:00:00+00:00", "text": "hello there", "views": views,
           "forwards": 0, "reply_to_msg_id": None, "from_id": None,
           "media": {"has_photo": False, "local_path": None, "type": None}, "entities": [],
           "_raw_channel": "@c", "_scraped_at": "2024-06-29T00:00:00+00:00"}
    rec.update(extra)
    return rec


def test_detection_csv_round_trip_keeps_file_order(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "detections")
    rows = spark.createDataFrame(
        [(f"c/{i % 50}.jpg", i // 50, "c", i % 50, "bottle" if i % 3 else "cup", round((i % 97) / 100, 4),
          "product_display", "m") for i in range(2000)],
        "image_path string, box_index int, channel_name string, message_id long, detected_class string, "
        "confidence double, image_category string, model_name string").repartition(5)
    back = read_detections_csv(spark, write_detections_csv(rows, out))
    assert back.count() == 2000
    reloaded = {(r["image_path"], r["detected_class"]): r["confidence"]
                for r in ingest.reload_detections(back, order=CSV_READ_ORDER).collect()}
    first = {}
    for r in sorted(rows.collect(), key=lambda r: (r["image_path"], r["box_index"])):
        first.setdefault((r["image_path"], r["detected_class"]), r["confidence"])
    assert reloaded == first


def _lake_rows(files):
    rows = []
    for f, ids in files:
        for pos, mid in enumerate(ids):
            rows.append({"source_file": f, "file_pos": pos, "message_id": mid,
                         "date": "2024-06-01T10:00:00+00:00", "text": "t", "views": pos,
                         "raw_channel": "@c", "scraped_at": "2024-06-02T00:00:00+00:00"})
    return rows


def test_message_stream_matches_batch_and_restarts_cleanly(spark):
    from tests.builders import raw
    run = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(run, "landing")
    files = [("b/2024-06-01/c.json", [1, 2, None, 2]), ("b/2024-06-02/c.json", [2, 3]),
             ("b/2024-06-02/d.json", [1, None]), ("b/2024-06-03/c.json", [3, 4, 1])]
    for i, f in enumerate(files):
        frame(spark, LAKE_POSTS, _lake_rows([f])).coalesce(1).write.parquet(os.path.join(landing, f"part{i}"))
    stored = raw(spark, [{"message_id": 1, "channel_name": "c"}])
    schema = frame(spark, LAKE_POSTS, []).schema
    target, ckpt = os.path.join(run, "appended"), os.path.join(run, "ckpt")

    def start():
        src = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
               .option("recursiveFileLookup", "true").parquet(landing))
        q = streams.ingest_messages_stream(spark, src, stored, target, ckpt)
        q.awaitTermination()

    start()
    table = streams.raw_table_after_stream(spark, stored, target).drop("loaded_at")
    batch = ingest.ingest_messages(stored, frame(spark, LAKE_POSTS, _lake_rows(files))).drop("loaded_at")
    assert table.exceptAll(batch).count() == 0 and batch.exceptAll(table).count() == 0
    start()
    again = streams.raw_table_after_stream(spark, stored, target)
    assert again.count() == table.count()
    keyed = again.filter("message_id is not null").groupBy("message_id", "channel_name").count()
    assert keyed.filter("count > 1").count() == 0


def python_lake_file_problem(body):
    """The landed-file rule stated directly in Python, as a brute-force check."""
    try:
        records = json.loads(body)
    except ValueError:
        return "parse"
    if not isinstance(records, list):
        return "schema"
    kinds = {"message_id": int, "views": int, "forwards": int, "reply_to_msg_id": int,
             "date": str, "text": str, "from_id": str, "_raw_channel": str, "_scraped_at": str,
             "media": dict, "entities": list}
    for rec in records:
        if not isinstance(rec, dict):
            return "schema"
        for key, kind in kinds.items():
            v = rec.get(key)
            if v is not None and (not isinstance(v, kind) or (kind is int and isinstance(v, bool))):
                return "schema"
    return None
