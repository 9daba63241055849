"""Landing-folder loads that stop and go on, and the daily run."""

import datetime as dt
import json
import os

import pytest

from chanalytics import jobs, warehouse
from chanalytics.functions.time import parse_instant
from chanalytics.plans import ingest
from tests.builders import raw, ts


def _record(mid, views=1, date="2024-03-01T10:00:00+00:00", **more):
    return {"message_id": mid, "date": date, "text": "x", "views": views, "forwards": 0,
            "_raw_channel": "@c", "_scraped_at": "2024-03-05T00:00:00+00:00"} | more


# Made up for the test, with deliberately broken files.
BODIES = {
    "l/2024-03-01/c.json": json.dumps([_record(1, 9), _record(2), _record(None)]),
    "l/2024-03-02/c.json": json.dumps([_record(2, 5, _scraped_at="2024-03-06T00:00:00Z"), _record(3, date="2024-03-02T10:00:00")]),
    "l/2024-03-03/c.json": "[]",
    "l/2024-03-04/c.json": json.dumps([_record(4)])[:-3] + " é\n",
}


def _files(spark, bodies=BODIES):
    return spark.createDataFrame([(name, body, dt.datetime(2024, 3, 5)) for name, body in bodies.items()],
                                 "source_file string, body string, modified_at timestamp")


def _stored(spark):
    return raw(spark, [{"message_id": 1, "channel_name": "c", "message_date": ts("2024-03-01 10:00:00"), "views": 3,
                        "forwards": 0, "scraped_at": ts("2024-03-02 00:00:00")}])


def _outputs(spark, folder):
    rows = warehouse.landed_table(spark, folder, "rows").drop("loaded_at")
    return [sorted(map(str, table.collect())) for table in
            (rows, warehouse.landed_table(spark, folder, "rejected"), warehouse.landed_table(spark, folder, "report"))]


def test_a_load_that_stops_anywhere_is_done_once(spark, tmp_path, monkeypatch):
    stored, whole = _stored(spark), str(tmp_path / "whole")
    report = {r["source_file"][2:12]: tuple(r)[1:] for r in warehouse.load_landed_files(spark, stored, _files(spark), whole).collect()}
    assert report == {"2024-03-01": ("loaded", 3, 2, 1), "2024-03-02": ("loaded", 2, 1, 1),
                      "2024-03-03": ("empty", 0, 0, 0), "2024-03-04": ("failed", 0, 0, 0)}
    expected = _outputs(spark, whole)
    rejected = warehouse.landed_table(spark, whole, "rejected").collect()
    assert [(r["source_file"], r["body"]) for r in rejected] == [("l/2024-03-04/c.json", BODIES["l/2024-03-04/c.json"])]
    real = {name: getattr(warehouse, name) for name in ("write_table", "write_version")}
    for stop_at in range(4):
        calls, folder = iter(range(100)), str(tmp_path / f"stopped-{stop_at}")

        def write(name):
            def call(*args, **kwargs):
                if next(calls) == stop_at:
                    raise RuntimeError("stopped")
                return real[name](*args, **kwargs)
            return call

        for name in real:
            monkeypatch.setattr(warehouse, name, write(name))
        with pytest.raises(RuntimeError, match="stopped"):
            warehouse.load_landed_files(spark, stored, _files(spark), folder)
        monkeypatch.undo()
        assert warehouse.landed_table(spark, folder, "rows") is None
        warehouse.load_landed_files(spark, stored, _files(spark), folder)
        assert _outputs(spark, folder) == expected
    # Loaded once more, the folder holds nothing new.
    assert warehouse.load_landed_files(spark, stored, _files(spark), whole).count() == 0
    assert _outputs(spark, whole) == expected


def test_daily_run_tells_what_changed_and_a_second_one_changes_nothing(spark, tmp_path):
    folder = str(tmp_path / "warehouse")
    changed = warehouse.daily_update(spark, _stored(spark), _files(spark), None, folder)
    assert sorted(map(tuple, changed.collect())) == [
        ("c", dt.date(2024, 3, 1), 1, 2, 3, 14), ("c", dt.date(2024, 3, 2), 0, 1, 0, 1)]
    run = warehouse.read_mart(spark, folder, "daily_updates").first()
    assert run.asDict() == {"files_loaded": 3, "files_failed": 1, "rows_inserted": 3, "rows_updated": 2}
    assert warehouse.read_mart(spark, folder, "fct_messages").count() == 3
    assert warehouse.daily_update(spark, _stored(spark), _files(spark), None, folder).count() == 0


def test_daily_run_over_given_tables(spark, sf_small, tmp_path):
    folder = str(tmp_path / "warehouse")
    changed = jobs.daily_update(spark, sf_small, folder)
    files = spark.read.parquet(f"{sf_small}/landing_files.parquet")
    loaded = jobs.load_landing_folder(spark, sf_small)
    expected = ingest.refresh_view_counts(loaded, ingest.landed_batch(files)).drop("loaded_at")
    written = warehouse.read_mart(spark, folder, "raw_messages").select(*expected.columns)
    assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0
    assert changed.count() > 0 and os.path.isdir(os.path.join(folder, "fct_messages"))


@pytest.mark.parametrize("text, valid", [
    ("T10:30:00", False), ("10:30", False), ("2024-6-1T1:2:3", False), ("2024", False), ("soon", False), (None, False),
    ("2024-06-01", True), ("2024-06-01T10:30", True), ("2024-06-01 10:30:15.25+03:00", True), ("2024-06-01T10:30:15Z", True),
    ("2024-13-01T10:30:15Z", False)])
def test_times_need_a_whole_date(spark, text, valid):
    row = spark.createDataFrame([(text,)], "t string").select(parse_instant("t").isNotNull().alias("ok")).first()
    assert row["ok"] == valid
