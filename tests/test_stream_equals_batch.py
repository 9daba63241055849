"""Each stream, run to completion over a table, equals its batch job."""

import os

import pytest

from chanalytics import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_message_stream_equals_batch_load(spark, folder):
    streamed = jobs.ingest_messages_stream(spark, folder).drop("loaded_at")
    batch = jobs.ingest_messages(spark, folder).drop("loaded_at")
    assert _same(streamed, batch)


def test_upsert_stream_equals_batch_upsert(spark, folder):
    streamed = jobs.upsert_detections_stream(spark, folder).drop("detected_at")
    batch = jobs.upsert_detections(spark, folder).drop("detected_at")
    assert _same(streamed, batch)


def test_activity_stream_equals_batch_totals(spark, folder):
    streamed = jobs.daily_activity_stream(spark, folder)
    batch = jobs.all_channels_daily_activity(spark, folder).drop("text_count")
    assert _same(streamed, batch)
