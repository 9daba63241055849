"""Web archives: round trips, revisits and damaged files."""

import gzip
import io

import pytest

from chanalytics.llm import warc
from chanalytics.llm.storage import new_folder

PAGES = "page_id long, url string, html string, payload_key string"


def test_pages_round_trip_with_revisits(spark):
    rows = [(1, "http://a/x y", "same", "k"), (2, "http://b", "same", "k"), (3, None, None, None), (4, "http://d", "", None),
            (5, "http://é", "<p>größe</p>\r\n\r\n", None), (None, "http://n", "same", None)]
    pages = spark.createDataFrame(rows, PAGES)
    files = warc.write_archives(pages, new_folder(spark, "warc"))
    got = {r["page_id"]: r for r in warc.read_archives(files).collect()}
    assert len(got) == 6
    assert (got[1]["record_type"], got[1]["refers_to"], got[1]["payload"]) == ("revisit", 2, None)
    assert got[1]["payload_bytes"] == 4 and got[1]["payload_digest"] == got[2]["payload_digest"]
    assert (got[3]["record_type"], got[3]["refers_to"]) == ("revisit", 4)
    assert bytes(got[5]["payload"]).decode() == rows[4][2] and got[None]["record_type"] == "response"


def test_small_payloads_are_stored_in_full(spark):
    pages = spark.createDataFrame([(1, "u", "ab", None), (2, "u", "ab", None)], PAGES)
    assert warc.with_first_copy(pages, min_bytes=3).where("refers_to IS NOT NULL").count() == 0


def test_damage_is_noticed():
    record = warc.record(1, "http://a", b"payload", None, "2024-01-01T00:00:00Z")
    assert next(warc.read_records(io.BytesIO(gzip.compress(record))))[6] == b"payload"
    for broken in (record.replace(b"payload", b"paYload"), record[:-6], b"text"):
        with pytest.raises(ValueError):
            list(warc.read_records(io.BytesIO(gzip.compress(broken))))
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(gzip.compress(record)[:-20])))
