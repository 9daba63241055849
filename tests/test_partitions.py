"""Tables in hash partitions: what a change writes, what a lookup reads, and stops in between."""

import os

import pytest

from chanalytics.sources import partitions
from chanalytics.sources.partitions import PartitionedTable
from chanalytics.sources.tables import committed_versions
from chanalytics.streaming import jobs as streams
from tests.builders import raw, ts

ROWS = "id long, name string, x int"


@pytest.fixture
def table(spark, tmp_path):
    return PartitionedTable(spark, str(tmp_path / "t"), ("id", "name"), spark.createDataFrame([], ROWS).schema, 8)


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_a_change_writes_the_partitions_of_its_keys_alone(spark, table):
    table.append(spark.createDataFrame([(i, "a", 0) for i in range(100)], ROWS), "v1")
    before, reader = table.folders(), table.read()
    change = spark.createDataFrame([(5, "a", 9)], ROWS)
    touched = table.touched_by(change)
    assert len(touched) == 1 and table.read(touched).count() < 40
    base = table.read(touched)
    table.replace(base.where("id <> 5").unionByName(change), touched, "v2")
    after = table.folders()
    assert [k for k in before if before[k] != after[k]] == touched
    assert _rows(table.read()) == [(i, "a", 9 if i == 5 else 0) for i in range(100)]
    assert _rows(reader) == _rows(table.read(before="v2")) == [(i, "a", 0) for i in range(100)]


def test_many_small_additions_are_merged(spark, table, monkeypatch):
    monkeypatch.setattr(partitions, "MAX_FOLDERS", 2)
    for k in range(5):
        table.append(spark.createDataFrame([(i, "a", k) for i in range(20)], ROWS), f"v{k}")
    assert max(map(len, table.folders().values())) <= 2
    assert _rows(table.read()) == sorted((i, "a", k) for i in range(20) for k in range(5))


def test_a_write_without_its_list_has_no_effect(spark, table):
    table.append(spark.createDataFrame([(1, "a", 1)], ROWS), "v1")
    spark.createDataFrame([(2, "a", 1)], ROWS).write.parquet(os.path.join(table.folder, "data", "v2-stopped"))
    os.makedirs(os.path.join(table.folder, "v2-stopped"))
    assert _rows(table.read()) == [(1, "a", 1)] and not table.has_version("v2")
    assert table.read([]).count() == 0 and _rows(table.read(before="v1")) == []


def _records(spark, ids):
    return spark.createDataFrame(
        [("b/2024-03-01/c.json", k, i, "2024-03-01T10:00:00+00:00") for k, i in enumerate(ids)],
        "source_file string, file_pos int, message_id long, date string").selectExpr(
        "*", "'x' text", "1 views", "0 forwards", "cast(null AS bigint) reply_to_msg_id", "cast(null AS string) from_id",
        "named_struct('has_photo', false, 'local_path', cast(null AS string), 'type', cast(null AS string)) media",
        "'@c' raw_channel", "'2024-03-02T10:00:00+00:00' scraped_at")


def test_a_batch_that_stopped_before_its_keys_were_added_goes_on(spark, tmp_path):
    stored = raw(spark, [{"message_id": 1, "channel_name": "c", "message_date": ts("2024-03-01 10:00:00")}])
    target = str(tmp_path / "appended")
    streams.load_batch(stored, _records(spark, [1, 2, None]), target, 0)
    # The next batch writes its rows and stops; its retry may not insert them again.
    rows = _records(spark, [2, 3])
    committed = streams.known_keys(spark, stored, target)
    original, PartitionedTable.append = PartitionedTable.append, lambda *a: (_ for _ in ()).throw(RuntimeError("stopped"))
    try:
        with pytest.raises(RuntimeError):
            streams.load_batch(stored, rows, target, 1)
    finally:
        PartitionedTable.append = original
    assert not committed.has_version("v000000000001")
    streams.load_batch(stored, rows, target, 1)
    streams.load_batch(stored, _records(spark, [3, 1, 4]), target, 2)
    appended = streams.appended_rows(spark, target, stored.schema).collect()
    assert sorted((r["message_id"] for r in appended), key=str) == [2, 3, 4, None]
    assert _rows(committed.read()) == [(i, "c") for i in range(1, 5)]
    assert len(committed_versions(spark, committed.folder)) == 4
