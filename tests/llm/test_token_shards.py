"""Packed token ids: exact round trips, odd white space and order of documents."""

import io
import os
import random

import numpy as np
import pytest

from chanalytics.llm import token_shards as ts
from chanalytics.llm.jobs import tokenizer_file
from chanalytics.llm.storage import new_folder

DOCS = "doc_id long, text string, start string"


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 32])
def test_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001).astype(np.uint32)
    assert (ts.unpack(ts.pack(ids, bits), bits, len(ids)) == ids).all()


def test_ranges_of_a_shard_are_read_alone():
    ids = np.random.default_rng(1).integers(0, 50_000, 3 * ts.BLOCK_IDS + 5).astype(np.uint32)
    stream = io.BytesIO()
    stream.close = lambda: None
    writer = ts.ShardWriter(stream, 17)
    for part in np.array_split(ids, 11):
        writer.add(len(part), part)
    writer.close()
    reader = ts.ShardReader(stream)
    for first, last in ((0, 1), (5, 5), (ts.BLOCK_IDS - 2, ts.BLOCK_IDS + 3), (10, len(ids))):
        assert (reader.ids(first, last) == ids[first:last]).all()
    assert (np.concatenate([part for _, part in reader.documents()]) == ids).all()


def test_chunks_give_the_ids_of_the_whole_text():
    encoder = ts.TextEncoder(tokenizer_file())
    rng = random.Random(3)
    pieces = ["a", "word", "Größe,", "it's", ".", " ", "  ", "\n", "\t", " \n ", "日本", "12", " ", "<|endoftext|>", "x" * 90]
    for _ in range(400):
        text = "".join(rng.choice(pieces) + rng.choice(["", " "]) for _ in range(rng.randint(0, 12)))
        expected = encoder._tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text).tolist() == expected, repr(text)


def test_documents_come_back_in_order(spark):
    docs = spark.createDataFrame([(5, "five words", "x"), (-3, None, "x"), (2, "", "x"), (9, "nine " * 5000, None)], DOCS)
    shards = ts.write_token_shards(docs.repartition(3), tokenizer_file(), new_folder(spark, "ids"))
    rows = sorted(tuple(r) for r in ts.read_token_shards(shards).collect())
    assert [r[0] for r in rows] == [-3, 2, 5, 9]
    assert [r[1] for r in rows] == [0, 1, 2, 2 + rows[2][2]] and rows[0][2] == rows[1][2] == 1
    path = shards.first()["path"]
    assert os.path.exists(path.removeprefix("file:"))


def test_no_documents(spark):
    shards = ts.write_token_shards(spark.createDataFrame([], DOCS), tokenizer_file(), new_folder(spark, "ids"))
    assert ts.read_token_shards(shards).count() == 0
