"""Packed sequences: every piece once, without gaps, in as few sequences as possible."""

import random
import zlib

import numpy as np
import pytest

from chanalytics.llm.jobs import tokenizer_file
from chanalytics.llm.packing import Packing, pack_documents, sequences
from chanalytics.llm.token_shards import encoder

DOCS = "doc_id long, text string, length string, sequence_id string"


def fewest(items, capacity):
    """The fewest sequences, by trying every assignment."""
    items, best = sorted(items, reverse=True), len(items)

    def go(i, rooms):
        nonlocal best
        if i == len(items):
            best = min(best, len(rooms))
        elif len(rooms) < best:
            for room in set(rooms):
                if room >= items[i]:
                    rest = list(rooms)
                    rest.remove(room)
                    go(i + 1, rest + [room - items[i]])
            go(i + 1, rooms + [capacity - items[i]])

    go(0, [])
    return best


def filled(packing, counts):
    """Lengths and offsets in each sequence."""
    found, slots = {}, sorted(packing.slots)
    for slot, after in zip(slots, slots[1:] + [None]):
        length, first, each, sequence, offset = slot
        for step in range((after[1] if after and after[0] == length else int(counts[length])) - first):
            found.setdefault(sequence + step // each, []).append((offset + step % each * length, length))
    return found


def test_small_problems_are_packed_as_well_as_possible():
    rng = random.Random(1)
    for _ in range(300):
        capacity = rng.choice([10, 16, 23])
        items = [rng.randint(rng.choice([1, capacity // 5]), capacity) for _ in range(rng.randint(0, 8))]
        counts = np.bincount(np.array(items, int), minlength=capacity + 1)
        packing = Packing(counts)
        found = filled(packing, counts)
        assert sorted(found) == list(range(packing.n_sequences))
        assert sorted(length for pieces in found.values() for _, length in pieces) == sorted(items)
        for pieces in found.values():
            at = 0
            for offset, length in sorted(pieces):
                assert offset == at
                at += length
            assert at <= capacity
        assert packing.n_sequences == fewest(items, capacity), items


def test_work_does_not_grow_with_the_number_of_pieces():
    counts = np.random.default_rng(0).integers(0, 10**9, 1025)
    counts[0] = 0
    packing = Packing(counts)
    assert len(packing.slots) < 20_000 and packing.n_fixed > 0
    assert packing.n_sequences < 1.01 * (counts * np.arange(1025)).sum() / 1024


@pytest.mark.parametrize("sequence_ids", [8, 1024])
def test_documents_come_back_from_their_sequences(spark, sequence_ids):
    rows = [(1, "one two three four", "x", None), (2, None, None, "y"), (2, "", None, "y"), (None, "no id", None, None),
            (5, "a long text, " * 900, None, None), (5, "a long text, " * 900, None, None)]
    packed = pack_documents(spark.createDataFrame(rows, DOCS).repartition(3), tokenizer_file(), sequence_ids)
    pieces = packed.collect()
    whole = {row["sequence_id"]: row["ids"] for row in sequences(packed).collect()}
    assert sum(map(len, whole.values())) == 4 * sum(p["length"] for p in pieces)
    for p in pieces:
        assert whole[p["sequence_id"]][4 * p["offset"]:4 * (p["offset"] + p["length"])] == p["ids"]
        assert len(p["ids"]) == 4 * p["length"] <= 4 * sequence_ids and zlib.crc32(p["ids"]) == p["ids_crc32"]
        assert p["piece"] == 0 or p["length"] == sequence_ids
    encode = encoder(tokenizer_file()).encode
    expected = sorted(np.append(encode(text or ""), 2).astype("<u4").tobytes() for _, text, *_ in rows)
    texts, parts = [], sorted((p for p in pieces if p["doc_id"] != 5), key=lambda p: (str(p["doc_id"]), p["start"]))
    for p in parts:
        if p["piece"] == 0:
            texts.append(b"")
        texts[-1] += p["ids"]
    if sequence_ids == 1024:
        assert sorted(texts) == [ids for ids in expected if len(ids) < 4096]
    long = {p["start"]: p["ids"] for p in pieces if p["doc_id"] == 5}
    assert b"".join(long[start] for start in sorted(long)) == expected[-1] or b"".join(
        long[start] for start in sorted(long)) in expected


def test_no_documents(spark):
    packed = pack_documents(spark.createDataFrame([], DOCS), tokenizer_file())
    assert packed.count() == 0 and sequences(packed).count() == 0
