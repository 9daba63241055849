"""Find passages of benchmark questions and answers in documents.

Texts are compared as words: A-Z lower-cased, ASCII punctuation and white space
between them. A benchmark item is contained where one of its windows of 13
consecutive words occurs; an item with fewer words is one window. All windows
stand in one Aho-Corasick automaton over numbered words, so each text is scanned once.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chanalytics.llm.storage import stored

WINDOW_WORDS = 13
# Characters of benchmark text per automaton, which then takes up to about 150 MB of a worker.
# A larger benchmark is scanned in several blocks.
AUTOMATON_CHARS = 1_000_000

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_PLAIN = bytes(b if _WORD.match(bytes([b]).lower()) else 32 for b in range(256)).lower()


def words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8; null has none."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_PLAIN).split()


def windows(item: list) -> set[tuple]:
    """The item's windows."""
    return {tuple(item[i:i + WINDOW_WORDS]) for i in range(max(1, len(item) - WINDOW_WORDS + 1))} if item else set()


def _blocks(benchmark: DataFrame):
    """The benchmark's items in blocks of at most ``AUTOMATON_CHARS`` (one item at least)."""
    block, size = [], 0
    for item_id, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if block and size + len(text or "") > AUTOMATON_CHARS:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text or "")
    if block:
        yield block


class Windows:
    """The windows of some benchmark items (id, text), to be found in texts."""

    def __init__(self, items):
        import ahocorasick

        self._numbers: dict[bytes, int] = {}
        owners = defaultdict(set)
        for item_id, text in items:
            numbered = [self._numbers.setdefault(word, len(self._numbers) + 1) for word in words(text)]
            for window in windows(numbered):
                owners[window].add(item_id)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE) if owners else None
        for window, ids in owners.items():
            self._automaton.add_word(window, (len(window), sorted(i for i in ids if i is not None)))
        if owners:
            self._automaton.make_automaton()

    def scan(self, text: str | None) -> tuple[int, list[list[int]], set[str]]:
        """Word count, hit words as index runs, and items found in one text."""
        found = words(text)
        if not self._automaton or not found:
            return len(found), [], set()
        runs, items = set(), set()
        for last, (length, owners) in self._automaton.iter(tuple(map(self._numbers.get, found, repeat(0)))):
            runs.add((last + 1 - length, last + 1))
            items.update(owners)
        merged = []
        for first, last in sorted(runs):
            if merged and first <= merged[-1][1]:
                merged[-1][1] = max(last, merged[-1][1])
            else:
                merged.append([first, last])
        return len(found), merged, items


# The windows that this worker process has in use: those of one block of items.
_in_use: dict[str, Windows] = {}


def _windows_of(block: _Block) -> Windows:
    """The windows of a broadcast block, built once per worker."""
    if block.id not in _in_use:
        _in_use.clear()
        _in_use[block.id] = Windows(block.items.value)
    return _in_use[block.id]


def original_spans(text: str, runs: list[list[int]]) -> list[tuple[int, int]]:
    """Code-point spans in ``text`` of runs of words (first, last exclusive)."""
    raw = text.encode("utf-8", "surrogatepass")
    places = [m.span() for m in _WORD.finditer(raw.lower())]
    chars = np.cumsum(np.append(0, (np.frombuffer(raw, np.uint8) & 0xC0) != 0x80))
    return [(int(chars[places[a][0]]), int(chars[places[b - 1][1]])) for a, b in runs]


_RUNS = "array<struct<first: bigint, last: bigint>>"


class _Block(NamedTuple):
    """A block of items on its way to the workers."""

    id: str
    items: Broadcast


def _scanner(block: _Block):
    """A column function that looks for a block's items in texts."""

    @F.arrow_udf(f"struct<n_words: bigint, hit_words: {_RUNS}, hit_spans: {_RUNS}, items: array<string>>")
    def scan(texts: pa.Array) -> pa.Array:
        known, rows = _windows_of(block), []
        for text in texts:
            text = text.as_py()
            n, hits, items = known.scan(text)
            spans = original_spans(text, hits) if hits else []
            rows.append((n, [{"first": a, "last": b} for a, b in hits], [{"first": a, "last": b} for a, b in spans],
                         sorted(items)))
        runs = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
        types = [pa.int64(), runs, runs, pa.list_(pa.string())]
        columns = zip(*rows) if rows else [()] * len(types)
        return pa.StructArray.from_arrays([pa.array(column, kind) for column, kind in zip(columns, types)],
                                          ["n_words", "hit_words", "hit_spans", "items"])

    return scan


def find_passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Per document (its id and text) the benchmark passages it holds.

    Returns a row per row of ``docs``, whether ids repeat or are missing: the id, ``n_words``,
    ``hit_words`` (runs of word numbers, last exclusive), ``hit_spans`` (the same runs as code
    points of the original text) and ``items`` (sorted item ids). Runs found in different blocks
    of a large benchmark may overlap; ``count_hit_words`` counts each word once. An empty
    benchmark finds nothing, and items without an id count as hits but have no name.
    """
    sc = docs.sparkSession.sparkContext
    blocks = _blocks(benchmark)
    rows, n_blocks = docs.select(F.col(id_column).alias("id"), "text"), 0
    for items in chain([next(blocks, [])], blocks):
        if n_blocks:
            # Texts are scanned for one block after the other, so that a worker holds one automaton.
            rows = stored(rows, "scanned-texts")
        rows = rows.withColumn(f"found_{n_blocks}", _scanner(_Block(uuid.uuid4().hex, sc.broadcast(items)))("text"))
        n_blocks += 1
    if n_blocks == 1:
        return rows.select(F.col("id").alias(id_column), "found_0.*")

    def together(name):
        return F.array_sort(F.array_distinct(F.flatten(F.array(*(F.col(f"found_{k}.{name}") for k in range(n_blocks))))))

    return rows.select(F.col("id").alias(id_column), "found_0.n_words",
                       *(together(name).alias(name) for name in ("hit_words", "hit_spans", "items")))


def count_hit_words() -> Column:
    """Words covered by ``hit_words``, whose runs are sorted and may overlap."""
    zero = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("end"))
    return F.aggregate("hit_words", zero, lambda seen, run: F.struct(
        (seen["n"] + F.greatest(F.lit(0), run["last"] - F.greatest(run["first"], seen["end"]))).alias("n"),
        F.greatest(seen["end"], run["last"]).alias("end")), lambda seen: seen["n"])


def is_contaminated(hit_words: Column, n_words: Column) -> Column:
    """At least one hit word, and hit words make up a twentieth of the text or more."""
    return (hit_words > 0) & (20 * hit_words >= n_words)
