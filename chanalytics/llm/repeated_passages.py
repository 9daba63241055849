"""Remove passages that occur more than once in a corpus, byte for byte.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts elsewhere. A
suffix array by prefix doubling would rank every position; most positions, however,
can be told unique at once, and only the rest need ranks:

1. Every window of ``LENGTH`` bytes has an anchor, the place in it whose short string
   has the smallest hash. Equal windows have equal anchors, so windows whose anchor
   string is unique are unique. Neighbouring windows share anchors and form runs.
2. A run whose whole text occurs again is repeated past the threshold and done.
3. The remaining runs are cut into short pieces, which are settled the same way: the long
   text that all windows of a piece share takes the place of the anchor string.
4. Only the windows left are ranked at full length, and those of equal rank are repeated.

So ranks are taken at growing lengths, and each time what is unique drops out.

Ranks are 64-bit hashes of the text they stand for.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanalytics.llm.storage import discard, stored, stored_alone
from chanalytics.llm.text_arrays import PrefixHashes, slices

LENGTH = 400
ANCHOR = 32
PIECE = 32
_HIGH = np.uint64(0xFFFFFFFF00000000)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, from running minima of blocks of that width."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:len(values) - width + 1], forward[width - 1:len(values)])


def window_runs(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text, first and last window start, anchor, and ranks of anchor and run."""
    text = PrefixHashes(b"".join(texts))
    ends = np.cumsum([len(t) for t in texts])
    if text.size < LENGTH:
        return tuple(np.empty(0, t) for t in (np.int64,) * 4 + (np.uint64,) * 2)
    begin = ends - [len(t) for t in texts]
    short = text.ranks(np.arange(text.size - ANCHOR + 1), ANCHOR)
    least = _sliding_minimum((short & _HIGH) | np.arange(len(short), dtype=np.uint64), LENGTH - ANCHOR + 1)
    anchor = (least & ~_HIGH).astype(np.int64)
    start = np.arange(len(anchor))
    owner = np.searchsorted(ends, start, "right")
    inside = start + LENGTH <= ends[owner]
    start, anchor, owner = start[inside], anchor[inside], owner[inside]
    new = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1]))) if len(start) else start
    first, last = start[new], start[np.append(new[1:], len(start)) - 1] if len(new) else start
    at, owner = anchor[new], owner[new]
    # The place of the anchor belongs to the run's rank: equal runs cover the same windows.
    whole = text.ranks(first, last + LENGTH - first) + (at - first).astype(np.uint64)
    return owner, first - begin[owner], last - begin[owner], at - begin[owner], short[at], whole



def find_runs(docs: DataFrame) -> DataFrame:
    """Every run of windows of every document (step 1)."""
    names = ["doc_id", "first", "last", "anchor", "anchor_rank", "run_rank"]

    def run(batches):
        for batch in batches:
            ids, texts = np.array(batch.column(0)), [t or b"" for t in batch.column(1).to_pylist()]
            for lo, hi in slices(texts):
                owner, *places, short, whole = window_runs(texts[lo:hi])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in (ids[lo:hi][owner], *places, short.view(np.int64), whole.view(np.int64))],
                    names)

    return docs.mapInArrow(run, ", ".join(f"{name} bigint" for name in names))


def _runs_to_settle(runs: DataFrame) -> DataFrame:
    """Per document the runs that are repeated as a whole, and those to look into (step 2).

    Of equal runs one stands for all when others are compared with it.
    """
    spans = runs.groupBy("anchor_rank", "run_rank").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "first")).alias("example"))
    spans = stored(spans, "equal-runs")
    mixed = spans.groupBy("anchor_rank").agg(F.count("*").alias("kinds"), F.min("copies").alias("fewest")).where(
        "kinds > 1 AND fewest = 1").select("anchor_rank", F.lit(True).alias("mixed"))
    wanted = spans.join(mixed, "anchor_rank", "left").where("copies > 1 OR mixed")
    return (runs.join(wanted, ["anchor_rank", "run_rank"])
            .select("doc_id", F.struct("first", "last", "anchor").alias("run"), (F.col("copies") > 1).alias("repeated"),
                    (F.coalesce("mixed", F.lit(False)) & (F.struct("doc_id", "first") == F.col("example"))).alias("open"))
            .groupBy("doc_id").agg(
                F.collect_list(F.when(F.col("repeated"), F.col("run"))).alias("repeated"),
                F.collect_list(F.when(F.col("open"), F.col("run"))).alias("open")))


def _in_texts(table: DataFrame, column: str, schema: str, work) -> DataFrame:
    """Apply ``work(text hashes, runs)`` to each document's runs in ``column``; it returns columns of integers."""
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches):
        for batch in batches:
            for doc_id, text, runs in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                values = runs.values
                places = [np.array(values.field(k)) for k in range(3)]
                found = work(PrefixHashes(text.as_py()), *places)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found[0]), doc_id)), *(pa.array(c) for c in found)], ["doc_id", *names])

    return (table.where(F.size(column) > 0).select("doc_id", "text", column)
            .mapInArrow(run, f"doc_id bigint, {schema}"))


def _pieces(text: PrefixHashes, first, last, anchor):
    """Runs cut into pieces of up to ``PIECE`` windows, ranked by their common and their whole text (step 3).

    Pieces are counted from the anchor, so equal windows lie in equal pieces.
    """
    near, far = (anchor - last) // PIECE, (anchor - first) // PIECE
    count = far - near + 1
    piece = np.repeat(near - np.append(0, np.cumsum(count)[:-1]), count) + np.arange(count.sum())
    first, last, anchor = (np.repeat(c, count) for c in (first, last, anchor))
    latest = anchor - piece * PIECE
    earliest = latest - PIECE + 1
    common = text.ranks(latest, earliest + LENGTH - latest) + piece.astype(np.uint64)
    first, last = np.maximum(first, earliest), np.minimum(last, latest)
    whole = text.ranks(first, last + LENGTH - first) + (anchor - first).astype(np.uint64)
    return first, last, anchor, common.view(np.int64), whole.view(np.int64)


def _window_ranks(text: PrefixHashes, first, last, anchor):
    """Start and full rank of every window of some runs (step 4)."""
    count = last - first + 1
    start = np.repeat(first - np.append(0, np.cumsum(count)[:-1]), count) + np.arange(count.sum())
    return start, text.ranks(start, LENGTH).view(np.int64)


def cut(text: bytes, first: np.ndarray, last: np.ndarray) -> tuple[int, int, bytes]:
    """Remove the windows that start from ``first`` to ``last``: bytes and spans removed, and what is left."""
    change = np.zeros(len(text) + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, last + LENGTH, -1)
    gone = np.cumsum(change[:-1]) > 0
    spans = np.count_nonzero(np.diff(np.append(False, gone).view(np.int8)) == 1)
    return np.count_nonzero(gone), spans, np.frombuffer(text, np.uint8)[~gone].tobytes()


def _cut_texts(found: DataFrame, with_text: bool) -> DataFrame:
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def run(batches):
        for batch in batches:
            rows = []
            for doc_id, text, runs, pieces, starts in zip(*batch.columns):
                text, windows = text.as_py(), np.array(starts.values if starts.is_valid else [], np.int64)
                whole = [part.values for part in (runs, pieces) if part.is_valid]
                first = np.concatenate([*(np.array(part.field(0)) for part in whole), windows])
                last = np.concatenate([*(np.array(part.field(1)) for part in whole), windows])
                removed, spans, kept = cut(text, first, last)
                rows.append((doc_id.as_py(), len(text), removed, spans, hashlib.sha256(kept).hexdigest(),
                             kept if with_text else None))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return found.select("name", "text", "repeated", "repeated_pieces", "starts").mapInArrow(
        run, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")


def remove_repeated(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """Per document ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``kept``.

    Texts are taken as UTF-8, null as empty; passages never reach over documents. What
    is repeated is judged on the input, overlapping occurrences included, so every
    occurrence goes. ``kept`` is what is left, or null for a text that shares nothing
    with others (or always, without ``with_text``). There is a row for every row of
    ``docs``, whether ids repeat or are missing.
    """
    # Each row gets a key of its own, here called doc_id; it is stored, since numbers given anew might differ.
    docs = stored(docs.select(F.monotonically_increasing_id().alias("doc_id"), F.col("doc_id").cast("bigint").alias("name"),
                              F.coalesce("text", F.lit("")).cast("binary").alias("text")), "keyed-texts")
    runs = stored(find_runs(docs.select("doc_id", "text")), "window-runs")
    # Stored by itself, so that the runs are gone before whole texts are shuffled.
    settled = stored_alone(lambda: _runs_to_settle(runs), "settled-runs")
    discard(runs)
    alone = F.col("repeated").isNull()
    # Only texts with runs to settle are carried on; the others are done here.
    texts = stored(docs.join(settled, "doc_id", "left").select(
        "doc_id", "name", F.octet_length("text").cast("bigint").alias("n_bytes"),
        F.when(alone, F.sha2("text", 256)).alias("kept_sha256"), F.when(~alone, F.col("text")).alias("text"),
        "repeated", "open"), "texts-with-runs")
    discard(docs, settled)
    touched = texts.where("text IS NOT NULL")
    pieces = _in_texts(touched, "open", "first bigint, last bigint, anchor bigint, anchor_rank bigint, "
                       "run_rank bigint", _pieces)
    pieces = stored_alone(lambda: _runs_to_settle(stored(pieces, "run-pieces")).select(
        "doc_id", F.col("repeated").alias("repeated_pieces"), F.col("open").alias("open_pieces")), "settled-pieces")
    windows = stored(_in_texts(touched.select("doc_id", "text").join(pieces, "doc_id"), "open_pieces",
                               "start bigint, rank bigint", _window_ranks), "window-ranks")
    again = windows.groupBy("rank").count().where("count > 1").select("rank")
    starts = windows.join(again, "rank").groupBy("doc_id").agg(F.collect_list("start").alias("starts"))
    zero = F.lit(0).cast("bigint")
    return texts.where("text IS NULL").select(
        F.col("name").alias("doc_id"), "n_bytes", zero.alias("n_removed"), zero.alias("n_spans"), "kept_sha256",
        F.lit(None).cast("binary").alias("kept")).union(
        _cut_texts(touched.join(pieces, "doc_id", "left").join(starts, "doc_id", "left"), with_text))
