"""Pack token ids of whole documents into as few sequences of a fixed length as possible.

Only the number of pieces of each length matters for packing, so a table of that size,
the same for any corpus, decides which lengths share a sequence. It is packed in two steps:

1. Reduction: for the longest piece, a set of one or two companions may dominate every
   other choice, because each alternative could be swapped for it without needing more
   sequences. Such sets are fixed for good, as often as their pieces last, and the problem
   shrinks. Martello and Toth describe the rule for single items.
2. The rest is packed best fit: the longest piece first, into the fullest sequence that
   has room for it.

Every piece then finds its place from its length and its number among pieces of that length.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chanalytics.llm.storage import stored
from chanalytics.llm.token_shards import encoder

SEQUENCE_IDS = 1024
END_OF_DOCUMENT = 2
# Bits for the number of a piece among those of its length.
_NUMBER_BITS = 44


class Packing:
    """Sequences for ``counts[n]`` pieces of each length ``n`` below ``len(counts)``, the longest filling a sequence.

    ``slots`` lists runs of places as (length, number of the first piece, pieces in each
    sequence, first sequence, offset in it).
    """

    def __init__(self, counts: np.ndarray):
        self.capacity = len(counts) - 1
        self.left = counts.astype(np.int64).copy()
        self._placed = np.zeros_like(self.left)
        self.slots: list[tuple[int, int, int, int, int]] = []
        self.n_sequences = 0
        while any([self._fix_dominating(length) for length in range(self.capacity, 0, -1) if self.left[length]]):
            pass
        self.n_fixed = self.n_sequences
        self._best_fit()

    def _put(self, length: int, each: int, sequence: int, n_sequences: int, offset: int) -> None:
        """Put ``each`` pieces of a length into each of some sequences."""
        self.slots.append((length, int(self._placed[length]), each, sequence, offset))
        self._placed[length] += each * n_sequences
        self.left[length] -= each * n_sequences

    def _fix_dominating(self, longest: int) -> bool:
        """Fix the set that dominates all others for pieces of length ``longest``, if there is one."""
        room = self.capacity - longest
        others = self.left.copy()
        others[longest] -= 1
        fitting = np.flatnonzero(others[:room + 1])
        if not len(fitting):
            companions = []
        else:
            smallest = np.repeat(fitting[:3], np.minimum(others[fitting[:3]], 3))[:3]
            most = np.searchsorted(np.cumsum(smallest), room, "right")
            first = int(fitting[-1])
            if most == 1 or first == room:
                companions = [first]
            elif most == 2:
                companions = self._best_companions(others, room, first)
            else:
                companions = None
        if companions is None:
            return False
        lengths, each = np.unique([longest, *companions], return_counts=True)
        times, offset = int((self.left[lengths] // each).min()), 0
        for length, n in zip(lengths[::-1].tolist(), each[::-1].tolist()):
            self._put(length, n, self.n_sequences, times, offset)
            offset += n * length
        self.n_sequences += times
        return True

    def _best_companions(self, others: np.ndarray, room: int, first: int) -> list[int] | None:
        """One or two lengths that are as good as any choice of at most two that fit into ``room``."""
        left = others.copy()
        left[first] -= 1
        beside = np.flatnonzero(left[:room - first + 1])
        second = int(beside[-1]) if len(beside) else 0
        # Only two pieces that are both longer than the second one could be better.
        longer = np.flatnonzero(others[:room + 1])
        longer = longer[longer > second]
        best = 0
        if len(longer):
            at = np.searchsorted(longer, np.minimum(longer, room - longer), "right") - 1
            single = (at >= 0) & (longer[at] == longer) & (others[longer] < 2)
            at = at - single
            best = int((longer + longer[at])[at >= 0].max(initial=0))
        if best > first:
            return None
        return [first, second] if second else [first]

    def _best_fit(self) -> None:
        """Pack what is left, the longest first; equal sequences are filled together."""
        open_at: defaultdict[int, list[tuple[int, int]]] = defaultdict(list)
        for length in range(self.capacity, 0, -1):
            for room in [room for room in sorted(open_at) if room >= length] + [self.capacity]:
                waiting = open_at.pop(room, []) if room < self.capacity else []
                while self.left[length]:
                    if room == self.capacity:
                        waiting = [(self.n_sequences, -(-int(self.left[length]) // (room // length)))]
                        self.n_sequences += waiting[0][1]
                    if not waiting:
                        break
                    sequence, n = waiting.pop()
                    each = room // length
                    full = min(n, int(self.left[length]) // each)
                    rest = int(self.left[length]) - full * each if full < n else 0
                    for first, times, pieces in ((sequence, full, each), (sequence + full, 1, rest)):
                        if times and pieces:
                            self._put(length, pieces, first, times, self.capacity - room)
                            open_at[room - pieces * length].append((first, times))
                    used = full + (rest > 0)
                    if used < n:
                        waiting.append((sequence + used, n - used))
                        break
                if waiting:
                    open_at[room] += waiting
            open_at.pop(0, None)


def _pieces(docs: DataFrame, tokenizer_file: str, sequence_ids: int, end_id: int) -> DataFrame:
    """The ids of each document in pieces, numbered per task and length."""
    names = ["doc_id", "piece", "start", "length", "ids", "number"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]

    def run(batches):
        encode, end = encoder(tokenizer_file).encode, np.array([end_id], "<u4").tobytes()
        seen = [0] * (sequence_ids + 1)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "").tobytes() + end
                n_ids = len(ids) // 4
                # What doesn't fill a sequence comes first, so that the other pieces are whole.
                starts = [0, *range((n_ids - 1) % sequence_ids + 1, n_ids, sequence_ids)]
                for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], n_ids])):
                    length = stop - start
                    rows.append((doc_id, piece, start, length, ids[4 * start:4 * stop], seen[length]))
                    seen[length] += 1
            for k in range(0, len(rows), 20_000):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows[k:k + 20_000]), types)], names)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, piece int, start bigint, length bigint, ids binary, number bigint"
    ).withColumn("task", F.spark_partition_id())


def pack_documents(docs: DataFrame, tokenizer_file: str, sequence_ids: int = SEQUENCE_IDS,
                   end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """The token ids of ``docs`` (doc_id, text) in sequences of at most ``sequence_ids``.

    Every document ends with ``end_id``; a null or empty text is that id alone. Only documents
    longer than a sequence are cut. Returns a row per piece: ``doc_id``, ``piece``, ``start`` (ids of
    the document before it), ``length``, ``ids`` (little-endian uint32), ``ids_crc32``, and its place,
    ``sequence_id`` and ``offset``. Rows that share an id, or have none, are packed one by one.
    """
    pieces = stored(_pieces(docs, tokenizer_file, sequence_ids, end_id), "pieces")
    per_task = stored(pieces.groupBy("task", "length").agg(F.count("*").alias("n")), "piece-counts")
    counts = np.zeros(sequence_ids + 1, np.int64)
    for length, n in per_task.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    slots = docs.sparkSession.sparkContext.broadcast(
        np.array(sorted(Packing(counts).slots), np.int64).reshape(-1, 5))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        size, first, each, sequence, offset = slots.value.T
        row = np.searchsorted(size << _NUMBER_BITS | first, length.to_numpy() << _NUMBER_BITS | number.to_numpy(), "right") - 1
        step = number.to_numpy() - first[row]
        return pd.DataFrame({"sequence_id": sequence[row] + step // each[row],
                             "offset": offset[row] + step % each[row] * size[row]})

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return (pieces.withColumn("ids_crc32", F.crc32("ids")).join(before, ["task", "length"])
            .withColumn("place", place("length", F.col("number") + F.col("before")))
            .select("doc_id", "piece", "start", "length", "ids", "ids_crc32", "place.sequence_id", "place.offset"))


def sequences(packed: DataFrame) -> DataFrame:
    """``(sequence_id, ids)``: the pieces of each sequence put together."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids"))
