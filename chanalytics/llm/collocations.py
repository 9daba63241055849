"""Word phrases that occur together more often than their parts suggest.

Phrases are mined length by length from relations of occurrences. An occurrence is the
place of a word and the phrase that begins there; places run on within a piece of text
and leave one out between pieces. For each length:

1. the occurrences are stored, one row per document, sorted by place;
2. phrases are grouped and counted, and the frequent ones kept;
3. occurrences of frequent phrases (a semi-join) are merged with those at the next place,
   which gives the phrases of the next length.

A phrase is never more frequent than its parts, so nothing frequent is lost on the way.
The semi-join asks a bit table of fixed size, whatever the number of phrases. It may let
through a few infrequent ones; they fall out when the next length is counted.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chanalytics.llm.storage import discard, stored

NO_LANGUAGE = "und"
# Places of the semi-join's bit table (8 MB); a larger table lets fewer infrequent phrases through.
FILTER_BITS = 1 << 26

# Parts in which the phrases of a language are ranked before its best ones meet.
RANKING_PARTS = 32
# Occurrences that a task works on at a time; a longer text is taken whole.
SLICE_OCCURRENCES = 1 << 18

_MARK = b"."
_PLAIN = bytes(ord(_MARK) if chr(b) in ".,;:!?\n\v\f\r" else 32 if b == 9 else b for b in range(256)).lower()
# The places of a document are int32 numbers in one value.
_OCCURRENCES = "lang string, places binary, phrases array<string>"


def words(text: bytes) -> list[bytes]:
    """The words of a text, with ``.`` between pieces."""
    # Only spaces are left to split at; the other ASCII white space ends pieces.
    return text.translate(_PLAIN).replace(_MARK, b" . ").split()


def _slices(batch: pa.RecordBatch, sizes: np.ndarray):
    """Parts of a batch that hold about ``SLICE_OCCURRENCES`` by the given sizes of its rows."""
    part = np.cumsum(sizes) // SLICE_OCCURRENCES
    edges = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1), len(sizes)]
    for first, last in zip(edges, edges[1:]):
        yield batch.slice(first, last - first)


def _relation(lang: pa.Array, owner: np.ndarray, place: np.ndarray, phrase: pa.Array) -> pa.RecordBatch:
    """One row per document that has occurrences."""
    start = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])) if len(owner) else owner
    ends = np.append(start, len(owner)).astype(np.int32)
    places = pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(4 * ends), pa.py_buffer(place.astype(np.int32))])
    return pa.RecordBatch.from_arrays(
        [lang.take(pa.array(owner[start])), places, pa.ListArray.from_arrays(pa.array(ends), phrase)],
        ["lang", "places", "phrases"])


def word_occurrences(docs: DataFrame) -> DataFrame:
    """The words of ``docs`` (lang, text) as occurrences."""

    def run(batches):
        for batch in batches:
            # About six bytes make a word.
            for part in _slices(batch, np.asarray(pc.binary_length(batch.column(1))) // 6):
                found = [words(text.as_py()) for text in part.column(1)]
                count = np.array([len(f) for f in found], np.int64)
                tokens = pa.array([word for text in found for word in text], pa.binary()).cast(pa.string())
                owner = np.repeat(np.arange(len(found)), count)
                place = np.arange(len(tokens)) - np.repeat(np.cumsum(count) - count, count)
                is_word = pc.not_equal(tokens, _MARK.decode())
                kept = np.asarray(is_word)
                yield _relation(part.column(0), owner[kept], place[kept], tokens.filter(is_word))

    return docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"),
                       F.coalesce("text", F.lit("")).cast("binary").alias("text")).mapInArrow(run, _OCCURRENCES)


def count_phrases(occurrences: DataFrame, min_count: int) -> DataFrame:
    """``(lang, phrase, n)`` of phrases that occur at least ``min_count`` times."""
    return (occurrences.select("lang", F.explode("phrases").alias("phrase"))
            .groupBy("lang", "phrase").agg(F.count("*").alias("n")).where(F.col("n") >= min_count))


def _bit_table(phrases: DataFrame) -> np.ndarray:
    """A bit for the hash of each phrase; at most ``FILTER_BITS / 64`` rows come to the driver."""
    place = F.pmod(F.xxhash64("phrase"), F.lit(FILTER_BITS))
    rows = phrases.groupBy(F.shiftright(place, 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(pmod(xxhash64(phrase), 64) AS int))")).alias("bits")).toArrow()
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[np.asarray(rows["at"])] = np.asarray(rows["bits"])
    return table.view(np.uint8)


def _may_be_frequent(phrases: pa.Array, bits: np.ndarray) -> np.ndarray:
    """For each of some phrases whether its bit is set."""
    place = np.array([xxhash.xxh64_intdigest(phrase, 42) for phrase in phrases.cast(pa.binary()).to_pylist()],
                     np.uint64).astype(np.int64) & (8 * len(bits) - 1)
    return (bits[place >> 3] >> (place & 7)) & 1 == 1


def longer_phrases(occurrences: DataFrame, frequent: DataFrame) -> DataFrame:
    """Occurrences of phrases one word longer, both of whose parts are among the ``frequent`` phrases."""
    bits = occurrences.sparkSession.sparkContext.broadcast(_bit_table(frequent))

    def extend(part):
        phrases = part.column(2).flatten().dictionary_encode()
        distinct, which = phrases.dictionary, np.asarray(phrases.indices)
        owner = np.repeat(np.arange(len(part)), np.asarray(part.column(2).value_lengths()))
        place = np.frombuffer(b"".join(part.column(1).to_pylist()), np.int32)
        kept = _may_be_frequent(distinct, bits.value)[which]
        owner, place, which = owner[kept], place[kept], which[kept]
        # Both sides are sorted, so the occurrence at the next place can only be the next row.
        meets = np.flatnonzero((owner[1:] == owner[:-1]) & (place[1:] == place[:-1] + 1))
        last_words = pc.replace_substring_regex(distinct, r"(?s)^.* ", "")
        joined = pc.binary_join_element_wise(
            distinct.take(pa.array(which[meets])), last_words.take(pa.array(which[meets + 1])), " ")
        return _relation(part.column(0), owner[meets], place[meets], joined)

    def run(batches):
        for batch in batches:
            for part in _slices(batch, np.asarray(batch.column(2).value_lengths())):
                yield extend(part)

    return occurrences.mapInArrow(run, _OCCURRENCES)


def find_collocations(docs: DataFrame, max_words: int = 3, min_count: int = 10, covered_percent: int = 50,
                      top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``max_words`` words of each language (``lang``; null is ``und``).

    A phrase that occurs ``a`` times and is cut into parts that occur ``l`` and ``r`` times scores
    ``floor(1000000 * a * a / (l * r))``; its weakest cut counts. Phrases that a longer one with
    ``covered_percent`` of their occurrences contains are left out. ``n`` counts the language's
    words. Null texts count as empty, and a text counts as often as it stands in ``docs``.
    """
    occurrences = stored(word_occurrences(docs), "word-occurrences")
    totals = stored(occurrences.groupBy("lang").agg(F.sum(F.octet_length("places") / 4).cast("bigint").alias("total")), "word-totals")
    counts = stored(count_phrases(occurrences, min_count), "phrase-counts")
    by_length = [counts]
    for _ in range(2, max_words + 1):
        longer = stored(longer_phrases(occurrences, counts), "phrase-occurrences")
        discard(occurrences)
        occurrences, counts = longer, stored(count_phrases(longer, min_count), "phrase-counts")
        by_length.append(counts)
    discard(occurrences)
    every = by_length[0]
    for counts in by_length[1:]:
        every = every.union(counts)
    scored = _score(every, covered_percent)
    # A language's phrases are dealt into parts first, so that no task ranks all of them.
    order = F.desc("score"), F.desc("a"), F.col("phrase")
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS))
    leading = scored.withColumn("part", part).withColumn("place", F.row_number().over(
        Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("place") <= top)
    ranked = leading.join(totals, "lang").withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return ranked.where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def _score(counts: DataFrame, covered_percent: int) -> DataFrame:
    """Phrases of several words with their weakest cut, less those that longer ones cover."""
    listed = F.split("phrase", " ")
    phrases = counts.where(F.contains("phrase", F.lit(" "))).select("lang", "phrase", F.col("n").alias("a"), listed.alias("words"))
    n_words = F.size("words")
    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), n_words - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("words", 1, F.col("k")), " ").alias("first"),
        F.array_join(F.slice("words", F.col("k") + 1, n_words), " ").alias("rest"))
    scored = (cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
              .join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
              .withColumn("score", F.expr("(1000000BD * a * a) div (cast(l AS decimal(19, 0)) * r)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    # Every shorter phrase of several words inside a longer one, at any place.
    inner = phrases.where("size(words) > 2").select("lang", "a", F.explode(F.expr(
        "flatten(transform(sequence(2, size(words) - 1), m -> transform(sequence(1, size(words) - m + 1), "
        "at -> array_join(slice(words, at, m), ' '))))")).alias("phrase"))
    covers = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    return (scored.join(covers, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a")))
            .select("lang", "phrase", "a", "cut.score", "cut.l", "cut.r"))
