"""Near-duplicate documents by weighted min-hashing.

A text is the weighted set of its runs of five words. A run weighs its number of
occurrences times the mean inverse document frequency of its words. Consistent
weighted sampling gives each text samples that two texts share with the probability
of their weighted Jaccard similarity; texts that share all samples of a band meet in
a bucket. Any two texts of a bucket that other links don't join already are compared by
their true weighted Jaccard similarity, in groups of bounded size. So a large class of
copies costs work for each text, and only texts outside of it are compared with all others.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanalytics.llm.components import components
from chanalytics.llm.storage import frugal, stored
from chanalytics.llm.text_arrays import SLICE_BYTES, Words, mix, slices

RUN_WORDS = 5
SIMILARITY = 0.8
BANDS, SAMPLES_PER_BAND = 10, 3
# Texts and bytes of text in a group, of which one or two are compared at a time.
GROUP_TEXTS, GROUP_BYTES = 1024, 1 << 22
# About so many texts of a large bucket stand in each of its groups and join their classes.
LEADERS = 16
# Entries of the tables that one comparison works on at a time.
TABLE_ENTRIES = 1 << 22
# Words are counted in this many hashed places, a table of fixed size whatever the corpus.
FREQUENCY_PLACES = 1 << 16

_BYTES = np.arange(256)
_WORD_BYTES = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)

# Draws of the sampling's random variables, looked up by 12 hash bits each.
_draws = np.random.default_rng(7)
_STEP = _draws.gamma(2.0, 1.0, 4096).astype(np.float32)
_LOG_SCALE = np.log(_draws.gamma(2.0, 1.0, 4096)).astype(np.float32)
_SHIFT = _draws.uniform(0.0, 1.0, 4096).astype(np.float32)
_SAMPLERS = _draws.integers(1, 1 << 63, BANDS * SAMPLES_PER_BAND, np.uint64) | np.uint64(1)


def _lower(texts) -> list[bytes]:
    return [(t or b"").lower() for t in texts]


def _places(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(48)).astype(np.int64)


def word_frequencies(docs: DataFrame) -> np.ndarray:
    """In how many documents words of each hashed place occur; the last entry counts documents."""

    def run(batches):
        counts = np.zeros(FREQUENCY_PLACES + 1, np.int64)
        for batch in batches:
            texts = _lower(batch.column(0).to_pylist())
            counts[-1] += len(texts)
            for first, last in slices(texts):
                w = Words(texts[first:last], _WORD_BYTES)
                seen = np.unique(w.owner * FREQUENCY_PLACES + _places(w.hashes()))
                counts[:-1] += np.bincount(seen % FREQUENCY_PLACES, minlength=FREQUENCY_PLACES)
        place = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(counts[place])], ["place", "n"])

    with frugal(docs.sparkSession):
        rows = (docs.select(F.col("text").cast("binary")).mapInArrow(run, "place bigint, n bigint")
                .groupBy("place").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(FREQUENCY_PLACES + 1, np.int64)
    for row in rows:
        counts[row["place"]] = row["n"]
    return counts


def run_weights(counts: np.ndarray) -> np.ndarray:
    """Inverse document frequency of each hashed place, at least 1."""
    return (1.0 + np.log((counts[-1] + 1.0) / (np.minimum(counts[:-1], counts[-1]) + 1.0))).astype(np.float32)


def _sorted_runs(texts: list[bytes], idf: np.ndarray) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All word runs of lower-case texts by text and hash: words, owner, hash, mean idf, and where a new run begins."""
    w = Words(texts, _WORD_BYTES)
    hashes = w.hashes()
    runs, first = w.runs(hashes, RUN_WORDS)
    if not len(runs):
        return w, np.empty(0, np.int64), runs, np.empty(0, np.float32), np.empty(0, np.int64)
    total = np.append(0.0, np.cumsum(idf[_places(hashes)], dtype=np.float64))
    mean = ((total[first + RUN_WORDS] - total[first]) / RUN_WORDS).astype(np.float32)
    owner = w.owner[first]
    order = np.lexsort((runs, owner))
    runs, owner, mean = runs[order], owner[order], mean[order]
    new = np.append(True, (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1]))
    return w, owner, runs, mean, np.flatnonzero(new)


def weighted_runs(texts: list[bytes], idf: np.ndarray) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct word runs of lower-case texts: words, then owner, hash and weight of each run."""
    w, owner, runs, mean, at = _sorted_runs(texts, idf)
    return w, owner[at], runs[at], mean[at] * np.diff(np.append(at, len(runs)))


def band_keys(owner: np.ndarray, runs: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts that have runs, and one row of ``BANDS`` bucket keys for each."""
    start = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
    size = np.diff(np.append(start, len(owner)))
    log_weight = np.log(weight)
    keys = np.zeros((len(start), BANDS), np.uint64)
    for k, sampler in enumerate(_SAMPLERS):
        bits = runs * sampler
        step = _STEP[bits >> np.uint64(52)]
        shift = _SHIFT[(bits >> np.uint64(40)) & np.uint64(4095)]
        level = np.floor(log_weight / step + shift)
        rank = _LOG_SCALE[(bits >> np.uint64(28)) & np.uint64(4095)] - step * (level - shift + 1)
        least = np.flatnonzero(rank == np.repeat(np.minimum.reduceat(rank, start), size))
        # Of equal ranks the first run counts; runs are sorted, so equal texts agree.
        chosen = least[np.searchsorted(least, start)]
        sample = mix(runs[chosen] + level[chosen].astype(np.int64).astype(np.uint64))
        band = k // SAMPLES_PER_BAND
        keys[:, band] = mix(keys[:, band] + sample)
    return owner[start], keys


def sketch(docs: DataFrame, idf) -> DataFrame:
    """Per document its bytes, a digest of its words and its bucket keys (none under five words)."""

    def run(batches):
        for batch in batches:
            raw = batch.column(1).to_pylist()
            texts = _lower(raw)
            digests, bands = [], [None] * len(texts)
            for first, last in slices(texts):
                w, owner, runs, weight = weighted_runs(texts[first:last], idf.value)
                if len(runs):
                    for text, row in zip(*band_keys(owner, runs, weight)):
                        bands[first + text] = row.view(np.int64)
                plain = np.where(w.is_word, w.data, 32).astype(np.uint8).tobytes()
                for k in range(w.n_texts):
                    own = b" ".join(plain[w.text_start[k]:w.text_start[k + 1] - 1].split())
                    digests.append(hashlib.md5(own or b"\0" + (raw[first + k] or b"")).digest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t) for t in texts], pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_bytes", "words_digest", "bands"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "doc_id bigint, n_bytes bigint, words_digest binary, bands array<bigint>")


def shared_buckets(texts: DataFrame) -> DataFrame:
    """``(bucket, text_id, n_bytes, size, bytes)`` for every bucket with several texts.

    ``size`` and ``bytes`` are those of the whole bucket. Of buckets with the same texts only one is listed.
    """
    keys = F.transform("bands", lambda key, i: F.xxhash64(i, key))
    members = texts.select("text_id", "n_bytes", F.explode(keys).alias("bucket"))
    sizes = members.groupBy("bucket").agg(
        F.count("*").alias("size"), F.sum("n_bytes").alias("bytes"), F.bit_xor(F.xxhash64("text_id")).alias("who"))
    distinct = sizes.where("size > 1").groupBy("size", "bytes", "who").agg(F.min("bucket").alias("bucket")).drop("who")
    return stored(members.join(distinct, "bucket"), "shared-buckets")


def near_texts(owner: np.ndarray, keys: np.ndarray, weight: np.ndarray, n_texts: int, threshold: float) -> np.ndarray:
    """For every two of ``n_texts`` texts whether their weighted Jaccard similarity reaches ``threshold``.

    A text is a set of keys, which weigh the same in all texts.
    """
    total = np.bincount(owner, weight, n_texts)
    order = np.argsort(keys, kind="stable")
    keys, owner, weight = keys[order], owner[order], weight[order]
    start = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    count = np.diff(np.append(start, len(keys)))
    # Keys that the same texts hold count as one key with their weight together.
    holders = np.add.reduceat(mix(np.arange(1, n_texts + 1, dtype=np.uint64))[owner], start)
    start, count, holders = start[count > 1], count[count > 1], holders[count > 1]
    _, example, which = np.unique(holders, return_index=True, return_inverse=True)
    together = np.bincount(which, weight[start], len(example))
    start, count = start[example], count[example]
    both = np.zeros((n_texts, n_texts))
    width = max(1, TABLE_ENTRIES // n_texts)
    for k in range(0, len(start), width):
        first, times = start[k:k + width], count[k:k + width]
        column = np.repeat(np.arange(len(first)), times)
        place = np.arange(times.sum()) + np.repeat(first - np.cumsum(times) + times, times)
        holds = np.zeros((n_texts, len(first)))
        holds[owner[place], column] = 1
        both += (holds * together[k:k + width]) @ holds.T
    return both >= threshold * np.maximum(total[:, None] + total - both, 1e-9)


def spanning_links(near: np.ndarray) -> list[tuple[int, int]]:
    """Links (first text, other text) that join all texts which ``near`` joins, directly or through others."""
    links, waiting = [], np.ones(len(near), bool)
    for first in range(len(near)):
        reached = np.array([first]) if waiting[first] else []
        waiting[first] = False
        while len(reached):
            reached = np.flatnonzero(near[reached].any(axis=0) & waiting)
            waiting[reached] = False
            links += [(first, other) for other in reached.tolist()]
    return links


def _links(groups: DataFrame, texts: DataFrame, idf, threshold: float) -> DataFrame:
    """Compare all texts of each group (group, text_id); returns links (a, b) that join the similar ones."""

    def compare(rows):
        names, ids, raw = zip(*rows)
        parts = []
        for first, last in slices(raw):
            _, owner, runs, mean, at = _sorted_runs(_lower(raw[first:last]), idf.value)
            # Each further occurrence of a run in a text is a key of its own.
            again = np.arange(len(runs)) - np.repeat(at, np.diff(np.append(at, len(runs))))
            parts.append((owner + first, mix(runs + mix(again.astype(np.uint64))), mean))
        owner, keys, weight = map(np.concatenate, zip(*parts))
        edges = [0, *(k for k in range(1, len(names)) if names[k] != names[k - 1]), len(names)]
        places = np.searchsorted(owner, edges)
        found = []
        for first, last, lo, hi in zip(edges, edges[1:], places, places[1:]):
            if hi > lo:
                near = near_texts(owner[lo:hi] - first, keys[lo:hi], weight[lo:hi], last - first, threshold)
                found += [(ids[first + a], ids[first + b]) for a, b in spanning_links(near)]
        a, b = zip(*found) if found else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    def run(batches):
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if size > SLICE_BYTES and row[0] != rows[-1][0]:
                    yield compare(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[2])
        if rows:
            yield compare(rows)

    return stored(groups.join(texts, "text_id").select("group", "text_id", "text").repartition("group")
                  .sortWithinPartitions("group").mapInArrow(run, "a bigint, b bigint"), "similar-texts")


def _n_groups(size, n_bytes):
    """Groups to deal ``size`` texts into."""
    return F.least(size, F.greatest(F.ceil(size / GROUP_TEXTS), F.ceil(n_bytes / GROUP_BYTES))).cast("bigint")


def verified_links(shared: DataFrame, docs: DataFrame, idf, threshold: float = SIMILARITY) -> DataFrame:
    """Links (a, b) that join all texts of a bucket whose weighted Jaccard similarity reaches ``threshold``.

    A small bucket is one group, compared completely. A large one is dealt into groups, and
    some leaders stand in all of them, so that its largest class comes together. Then
    every text outside that class is compared with all texts of the bucket.
    """
    # The number of needed ids grows with the corpus, so they are never broadcast.
    needed = shared.select("text_id").distinct()
    texts = stored(docs.select(F.col("doc_id").alias("text_id"), F.col("text").cast("binary").alias("text"))
                   .join(needed.hint("merge"), "text_id").dropDuplicates(["text_id"]), "candidate-texts")
    draw = F.xxhash64("bucket", "text_id")
    dealt = shared.withColumn("n_groups", _n_groups(F.col("size"), F.col("bytes")))
    leads = (F.col("n_groups") > 1) & (F.pmod(F.xxhash64("text_id", "bucket"), F.col("size")) < LEADERS)
    numbers = F.when(leads, F.sequence(F.lit(0).cast("bigint"), F.col("n_groups") - 1)).otherwise(
        F.array(F.pmod(draw, F.col("n_groups"))))
    links = _links(dealt.select("text_id", "bucket", F.explode(numbers).alias("number")).select(
        "text_id", F.xxhash64("bucket", "number").alias("group")), texts, idf, threshold)
    large = dealt.where("n_groups > 1").select("bucket", "text_id", "n_bytes")
    if large.isEmpty():
        return links

    classes = components(links)
    large = stored(large.join(classes, large["text_id"] == classes["node"], "left").select(
        "bucket", "text_id", "n_bytes", F.coalesce("component", "text_id").alias("class")), "large-buckets")
    sizes = (large.groupBy("bucket", "class").agg(F.count("*").alias("n"), F.sum("n_bytes").alias("bytes"))
             .groupBy("bucket").agg(F.max(F.struct("n", "bytes", "class")).alias("main"), F.sum("n").alias("n"),
                                    F.sum("bytes").alias("bytes")).where("n > main.n")
             .select("bucket", F.col("main.class").alias("main"),
                     _n_groups(F.col("n") - F.col("main.n"), F.col("bytes") - F.col("main.bytes")).alias("n_others"),
                     _n_groups(F.col("main.n"), F.col("main.bytes")).alias("n_main")))
    # The other texts have the first numbers; two groups meet unless both are of the main class.
    number = F.when(F.col("class") == F.col("main"), F.col("n_others") + F.pmod(draw, F.col("n_main"))).otherwise(
        F.pmod(draw, F.col("n_others")))
    meets = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n_others") + F.col("n_main") - 1)).alias("other")
    pairs = (large.join(sizes, "bucket").select("bucket", "text_id", "n_others", number.alias("number"), meets)
             .where("number <> other AND least(number, other) < n_others"))
    return links.union(_links(pairs.select("text_id", F.xxhash64(
        "bucket", F.least("number", "other"), F.greatest("number", "other")).alias("group")), texts, idf, threshold))


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """``(doc_id, class_id)`` per document; ``class_id`` is the smallest id of its near-duplicates.

    Texts with the same words are duplicates whatever their length; texts without
    any word (null counts as empty) only if they are equal. A document without an id
    has no class of its own: it gets the class of its text, or null.
    """
    idf = docs.sparkSession.sparkContext.broadcast(run_weights(word_frequencies(docs)))
    sketched = stored(sketch(docs, idf), "sketches")
    texts = sketched.groupBy("words_digest").agg(
        F.min("doc_id").alias("text_id"), F.max("n_bytes").alias("n_bytes"), F.first("bands").alias("bands"))
    links = verified_links(shared_buckets(texts.where("text_id IS NOT NULL")), docs, idf)
    classes = components(links)
    named = texts.join(classes, texts["text_id"] == classes["node"], "left").select(
        "words_digest", F.coalesce("component", "text_id").alias("class_id"))
    return sketched.select("doc_id", "words_digest").join(named, "words_digest").select("doc_id", "class_id")
