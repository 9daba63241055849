"""Operators that compare texts across a corpus, against brute force on small rows."""

import hashlib
import os
import random
from collections import Counter

import pytest

from chanalytics.llm import mixing, near_duplicates, repeated_passages
from chanalytics.llm.components import components
from chanalytics.llm.near_duplicates import duplicate_classes
from chanalytics.llm.storage import stored
from chanalytics.session import checkpoint_dir

DOCS = "doc_id long, text string, lang string, bands string, copies string"


def documents(spark, rows, lang="en"):
    return spark.createDataFrame([(i, t, lang, "x", "y") for i, t in rows], DOCS)


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n))


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 160)} | {i: 200 for i in range(200, 203)}
    assert got == expected
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_copies_with_small_edits_share_a_class(spark):
    rng = random.Random(2)
    originals = [prose(rng, 300) for _ in range(12)]
    rows, truth = [], {}
    for k, text in enumerate(originals):
        for copy in range(k + 1):
            words = text.split()
            for _ in range(min(copy, 4)):
                words[rng.randrange(300)] = "changed"
            truth[len(rows)] = k
            rows.append((len(rows), " ".join(words)))
    odd = [None, "", "...", "one two", "One, two!", "?!", "x " * 4000, "x " * 4000]
    rows += [(1000 + i, t) for i, t in enumerate(odd)] + [(None, originals[0])]
    got = [tuple(r) for r in duplicate_classes(documents(spark, rows)).collect()]
    assert len(got) == len(rows)
    classes = dict(got)
    first = {}
    for doc, group in truth.items():
        first.setdefault(group, doc)
        assert classes[doc] == first[group]
    assert [classes[1000 + i] for i in range(8)] == [1000, 1000, 1002, 1003, 1003, 1005, 1006, 1006]
    assert classes[None] == 0


@pytest.mark.parametrize("group_texts", [1024, 50])
def test_copies_among_texts_with_the_same_boilerplate_are_found(spark, monkeypatch, group_texts):
    monkeypatch.setattr(near_duplicates, "GROUP_TEXTS", group_texts)
    rng = random.Random(8)
    boilerplate = prose(rng, 270)
    own = [[f"own{k}x{i}" for i in range(9)] for k in range(600)]
    # Every third text has a copy with other words at its end; different texts are under 0.8 alike.
    copies = {600 + k: k * 3 for k in range(200)}
    texts = [" ".join([boilerplate, *words]) for words in own]
    texts += [" ".join([boilerplate, *own[k][:-2], f"new{k}", f"end{k}"]) for k in copies.values()]
    got = dict(tuple(r) for r in duplicate_classes(documents(spark, enumerate(texts))).collect())
    assert got == {k: copies.get(k, k) for k in range(800)}


def test_no_documents_have_no_classes(spark):
    assert duplicate_classes(documents(spark, [])).count() == 0


def _expected_cut(texts):
    length = repeated_passages.LENGTH
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    for text in texts:
        gone = set()
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone.update(range(i, i + length))
        spans = sum(i - 1 not in gone for i in gone)
        kept = bytes(b for i, b in enumerate(text) if i not in gone)
        yield len(text), len(gone), spans, hashlib.sha256(kept).hexdigest(), kept


def test_repeated_passages_match_a_search_of_every_window(spark):
    rng = random.Random(4)
    shared = [prose(rng, 120), "é" * 150 + prose(rng, 60), "ab" * 400, "z" * 500]
    texts = [None, "", "short", "ab" * 199 + "a", shared[3], shared[0], shared[0]]
    for _ in range(40):
        parts = [rng.choice([prose(rng, rng.randint(1, 60)), (s := rng.choice(shared))[rng.randint(0, 99):len(s) - rng.randint(0, 99)]])
                 for _ in range(rng.randint(1, 4))]
        texts.append("".join(parts))
    docs = documents(spark, [(i * 3, t) for i, t in enumerate(texts)])
    got = {r["doc_id"]: r for r in repeated_passages.remove_repeated(docs.repartition(3)).collect()}
    raw = [(t or "").encode() for t in texts]
    for i, (n, removed, spans, digest, kept) in enumerate(_expected_cut(raw)):
        row = got[i * 3]
        assert (row["n_bytes"], row["n_removed"], row["n_spans"], row["kept_sha256"]) == (n, removed, spans, digest), i
        assert row["kept"] is None and not removed or bytes(row["kept"]) == kept


def test_rows_with_repeated_or_missing_ids_keep_their_passages(spark):
    rng = random.Random(9)
    shared = prose(rng, 150)
    rows = [(7, shared + " one"), (7, "two " + shared), (None, shared), (None, prose(rng, 90)), (7, None), (8, "z " * 60_000)]
    got = Counter((r["doc_id"], r["n_bytes"], r["kept_sha256"]) for r in repeated_passages.remove_repeated(documents(spark, rows)).collect())
    texts = [(t or "").encode() for _, t in rows]
    assert got == Counter((i, n, digest) for (i, _), (n, _, _, digest, _) in zip(rows, _expected_cut(texts)))


def test_runs_are_deleted_before_texts_are_joined(spark, monkeypatch):
    folder = checkpoint_dir(spark).removeprefix("file:")
    before, there = set(os.listdir(folder)), {}

    def spy(df, name):
        there[name] = {"-".join(made.split("-")[:2]) for made in set(os.listdir(folder)) - before}
        return stored(df, name)

    monkeypatch.setattr(repeated_passages, "stored", spy)
    shared = prose(random.Random(5), 150)
    docs = documents(spark, [(1, shared + " one"), (2, "two " + shared), (3, "three")])
    assert repeated_passages.remove_repeated(docs).where("n_removed > 0").count() == 2
    assert there["texts-with-runs"] == {"keyed-texts", "settled-runs"}
    assert there["window-ranks"] == {"texts-with", "settled-pieces"}


def test_no_documents_repeat_nothing(spark):
    assert repeated_passages.remove_repeated(documents(spark, [])).count() == 0


def test_languages_meet_their_shares(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    targets = {"en": 0.4, "fr": 0.3, "de": 0.2, "es": 0.1}
    mixed = mixing.mix(docs, targets).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert len(mixed) == docs.count() and min(r["rate"] for r in mixed) >= 0
    guessed = sum(list(targets)[max(range(4), key=lambda k: r["membership"][k])] == r["lang"] for r in mixed)
    assert guessed >= 0.97 * len(mixed)
    total = sum(r["n_words"] for r in mixed)
    for k, share in enumerate(targets.values()):
        words = sum(r["n_words"] * r["rate"] * r["membership"][k] for r in mixed)
        assert words / total == pytest.approx(share, abs=0.003)


def test_mixing_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "the cat and the dog"), (3, "and"), (None, "the")]
    mixed = {r["doc_id"]: r for r in mixing.mix(documents(spark, rows), {"en": 1.0, "xx": 1.0}).collect()}
    assert mixed[1]["n_words"] == mixed[2]["n_words"] == 0 and mixed[3]["n_words"] == 6 and len(mixed) == 4
    assert mixing.mix(documents(spark, []), {"en": 1.0}).count() == 0
