"""Rearranged texts: units, cuts and forms against a plain restatement, and exact round trips."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from chanalytics.llm import fill_in_middle
from chanalytics.llm.jobs import fill_in_middle_texts

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * k:8 * k + 8], 16) for k in range(4))
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h4 % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_odd_texts_are_cut_and_restored(spark):
    rng = random.Random(5)
    pieces = ["a", "wörd", " ", "  ", "\n", "\t", "\x0b", "\x1c", "\xa0", "日本", "<", "<P", "P>", "<M>", "😀", "<S"]
    rows = [(k, "".join(rng.choices(pieces, k=rng.randint(0, 9))), None, "x") for k in range(300)]
    rows += [(None, "no id but a text", "f", "o"), (None, None, "f", "o"), (7, "same id", "f", "o"), (7, "same id", "f", "o"),
             (8, " \n ", None, None), (-3, "less than nothing", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, output string")
    found = fill_in_middle.transform(docs)
    restored = found.select("*", fill_in_middle.restore(F.col("output"), F.col("form")).alias("restored")).collect()
    key = lambda row: tuple(map(str, row))
    assert sorted(map(tuple, found.collect()), key=key) == sorted(((i, *expected(i, t)) for i, t, *_ in rows), key=key)
    assert sorted(r["restored"] for r in restored) == sorted(t or "" for _, t, *_ in rows)
    assert {r["form"] for r in restored} == {"plain", "spm", "psm"}


def test_very_long_texts_take_several_matches(monkeypatch):
    text = "word and  more\n" * (fill_in_middle.UNITS_PER_MATCH // 2) + " "
    assert fill_in_middle.unit_ends(text) == [m.end() for m in UNIT.finditer(text)]


def test_no_documents(spark):
    assert fill_in_middle.transform(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_whole_table(spark, sf_small):
    for row in fill_in_middle_texts(spark, sf_small).where("output_sha256 = restored_sha256").groupBy("form").count().collect():
        assert (row["form"] == "plain") == (row["count"] > 300)
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    for row in fill_in_middle_texts(spark, sf_small).collect():
        text = texts[row["doc_id"]] or ""
        assert row["restored_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert row["output_sha256"] == hashlib.sha256(expected(row["doc_id"], text)[4].encode()).hexdigest()
