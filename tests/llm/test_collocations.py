"""Phrases against their SQL statement in DuckDB, on given and on hand-made texts."""

from pathlib import Path

import duckdb
import pytest

from chanalytics.llm import collocations
from chanalytics.llm.collocations import find_collocations

SQL = Path(collocations.__file__).with_suffix(".sql").read_text()


def in_duckdb(documents):
    con = duckdb.connect()
    con.register("documents", documents)
    return sorted(con.sql(SQL).fetchall())


def test_given_texts(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    assert sorted(map(tuple, find_collocations(docs).collect())) == in_duckdb(docs.toArrow())


def test_odd_texts(spark):
    rows = ([("en", "New York, new york! NEW YORK new\tyork", "x")] * 12 + [(None, "ab cd ef ab cd ef gh", "x")] * 10
            + [("fr", None, None), ("fr", "", None), (None, " . , \n", None), ("de", "été à la à la à la Ä ä . b", None)] * 5
            + [("en", "new york new york city " * 3000, None), ("es", "uno dos " * 5, "n"), ("es", "uno\x1cdos\xa0tres " * 11, "n")])
    docs = spark.createDataFrame(rows, "lang string, text string, phrase string")
    found = sorted(map(tuple, find_collocations(docs).collect()))
    assert found == in_duckdb(docs.toArrow())
    assert {lang for lang, *_ in found} >= {"en", "und", "es"}


def test_a_crowded_bit_table_changes_nothing(spark, sf_small, monkeypatch):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").where("lang = 'de'")
    expected = sorted(map(tuple, find_collocations(docs).collect()))
    monkeypatch.setattr(collocations, "FILTER_BITS", 64)
    assert sorted(map(tuple, find_collocations(docs).collect())) == expected


@pytest.mark.parametrize("rows", [[], [("en", None)], [("en", "rare words only")]])
def test_nothing_to_find(spark, rows):
    assert find_collocations(spark.createDataFrame(rows, "lang string, text string")).count() == 0


def test_large_counts_stay_exact(spark):
    n = 3_000_000_019
    counts = spark.createDataFrame([("en", "a", n + 1), ("en", "b", n + 2), ("en", "a b", n)], "lang string, phrase string, n long")
    row = collocations._score(counts, 50).first()
    assert row["score"] == 1_000_000 * n * n // ((n + 1) * (n + 2))
