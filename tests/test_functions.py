"""Column expressions on small made-up values."""

import datetime as dt

from chanalytics.functions.keys import surrogate_key
from chanalytics.functions.text import display_name, normalize_handle
from chanalytics.functions.time import day_string, parse_instant


def test_handles_lose_unicode_space_and_leading_at_signs(spark):
    handles = ["@@Name ", " @NAME ", " @Pharma　", "\t@a b\n", "name@x", "@ spaced", "\x85@Vt\x0b"]
    df = spark.createDataFrame([(h,) for h in handles], "h string")
    got = [r[0] for r in df.select(normalize_handle("h")).collect()]
    assert got == ["name", "name", "pharma", "a b", "name@x", " spaced", "vt"]


def test_iso_instants_and_utc_days(spark):
    texts = ["2024-03-15T10:30:00", "2024-03-15T10:30:00+00:00", "2024-03-16T01:30:00+03:00",
             "2024-03-15T23:30:00Z", "2024-03-15T10:30:00.123456-05:00", "not a time", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(parse_instant("t").alias("ts"), day_string(parse_instant("t")).alias("day")).collect()
    assert [r["day"] for r in rows] == ["2024-03-15", "2024-03-15", "2024-03-15", "2024-03-15",
                                        "2024-03-15", None, None]
    assert rows[4]["ts"] == dt.datetime(2024, 3, 15, 15, 30, 0, 123456)


def test_surrogate_key_hashes_text_with_a_null_sentinel(spark):
    import hashlib

    df = spark.createDataFrame([(12, "c"), (None, "c")], "id long, ch string")
    got = [r[0] for r in df.select(surrogate_key("id", "ch")).collect()]
    want = [hashlib.md5(b"12-c").hexdigest(), hashlib.md5(b"_dbt_utils_surrogate_key_null_-c").hexdigest()]
    assert got == want


def test_display_names(spark):
    df = spark.createDataFrame([("cura_mart24",), ("MED__hub",), ("x",)], "n string")
    assert [r[0] for r in df.select(display_name("n")).collect()] == ["Cura Mart24", "Med  Hub", "X"]


def _matches(text, query):
    import re

    # The pattern is the query between two wildcards; a last backslash thus escapes the second one.
    pattern = f"%{query}%"
    parts, i = [], 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\":
            parts.append(re.escape(pattern[i + 1]))
            i += 2
            continue
        parts.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
        i += 1
    return re.fullmatch("".join(parts), text, re.IGNORECASE | re.DOTALL) is not None


def test_a_last_backslash_asks_for_a_percent_sign_at_the_end(spark):
    from pyspark.sql import functions as F

    from chanalytics.plans.reports import like_pattern

    texts = spark.createDataFrame([("now 50%",), ("50\\ off",), ("50% off",)], "text string")
    found = texts.filter(F.col("text").ilike(like_pattern("50\\"))).collect()
    assert [r["text"] for r in found] == ["now 50%"]


def test_search_pattern_matches_the_rule(spark):
    import random

    from pyspark.sql import functions as F

    from chanalytics.plans.reports import like_pattern

    rng = random.Random(17)
    alphabet = ["a", "B", "c", "%", "_", "\\", " ", "\n"]
    pairs = []
    for _ in range(400):
        query = "".join(rng.choice(alphabet) for _ in range(rng.randint(2, 6)))
        text = "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12)))
        pairs.append((text, query))
    df = spark.createDataFrame(pairs, "text string, query string")
    exprs = [F.col("text").ilike(like_pattern(q)).alias(f"m{i}") for i, (_, q) in enumerate(pairs)]
    got = df.select(*exprs).collect()
    for row_index, (text, _) in enumerate(pairs):
        row = got[row_index]
        for i, (_, query) in enumerate(pairs):
            if i % 37 == row_index % 37:
                assert row[f"m{i}"] == _matches(text, query), (text, query)
