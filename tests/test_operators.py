"""Operators against brute-force versions on small rows built here."""

import random
from decimal import ROUND_HALF_UP, Decimal


from chanalytics.functions.rounding import ratio_half_up, ratio_half_up_decimal
from chanalytics.operators.sketches import approx_distinct, heavy_hitters
from chanalytics.plans import marts, staging
from tests.builders import raw, ts


def _half_up(a, b, k):
    return (Decimal(a) / Decimal(b)).quantize(Decimal(1).scaleb(-k), rounding=ROUND_HALF_UP)


def test_ratio_rounding_is_exact_half_up(spark):
    rng = random.Random(3)
    pairs = [(1249, 24981), (201, 200), (-5, 2), (5, -2), (0, 7), (1, 8), (-1, 8), (25, 1000)]
    pairs += [(rng.randint(-10**12, 10**12), rng.randint(1, 10**6)) for _ in range(200)]
    df = spark.createDataFrame(pairs, "a long, b long")
    for k in (1, 2, 3):
        got = df.select("a", "b", ratio_half_up("a", "b", k).alias("d"),
                        ratio_half_up_decimal("a", "b", k, 38).alias("x")).collect()
        for r in got:
            want = _half_up(r["a"], r["b"], k)
            assert r["x"] == want, (r, want)
            assert r["d"] == float(want)
    zero = spark.createDataFrame([(3, 0)], "a long, b long").select(ratio_half_up("a", "b", 1)).first()[0]
    assert zero is None


def test_calendar_is_contiguous_and_bounded(spark):
    staged = staging.stage_messages(raw(spark, [
        {"message_id": 1, "channel_name": "c", "message_date": ts("2024-02-27 10:00:00")},
        {"message_id": 2, "channel_name": "c", "message_date": ts("2024-03-02 10:00:00")},
    ]))
    days = [r["full_date"] for r in marts.dim_dates(staged).orderBy("full_date").collect()]
    assert str(days[0]) == "2024-02-26" and str(days[-1]) == "2024-04-01"
    assert all((b - a).days == 1 for a, b in zip(days, days[1:]))
    assert len(days) <= marts.calendar_max_rows()


def test_heavy_hitters_bounds_on_a_skewed_stream(spark):
    rng = random.Random(11)
    # One item holds a third of all rows; the rest follow a long tail.
    items = ["hot"] * 3000 + [f"w{int(rng.paretovariate(1.2))}" for _ in range(6000)]
    rng.shuffle(items)
    df = spark.createDataFrame([(x,) for x in items], "item string").repartition(6)
    eps = 0.01
    est = {r["item"]: r["est_count"] for r in heavy_hitters(df, "item", eps).collect()}
    n = len(items)
    exact = {}
    for x in items:
        exact[x] = exact.get(x, 0) + 1
    assert all(exact[t] <= e <= exact[t] + eps * n and exact[t] > eps * n for t, e in est.items())
    assert all(t in est for t, c in exact.items() if c > 2 * eps * n)


def test_approx_distinct_is_close(spark):
    rows = [("a", f"t{i}") for i in range(5000)] + [("b", f"t{i % 37}") for i in range(2000)]
    out = {r["g"]: r["distinct_count"] for r in
           approx_distinct(spark.createDataFrame(rows, "g string, t string"), "g", "t").collect()}
    assert abs(out["a"] - 5000) / 5000 < 0.05 and abs(out["b"] - 37) / 37 < 0.05


def test_weighted_heavy_hitters_equal_unweighted_bounds(spark):
    rng = random.Random(13)
    items = ["hot"] * 2000 + [f"w{int(rng.paretovariate(1.1))}" for _ in range(5000)]
    exact = {}
    for x in items:
        exact[x] = exact.get(x, 0) + 1
    weighted = spark.createDataFrame(list(exact.items()), "item string, n long").repartition(4)
    eps, n = 0.01, len(items)
    est = {r["item"]: r["est_count"] for r in heavy_hitters(weighted, "item", eps, weight="n").collect()}
    assert all(exact[t] <= e <= exact[t] + eps * n and exact[t] > eps * n for t, e in est.items())
    assert all(t in est for t, c in exact.items() if c > 2 * eps * n)
