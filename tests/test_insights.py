"""Comparisons of posts on a few made-up rows whose results are worked out by hand."""

import datetime as dt
import random
import statistics
from decimal import Decimal

import pytest
from chanalytics.plans import insights, lake_reports
from chanalytics.plans.staging import stage_messages
from tests.builders import LAKE_POSTS, frame, raw, ts


def posts(spark, *rows):
    return stage_messages(raw(spark, [
        {"message_id": k, "channel_name": channel, "message_date": ts(when), "message_text": text, "views": views}
        for k, (channel, when, text, views) in enumerate(rows)]))


def found(df):
    return sorted(tuple(r) for r in df.collect())


def test_rising_terms_need_a_week_before(spark):
    staged = posts(
        spark, ("a", "2024-01-01 00:00:00", "Syrup syrup", 1), ("a", "2024-01-07 23:59:59", "tablet", 1),
        ("b", "2024-01-08 00:00:00", "SYRUP", 1), ("b", "2024-01-09 00:00:00", "syrup cream", 1), ("b", "2024-01-09 00:00:00", "", 1),
        ("b", "2024-01-22 00:00:00", "syrup", 1))
    week = dt.date(2024, 1, 8)
    assert found(insights.rising_terms(staged)) == [
        (week, 1, "cream", 1, 0, Decimal("50.00")), (week, 2, "syrup", 2, 1, Decimal("50.00"))]
    assert found(insights.rising_terms(staged, k=1)) == [(week, 1, "cream", 1, 0, Decimal("50.00"))]


def test_standout_posts_against_plain_medians(spark):
    rng = random.Random(5)
    rows = [(rng.choice("ab"), f"2024-0{rng.randint(1, 3)}-{rng.randint(1, 28):02d} 12:00:00", "",
             int(rng.paretovariate(0.7)) - 1) for _ in range(200)]
    want = []
    for k, (channel, when, _, views) in enumerate(rows):
        day = dt.date.fromisoformat(when[:10])
        before = [v for c, w, _, v in rows if c == channel and 1 <= (day - dt.date.fromisoformat(w[:10])).days <= 7]
        if before and (usual := statistics.median(before)) > 0 and views >= 2.5 * usual:
            want.append((k, usual))
    got = insights.standout_posts(posts(spark, *rows), factor=2.5, days=7)
    assert want and sorted((r["message_id"], r["usual_views"]) for r in got.collect()) == want


def test_copied_posts_name_the_first_channel(spark):
    staged = posts(
        spark, ("b", "2024-01-01 00:00:00", "New offer", 1), ("a", "2024-01-01 00:00:00", "new\noffer", 1),
        ("b", "2024-01-01 06:00:00", "NEWOFFER", 1), ("c", "2024-01-01 01:30:00", "New\tOffer", 1),
        ("c", "2024-01-01 01:30:00", "own text", 1), ("c", "2024-01-02 00:00:00", "\n", 1))
    assert found(insights.copied_posts(staged)) == [("a", "b", 1, 100.0, 0.0), ("a", "c", 1, 50.0, 1.5)]


@pytest.mark.parametrize("text,price", [
    ("cream 1,250.50 birr", 1250.5), ("cream 50ETB, again 50.0 birr", 50.0), ("cream 50 birr or 60 birr", None),
    ("cream x50 birr", None), ("cream 1,,250 birr", None), ("cream .5 birr", None), ("cream 50 birrs", None),
    ("cream 7\n birr", 7.0), ("cream 50 birr 60 usd", 50.0), ("cream birr", None)])
def test_prices_in_texts(spark, text, price):
    got = {r["term"]: r["median_price"] for r in insights.product_prices(posts(spark, ("a", "2024-01-01 00:00:00", text, 1))).collect()}
    assert got.get("cream") == price and "birr" not in got


def test_median_prices_count_repeated_posts(spark):
    rows = [("a", "2024-01-01 00:00:00", f"cream {price} birr", 1) for price in (10, 10, 20, 90)]
    assert found(insights.product_prices(posts(spark, *rows))) == [("cream", "a", 4, 10.0, 15.0, 90.0)]


def test_empty_tables(spark):
    staged = posts(spark)
    for report in (insights.rising_terms, insights.standout_posts, insights.copied_posts, insights.product_prices):
        assert report(staged).count() == 0


def test_reconcile_tells_where_a_post_is_missing_or_differs(spark):
    def record(message_id, text, **more):
        return {"source_file": "2024-01-01/Shop.json", "file_pos": message_id, "message_id": message_id, "text": text,
                "date": "2024-01-01T10:00:00", **more}

    base = {"channel_name": " shop", "message_date": ts("2024-01-01 10:00:00")}
    stored = raw(spark, [
        {**base, "message_id": 1, "message_text": "same", "views": 9}, {**base, "message_id": 2, "message_text": "old", "from_id": "x"},
        {**base, "message_id": 3}, {**base, "message_id": 5, "message_text": "one"}, {**base, "message_id": 5, "message_text": "two"},
        {**base, "message_id": None}, {**base, "channel_name": " ", "message_id": 8}])
    lake = frame(spark, LAKE_POSTS, [
        record(1, "same"), record(2, "new"), record(4, None), record(5, "two"), record(5, "one"), record(5, "three")])
    assert found(lake_reports.reconcile_raw_messages(stored, lake)) == [
        ("shop", 2, "differs", ["from_id", "message_text"], 1, 1), ("shop", 3, "not_in_lake", [], 1, 0),
        ("shop", 4, "not_loaded", [], 0, 1)]
