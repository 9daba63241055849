"""Rows without a partner leave before a join, and none with one does."""
from chanalytics.operators.key_filter import may_match


def test_rows_with_a_partner_stay(spark):
    rows = spark.range(20_000).selectExpr("id", "cast(id % 7 AS string) name", "id % 3 = 0 flag")
    partners = spark.range(0, 20_000, 40).selectExpr("id", "cast(id % 7 AS string) name")
    kept = may_match(rows, partners, ["id", "name"])
    assert kept.columns == rows.columns
    assert kept.join(partners, ["id", "name"], "left_semi").count() == 500
    assert kept.count() < 520 and may_match(rows, partners.limit(0), ["id", "name"]).count() == 0
    assert may_match(rows, rows, ["id"]).count() == 20_000
