"""Drop most rows without a partner before a join moves them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits in one bitmap of Spark's bitmap aggregates, and bitmaps in a filter: 8 MB, whatever the number of keys.
BITMAP_BITS = 32768
BITMAPS = 2048


def _hash(keys) -> F.Column:
    return F.pmod(F.xxhash64(*keys), F.lit(BITMAPS * BITMAP_BITS))


def may_match(rows: DataFrame, partners: DataFrame, keys) -> DataFrame:
    """``rows`` less most of those whose key doesn't occur in ``partners``; every row with a partner stays.

    The keys of ``partners`` set bits by their hash, and rows whose bit is not set leave in the
    scan. The table of bits has a fixed size, so it is broadcast however many keys there are; the
    more there are, the more rows pass without a partner. A join must follow.
    """
    keys = list(keys)
    partners = partners.select(_hash(keys).alias("_place"))
    bitmaps = partners.groupBy(F.expr(f"_place div {BITMAP_BITS}").alias("_bitmap")).agg(
        F.bitmap_construct_agg(F.col("_place") % BITMAP_BITS).alias("_bits"))
    placed = rows.withColumn("_place", _hash(keys))
    byte = f"cast(conv(hex(substring(_bits, cast(_place % {BITMAP_BITS} div 8 AS int) + 1, 1)), 16, 10) AS int)"
    is_set = F.expr(f"_bitmap = _place div {BITMAP_BITS} AND shiftright({byte}, cast(_place % 8 AS int)) & 1 = 1")
    # Spark would move the join that follows below an inner join, but not below a semi-join.
    return placed.join(F.broadcast(bitmaps), is_set, "left_semi").select(*rows.columns)
