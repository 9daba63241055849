"""Exact half-away-from-zero rounding of ratios.

Spark's decimal ``avg`` rounds to extra places before a final ``round``, and
binary doubles round ties unpredictably, so report figures are computed from
exact integer (or exact decimal) numerators and integer denominators:

    round(a / b, k) = sign * floor((2 * |a| * 10^k + |b|) / (2 * |b|)) / 10^k

All arithmetic stays in ``decimal(38, 0)`` and integral division (``div``),
so it is exact and runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scaled_half_up(num, den, places: int, num_scale: int = 0) -> Column:
    """``round(num / den, places)`` as a bigint count of ``10^-places`` units.

    ``num`` is an exact integer, or an exact decimal with ``num_scale``
    fractional digits (for example a sum of ``decimal(10,4)`` scores).
    ``den`` is an integer count. A null or zero denominator gives null.
    """
    n = _col(num)
    if num_scale:
        n = n * F.lit(10 ** num_scale)
    n = n.cast(_WIDE)
    d = (_col(den).cast(_WIDE) * F.lit(10 ** num_scale)).cast(_WIDE)
    top = (F.lit(2) * F.abs(n) * F.lit(10 ** places) + F.abs(d)).cast(_WIDE)
    bottom = (F.lit(2) * F.abs(d)).cast(_WIDE)
    q = F.call_function("div", top, F.when(bottom == 0, F.lit(None)).otherwise(bottom))
    negative = (n < 0) != (d < 0)
    return F.when(negative, -q).otherwise(q)


def ratio_half_up(num, den, places: int, num_scale: int = 0) -> Column:
    """``round(num / den, places)`` half away from zero, as a double."""
    return scaled_half_up(num, den, places, num_scale).cast("double") / F.lit(float(10 ** places))


def ratio_half_up_decimal(num, den, places: int, precision: int = 12,
                          num_scale: int = 0) -> Column:
    """``round(num / den, places)`` half away from zero, as ``decimal(precision, places)``."""
    unit = F.lit(10 ** -places if places else 1).cast(f"decimal({places + 1},{places})")
    exact = scaled_half_up(num, den, places, num_scale).cast(_WIDE) * unit
    return exact.cast(f"decimal({precision},{places})")


def percent_half_up(part, whole, places: int = 1) -> Column:
    """``part / whole * 100`` rounded half-up; 0 when ``whole`` is 0 or null."""
    value = ratio_half_up(_col(part).cast(_WIDE) * F.lit(100), whole, places)
    return F.coalesce(value, F.lit(0.0))
