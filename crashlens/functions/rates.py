"""Exactly rounded ratios, percentages and means.

Rounding ``k / n * 100`` in binary floating point is unstable at exact ties
(23/160 is 14.375 %, which a double rounds down).  These expressions round
half away from zero on integers instead, so the result is the decimal value
a person would write down, independent of engine or platform.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _long(c: ColumnOrName) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("long")


def _floor_div(a: Column, b: Column) -> Column:
    """Floor division of a non-negative long by a positive long, in whole numbers."""
    return F.call_function("div", a, b)


def exact_ratio(numerator: ColumnOrName, denominator: ColumnOrName, decimals: int = 2,
                factor: int = 1) -> Column:
    """``factor * numerator / denominator`` rounded half away from zero to ``decimals``.

    Both inputs are integers (counts or integer sums).  The result is NULL when the
    denominator is 0 or NULL.
    """
    num, den = _long(numerator), _long(denominator)
    scale = 10 ** decimals
    magnitude = _floor_div(F.abs(num) * (2 * factor * scale) + den, den * 2)
    return F.when(den > 0, F.signum(num) * magnitude / scale)


def exact_percent(numerator: ColumnOrName, denominator: ColumnOrName, decimals: int = 2) -> Column:
    """Percentage ``100 * numerator / denominator`` rounded half up to ``decimals`` (23/160 -> 14.38)."""
    return exact_ratio(numerator, denominator, decimals, factor=100)


def exact_mean(total: ColumnOrName, count: ColumnOrName, decimals: int = 1) -> Column:
    """Mean ``total / count`` of integer values, rounded half up to ``decimals``; NULL if count is 0."""
    return exact_ratio(total, count, decimals, factor=1)
