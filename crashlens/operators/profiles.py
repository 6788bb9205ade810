"""Grouped profiles built from additive measures.

A profile is computed in two steps.  :func:`rollup` reduces detail rows to counts
and sums at some grain (for example one row per accident); :func:`combine` adds
those partial results up at a coarser grain.  Because every measure is additive,
the rolled-up rows give exactly the same answer as the detail rows, and the
expensive shuffle moves one partial row per key and task instead of every row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_rows() -> Column:
    return F.count(F.lit(1))


def count_where(predicate: Column) -> Column:
    """Rows where ``predicate`` is true; a NULL predicate counts as false."""
    return F.count_if(F.coalesce(predicate, F.lit(False)))


def rollup(df: DataFrame, keys: Sequence[str | Column], measures: Mapping[str, Column]) -> DataFrame:
    """Group by ``keys`` and compute the named aggregate ``measures``."""
    return df.groupBy(*keys).agg(*[m.alias(name) for name, m in measures.items()])


def combine(df: DataFrame, keys: Sequence[str | Column], measures: Sequence[str],
            weighted: Mapping[str, Column] | None = None) -> DataFrame:
    """Sum additive ``measures`` (integer counts or sums) by ``keys``.

    ``weighted`` adds further named sums of expressions over the rolled-up rows, such
    as a row attribute times its person count.
    """
    aggs = [F.sum(m).cast("long").alias(m) for m in measures]
    aggs += [F.sum(expr).cast("long").alias(name) for name, expr in (weighted or {}).items()]
    return df.groupBy(*keys).agg(*aggs)
