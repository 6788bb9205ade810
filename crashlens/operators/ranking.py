"""Rankings, cumulative shares and top-k over aggregated tables.

The windows here have no partition key and therefore run in a single task.  They
are meant for tables already aggregated to a bounded domain (departments, hours,
weekdays), never for raw rows; the per-group variants take a partition key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.rates import exact_percent


def _partitioned(partition_by: Sequence[str]) -> Window:
    return Window.partitionBy(*partition_by) if partition_by else Window.partitionBy()


def rank_desc(df: DataFrame, measure: str, name: str = "rank", partition_by: Sequence[str] = ()) -> DataFrame:
    """Rank by ``measure`` descending: 1 + the number of rows with a larger value (ties share, gaps follow)."""
    w = _partitioned(partition_by).orderBy(F.col(measure).desc())
    return df.withColumn(name, F.rank().over(w).cast("int"))


def cumulative_percent(
    df: DataFrame,
    measure: str,
    tiebreak: Sequence[str],
    name: str = "pct_cumulative",
    decimals: int = 2,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Running share of ``measure`` in the order (measure desc, tiebreak asc NULL last), exactly rounded.

    The last row has 100; every row is NULL when the total is 0.
    """
    order = [F.col(measure).desc()] + [F.col(c).asc_nulls_last() for c in tiebreak]
    running = _partitioned(partition_by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum(measure).over(_partitioned(partition_by))
    return df.withColumn(name, exact_percent(F.sum(measure).over(running), total, decimals))


def until_threshold(df: DataFrame, value: str, order: Sequence[Column], threshold: float) -> DataFrame:
    """Rows in ``order`` up to and including the first whose ``value`` reaches ``threshold``.

    ``value`` must be non-decreasing in that order (a running share); NULL values are never taken.
    """
    w = Window.orderBy(*order)
    previous = F.max(value).over(w.rowsBetween(Window.unboundedPreceding, -1))
    marked = df.withColumn("_previous", previous)
    keep = F.col(value).isNotNull() & (F.col("_previous").isNull() | (F.col("_previous") < threshold))
    return marked.where(keep).drop("_previous")


def ties_at_max(df: DataFrame, partition_by: Sequence[str], measure: str) -> DataFrame:
    """Rows whose ``measure`` equals the largest in their partition (several rows on ties)."""
    top = F.max(measure).over(Window.partitionBy(*partition_by))
    return df.withColumn("_top", top).where(F.col(measure) == F.col("_top")).drop("_top")


def top_n(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows in ``order`` (a bounded, ordered preview)."""
    return df.orderBy(*order).limit(n)
