"""Joins that stay balanced when one key holds a large share of the rows.

A plain shuffle join sends every row of a key to one task; if one accident key
carries a third of all persons, that task does a third of the work.  The joins
here find the heaviest keys first (an aggregation that Spark combines map-side),
then route the rows of those keys through a broadcast join, which needs no
shuffle of the big side, and everything else through an ordinary shuffle join.
The broadcast side is bounded by construction: at most ``limit`` keys, and the
other table has at most one row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_HEAVY_KEYS = 1000


def _keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def heavy_keys(df: DataFrame, on: str | Sequence[str], limit: int = DEFAULT_HEAVY_KEYS,
               min_rows: int = 2) -> DataFrame:
    """The ``limit`` most frequent non-NULL key values with at least ``min_rows`` rows.

    Any key left out has fewer than ``rows / limit`` rows, because ``limit`` keys at
    least as frequent exist.  The result has at most ``limit`` rows.
    """
    keys = _keys(on)
    present = df.select(*keys)
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    counts = present.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    return (
        counts.where(F.col("_rows") >= min_rows)
        .orderBy(F.col("_rows").desc(), *keys)
        .limit(limit)
        .select(*keys)
    )


def skew_aware_join(
    many: DataFrame,
    one: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    heavy: DataFrame | None = None,
    limit: int = DEFAULT_HEAVY_KEYS,
) -> DataFrame:
    """Equi-join ``many`` (keys may repeat heavily) with ``one`` (at most one row per key).

    ``how`` is ``inner``, ``left_semi`` or ``left_anti``; NULL keys never match.
    ``heavy`` may carry precomputed heavy keys (for example counted on the raw input,
    which bounds the cleaned counts); otherwise they are counted on ``many``.
    """
    keys = _keys(on)
    if how not in ("inner", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    if heavy is None:
        heavy = heavy_keys(many, keys, limit)
    heavy = F.broadcast(heavy.select(*keys).limit(limit))
    many_hot = many.join(heavy, keys, "left_semi")
    many_cold = many.join(heavy, keys, "left_anti")
    if how == "inner":
        one_hot = one.join(heavy, keys, "left_semi")
        hot = many_hot.join(F.broadcast(one_hot), keys, "inner")
        cold = many_cold.join(one, keys, "inner")
    else:
        one_keys = one.select(*keys)
        one_hot = one_keys.join(heavy, keys, "left_semi")
        hot = many_hot.join(F.broadcast(one_hot), keys, how)
        cold = many_cold.join(one_keys, keys, how)
    return hot.unionByName(cold)


def join_with_hint(left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner",
                   hint: str | None = None) -> DataFrame:
    """Equi-join with an optional strategy hint on the right side (``broadcast``, ``merge``,
    ``shuffle_hash``).  Without a hint Spark chooses, and adaptive execution turns a
    shuffle join into a broadcast join only when the measured side is small enough."""
    right = right.hint(hint) if hint else right
    return left.join(right, _keys(on), how)
