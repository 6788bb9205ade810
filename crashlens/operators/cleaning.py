"""Row-level cleaning operators: required keys, value rules, deduplication and audits.

Deduplication by key is written as an aggregation rather than a window: Spark
combines the rows of each key inside every map task before the shuffle, so a key
holding a large share of all rows costs one row per task instead of one huge
sorted partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.rates import exact_percent
from crashlens.sources.tables import kept

# Up to so many repeated values are sent to all tasks.
MOST_REPEATED = 2_000_000


def require(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows where any of ``columns`` is NULL."""
    cond = None
    for c in columns:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return df.where(cond)


def in_range_or_null(value: Column, low: int, high: int) -> Column:
    """Predicate keeping values in ``[low, high]`` and NULL (an unknown value is not out of range)."""
    return value.isNull() | value.between(low, high)


def one_of(value: Column, allowed: Sequence) -> Column:
    """Predicate keeping only the listed values; NULL is dropped."""
    return F.coalesce(value.isin(list(allowed)), F.lit(False))


def _order_struct(order: Sequence[str], extra: Sequence[str] = ()) -> Column:
    """Struct whose natural ordering is ``order`` ascending with NULL last.

    Each column contributes an is-NULL flag before its value, so a present value
    sorts before a missing one.  Strings compare by UTF-8 bytes, that is by code point.
    """
    fields: list[Column] = []
    for i, c in enumerate(order):
        fields.append(F.col(c).isNull().alias(f"_null{i}"))
        fields.append(F.col(c).alias(f"_v{i}"))
    fields.extend(F.col(c).alias(f"_x{j}") for j, c in enumerate(extra))
    return F.struct(*fields)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per key: the first when ordered by ``order`` (default: all other columns).

    Ordering is ascending, NULL last, text by code point.  Rows tied on ``order`` are
    indistinguishable in it, so any of them may be kept.
    """
    keys = list(keys)
    order = list(order) if order is not None else [c for c in df.columns if c not in keys]
    extra = [c for c in df.columns if c not in keys and c not in order]
    best = df.groupBy(*keys).agg(F.min(_order_struct(order, extra)).alias("_first"))
    out = {c: F.col(c) for c in keys}
    out.update({c: F.col(f"_first._v{i}") for i, c in enumerate(order)})
    out.update({c: F.col(f"_first._x{j}") for j, c in enumerate(extra)})
    return best.select(*[out[c].alias(c) for c in df.columns])


def apart(df: DataFrame, by: Column) -> tuple[DataFrame, DataFrame]:
    """Two parts of ``df``: rows whose value of ``by`` no other row has, and all others.

    To find them, only the values are shuffled, and then neither part is.  Where few rows are repeated, work on
    the second part alone moves far less data than work on the whole table.  ``by`` is never NULL.
    With more than ``MOST_REPEATED`` repeated values, all rows are in the second part.
    """
    marked = df.withColumn("_by", by)
    counts = marked.groupBy("_by").agg(F.count(F.lit(1)).alias("_rows"))
    repeated = kept(counts.where("_rows > 1").select("_by"), "repeated-values")
    if repeated.count() > MOST_REPEATED:
        return df.where(F.lit(False)), df
    single, others = (marked.join(F.broadcast(repeated), "_by", how).select(*df.columns) for how in ("left_anti", "left_semi"))
    return single, others


def _repeated(versions: DataFrame, times: Column, columns: Sequence[str]) -> DataFrame:
    """Each row as many times as ``times`` says."""
    copies = F.explode(F.sequence(F.lit(1), times))
    return versions.where(times > 0).withColumn("_copy", copies).select(*columns)


def beyond_distinct(df: DataFrame) -> DataFrame:
    """The rows that ``distinct`` removes: every copy of a row but one."""
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_rows"))
    return _repeated(versions, F.col("_rows") - 1, df.columns)


def beyond_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The rows that :func:`first_per_key` removes; ``keys`` and ``order`` are all columns, keys not NULL.

    Copies are counted first, so a key with very many equal rows is one row in the join.
    """
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_rows")).withColumn("_place", _order_struct(order))
    first = df.groupBy(*keys).agg(F.min(_order_struct(order)).alias("_first"), F.count(F.lit(1)).alias("_all")).where("_all > 1")
    times = F.col("_rows") - F.col("_place").eqNullSafe(F.col("_first")).cast("long")
    return _repeated(versions.join(first, list(keys)), times, df.columns)


def cleaning_audit(pairs: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Rows before and after cleaning for each named table.

    Columns: table_name, n_raw, n_clean, n_dropped, pct_dropped (exact, half up, 2 decimals;
    NULL for an empty raw table).  All counts come from one distributed job.
    """
    parts = []
    for name, (raw, clean) in pairs.items():
        parts.append(raw.select(F.lit(name).alias("table_name"), F.lit(1).alias("_raw"), F.lit(0).alias("_clean")))
        parts.append(clean.select(F.lit(name).alias("table_name"), F.lit(0).alias("_raw"), F.lit(1).alias("_clean")))
    names = [(n,) for n in pairs]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    # Seed every table with a zero row so that an empty table still gets its line.
    seed = union.sparkSession.createDataFrame(names, "table_name string").select(
        "table_name", F.lit(0).alias("_raw"), F.lit(0).alias("_clean")
    )
    counts = union.unionByName(seed).groupBy("table_name").agg(
        F.sum("_raw").cast("long").alias("n_raw"), F.sum("_clean").cast("long").alias("n_clean")
    )
    return counts.select(
        "table_name",
        "n_raw",
        "n_clean",
        (F.col("n_raw") - F.col("n_clean")).alias("n_dropped"),
        exact_percent(F.col("n_raw") - F.col("n_clean"), "n_raw").alias("pct_dropped"),
    )
