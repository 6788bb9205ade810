"""Data-quality measurements: duplicates, key conflicts, orphans and multiplicities.

Every operator here aggregates before it shuffles (map-side combine), so a key or
a row repeated very many times costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.rates import exact_percent


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: n_rows, n_distinct_rows (all columns, NULL equal to NULL) and n_extra_copies."""
    parts = []
    for name, df in tables.items():
        versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        parts.append(versions.select(F.lit(name).alias("table_name"), "_copies"))
    counts = _union(parts).groupBy("table_name").agg(
        F.sum("_copies").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows")
    )
    return counts.select(
        "table_name", "n_rows", "n_distinct_rows", (F.col("n_rows") - F.col("n_distinct_rows")).alias("n_extra_copies")
    )


def key_versions(df: DataFrame, key: str, min_rows: int = 2) -> DataFrame:
    """Non-NULL keys occurring in at least ``min_rows`` rows: key, n_rows and n_versions (distinct rows)."""
    versions = df.where(F.col(key).isNotNull()).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = versions.groupBy(key).agg(
        F.sum("_copies").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_versions")
    )
    return per_key.where(F.col("n_rows") >= min_rows)


def multiplicity_distribution(df: DataFrame, key: str, size_name: str, count_name: str) -> DataFrame:
    """How many keys occur exactly k times, for each k that occurs."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias(size_name))
    return per_key.groupBy(size_name).agg(F.count(F.lit(1)).alias(count_name))


def value_counts(df: DataFrame, column: str, count_name: str = "n_rows") -> DataFrame:
    """Rows per value of ``column``, NULL forming its own group."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))


def orphan_audit(children: Mapping[str, DataFrame], parent_keys: DataFrame, key: str) -> DataFrame:
    """Per child table: n_rows, n_orphan_rows, n_orphan_keys and pct_orphan.

    An orphan row's key matches no ``parent_keys`` value.  Each child is first
    reduced to one row per key with its row count, so heavy keys cost nothing extra;
    the join with the parent keys is then one-to-one.
    """
    # Given a number of parts of its own, Spark doesn't merge them into a few large ones, which take much memory to sort.
    n_parts = 2 * int(parent_keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parents = parent_keys.select(key).distinct().repartition(n_parts, key).withColumn("_known", F.lit(True))
    parts = []
    for name, df in children.items():
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).repartition(n_parts, key)
        flagged = per_key.join(parents, key, "left")
        parts.append(
            flagged.select(
                F.lit(name).alias("table_name"),
                "_rows",
                F.when(F.col("_known").isNull(), F.col("_rows")).otherwise(F.lit(0)).alias("_orphan_rows"),
                F.when(F.col("_known").isNull() & F.col(key).isNotNull(), 1).otherwise(0).alias("_orphan_key"),
            )
        )
    names = [(n,) for n in children]
    seed = parent_keys.sparkSession.createDataFrame(names, "table_name string").select(
        "table_name", F.lit(0).cast("long").alias("_rows"), F.lit(0).cast("long").alias("_orphan_rows"),
        F.lit(0).alias("_orphan_key"),
    )
    totals = _union(parts + [seed]).groupBy("table_name").agg(
        F.sum("_rows").cast("long").alias("n_rows"),
        F.sum("_orphan_rows").cast("long").alias("n_orphan_rows"),
        F.sum("_orphan_key").cast("long").alias("n_orphan_keys"),
    )
    return totals.withColumn("pct_orphan", exact_percent("n_orphan_rows", "n_rows"))
