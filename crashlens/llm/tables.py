"""Reading corpus tables and cutting lineage through written tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.session import fresh_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the shared working folder and return the written table.

    Later steps read the files, so nothing is recomputed and losing an executor
    costs only the tasks it was running.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, label)
    schema = df.schema
    df.write.parquet(path)
    return spark.read.schema(schema).parquet(path)


BROADCAST_BYTES = 32_000_000


def broadcast_if_small(df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Mark a stored table for a broadcast join if its measured size allows it.

    ``row_bytes`` is the size of a row, or an expression for it.  A larger table is
    returned as it is, and Spark shuffles both sides of the join.
    """
    size = df.agg(F.sum(row_bytes if isinstance(row_bytes, Column) else F.lit(row_bytes))).first()[0] or 0
    return F.broadcast(df) if size <= BROADCAST_BYTES else df
