"""Publishing a delivery's silver and gold tables only if it passes quality checks.

Every delivery is built in a folder of its own, out of readers' sight.  One file added to the table of checks
then says whether it passed.  Readers use the latest delivery that did, so silver and gold change together
or not at all, and a run that fails half-way changes nothing.  The tables of a refused delivery
stay in its folder for inspection; it gets no gold reports.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.plans.audits import referential_integrity
from crashlens.plans.pipeline import gold_build, silver_build
from crashlens.sources.files import path_exists
from crashlens.sources.schemas import SILVER_TABLES
from crashlens.sources.tables import read_parquet, read_silver

# Largest percentage of rows that cleaning may drop, and of cleaned rows that may belong to no accident.
LIMITS = {"dropped": 10.0, "orphans": 5.0}
CHECKS = ("delivery string, checked_at timestamp, check_name string, table_name string, value double, upper_limit double, "
          "passed boolean, published boolean")


@dataclass(frozen=True)
class Published:
    """Where the tables of one published delivery lie."""

    delivery: str
    silver: str
    gold: str


def _tables_of(store: str, delivery: str) -> Published:
    folder = f"{store.rstrip('/')}/deliveries/{delivery}"
    return Published(delivery, f"{folder}/silver", f"{folder}/gold")


def publish_if_sound(spark: SparkSession, raw: dict[str, DataFrame], store: str, limits: Mapping[str, float] = LIMITS) -> DataFrame:
    """Clean the four raw tables, check the result, and publish it with its gold reports if every check passes.

    Returns one row per check: check_name, table_name, value, passed and whether the delivery was published.
    ``dropped`` is the percentage of each table's rows that cleaning dropped, ``orphans`` that of cleaned
    persons, roads and vehicles without a cleaned accident.  A table without rows has no percentage and fails.
    """
    tables = _tables_of(store, uuid.uuid4().hex)
    dropped = silver_build(spark, raw, tables.silver).select(F.lit("dropped").alias("check_name"), "table_name", F.col("pct_dropped").alias("value"))
    silver = {name: read_silver(spark, tables.silver, name) for name in SILVER_TABLES}
    orphans = referential_integrity(silver).select(F.lit("orphans").alias("check_name"), "table_name", F.col("pct_orphan").alias("value"))
    # Seven rows.
    values = [(*row, limits[row["check_name"]]) for row in dropped.unionByName(orphans).collect()]
    passed = [value is not None and value <= limit for *_, value, limit in values]
    if all(passed):
        gold_build(spark, tables.silver, tables.gold)
    now = dt.datetime.now(dt.timezone.utc)
    checks = spark.createDataFrame([(tables.delivery, now, *row, ok, all(passed)) for row, ok in zip(values, passed, strict=True)], CHECKS)
    checks.coalesce(1).write.mode("append").parquet(f"{store.rstrip('/')}/checks")
    return checks.select("check_name", "table_name", "value", "passed", "published")


def read_checks(spark: SparkSession, store: str) -> DataFrame:
    """The checks of all deliveries so far, refused ones included."""
    path, none = f"{store.rstrip('/')}/checks", spark.createDataFrame([], CHECKS)
    return read_parquet(spark, path, none.schema) if path_exists(spark, path) else none


def published_tables(spark: SparkSession, store: str) -> Published | None:
    """The delivery that readers should use now; None if none was ever published.

    Take all tables from one answer: they then belong together, whatever is published meanwhile.
    """
    latest = read_checks(spark, store).where("published").agg(F.max_by("delivery", F.struct("checked_at", "delivery"))).first()[0]
    return _tables_of(store, latest) if latest else None
