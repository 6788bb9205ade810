"""A cleaned store that takes a delivery a year, and takes the same year again when it is corrected.

Every delivery is cleaned and written to new folders below its year; then one line in the
``deliveries`` table makes it the year's current version.  So a delivery replaces all that
was stored of its year, both tables switch at once, and other years' files are never touched.  A run
that fails before its line is written changes nothing that readers see, and can simply be repeated.

Earlier versions stay until someone removes them; :func:`superseded_folders` lists them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from crashlens.functions.rates import exact_percent
from crashlens.operators.profiles import count_rows
from crashlens.plans.cleaning import clean_accidents, clean_persons
from crashlens.plans.facts import KEY, person_outcomes
from crashlens.sources.schemas import CLEAN_ACCIDENTS_SCHEMA, PERSONS
from crashlens.sources.tables import write_tables

STORED_TABLES = {"accidents": CLEAN_ACCIDENTS_SCHEMA, "persons": PERSONS.schema}
DELIVERIES = "year int, delivery string, delivered_at timestamp"


def _folder(store: str, table: str, year: int, delivery: str) -> str:
    return f"{store.rstrip('/')}/{table}/year={year}/delivery={delivery}"


def deliver_year(store: str, year: int, accidents: DataFrame, persons: DataFrame) -> None:
    """Clean a year's raw accidents and persons and make them the year's current version in ``store``.

    A delivery without any rows empties its year.  Deliveries of different years may run at the same time.
    """
    spark, delivery = accidents.sparkSession, uuid.uuid4().hex
    cleaned = {"accidents": clean_accidents(accidents), "persons": clean_persons(persons)}
    write_tables([(df, _folder(store, table, year, delivery), ()) for table, df in cleaned.items()])
    line = spark.createDataFrame([(year, delivery, dt.datetime.now(dt.timezone.utc))], DELIVERIES)
    line.coalesce(1).write.mode("append").parquet(f"{store.rstrip('/')}/deliveries")


def _deliveries(spark: SparkSession, store: str) -> DataFrame:
    """Every delivery, and whether it is the latest of its year."""
    log = spark.read.schema(DELIVERIES).parquet(f"{store.rstrip('/')}/deliveries")
    latest = F.max(F.struct("delivered_at", "delivery")).over(Window.partitionBy("year"))
    return log.withColumn("current", latest["delivery"] == F.col("delivery"))


def read_years(spark: SparkSession, store: str, table: str, years: Sequence[int] | None = None) -> DataFrame:
    """The current version of a stored table with its ``year``; only the folders of ``years`` are read, by default of all."""
    current = _deliveries(spark, store).where("current")
    if years is not None:
        current = current.where(F.col("year").isin(list(years)))
    folders = [_folder(store, table, r["year"], r["delivery"]) for r in current.collect()]
    schema = STORED_TABLES[table]
    with_year = StructType([*schema.fields]).add("year", IntegerType())
    if not folders:
        return spark.createDataFrame([], with_year)
    return spark.read.schema(with_year).option("basePath", f"{store.rstrip('/')}/{table}").parquet(*folders).select(*with_year.names)


def superseded_folders(spark: SparkSession, store: str) -> list[str]:
    """Folders of deliveries that a later one of the same year has replaced."""
    old = _deliveries(spark, store).where("not current").orderBy("delivered_at").collect()
    return [_folder(store, table, r["year"], r["delivery"]) for r in old for table in STORED_TABLES]


def yearly_totals(accidents: DataFrame, persons: DataFrame) -> DataFrame:
    """Accidents, persons and deaths per delivered year, and the change in deaths from the year before.

    Both tables come from :func:`read_years`.  Persons count if their accident is in the same
    year's delivery.  ``killed_change`` is NULL where the calendar year before has no accident.
    """
    outcomes = person_outcomes(persons, by=["year"])
    totals = accidents.select("year", KEY).join(outcomes, ["year", KEY], "left").groupBy("year").agg(
        count_rows().alias("n_accidents"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_persons", "n_killed")])
    # One row per year is left here, so a single task orders them.
    year_before = F.sum("n_killed").over(Window.orderBy("year").rangeBetween(-1, -1))
    return totals.select("*", exact_percent("n_killed", "n_persons").alias("pct_killed"), (F.col("n_killed") - year_before).alias("killed_change"))
