"""Batch jobs: raw tables to the silver layer, silver to the six gold reports, and both in one run.

Each stage reads what the previous one wrote, so lineage is cut at every layer and
a lost executor only recomputes work since the last written table.  Outputs are
written with Spark's overwrite mode: a rerun replaces them whole.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.plans import reports
from crashlens.plans.cleaning import (
    CLEANING_AUDIT_SQL,
    audit,
    check_accidents_well_formed,
    clean_all,
    rejected_accidents,
    rejected_persons,
)
from crashlens.plans.facts import PERSON_FACTS_CTE, accident_outcomes
from crashlens.session import fresh_folder
from crashlens.sources.schemas import SILVER_TABLES
from crashlens.sources.tables import PUBLISHED_FILES, kept, load_published_files, read_silver, row_counts, write_table, write_tables

GOLD_REPORTS = (
    "severity_by_weather",
    "road_category_profile",
    "department_death_ranking",
    "hourly_profile",
    "weekday_profile",
    "weekday_hour_grid",
)


def silver_build(spark: SparkSession, raw: dict[str, DataFrame], silver: str, strict: bool = False) -> DataFrame:
    """Clean the four raw tables, write them (accidents partitioned by department) and the
    quarantined accident and person rows, and return the cleaning audit.

    With ``strict=True`` a malformed accident value fails the run before anything is written.
    """
    if strict:
        check_accidents_well_formed(raw["accidents"])
    clean = clean_all(raw, strict=strict, few_repeats=True)
    outputs = [(clean[name], f"{silver}/{name}", spec.partition_by) for name, spec in SILVER_TABLES.items()]
    outputs.append((rejected_accidents(raw["accidents"], few_repeats=True), f"{silver}/rejected_accidents", ()))
    outputs.append((rejected_persons(raw["persons"], few_repeats=True), f"{silver}/rejected_persons", ()))
    write_tables(outputs)
    stored = {name: read_silver(spark, silver, name) for name in SILVER_TABLES}
    return audit(raw, stored)


def write_silver_tables(raw: dict[str, DataFrame], silver: str, names: Sequence[str]) -> None:
    """Clean and write only the named tables of the silver layer."""
    clean = clean_all(raw)
    write_tables([(clean[name], f"{silver}/{name}", SILVER_TABLES[name].partition_by) for name in names])


def gold_reports(accidents: DataFrame, persons: DataFrame, roads: DataFrame) -> dict[str, DataFrame]:
    """The six gold reports from cleaned tables.  The rolled-up facts are written once and shared."""
    outcomes = kept(accident_outcomes(accidents, persons, ["dep", "atm", "heure", "date_accident"]), "accident-outcomes")
    return {
        "severity_by_weather": reports.severity_by_weather(outcomes),
        "road_category_profile": reports.road_category_profile(reports.with_roads(outcomes, roads)),
        "department_death_ranking": reports.department_death_ranking(outcomes),
        "hourly_profile": reports.hourly_profile(outcomes),
        "weekday_profile": reports.weekday_profile(outcomes),
        "weekday_hour_grid": reports.weekday_hour_grid(outcomes),
    }


def gold_build(spark: SparkSession, silver: str, gold: str) -> DataFrame:
    """Write the six gold reports from the silver layer; return each report's written row count."""
    tables = {name: read_silver(spark, silver, name) for name in ("accidents", "persons", "roads")}
    built = gold_reports(tables["accidents"], tables["persons"], tables["roads"])
    write_tables([(built[name], f"{gold}/{name}", ()) for name in GOLD_REPORTS])
    written = {name: spark.read.parquet(f"{gold}/{name}") for name in GOLD_REPORTS}
    return row_counts(written, "report", "n_rows")


def batch_run(spark: SparkSession, raw: dict[str, DataFrame], silver: str, gold: str, audit_path: str,
              strict: bool = False) -> DataFrame:
    """Raw tables to silver to gold in one call; writes and returns the cleaning audit."""
    cleaning = silver_build(spark, raw, silver, strict=strict)
    write_table(cleaning, audit_path)
    gold_build(spark, silver, gold)
    return spark.read.parquet(audit_path)


def published_files_run(spark: SparkSession, folder: str, silver: str, gold: str, files: Mapping[str, str] = PUBLISHED_FILES,
                        encoding: str = "ISO-8859-1") -> DataFrame:
    """Published text files to silver and gold in the given folders, replacing what they held.

    Returns one row per table written: layer, table_name, n_rows and n_values (fields that
    are not NULL).  The text is parsed once, into Parquet in the shared working folder.
    """
    loaded = load_published_files(spark, folder, files, encoding)
    bronze = fresh_folder(spark, "bronze")
    write_tables([(df, f"{bronze}/{name}", ()) for name, df in loaded.items()])
    silver_build(spark, {name: spark.read.schema(df.schema).parquet(f"{bronze}/{name}") for name, df in loaded.items()}, silver)
    gold_build(spark, silver, gold)
    written = [("silver", name, read_silver(spark, silver, name)) for name in SILVER_TABLES]
    written += [("gold", name, spark.read.parquet(f"{gold}/{name}")) for name in GOLD_REPORTS]
    return reduce(DataFrame.unionAll, [_size_of(*table) for table in written])


def _size_of(layer: str, name: str, table: DataFrame) -> DataFrame:
    values = reduce(Column.__add__, [F.count(F.col(f"`{c}`")) for c in table.columns])
    return table.agg(F.count(F.lit(1)).alias("n_rows"), values.alias("n_values")).select(
        F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "n_rows", "n_values")


# Reference SQL (DuckDB dialect) over the raw tables registered as views under their names.
SILVER_BUILD_SQL = CLEANING_AUDIT_SQL
BATCH_RUN_SQL = CLEANING_AUDIT_SQL

GOLD_BUILD_SQL = f"""WITH {PERSON_FACTS_CTE},
with_roads AS (SELECT f.*, r.catr FROM person_facts f JOIN clean_roads r ON f.Num_Acc = r.Num_Acc)
SELECT 'severity_by_weather' AS report, (SELECT count(DISTINCT atm) + max(CASE WHEN atm IS NULL THEN 1 ELSE 0 END) FROM person_facts) AS n_rows
UNION ALL SELECT 'road_category_profile', (SELECT count(DISTINCT catr) + max(CASE WHEN catr IS NULL THEN 1 ELSE 0 END) FROM with_roads)
UNION ALL SELECT 'department_death_ranking', (SELECT count(DISTINCT dep) + max(CASE WHEN dep IS NULL THEN 1 ELSE 0 END) FROM person_facts)
UNION ALL SELECT 'hourly_profile', (SELECT count(DISTINCT heure) + max(CASE WHEN heure IS NULL THEN 1 ELSE 0 END) FROM person_facts)
UNION ALL SELECT 'weekday_profile', (SELECT count(*) FROM (SELECT dayofweek(date_accident) FROM person_facts GROUP BY ALL))
UNION ALL SELECT 'weekday_hour_grid', (SELECT count(*) FROM (SELECT dayofweek(date_accident), heure FROM person_facts GROUP BY ALL))"""
