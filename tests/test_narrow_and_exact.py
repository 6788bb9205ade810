"""Narrow scans, exact rates on large counts, delimited text and replaced output."""

import decimal
import random

import pytest
from pyspark.sql import functions as F

from crashlens import runs
from crashlens.functions.rates import exact_percent
from crashlens.operators.cleaning import beyond_first, first_per_key
from crashlens.sources import RAW_TABLES, read_delimited, write_table
from crashlens.sources.tables import export_shards, read_raw
from tests.conftest import tables


def scanned_columns(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return {c.split(":")[0] for part in plan.split("ReadSchema: struct<")[1:] for c in part.split(">")[0].split(",")}


@pytest.mark.parametrize("job", [runs.severity_by_weather, runs.person_facts, runs.accidents_by_department, runs.severity_by_obstacle])
def test_reports_leave_unused_columns_unread(spark, job):
    read = scanned_columns(job(spark, tables("sf0.001")))
    assert "grav" in read
    assert not read & {"adr", "lat", "long", "secu2", "secu3", "locp", "actp", "etatp", "trajet", "motor"}


def test_percent_of_very_large_counts(spark):
    rng = random.Random(4)
    pairs = [(rng.randrange(n), n) for n in (rng.randrange(10**12, 10**13) for _ in range(2000))]
    got = spark.createDataFrame(pairs, "a long, b long").select("a", "b", exact_percent("a", "b").alias("p")).collect()
    cent = decimal.Decimal("0.01")
    for r in got:
        exact = (decimal.Decimal(r["a"]) * 100 / decimal.Decimal(r["b"])).quantize(cent, decimal.ROUND_HALF_UP)
        assert r["p"] == float(exact)


def test_written_accidents_read_back_equal(spark, workdir):
    raw = read_raw(spark, tables("sf0.001"), "accidents").withColumn("adr", F.concat(F.lit(' Rue "A; B" '), F.col("Accident_Id").cast("string")))
    (raw.write.option("header", True).option("sep", ";").option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(f"{workdir}/accidents"))
    back = read_delimited(spark, f"{workdir}/accidents", RAW_TABLES["accidents"], encoding="UTF-8")
    assert back.exceptAll(raw).count() == raw.exceptAll(back).count() == 0


def test_export_keeps_blanks(spark, workdir):
    export_shards(spark.createDataFrame([(" a ",), ('say "b", c',)], "t string"), f"{workdir}/shards", 2)
    back = spark.read.schema("t string").option("header", True).option("escape", '"').csv(f"{workdir}/shards")
    assert {r["t"] for r in back.collect()} == {" a ", 'say "b", c'}


def test_rerun_leaves_no_old_partition(spark, workdir):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for dep in ("01", "02"):
            write_table(spark.createDataFrame([(1, dep)], "n int, dep string"), f"{workdir}/t", ["dep"])
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [r["dep"] for r in spark.read.schema("n int, dep string").parquet(f"{workdir}/t").collect()] == ["02"]


def test_kept_and_removed_rows_make_up_the_input(spark):
    rng = random.Random(6)
    rows = [(rng.randrange(8), rng.choice([None, 1, 2]), rng.choice([None, "x", "y"])) for _ in range(300)]
    df = spark.createDataFrame(rows, "k int, a int, b string")
    both = first_per_key(df, ["k"]).unionByName(beyond_first(df, ["k"], ["a", "b"]))
    assert both.count() == len(rows) and both.exceptAll(df).count() == 0


def test_road_side_gives_the_same_rows_for_every_bound(spark):
    wide, none = (runs.department_road_counts_broadcast(spark, tables("sf0.001"), bound) for bound in (10**9, 0))
    assert "BroadcastHashJoin" in wide._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in none._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(str, wide.collect())) == sorted(map(str, none.collect()))
