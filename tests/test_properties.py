"""Results do not depend on shuffle partition count, adaptive execution or input row order."""

import pytest
from pyspark.sql import functions as F

from crashlens import runs
from crashlens.plans import reports
from crashlens.plans.cleaning import clean_accidents, clean_persons, clean_roads
from crashlens.plans.facts import accident_outcomes
from crashlens.sources.tables import read_raw
from tests.conftest import tables
from tests.oracle import rows_of

JOBS = [runs.severity_by_weather, runs.department_death_ranking, runs.clean_accidents, runs.person_facts,
        runs.rejected_accidents, runs.road_category_profile]


@pytest.fixture(scope="module")
def expected(spark):
    return {job.__name__: sorted(rows_of(job(spark, tables("odd")))) for job in JOBS}


@pytest.mark.parametrize("partitions,adaptive", [("1", "false"), ("3", "true"), ("13", "false")])
def test_partition_count_and_adaptive_execution(spark, expected, partitions, adaptive):
    old = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        for job in JOBS:
            assert sorted(rows_of(job(spark, tables("odd")))) == expected[job.__name__], job.__name__
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old[0])
        spark.conf.set("spark.sql.adaptive.enabled", old[1])


def test_input_row_order(spark):
    raw_acc = read_raw(spark, tables("odd"), "accidents")
    raw_roads = read_raw(spark, tables("odd"), "roads")
    raw_persons = read_raw(spark, tables("odd"), "persons")
    shuffled = {
        "acc": raw_acc.orderBy(F.rand(5)).repartition(7),
        "roads": raw_roads.orderBy(F.rand(6)).repartition(5),
        "persons": raw_persons.orderBy(F.rand(7)).repartition(9),
    }
    assert sorted(rows_of(clean_accidents(shuffled["acc"]))) == sorted(rows_of(clean_accidents(raw_acc)))
    assert sorted(rows_of(clean_roads(shuffled["roads"]))) == sorted(rows_of(clean_roads(raw_roads)))
    got = reports.department_death_ranking(
        accident_outcomes(clean_accidents(shuffled["acc"]), clean_persons(shuffled["persons"])))
    want = reports.department_death_ranking(accident_outcomes(clean_accidents(raw_acc), clean_persons(raw_persons)))
    assert rows_of(got) == rows_of(want)


def test_group_counts_add_up_and_shares_end_at_100(spark):
    facts = runs.person_facts(spark, tables("odd"))
    n = facts.count()
    for job in (runs.severity_by_weather, runs.hourly_profile, runs.weekday_profile, runs.monthly_profile):
        assert job(spark, tables("odd")).agg(F.sum("n_persons")).first()[0] == n
    ranking = runs.department_death_ranking(spark, tables("odd")).collect()
    assert ranking[-1]["pct_cumulative"] == 100.0 or all(r["pct_cumulative"] is None for r in ranking)


def test_dedupe_is_idempotent(spark):
    once = clean_accidents(read_raw(spark, tables("odd"), "accidents"))
    twice = clean_accidents(once.drop("heure", "date_accident").withColumns({
        "lat": F.col("lat").cast("string"), "long": F.col("long").cast("string")}))
    assert once.count() == twice.count()


def test_ansi_mode_does_not_change_results(spark, expected):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        for job in JOBS:
            assert sorted(rows_of(job(spark, tables("odd")))) == expected[job.__name__], job.__name__
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
