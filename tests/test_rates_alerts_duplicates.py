"""Rate intervals, death alerts and double entries against direct computations.  All rows are made up."""

import datetime as dt
import itertools
import math
import random
import re
from fractions import Fraction

import numpy as np
from pyspark.sql import functions as F

from crashlens import runs
from crashlens.plans.alerts import department_death_alerts
from crashlens.plans.double_entries import probable_duplicates
from crashlens.plans.intervals import fatality_rate_intervals
from tests.conftest import tables

DAY = dt.date(2022, 1, 1)


def after(days):
    return DAY + dt.timedelta(days=days)


OUTCOMES = "Num_Acc long, atm int, dep string, heure int, date_accident date, n_persons long, n_killed long"
ROADS = "Num_Acc long, catr int"


def test_intervals_match_direct_resampling(spark):
    rng = random.Random(3)
    rows = [(i, 1 if i % 3 else 2, None, i % 2, after(0), n := rng.choice([1, 2, 2, 5, 40]), rng.choice([0, 0, 0, 1, n])) for i in range(300)]
    rows.append((999, 7, "", None, None, 4, 1))
    found = fatality_rate_intervals(spark.createDataFrame(rows, OUTCOMES), spark.createDataFrame([(i, 3) for i in range(50)] + [(50, None)], ROADS))
    table = {(r["factor"], r["level"]): r for r in found.collect()}
    assert set(table) == {("atm", "1"), ("atm", "2"), ("atm", "7"), ("dep", None), ("dep", ""), ("heure", "0"), ("heure", "1"), ("heure", None),
                          ("weekday", "7"), ("weekday", None), ("catr", "3"), ("catr", None)}
    draws = np.random.default_rng(1)
    for key, members in {("atm", "2"): [r for r in rows if r[1] == 2], ("catr", "3"): rows[:50], ("dep", None): rows[:300]}.items():
        n, k = np.array([r[5] for r in members]), np.array([r[6] for r in members])
        chosen = draws.integers(0, len(members), (20_000, len(members)))
        rates, row = 100 * k[chosen].sum(axis=1) / n[chosen].sum(axis=1), table[key]
        assert (row["n_accidents"], row["n_persons"], row["n_killed"]) == (len(members), n.sum(), k.sum())
        assert (rates < row["low"] - 1e-9).mean() < 0.035 and (rates <= row["low"] + 1e-9).mean() > 0.015
        assert (rates > row["high"] + 1e-9).mean() < 0.035 and (rates >= row["high"] - 1e-9).mean() > 0.015
    assert tuple(table["atm", "7"])[2:] == (1, 4, 1, 25.0, 25.0, 25.0)
    again = fatality_rate_intervals(spark.createDataFrame(rows[::-1], OUTCOMES).repartition(5), spark.createDataFrame([(i, 3) for i in range(50)] + [(50, None)], ROADS))
    assert {(r["factor"], r["level"]): r for r in again.collect()} == table


def expected_alerts(rows, threshold=3):
    dated = [r for r in rows if r[4]]
    first, last = min(r[4] for r in dated), max(r[4] for r in dated)
    n_days, found = (last - first).days + 1, []
    for dep in {r[2] for r in dated}:
        deaths = {}
        for r in dated:
            if r[2] == dep:
                deaths[r[4]] = deaths.get(r[4], 0) + r[6]
        usual, excess, since, killed = Fraction(sum(deaths.values()), n_days), Fraction(0), None, 0
        for i in range(n_days):
            day = first + dt.timedelta(days=i)
            excess = max(Fraction(0), excess + deaths.get(day, 0) - usual * 3 / 2)
            since, killed = (since or day, killed + deaths.get(day, 0)) if excess > 0 else (None, 0)
            if excess > threshold:
                found.append((dep, day, since, killed, float(excess), float(usual)))
                excess, since, killed = Fraction(0), None, 0
    return sorted(found, key=str)


def test_alerts_for_planted_build_ups(spark):
    rng = random.Random(8)
    rows = [(i, 1, rng.choice(["75", "13", None, ""]), 1, after(rng.randrange(300)), 2, int(rng.random() < 0.3)) for i in range(900)]
    rows += [(1000, 1, "2A", 1, after(40), 9, 8), (1001, 1, "2A", 1, after(41), 9, 4), (1002, 1, "2A", 1, after(290), 1, 1)]
    rows += [(2000 + i, 1, "48", 1, after(100 + 5 * i), 1, 1) for i in range(5)] + [(3000, 1, "48", 1, None, 9, 9), (3001, 1, "90", 1, after(5), 3, 0)]
    found = sorted((tuple(r) for r in department_death_alerts(spark.createDataFrame(rows, OUTCOMES)).collect()), key=str)
    assert [r[:4] for r in found] == [r[:4] for r in expected_alerts(rows)]
    assert all(math.isclose(a, b) for r, e in zip(found, expected_alerts(rows), strict=True) for a, b in zip(r[4:], e[4:], strict=True))
    by_dep = {r[0]: r for r in found}
    assert by_dep["2A"][1] == after(41) and by_dep["48"][2] == after(100)
    assert department_death_alerts(spark.createDataFrame([], OUTCOMES)).count() == 0


def test_alerts_on_tables(spark):
    facts = runs.person_facts(spark, tables("odd"))
    rows = [(None, None, r["dep"], None, r["date_accident"], 1, int(r["grav"] == 2)) for r in facts.collect()]
    found = sorted((tuple(r) for r in runs.department_death_alerts(spark, tables("odd")).collect()), key=str)
    assert found and [r[:4] for r in found] == [r[:4] for r in expected_alerts(rows)]


ENTRIES = "entry string, date_accident date, dep string, heure int, com string, adr string, lat double, long double"


def agreeing(a, b):
    """Details in which two entries agree; 0 unless day and department do."""
    if None in (a[1], b[1], a[2], b[2]) or a[1] != b[1] or a[2].lower() != b[2].lower():
        return 0
    letters = lambda text: re.sub(r"[\W\d_]", "", (text or "").lower())
    located = all(p[6] is not None and p[7] is not None and (p[6] or p[7]) for p in (a, b))
    return sum([a[3] is not None and b[3] is not None and abs(a[3] - b[3]) <= 1, a[4] is not None and b[4] is not None and a[4].lower() == b[4].lower(),
                letters(a[5]) != "" and letters(a[5]) == letters(b[5]), located and math.hypot((a[6] - b[6]) * 111_195, (a[7] - b[7]) * 78_600) <= 500])


def test_double_entries(spark):
    rng = random.Random(6)
    rows = [(f"{i}", after(rng.randrange(2)), rng.choice(["2a", "2A", "13", None]), rng.choice([0, 5, 6, 8, None]), rng.choice(["2a004", "2A004", "13055", None]),
             rng.choice(["12, Rue de l'Été", "RUE DE L ÉTÉ", "avenue", "12-14", None]), rng.choice([45.0, 45.002, 45.1, 0.0, None]), rng.choice([5.0, 5.003, 0.0])) for i in range(250)]
    expected = {(*sorted((a[0], b[0])), n) for a, b in itertools.combinations(rows, 2) if (n := agreeing(a, b)) >= 3}
    found = [tuple(r) for r in probable_duplicates(spark.createDataFrame(rows, ENTRIES)).collect()]
    assert set(found) == expected and len(found) == len(expected) > 100


def test_busy_day_makes_no_pairs_of_all(spark):
    # Two thousand accidents of one day and department that agree in nothing else.
    busy = spark.range(2000).select(F.col("id").cast("string").alias("entry"), F.lit(DAY).alias("date_accident"), F.lit("13").alias("dep"), F.lit(8).alias("heure"),
                                    F.concat(F.lit("c"), "id").alias("com"), F.lit(None).cast("string").alias("adr"), F.lit(43.0).alias("lat"), F.lit(5.0).alias("long"))
    pairs = probable_duplicates(busy)
    assert pairs.count() == 0
    assert "CartesianProduct" not in (plan := pairs._jdf.queryExecution().executedPlan().toString()) and "NestedLoop" not in plan
