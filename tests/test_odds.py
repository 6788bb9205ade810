"""The risk model against an independent solver, on the test tables and on small made-up counts."""

import numpy as np
import pytest

from crashlens.plans.facts import PERSON_FACTS_CTE
from crashlens.plans.odds import PENALTY, death_odds_by_factor
from crashlens.runs import death_odds_by_factor as death_odds_job
from tests.conftest import tables
from tests.oracle import duckdb_rows

FACTORS = ["atm", "catr", "surf", "heure", "weekday"]
COMBINATIONS_SQL = f"""WITH {PERSON_FACTS_CTE}
SELECT f.atm, r.catr, r.surf, f.heure, dayofweek(date_accident) + 1 AS weekday, count(*) AS n, count(*) FILTER (WHERE grav = 2) AS k
FROM person_facts f JOIN clean_roads r ON f.Num_Acc = r.Num_Acc GROUP BY ALL"""


def newton(rows, n_factors):
    """Expected rows: the same minimum found by Newton's method on a dense matrix."""
    levels = sorted({(f, r[f]) for r in rows for f in range(n_factors)}, key=lambda v: (v[0], v[1] is None, v[1] or 0))
    x = np.array([[1.0, *(r[f] == v for f, v in levels)] for r in rows])
    n, k = np.array([r[n_factors] for r in rows], float), np.array([r[n_factors + 1] for r in rows], float)
    ridge = 2 * PENALTY * np.diag([0.0] + [1.0] * len(levels))
    w = np.zeros(x.shape[1])
    w[0] = np.log(k.sum() / (n.sum() - k.sum()))
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ w))
        gradient = x.T @ (n * p - k) / n.sum() + ridge @ w
        w -= np.linalg.solve(x.T @ (x * (n * p * (1 - p))[:, None]) / n.sum() + ridge, gradient)
    assert np.abs(gradient).max() < 1e-12
    totals = {(f, v): (sum(r[n_factors] for r in rows if r[f] == v), sum(r[n_factors + 1] for r in rows if r[f] == v)) for f, v in levels}
    weight = dict(zip(levels, w[1:], strict=True))
    result = {}
    for f in range(n_factors):
        reference = min((v for g, v in levels if g == f), key=lambda v: (-totals[f, v][0], v is None, v or 0))
        result |= {(f, v): (*totals[f, v], np.exp(weight[f, v] - weight[f, reference])) for g, v in levels if g == f}
    return result


def check(found, expected, factors):
    found = {(factors.index(r["factor"]), r["level"]): (r["n_persons"], r["n_killed"], r["odds_ratio"]) for r in found.collect()}
    assert found.keys() == expected.keys()
    for key, (n, k, odds) in expected.items():
        assert found[key][:2] == (n, k)
        assert found[key][2] == pytest.approx(odds, rel=0.001)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_odds_on_tables(spark, folder):
    _, rows = duckdb_rows(tables(folder), COMBINATIONS_SQL)
    check(death_odds_job(spark, tables(folder)), newton(rows, 5), FACTORS)


SCHEMA = "a int, b int, n_persons long, n_killed long"


def test_factors_are_told_apart(spark):
    # Only b matters, but a = 2 mostly comes with b = 1; a rare level, NULL and equally frequent levels occur.
    rows = [(1, 0, 9000, 90), (1, 1, 1000, 100), (2, 0, 1000, 10), (2, 1, 9000, 900), (None, 1, 3, 3), (-1, None, 3, 0)]
    found = death_odds_by_factor(spark.createDataFrame(rows, SCHEMA), ["a", "b"])
    check(found, newton(rows, 2), ["a", "b"])
    odds = {(r["factor"], r["level"]): r["odds_ratio"] for r in found.collect()}
    assert odds["a", 1] == 1 and abs(odds["a", 2] - 1) < 0.1 and odds["b", 0] > 0.05
    assert odds["b", 1] == 1 and odds["b", 0] < 0.15


def test_no_odds_without_both_outcomes(spark):
    for killed in (0, 5):
        assert death_odds_by_factor(spark.createDataFrame([(1, 1, 5, killed)], SCHEMA), ["a", "b"]).count() == 0
    assert death_odds_by_factor(spark.createDataFrame([], SCHEMA), ["a", "b"]).count() == 0
