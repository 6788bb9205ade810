"""How far chance could move each reported fatality rate.

Persons of one accident share its fate, so whole accidents are drawn again, not persons.  Only
how many persons an accident has, and how many died, matters for a rate.  Accidents are therefore counted
by these two numbers, and one multinomial draw of the counts stands for drawing every accident of a group.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.rates import exact_percent
from crashlens.operators.profiles import count_rows
from crashlens.plans.facts import KEY
from crashlens.plans.reports import weekday_of

DRAWS = 10_000
SHARE = 0.95
FACTORS = ("atm", "dep", "heure", "weekday")


def _resampled(kinds: pd.DataFrame) -> pd.DataFrame:
    """One row for a group, given as the number of its accidents per number of persons and deaths."""
    kinds = kinds.sort_values(["n_persons", "n_killed"])
    n, persons, killed = (kinds[c].to_numpy(np.int64) for c in ("n_accidents", "n_persons", "n_killed"))
    # The same seed for all groups: equal rows give equal intervals in every run.
    drawn = np.random.default_rng(0).multinomial(n.sum(), n / n.sum(), DRAWS)
    rates = 100 * (drawn @ killed) / (drawn @ persons)
    low, high = np.quantile(rates, [(1 - SHARE) / 2, (1 + SHARE) / 2], method="inverted_cdf")
    return pd.DataFrame({"factor": kinds["factor"].iloc[:1].to_numpy(), "level": kinds["level"].iloc[:1].to_numpy(), "n_accidents": n.sum(),
                         "n_persons": n @ persons, "n_killed": n @ killed, "low": low, "high": high})


def fatality_rate_intervals(outcomes: DataFrame, clean_roads: DataFrame) -> DataFrame:
    """Fatality rate per level of each factor, with the range of the middle 95 % of rates drawn anew.

    ``outcomes`` has a row per accident with its person counts, ``atm``, ``dep``, ``heure`` and
    ``date_accident``.  Road category is a factor too, for accidents with a road row.  Levels are text, NULL one of them.
    """
    rows = outcomes.withColumn("weekday", weekday_of()).join(clean_roads.select(KEY, "catr", F.lit(True).alias("has_road")), KEY, "left")
    level = lambda factor: F.struct(F.lit(factor).alias("factor"), F.col(factor).cast("string").alias("level"))
    levels = F.array(*map(level, FACTORS), F.when(F.col("has_road"), level("catr")))
    kinds = (rows.select("n_persons", "n_killed", F.explode(levels).alias("of")).where("of is not null")
             .groupBy("of.factor", "of.level", "n_persons", "n_killed").agg(count_rows().alias("n_accidents")))
    found = kinds.groupBy("factor", "level").applyInPandas(
        _resampled, "factor string, level string, n_accidents long, n_persons long, n_killed long, low double, high double")
    return found.select("factor", "level", "n_accidents", "n_persons", "n_killed", exact_percent("n_killed", "n_persons").alias("pct_killed"), "low", "high")
