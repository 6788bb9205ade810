"""How strongly each factor bears on the risk of death when the other factors are held equal.

A report by weather alone cannot tell whether rain is dangerous or merely comes with dark
roads.  Here all factors enter one model: the log-odds of death are a base value plus a weight for the
level of each factor.  Persons are first counted per combination of levels, so the model is
fitted on a table that no longer grows with the number of persons, and Spark adds up gradients where
that table lies.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.profiles import combine
from crashlens.sources.tables import kept

# Weight of the sum of squared level weights beside the mean loss per person.
PENALTY = 0.00005
RESULT = "factor string, level int, n_persons long, n_killed long, odds_ratio double"


def death_odds_by_factor(outcomes: DataFrame, factors: Sequence[str], penalty: float = PENALTY) -> DataFrame:
    """Odds of death at each level of each factor, relative to the factor's most frequent level.

    ``outcomes`` has ``n_persons``, ``n_killed`` and the integer columns ``factors``; NULL is a level
    like any other.  Of levels with equally many persons, the smallest is the one compared with,
    NULL last.  The result is empty if nobody or everybody was killed, as there is no risk to compare.
    """
    spark = outcomes.sparkSession
    counts = kept(combine(outcomes, list(factors), ["n_persons", "n_killed"]).where("n_persons > 0"), "factor-levels")
    levels = []
    for factor in factors:
        per_level = combine(counts, [F.col(factor).alias("level")], ["n_persons", "n_killed"])
        # As many rows as the model has weights.
        rows = per_level.orderBy(F.col("n_persons").desc(), F.col("level").asc_nulls_last()).collect()
        levels += [(factor, r["level"], r["n_persons"], r["n_killed"]) for r in rows]
    persons, killed = (sum(row[i] for row in levels if row[0] == factors[0]) for i in (2, 3))
    if killed in (0, persons):
        return spark.createDataFrame([], RESULT)
    weights = _fit(counts, [(factor, level) for factor, level, *_ in levels], penalty)
    compared_with = {factor: weight for (factor, *_), weight in zip(reversed(levels), reversed(weights), strict=True)}
    return spark.createDataFrame([(*row, math.exp(w - compared_with[row[0]])) for row, w in zip(levels, weights, strict=True)], RESULT)


def _fit(counts: DataFrame, levels: Sequence[tuple[str, int | None]], penalty: float) -> list[float]:
    """The weight of each level."""
    outcome = F.inline(F.array(
        F.struct(F.lit(1.0).alias("killed"), F.col("n_killed").cast("double").alias("persons")),
        F.struct(F.lit(0.0).alias("killed"), (F.col("n_persons") - F.col("n_killed")).cast("double").alias("persons"))))
    names = [f"level_{i}" for i in range(len(levels))]
    marks = [F.col(factor).eqNullSafe(F.lit(level)).cast("double").alias(name) for name, (factor, level) in zip(names, levels, strict=True)]
    rows = VectorAssembler(inputCols=names, outputCol="levels").transform(counts.select(*marks, outcome).where("persons > 0"))
    # The penalty is halved inside; levels are weighed as they are, not by how often they occur.
    model = LogisticRegression(featuresCol="levels", labelCol="killed", weightCol="persons", regParam=2 * penalty, standardization=False,
                               tol=1e-12, maxIter=1000).fit(rows)
    return model.coefficients.toArray().tolist()
