"""Accidents that were probably recorded twice under different keys.

Two entries of the same day and department are compared in four details: hour, municipality, place and
address.  If at least three agree, then the municipality and the address do, or the hour does and one of these
two.  So only entries that share such a pair of details are ever brought together.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.operators.places import EARTH_RADIUS_M, on_sphere
from crashlens.plans.hotspots import REACH_M, is_located

MIN_AGREEING = 3


def probable_duplicates(entries: DataFrame, entry_col: str = "entry", reach_m: float = REACH_M) -> DataFrame:
    """Pairs of entries that agree in day, department and at least three details: entry_a, entry_b, n_agreeing.

    ``entries`` has a distinct text per row in ``entry_col`` and the columns of cleaned accidents.  Hours agree up to one
    apart, places within ``reach_m`` metres, addresses if they have the same letters.  Case never matters.
    Missing details agree with nothing; entries without a date or department are in no pair.
    """
    folded = lambda text: F.lower(F.upper(text))
    letters = F.regexp_replace(folded(F.col("adr")), r"\P{L}", "")
    known = entries.where("date_accident is not null and dep is not null").select(
        F.col(entry_col).alias("entry"), "date_accident", folded(F.col("dep")).alias("dep"), "heure", folded(F.col("com")).alias("com"),
        F.when(letters != "", letters).alias("adr"), F.when(is_located(), F.array(*on_sphere(F.col("lat"), F.col("long")))).alias("place"))
    first = known.select([F.col(c).alias(f"a_{c}") for c in known.columns])
    # Each hour meets itself and both neighbours.
    near_hours = known.select("*", F.explode(F.sequence(F.col("heure") - 1, F.col("heure") + 1)).alias("near"))
    same_day = (F.col("a_date_accident") == F.col("date_accident")) & (F.col("a_dep") == F.col("dep")) & (F.col("a_entry") < F.col("entry"))
    same = {c: F.col(f"a_{c}") == F.col(c) for c in ("com", "adr")}
    near_hour = F.col("a_heure") == F.col("near")
    candidates = [first.join(near_hours, same_day & near_hour & same["com"]), first.join(near_hours, same_day & near_hour & same["adr"]),
                  first.join(known, same_day & same["com"] & same["adr"])]
    agreeing = reduce(Column.__add__, [F.coalesce(c, F.lit(False)).cast("int") for c in (
        F.abs(F.col("a_heure") - F.col("heure")) <= 1, same["com"], same["adr"], _within(F.col("a_place"), F.col("place"), reach_m))])
    pairs = [c.select(F.col("a_entry").alias("entry_a"), F.col("entry").alias("entry_b"), agreeing.alias("n_agreeing")) for c in candidates]
    return reduce(DataFrame.unionByName, pairs).where(F.col("n_agreeing") >= MIN_AGREEING).distinct()


def _within(a: Column, b: Column, reach_m: float) -> Column:
    chord = 2 * math.sin(reach_m / EARTH_RADIUS_M / 2)
    return reduce(Column.__add__, [(a[i] - b[i]) * (a[i] - b[i]) for i in range(3)]) <= chord * chord
