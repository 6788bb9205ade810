"""Accident black spots: accidents that lie close together, with their persons and deaths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.operators.places import groups_within_reach
from crashlens.operators.profiles import count_rows
from crashlens.plans.facts import KEY, accident_outcomes

REACH_M = 500.0


def is_located() -> Column:
    """Whether an accident has usable coordinates; latitude and longitude both 0 stand for unknown."""
    return F.col("lat").between(-90, 90) & F.col("long").between(-180, 180) & ~((F.col("lat") == 0) & (F.col("long") == 0))


def accident_hotspots(clean_accidents: DataFrame, clean_persons: DataFrame, reach_m: float = REACH_M) -> DataFrame:
    """One row per spot, that is two or more accidents joined by chains of distances within ``reach_m`` metres.

    ``spot_id`` is the smallest accident key of the spot; ``lat`` and ``long`` are that accident's.
    """
    located = clean_accidents.where(is_located())
    spots = groups_within_reach(located, KEY, "lat", "long", reach_m)
    outcomes = accident_outcomes(located, clean_persons, ["lat", "long"], keep_accidents_without_persons=True)
    first = F.min(F.struct(KEY, "lat", "long"))
    return outcomes.join(spots, KEY).groupBy(F.col("group_id").alias("spot_id")).agg(
        first["lat"].alias("lat"), first["long"].alias("long"), count_rows().alias("n_accidents"),
        F.sum("n_persons").alias("n_persons"), F.sum("n_killed").alias("n_killed"))
