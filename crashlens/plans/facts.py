"""Person facts: each cleaned person with the attributes of the accident it belongs to.

Two forms are offered.

* :func:`person_facts` is the row-level table (one row per person).  One accident
  key can carry a large share of all persons, so the join routes the heaviest keys
  through a bounded broadcast join and the rest through a shuffle join.
* :func:`accident_outcomes` is the same facts rolled up to one row per accident:
  person, death and hospitalisation counts and the outcome-code total.  Every
  person-weighted report is an additive sum over it, so reports never shuffle
  person rows by accident key at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.joins import heavy_keys, skew_aware_join
from crashlens.operators.profiles import count_rows, count_where, rollup
from crashlens.plans.cleaning import CLEAN_TABLES_CTE

KEY = "Num_Acc"
FACT_COLUMNS = ["Num_Acc", "dep", "atm", "date_accident", "heure", "grav"]
KILLED, HOSPITALISED = 2, 3
# Additive person measures carried by the rolled-up facts.
OUTCOME_MEASURES = ["n_persons", "n_killed", "n_hospitalised", "grav_total"]


def person_facts(clean_accidents: DataFrame, clean_persons: DataFrame, raw_persons: DataFrame | None = None,
                 heavy_limit: int = 1000) -> DataFrame:
    """One row per cleaned person whose accident survived cleaning (repeats kept).

    ``raw_persons``, when given, is used to find the heavy accident keys from a scan of
    the key column alone; raw counts bound the cleaned ones, so no heavy key is missed.
    """
    persons = clean_persons.select(KEY, "grav")
    accidents = clean_accidents.select(KEY, "dep", "atm", "date_accident", "heure")
    heavy = heavy_keys(raw_persons if raw_persons is not None else clean_persons, KEY, heavy_limit)
    return skew_aware_join(persons, accidents, KEY, heavy=heavy, limit=heavy_limit).select(*FACT_COLUMNS)


def person_outcomes(clean_persons: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Cleaned persons rolled up to one row per accident key (and ``by`` person attributes)."""
    grav = F.col("grav")
    return rollup(
        clean_persons,
        [KEY, *by],
        {
            "n_persons": count_rows(),
            "n_killed": count_where(grav == KILLED),
            "n_hospitalised": count_where(grav == HOSPITALISED),
            "grav_total": F.sum(grav).cast("long"),
        },
    )


def accident_outcomes(clean_accidents: DataFrame, clean_persons: DataFrame,
                      accident_columns: Sequence[str] | None = None, keep_accidents_without_persons: bool = False
                      ) -> DataFrame:
    """Accidents with their person counts: the person facts at accident grain.

    Inner by default (only accidents with at least one person, as in the person
    facts); ``keep_accidents_without_persons`` keeps the others with zero counts.
    """
    columns = list(accident_columns) if accident_columns is not None else [
        c for c in clean_accidents.columns if c != KEY
    ]
    accidents = clean_accidents.select(KEY, *columns)
    outcomes = person_outcomes(clean_persons)
    if not keep_accidents_without_persons:
        return accidents.join(outcomes, KEY, "inner")
    joined = accidents.join(outcomes, KEY, "left")
    return joined.fillna(0, subset=OUTCOME_MEASURES)


def persons_of_known_accidents(clean_accidents: DataFrame, outcomes_by_person: DataFrame) -> DataFrame:
    """Rolled-up person rows whose accident survived cleaning (a one-to-one key match)."""
    return outcomes_by_person.join(clean_accidents.select(KEY), KEY, "left_semi")


# Reference SQL (DuckDB dialect) over the raw tables registered as views under their names.
PERSON_FACTS_CTE = f"""{CLEAN_TABLES_CTE},
person_facts AS (
  SELECT a.Num_Acc, a.dep, a.atm, a.date_accident, a.heure, p.grav
  FROM clean_accidents a JOIN clean_persons p ON a.Num_Acc = p.Num_Acc)"""
PERSON_FACTS_SQL = f"WITH {PERSON_FACTS_CTE} SELECT * FROM person_facts"
