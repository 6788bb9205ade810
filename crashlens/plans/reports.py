"""Road-injury reports over the person facts (the gold layer and its companions).

Every person-weighted report takes the rolled-up facts from
:func:`crashlens.plans.facts.accident_outcomes` (one row per accident with its
person counts) and adds the counts up by the report's dimensions, which gives
exactly the person-level result.  Rates are exactly rounded, half up.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.rates import exact_mean, exact_percent
from crashlens.operators.joins import join_with_hint
from crashlens.operators.profiles import combine, count_rows, count_where
from crashlens.operators.ranking import cumulative_percent, rank_desc, ties_at_max, top_n, until_threshold
from crashlens.plans.cleaning import exact_percent_sql
from crashlens.plans.facts import (
    KEY,
    PERSON_FACTS_CTE,
    accident_outcomes,
    person_outcomes,
    persons_of_known_accidents,
)

log = logging.getLogger(__name__)

WET_SURFACE = 2
PEDESTRIAN = 3
# An accident key and a road category in a row's fixed-size form.
ROAD_ROW_BYTES = 24


def _asc(*cols: str) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def severity(outcomes: DataFrame, by: Sequence[str | Column]) -> DataFrame:
    """Persons, deaths and fatality rate (percent, 2 decimals) per group of ``by``."""
    totals = combine(outcomes, by, ["n_persons", "n_killed"])
    return totals.withColumn("pct_killed", exact_percent("n_killed", "n_persons"))


def severity_by_weather(outcomes: DataFrame) -> DataFrame:
    """Fatality rate per weather condition, highest rate first."""
    return severity(outcomes, ["atm"]).orderBy(F.col("pct_killed").desc_nulls_last(), F.col("atm").asc_nulls_last())


def with_roads(outcomes: DataFrame, clean_roads: DataFrame) -> DataFrame:
    """Rolled-up facts joined one-to-one with the accident's road row (accidents without one drop out)."""
    return outcomes.join(clean_roads.select(KEY, "catr", "surf", "vma"), KEY, "inner")


def road_category_profile(outcomes_with_roads: DataFrame) -> DataFrame:
    """Per road category: persons, mean speed limit per person, deaths and share of persons on wet roads."""
    n = F.col("n_persons")
    totals = combine(
        outcomes_with_roads,
        ["catr"],
        ["n_persons", "n_killed"],
        weighted={
            "_vma_total": F.when(F.col("vma").isNotNull(), F.col("vma").cast("long") * n),
            "_vma_weight": F.when(F.col("vma").isNotNull(), n),
            "_wet": F.when(F.col("surf") == WET_SURFACE, n).otherwise(F.lit(0)),
        },
    )
    return totals.select(
        "catr",
        "n_persons",
        exact_mean("_vma_total", "_vma_weight", 1).alias("mean_speed_limit"),
        "n_killed",
        exact_percent("_wet", "n_persons").alias("pct_wet"),
    ).orderBy(F.col("n_killed").desc(), F.col("catr").asc_nulls_last())


def department_death_ranking(outcomes: DataFrame) -> DataFrame:
    """Departments ranked by deaths, with hospitalisations and the cumulative share of deaths."""
    totals = combine(outcomes, ["dep"], ["n_persons", "n_killed", "n_hospitalised"])
    ranked = rank_desc(totals, "n_killed")
    ranked = cumulative_percent(ranked, "n_killed", ["dep"])
    return ranked.select("dep", "n_persons", "n_killed", "n_hospitalised", "rank", "pct_cumulative").orderBy(
        "rank", F.col("dep").asc_nulls_last()
    )


def departments_covering_half_of_deaths(ranking: DataFrame, share: float = 50.0) -> DataFrame:
    """Top departments, in cumulative order, until their deaths reach ``share`` percent of all deaths."""
    order = [F.col("n_killed").desc(), F.col("dep").asc_nulls_last()]
    return until_threshold(ranking, "pct_cumulative", order, share).select("dep", "n_killed", "pct_cumulative").orderBy(
        *order
    )


def top_departments_by_deaths(ranking: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` departments of the ranking (shares still computed over all departments)."""
    return top_n(ranking, n, [F.col("rank").asc(), F.col("dep").asc_nulls_last()])


def hourly_profile(outcomes: DataFrame) -> DataFrame:
    """Per hour of day: persons, deaths, fatality rate and rank by volume of persons."""
    ranked = rank_desc(severity(outcomes, ["heure"]), "n_persons")
    return ranked.select("heure", "n_persons", "n_killed", "pct_killed", "rank").orderBy(*_asc("heure"))


def weekday_of(date: str = "date_accident") -> Column:
    """Day of week, 1 = Sunday to 7 = Saturday."""
    return F.dayofweek(date)


def weekday_profile(outcomes: DataFrame) -> DataFrame:
    return severity(outcomes, [weekday_of().alias("weekday")]).orderBy(*_asc("weekday"))


def weekday_hour_grid(outcomes: DataFrame) -> DataFrame:
    """Persons and deaths per (weekday, hour) pair that occurs."""
    return combine(outcomes, [weekday_of().alias("weekday"), "heure"], ["n_persons", "n_killed"]).orderBy(
        *_asc("weekday", "heure")
    )


def monthly_profile(outcomes: DataFrame) -> DataFrame:
    return severity(outcomes, [F.month("date_accident").alias("month")]).orderBy(*_asc("month"))


def department_weather_mean_code(outcomes: DataFrame) -> DataFrame:
    """Persons and the plain mean of the outcome code per (department, weather).

    The outcome code is nominal (2 killed is worse than 4 slightly hurt), so the mean
    is a descriptive figure, not a severity score.
    """
    totals = combine(outcomes, ["dep", "atm"], ["n_persons", "grav_total"])
    return totals.select("dep", "atm", "n_persons", (F.col("grav_total") / F.col("n_persons")).alias("mean_code"))


def department_peak_hour(outcomes: DataFrame) -> DataFrame:
    """For each department, the hour(s) of day with the most persons involved."""
    per_hour = combine(outcomes.where(F.col("heure").isNotNull()), ["dep", "heure"], ["n_persons"])
    return ties_at_max(per_hour, ["dep"], "n_persons").select("dep", "heure", "n_persons")


def department_road_counts(clean_accidents: DataFrame, clean_roads: DataFrame, hint: str | None = None) -> DataFrame:
    """Accidents per (department, road category); both inputs have one row per key."""
    joined = join_with_hint(clean_accidents.select(KEY, "dep"), clean_roads.select(KEY, "catr"), KEY, hint=hint)
    return joined.groupBy("dep", "catr").agg(count_rows().alias("n_accidents"))


def department_road_counts_within(clean_accidents: DataFrame, clean_roads: DataFrame, max_bytes: int) -> DataFrame:
    """:func:`department_road_counts`, with the road side broadcast only if it is small enough.

    The road side is counted first, at ``ROAD_ROW_BYTES`` a row; beyond ``max_bytes`` the
    join shuffles both sides.  The log says which way was taken.
    """
    size = clean_roads.count() * ROAD_ROW_BYTES
    hint = "broadcast" if size <= max_bytes else "merge"
    log.info("road side of %d bytes, bound %d: %s join", size, max_bytes, hint)
    return department_road_counts(clean_accidents, clean_roads, hint)


def accident_counts(clean_accidents: DataFrame, clean_persons: DataFrame, by: str, with_persons: bool) -> DataFrame:
    """True accident counts per ``by`` value, fatal accidents among them, and optionally persons."""
    outcomes = accident_outcomes(clean_accidents, clean_persons, [by], keep_accidents_without_persons=True)
    aggs = [count_rows().alias("n_accidents"), count_where(F.col("n_killed") > 0).alias("n_fatal_accidents")]
    if with_persons:
        aggs.append(F.sum("n_persons").cast("long").alias("n_persons"))
    return outcomes.groupBy(by).agg(*aggs)


def accident_size_distribution(outcomes: DataFrame) -> DataFrame:
    """How many accidents have exactly k persons in the person facts."""
    return outcomes.groupBy(F.col("n_persons").alias("persons_in_accident")).agg(
        count_rows().alias("n_accidents")
    )


def severity_by_person_attribute(clean_accidents: DataFrame, clean_persons: DataFrame, attribute: str) -> DataFrame:
    """Fatality rate per attribute of the person (for example the user category)."""
    rolled = persons_of_known_accidents(clean_accidents, person_outcomes(clean_persons, [attribute]))
    return severity(rolled, [attribute])


def severity_by_vehicle_attribute(clean_accidents: DataFrame, clean_persons: DataFrame, clean_vehicles: DataFrame,
                                  attribute: str) -> DataFrame:
    """Fatality rate per attribute of the vehicle each person is linked to (same accident and
    vehicle id); persons without such a vehicle are left out."""
    rolled = persons_of_known_accidents(clean_accidents, person_outcomes(clean_persons, ["id_vehicule"]))
    vehicles = clean_vehicles.select(KEY, "id_vehicule", attribute)
    return severity(rolled.join(vehicles, [KEY, "id_vehicule"], "inner"), [attribute])


def severity_by_vehicle_category(clean_accidents: DataFrame, clean_persons: DataFrame,
                                 clean_vehicles: DataFrame) -> DataFrame:
    """Fatality rate per category of the vehicle each person is linked to (unlinked persons left out)."""
    return severity_by_vehicle_attribute(clean_accidents, clean_persons, clean_vehicles, "catv")


def collision_partner_matrix(clean_accidents: DataFrame, clean_persons: DataFrame, clean_vehicles: DataFrame) -> DataFrame:
    """Persons, deaths and fatality rate per own and opposing vehicle category.

    Counts accidents with exactly two vehicles, and their persons other than pedestrians
    who belong to one of the two.  An unknown category is a category of its own.
    """
    vehicle = F.struct("id_vehicule", "catv")
    pairs = clean_vehicles.groupBy(KEY).agg(
        count_rows().alias("_vehicles"), F.min(vehicle).alias("_one"), F.max(vehicle).alias("_two")).where("_vehicles = 2")
    pairs = pairs.join(clean_accidents.select(KEY), KEY, "left_semi")
    inside = clean_persons.where(F.coalesce(F.col("catu") != PEDESTRIAN, F.lit(True)))
    rolled = person_outcomes(inside, ["id_vehicule"]).join(pairs, KEY)
    is_one = F.col("id_vehicule") == F.col("_one.id_vehicule")
    seated = rolled.where(is_one | (F.col("id_vehicule") == F.col("_two.id_vehicule")))
    own, other = (F.when(is_one, F.col(f"{x}.catv")).otherwise(F.col(f"{y}.catv")) for x, y in (("_one", "_two"), ("_two", "_one")))
    return severity(seated.select(own.alias("catv"), other.alias("other_catv"), "n_persons", "n_killed"), ["catv", "other_catv"])


# Age bands of a person at the time of the accident (years), lowest first; the last is open.
AGE_BANDS = [(0, 17), (18, 24), (25, 34), (35, 44), (45, 54), (55, 64), (65, 74), (75, None)]


def age_band(age: Column) -> Column:
    """Label of the age band (``'18-24'``, ``'75+'``); NULL for an unknown or negative age."""
    band = F.when(age.isNull() | (age < 0), F.lit(None).cast("string"))
    for low, high in AGE_BANDS:
        label = f"{low}+" if high is None else f"{low}-{high}"
        band = band.when(age >= low if high is None else age.between(low, high), F.lit(label))
    return band


def severity_by_age_group(clean_accidents: DataFrame, clean_persons: DataFrame) -> DataFrame:
    """Fatality rate per age band: accident year minus the person's birth year."""
    rolled = person_outcomes(clean_persons, ["an_nais"])
    with_year = rolled.join(clean_accidents.select(KEY, "an"), KEY, "inner")
    banded = with_year.withColumn("age_group", age_band(F.col("an") - F.col("an_nais")))
    lower = F.split(F.col("age_group"), "[-+]").getItem(0).cast("int")
    return severity(banded, ["age_group"]).orderBy(lower.asc_nulls_last())


def severity_by_safety_equipment(clean_accidents: DataFrame, clean_persons: DataFrame) -> DataFrame:
    """Fatality rate per first safety equipment code of the person (``secu1``)."""
    return severity_by_person_attribute(clean_accidents, clean_persons, "secu1")



def department_monthly_trend(outcomes: DataFrame) -> DataFrame:
    """Persons, deaths and fatality rate per department and calendar month of the accident."""
    return severity(outcomes, ["dep", F.month("date_accident").alias("month")]).orderBy(
        F.col("dep").asc_nulls_last(), F.col("month").asc_nulls_first()
    )


def severity_by_obstacle(clean_accidents: DataFrame, clean_persons: DataFrame, clean_vehicles: DataFrame) -> DataFrame:
    """Fatality rate per fixed obstacle hit (``obs``) by the vehicle each person is linked to."""
    return severity_by_vehicle_attribute(clean_accidents, clean_persons, clean_vehicles, "obs")


def severity_by_manoeuvre(clean_accidents: DataFrame, clean_persons: DataFrame,
                          clean_vehicles: DataFrame) -> DataFrame:
    """Fatality rate per main manoeuvre before the accident (``manv``) of the person's vehicle."""
    return severity_by_vehicle_attribute(clean_accidents, clean_persons, clean_vehicles, "manv")


# Reference SQL (DuckDB dialect) over the raw tables registered as views under their names.
# DuckDB numbers weekdays from 0 = Sunday, hence the + 1.

_WEEKDAY_SQL = "CAST(dayofweek(date_accident) + 1 AS INTEGER)"


def _severity_sql(dims: str, source: str = "person_facts", order: str = "") -> str:
    return f"""WITH {PERSON_FACTS_CTE},
totals AS (SELECT {dims}, count(*) AS n_persons, count(*) FILTER (WHERE grav = 2) AS n_killed
           FROM {source} GROUP BY ALL)
SELECT *, {exact_percent_sql('n_killed', 'n_persons')} AS pct_killed FROM totals {order}"""


_FACTS_WITH_ROADS = "(SELECT f.*, r.catr, r.surf, r.vma FROM person_facts f JOIN clean_roads r ON f.Num_Acc = r.Num_Acc)"
_PERSONS_OF_ACCIDENTS = ("(SELECT p.*, a.lum, a.col, a.agg FROM clean_persons p "
                         "JOIN clean_accidents a ON p.Num_Acc = a.Num_Acc)")

SEVERITY_BY_WEATHER_SQL = _severity_sql("atm", order="ORDER BY pct_killed DESC NULLS LAST, atm ASC NULLS LAST")
DEPARTMENT_WEATHER_SEVERITY_SQL = _severity_sql("dep, atm")
MONTHLY_PROFILE_SQL = _severity_sql("CAST(month(date_accident) AS INTEGER) AS month", order="ORDER BY month NULLS FIRST")
WEEKDAY_PROFILE_SQL = _severity_sql(f"{_WEEKDAY_SQL} AS weekday", order="ORDER BY weekday NULLS FIRST")
SEVERITY_BY_LIGHTING_SQL = _severity_sql("lum", _PERSONS_OF_ACCIDENTS)
SEVERITY_BY_COLLISION_TYPE_SQL = _severity_sql("col", _PERSONS_OF_ACCIDENTS)
SEVERITY_BY_URBAN_AREA_SQL = _severity_sql("agg", _PERSONS_OF_ACCIDENTS)
SEVERITY_BY_USER_CATEGORY_SQL = _severity_sql("catu", _PERSONS_OF_ACCIDENTS)
SEVERITY_BY_SURFACE_SQL = _severity_sql("surf", _FACTS_WITH_ROADS)
SEVERITY_BY_SPEED_LIMIT_SQL = _severity_sql("vma", _FACTS_WITH_ROADS)
WEATHER_ROAD_GRID_SQL = _severity_sql("atm, catr", _FACTS_WITH_ROADS)
_PERSONS_WITH_VEHICLES = (
    "clean_persons p JOIN clean_accidents a ON p.Num_Acc = a.Num_Acc "
    "JOIN clean_vehicles v ON v.Num_Acc = p.Num_Acc AND v.id_vehicule = p.id_vehicule"
)
SEVERITY_BY_VEHICLE_CATEGORY_SQL = _severity_sql("v.catv", _PERSONS_WITH_VEHICLES)

COLLISION_PARTNER_MATRIX_SQL = _severity_sql("catv, other_catv", """(
  SELECT p.grav, v.catv, o.catv AS other_catv
  FROM clean_persons p JOIN clean_accidents a ON p.Num_Acc = a.Num_Acc
  JOIN clean_vehicles v ON v.Num_Acc = p.Num_Acc AND v.id_vehicule = p.id_vehicule
  JOIN clean_vehicles o ON o.Num_Acc = p.Num_Acc AND o.id_vehicule <> p.id_vehicule
  WHERE p.catu IS DISTINCT FROM 3
    AND p.Num_Acc IN (SELECT Num_Acc FROM clean_vehicles GROUP BY Num_Acc HAVING count(*) = 2))""")

ROAD_CATEGORY_PROFILE_SQL = f"""WITH {PERSON_FACTS_CTE},
totals AS (
  SELECT catr, count(*) AS n_persons, CAST(sum(vma) AS BIGINT) AS vma_total, count(vma) AS vma_count,
         count(*) FILTER (WHERE grav = 2) AS n_killed, count(*) FILTER (WHERE surf = 2) AS n_wet
  FROM {_FACTS_WITH_ROADS} GROUP BY catr)
SELECT catr, n_persons,
       CASE WHEN vma_count > 0 THEN sign(vma_total) * ((20 * abs(vma_total) + vma_count) // (2 * vma_count)) / 10.0 END
         AS mean_speed_limit,
       n_killed, {exact_percent_sql('n_wet', 'n_persons')} AS pct_wet
FROM totals ORDER BY n_killed DESC, catr ASC NULLS LAST"""

DEPARTMENT_DEATH_RANKING_SQL = f"""WITH {PERSON_FACTS_CTE},
totals AS (
  SELECT dep, count(*) AS n_persons, count(*) FILTER (WHERE grav = 2) AS n_killed,
         count(*) FILTER (WHERE grav = 3) AS n_hospitalised
  FROM person_facts GROUP BY dep),
ranked AS (
  SELECT *, CAST(rank() OVER (ORDER BY n_killed DESC) AS INTEGER) AS rank,
         sum(n_killed) OVER (ORDER BY n_killed DESC, dep ASC NULLS LAST
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
         sum(n_killed) OVER () AS total
  FROM totals)
SELECT dep, n_persons, n_killed, n_hospitalised, rank, {exact_percent_sql('running', 'total')} AS pct_cumulative
FROM ranked ORDER BY rank, dep ASC NULLS LAST"""

TOP_DEPARTMENTS_BY_DEATHS_SQL = f"SELECT * FROM ({DEPARTMENT_DEATH_RANKING_SQL}) ORDER BY rank, dep ASC NULLS LAST LIMIT 20"

DEPARTMENTS_COVERING_HALF_OF_DEATHS_SQL = f"""SELECT dep, n_killed, pct_cumulative FROM (
  SELECT *, max(pct_cumulative) OVER (ORDER BY n_killed DESC, dep ASC NULLS LAST
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous
  FROM ({DEPARTMENT_DEATH_RANKING_SQL}))
WHERE pct_cumulative IS NOT NULL AND (previous IS NULL OR previous < 50)
ORDER BY n_killed DESC, dep ASC NULLS LAST"""

HOURLY_PROFILE_SQL = f"""SELECT heure, n_persons, n_killed, pct_killed,
       CAST(rank() OVER (ORDER BY n_persons DESC) AS INTEGER) AS rank
FROM ({_severity_sql('heure')}) ORDER BY heure NULLS FIRST"""

WEEKDAY_HOUR_GRID_SQL = f"""WITH {PERSON_FACTS_CTE}
SELECT {_WEEKDAY_SQL} AS weekday, heure, count(*) AS n_persons, count(*) FILTER (WHERE grav = 2) AS n_killed
FROM person_facts GROUP BY ALL ORDER BY weekday NULLS FIRST, heure NULLS FIRST"""

DEPARTMENT_WEATHER_MEAN_CODE_SQL = f"""WITH {PERSON_FACTS_CTE}
SELECT dep, atm, count(*) AS n_persons, avg(grav) AS mean_code FROM person_facts GROUP BY dep, atm"""

DEPARTMENT_PEAK_HOUR_SQL = f"""WITH {PERSON_FACTS_CTE},
counts AS (SELECT dep, heure, count(*) AS n_persons FROM person_facts WHERE heure IS NOT NULL GROUP BY dep, heure)
SELECT * FROM counts QUALIFY n_persons = max(n_persons) OVER (PARTITION BY dep)"""

DEPARTMENT_ROAD_COUNTS_SQL = f"""WITH {PERSON_FACTS_CTE}
SELECT a.dep, r.catr, count(*) AS n_accidents
FROM clean_accidents a JOIN clean_roads r ON a.Num_Acc = r.Num_Acc GROUP BY a.dep, r.catr"""


def _accident_counts_sql(by: str, with_persons: bool) -> str:
    persons = ", CAST(coalesce(sum(s.n_persons), 0) AS BIGINT) AS n_persons" if with_persons else ""
    return f"""WITH {PERSON_FACTS_CTE},
per_accident AS (SELECT Num_Acc, count(*) AS n_persons, count(*) FILTER (WHERE grav = 2) AS n_killed
                 FROM person_facts GROUP BY Num_Acc)
SELECT a.{by}, count(*) AS n_accidents, count(*) FILTER (WHERE s.n_killed > 0) AS n_fatal_accidents{persons}
FROM clean_accidents a LEFT JOIN per_accident s ON a.Num_Acc = s.Num_Acc GROUP BY a.{by}"""


ACCIDENTS_BY_DEPARTMENT_SQL = _accident_counts_sql("dep", True)
HOURLY_ACCIDENT_COUNTS_SQL = _accident_counts_sql("heure", False)

ACCIDENT_SIZE_DISTRIBUTION_SQL = f"""WITH {PERSON_FACTS_CTE},
per_accident AS (SELECT Num_Acc, count(*) AS k FROM person_facts GROUP BY Num_Acc)
SELECT k AS persons_in_accident, count(*) AS n_accidents FROM per_accident GROUP BY k"""

_AGE_SQL = "a.an - p.an_nais"
_AGE_BAND_SQL = "CASE WHEN " + _AGE_SQL + " IS NULL OR " + _AGE_SQL + " < 0 THEN NULL " + " ".join(
    f"WHEN {_AGE_SQL} >= {low} THEN '{low}+'" if high is None
    else f"WHEN {_AGE_SQL} BETWEEN {low} AND {high} THEN '{low}-{high}'"
    for low, high in AGE_BANDS
) + " END"
SEVERITY_BY_AGE_GROUP_SQL = _severity_sql(
    "age_group",
    f"(SELECT p.grav, {_AGE_BAND_SQL} AS age_group FROM clean_persons p JOIN clean_accidents a ON p.Num_Acc = a.Num_Acc)",
    order="ORDER BY CAST(regexp_extract(age_group, '^[0-9]+') AS INTEGER) NULLS LAST",
)
SEVERITY_BY_SAFETY_EQUIPMENT_SQL = _severity_sql(
    "secu1", "clean_persons p JOIN clean_accidents a ON p.Num_Acc = a.Num_Acc"
)

DEPARTMENT_MONTHLY_TREND_SQL = _severity_sql(
    "dep, CAST(month(date_accident) AS INTEGER) AS month", order="ORDER BY dep ASC NULLS LAST, month ASC NULLS FIRST"
)
SEVERITY_BY_OBSTACLE_SQL = _severity_sql("v.obs", _PERSONS_WITH_VEHICLES)
SEVERITY_BY_MANOEUVRE_SQL = _severity_sql("v.manv", _PERSONS_WITH_VEHICLES)
