"""Data-quality reports on the raw and cleaned road-injury tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.joins import heavy_keys, skew_aware_join
from crashlens.operators.quality import duplicate_summary, key_versions, multiplicity_distribution, orphan_audit
from crashlens.plans.cleaning import CLEAN_TABLES_CTE, RAW_ACCIDENT_KEY, exact_percent_sql
from crashlens.plans.facts import KEY


def key_conflicts(raw_accidents: DataFrame, raw_roads: DataFrame) -> DataFrame:
    """Keys repeated in raw accidents or roads, with their row count and number of distinct versions."""
    accidents = key_versions(raw_accidents, RAW_ACCIDENT_KEY).select(
        F.lit("accidents").alias("table_name"), F.col(RAW_ACCIDENT_KEY).alias(KEY), "n_rows", "n_versions"
    )
    roads = key_versions(raw_roads, KEY).select(F.lit("roads").alias("table_name"), KEY, "n_rows", "n_versions")
    return accidents.unionByName(roads)


def exact_duplicates(tables: dict[str, DataFrame]) -> DataFrame:
    """Per raw table: rows, distinct rows and extra exact copies."""
    return duplicate_summary(tables)


def referential_integrity(clean: dict[str, DataFrame]) -> DataFrame:
    """Per child table, cleaned rows and keys pointing to no cleaned accident."""
    children = {name: clean[name].select(KEY) for name in ("persons", "roads", "vehicles")}
    return orphan_audit(children, clean["accidents"].select(KEY), KEY)


def orphan_persons(clean_persons: DataFrame, clean_accidents: DataFrame, raw_persons: DataFrame | None = None
                   ) -> DataFrame:
    """Cleaned persons whose accident does not exist after cleaning (all 16 columns)."""
    heavy = heavy_keys(raw_persons if raw_persons is not None else clean_persons, KEY)
    orphans = skew_aware_join(clean_persons, clean_accidents.select(KEY), KEY, "left_anti", heavy=heavy)
    return orphans.select(*clean_persons.columns)


def accidents_without(clean_accidents: DataFrame, children: DataFrame) -> DataFrame:
    """Cleaned accidents with no row in ``children`` (roads or persons): key, department and date.

    The child keys are reduced to distinct values first, so a heavy key is one row.
    """
    child_keys = children.select(KEY).distinct()
    return clean_accidents.select(KEY, "dep", "date_accident").join(child_keys, KEY, "left_anti")


def persons_without_vehicle(clean_persons: DataFrame, clean_vehicles: DataFrame) -> DataFrame:
    """Cleaned persons whose (accident, vehicle) reference matches no cleaned vehicle; NULL never matches."""
    on = [KEY, "id_vehicule"]
    columns = [KEY, "id_usager", "id_vehicule", "num_veh", "catu", "grav"]
    vehicles = clean_vehicles.select(*on).distinct()
    return skew_aware_join(clean_persons.select(*columns), vehicles, on, "left_anti").select(*columns)


def vehicle_category_counts(clean_vehicles: DataFrame) -> DataFrame:
    """Vehicles and distinct accidents per vehicle category."""
    return clean_vehicles.groupBy("catv").agg(
        F.count(F.lit(1)).alias("n_vehicles"), F.countDistinct(KEY).alias("n_accidents")
    )


def vehicle_count_distribution(clean_vehicles: DataFrame) -> DataFrame:
    """How many accident keys have exactly k cleaned vehicles."""
    return multiplicity_distribution(clean_vehicles, KEY, "vehicles_in_accident", "n_accidents")


# Reference SQL (DuckDB dialect) over the raw tables registered as views under their names.

def _versions_sql(table: str, key: str) -> str:
    return f"""SELECT '{table}' AS table_name, {key} AS Num_Acc, CAST(sum(c) AS BIGINT) AS n_rows, count(*) AS n_versions
FROM (SELECT *, count(*) AS c FROM {table} WHERE {key} IS NOT NULL GROUP BY ALL) GROUP BY {key} HAVING sum(c) >= 2"""


KEY_CONFLICTS_SQL = f"{_versions_sql('accidents', 'Accident_Id')}\nUNION ALL\n{_versions_sql('roads', 'Num_Acc')}"

EXACT_DUPLICATE_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_distinct_rows,
       (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_extra_copies"""
    for t in ("accidents", "roads", "vehicles", "persons", "person_feed")
)


def _orphans_sql(table: str) -> str:
    return f"""SELECT '{table}' AS table_name, count(*) AS n_rows, count(*) FILTER (WHERE a.Num_Acc IS NULL) AS n_orphan_rows,
       count(DISTINCT CASE WHEN a.Num_Acc IS NULL THEN c.Num_Acc END) AS n_orphan_keys
FROM clean_{table} c LEFT JOIN clean_accidents a ON c.Num_Acc = a.Num_Acc"""


REFERENTIAL_INTEGRITY_AUDIT_SQL = f"""WITH {CLEAN_TABLES_CTE},
counts AS ({_orphans_sql('persons')} UNION ALL {_orphans_sql('roads')} UNION ALL {_orphans_sql('vehicles')})
SELECT *, {exact_percent_sql('n_orphan_rows', 'n_rows')} AS pct_orphan FROM counts"""

ORPHAN_PERSONS_SQL = f"""WITH {CLEAN_TABLES_CTE}
SELECT p.* FROM clean_persons p WHERE NOT EXISTS (SELECT 1 FROM clean_accidents a WHERE a.Num_Acc = p.Num_Acc)"""

ACCIDENTS_WITHOUT_ROAD_SQL = f"""WITH {CLEAN_TABLES_CTE}
SELECT a.Num_Acc, a.dep, a.date_accident FROM clean_accidents a
WHERE NOT EXISTS (SELECT 1 FROM clean_roads r WHERE r.Num_Acc = a.Num_Acc)"""

ACCIDENTS_WITHOUT_PERSONS_SQL = f"""WITH {CLEAN_TABLES_CTE}
SELECT a.Num_Acc, a.dep, a.date_accident FROM clean_accidents a
WHERE NOT EXISTS (SELECT 1 FROM clean_persons p WHERE p.Num_Acc = a.Num_Acc)"""

PERSONS_WITHOUT_VEHICLE_SQL = f"""WITH {CLEAN_TABLES_CTE}
SELECT p.Num_Acc, p.id_usager, p.id_vehicule, p.num_veh, p.catu, p.grav FROM clean_persons p
WHERE NOT EXISTS (SELECT 1 FROM clean_vehicles v WHERE v.Num_Acc = p.Num_Acc AND v.id_vehicule = p.id_vehicule)"""

VEHICLE_CATEGORY_COUNTS_SQL = f"""WITH {CLEAN_TABLES_CTE}
SELECT catv, count(*) AS n_vehicles, count(DISTINCT Num_Acc) AS n_accidents FROM clean_vehicles GROUP BY catv"""

VEHICLE_COUNT_DISTRIBUTION_SQL = f"""WITH {CLEAN_TABLES_CTE}
SELECT k AS vehicles_in_accident, count(*) AS n_accidents
FROM (SELECT Num_Acc, count(*) AS k FROM clean_vehicles GROUP BY Num_Acc) GROUP BY k"""
