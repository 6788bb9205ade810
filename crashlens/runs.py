"""Ready-to-run jobs: each takes a Spark session and the folder holding the tables.

The folder holds one Parquet table per name (``accidents``, ``roads``,
``vehicles``, ``persons``, ``person_feed``), read with the declared schemas.
Each function returns the job's result as a lazy DataFrame; jobs that write
tables (silver, gold, exports) do so under a fresh folder inside the shared
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.plans import alerts, audits, feed, hotspots, intervals, odds, reports, risk
from crashlens.plans.cleaning import (
    CLEAN_ACCIDENTS_SQL,
    audit,
    check_accidents_well_formed,
    clean_all,
    clean_accidents as clean_accident_rows,
    clean_persons as clean_person_rows,
    clean_roads as clean_road_rows,
    clean_vehicles as clean_vehicle_rows,
    exact_percent_sql,
    parse_audit,
    raw_outcome_counts,
    rejected_accidents as rejected_accident_rows,
    rejected_persons as rejected_person_rows,
)
from crashlens.plans.facts import PERSON_FACTS_CTE, PERSON_FACTS_SQL, accident_outcomes, person_facts as person_fact_rows
from crashlens.plans.pipeline import batch_run as run_batch, gold_build as build_gold, silver_build as build_silver, write_silver_tables
from crashlens.session import fresh_folder
from crashlens.sources.schemas import PERSON_FACTS_SCHEMA, PERSON_FEED
from crashlens.sources.tables import (
    export_shards,
    load_bronze,
    read_parquet,
    read_raw,
    read_shards,
    read_silver,
    row_counts,
    table_path,
)
from crashlens.streaming.live import replay_live


def _raw(spark: SparkSession, tables: str) -> dict[str, DataFrame]:
    return {name: read_raw(spark, tables, name) for name in ("accidents", "roads", "vehicles", "persons")}


def _accidents(spark: SparkSession, tables: str, *columns: str) -> DataFrame:
    """Cleaned accidents with the key and these columns alone."""
    return clean_accident_rows(read_raw(spark, tables, "accidents"), columns=columns)


def _persons(spark: SparkSession, tables: str, *columns: str) -> DataFrame:
    """Cleaned persons with their key, id and outcome, and these columns alone."""
    return clean_person_rows(read_raw(spark, tables, "persons"), columns=["grav", *columns])


def _vehicles(spark: SparkSession, tables: str, *columns: str) -> DataFrame:
    """Cleaned vehicles with their key and id, and these columns alone."""
    return clean_vehicle_rows(read_raw(spark, tables, "vehicles"), columns=columns)


def _roads(spark: SparkSession, tables: str, *columns: str) -> DataFrame:
    """Cleaned roads with the key and these columns alone."""
    return clean_road_rows(read_raw(spark, tables, "roads"), columns=columns)


def _outcomes(spark: SparkSession, tables: str, *dimensions: str) -> DataFrame:
    """Person counts per accident, with the accident's ``dimensions``."""
    return accident_outcomes(_accidents(spark, tables, *dimensions), _persons(spark, tables), dimensions)


def _outcomes_with_roads(spark: SparkSession, tables: str, *dimensions: str) -> DataFrame:
    return reports.with_roads(_outcomes(spark, tables, *dimensions), _roads(spark, tables, "catr", "surf", "vma"))


def _feed(spark: SparkSession, tables: str) -> DataFrame:
    return read_parquet(spark, table_path(tables, "person_feed"), PERSON_FEED.schema)


# Cleaning ---------------------------------------------------------------------------------------

def clean_accidents(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned accidents: derived hour and date, valid hours, one row per key, parsed coordinates."""
    return clean_accident_rows(read_raw(spark, tables, "accidents"))


def clean_accidents_strict(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned accidents, failing before any work if a raw hour, date or coordinate is malformed."""
    raw = read_raw(spark, tables, "accidents")
    check_accidents_well_formed(raw)
    return clean_accident_rows(raw, strict=True)


def clean_persons(spark: SparkSession, tables: str) -> DataFrame:
    """Persons with a key and a recorded outcome, exact duplicate rows kept once."""
    return clean_person_rows(read_raw(spark, tables, "persons"))


def clean_roads(spark: SparkSession, tables: str) -> DataFrame:
    """One road row per accident key."""
    return clean_road_rows(read_raw(spark, tables, "roads"))


def clean_vehicles(spark: SparkSession, tables: str) -> DataFrame:
    """Vehicles with a key, exact duplicate rows kept once."""
    return clean_vehicle_rows(read_raw(spark, tables, "vehicles"))


def cleaning_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Rows before and after cleaning, dropped rows and their share, per raw table."""
    # Keys and ids alone tell how many rows are kept.
    clean = {"accidents": _accidents(spark, tables), "persons": clean_person_rows(read_raw(spark, tables, "persons"), columns=()),
             "roads": _roads(spark, tables), "vehicles": _vehicles(spark, tables)}
    return audit(_raw(spark, tables), clean)


def rejected_accidents(spark: SparkSession, tables: str) -> DataFrame:
    """Raw accident rows removed by cleaning, each with the first rule that removed it."""
    return rejected_accident_rows(read_raw(spark, tables, "accidents"))


def rejected_persons(spark: SparkSession, tables: str) -> DataFrame:
    """Raw person rows removed by cleaning, each with the first rule that removed it."""
    return rejected_person_rows(read_raw(spark, tables, "persons"))


def accident_parse_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Per derived accident field: present raw values and values that fail to parse."""
    return parse_audit(read_raw(spark, tables, "accidents"))


def person_outcome_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Raw person rows per outcome code, flagged valid or not."""
    return raw_outcome_counts(read_raw(spark, tables, "persons"))


# Data quality -----------------------------------------------------------------------------------

def key_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Accident keys repeated in raw accidents or roads, with their number of distinct versions."""
    raw = _raw(spark, tables)
    return audits.key_conflicts(raw["accidents"], raw["roads"])


def exact_duplicate_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Rows, distinct rows and extra exact copies per raw table."""
    raw = _raw(spark, tables)
    raw["person_feed"] = _feed(spark, tables)
    return audits.exact_duplicates(raw)


def referential_integrity_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Per child table, cleaned rows and keys pointing to no cleaned accident."""
    return audits.referential_integrity({"accidents": _accidents(spark, tables), "persons": _persons(spark, tables),
                                         "roads": _roads(spark, tables), "vehicles": _vehicles(spark, tables)})


def orphan_persons(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned persons whose accident does not survive cleaning."""
    raw = read_raw(spark, tables, "persons")
    return audits.orphan_persons(clean_person_rows(raw), _accidents(spark, tables), raw_persons=raw)


def accidents_without_road(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned accidents without a cleaned road row."""
    return audits.accidents_without(_accidents(spark, tables, "dep", "date_accident"), _roads(spark, tables))


def accidents_without_persons(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned accidents without any cleaned person."""
    return audits.accidents_without(_accidents(spark, tables, "dep", "date_accident"), _persons(spark, tables))


def persons_without_vehicle(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned persons whose vehicle reference matches no cleaned vehicle of the accident."""
    persons = _persons(spark, tables, "id_vehicule", "num_veh", "catu")
    return audits.persons_without_vehicle(persons, _vehicles(spark, tables))


def vehicle_category_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned vehicles and distinct accidents per vehicle category."""
    return audits.vehicle_category_counts(_vehicles(spark, tables, "catv"))


def vehicle_count_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Number of accident keys having exactly k cleaned vehicles."""
    return audits.vehicle_count_distribution(_vehicles(spark, tables))


def accident_size_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Number of accidents having exactly k persons in the person facts."""
    return reports.accident_size_distribution(_outcomes(spark, tables))


# Person facts and reports -----------------------------------------------------------------------

def person_facts(spark: SparkSession, tables: str) -> DataFrame:
    """One row per cleaned person of a surviving accident, with the accident's attributes."""
    accidents = _accidents(spark, tables, "dep", "atm", "date_accident", "heure")
    return person_fact_rows(accidents, _persons(spark, tables), raw_persons=read_raw(spark, tables, "persons"))


def severity_by_weather(spark: SparkSession, tables: str) -> DataFrame:
    """Persons, deaths and fatality rate per weather condition, highest rate first."""
    return reports.severity_by_weather(_outcomes(spark, tables, "atm"))


def road_category_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per road category: persons, mean speed limit, deaths and share on wet roads."""
    return reports.road_category_profile(_outcomes_with_roads(spark, tables))


def department_death_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Departments ranked by deaths, with the cumulative share of all deaths."""
    return reports.department_death_ranking(_outcomes(spark, tables, "dep"))


def top_departments_by_deaths(spark: SparkSession, tables: str) -> DataFrame:
    """The twenty departments with the most deaths."""
    return reports.top_departments_by_deaths(reports.department_death_ranking(_outcomes(spark, tables, "dep")))


def departments_covering_half_of_deaths(spark: SparkSession, tables: str) -> DataFrame:
    """Top departments until half of all deaths is reached."""
    return reports.departments_covering_half_of_deaths(reports.department_death_ranking(_outcomes(spark, tables, "dep")))


def hourly_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per hour of day: persons, deaths, fatality rate and rank by volume."""
    return reports.hourly_profile(_outcomes(spark, tables, "heure"))


def weekday_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per day of week (1 = Sunday): persons, deaths and fatality rate."""
    return reports.weekday_profile(_outcomes(spark, tables, "date_accident"))


def weekday_hour_grid(spark: SparkSession, tables: str) -> DataFrame:
    """Persons and deaths per day of week and hour."""
    return reports.weekday_hour_grid(_outcomes(spark, tables, "date_accident", "heure"))


def monthly_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per calendar month: persons, deaths and fatality rate."""
    return reports.monthly_profile(_outcomes(spark, tables, "date_accident"))


def department_weather_severity(spark: SparkSession, tables: str) -> DataFrame:
    """Persons, deaths and fatality rate per department and weather."""
    return reports.severity(_outcomes(spark, tables, "dep", "atm"), ["dep", "atm"])


def department_weather_mean_code(spark: SparkSession, tables: str) -> DataFrame:
    """Persons and plain mean outcome code per department and weather."""
    return reports.department_weather_mean_code(_outcomes(spark, tables, "dep", "atm"))


def department_peak_hour(spark: SparkSession, tables: str) -> DataFrame:
    """For each department, the hour(s) with the most persons involved."""
    return reports.department_peak_hour(_outcomes(spark, tables, "dep", "heure"))


def severity_by_lighting(spark: SparkSession, tables: str) -> DataFrame:
    """Fatality rate per lighting condition."""
    return reports.severity(_outcomes(spark, tables, "lum"), ["lum"])


def severity_by_collision_type(spark: SparkSession, tables: str) -> DataFrame:
    """Fatality rate per collision type."""
    return reports.severity(_outcomes(spark, tables, "col"), ["col"])


def severity_by_urban_area(spark: SparkSession, tables: str) -> DataFrame:
    """Fatality rate inside and outside built-up areas."""
    return reports.severity(_outcomes(spark, tables, "agg"), ["agg"])


def severity_by_surface(spark: SparkSession, tables: str) -> DataFrame:
    """Fatality rate per road surface condition."""
    return reports.severity(_outcomes_with_roads(spark, tables), ["surf"])


def severity_by_speed_limit(spark: SparkSession, tables: str) -> DataFrame:
    """Fatality rate per posted speed limit, values as stored."""
    return reports.severity(_outcomes_with_roads(spark, tables), ["vma"])


def weather_road_grid(spark: SparkSession, tables: str) -> DataFrame:
    """Persons, deaths and fatality rate per weather and road category."""
    return reports.severity(_outcomes_with_roads(spark, tables, "atm"), ["atm", "catr"])


def severity_by_user_category(spark: SparkSession, tables: str) -> DataFrame:
    """Fatality rate for drivers, passengers and pedestrians."""
    return reports.severity_by_person_attribute(_accidents(spark, tables), _persons(spark, tables, "catu"), "catu")


def severity_by_age_group(spark: SparkSession, tables: str) -> DataFrame:
    """Fatality rate per age band at the time of the accident."""
    return reports.severity_by_age_group(_accidents(spark, tables, "an"), _persons(spark, tables, "an_nais"))


def severity_by_safety_equipment(spark: SparkSession, tables: str) -> DataFrame:
    """Fatality rate per first safety equipment code."""
    return reports.severity_by_safety_equipment(_accidents(spark, tables), _persons(spark, tables, "secu1"))


def department_monthly_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Persons, deaths and fatality rate per department and month."""
    return reports.department_monthly_trend(_outcomes(spark, tables, "dep", "date_accident"))


def severity_by_obstacle(spark: SparkSession, tables: str) -> DataFrame:
    """Fatality rate per fixed obstacle hit by the person's vehicle."""
    return reports.severity_by_obstacle(_accidents(spark, tables), _persons(spark, tables, "id_vehicule"),
                                   _vehicles(spark, tables, "obs"))


def severity_by_manoeuvre(spark: SparkSession, tables: str) -> DataFrame:
    """Fatality rate per main manoeuvre of the person's vehicle."""
    return reports.severity_by_manoeuvre(_accidents(spark, tables), _persons(spark, tables, "id_vehicule"),
                                   _vehicles(spark, tables, "manv"))


def severity_by_vehicle_category(spark: SparkSession, tables: str) -> DataFrame:
    """Fatality rate per category of the person's vehicle."""
    return reports.severity_by_vehicle_category(_accidents(spark, tables), _persons(spark, tables, "id_vehicule"),
                                   _vehicles(spark, tables, "catv"))


def collision_partner_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Fatality rate per own and opposing vehicle category, in collisions of two vehicles."""
    return reports.collision_partner_matrix(_accidents(spark, tables), _persons(spark, tables, "id_vehicule", "catu"),
                                            _vehicles(spark, tables, "catv"))


def department_road_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Accidents per department and road category."""
    return reports.department_road_counts(_accidents(spark, tables, "dep"), _roads(spark, tables, "catr"))


def department_road_counts_broadcast(spark: SparkSession, tables: str, max_bytes: int = 10_000_000) -> DataFrame:
    """Accidents per department and road category, broadcasting the road side within a size bound."""
    return reports.department_road_counts_within(_accidents(spark, tables, "dep"), _roads(spark, tables, "catr"), max_bytes)


def accidents_by_department(spark: SparkSession, tables: str) -> DataFrame:
    """True accident counts, fatal accidents and persons per department."""
    return reports.accident_counts(_accidents(spark, tables, "dep"), _persons(spark, tables), "dep", with_persons=True)


def hourly_accident_counts(spark: SparkSession, tables: str) -> DataFrame:
    """True accident counts and fatal accidents per hour of day."""
    return reports.accident_counts(_accidents(spark, tables, "heure"), _persons(spark, tables), "heure", with_persons=False)


def accident_hotspots(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of accidents within 500 metres of each other, with their persons and deaths."""
    return hotspots.accident_hotspots(_accidents(spark, tables, "lat", "long"), _persons(spark, tables))


def death_odds_by_factor(spark: SparkSession, tables: str) -> DataFrame:
    """Odds of death by weather, road category, surface, hour and weekday, each with the others held equal."""
    outcomes = _outcomes_with_roads(spark, tables, "atm", "heure", "date_accident").withColumn("weekday", reports.weekday_of())
    return odds.death_odds_by_factor(outcomes, ["atm", "catr", "surf", "heure", "weekday"])


def serious_accident_risk(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted risk of each accident that someone was killed or badly hurt, and whether it was so."""
    return risk.serious_accident_risk(clean_all(_raw(spark, tables)), fresh_folder(spark, "risk-model"))


def fatality_rate_intervals(spark: SparkSession, tables: str) -> DataFrame:
    """Fatality rates by weather, department, hour, weekday and road category, with their range by chance."""
    return intervals.fatality_rate_intervals(_outcomes(spark, tables, "atm", "dep", "heure", "date_accident"), _roads(spark, tables, "catr"))


def department_death_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Days on which a department's deaths had built up well above their usual level."""
    return alerts.department_death_alerts(_outcomes(spark, tables, "dep", "date_accident"))


# Feed (batch) -----------------------------------------------------------------------------------

def feed_file_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """Rows, deaths and arrival time per delivered feed file."""
    return feed.feed_file_sizes(_feed(spark, tables))


def feed_lateness_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Feed rows and deaths per number of days between accident and arrival."""
    return feed.feed_lateness_profile(_feed(spark, tables))


def feed_batch_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Persons per department in the feed versus the batch person facts."""
    return feed.feed_batch_reconciliation(_feed(spark, tables), _outcomes(spark, tables, "dep"))


# Layers and exports -----------------------------------------------------------------------------

def _silver(spark: SparkSession, tables: str, *names: str) -> str:
    """A new silver layer that holds the named tables alone."""
    silver = fresh_folder(spark, "silver")
    write_silver_tables(load_bronze(spark, tables), silver, names)
    return silver


def silver_build(spark: SparkSession, tables: str) -> DataFrame:
    """Clean the raw tables, write the silver layer and return the cleaning audit."""
    return build_silver(spark, load_bronze(spark, tables), fresh_folder(spark, "silver"))


def gold_build(spark: SparkSession, tables: str) -> DataFrame:
    """Build silver, then write the six gold reports and return their row counts."""
    return build_gold(spark, _silver(spark, tables, "accidents", "persons", "roads"), fresh_folder(spark, "gold"))


def batch_run(spark: SparkSession, tables: str) -> DataFrame:
    """Raw tables to silver to gold in one call, returning the cleaning audit."""
    run = fresh_folder(spark, "batch")
    return run_batch(spark, load_bronze(spark, tables), f"{run}/silver", f"{run}/gold", f"{run}/audit")


def silver_reload(spark: SparkSession, tables: str) -> DataFrame:
    """Silver accidents read back with their declared schema."""
    return read_silver(spark, _silver(spark, tables, "accidents"), "accidents")


def silver_department_slice(spark: SparkSession, tables: str, department: str = "13") -> DataFrame:
    """Silver accidents of one department, reading only its partition."""
    accidents = read_silver(spark, _silver(spark, tables, "accidents"), "accidents")
    return accidents.where(F.col("dep") == department)


def silver_partition_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned accidents stored per department partition."""
    accidents = read_silver(spark, _silver(spark, tables, "accidents"), "accidents")
    return accidents.groupBy("dep").agg(F.count(F.lit(1)).alias("n_accidents"))


def severity_by_weather_for_department(spark: SparkSession, tables: str, department: str = "75") -> DataFrame:
    """Weather severity of one department, from its silver partition."""
    silver = _silver(spark, tables, "accidents", "persons")
    accidents = read_silver(spark, silver, "accidents").where(F.col("dep") == department)
    outcomes = accident_outcomes(accidents, read_silver(spark, silver, "persons"), ["atm"])
    return reports.severity_by_weather(outcomes)


def person_facts_shard_export(spark: SparkSession, tables: str, n_shards: int = 10) -> DataFrame:
    """Person facts written as headed CSV shards and read back."""
    target = fresh_folder(spark, "person-facts-export")
    export_shards(person_facts(spark, tables), target, n_shards)
    return read_shards(spark, target, PERSON_FACTS_SCHEMA)


def live_reports_run(spark: SparkSession, tables: str) -> DataFrame:
    """Person facts fed file by file to two live reports, which print each snapshot; their final results."""
    return replay_live(person_facts(spark, tables), fresh_folder(spark, "live"))


def bronze_counts(spark: SparkSession, tables: str, fmt: str = "parquet") -> DataFrame:
    """Raw row counts of the four tables, as loaded with their declared schemas."""
    return row_counts(load_bronze(spark, tables, fmt), "table_name", "n_rows")


# Reference SQL (DuckDB dialect) for the layer jobs, over the raw tables registered as views.
SILVER_RELOAD_SQL = CLEAN_ACCIDENTS_SQL
SILVER_DEPARTMENT_SLICE_SQL = f"SELECT * FROM ({CLEAN_ACCIDENTS_SQL}) WHERE dep = '13'"
SILVER_PARTITION_COUNTS_SQL = f"SELECT dep, count(*) AS n_accidents FROM ({CLEAN_ACCIDENTS_SQL}) GROUP BY dep"
SEVERITY_BY_WEATHER_FOR_DEPARTMENT_SQL = f"""WITH {PERSON_FACTS_CTE},
totals AS (SELECT atm, count(*) AS n_persons, count(*) FILTER (WHERE grav = 2) AS n_killed
           FROM person_facts WHERE dep = '75' GROUP BY atm)
SELECT *, {exact_percent_sql('n_killed', 'n_persons')} AS pct_killed FROM totals
ORDER BY pct_killed DESC NULLS LAST, atm ASC NULLS LAST"""
PERSON_FACTS_SHARD_EXPORT_SQL = PERSON_FACTS_SQL
LIVE_REPORTS_SQL = f"""WITH {PERSON_FACTS_CTE},
departments AS (SELECT nullif(dep, '') AS v, count(*) AS n, count(*) FILTER (WHERE grav = 2) AS k FROM person_facts GROUP BY ALL),
weather AS (SELECT atm::VARCHAR AS v, count(*) AS n, count(*) FILTER (WHERE grav = 2) AS k FROM person_facts GROUP BY ALL)
SELECT 'department' AS report, v AS group_value, n AS n_persons, k AS n_killed, NULL::DOUBLE AS pct_killed FROM departments
UNION ALL SELECT 'weather', v, n, k, {exact_percent_sql('k', 'n')} FROM weather"""
BRONZE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows FROM {t}" for t in ("accidents", "roads", "vehicles", "persons")
)
