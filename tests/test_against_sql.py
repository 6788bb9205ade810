"""Every report, cleaning and audit job equals its reference SQL, on regular and on odd tables."""

import pytest

from crashlens import runs
from crashlens.plans import audits, cleaning, facts, feed, reports
from tests.conftest import tables
from tests.oracle import assert_matches_sql

CASES = {
    "severity_by_weather": (runs.severity_by_weather, reports.SEVERITY_BY_WEATHER_SQL),
    "person_facts": (runs.person_facts, facts.PERSON_FACTS_SQL),
    "road_category_profile": (runs.road_category_profile, reports.ROAD_CATEGORY_PROFILE_SQL),
    "department_death_ranking": (runs.department_death_ranking, reports.DEPARTMENT_DEATH_RANKING_SQL),
    "hourly_profile": (runs.hourly_profile, reports.HOURLY_PROFILE_SQL),
    "weekday_profile": (runs.weekday_profile, reports.WEEKDAY_PROFILE_SQL),
    "weekday_hour_grid": (runs.weekday_hour_grid, reports.WEEKDAY_HOUR_GRID_SQL),
    "monthly_profile": (runs.monthly_profile, reports.MONTHLY_PROFILE_SQL),
    "department_road_counts": (runs.department_road_counts, reports.DEPARTMENT_ROAD_COUNTS_SQL),
    "department_weather_mean_code": (runs.department_weather_mean_code, reports.DEPARTMENT_WEATHER_MEAN_CODE_SQL),
    "department_weather_severity": (runs.department_weather_severity, reports.DEPARTMENT_WEATHER_SEVERITY_SQL),
    "top_departments_by_deaths": (runs.top_departments_by_deaths, reports.TOP_DEPARTMENTS_BY_DEATHS_SQL),
    "departments_covering_half_of_deaths": (runs.departments_covering_half_of_deaths,
                                            reports.DEPARTMENTS_COVERING_HALF_OF_DEATHS_SQL),
    "department_peak_hour": (runs.department_peak_hour, reports.DEPARTMENT_PEAK_HOUR_SQL),
    "accidents_by_department": (runs.accidents_by_department, reports.ACCIDENTS_BY_DEPARTMENT_SQL),
    "hourly_accident_counts": (runs.hourly_accident_counts, reports.HOURLY_ACCIDENT_COUNTS_SQL),
    "accident_size_distribution": (runs.accident_size_distribution, reports.ACCIDENT_SIZE_DISTRIBUTION_SQL),
    "weather_road_grid": (runs.weather_road_grid, reports.WEATHER_ROAD_GRID_SQL),
    "severity_by_lighting": (runs.severity_by_lighting, reports.SEVERITY_BY_LIGHTING_SQL),
    "severity_by_collision_type": (runs.severity_by_collision_type, reports.SEVERITY_BY_COLLISION_TYPE_SQL),
    "severity_by_urban_area": (runs.severity_by_urban_area, reports.SEVERITY_BY_URBAN_AREA_SQL),
    "severity_by_surface": (runs.severity_by_surface, reports.SEVERITY_BY_SURFACE_SQL),
    "severity_by_speed_limit": (runs.severity_by_speed_limit, reports.SEVERITY_BY_SPEED_LIMIT_SQL),
    "severity_by_user_category": (runs.severity_by_user_category, reports.SEVERITY_BY_USER_CATEGORY_SQL),
    "severity_by_vehicle_category": (runs.severity_by_vehicle_category, reports.SEVERITY_BY_VEHICLE_CATEGORY_SQL),
    "collision_partner_matrix": (runs.collision_partner_matrix, reports.COLLISION_PARTNER_MATRIX_SQL),
    "severity_by_age_group": (runs.severity_by_age_group, reports.SEVERITY_BY_AGE_GROUP_SQL),
    "severity_by_safety_equipment": (runs.severity_by_safety_equipment, reports.SEVERITY_BY_SAFETY_EQUIPMENT_SQL),
    "department_monthly_trend": (runs.department_monthly_trend, reports.DEPARTMENT_MONTHLY_TREND_SQL),
    "severity_by_obstacle": (runs.severity_by_obstacle, reports.SEVERITY_BY_OBSTACLE_SQL),
    "severity_by_manoeuvre": (runs.severity_by_manoeuvre, reports.SEVERITY_BY_MANOEUVRE_SQL),
    "clean_accidents": (runs.clean_accidents, cleaning.CLEAN_ACCIDENTS_SQL),
    "clean_persons": (runs.clean_persons, cleaning.CLEAN_PERSONS_SQL),
    "clean_roads": (runs.clean_roads, cleaning.CLEAN_ROADS_SQL),
    "clean_vehicles": (runs.clean_vehicles, cleaning.CLEAN_VEHICLES_SQL),
    "cleaning_audit": (runs.cleaning_audit, cleaning.CLEANING_AUDIT_SQL),
    "rejected_accidents": (runs.rejected_accidents, cleaning.REJECTED_ACCIDENTS_SQL),
    "rejected_persons": (runs.rejected_persons, cleaning.REJECTED_PERSONS_SQL),
    "accident_parse_audit": (runs.accident_parse_audit, cleaning.ACCIDENT_PARSE_AUDIT_SQL),
    "person_outcome_counts": (runs.person_outcome_counts, cleaning.PERSON_OUTCOME_COUNTS_SQL),
    "key_conflicts": (runs.key_conflicts, audits.KEY_CONFLICTS_SQL),
    "exact_duplicate_summary": (runs.exact_duplicate_summary, audits.EXACT_DUPLICATE_SUMMARY_SQL),
    "referential_integrity_audit": (runs.referential_integrity_audit, audits.REFERENTIAL_INTEGRITY_AUDIT_SQL),
    "orphan_persons": (runs.orphan_persons, audits.ORPHAN_PERSONS_SQL),
    "accidents_without_road": (runs.accidents_without_road, audits.ACCIDENTS_WITHOUT_ROAD_SQL),
    "accidents_without_persons": (runs.accidents_without_persons, audits.ACCIDENTS_WITHOUT_PERSONS_SQL),
    "persons_without_vehicle": (runs.persons_without_vehicle, audits.PERSONS_WITHOUT_VEHICLE_SQL),
    "vehicle_category_counts": (runs.vehicle_category_counts, audits.VEHICLE_CATEGORY_COUNTS_SQL),
    "vehicle_count_distribution": (runs.vehicle_count_distribution, audits.VEHICLE_COUNT_DISTRIBUTION_SQL),
    "feed_file_sizes": (runs.feed_file_sizes, feed.FEED_FILE_SIZES_SQL),
    "feed_lateness_profile": (runs.feed_lateness_profile, feed.FEED_LATENESS_PROFILE_SQL),
    "feed_batch_reconciliation": (runs.feed_batch_reconciliation, feed.FEED_BATCH_RECONCILIATION_SQL),
}

ORDERED = {"severity_by_weather", "road_category_profile", "department_death_ranking", "hourly_profile",
           "weekday_profile", "weekday_hour_grid", "monthly_profile", "top_departments_by_deaths",
           "departments_covering_half_of_deaths", "severity_by_age_group",
           "department_monthly_trend"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    assert_matches_sql(job(spark, tables(folder)), tables(folder), sql, ordered=name in ORDERED)
