from crashlens.__main__ import available_jobs, main
from crashlens.plans.reports import SEVERITY_BY_WEATHER_SQL
from tests.conftest import tables
from tests.oracle import assert_matches_sql


def test_every_job_is_offered():
    jobs = available_jobs()
    assert {"severity_by_weather", "person_facts", "silver_build", "clean_accidents_strict"} <= set(jobs)
    assert not any(name.startswith("_") for name in jobs)


def test_job_writes_its_result(spark, tmp_path):
    target = str(tmp_path / "out")
    main(["severity_by_weather", tables("sf0.001"), "--output", target])
    assert_matches_sql(spark.read.parquet(target), tables("sf0.001"), SEVERITY_BY_WEATHER_SQL)
