"""Silver and gold layers: written tables read back equal to the cleaning and report results."""

import pytest
from pyspark.sql import functions as F

from crashlens.plans import reports
from crashlens.plans.cleaning import CLEAN_ACCIDENTS_SQL, CLEANING_AUDIT_SQL
from crashlens.plans.pipeline import GOLD_BUILD_SQL, GOLD_REPORTS, batch_run, gold_build, silver_build, write_silver_tables
from crashlens.sources.tables import export_shards, load_bronze, read_shards, read_silver
from crashlens.sources.schemas import PERSON_FACTS_SCHEMA
from crashlens.plans.facts import PERSON_FACTS_SQL, person_facts
from crashlens.plans.cleaning import clean_all
from tests.conftest import tables
from tests.oracle import assert_matches_sql, duckdb_rows, rows_of


@pytest.fixture(scope="module")
def silver(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("layers") / "silver")
    audit = silver_build(spark, load_bronze(spark, tables("odd")), folder)
    assert_matches_sql(audit, tables("odd"), CLEANING_AUDIT_SQL)
    return folder


def test_silver_reads_back_as_cleaned_with_text_departments(spark, silver):
    accidents = read_silver(spark, silver, "accidents")
    assert dict(accidents.dtypes)["dep"] == "string"
    assert_matches_sql(accidents, tables("odd"), CLEAN_ACCIDENTS_SQL)
    assert accidents.where("dep = '01'").count() > 0
    assert accidents.where(F.col("dep").isNull()).count() > 0


def test_department_slice_reads_one_partition(spark, silver):
    sliced = read_silver(spark, silver, "accidents").where(F.col("dep") == "13")
    plan = sliced._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dep" in plan and "(dep" in plan
    assert sliced.count() == read_silver(spark, silver, "accidents").where("dep = '13'").count()
    assert sliced.where("dep <> '13'").count() == 0


def test_quarantine_written_next_to_silver(spark, silver):
    raw = load_bronze(spark, tables("odd"))
    rejected = spark.read.parquet(f"{silver}/rejected_accidents")
    assert rejected.count() + read_silver(spark, silver, "accidents").count() == raw["accidents"].count()
    rejected_p = spark.read.parquet(f"{silver}/rejected_persons")
    assert rejected_p.count() + read_silver(spark, silver, "persons").count() == raw["persons"].count()


def test_gold_build_writes_six_reports(spark, silver, tmp_path):
    gold = str(tmp_path / "gold")
    counts = gold_build(spark, silver, gold)
    assert_matches_sql(counts, tables("odd"), GOLD_BUILD_SQL)
    assert_matches_sql(spark.read.parquet(f"{gold}/severity_by_weather"), tables("odd"),
                       reports.SEVERITY_BY_WEATHER_SQL)
    assert_matches_sql(spark.read.parquet(f"{gold}/department_death_ranking"), tables("odd"),
                       reports.DEPARTMENT_DEATH_RANKING_SQL)
    assert sorted(r["report"] for r in counts.collect()) == sorted(GOLD_REPORTS)


def test_rerun_replaces_outputs(spark, tmp_path):
    run = str(tmp_path)
    first = batch_run(spark, load_bronze(spark, tables("odd")), f"{run}/s", f"{run}/g", f"{run}/a").collect()
    second = batch_run(spark, load_bronze(spark, tables("sf0.001")), f"{run}/s", f"{run}/g", f"{run}/a")
    assert_matches_sql(second, tables("sf0.001"), CLEANING_AUDIT_SQL)
    assert_matches_sql(read_silver(spark, f"{run}/s", "accidents"), tables("sf0.001"), CLEAN_ACCIDENTS_SQL)
    assert len(first) == 4


def test_shard_export_round_trip(spark, tmp_path):
    clean = clean_all(load_bronze(spark, tables("odd")))
    target = str(tmp_path / "export")
    export_shards(person_facts(clean["accidents"], clean["persons"]), target, 10)
    files = [p for p in (tmp_path / "export").iterdir() if p.name.endswith(".csv")]
    assert len(files) == 10
    assert all(f.read_text().startswith("Num_Acc,dep,atm,date_accident,heure,grav\n") for f in files)
    back = read_shards(spark, target, PERSON_FACTS_SCHEMA)
    assert_matches_sql(back, tables("odd"), PERSON_FACTS_SQL)


def test_csv_bronze_matches_parquet(spark, tmp_path):
    raw = load_bronze(spark, tables("odd"))
    for name, df in raw.items():
        df.write.option("header", True).option("sep", ";").option("encoding", "ISO-8859-1").csv(
            str(tmp_path / f"{name}.csv"))
    text = load_bronze(spark, str(tmp_path), fmt="csv")
    for name in raw:
        assert text[name].columns == raw[name].columns
        assert text[name].count() == raw[name].count()
    got, want = rows_of(text["vehicles"]), rows_of(raw["vehicles"])
    assert sorted(got) == sorted(want)
    _, sql_rows = duckdb_rows(tables("odd"), "SELECT count(*) FROM accidents")
    assert text["accidents"].count() == sql_rows[0][0]


def test_strict_silver_build_writes_nothing_on_malformed_input(spark, tmp_path):
    from crashlens.plans.cleaning import MalformedInputError

    target = tmp_path / "strict-silver"
    with pytest.raises(MalformedInputError):
        silver_build(spark, load_bronze(spark, tables("odd")), str(target), strict=True)
    assert not target.exists()


def test_empty_and_missing_departments_stay_apart(spark, workdir):
    # Made-up accidents: an empty department, a missing one and a named one.
    raw = load_bronze(spark, tables("odd"))
    few = raw["accidents"].where("Num_Acc is not null and hrmn = '08:11'").limit(1)
    keys = F.explode(F.array(*[F.struct(F.lit(k).cast("long").alias("Num_Acc"), F.lit(d).cast("string").alias("dep")) for k, d in ((1, ""), (2, None), (3, "01"))]))
    rows = few.drop("Num_Acc", "dep").withColumn("made", keys).select("*", "made.*").select(*raw["accidents"].columns)
    write_silver_tables({**raw, "accidents": rows}, workdir, ["accidents"])
    stored = read_silver(spark, workdir, "accidents")
    assert sorted((r["Num_Acc"], r["dep"]) for r in stored.collect()) == [(1, ""), (2, None), (3, "01")]
    assert [r["Num_Acc"] for r in stored.where("dep = ''").collect()] == [1]
