"""Running reports over delivered files: the final snapshot equals the batch aggregation,
also across stops and restarts, and the distinct estimate stays within its error bound."""

import pytest
from pyspark.sql import functions as F

from crashlens.sources.schemas import PERSON_FEED
from crashlens.sources.tables import read_parquet, table_path
from crashlens.streaming import (
    DEPARTMENT_TOTALS,
    DISTINCT_ACCIDENTS,
    WEATHER_SEVERITY,
    department_totals,
    read_feed_stream,
    read_snapshot,
    run_to_completion,
    start_live_reports,
    weather_severity,
)
from crashlens.streaming import feed as feed_module
from tests.conftest import tables
from tests.oracle import rows_of

FACTS = ["Num_Acc", "dep", "atm", "date_accident", "heure", "grav"]


@pytest.fixture(scope="module")
def feed(spark):
    """Forty delivered files of the odd feed (repeated rows, NULL departments and weather included)."""
    df = read_parquet(spark, table_path(tables("odd"), "person_feed"), PERSON_FEED.schema)
    names = [r[0] for r in df.select("file_name").distinct().orderBy("file_name").limit(40).collect()]
    return df.where(F.col("file_name").isin(names)).cache()


def deliver(feed_rows, landing, names):
    """Write each named file's rows as one headed CSV file, as a delivery would."""
    (feed_rows.where(F.col("file_name").isin(names)).select(*FACTS, "file_name")
     .repartition("file_name").write.mode("overwrite").partitionBy("file_name")
     .option("header", True).csv(landing))


def file_names(feed):
    return [r[0] for r in feed.select("file_name").distinct().orderBy("file_name").collect()]


def test_stream_totals_equal_batch(spark, feed, tmp_path):
    deliver(feed, str(tmp_path / "landing" / "w0"), file_names(feed))
    stream = read_feed_stream(spark, str(tmp_path / "landing"), max_files_per_trigger=7)
    run_to_completion(stream, DEPARTMENT_TOTALS, str(tmp_path / "ck"), str(tmp_path / "snap"))
    got = read_snapshot(spark, str(tmp_path / "snap"), DEPARTMENT_TOTALS)
    assert sorted(rows_of(got)) == sorted(rows_of(department_totals(feed)))
    ordered = [r["n_persons"] for r in got.collect()]
    assert ordered == sorted(ordered, reverse=True)


def test_weather_severity_stream_equals_batch(spark, feed, tmp_path):
    deliver(feed, str(tmp_path / "landing" / "w0"), file_names(feed))
    stream = read_feed_stream(spark, str(tmp_path / "landing"), max_files_per_trigger=1)
    run_to_completion(stream, WEATHER_SEVERITY, str(tmp_path / "ck"), str(tmp_path / "snap"))
    got = read_snapshot(spark, str(tmp_path / "snap"), WEATHER_SEVERITY)
    assert sorted(rows_of(got)) == sorted(rows_of(weather_severity(feed)))


def test_restart_counts_each_file_once(spark, feed, tmp_path):
    names = file_names(feed)
    landing, ck, snap = str(tmp_path / "landing"), str(tmp_path / "ck"), str(tmp_path / "snap")
    for wave, part in enumerate((names[:10], names[10:25], names[25:])):
        deliver(feed, f"{landing}/w{wave}", part)
        run_to_completion(read_feed_stream(spark, landing, max_files_per_trigger=4), DEPARTMENT_TOTALS, ck, snap)
    got = read_snapshot(spark, snap, DEPARTMENT_TOTALS)
    assert sorted(rows_of(got)) == sorted(rows_of(department_totals(feed)))


def test_distinct_accident_estimate_within_bound(spark, feed, tmp_path):
    deliver(feed, str(tmp_path / "landing" / "w0"), file_names(feed))
    run_to_completion(read_feed_stream(spark, str(tmp_path / "landing"), max_files_per_trigger=10),
                      DISTINCT_ACCIDENTS, str(tmp_path / "ck"), str(tmp_path / "snap"))
    got = {r["dep"]: (r["n_accidents"], r["n_persons"]) for r in read_snapshot(spark, str(tmp_path / "snap"), DISTINCT_ACCIDENTS).collect()}
    exact = {r["dep"]: (r["d"], r["n"]) for r in
             feed.groupBy("dep").agg(F.countDistinct("Num_Acc").alias("d"), F.count("*").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for dep, (estimate, persons) in got.items():
        distinct, rows = exact[dep]
        assert persons == rows
        assert abs(estimate - distinct) <= max(2 if distinct < 40 else 0, 0.05 * distinct)


def test_live_reports_run_side_by_side(spark, feed, tmp_path):
    deliver(feed, str(tmp_path / "landing" / "w0"), file_names(feed))
    queries = start_live_reports(spark, str(tmp_path / "landing"), str(tmp_path / "ck"),
                                 trigger={"availableNow": True}, snapshot_root=str(tmp_path / "snap"),
                                 max_files_per_trigger=20)
    for q in queries:
        q.awaitTermination()
    assert sorted(q.name for q in queries) == ["department_totals", "weather_severity"]
    got = read_snapshot(spark, str(tmp_path / "snap" / "weather_severity"), WEATHER_SEVERITY)
    assert sorted(rows_of(got)) == sorted(rows_of(weather_severity(feed)))


def test_many_files_are_listed_in_few_tasks(spark, tmp_path, monkeypatch):
    rows = spark.range(150).select(
        F.col("id").alias("Num_Acc"), F.lit("13").alias("dep"), F.lit(1).alias("atm"), F.lit("2022-07-14").alias("date_accident"),
        F.lit(8).alias("heure"), F.lit(2).alias("grav"))
    rows.repartitionByRange(150, "Num_Acc").write.option("header", True).csv(f"{tmp_path}/landing")
    started, start = [], feed_module.start_report
    monkeypatch.setattr(feed_module, "start_report", lambda *a, **k: started.append(start(*a, **k)) or started[-1])
    before = spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism")
    stream = read_feed_stream(spark, f"{tmp_path}/landing", max_files_per_trigger=1000)
    run_to_completion(stream, DEPARTMENT_TOTALS, f"{tmp_path}/checkpoint", f"{tmp_path}/snapshot")
    assert [tuple(r) for r in read_snapshot(spark, f"{tmp_path}/snapshot", DEPARTMENT_TOTALS).collect()] == [("13", 150, 150)]
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(str(started[0].runId)) for s in tracker.getJobInfo(job).stageIds]
    assert 0 < max(tracker.getStageInfo(s).numTasks for s in stages if tracker.getStageInfo(s)) < 100
    assert spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism") == before


def test_a_small_result_has_few_state_files(spark, feed, tmp_path):
    deliver(feed, f"{tmp_path}/landing", file_names(feed)[:5])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "100")
    try:
        run_to_completion(read_feed_stream(spark, f"{tmp_path}/landing", max_files_per_trigger=5), DEPARTMENT_TOTALS,
                          f"{tmp_path}/checkpoint", f"{tmp_path}/snapshot")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "100"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    parts = [p for p in (tmp_path / "checkpoint" / "state" / "0").iterdir() if p.name.isdigit()]
    assert 0 < len(parts) <= spark.sparkContext.defaultParallelism


def test_a_folder_is_listed_in_few_tasks_before_a_stream_starts(spark, tmp_path):
    for i in range(150):
        (tmp_path / f"landing/{i}").mkdir(parents=True)
        (tmp_path / f"landing/{i}/a.csv").write_text("Num_Acc,dep,atm,date_accident,heure,grav\n")
    spark.sparkContext.setJobGroup("first-listing", "")
    read_feed_stream(spark, f"{tmp_path}/landing")
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("first-listing") for s in tracker.getJobInfo(job).stageIds]
    assert 0 < max(tracker.getStageInfo(s).numTasks for s in stages) < 100
