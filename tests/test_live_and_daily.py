"""Live reports on the console, daily totals with late rows set aside, and exports of few rows.

All rows are made up for the tests.
"""

import datetime as dt
import os

import pytest

from crashlens.sources.schemas import PERSON_FACTS_SCHEMA
from crashlens.sources.tables import export_shards, read_shards
from crashlens.streaming import daily_totals, read_feed_stream, read_snapshot, replay_live, start_daily_totals
from crashlens.streaming.daily import DATED_FEED_SCHEMA

DAY = dt.date(2022, 3, 10)


def arrival(days, hour=0):
    return dt.datetime(2022, 3, 10, hour, 30, 15, 123456) + dt.timedelta(days=days)


# Key, department, weather, date, hour, outcome, file, arrival.
FILES = {
    "a": [(1, "75", 1, DAY, 8, 2, "a", arrival(0)), (1, "75", 1, DAY, 8, 2, "a", arrival(0)), (2, None, None, None, None, 2, "a", arrival(0))],
    "b": [(3, " 2a ", 2, DAY, 23, 1, "b", arrival(30, 23)), (4, 'x"y', 2, DAY + dt.timedelta(days=99), 1, 4, "b", arrival(30, 23))],
    "c": [(1, "75", 1, DAY, 8, 2, "c", arrival(31)), (1, "75", 1, DAY, 8, 2, "c", arrival(31)), (5, "13", 1, DAY - dt.timedelta(days=9), 0, 3, "c", arrival(31))],
}
LATE = sorted(FILES["c"])
# Date, persons in time, deaths in time, late rows.
TOTALS = [(DAY - dt.timedelta(days=9), 0, 0, 1), (DAY, 3, 2, 2), (DAY + dt.timedelta(days=99), 1, 0, 0), (None, 1, 1, 0)]


def deliver(spark, landing, name):
    (spark.createDataFrame(FILES[name], DATED_FEED_SCHEMA).coalesce(1).write.option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(f"{landing}/{name}"))


def run(spark, folder, files_per_batch):
    stream = read_feed_stream(spark, f"{folder}/landing", DATED_FEED_SCHEMA, files_per_batch)
    for query in start_daily_totals(stream, f"{folder}/totals", f"{folder}/late", f"{folder}/checkpoint", trigger={"availableNow": True}):
        query.awaitTermination()
        assert query.exception() is None


def results(spark, folder):
    totals = [tuple(r) for r in read_snapshot(spark, f"{folder}/totals", daily_totals()).collect()]
    return totals, sorted(tuple(r) for r in spark.read.parquet(f"{folder}/late").select(*DATED_FEED_SCHEMA.names).collect())


@pytest.mark.parametrize("files_per_batch", [1, 3])
def test_daily_totals_for_any_batching(spark, workdir, files_per_batch):
    for name in FILES:
        deliver(spark, f"{workdir}/landing", name)
    run(spark, workdir, files_per_batch)
    assert results(spark, workdir) == (TOTALS, LATE)


def test_daily_totals_across_stops(spark, workdir):
    for name in ("c", "a", "b"):
        deliver(spark, f"{workdir}/landing", name)
        run(spark, workdir, 1)
    # Started once more without new files: nothing is counted or stored again.
    run(spark, workdir, 1)
    assert results(spark, workdir) == (TOTALS, LATE)


def facts(spark, rows):
    return spark.createDataFrame(rows, PERSON_FACTS_SCHEMA)


def test_live_reports_print_every_snapshot(spark, workdir, capsys):
    departments = [f"{i:02d}" for i in range(1, 13)]
    rows = [(i, dep, 1 + i % 2, DAY, 8, 2 if i == 0 else 1) for i, dep in enumerate(departments)] + [(99, "13", None, None, None, 2)] * 3 + [(98, "", 1, DAY, 1, 4), (97, None, 1, DAY, 1, 4)]
    found = [tuple(r) for r in replay_live(facts(spark, rows), f"{workdir}/run", n_files=4).collect()]
    assert sorted(found, key=str) == sorted([
        *(("department", dep, 1, int(dep == "01"), None) for dep in departments), ("department", "13", 3, 3, None), ("department", None, 2, 0, None),
        ("weather", "1", 8, 1, 12.5), ("weather", "2", 6, 0, 0.0), ("weather", None, 3, 3, 100.0)], key=str)
    printed = capsys.readouterr().out
    for name in ("department_totals", "weather_severity"):
        assert [f"{name}, batch {i}" in printed for i in range(5)] == [True] * 4 + [False]
    last = printed.split("department_totals, batch 3")[1].split("only showing top 10 rows")[0]
    shown = [line.split("|")[1].strip() for line in last.splitlines() if line.startswith("|")]
    assert shown == ["dep", "13", "NULL", *departments[:8]]
    assert len(os.listdir(f"{workdir}/run/checkpoint")) == 2
    # Old snapshots go, the last three stay.
    assert sorted(f for f in os.listdir(f"{workdir}/run/snapshot/weather_severity") if f.startswith("epoch")) == [f"epoch={i}" for i in (1, 2, 3)]


@pytest.mark.parametrize("n_rows", [0, 1, 3, 40])
def test_export_always_writes_all_files(spark, workdir, n_rows):
    rows = [(i, "01", 1, DAY, 8, 2) for i in range(n_rows)]
    for _ in range(2):
        export_shards(facts(spark, rows), f"{workdir}/export", 5)
    files = [f for f in os.listdir(f"{workdir}/export") if f.endswith(".csv")]
    assert len(files) == 5
    for file in files:
        with open(f"{workdir}/export/{file}") as f:
            assert f.readline() == "Num_Acc,dep,atm,date_accident,heure,grav\n"
    assert sorted(tuple(r) for r in read_shards(spark, f"{workdir}/export", PERSON_FACTS_SCHEMA).collect()) == rows
