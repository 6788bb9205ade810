"""Yearly deliveries: a year delivered again replaces itself alone.  All rows are made up for the tests."""

import os

import pytest

from crashlens.plans.deliveries import deliver_year, read_years, superseded_folders, yearly_totals
from crashlens.sources.schemas import ACCIDENTS, PERSONS


def accidents(spark, *rows):
    """Raw accidents given as (key, month)."""
    return spark.createDataFrame([(k, 1, m, 2020, "08:10", *[None] * 10) for k, m in rows], ACCIDENTS.schema)


def persons(spark, *rows):
    """Raw persons given as (accident key, id, outcome)."""
    return spark.createDataFrame([(k, i, None, None, None, None, g, *[None] * 9) for k, i, g in rows], PERSONS.schema)


def files_below(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names}


@pytest.fixture()
def store(spark, workdir):
    folder = f"{workdir}/store"
    deliver_year(folder, 2019, accidents(spark, (1, 3), (2, 12), (None, 1)), persons(spark, (1, "a", 2), (1, "b", 1), (2, "c", 4), (9, "d", 2)))
    deliver_year(folder, 2020, accidents(spark, (1, 3), (11, 12), (12, 12)), persons(spark, (1, "a", 4), (11, "e", 2), (11, "e", 2), (12, "f", 2)))
    deliver_year(folder, 2022, accidents(spark, (21, 5)), persons(spark))
    return folder


def totals(spark, store):
    rows = yearly_totals(read_years(spark, store, "accidents"), read_years(spark, store, "persons")).orderBy("year").collect()
    return [tuple(r) for r in rows]


def test_totals_of_all_years(spark, store):
    # year, accidents, persons, deaths, rate, change; 2021 is missing, so 2022 has nothing to compare with.
    assert totals(spark, store) == [(2019, 2, 3, 1, 33.33, None), (2020, 3, 3, 2, 66.67, 1), (2022, 1, 0, 0, None, None)]


def test_corrected_year_replaces_only_itself(spark, store):
    before = {t: files_below(f"{store}/{t}") for t in ("accidents", "persons")}
    deliver_year(store, 2020, accidents(spark, (1, 3)), persons(spark, (1, "a", 4), (11, "e", 2), (12, "f", 2)))
    assert totals(spark, store) == [(2019, 2, 3, 1, 33.33, None), (2020, 1, 1, 0, 0.0, -1), (2022, 1, 0, 0, None, None)]
    for table, files in before.items():
        after = files_below(f"{store}/{table}")
        assert files.items() <= after.items()
        assert all("year=2020" in f for f in after.keys() - files.keys())
    old = superseded_folders(spark, store)
    assert len(old) == 2 and all("year=2020" in f and os.path.isdir(f) for f in old)


def test_same_delivery_again_changes_nothing(spark, store):
    before = totals(spark, store)
    deliver_year(store, 2019, accidents(spark, (1, 3), (2, 12), (None, 1)), persons(spark, (1, "a", 2), (1, "b", 1), (2, "c", 4), (9, "d", 2)))
    assert totals(spark, store) == before


def test_failed_delivery_changes_nothing(spark, store):
    before = totals(spark, store)
    broken = persons(spark, (1, "a", 4)).selectExpr("*", "raise_error('cut off') as bad").where("bad is null").drop("bad")
    with pytest.raises(Exception, match="cut off"):
        deliver_year(store, 2020, accidents(spark), broken)
    assert totals(spark, store) == before


def test_empty_delivery_and_selected_years(spark, store):
    deliver_year(store, 2020, accidents(spark), persons(spark))
    assert [r[0] for r in totals(spark, store)] == [2019, 2022]
    assert read_years(spark, store, "accidents", [2019]).select("year").distinct().collect() == [(2019,)]
    assert all("year=2019" in f for f in read_years(spark, store, "persons", [2019]).inputFiles())
    assert read_years(spark, store, "persons", []).count() == 0
