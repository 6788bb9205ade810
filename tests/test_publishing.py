"""Deliveries are published whole or not at all.  All rows are made up for the tests."""

import pytest

from crashlens.plans.publishing import publish_if_sound, published_tables, read_checks
from crashlens.sources.schemas import ACCIDENTS, PERSONS, ROADS, VEHICLES
from crashlens.sources.tables import read_silver


def delivery(spark, accidents, persons):
    """Raw tables with these accident keys and (accident key, outcome) of persons; each accident has a road and a vehicle."""
    return {
        "accidents": spark.createDataFrame([(k, 1, 2, 2022, "08:10", *[None] * 10) for k in accidents], ACCIDENTS.schema),
        "roads": spark.createDataFrame([(k, 3, *[None] * 16) for k in (1, 2)], ROADS.schema),
        "vehicles": spark.createDataFrame([(k, f"v{k}", *[None] * 9) for k in (1, 2)], VEHICLES.schema),
        "persons": spark.createDataFrame([(k, f"p{i}", None, None, None, None, g, *[None] * 9) for i, (k, g) in enumerate(persons)], PERSONS.schema),
    }


def live(spark, store):
    tables = published_tables(spark, store)
    deaths = spark.read.parquet(f"{tables.gold}/severity_by_weather").selectExpr("sum(n_killed)").first()[0]
    return read_silver(spark, tables.silver, "accidents").count(), deaths


def checks(result):
    return {(r["check_name"], r["table_name"]): (r["value"], r["passed"], r["published"]) for r in result.collect()}


def test_refused_delivery_leaves_published_tables_as_they_are(spark, workdir):
    store = f"{workdir}/store"
    assert published_tables(spark, store) is None
    first = checks(publish_if_sound(spark, delivery(spark, [1, 2], [(1, 2), (2, 4)]), store))
    assert len(first) == 7 and set(first.values()) == {(0.0, True, True)}
    assert live(spark, store) == (2, 1)

    # Accident 2 is missing: half of the rows in the other tables belong to none.
    cut_off = checks(publish_if_sound(spark, delivery(spark, [1], [(1, 2), (2, 2)]), store))
    assert {k for k, (_, passed, _) in cut_off.items() if not passed} == {("orphans", t) for t in ("persons", "roads", "vehicles")}
    assert cut_off["orphans", "persons"] == (50.0, False, False) and cut_off["dropped", "accidents"] == (0.0, True, False)
    assert live(spark, store) == (2, 1)
    assert read_checks(spark, store).groupBy("published").count().orderBy("published").collect() == [(False, 7), (True, 7)]

    publish_if_sound(spark, delivery(spark, [1, 2], [(1, 2), (2, 2)]), store)
    assert live(spark, store) == (2, 2)


def test_limits_and_empty_tables(spark, workdir):
    # Cleaning drops the person without a recorded outcome.
    raw = delivery(spark, [1, 2], [(1, 2), (2, None)])
    assert checks(publish_if_sound(spark, raw, f"{workdir}/a"))["dropped", "persons"] == (50.0, False, False)
    assert checks(publish_if_sound(spark, raw, f"{workdir}/b", {"dropped": 50.0, "orphans": 0.0}))["dropped", "persons"] == (50.0, True, True)
    empty = checks(publish_if_sound(spark, delivery(spark, [1, 2], []), f"{workdir}/c"))
    assert empty["dropped", "persons"] == empty["orphans", "persons"] == (None, False, False)


def test_failed_build_publishes_nothing(spark, workdir):
    store = f"{workdir}/store"
    raw = delivery(spark, [1, 2], [(1, 2), (2, 4)])
    raw["roads"] = raw["roads"].selectExpr("*", "raise_error('cut off') as bad").where("bad is null").drop("bad")
    with pytest.raises(Exception, match="cut off"):
        publish_if_sound(spark, raw, store)
    assert published_tables(spark, store) is None
