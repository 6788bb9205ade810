"""Components, groups of close places and accident black spots against brute force.  All places are made up."""

import math
import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from crashlens.operators import places
from crashlens.operators.components import connected_components
from crashlens.operators.places import DIRECT_COMPARISONS, groups_within_reach
from crashlens.plans.cleaning import clean_accidents, clean_persons
from crashlens.plans.hotspots import accident_hotspots
from crashlens.sources.tables import read_raw
from tests.conftest import tables


def joined(nodes, linked):
    """The smallest node that each node reaches."""
    group = {n: n for n in nodes}

    def root(n):
        while group[n] != n:
            n = group[n]
        return n

    for a, b in linked:
        a, b = sorted((root(a), root(b)))
        group[b] = a
    return {n: root(n) for n in nodes}


def test_components(spark):
    rng = random.Random(4)
    chain = [(i, i + 1) for i in range(1000, 1400)]
    star = [(5, n) for n in range(2000, 2300)]
    mixed = [(rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(180)]
    links = [*chain, *star, *mixed, (7, 7), (9, 8), (8, 9)]
    real = [(a, b) for a, b in links if a != b]
    expected = joined({n for link in real for n in link}, real)
    found = connected_components(spark.createDataFrame(links, "a long, b long").repartition(5)).collect()
    assert {r["node"]: r["component"] for r in found} == expected and len(found) == len(expected)
    assert connected_components(spark.createDataFrame([(1, 1)], "a long, b long")).count() == 0


def metres(a, b):
    (lat1, long1), (lat2, long2) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((long2 - long1) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(h))


def brute_force(places, reach):
    """Group of each place by id, comparing all pairs that are close in latitude."""
    order = sorted((lat, i) for i, (lat, _) in places.items())
    links = []
    for at, (lat, i) in enumerate(order):
        for lat2, j in order[at + 1 :]:
            if (lat2 - lat) * 111_000 > reach * 1.01:
                break
            if metres(places[i], places[j]) <= reach:
                links.append((i, j))
    group = joined(places, links)
    sizes = {}
    for g in group.values():
        sizes[g] = sizes.get(g, 0) + 1
    return {i: g for i, g in group.items() if sizes[g] > 1}


def found_groups(spark, places, reach):
    df = spark.createDataFrame([(i, *p) for i, p in places.items()], "id long, y double, x double")
    rows = groups_within_reach(df, "id", "y", "x", reach).collect()
    assert len({r["id"] for r in rows}) == len(rows)
    return {r["id"]: r["group_id"] for r in rows}


def test_scattered_places_and_edges_of_the_map(spark):
    rng = random.Random(1)
    places = [(48.8 + rng.uniform(0, 0.12), 2.3 + rng.uniform(0, 0.16)) for _ in range(700)]
    places += [(rng.uniform(-17.02, -17), 180 - rng.uniform(0, 0.01)) for _ in range(15)] + [(rng.uniform(-17.02, -17), rng.uniform(0, 0.01) - 180) for _ in range(15)]
    places += [(90 - rng.uniform(0, 0.01), rng.uniform(-180, 180)) for _ in range(20)] + [(-90.0, 10.0), (-90.0, -170.0)]
    places += [(10.0, 20.0), (10.0, 20.0), (10.0, 20.1)]
    places = dict(enumerate(places))
    expected = brute_force(places, 500)
    assert found_groups(spark, places, 500) == expected
    assert len(set(expected.values())) > 40 and any(places[i][1] > 0 > places[g][1] or places[i][1] < 0 < places[g][1] for i, g in expected.items())


def test_crowded_cells_are_compared_in_parts(spark):
    # Two crowds of a hundred metres across, with 499.8 or 500.2 metres between their nearest places.
    rng = random.Random(2)
    per_degree = 6_371_000 * math.pi / 180

    def crowd(south):
        # The nearest place to the other crowd lies exactly at the edge.
        return [(south, 5.0)] + [(south - rng.uniform(2, 100) / per_degree, 5 + rng.uniform(0, 0.0008)) for _ in range(300)]

    for gap, n_groups in ((499.8, 1), (500.2, 2)):
        first = crowd(44.0)
        second = [(44.0 + (gap / per_degree) + (44.0 - lat), long) for lat, long in crowd(44.0)]
        places = dict(enumerate(first + second))
        assert len(first) * len(second) > DIRECT_COMPARISONS
        groups = found_groups(spark, places, 500)
        assert groups == brute_force(places, 500) and len(set(groups.values())) == n_groups


def test_reach_must_be_positive(spark):
    with pytest.raises(ValueError):
        groups_within_reach(spark.createDataFrame([(1, 1.0, 1.0)], "id long, y double, x double"), "id", "y", "x", 0)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_accident_hotspots(spark, folder):
    accidents = clean_accidents(read_raw(spark, tables(folder), "accidents"))
    persons = clean_persons(read_raw(spark, tables(folder), "persons"))
    places = {r["Num_Acc"]: (r["lat"], r["long"]) for r in accidents.collect()
              if r["lat"] is not None and r["long"] is not None and abs(r["lat"]) <= 90 and abs(r["long"]) <= 180 and (r["lat"] or r["long"])}
    outcomes = {r["Num_Acc"]: (r["n"], r["k"]) for r in persons.groupBy("Num_Acc").agg(F.count("*").alias("n"), F.count_if(F.col("grav") == 2).alias("k")).collect()}
    expected = {}
    for i, g in brute_force(places, 500).items():
        n, persons_there, killed = expected.get(g, (0, 0, 0))
        more = outcomes.get(i, (0, 0))
        expected[g] = n + 1, persons_there + more[0], killed + more[1]
    found = [tuple(r) for r in accident_hotspots(accidents, persons).collect()]
    assert sorted(found) == sorted((g, *places[g], *counts) for g, counts in expected.items())
    assert found


def test_a_cell_is_compared_in_few_blocks_that_hold_all_its_neighbours(spark):
    axes = {"x": F.col("id") % 17, "y": F.floor(F.col("id") / 17) % 17, "z": F.floor(F.col("id") / 289)}
    cells = spark.range(17**3).select(F.struct(*[(value - 8).alias(axis) for axis, value in axes.items()]).alias("cell"))
    rows = cells.select("cell", places._blocks_around().alias("blocks")).collect()
    assert sum(len(r.blocks) for r in rows) <= 5 * len(rows)
    for cell, blocks in rows[::97]:
        near = {tuple((c + d) >> places.BLOCK_BITS for c, d in zip(cell, offset)) for offset in product(range(-2, 3), repeat=3)}
        assert near == {tuple(b) for b in blocks}
