"""Groups of places that lie close together, joined by chains of short distances.

Comparing all places of a busy town with each other would not scale.  Instead:

1. Places are put in cells so small that all in one cell are within reach of each other.  A
   cell is one node of a graph, however many places it holds.
2. Two neighbouring cells need a single pair within reach to be linked.  The bounds of their
   places settle most cases at once.  Where they don't, few places are compared directly, and
   crowded cells are cut into smaller ones, whose bounds are tried in turn.
3. Linked cells form components.

Places are points on a unit sphere in three dimensions, where a distance along the surface is a
straight line of known length.  So poles and the 180th meridian need no special care.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.operators.components import connected_components
from crashlens.sources.tables import kept

EARTH_RADIUS_M = 6_371_000.0
# A cell is cut into 2^3 parts along each axis per step, at most 2^18 in all.
STEP_BITS, STEPS = 3, 6
# Neighbours are looked for in blocks of 2^3 cells along each axis.
BLOCK_BITS = 3
# Two cells with at most this product of their numbers of places are compared place by place.
DIRECT_COMPARISONS = 1024
AXES = ("x", "y", "z")


def on_sphere(lat: Column, long: Column) -> list[Column]:
    """A place given in degrees as a point on the unit sphere."""
    lat, long = F.radians(lat), F.radians(long)
    return [F.cos(lat) * F.cos(long), F.cos(lat) * F.sin(long), F.sin(lat)]


def _cell(step: int) -> Column:
    """The cell of a place after so many cuts; ``fx``, ``fy``, ``fz`` number the smallest ones."""
    return F.struct(*[F.shiftright(f"f{a}", STEP_BITS * (STEPS - step)).alias(a) for a in AXES])


def _bounds() -> list[Column]:
    return [F.count("*").alias("n"), *[f(a).alias(f"{name}_{a}") for a in AXES for name, f in (("low", F.min), ("high", F.max))]]


def _squared(parts: list[Column]) -> Column:
    return sum((p * p for p in parts[1:]), parts[0] * parts[0])


def _side(df: DataFrame, side: str) -> DataFrame:
    return df.select([F.col(c).alias(f"{side}_{c}") for c in df.columns])


def _judged(pairs: DataFrame, chord: float) -> DataFrame:
    """Pairs of cells that may hold a pair of places within reach, and whether their bounds make that ``sure``."""
    gaps = [F.greatest(F.col(f"a_low_{x}") - F.col(f"b_high_{x}"), F.col(f"b_low_{x}") - F.col(f"a_high_{x}"), F.lit(0.0)) for x in AXES]
    spans = [F.greatest(F.col(f"a_high_{x}") - F.col(f"b_low_{x}"), F.col(f"b_high_{x}") - F.col(f"a_low_{x}")) for x in AXES]
    return pairs.where(_squared(gaps) <= chord * chord).select(
        "a_node", "b_node", "a_cell", "b_cell", "a_n", "b_n", (_squared(spans) <= chord * chord).alias("sure"))


def _block(*offsets: int) -> Column:
    """The block of the cell that lies so many cells away from ``cell``."""
    return F.struct(*[F.shiftright(F.col(f"cell.{a}") + d, BLOCK_BITS).alias(a) for a, d in zip(AXES, offsets, strict=True)])


def _blocks_around() -> Column:
    """The blocks of all cells up to two away from ``cell`` along each axis: eight at most, and mostly fewer."""
    return F.array_distinct(F.array(*[_block(*corner) for corner in product((-2, 2), repeat=3)]))


def _neighbours(cells: DataFrame, chord: float) -> DataFrame:
    """Pairs of occupied cells that may be within reach, each once; such cells are at most two apart along each axis."""
    a = _side(cells.withColumn("block", F.explode(_blocks_around())), "a").withColumnRenamed("a_block", "block")
    b = _side(cells.withColumn("block", _block(0, 0, 0)), "b").withColumnRenamed("b_block", "block")
    return _judged(a.join(b, "block").where("a_cell < b_cell"), chord)


def _linked_cells(cells: DataFrame, places: DataFrame, chord: float) -> DataFrame:
    """Nodes of cells with at least one pair of places within reach: a_node, b_node."""
    pairs, links = kept(_neighbours(cells, chord), "cell-pairs"), None
    for step in range(STEPS + 1):
        found = pairs.where("sure").select("a_node", "b_node")
        open_pairs = pairs.where("not sure").join(found.distinct(), ["a_node", "b_node"], "left_anti")
        few = F.lit(True) if step == STEPS else F.col("a_n") * F.col("b_n") <= DIRECT_COMPARISONS
        inside = places.select(_cell(step).alias("cell"), *AXES)
        gap = _squared([F.col(f"a_{x}") - F.col(f"b_{x}") for x in AXES])
        compared = (open_pairs.where(few).join(_side(inside, "a"), "a_cell").join(_side(inside, "b"), "b_cell")
                    .where(gap <= chord * chord).select("a_node", "b_node"))
        found = kept(found.unionByName(compared).distinct(), "cell-links")
        links = found if links is None else links.unionByName(found)
        crowded = open_pairs.where(~few).join(found, ["a_node", "b_node"], "left_anti").select("a_node", "b_node", "a_cell", "b_cell")
        if step == STEPS or crowded.isEmpty():
            return links
        parts = places.groupBy(_cell(step).alias("cell"), _cell(step + 1).alias("part")).agg(*_bounds())
        a, b = _side(parts, "a"), _side(parts, "b")
        finer = crowded.join(a, "a_cell").join(b, "b_cell").drop("a_cell", "b_cell").withColumnsRenamed({"a_part": "a_cell", "b_part": "b_cell"})
        pairs = kept(_judged(finer, chord), "cell-pairs")
    return links


def groups_within_reach(places: DataFrame, id_col: str, lat_col: str, long_col: str, reach_m: float) -> DataFrame:
    """Groups of two or more places joined by chains of distances of at most ``reach_m`` metres.

    Returns the id of every place that is in a group, and ``group_id``, the smallest id in it.  Ids are
    distinct integers; latitudes and longitudes are in degrees, and a place without both is in no
    group.  Distances follow the surface of a sphere.
    """
    if not 0 < reach_m < EARTH_RADIUS_M:
        raise ValueError("the reach must be positive and less than the Earth's radius")
    chord = 2 * math.sin(reach_m / EARTH_RADIUS_M / 2)
    # The diagonal of a cell is a little shorter than the reach.
    side = chord / math.sqrt(3) * (1 - 1e-6)
    smallest = side / 2 ** (STEP_BITS * STEPS)
    known = places.where(F.col(lat_col).isNotNull() & F.col(long_col).isNotNull())
    points = known.select(F.col(id_col).alias("id"), *[p.alias(a) for a, p in zip(AXES, on_sphere(F.col(lat_col), F.col(long_col)), strict=True)])
    points = kept(points.select("*", *[F.floor(F.col(a) / smallest).alias(f"f{a}") for a in AXES]), "places")
    distinct = points.drop("id").distinct()
    cells = kept(points.groupBy(_cell(0).alias("cell")).agg(F.min("id").alias("node"), *_bounds()), "cells")
    components = connected_components(_linked_cells(cells, distinct, chord))
    grouped = cells.join(components, "node", "left").where("component is not null or n > 1").select("cell", F.coalesce("component", "node").alias("group_id"))
    return points.select(F.col("id").alias(id_col), _cell(0).alias("cell")).join(grouped, "cell").select(id_col, "group_id")
