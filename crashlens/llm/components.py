"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it can reach: columns node and component.

    ``links`` has two integer columns, in any order and direction; links of a node to
    itself and repeated ones are ignored.  Nodes without a link are left out.

    Two steps alternate until nothing changes: every node passes its smallest neighbour
    to its larger neighbours, then to its smaller ones.  The number of rounds grows with
    the logarithm of the longest chain.  Minima are combined before they are shuffled,
    and a node with very many links is only ever joined with one row.
    """
    a, b = links.columns
    link = lambda x, y: F.struct(F.greatest(x, y).alias("high"), F.least(x, y).alias("low"))
    edges = stored(links.select(F.inline(F.array(link(F.col(a), F.col(b))))).where("high > low").distinct(), "links")
    before = None
    while True:
        # The check sum tells a changed table from an unchanged one.
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        before = state
        both = edges.select(F.inline(F.array(F.struct(F.col("high").alias("u"), F.col("low").alias("v")),
                                             F.struct(F.col("low").alias("u"), F.col("high").alias("v")))))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        wide = both.where("v > u").join(least, "u").select(F.col("v").alias("high"), F.col("m").alias("low")).where("high > low").distinct()
        wide = stored(wide, "links")
        least = wide.groupBy("high").agg(F.min("low").alias("m"))
        edges = stored(wide.join(least, "high").select(F.inline(F.array(
            F.struct("high", F.col("m").alias("low")), F.struct(F.col("low").alias("high"), F.col("m").alias("low"))))).where("high > low").distinct(), "links")
