"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.sources.tables import kept


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node that it can reach: columns node and component.

    ``links`` has two integer columns; order, direction and repeats don't matter, and links of a
    node to itself are ignored.  Nodes without a link are left out.

    In every round, each node joins the one of itself and its neighbours that comes first in a
    random order, and joined nodes become one.  That halves the graph about every round,
    also where it is one long chain, until no link is left.
    """
    a, b = (F.col(c) for c in links.columns)
    ends = F.array(F.struct(a.alias("u"), b.alias("v")), F.struct(b.alias("u"), a.alias("v")))
    edges = kept(links.where(a != b).select(F.inline(ends)).distinct(), "links")
    joined = []
    while not edges.isEmpty():
        place = lambda node: F.struct(F.xxhash64(F.lit(len(joined)), node).alias("turn"), node.alias("node"))
        first = F.least(F.min(place(F.col("v"))), place(F.col("u")))
        into = kept(edges.groupBy("u").agg(first["node"].alias("into")), "joined-nodes")
        joined.append(into)
        edges = kept(
            edges.join(into, "u").select("v", F.col("into").alias("u"))
            .join(into.select(F.col("u").alias("v"), F.col("into").alias("w")), "v").where("u != w").select("u", F.col("w").alias("v")).distinct(), "links")
    if not joined:
        return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = joined.pop().select("u", F.col("into").alias("root"))
    while joined:
        later = roots.select(F.col("u").alias("into"), "root")
        roots = joined.pop().join(later, "into", "left").select("u", F.coalesce("root", "into").alias("root"))
    roots = kept(roots, "roots")
    return roots.join(roots.groupBy("root").agg(F.min("u").alias("component")), "root").select(F.col("u").alias("node"), "component")
