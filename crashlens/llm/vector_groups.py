"""Groups of nearly equal embeddings, found with a small-world graph per shard.

Vectors are dealt to shards by a hash of their id.  Each shard gets a navigable graph in
which one node stands for a ball of vectors within ``BALL_COSINE`` of it, so a vector with
thousands of near copies costs one node.  The balls of every shard then query the graph
of every shard, and a pair of balls counts for both whichever of them finds the other.

For two balls, the angles between their centres and to their members often decide for
all pairs at once that they link; the others are compared vector by vector in double
precision.  Only counts and one link for each two balls leave a task.

Queries that fill their beam with hits are compared with all nodes instead.  In every pair
of shards, an audit looks up the nearest nodes of some queries, whether or not they link;
if the graph misses any, all queries are compared with all nodes.  In a shard this takes
no longer than a search with a wide beam, and misses nothing.
"""

from __future__ import annotations

import io

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.components import connected_components
from crashlens.llm.small_world import SmallWorld, build
from crashlens.llm.tables import read_table, stored
from crashlens.llm.vectors import matrix, usable, vectors_of

# Bounds the memory of a task, which holds one shard or two.
SHARD_ROWS = 16_384
BALL_COSINE = 0.985
BEAM = 32
AUDITED_QUERIES = 64
AUDITED_NODES = 10
SEARCHED_AT_ONCE = 1024
SCANNED_AT_ONCE = 256


def _packed(**arrays: np.ndarray) -> bytes:
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


def _index_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """One row for a shard of vectors of one length: its graph, and its vectors ordered by ball."""
    x = matrix(rows["vector"])
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    graph, centres, ball = build(unit, BALL_COSINE)
    order = np.argsort(ball, kind="stable")
    ends = np.cumsum(np.bincount(ball, minlength=len(centres)))
    cosine = np.clip((unit[order] * unit[centres][ball[order]]).sum(1), -1, 1)
    radius = np.arccos(np.minimum.reduceat(cosine, np.concatenate([[0], ends[:-1]])))
    radius[np.diff(ends, prepend=0) == 1] = 0
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order))
    links = {f"links{i}": k.astype(np.int32) for i, k in enumerate(graph.links)}
    data = _packed(unit=unit[order], ids=rows["id"].to_numpy()[order], centre=place[centres], ends=ends, radius=radius, top=np.array(graph.top), **links)
    return pd.DataFrame({"d": rows["d"].iloc[:1].to_numpy(), "shard": rows["shard"].iloc[:1].to_numpy(), "data": [data]})


def _finds_nearest(graph: SmallWorld, queries: np.ndarray, own: bool) -> bool:
    """Whether the graph leads some of the queries to all of their nearest nodes, similar enough or not.
    With ``own``, the queries are the nodes themselves, and each one's nearest other nodes count."""
    audited = np.linspace(0, len(queries) - 1, min(AUDITED_QUERIES, len(queries))).astype(int)
    count = min(AUDITED_NODES + own, len(graph.nodes))
    true = queries[audited] @ graph.nodes.T
    least = np.partition(true, len(graph.nodes) - count, axis=1)[:, len(graph.nodes) - count]
    ids, sims = graph.search(queries[audited], min(BEAM, len(graph.nodes)))
    # Sums in another order differ in their last digits.
    return bool((((sims >= least[:, None] - 1e-6) & (ids >= 0)).sum(1) >= count).all())


def _hits(graph: SmallWorld, queries: np.ndarray, least: np.ndarray, own: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a node whose similarity reaches the query's ``least``."""
    found, left = [], np.arange(len(queries))
    if len(graph.nodes) > BEAM and _finds_nearest(graph, queries, own):
        full = []
        for at in range(0, len(left), SEARCHED_AT_ONCE):
            some = left[at : at + SEARCHED_AT_ONCE]
            ids, sims = graph.search(queries[some], BEAM)
            hit = (sims >= least[some, None]) & (ids >= 0)
            crowded = hit.all(1)
            a, b = np.nonzero(hit & ~crowded[:, None])
            found.append((some[a], ids[a, b]))
            full.append(some[crowded])
        left = np.concatenate(full)
    for at in range(0, len(left), SCANNED_AT_ONCE):
        some = left[at : at + SCANNED_AT_ONCE]
        a, b = np.nonzero(queries[some] @ graph.nodes.T >= least[some, None])
        found.append((some[a], b))
    a, b = (np.concatenate(x) for x in zip(*found))
    return a, b


def _near_balls(a: dict, b: dict, own: bool, limit: float) -> tuple[np.ndarray, np.ndarray]:
    """Balls of ``a`` and of ``b`` that may link, found by looking up those of ``a`` in the graph of ``b``."""
    graph = SmallWorld(b["centres"].astype(np.float32), [b[f"links{i}"] for i in range(sum(k.startswith("links") for k in b))], int(b["top"]))
    reach = np.cos(np.minimum(np.pi, limit + a["radius"] + b["radius"].max())) - 1e-5
    return _hits(graph, a["centres"].astype(np.float32), reach.astype(np.float32), own)


def _match(a: dict, b: dict, same: bool, least_cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between two shards, or within one: their number for each vector of ``a`` and of ``b``, and linked pairs of balls.

    A search may find a pair from one side only, so both sides search, and what either finds counts for both.
    Within a shard, all links are counted for ``a``."""
    limit = np.arccos(least_cosine)
    a, b = (shard | {"centres": shard["unit"][shard["centre"]]} for shard in (a, b))
    x, y = _near_balls(a, b, same, limit)
    if same:
        every = np.arange(len(a["ends"]))
        x, y = np.concatenate([np.minimum(x, y), every]), np.concatenate([np.maximum(x, y), every])
    else:
        back_y, back_x = _near_balls(b, a, same, limit)
        x, y = np.concatenate([x, back_x]), np.concatenate([y, back_y])
    x, y = np.divmod(np.unique(x * len(b["ends"]) + y), len(b["ends"]))
    between = np.arccos(np.clip(np.concatenate([
        (a["centres"][x[i : i + 50_000]] * b["centres"][y[i : i + 50_000]]).sum(1) for i in range(0, len(x), 50_000)] or [np.zeros(0)]), -1, 1))
    spread = a["radius"][x] + b["radius"][y]
    possible = between - spread <= limit + 1e-6
    x, y, certain = x[possible], y[possible], (between + spread <= limit - 1e-6)[possible]
    linked, once = certain.copy(), same & (x == y)
    a_sizes, b_sizes = np.diff(a["ends"], prepend=0), np.diff(b["ends"], prepend=0)
    a_start, b_start = a["ends"] - a_sizes, b["ends"] - b_sizes
    back = certain & ~once
    of_a = np.repeat(np.bincount(x[certain], b_sizes[y[certain]], len(a_sizes)).astype(np.int64), a_sizes)
    of_b = np.repeat(np.bincount(y[back], a_sizes[x[back]], len(b_sizes)).astype(np.int64), b_sizes)
    for i in np.flatnonzero(~certain):
        ours, theirs = slice(a_start[x[i]], a["ends"][x[i]]), slice(b_start[y[i]], b["ends"][y[i]])
        for at in range(ours.start, ours.stop, 1024):
            rows = slice(at, min(at + 1024, ours.stop))
            near = a["unit"][rows] @ b["unit"][theirs].T >= least_cosine
            of_a[rows] += near.sum(1)
            if not once[i]:
                of_b[theirs] += near.sum(0)
            linked[i] |= near.any()
    links = np.column_stack([a["ids"][a["centre"][x[linked]]], b["ids"][b["centre"][y[linked]]]])
    return (of_a + of_b - 1, np.zeros_like(of_b), links) if same else (of_a, of_b, links)


def similar_vector_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least_cosine: float = 0.9,
                          shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Link vectors with a cosine of at least ``least_cosine`` and find connected groups.

    Returns per input row: id, n_links (other vectors it links with) and component_id
    (the smallest id it can reach, itself included).  Vectors that are NULL, zero or hold
    NULL or non-finite components link with nothing, as do rows without an id; vectors
    of different length never link.  Rows that share an id are one node of the groups;
    each shows the links of all of them.
    """
    points = vectors_of(vectors, id_col, vector_col)
    n_shards = max(1, -(-points.count() // shard_rows))
    shard = F.pmod(F.xxhash64("id"), F.lit(n_shards)).cast("int")
    shards = stored(points.withColumn("shard", shard).groupBy("d", "shard").applyInPandas(_index_shard, "d int, shard int, data binary"), "vector-shards")
    # Each two shards meet once, as two rows of a group: a row that held both would take twice the memory.
    other = F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))
    meeting = shards.select("d", "shard", other.alias("other"), "data").select(
        "d", F.least("shard", "other").alias("low"), F.greatest("shard", "other").alias("high"), "data")

    def run(pair: pd.DataFrame) -> pd.DataFrame:
        same = pair["low"].iloc[0] == pair["high"].iloc[0]
        if len(pair) == 1 and not same:  # The other shard has no vectors.
            return pd.DataFrame({"id": [], "n_links": [], "to": []}, dtype="int64")
        a = dict(np.load(io.BytesIO(pair["data"].iloc[0])))
        b = a if same else dict(np.load(io.BytesIO(pair["data"].iloc[1])))
        of_a, of_b, links = _match(a, b, same, least_cosine)
        if same:  # Once, every vector is tied to the centre of its ball.
            ids, n_links, to = a["ids"], of_a, np.repeat(a["ids"][a["centre"]], np.diff(a["ends"], prepend=0))
        else:
            ids, n_links = np.concatenate([a["ids"], b["ids"]]), np.concatenate([of_a, of_b])
            ids, n_links = ids[n_links > 0], n_links[n_links > 0]
            to = ids
        return pd.DataFrame({"id": np.concatenate([ids, links[:, 0]]), "n_links": np.concatenate([n_links, np.zeros(len(links), np.int64)]),
                             "to": np.concatenate([to, links[:, 1]])})

    found = stored(meeting.groupBy("d", "low", "high").applyInPandas(run, "id long, n_links long, to long"), "vector-links")
    groups = connected_components(found.where("id != to").select("id", "to"))
    counts = found.groupBy("id").agg(F.sum("n_links").alias("found_links"))
    own = F.col("_id")
    ok = usable(F.col("_vector"))
    return (
        vectors.select(F.col(f"`{id_col}`").cast("long").alias("_id"), F.col(f"`{vector_col}`").cast("array<double>").alias("_vector"))
        .select("_id", ok.alias("ok")).join(counts, own == counts["id"], "left").join(groups, own == groups["node"], "left")
        .select(own.alias("id"), F.when(F.col("ok"), F.coalesce("found_links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
                F.when(F.col("ok"), F.coalesce("component", own)).otherwise(own).alias("component_id"))
    )


def similar_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """All embeddings grouped by a cosine of at least 0.9; one of each group is kept."""
    groups = similar_vector_groups(read_table(spark, tables, "embeddings"))
    return groups.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
