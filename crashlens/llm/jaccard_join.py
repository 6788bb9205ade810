"""Joining texts whose word shingles overlap, by prefixes under several token orders.

A global order of all shingles is a hash function with a random factor of its own; a set's
prefix under it is the set's first shingle.  Two sets with Jaccard similarity ``s`` have the same prefix under one
order with probability ``s``.  Sets become candidates only if they agree under all
``ORDERS`` orders of a group at once, which unlike sets hardly do; ``GROUPS`` groups
leave a pair at the threshold of 0.85 out with a probability of 5e-9.

Further filters need no texts: sizes must fit, and the parities of hashed shingles must
differ in no more places than the sets may differ in shingles.  Pairs that pass are
verified exactly.

Texts with equal sets are one node from the start.  In a group of many similar texts,
each is compared with the leaders of its buckets first.  Only nodes that are still in
different components are then compared with each other: for components no other pair matters.
Large buckets are cut into blocks for that, and tasks compare and verify block by block, so that
only links which join two components become rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.components import connected_components
from crashlens.llm.shingles import mixed, shingle_sets
from crashlens.llm.tables import broadcast_if_small, read_table, stored

ORDERS = 3
GROUPS = 20
PARITY_BITS = 4096
LEADER_ROUNDS = 3
# Buckets of up to so many nodes are joined with themselves; larger ones are compared in blocks.
SMALL_BUCKET = 16
BLOCK_NODES, BLOCK_SHINGLES = 1024, 1_000_000
# Factors with a simple ratio would put the same shingles first under many orders.
FACTORS = np.random.default_rng(11).integers(0, 2**64, (GROUPS, ORDERS), dtype=np.uint64) | np.uint64(1)


def _prefix_keys(shingles: np.ndarray) -> list[int]:
    """One key per group of orders, made of the set's first shingle under each of them."""
    keys = []
    for group in range(GROUPS):
        key = np.full(1, group, np.uint64)
        for factor in FACTORS[group]:
            turned = shingles * factor
            key = mixed(key * np.uint64(3) + (turned ^ (turned >> np.uint64(32))).min())
        keys.append(int(key.view(np.int64)[0]))
    return keys


def _parities(shingles: np.ndarray) -> bytes:
    """Bit ``i`` tells whether an odd number of shingles hash to ``i``: each shingle in which
    two sets differ changes one bit, so sets differ in at least as many shingles as bits."""
    counts = np.bincount((shingles % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS)
    return np.packbits((counts & 1).astype(bool)).tobytes()


def _signatures(texts: DataFrame, words: int) -> DataFrame:
    """Per text: id, copy, n (size of its set), node (hash of the set, NULL if empty) and keys."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with np.errstate(over="ignore"):
            for batch in batches:
                rows = []
                for s in shingle_sets(batch["text"].tolist(), words):
                    node = int((mixed(s).sum(dtype=np.uint64) ^ np.uint64(len(s))).view(np.int64)) if len(s) else None
                    rows.append((len(s), node, _prefix_keys(s) if len(s) else []))
                n, node, keys = zip(*rows) if rows else ((), (), ())
                yield pd.DataFrame({"id": batch["id"], "copy": batch["copy"], "n": n, "node": pd.array(node, dtype="Int64"), "keys": pd.Series(keys, dtype=object)})

    return texts.mapInPandas(run, "id long, copy long, n long, node long, keys array<long>")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs of nodes whose sets are similar enough, checked shingle by shingle."""
    a = sets.select(F.col("node").alias("a"), F.col("n").alias("na"), F.col("parities").alias("pa"))
    b = sets.select(F.col("node").alias("b"), F.col("n").alias("nb"), F.col("parities").alias("pb"))
    may_differ = (F.col("na") + F.col("nb")) * (100 - percent) / (100 + percent)

    def near(pa: pd.Series, pb: pd.Series) -> pd.Series:
        return pd.Series([int(np.bitwise_count(np.frombuffer(x, np.uint64) ^ np.frombuffer(y, np.uint64)).sum()) for x, y in zip(pa, pb)], dtype="int64")

    differ = F.pandas_udf(near, "long")("pa", "pb")
    close = stored(
        pairs.join(a, "a").join(b, "b")
        .where(100 * F.least("na", "nb") >= percent * F.greatest("na", "nb"))
        .where(differ <= may_differ).select("a", "b"), "close-pairs")
    full = sets.select("node", "shingles")

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hit = []
            for x, y in zip(batch["sa"], batch["sb"]):
                hit.append(_similar(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), percent))
            yield batch.loc[hit, ["a", "b"]]

    return (
        close.join(full.withColumnsRenamed({"node": "a", "shingles": "sa"}), "a")
        .join(full.withColumnsRenamed({"node": "b", "shingles": "sb"}), "b")
        .mapInPandas(verify, "a long, b long")
    )


def _links_in_blocks(placed: DataFrame, sizes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Similar pairs a, b that join the components of nodes which share a large bucket.

    ``sizes`` has the number of ``blocks`` of each of these buckets.
    """
    block = F.pmod(F.xxhash64("node", F.lit(7)), "blocks")
    # Each node goes to one task per block that it is compared with, its own among them.
    meets = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    rows = placed.join(sizes, "key").select("key", "node", "component", block.alias("block"), meets.alias("other"))
    rows = rows.select("key", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"), "block", "node", "component").join(sets, "node")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        # Sorted by size, nodes of fitting sizes follow one another.
        rows = rows.sort_values(["n", "node"])
        node, component, n, block = (rows[c].to_numpy() for c in ("node", "component", "n", "block"))
        component, shingles = component.copy(), [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        parities = np.frombuffer(b"".join(rows["parities"]), np.uint64).reshape(len(rows), -1)
        one_block, found = rows["x"].iloc[0] == rows["y"].iloc[0], []
        for i, end in enumerate(np.searchsorted(n, 100 * n // percent, "right").tolist()):
            later = np.arange(i + 1, end)
            later = later[(component[later] != component[i]) & (one_block | (block[later] != block[i]))]
            if len(later):
                differ = np.bitwise_count(parities[later] ^ parities[i]).sum(axis=1, dtype=np.int64)
                for j in later[differ * (100 + percent) <= (n[later] + n[i]) * (100 - percent)].tolist():
                    if component[j] != component[i] and _similar(shingles[i], shingles[j], percent):
                        component[component == component[j]] = component[i]
                        found.append((node[i], node[j]))
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return rows.groupBy("key", "x", "y").applyInPandas(compare, "a long, b long")


def _similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sets, each sorted and without repeats, have the wanted similarity."""
    together = np.sort(np.concatenate([x, y]), kind="stable")
    both = int(np.count_nonzero(together[1:] == together[:-1]))
    return 100 * both >= percent * (len(together) - both)


def similar_text_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of texts connected by a Jaccard similarity of at least ``percent`` percent.

    Returns per input row: id, copy (``xxhash64`` of its text), n_shingles, component_id
    (smallest id in its group, itself included) and first (whether the row is the one to
    keep of its group: one with the smallest id; rows that agree in id and text are marked alike).  Texts that are NULL or without words have no
    shingles and link with nothing.  Rows that share an id are compared by their texts
    like any others; a row with a NULL id takes part, and is left as its own group if it
    has no partner with an id.  Other columns are ignored.
    """
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    signed = stored(_signatures(texts.withColumn("copy", F.xxhash64("text")), words), "signatures")
    copy_to_keep = F.coalesce(F.min_by("copy", "id"), F.min("copy"))
    nodes = signed.where("node is not null").groupBy("node").agg(F.min("id").alias("id"), copy_to_keep.alias("copy"))
    entries = signed.where("node is not null").select("node", F.explode("keys").alias("key")).distinct()
    shared = entries.groupBy("key").count().where("count > 1").select("key")
    entries = stored(entries.join(shared, "key"), "prefix-buckets")

    wanted = nodes.join(entries.select("node").distinct(), "node", "left_semi")
    wanted = broadcast_if_small(stored(wanted.select("id").distinct(), "candidate-ids"), 16)
    sets = _candidate_sets(texts, wanted, words).join(entries.select("node").distinct(), "node", "left_semi")
    sets = stored(sets.dropDuplicates(["node"]), "candidate-sets")

    links, groups = None, None
    for step in range(LEADER_ROUNDS + 1):
        placed = entries
        if groups is not None:
            placed = entries.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
            mixed_keys = placed.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y").select("key")
            placed = stored(placed.join(mixed_keys, "key"), "open-buckets")
            if placed.isEmpty():
                break
        if step < LEADER_ROUNDS:
            turn = F.xxhash64("node", F.lit(step))
            leaders = placed.groupBy("key").agg(F.min_by("node", turn).alias("b"))
            pairs = placed.join(leaders, "key").select(F.col("node").alias("a"), "b", *(["component"] if groups is not None else []))
            if groups is not None:
                pairs = pairs.join(groups.select(F.col("node").alias("b"), F.col("component").alias("other")), "b", "left").where(
                    F.col("component") != F.coalesce("other", "b"))
        else:
            blocks = F.ceil(F.greatest(F.count("*") / BLOCK_NODES, F.sum("n") / BLOCK_SHINGLES)).cast("long")
            sizes = placed.join(sets.select("node", "n"), "node").groupBy("key").agg(F.count("*").alias("nodes"), blocks.alias("blocks"))
            sizes = sizes.where(F.col("nodes") > SMALL_BUCKET).select("key", "blocks")
            sizes = broadcast_if_small(stored(sizes, "large-buckets"), 16)
            large = _links_in_blocks(placed.select("key", "node", "component"), sizes, sets, percent)
            placed = placed.join(sizes, "key", "left_anti")
            other = placed.select("key", F.col("node").alias("b"), F.col("component").alias("other"))
            pairs = placed.withColumnRenamed("node", "a").join(other, "key").where("component < other").select("a", "b").unionByName(large)
        pairs = pairs.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        new = stored(_linked(pairs, sets, percent), "text-links")
        links = new if links is None else links.unionByName(new)
        groups = stored(connected_components(links), "text-groups")

    smallest = nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    of_group = smallest.groupBy("component").agg(F.min("id").alias("component_id"), copy_to_keep.alias("kept"))
    of_node = stored(smallest.join(of_group, "component").select("node", "component_id", "kept"), "text-components")
    component: Column = F.coalesce("component_id", "id")
    first = component.eqNullSafe(F.col("id")) & (F.coalesce("kept", "copy") == F.col("copy"))
    return signed.join(of_node, "node", "left").select(
        "id", "copy", F.col("n").alias("n_shingles"), component.alias("component_id"), first.alias("first"))


def _candidate_sets(texts: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """Sets of the texts with the given ids: node, n, parities and the shingles themselves."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with np.errstate(over="ignore"):
            for batch in batches:
                for at in range(0, len(batch), 1000):
                    found = [s for s in shingle_sets(batch["text"].iloc[at : at + 1000].tolist(), words) if len(s)]
                    yield pd.DataFrame({
                        "node": [int((mixed(s).sum(dtype=np.uint64) ^ np.uint64(len(s))).view(np.int64)) for s in found],
                        "n": [len(s) for s in found], "parities": [_parities(s) for s in found], "shingles": [s.tobytes() for s in found]})

    same = F.col("id").eqNullSafe(F.col("_id"))
    chosen = texts.join(ids.withColumnRenamed("id", "_id"), same, "left_semi").select("text")
    return chosen.mapInPandas(run, "node long, n long, parities binary, shingles binary")


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents grouped by shared 4-word shingles with a similarity of at least 0.85."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return similar_text_groups(docs, words=4, percent=85).select(F.col("id").alias("doc_id"), "n_shingles", "component_id")
