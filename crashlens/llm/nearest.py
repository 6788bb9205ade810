"""Nearest neighbours by inner product, with cross-polytope hashing.

A pseudo-rotation (three times: random signs, then a fast Hadamard transform) turns the
vectors, and each goes to the bucket of the nearest signed axis, whatever its length.
Several tables use different signs.  A query probes, in each table, the buckets of the
axes nearest to it, and all vectors found there are ranked by their exact products.

Long vectors have large products in many directions.  Vectors are therefore counted by
ranges of length, and those of a range that holds few are compared with every query.

Buckets with many vectors are split into blocks, and queries visit each block.  Queries
that found too few vectors, as in very small tables, visit all buckets of a table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.tables import read_table, stored
from crashlens.llm.vectors import matrix, vectors_of

TABLES = 8
PROBES = 32
BLOCK_ROWS = 8192
QUERY_ROWS = 512


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the length is a power of two."""
    n, h = x.shape[1], 1
    while h < n:
        x = x.reshape(len(x), n // (2 * h), 2, h)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(len(x), n)
        h *= 2
    return x / np.sqrt(n)


def rotated(x: np.ndarray, table: int) -> np.ndarray:
    """Rows padded to a power of two and turned by the table's pseudo-rotation."""
    size = 1 << max(1, (x.shape[1] - 1).bit_length())
    x = np.pad(x, ((0, 0), (0, size - x.shape[1])))
    signs = np.random.default_rng([table, size]).choice([-1.0, 1.0], (3, size))
    for turn in signs:
        x = hadamard(x * turn)
    return x


def nearest_axes(x: np.ndarray, count: int) -> np.ndarray:
    """Numbers of the ``count`` signed axes nearest to each row: axis ``i`` is ``2 i``, its opposite ``2 i + 1``."""
    both = np.stack([x, -x], axis=2).reshape(len(x), -1)
    count = min(count, both.shape[1])
    return np.argpartition(-both, count - 1, axis=1)[:, :count] if count < both.shape[1] else np.tile(np.arange(count), (len(x), 1))


def _hashed(vectors: DataFrame, tables: int, probes: int = 1) -> DataFrame:
    """A row for each vector, table and bucket of the ``probes`` nearest axes."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for d, rows in batch.groupby("d"):
                for at in range(0, len(rows), 1000):
                    part = rows.iloc[at : at + 1000]
                    x = matrix(part["vector"])
                    # A spare coordinate gives lengths that are powers of two more and smaller buckets.
                    x = np.column_stack([x, np.zeros(len(x))])
                    for table in range(tables):
                        axes = nearest_axes(rotated(x, table), probes)
                        which = np.repeat(np.arange(len(x)), axes.shape[1])
                        yield pd.DataFrame({"id": part["id"].to_numpy()[which], "d": d, "table_no": table, "axis": axes.ravel(),
                                            "vector": part["vector"].to_numpy()[which]})

    return vectors.select("id", "d", "vector").mapInPandas(run, "id long, d int, table_no int, axis int, vector array<double>")


def _best(found: list[pd.DataFrame], k: int) -> pd.DataFrame:
    pairs = pd.concat(found).drop_duplicates(["query_id", "vec_id"])
    pairs = pairs.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return pairs[pairs.groupby("query_id").cumcount() < k]


def _ranked_block(q_ids: np.ndarray, q: np.ndarray, ids: np.ndarray, x: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best of a block for each query.  Fast products choose them with a margin for
    rounding; their scores are summed pair by pair, so equal vectors get equal scores."""
    rough = q @ x.T
    rough[q_ids[:, None] == ids[None, :]] = -np.inf
    if len(ids) > k:
        least = np.partition(rough, len(ids) - k, axis=1)[:, len(ids) - k]
    else:
        least = np.full(len(q), -np.finfo(float).max)
    margin = 1e-12 * np.linalg.norm(q, axis=1) * np.linalg.norm(x, axis=1).max() * x.shape[1]
    a, b = np.nonzero((rough >= (least - margin)[:, None]) & (rough > -np.inf))
    score = np.concatenate([(q[a[i : i + 50_000]] * x[b[i : i + 50_000]]).sum(1) for i in range(0, len(a), 50_000)] or [np.zeros(0)])
    return pd.DataFrame({"query_id": q_ids[a], "vec_id": ids[b], "score": score})


def _search(buckets: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` best vectors for each query among those in its buckets, or in all if the queries name none."""
    key = ["d", "table_no", "axis"]
    blocks = F.greatest(F.lit(1), F.ceil(F.count("*") / BLOCK_ROWS)).cast("int")
    # One row per axis and table: its size depends on the length of vectors alone.
    sizes = F.broadcast(buckets.groupBy(*key).agg(blocks.alias("blocks")))
    stored_rows = buckets.join(sizes, key).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int")).withColumn("query", F.lit(False))
    asking = queries.join(sizes, [c for c in key if c in queries.columns]).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn("query", F.lit(True))
    place = [*key, "block"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, ids, parts, x, found = None, [], [], None, []
        for batch in batches:
            for name, rows in batch.groupby(place, sort=False):
                if name != current:
                    current, ids, parts, x = name, [], [], None
                data = rows[~rows["query"]]
                if len(data):
                    ids.append(data["id"].to_numpy())
                    parts.append(matrix(data["vector"]))
                asked = rows[rows["query"]]
                if len(asked) and parts:
                    if x is None:
                        x, all_ids = np.concatenate(parts), np.concatenate(ids)
                    for at in range(0, len(asked), QUERY_ROWS):
                        some = asked.iloc[at : at + QUERY_ROWS]
                        found.append(_ranked_block(some["id"].to_numpy(), matrix(some["vector"]), all_ids, x, k))
            if sum(map(len, found)) > 500_000:
                found = [_best(found, k)]
        if found:
            yield _best(found, k)

    rows = stored_rows.select(*place, "query", "id", "vector").unionByName(asking.select(*place, "query", "id", "vector"))
    return rows.repartition(*place).sortWithinPartitions(*place, "query").mapInPandas(run, "query_id long, vec_id long, score double")


def nearest_by_product(vectors: DataFrame, is_query: str, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 20,
                       tables: int = TABLES, probes: int = PROBES, few: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, among all other rows.

    ``is_query`` is an SQL condition on ``id`` that marks the queries.  Returns query_id,
    rank (from 1), vec_id and score, by falling score and then by smaller id; all others
    if there are no more than ``k``.  Vectors that are NULL, zero or hold NULL or
    non-finite components take no part, nor do rows without an id.  Vectors are compared
    with those of the same length.  Rows that share an id are never neighbours of each
    other; among them the best counts.  The result is approximate: more tables and probes
    find more of the true neighbours.  Vectors whose range of length (a factor of two) holds
    no more than ``few`` are compared with every query.
    """
    usable = vectors_of(vectors, id_col, vector_col)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    # Squares may overflow or vanish; rounding keeps lengths near 1 in one range.
    octave = F.round(F.coalesce(F.least(F.log2(length), F.lit(1100.0)), F.lit(-1100.0))).cast("int")
    ranged = usable.withColumn("octave", octave)
    # One row per range: doubles have about 2,000 of them.
    rare = F.broadcast(stored(ranged.groupBy("d", "octave").count().where(F.col("count") <= few).select("d", "octave"), "rare-lengths"))
    queries = usable.where(is_query)
    buckets = stored(_hashed(ranged.join(rare, ["d", "octave"], "left_anti"), tables), "vector-buckets")
    others = stored(_hashed(ranged.join(rare, ["d", "octave"], "left_semi"), 1), "vectors-of-rare-length")
    found = stored(_search(buckets, _hashed(queries, tables, probes), k).unionByName(_search(others, queries, k)), "neighbours")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    short = queries.join(found.groupBy("query_id").count().where(F.col("count") >= k), queries["id"] == F.col("query_id"), "left_anti")
    rest = _search(buckets.where("table_no = 0"), short, k)
    # A neighbour found both ways has the same score.
    rows = found.unionByName(rest.select("query_id", "vec_id", "score")).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest embeddings, by inner product, of every embedding whose id is divisible by 20."""
    return nearest_by_product(read_table(spark, tables, "embeddings"), "id % 20 = 0")
