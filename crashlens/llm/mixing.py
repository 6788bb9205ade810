"""Mixing the documents of several sources to target weights, dealt over output shards.

1. Every source gets a target in words: its weight's share of the total, but never more
   than ``MAX_REPEATS`` times what it holds; the excess goes to the other sources.
2. A source is cut into blocks by a hash of its documents.  Each block is taken as many
   whole times as the target asks for, and some blocks once more to fill the rest.
3. The takes of all sources are dealt to the shards by a tree: each node splits its
   exact counts per source between two halves by a multivariate hypergeometric draw, as
   if all takes had been shuffled together and cut in the middle.
4. Within a source, takes in a permuted order fill the shards' counts, so shards share no
   take.  Rows of a shard are then put in random order.

Only the number of words is read from texts, and the tables of step 2 to 4 have a size
fixed by the number of sources.  All random choices are hashes of a seed: reruns agree.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.tables import read_table, stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
BLOCKS_PER_SOURCE = 256
# Orders in which blocks are tried for the last part of a target; the nearest outcome is taken.
FILL_ORDERS = 64
SHARD_LEVELS = 4
BROADCAST_ROWS = 200_000


def source_key(source: Column) -> Column:
    """The source as a text that is never NULL; a missing source differs from every other."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Add ``target`` to a table of one row per source (``source``, ``source_size``).

    Sources take the weights in turn, ordered by name with a missing name last.  With
    sources ordered by how soon they reach their limit, the level to which all others
    are filled is the largest of the levels found by treating each prefix as full.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * MAX_REPEATS
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "source")
    ahead = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(ahead), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(ahead), F.lit(0.0)))
    return (
        sizes.withColumn("weight", weight).withColumn("limit", limit).withColumn("level", level)
        .withColumn("target", F.least(F.col("limit").cast("double"), F.col("weight") * F.max("level").over(everything)))
        .drop("weight", "limit", "level")
    )


def _uniform(seed: int, *keys: Column) -> Column:
    """A number in (0, 1) that depends on the seed and keys alone."""
    return (F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(2**52)) + 0.5) / float(2**52)


def _log_factorial(n: Column) -> Column:
    """ln n! by Ramanujan's formula, exact to 0.00003 from n = 2 on."""
    return F.when(n <= 1, 0.0).otherwise(n * F.log(n) - n + F.log(8.0 * n * n * n + 4.0 * n * n + n + 1 / 30) / 6 + math.log(math.pi) / 2)


def _hypergeometric(marked: Column, total: Column, drawn: Column, u: Column) -> Column:
    """How many of ``drawn`` items are among the ``marked`` of ``total``, by inversion at ``u``."""

    def log_weight(x: Column) -> Column:
        return -(_log_factorial(x) + _log_factorial(marked - x) + _log_factorial(drawn - x)
                 + _log_factorial(total - marked - drawn + x))

    def within(r: Column) -> Column:
        likeliest = F.greatest(r["low"], F.least(r["high"], F.floor((drawn + 1) * (marked + 1) / (total + 2)).cast("int")))
        weights = F.transform(F.sequence(r["low"], r["high"]), log_weight)
        # Weights relative to the likeliest number neither overflow nor all vanish.
        scaled = _once(log_weight(likeliest), lambda top: F.transform(weights, lambda w: F.exp(w - top)))
        return F.least(r["high"], r["low"] + _once(scaled, invert))

    def invert(weights: Column) -> Column:
        goal = u * F.aggregate(weights, F.lit(0.0), lambda s, w: s + w)
        start = F.struct(F.lit(0.0).alias("sum"), F.lit(0).alias("n"), goal.alias("goal"))
        return F.aggregate(weights, start, lambda s, w: F.struct(
            (s["sum"] + w).alias("sum"), (s["n"] + F.when(s["sum"] + w < s["goal"], 1).otherwise(0)).alias("n"), s["goal"].alias("goal")),
            lambda s: s["n"])

    return _once(F.struct(F.greatest(F.lit(0), drawn - (total - marked)).alias("low"), F.least(drawn, marked).alias("high")), within)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out a single time, held in a one-element array."""
    return F.element_at(F.transform(F.array(value), use), 1)


def shard_quotas(takes: DataFrame, levels: int = SHARD_LEVELS, seed: int = 0) -> DataFrame:
    """Deal each source's number of takes over ``2 ** levels`` shards: key, shard, quota.

    ``takes`` has one row per source: ``key`` and ``takes``.
    """
    item = "struct<key:string,n:int>"
    nodes = takes.groupBy().agg(
        F.sort_array(F.collect_list(F.struct("key", F.col("takes").cast("int").alias("n")))).alias("counts"), F.lit(0).alias("shard"))
    for level in range(levels):
        total = F.aggregate("counts", F.lit(0), lambda s, c: s + c["n"])
        start = F.struct(
            F.array().cast(f"array<{item}>").alias("left"), F.array().cast(f"array<{item}>").alias("right"),
            total.alias("total"), F.floor((total + F.col("shard") % 2) / 2).cast("int").alias("room"))

        def deal(state: Column, count: Column) -> Column:
            x = _hypergeometric(count["n"], state["total"], state["room"], _uniform(seed + level, F.col("shard"), count["key"]))
            return _once(x, lambda got: F.struct(
                F.concat(state["left"], F.array(F.struct(count["key"].alias("key"), got.alias("n")))).alias("left"),
                F.concat(state["right"], F.array(F.struct(count["key"].alias("key"), (count["n"] - got).alias("n")))).alias("right"),
                (state["total"] - count["n"]).alias("total"), (state["room"] - got).alias("room")))

        halves = F.aggregate("counts", start, deal, lambda s: F.array(s["left"], s["right"]))
        nodes = nodes.select("shard", F.posexplode(halves).alias("half", "counts")).select(
            (F.col("shard") * 2 + F.col("half")).alias("shard"), "counts")
    return nodes.select("shard", F.inline("counts")).select("key", "shard", F.col("n").alias("quota"))


def _nearest_fill(blocks: Column, room: Column, seed: int) -> Column:
    """Names of blocks that together hold nearly ``room`` words: the best of fills in several random orders."""

    def fill(order: Column) -> Column:
        turns = F.transform(blocks, lambda b: F.struct(
            F.xxhash64(F.lit(seed), order, b["turn"]).alias("turn"), b["words"].alias("words"), b["block"].alias("block")))
        return _fill(F.sort_array(turns), room)

    return F.array_min(F.transform(F.sequence(F.lit(1), F.lit(FILL_ORDERS)), fill))["chosen"]


def _fill(blocks: Column, room: Column) -> Column:
    """Blocks taken in turn while they fit, and the smallest other one if that comes nearer: words off, names."""
    none = F.struct(F.lit(0).cast("long").alias("sum"), F.array().cast("array<int>").alias("chosen"), F.lit(None).cast("struct<words:bigint,block:int>").alias("left"))

    def add(s: Column, b: Column) -> Column:
        fits = s["sum"] + b["words"] <= room
        smallest = F.least(s["left"], F.struct(b["words"].alias("words"), b["block"].alias("block")))
        return F.struct(
            F.when(fits, s["sum"] + b["words"]).otherwise(s["sum"]).alias("sum"),
            F.when(fits, F.concat(s["chosen"], F.array(b["block"]))).otherwise(s["chosen"]).alias("chosen"),
            F.when(fits, s["left"]).otherwise(smallest).alias("left"))

    def nearer(s: Column) -> Column:
        over = s["sum"] + s["left"]["words"] - room
        more = F.struct(over.alias("off"), F.concat(s["chosen"], F.array(s["left"]["block"])).alias("chosen"))
        return F.when(over < room - s["sum"], more).otherwise(F.struct((room - s["sum"]).alias("off"), s["chosen"].alias("chosen")))

    return F.aggregate(blocks, none, add, nearer)


def plan_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             weights: tuple[float, ...] = WEIGHTS, seed: int = 0) -> DataFrame:
    """Decide how often, and into which shards, each document goes.

    Returns ``doc`` (a struct of all input columns) with ``size`` (its words),
    ``source_size``, ``target`` and ``shards``: one entry per take, none if the mix
    leaves the document out.  NULL and empty texts have size 0 and may be taken, which
    adds no words.  Documents of a NULL source form a source of their own.  Rows that
    agree in id are taken alike.  An empty table gives an empty result.
    """
    key = source_key(F.col(f"`{source_col}`"))
    block = F.pmod(F.xxhash64(F.lit(seed), F.col(f"`{id_col}`")), F.lit(BLOCKS_PER_SOURCE)).cast("int")
    size = F.coalesce(F.regexp_count(F.col(f"`{text_col}`"), F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select(F.struct("*").alias("doc"), key.alias("key"), block.alias("block"), size.alias("size"))
    # Only id, source and text are read here: the structs above are not built for counting.
    blocks = stored(
        docs.select(F.col(f"`{source_col}`").cast("string").alias("source"), key.alias("key"), block.alias("block"), size.alias("size"))
        .groupBy("source", "key", "block").agg(F.sum("size").alias("words")), "mix-blocks")
    targets = source_targets(blocks.groupBy("source", "key").agg(F.sum("words").alias("source_size")), weights)
    rounds = F.when(F.col("source_size") > 0, F.least(F.lit(MAX_REPEATS), F.floor(F.col("target") / F.col("source_size")))).otherwise(0).cast("int")
    turns = F.struct(F.xxhash64(F.lit(seed + 1), "key", "block").alias("turn"), "words", "block")
    plan = (
        blocks.groupBy("key").agg(F.sort_array(F.collect_list(turns)).alias("blocks"))
        .join(targets.select("key", "source_size", "target", rounds.alias("rounds")), "key")
        .withColumn("more", F.when(F.col("rounds") < MAX_REPEATS, _nearest_fill(
            F.col("blocks"), F.col("target") - F.col("rounds") * F.col("source_size"), seed + 5))
                    .otherwise(F.array().cast("array<int>")))
        .withColumn("takes", F.col("rounds") * F.size("blocks") + F.size("more"))
    )
    plan = stored(plan, "mix-plan")
    quotas = shard_quotas(plan.select("key", "takes"), seed=seed + 2)
    ranges = quotas.withColumn("end", F.sum("quota").over(Window.partitionBy("key").orderBy("shard")))
    takes = F.concat(F.flatten(F.transform(F.sequence(F.lit(1), F.greatest("rounds", F.lit(1))),
                                           lambda _: F.when(F.col("rounds") > 0, F.col("blocks.block")).otherwise(F.array().cast("array<int>")))), "more")
    units = plan.select("key", F.posexplode(takes).alias("take", "block"))
    place = F.row_number().over(Window.partitionBy("key").orderBy(F.xxhash64(F.lit(seed + 3), "key", "take"), "take"))
    dealt = (
        units.withColumn("place", place).join(ranges, "key")
        .where((F.col("place") <= F.col("end")) & (F.col("place") > F.col("end") - F.col("quota")))
        .groupBy("key", "block").agg(F.sort_array(F.collect_list("shard")).alias("shards"))
    )
    decided = stored(
        blocks.select("key", "block").join(plan.select("key", "source_size", "target"), "key").join(dealt, ["key", "block"], "left")
        .withColumn("shards", F.coalesce("shards", F.array().cast("array<int>"))), "mix-shards")
    if decided.count() <= BROADCAST_ROWS:
        decided = F.broadcast(decided)
    return sized.join(decided, ["key", "block"]).select("doc", "size", "source_size", "target", "shards")


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: tuple[float, ...] = WEIGHTS, seed: int = 0) -> DataFrame:
    """The mixed corpus: input rows as often as taken, gathered by shard, in random order within it."""
    taken = plan_mix(docs, id_col, text_col, source_col, weights, seed).select("doc", F.posexplode("shards").alias("take", "shard"))
    order = F.xxhash64(F.lit(seed + 4), f"doc.`{id_col}`", "take")
    # A shard is a range of rows in this order; long ones may span several files.
    return taken.withColumn("order", order).repartitionByRange("shard", "order").sortWithinPartitions("shard", "order").select("doc.*")


def weighted_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix with weights 5, 2, 1 in turn over the sources takes."""
    docs = read_table(spark, tables, "documents").select("doc_id", "source", "text")
    return plan_mix(docs).select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards")
