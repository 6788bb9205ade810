"""What each quality filter removes, for every order in which the filters could run.

A filter that comes late finds little left to remove, so its count says as much about the
order as about the filter.  This audit gives the counts for all orders at once, without
running any of them:

1. One pass over the documents notes which filters each fails, and counts documents per
   set of failed filters.  There are at most 2^n sets, however many documents there are.
2. A document is removed by the first filter in the order that it fails.  The orders in which
   that is filter f at step s, after given other filters, follow one another when all orders are
   listed lexicographically.  So a set's count is added at the start of such an interval
   and taken away after its end, and a running sum over the ranks gives every order's removals.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.tables import read_table, stored

BLANKS = r"[\x20\x09-\x0D]+"
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITALS_PERCENT = 10
SYMBOLS = "[#$%&*|]"
# 8 filters have 40,320 orders; the result has a row for each order and step.
MAX_FILTERS = 8
RESULT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")


def removal_intervals(failed: int, n: int) -> Iterator[tuple[int, int, int]]:
    """Where a document that fails the filters in the bit set ``failed`` is removed.

    Yields (step from 0, first rank, rank after the last): all orders of ``n`` filters in
    that interval of lexicographic ranks remove the document at that step.
    """

    def walk(left: list[int], first: int) -> Iterator[tuple[int, int, int]]:
        width = factorial(len(left) - 1)
        for f in left:
            if failed >> f & 1:
                yield n - len(left), first, first + width
            elif len(left) > 1:
                yield from walk([g for g in left if g != f], first)
            first += width

    return walk(list(range(n)), 0)


def audit_orders(counts: DataFrame, names: Sequence[str]) -> DataFrame:
    """Removals by every filter in every order.

    ``counts`` has the columns part (text), failed (bit set; bit i stands for ``names[i]``),
    n, n_good and n_toxic (documents, and those among them labelled so); rows that agree in part
    and set are added up.  One row per part, order and step (see ``RESULT``); a table without
    rows gives none.  ``shapley`` is what the step's filter removes, added up over all orders.
    """
    n = len(names)
    if not 0 < n <= MAX_FILTERS:
        raise ValueError(f"between 1 and {MAX_FILTERS} filters can be audited, not {n}")
    orders = np.array(list(permutations(range(n))))
    labels = ["".join(names[f] for f in order) for order in orders]

    def audit(sets: pd.DataFrame) -> pd.DataFrame:
        failed, size = sets["failed"].to_numpy(), sets[["n", "n_good", "n_toxic"]].to_numpy(np.int64)
        change = np.zeros((len(orders) + 1, n, 3), np.int64)
        for mask, count in zip(failed.tolist(), size, strict=True):
            for step, first, end in removal_intervals(mask, n):
                change[first, step] += count
                change[end, step] -= count
        removed, good, toxic = np.moveaxis(change.cumsum(axis=0)[:-1], 2, 0)
        fails = np.array([size[failed >> f & 1 == 1, 0].sum() for f in range(n)])
        alone = np.array([size[failed == 1 << f, 0].sum() for f in range(n)])
        shapley = np.array([removed[orders == f].sum() for f in range(n)])
        return pd.DataFrame({
            "part": sets["part"].iloc[0], "filter_order": np.repeat(labels, n), "step": np.tile(np.arange(1, n + 1), len(orders)),
            "kept": (size[:, 0].sum() - removed.cumsum(axis=1)).ravel(), "removed": removed.ravel(),
            "redundant": (fails[orders] - removed).ravel(), "unique_fails": alone[orders].ravel(),
            "good_lost": good.ravel(), "toxic_lost": toxic.ravel(), "shapley": shapley[orders].ravel(),
        })

    sums = [F.sum(c).cast("long").alias(c) for c in ("n", "n_good", "n_toxic")]
    return counts.groupBy("part", "failed").agg(*sums).groupBy("part").applyInPandas(audit, RESULT)


def _bits(conditions: Sequence[Column]) -> Column:
    return reduce(Column.bitwiseOR, [F.when(c, 1 << i).otherwise(0) for i, c in enumerate(conditions)])


def failed_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   part_col: str = "lang") -> DataFrame:
    """Documents counted by part and failed filters, as :func:`audit_orders` takes them.

    The filters: A, fewer than 100 words; B, under 80 % of the words distinct; C, over 10 % of
    the characters are capitals A to Z; D, any of ``#$%&*|``; E, the text of a document with a
    smaller id.  A NULL text counts as empty, a NULL part as ''.  Of rows that agree in id and
    text, one passes E.  ``labels`` has doc_id, quality and toxic; a document labelled several times
    counts as good or toxic if any of its labels says so, one without labels as neither.
    """
    docs = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{part_col}`").cast("string"), F.lit("")).alias("part"),
                       F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"))
    measured = docs.select("*", F.array_remove(F.split("text", BLANKS), "").alias("words")).select(
        "id", "part", "text", F.size("words").alias("n_words"), F.size(F.array_distinct("words")).alias("n_distinct"))
    failed = _bits([
        F.col("n_words") < MIN_WORDS,
        100 * F.col("n_distinct") < MIN_DISTINCT_PERCENT * F.col("n_words"),
        100 * F.regexp_count("text", F.lit("[A-Z]")) > MAX_CAPITALS_PERCENT * F.length("text"),
        F.col("text").rlike(SYMBOLS),
    ])
    flags = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False)).cast("int")).alias("n_good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False)).cast("int")).alias("n_toxic"))
    # Texts are left behind here: later steps move one narrow row per document.
    noted = measured.select("id", "part", failed.alias("failed"), F.unhex(F.sha2("text", 256)).alias("digest"))
    noted = stored(noted.join(flags, "id", "left").fillna(0, ["n_good", "n_toxic"]), "filter-failures")
    firsts = noted.groupBy("digest").agg(F.min(F.struct("id", "part", "failed", "n_good", "n_toxic")).alias("first")).select("first.*")
    copy = F.col("failed").bitwiseOR(F.lit(1 << 4))

    def weighted(rows: DataFrame, failed: Column, sign: int) -> DataFrame:
        return rows.groupBy("part", failed.alias("failed")).agg(
            (sign * F.count("*")).alias("n"), (sign * F.sum("n_good")).alias("n_good"), (sign * F.sum("n_toxic")).alias("n_toxic"))

    # Every document counts as a copy, then the first of each text is moved to those that are none.
    return weighted(noted, copy, 1).unionByName(weighted(firsts, copy, -1)).unionByName(weighted(firsts, F.col("failed"), 1))


def filter_order_audit(spark: SparkSession, tables: str) -> DataFrame:
    """The five text filters on all documents, per language, in each of their 120 orders."""
    docs = read_table(spark, tables, "documents").select("doc_id", "lang", "text")
    return audit_orders(failed_filters(docs, read_table(spark, tables, "labels")), "ABCDE")
