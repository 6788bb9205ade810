"""Removing runs of lines that repeat earlier text, found with a suffix array over lines.

Lines become numbers, and documents become sequences of them.  Prefix doubling sorts all
suffixes of these sequences: the rank of a suffix by its first ``2n`` lines comes from its
own rank by ``n`` lines and that of the suffix ``n`` lines further on.  Suffixes of equal
rank form an interval of the suffix array whose longest common prefix covers those lines.
Suffixes alone in their interval repeat nothing and leave the work at once.

A repeated run matters from ``min_words`` words.  Every line of such a run lies in a
shortest window of at least that many words, starting or ending at some line, which is
inside the run.  Two ranks name a window of any length: that of its first lines and that
of its last lines, overlapping.  Windows with the same name have the same lines, and all
but the first of them are later copies.  Their union is the union of all maximal
repeated runs, without the first copy of each.

Everything is expressed with DataFrame operations; only hashes, positions and counts of
lines are shuffled until the texts are cut at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.tables import broadcast_if_small, read_table, stored

MIN_WORDS = 50
WORD = r"[^\x20\x09-\x0D]+"


DOCUMENT = ["id", "text_hash"]


def _document(id_col: str, text_col: str) -> list[Column]:
    """What identifies a document: rows that agree in id and text count as one."""
    return [F.col(f"`{id_col}`").alias("id"), F.xxhash64(F.col(f"`{text_col}`").cast("string")).alias("text_hash")]


def _ranked(rows: DataFrame, by: list[str], label: str) -> DataFrame:
    """Ranks, in the order of ``by``, of the values that occur more than once.

    Sorting deals ranges of values to tasks, and row numbers that grow with the task
    keep the order without counting through it.
    """
    groups = rows.groupBy(*by).count().where("count > 1").select(*by)
    return stored(groups.orderBy(*by).withColumn("rank", F.monotonically_increasing_id()), label)


def _doubled(ranks: DataFrame, length: int) -> DataFrame:
    """Ranks by the first ``2 * length`` lines from those by the first ``length``."""
    further = Window.partitionBy(*DOCUMENT).orderBy("line").rangeBetween(length, length)
    pairs = ranks.withColumn("next", F.max("rank").over(further)).where("next is not null").withColumnRenamed("rank", "first")
    names = _ranked(pairs, ["first", "next"], "line-ranks")
    return stored(pairs.join(names, ["first", "next"]).select(*DOCUMENT, "line", "rank"), "line-suffixes")


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Windows of lines that are later copies: id, text_hash, start (from 0), length in lines.

    Documents are ordered by id (NULL first) and then by a hash of the text; within a
    document lines come in their own order, so a run may also repeat inside it.
    """
    text = F.col(f"`{text_col}`").cast("string")
    # One line more than the text has: its end.
    content = F.concat(F.split(text, "\n"), F.array(F.lit(None).cast("string")))
    lines = docs.where(text.isNotNull()).select(*_document(id_col, text_col), F.posexplode(content).alias("line", "content")).select(
        *DOCUMENT, "line", F.when(F.col("content").isNotNull(), F.xxhash64("content")).alias("hash"), F.hash("content").alias("hash2"),
        F.coalesce(F.regexp_count("content", F.lit(WORD)), F.lit(0)).alias("words"))
    lines = stored(lines.dropDuplicates([*DOCUMENT, "line"]), "lines")
    names = _ranked(lines.where("hash is not null"), ["hash", "hash2"], "line-ranks")
    named = lines.join(names, ["hash", "hash2"], "left")

    ahead = Window.partitionBy(*DOCUMENT).orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    points = named.select(
        *DOCUMENT, "line", "rank",
        F.coalesce(F.sum("words").over(ahead), F.lit(0)).alias("before"),
        F.coalesce(F.sum(F.col("rank").isNull().cast("long")).over(ahead), F.lit(0)).alias("new"))
    # The nearest line end at least min_words after a line, and the nearest line start as far before an end.
    point = F.struct("line", "new", "rank")
    later = Window.partitionBy(*DOCUMENT).orderBy(F.col("before").desc()).rangeBetween(Window.unboundedPreceding, -min_words)
    earlier = Window.partitionBy(*DOCUMENT).orderBy("before").rangeBetween(Window.unboundedPreceding, -min_words)
    near = points.select(*DOCUMENT, point.alias("here"), F.min(point).over(later).alias("later"), F.max(point).over(earlier).alias("earlier"))
    spans = F.array(F.struct(F.col("here").alias("start"), F.col("later").alias("end")),
                    F.struct(F.col("earlier").alias("start"), F.col("here").alias("end")))
    # Windows with a line that occurs only once can't be repeated.
    windows = stored(
        near.select(*DOCUMENT, F.inline(spans)).where("end.new = start.new")
        .select(*DOCUMENT, F.col("start.line").alias("start"), (F.col("end.line") - F.col("start.line")).alias("length"),
                F.col("start.rank").alias("first")).distinct(), "line-windows")

    longest = windows.agg(F.max("length")).first()[0] or 0
    found = windows.where("length = 1").withColumn("last", F.col("first"))
    ranks, size = named.where("rank is not null").select(*DOCUMENT, "line", "rank"), 1
    while 2 * size <= longest:
        ranks, size = _doubled(ranks, size), 2 * size
        some = windows.where(f"length >= {size} and length < {2 * size}").drop("first")
        for name, line in (("first", F.col("start")), ("last", F.col("start") + F.col("length") - size)):
            at = ranks.select(F.col("id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("line").alias("_line"), F.col("rank").alias(name))
            same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")) & (line == F.col("_line"))
            some = some.join(at, same).drop("_id", "_hash", "_line")
        found = found.unionByName(some)

    name, place = ["length", "first", "last"], F.struct(*DOCUMENT, "start")
    # Written first, so that the join can split a window that very many documents share.
    originals = stored(
        found.groupBy(*name).agg(F.min(place).alias("original"), F.count("*").alias("copies")).where("copies > 1").drop("copies"), "line-originals")
    return found.join(originals, name).where(place > F.col("original")).select(*DOCUMENT, "start", "length")


def remove_repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Cut runs of whole lines, of ``min_words`` words or more, that repeat earlier text.

    Returns ``doc`` (a struct of the input columns, its text without the later copies),
    ``n_lines`` and ``n_removed``.  The first copy of a run stays.  A text whose lines all
    go becomes empty.  NULL texts stay NULL with 0 lines; an empty text has one empty
    line.  Rows that agree in id and text count as one document and are cut alike.
    """
    copies = repeated_runs(docs, id_col, text_col, min_words).groupBy(*DOCUMENT).agg(
        F.collect_list(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("runs"))
    copies = copies.select(F.col("id").alias("_id"), F.col("text_hash").alias("_hash"), F.array_distinct(F.flatten("runs")).alias("gone"))
    copies = broadcast_if_small(stored(copies, "repeated-lines"), F.size("gone") * 4 + 40)
    rows = docs.select(F.struct("*").alias("doc"), *_document(id_col, text_col))
    text = F.col(f"doc.`{text_col}`")
    joined = rows.join(copies, F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
    lines = F.split(text, "\n")
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "gone")
    cut = F.when(F.col("gone").isNull() | text.isNull(), text).otherwise(F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "\n"))
    return joined.select(
        F.struct(*[(cut if c == text_col else F.col(f"doc.`{c}`")).alias(c) for c in docs.columns]).alias("doc"),
        F.when(text.isNull(), 0).otherwise(F.size(lines)).alias("n_lines"),
        F.when(text.isNull() | F.col("gone").isNull(), 0).otherwise(F.size("gone")).alias("n_removed"))


def documents_without_repeated_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without runs of 50 words or more, in whole lines, that an earlier text has."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return remove_repeated_runs(docs).select("doc.doc_id", "n_lines", "n_removed", "doc.text")
