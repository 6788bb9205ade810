"""Preparing a training corpus: from raw documents to token ids of a clean, balanced mix.

Each stage takes the session, the documents that the stage before it kept and the folder
of tables, and returns documents.  ``run`` applies all of them, writing every stage's
result to the shared working folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.bpe import encode, read_vocabulary
from crashlens.llm.jaccard_join import similar_text_groups
from crashlens.llm.line_runs import remove_repeated_runs
from crashlens.llm.mixing import mix
from crashlens.llm.tables import broadcast_if_small, read_table, stored
from crashlens.llm.toxicity import score, train_on_documents

# Python workers hold a batch of texts several times over, and keep that memory for a while.
TEXT_BATCH_BYTES = 2_000_000


def _send_texts_in_small_batches(spark: SparkSession) -> None:
    """Bound what Spark sends to a Python worker at once, for the rest of the session."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(TEXT_BATCH_BYTES))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the classifier does not call toxic.

    NULL and empty texts stay.  Rows that share an id are judged by their own texts.
    """
    _send_texts_in_small_batches(spark)
    model = train_on_documents(docs, read_table(spark, tables, "labels"))
    return score(docs, model, score_col="_toxicity").where("_toxicity < 0.5").drop("_toxicity")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without runs of lines that earlier ones have; those left without text go.

    Texts that were NULL or empty before stay.
    """
    cut = remove_repeated_runs(docs).where("n_removed = 0 or doc.text != ''").select("doc.*")
    return cut.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document, with the smallest id, of each group of similar ones.

    Rows are told apart by id and text, so one of several that share an id can go alone; of rows
    that agree in both, one stays.  Texts without words are similar to nothing, and all stay.
    """
    _send_texts_in_small_batches(spark)
    groups = stored(similar_text_groups(docs, words=5, percent=80), "similar-documents")
    row = [F.col("id").alias("_id"), F.col("copy").alias("_copy")]
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_copy"))
    others = stored(groups.where(~F.col("first")).select(*row).distinct(), "similar-to-others")
    repeated = stored(groups.where("first and n_shingles > 0").groupBy(*row).count().where("count > 1").drop("count"), "repeated-rows")
    single = docs.join(broadcast_if_small(others.unionByName(repeated), 16), same, "left_anti")
    return single.unionByName(docs.join(broadcast_if_small(repeated, 16), same, "left_semi").dropDuplicates(["doc_id", "text"]))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents in the proportions of the source weights; a document may come several times.

    Documents without a source form a source of their own.  NULL and empty texts count no words.
    """
    return mix(docs)


def to_token_ids(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with their token ids in place of the text; NULL and empty texts have none."""
    _send_texts_in_small_batches(spark)
    return encode(docs, read_vocabulary()).drop("text", "n_chars").withColumn("n_tokens", F.floor(F.length("token_ids") / 4))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("mixing sources to target weights", mix_sources),
    ("BPE encoding and decoding", to_token_ids),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.lower().replace(" ", "-"))
    return docs
