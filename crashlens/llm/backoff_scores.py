"""Language-model scores of documents by stupid backoff, with n-gram counts from the whole corpus.

The score of a word after its context is the share of the context's occurrences that the
word follows; if it never does, a shorter context is tried at a discount.  A document is
scored by the rest of the corpus: its own n-grams are taken off the counts.

Counts live in a table partitioned by n-gram hash.  Texts are handled in chunks: a chunk
sends each of its distinct n-grams once, with its number, to the n-gram's partition,
where all chunks' numbers are added and sent back.  Both ways the n-grams of a chunk and
partition are one packed row, in the order of their hashes, so counts return without
their n-grams.  The chunk joined with its counts then gives one sum per document.

A hash has ``HASH_BITS`` bits, as its length makes up most of what is sent.  In a corpus
of 10 billion different n-grams, about two in a million share theirs with another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.shingles import LOWER, mixed, word_hashes
from crashlens.llm.tables import read_table, stored

ORDER = 2
DISCOUNT = 0.4
HASH_BITS = 52
CHUNK_BYTES = 4_000_000
PARTITION_BYTES = 8_000_000


def _packed(x: np.ndarray) -> bytes:
    """Bytes of equal weight side by side compress well when most numbers are small."""
    return zstandard.compress(np.ascontiguousarray(x.astype("<u8").view("u1").reshape(-1, 8).T).tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), "u1").reshape(8, -1).T).view("<u8").ravel()


def ngrams(texts: list[bytes], order: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The document of every word, and for 1 to ``order`` words the hash of the n-gram that
    ends there, 0 where the document has too few words before it."""
    starts, words = word_hashes(np.frombuffer(b" ".join(texts).translate(LOWER) or b" ", np.uint8))
    doc = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right")
    found = [mixed(words + np.uint64(1)) | np.uint64(1)]
    for n in range(2, order + 1):
        longer = np.zeros_like(words)
        longer[1:] = mixed(found[-1][:-1] * np.uint64(3) + words[1:] + np.uint64(n)) | np.uint64(1)
        longer[1:][(doc[1:] != doc[:-1]) | (found[-1][:-1] == 0)] = 0
        found.append(longer)
    return doc, [np.maximum(f >> np.uint64(64 - HASH_BITS), (f != 0).astype(np.uint64)) for f in found]


def _chunks(texts: DataFrame) -> DataFrame:
    """The texts packed into rows of about ``CHUNK_BYTES``, under a name of their own."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            data = [(t or "").encode() for t in batch["text"]]
            cut = np.cumsum([len(t) for t in data]) // CHUNK_BYTES
            for chunk in np.unique(cut):
                some = np.flatnonzero(cut == chunk)
                ids = [None if pd.isna(i) else int(i) for i in batch["id"].iloc[some]]
                yield pd.DataFrame({"chunk": [part * 2**32 + number], "ids": [ids], "lengths": [[len(data[i]) for i in some]],
                                    "n_words": len(word_hashes(np.frombuffer(b" ".join(data[i] for i in some) or b" ", np.uint8))[0]),
                                    "texts": [zstandard.compress(b"".join(data[i] for i in some), 6)]})
                number += 1

    return texts.mapInPandas(run, "chunk long, ids array<long>, lengths array<long>, n_words long, texts binary")


def _texts(lengths: np.ndarray, data: bytes) -> list[bytes]:
    whole, ends = zstandard.decompress(data), np.cumsum(lengths)
    return [whole[e - n : e] for e, n in zip(ends.tolist(), lengths.tolist())]


def _shared_counts(chunks: DataFrame, order: int, bits: int) -> DataFrame:
    """For every chunk and partition, how often the corpus has each of the chunk's n-grams there."""
    shift = np.uint64(HASH_BITS - bits)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with np.errstate(over="ignore"):
            for batch in batches:
                for chunk, lengths, texts in zip(batch["chunk"], batch["lengths"], batch["texts"]):
                    grams, counts = np.unique(np.concatenate(ngrams(_texts(lengths, texts), order)[1]), return_counts=True)
                    grams, counts = grams[grams != 0], counts[grams != 0]
                    part = (grams >> shift).astype(np.int64) if bits else np.zeros(len(grams), np.int64)
                    edges = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(grams))
                    yield pd.DataFrame([(int(part[a]), chunk, _packed(np.diff(grams[a:b], prepend=np.uint64(0))), _packed(counts[a:b]))
                                        for a, b in zip(edges[:-1], edges[1:])], columns=["part", "chunk", "grams", "counts"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        grams = [np.cumsum(_unpacked(g), dtype=np.uint64) for g in rows["grams"]]
        _, which = np.unique(np.concatenate(grams), return_inverse=True)
        total = np.bincount(which, np.concatenate([_unpacked(c) for c in rows["counts"]]))[which]
        back = np.split(total, np.cumsum([len(g) for g in grams])[:-1])
        return pd.DataFrame({"chunk": rows["chunk"], "part": rows["part"], "counts": [_packed(c) for c in back]})

    sent = chunks.mapInPandas(send, "part int, chunk long, grams binary, counts binary")
    return sent.groupBy("part").applyInPandas(add, "chunk long, part int, counts binary")


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", order: int = ORDER, discount: float = DISCOUNT) -> DataFrame:
    """Score every text by the n-grams of all other texts.

    Returns per input row: id, n_words and log_score, the sum over its words of the natural
    logarithm of their stupid-backoff scores; divided by ``n_words`` it compares texts of
    different length.  A word found nowhere else counts as half an occurrence.  NULL and
    empty texts have no words and a sum of 0.  Repeated rows support each other.
    """
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    chunks = stored(_chunks(texts), "text-chunks")
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda s, n: s + n)
    total, n_corpus = (x or 0 for x in chunks.agg(F.sum(size), F.sum("n_words")).first())
    counts = _shared_counts(chunks, order, int(total // PARTITION_BYTES).bit_length())
    # Joined at once, counts are shuffled to their chunks only once; what is stored is the short result.
    counts = counts.groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("part", "counts"))).alias("counts"))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with np.errstate(over="ignore"):
            for batch in batches:
                for ids, lengths, texts, counts in zip(batch["ids"], batch["lengths"], batch["texts"], batch["counts"]):
                    known = np.concatenate([_unpacked(c["counts"]) for c in counts]) if counts is not None else np.zeros(0)
                    n, logs = _chunk_scores(_texts(lengths, texts), known.astype(np.int64), order, discount, n_corpus)
                    yield pd.DataFrame({"id": pd.array([None if pd.isna(i) else int(i) for i in ids], dtype="Int64"), "n_words": n, "log_score": logs})

    scores = chunks.join(counts, "chunk", "left").select("ids", "lengths", "texts", F.col("counts")).mapInPandas(
        score, "id long, n_words long, log_score double")
    return stored(scores, "text-scores")


def _chunk_scores(texts: list[bytes], counts: np.ndarray, order: int, discount: float, n_corpus: int) -> tuple[np.ndarray, np.ndarray]:
    """Words and summed log scores of a chunk's texts; ``counts`` are those of its sorted distinct n-grams."""
    doc, grams = ngrams(texts, order)
    n_words = np.bincount(doc, minlength=len(texts))
    if not len(doc):
        return n_words, np.zeros(len(texts))
    # Each n-gram's place among the distinct ones, from 1; place 0 means that there is none.
    hashes = np.concatenate(grams)
    by_hash = np.argsort(hashes)
    place = np.empty(len(hashes), np.int64)
    place[by_hash] = np.cumsum(np.diff(hashes[by_hash], prepend=np.uint64(0)) != 0)
    elsewhere = []
    for at in np.split(place, order):
        # Words of a document follow each other, so its equal n-grams are side by side when sorted by place and word.
        word = np.sort(at << 32 | np.arange(len(at))) & (2**32 - 1)
        first = np.flatnonzero((np.diff(at[word], prepend=-1) != 0) | (np.diff(doc[word], prepend=-1) != 0))
        times = np.diff(first, append=len(at))
        own = np.empty(len(at), np.int64)
        own[word] = np.repeat(times, times)
        elsewhere.append(np.where(at == 0, 0, counts[at - 1] - own))
    rest = np.maximum(1, n_corpus - n_words[doc])
    score, factor, open_ = np.zeros(len(doc)), np.ones(len(doc)), np.ones(len(doc), bool)
    for n in range(order, 0, -1):
        context = np.append(0, elsewhere[n - 2][:-1]) if n > 1 else rest
        hit = open_ & (elsewhere[n - 1] > 0)
        score[hit] = (factor * elsewhere[n - 1] / np.maximum(1, context))[hit]
        open_ &= ~hit
        factor = np.where(open_ & (n > 1), factor * discount, factor)
    score[open_] = (factor * 0.5 / rest)[open_]
    return n_words, np.bincount(doc, np.log(score), len(texts))


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How well the rest of the corpus predicts each document: summed and mean log score of its words, each after up to two others."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return score_texts(docs, order=3).select(F.col("id").alias("doc_id"), "n_words", "log_score", F.try_divide("log_score", "n_words").alias("mean_log_score"))
