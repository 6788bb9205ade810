"""Packing documents into training sequences of a fixed number of tokens, with as little room left as possible.

1. Documents become token ids with an end id each; those longer than a sequence are cut into
   pieces.  A piece notes its task and how many pieces of equal length came before it there.
2. The number of pieces per length, a table no longer than a sequence, is planned as a whole
   (see :mod:`crashlens.llm.sequence_plan`).
3. Tasks' counts are added up per length, so every piece knows its rank among all of its
   length, and the plan tells each rank its sequence and offset.

No piece is compared with another, and only counts per length reach the driver.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.bpe import read_vocabulary
from crashlens.llm.sequence_plan import SequencePlan, plan_sequences
from crashlens.llm.tables import broadcast_if_small, read_table, stored

VOCABULARY_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
MAX_CACHED_WORDS = 500_000
SLICE_BYTES = 8_000_000
PIECES = "key long, piece int, start long, length int, task int, place long, token_ids binary"


class WordEncoder:
    """Encodes texts with a vocabulary whose tokens never span white space, each distinct word once."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._forget()

    def _forget(self) -> None:
        """Start with the end mark alone, as word number 0."""
        self.numbers: dict[str | None, int] = {None: 0}
        self.ids, self.lengths = [np.zeros(1, "<u4")], [1]

    def known(self, words: list[str]) -> np.ndarray:
        """The number of each distinct word, encoding new ones."""
        if len(self.numbers) > MAX_CACHED_WORDS:
            self._forget()
        new = [w for w in words if w not in self.numbers]
        for at in range(0, len(new), 10_000):
            some = new[at : at + 10_000]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]
            self.numbers.update(zip(some, range(len(self.lengths), len(self.lengths) + len(some)), strict=True))
            self.lengths += map(len, found)
            self.ids.append(np.array([i for ids in found for i in ids], "<u4"))
        self.ids = [np.concatenate(self.ids)]
        return np.array([self.numbers[w] for w in words], np.int64)

    def cut(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the words of all texts one after another, and where each text's words end."""
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        numbers = self.known(words.dictionary.to_pylist())[words.indices.to_numpy()]
        return numbers, np.cumsum(pc.list_value_length(split).to_numpy())

    def __call__(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, ``end_id`` behind each, and where each text starts (and the last ends)."""
        numbers, ends = self.cut(texts.fill_null(""))
        numbers = np.insert(numbers, ends, 0)
        lengths = np.array(self.lengths, np.int64)
        starts_of_words, n_ids = np.cumsum(lengths) - lengths, lengths[numbers]
        before = np.concatenate([[0], np.cumsum(n_ids)])
        ids = self.ids[0][np.repeat(starts_of_words[numbers] - before[:-1], n_ids) + np.arange(before[-1])]
        places = before[np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])]
        ids[places[1:] - 1] = end_id
        return ids, places


_encoders: dict[int, WordEncoder] = {}


def _encoder(vocabulary: str) -> WordEncoder:
    """One per worker process."""
    key = hash(vocabulary)
    if key not in _encoders:
        _encoders[key] = WordEncoder(vocabulary)
    return _encoders[key]


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``SLICE_BYTES`` together; a longer text is alone."""
    sizes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64))
    first = 0
    while first < len(texts):
        done = sizes[first - 1] if first else 0
        end = max(first + 1, int(np.searchsorted(sizes, done + SLICE_BYTES, "right")))
        yield first, end
        first = end


def _binary(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Binary values that follow one another in ``ids``."""
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1,
                                 [None, pa.py_buffer(4 * bounds.astype(np.int64)), pa.py_buffer(ids)]).cast(pa.binary())


def cut_pieces(docs: DataFrame, vocabulary: str, end_id: int, capacity: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents as pieces of at most ``capacity`` token ids (see ``PIECES``), stored."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = _encoder(vocabulary), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for first, end in text_slices(batch.column(1)):
                part = batch.slice(first, end - first)
                ids, places = encoder(part.column(1), end_id)
                n_pieces = -(-np.diff(places) // capacity)
                doc = np.repeat(np.arange(len(n_pieces)), n_pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)
                bounds = np.append(places[doc] + capacity * piece, places[-1])
                length = np.diff(bounds)
                place = seen[length] + pd.Series(length).groupby(length).cumcount().to_numpy()
                seen += np.bincount(length, minlength=capacity + 1)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(capacity * piece, pa.int64()), pa.array(length, pa.int32()),
                     pa.array(np.full(len(doc), task), pa.int32()), pa.array(place), _binary(ids, bounds)],
                    ["key", "piece", "start", "length", "task", "place", "token_ids"])

    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("key"), F.col(f"`{text_col}`").cast("string").alias("text"))
    return stored(rows.mapInArrow(cut, PIECES), "token-pieces")


def _locate(plan: SequencePlan):
    """A function of length and rank that gives an item's sequence and offset in the plan."""
    rows = plan.placements
    # Runs of a length have ranks without gaps, so the run of an item is the last that starts at or before it.
    width = int(rows[:, 1].max(initial=0) + rows[:, 2].max(initial=0)) + 1
    starts, offset = rows[:, 0] * width + rows[:, 1], rows[:, 4]
    first = rows[:, 3] - rows[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(starts, length.to_numpy(np.int64) * width + rank.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": first[run] + rank.to_numpy(), "offset": offset[run]})

    return place


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int = 0, capacity: int = SEQUENCE_TOKENS, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Token ids of all documents, each piece with its place in a sequence of at most ``capacity`` ids.

    Returns key, piece (from 0), start (ids of the document before it), length, token_ids
    (little-endian unsigned 32-bit integers), sequence_id and offset.  The pieces of a sequence
    leave no gap between them.  Only documents longer than a sequence are cut.  NULL and empty
    texts have the end id alone.  Rows that share a key or a text are packed like any others; other
    columns are ignored.  An empty table gives an empty result.
    """
    pieces = cut_pieces(docs, vocabulary, end_id, capacity, id_col, text_col)
    by_task = stored(pieces.groupBy("task", "length").agg(F.count("*").alias("n")), "piece-lengths")
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    place = _locate(plan_sequences(counts, capacity))
    earlier = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    before = stored(by_task.select("task", "length", earlier.alias("before")), "piece-ranks")
    placed = pieces.join(broadcast_if_small(before, 24), ["task", "length"]).withColumn("at", place("length", F.col("before") + F.col("place")))
    return placed.select("key", "piece", "start", "length", "token_ids", "at.sequence_id", "at.offset")


def joined_sequences(pieces: DataFrame) -> DataFrame:
    """One row per sequence of packed pieces: sequence_id, token_ids, and the keys and lengths of its pieces in order."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "key", "length", "token_ids"))).alias("parts")
    joined = F.aggregate("parts.token_ids", F.lit(b""), lambda whole, part: F.concat(whole, part))
    return pieces.groupBy("sequence_id").agg(parts).select(
        "sequence_id", joined.alias("token_ids"), F.col("parts.key").alias("keys"), F.col("parts.length").alias("lengths"))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens: the place of every piece, with a checksum of its ids."""
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    pieces = pack_documents(read_table(spark, tables, "documents"), vocabulary)
    return pieces.select(F.col("key").alias("doc_id"), "piece", "start", F.col("length").cast("long").alias("length"),
                         F.crc32("token_ids").cast("long").alias("ids_crc32"), "sequence_id", "offset")
