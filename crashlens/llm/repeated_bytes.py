"""Removing byte strings that earlier documents also have, one bucket of suffixes at a time.

Only the first ``LENGTH`` bytes of a suffix matter.  Each suffix goes to the bucket of the
anchor in these bytes: of all strings of ``ANCHOR`` bytes in them, the one with the
smallest hash.  Equal suffixes have the same anchor, so they meet in one bucket.
Neighbouring suffixes mostly share their anchor too and travel as one segment of text,
which keeps the shuffled text small.

A bucket is sorted by itself: segments by anchor, and where several documents have the
anchor, their suffixes by content.  In each run of equal suffixes, all but those of the
smallest document are repeats.  The memory needed is that of one bucket.

Segments that a task sees more than once are judged on the spot and leave it only once,
so a passage in a third of all documents does not fill its bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.shingles import BASE, BYTE_CODES, powers, mixed
from crashlens.llm.tables import read_table, stored

LENGTH = 50
ANCHOR = 10
CHUNK_BYTES = 2_000_000
BUCKET_BYTES = 1_000_000
NO_ID = np.iinfo(np.int64).min


class Hashes:
    """Hashes of any substrings of a text, each from two sums over its bytes."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(16, int(len(data)).bit_length())
        self.inverse = powers(pow(BASE, -1, 2**64), size)
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTE_CODES[data] * powers(BASE, size)[: len(data)], dtype=np.uint64)])

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return mixed((self.sums[starts + lengths] - self.sums[starts]) * self.inverse[starts])

    def of_all(self, length: int) -> np.ndarray:
        return mixed((self.sums[length:] - self.sums[:-length]) * self.inverse[: len(self.sums) - length])


def _sliding_least(x: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    return np.minimum(x[: len(x) - (width - span)], x[width - span :])


def _segments(data: np.ndarray, ends: np.ndarray, hashes: Hashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First suffix, number of suffixes and anchor of every segment of the documents in ``data``."""
    grams = hashes.of_all(ANCHOR)
    place_bits = np.uint64(int(len(data)).bit_length())
    order = (grams >> place_bits << place_bits) | np.arange(len(grams), dtype=np.uint64)
    anchors = (_sliding_least(order, LENGTH - ANCHOR + 1) & ((np.uint64(1) << place_bits) - np.uint64(1))).astype(np.int64)
    # Suffixes shorter than LENGTH at the end of a document have no segment.
    n = len(anchors)
    short = np.zeros(n + 1, np.int64)
    np.add.at(short, np.clip(ends - LENGTH + 1, np.concatenate([[0], ends[:-1]]), n), 1)
    np.add.at(short, np.minimum(ends, n), -1)
    anchors[np.cumsum(short[:-1]) > 0] = -1
    starts = np.flatnonzero(np.diff(anchors, prepend=-2))
    counts = np.diff(np.append(starts, n))
    real = anchors[starts] >= 0
    return starts[real], counts[real], anchors[starts[real]]


def _gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The bytes of several substrings, one after another."""
    offsets = np.cumsum(lengths) - lengths
    return data[np.arange(lengths.sum()) + np.repeat(starts - offsets, lengths)]


def _pack(docs: np.ndarray, places: np.ndarray, counts: np.ndarray, anchors: np.ndarray, text: np.ndarray) -> bytes:
    head = np.array([len(docs)], "<i8").tobytes()
    return zstandard.compress(b"".join([head, docs.astype("<i8").tobytes(), places.astype("<i8").tobytes(), counts.astype("u1").tobytes(),
                                        anchors.astype("u1").tobytes(), text.tobytes()]), 3)


def _unpack(payload: bytes) -> tuple[np.ndarray, ...]:
    raw = zstandard.decompress(payload)
    n = int(np.frombuffer(raw[:8], "<i8")[0])
    return (np.frombuffer(raw, "<i8", n, 8), np.frombuffer(raw, "<i8", n, 8 + 8 * n), np.frombuffer(raw, "u1", n, 8 + 16 * n),
            np.frombuffer(raw, "u1", n, 8 + 17 * n), np.frombuffer(raw, "u1", -1, 8 + 18 * n))


def _deal(ids: np.ndarray, texts: list[bytes], n_buckets: int) -> Iterator[pd.DataFrame]:
    """Segments of some documents by bucket, and the spans already known to be repeats."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < LENGTH:
        return
    ends = np.cumsum([len(t) for t in texts])
    hashes = Hashes(data)
    starts, counts, anchors = _segments(data, ends, hashes)
    if not len(starts):
        return
    doc = np.searchsorted(ends, starts, side="right")
    place = starts - (ends - np.array([len(t) for t in texts]))[doc]
    content = hashes.of(starts, counts + LENGTH - 1) + counts.astype(np.uint64)
    order = np.lexsort((ids[doc], content))
    first = np.diff(content[order], prepend=content[order[0]] + np.uint64(1)) != 0
    least = np.empty(len(order), np.int64)
    least[order] = ids[doc[order[first]]][np.cumsum(first) - 1]
    again = ids[doc] > least
    if again.any():
        yield _spans(ids[doc[again]], place[again], place[again] + counts[again] + LENGTH - 1, n_buckets)
    bucket = (mixed(hashes.of(anchors, ANCHOR)) % np.uint64(n_buckets)).astype(np.int64)
    sent = np.flatnonzero(~again)
    sent = sent[np.argsort(bucket[sent], kind="stable")]
    edges = np.flatnonzero(np.diff(bucket[sent], prepend=-1, append=-1))
    rows = []
    for low, high in zip(edges[:-1], edges[1:]):
        s = sent[low:high]
        text = _gather(data, starts[s], counts[s] + LENGTH - 1)
        rows.append((bucket[s[0]], None, _pack(ids[doc[s]], place[s], counts[s], anchors[s] - starts[s], text)))
    yield pd.DataFrame(rows, columns=["bucket", "id", "data"]).astype({"id": "Int64"})


def _spans(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, n_buckets: int) -> pd.DataFrame:
    """One row per document with its repeated spans (start and end in turn), overlaps merged."""
    order = np.lexsort((starts, ids))
    ids, starts, ends = ids[order], starts[order], ends[order]
    # Within a document, a span begins where no earlier one reaches.
    number = np.cumsum(np.diff(ids, prepend=ids[0]) != 0)
    reach = np.maximum.accumulate(ends + number * (int(ends.max()) + 1)) - number * (int(ends.max()) + 1)
    new = np.append(True, (starts[1:] > reach[:-1]) | (np.diff(number) != 0))
    at = np.flatnonzero(new)
    last = np.append(at[1:], len(ids)) - 1
    spans = np.column_stack([starts[at], reach[last]]).astype("<i8")
    owner = ids[at]
    edges = np.flatnonzero(np.append(True, np.diff(owner) != 0))
    return pd.DataFrame({"bucket": mixed(owner[edges].view(np.uint64)) % np.uint64(n_buckets), "id": owner[edges],
                         "data": [s.tobytes() for s in np.split(spans, edges[1:])]}).astype({"bucket": "int64"})


def _repeats(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Document and place of every suffix in a bucket that a smaller document has too."""
    docs, places, counts, anchors, text = (np.concatenate(x) for x in zip(*map(_unpack, parts)))
    counts = counts.astype(np.int64)
    starts = np.cumsum(counts + LENGTH - 1) - (counts + LENGTH - 1)
    anchor = Hashes(text).of(starts + anchors, ANCHOR)
    order = np.lexsort((docs, anchor))
    group = np.cumsum(np.diff(anchor[order], prepend=anchor[order[0]]) != 0)
    edges = np.flatnonzero(np.diff(group, prepend=-1))
    last = np.append(edges[1:], len(order)) - 1
    shared = (docs[order[edges]] != docs[order[last]])[group]
    kept = np.sort(order[shared])
    if not len(kept):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    docs, places, counts, text = docs[kept], places[kept], counts[kept], _gather(text, starts[kept], counts[kept] + LENGTH - 1)
    starts = np.cumsum(counts + LENGTH - 1) - (counts + LENGTH - 1)
    step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    suffix = Hashes(text).of(np.repeat(starts, counts) + step, LENGTH)
    doc, place = np.repeat(docs, counts), np.repeat(places, counts) + step
    order = np.argsort(suffix, kind="stable")
    edges = np.flatnonzero(np.diff(suffix[order], prepend=suffix[order[0]] + np.uint64(1)) != 0)
    least = np.empty(len(order), np.int64)
    least[order] = np.repeat(np.minimum.reduceat(doc[order], edges), np.diff(np.append(edges, len(order))))
    again = doc > least
    return doc[again], place[again]


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Spans of bytes that a smaller document has too: id and spans (start and end in turn, as binary).

    ``texts`` has the columns id and text.  A document may have several rows, whose spans overlap.
    """
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(16, total // BUCKET_BYTES)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with np.errstate(over="ignore"):
            for batch in batches:
                ids = batch["id"].astype("Int64").fillna(NO_ID).to_numpy(np.int64)
                texts = [(t or "").encode() for t in batch["text"]]
                cuts = np.cumsum([len(t) for t in texts]) // CHUNK_BYTES
                for chunk in np.unique(cuts):
                    some = np.flatnonzero(cuts == chunk)
                    yield from _deal(ids[some], [texts[i] for i in some], n_buckets)

    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with np.errstate(over="ignore"):
            bucket, parts = None, []
            for batch in batches:
                known = batch[batch["id"].notna()]
                if len(known):
                    yield known[["id", "data"]]
                for b, data in zip(batch["bucket"], batch["data"].where(batch["id"].isna())):
                    if not isinstance(data, bytes):
                        continue
                    if b != bucket and parts:
                        yield from found(parts)
                        parts = []
                    bucket = b
                    parts.append(data)
            if parts:
                yield from found(parts)

    def found(parts: list[bytes]) -> Iterator[pd.DataFrame]:
        doc, place = _repeats(parts)
        if len(doc):
            yield _spans(doc, place, place + LENGTH, 1)[["id", "data"]]

    dealt = texts.mapInPandas(deal, "bucket long, id long, data binary")
    return dealt.repartition("bucket").sortWithinPartitions("bucket").mapInPandas(sort, "id long, data binary")


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every byte covered by a 50-byte string that also starts in a document with a smaller id.

    Texts are taken as UTF-8, a NULL text as empty.  Strings are judged on the input, and
    never cross documents.  Returns per input row: id, n_bytes, n_removed, n_spans
    (separate runs of removed bytes) and kept (the remaining bytes).  Rows that share an
    id do not count as earlier than each other, but lose what any of them repeats at the
    same place; ids should be unique.  A NULL id is smaller than all others.
    """
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    spans = stored(repeated_spans(texts).groupBy("id").agg(F.collect_list("data").alias("spans")), "repeated-spans")
    key = F.coalesce("id", F.lit(int(NO_ID)))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, parts in zip(batch["text"], batch["spans"]):
                data = np.frombuffer((text or "").encode(), np.uint8)
                steps = np.zeros(len(data) + 1, np.int64)
                if parts is not None:
                    pairs = np.frombuffer(b"".join(parts), "<i8").reshape(-1, 2)
                    np.add.at(steps, np.minimum(pairs[:, 0], len(data)), 1)
                    np.add.at(steps, np.minimum(pairs[:, 1], len(data)), -1)
                gone = np.cumsum(steps)[:-1] > 0
                rows.append((len(data), int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum()), data[~gone].tobytes()))
            n, removed, runs, kept = zip(*rows) if rows else ((), (), (), ())
            yield pd.DataFrame({"id": batch["id"], "n_bytes": n, "n_removed": removed, "n_spans": runs, "kept": kept})

    joined = texts.withColumn("key", key).join(spans.withColumnRenamed("id", "key"), "key", "left").select("id", "text", "spans")
    return joined.mapInPandas(cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeated_bytes(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the 50-byte strings that earlier documents have: sizes and a digest of the rest."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return remove_repeated_bytes(docs).select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
