"""Token ids of a corpus in binary shard files, with constant-time access by document key.

A shard file holds, all little-endian:

* 8 bytes: the format name ``IDSHARD1``;
* 4 bytes: bytes per id (2 while the vocabulary has at most 65,536 ids, else 4);
* 4 bytes: zero;
* the ids of its records one after another;
* per record, and once more for the end: 8 bytes, the ids before it in this shard;
* 8 bytes: the number of records.

Records are in ascending key order across and within the shards; missing keys come first.

The index is a minimal perfect hash.  Keys are dealt to buckets of about
``KEYS_PER_BUCKET``; within a bucket a few small bit arrays send each key to its own
slot in an array without gaps.  A slot holds a fingerprint of the key, by which
unknown keys are recognised, and the shard and record where the key's rows start.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from crashlens.llm.bpe import OTHER_SPACES, SLICE, WORD_START, read_vocabulary
from crashlens.llm.packing import WordEncoder, text_slices
from crashlens.llm.tables import read_table, stored
from crashlens.session import fresh_folder

FORMAT = b"IDSHARD1"
HEADER_BYTES = 16
KEYS_PER_BUCKET = 4096
LEVELS = 40
# Records between two wanted ones that are read along rather than skipped.
MAX_SKIPPED = 16


@dataclass(frozen=True)
class TokenStore:
    """Where a written corpus lies: folder of the shard files, table of shards, index."""

    folder: str
    shards: DataFrame  # shard, file, n_records, n_ids
    index: DataFrame  # bucket and the arrays of its perfect hash
    n_buckets: int


class ByteLevelEncoder(WordEncoder):
    """Encodes with a byte-level vocabulary of the tokenizers library, each distinct chunk once.

    A token never spans the place before a blank that a visible character follows, nor
    that before a single line feed, so texts are cut there.  Arrow functions cut and number
    the chunks of texts whose white space is single blanks and line feeds; others are cut one by one.
    """

    def __init__(self, vocabulary: str):
        super().__init__(vocabulary)
        special = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        marks = "|".join(map(re.escape, special))
        self.special = re.compile(f"({marks})" if marks else r"(?!)")
        self.unusual = "|".join([f"[{OTHER_SPACES}]", r"[ \n][ \n]", *map(re.escape, special)])

    def _chunks(self, text: str) -> list[str]:
        found = []
        for part in self.special.split(text):
            first, *others = WORD_START.split(part)
            found.append(first)
            found += [" " + c for c in others]
        return found

    def cut(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        unusual = pc.match_substring_regex(texts, self.unusual)
        split = pc.split_pattern(pc.replace_substring(texts.filter(pc.invert(unusual)), "\n", " \n"), " ")
        flat, sizes = split.flatten(), pc.list_value_length(split).to_numpy()
        starts = np.cumsum(sizes) - sizes
        words = flat.dictionary_encode()
        contents = [w if w[:1] == "\n" else " " + w for w in words.dictionary.to_pylist()]
        # Only the first chunk of a text has no blank before it.
        firsts = flat.take(pa.array(starts)).to_pylist()
        others = [self._chunks(t) for t in texts.filter(unusual).to_pylist()]
        known = self.known([*contents, *firsts, *(c for chunks in others for c in chunks)])
        numbers = known[: len(contents)][words.indices.to_numpy()]
        numbers[starts] = known[len(contents) : len(contents) + len(firsts)]
        if others:
            other = unusual.to_numpy(zero_copy_only=False)
            numbers = np.concatenate([numbers, known[len(contents) + len(firsts) :]])
            sizes = np.concatenate([sizes, [len(chunks) for chunks in others]]).astype(np.int64)
            text = np.concatenate([np.flatnonzero(~other), np.flatnonzero(other)])
            numbers = numbers[np.argsort(np.repeat(text, sizes), kind="stable")]
            sizes = sizes[np.argsort(text)]
        return numbers, np.cumsum(sizes)


_encoders: dict[int, ByteLevelEncoder] = {}


def _encoder(vocabulary: str) -> ByteLevelEncoder:
    """One per worker process."""
    key = hash(vocabulary)
    if key not in _encoders:
        _encoders[key] = ByteLevelEncoder(vocabulary)
    return _encoders[key]


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit integers."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def build_perfect_hash(keys: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Bit arrays that send ``n`` distinct keys to ``n`` slots, and each key's slot.

    At each level the keys still left are hashed into twice as many places; those alone
    in their place keep it, the others try the next level.
    """
    levels, slots, left, base = [], np.zeros(len(keys), np.int64), np.arange(len(keys)), 0
    for level in range(LEVELS):
        if not len(left):
            return levels, slots
        size = 2 * len(left) + 1
        place = (_mixed(keys[left], level) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(place, minlength=size) == 1
        levels.append(alone)
        ranks = np.cumsum(alone) - 1
        placed = alone[place]
        slots[left[placed]] = base + ranks[place[placed]]
        base += int(alone.sum())
        left = left[~placed]
    raise ValueError("keys must be distinct")


def find_slots(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The slot of each key, -1 for some of those that were not there when the hash was built."""
    slots, left, base = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
    for level, alone in enumerate(levels):
        place = (_mixed(keys[left], level) % np.uint64(len(alone))).astype(np.int64)
        placed = alone[place]
        slots[left[placed]] = base + (np.cumsum(alone) - 1)[place[placed]]
        base += int(alone.sum())
        left = left[~placed]
    return slots


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else os.path.abspath(folder))


def write_tokens(docs: DataFrame, vocabulary: str, end_id: int, key_col: str = "doc_id", text_col: str = "text") -> TokenStore:
    """Encode every text, append ``end_id`` to it, and write all ids as shard files with an index.

    Keys are integers.  Rows that share a key become records side by side, ordered by a
    hash of their text; NULL texts have only the end id.  Other columns are ignored.
    A task that runs again writes new files; only those named in the table of shards count.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "token-shards")
    width = 2 if max(i for i in _id_range(vocabulary, end_id)) < 2**16 else 4
    rows = docs.select(F.col(f"`{key_col}`").cast("long").alias("key"), F.col(f"`{text_col}`").cast("string").alias("text"))
    ordered = rows.repartitionByRange("key", F.xxhash64("text")).sortWithinPartitions("key", F.xxhash64("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, name = _encoder(vocabulary), TaskContext.get().partitionId(), f"{uuid.uuid4().hex}.ids"
        batches = (b for b in batches if b.num_rows)
        first = next(batches, None)
        if first is None:
            return
        system, base = _open(folder)
        system.create_dir(base, recursive=True)
        keys, lengths = [], []
        with system.open_output_stream(f"{base}/{name}") as out:
            out.write(FORMAT + np.array([width, 0], "<u4").tobytes())
            for batch in chain([first], batches):
                keys.append(batch.column(0))
                for low, high in text_slices(batch.column(1)):
                    ids, places = encoder(batch.column(1).slice(low, high - low), end_id)
                    lengths.append(np.diff(places))
                    out.write(ids.astype(f"<u{width}").tobytes())
            starts = np.concatenate([[0], np.cumsum(np.concatenate(lengths))]).astype("<u8")
            out.write(starts.tobytes() + np.array(len(starts) - 1, "<u8").tobytes())
        key = pa.chunked_array(keys).to_pandas(types_mapper={pa.int64(): pd.Int64Dtype()}.get)
        fresh = (key.fillna(0).diff().fillna(1) != 0) | (key.isna() != key.isna().shift(fill_value=not key.isna().iloc[0]))
        at = np.flatnonzero(fresh.to_numpy())
        yield pa.RecordBatch.from_pydict({
            "key": pa.array(key.iloc[at], pa.int64()), "shard": pa.array(np.full(len(at), shard), pa.int32()), "file": [name] * len(at), "record": at,
            "copies": np.diff(np.append(at, len(key))), "n_records": np.full(len(at), len(key)), "n_ids": np.full(len(at), int(starts[-1])),
        })

    runs = stored(ordered.mapInArrow(
        write, "key long, shard int, file string, record long, copies long, n_records long, n_ids long"), "token-runs")
    shards = runs.select("shard", "file", "n_records", "n_ids").distinct()
    n_buckets = max(1, runs.count() // KEYS_PER_BUCKET)
    bucket = F.pmod(F.xxhash64("key"), F.lit(n_buckets)).alias("bucket")
    index = stored(runs.select(bucket, "key", "shard", "record", "copies").groupBy("bucket").applyInPandas(
        _index_bucket, "bucket long, sizes array<int>, bits binary, prints binary, shards binary, records binary, copies binary"),
        "token-index")
    return TokenStore(folder, shards, index, n_buckets)


def _id_range(vocabulary: str, end_id: int) -> Iterator[int]:
    import json

    spec = json.loads(vocabulary)
    yield end_id
    yield from spec["model"]["vocab"].values()
    yield from (t["id"] for t in spec["added_tokens"])


def _hash_keys(key: pd.Series, part: np.ndarray) -> np.ndarray:
    """64-bit hash of a key (missing ones alike) and of the number of the shard among the key's shards."""
    missing = key.isna().to_numpy()
    value = key.astype("Int64").fillna(0).to_numpy(np.int64).view(np.uint64)
    return _mixed(_mixed(value, 100) ^ missing.astype(np.uint64), 101) ^ _mixed(part.astype(np.uint64), 102)


def _index_bucket(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("shard")
    part = rows.groupby("key", dropna=False).cumcount().to_numpy()
    hashed = _hash_keys(rows["key"], part)
    levels, slots = build_perfect_hash(hashed)
    order = np.argsort(slots)
    return pd.DataFrame({
        "bucket": rows["bucket"].iloc[:1].to_numpy(), "sizes": [[len(x) for x in levels]],
        "bits": [np.packbits(np.concatenate(levels)).tobytes()],
        "prints": [_fingerprints(hashed[order]).tobytes()],
        "shards": [rows["shard"].to_numpy("<u4")[order].tobytes()],
        "records": [rows["record"].to_numpy("<u8")[order].tobytes()],
        "copies": [rows["copies"].to_numpy("<u8")[order].tobytes()],
    })


def _fingerprints(hashed: np.ndarray) -> np.ndarray:
    return (_mixed(hashed, 103) >> np.uint64(32)).astype("<u4")


def locate(store: TokenStore, keys: DataFrame, key_col: str = "doc_id") -> DataFrame:
    """Where the records of each distinct key start: key, shard, record, copies.

    Unknown keys give no row (but for one in four thousand million, whose fingerprint
    agrees by chance).  A key whose records go on in further shards gives a row for each.
    """
    wanted = keys.select(F.col(f"`{key_col}`").cast("long").alias("key")).distinct()
    wanted = wanted.withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(store.n_buckets)))

    def probe(wanted: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(wanted) and len(index):
            row = index.iloc[0]
            bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8)).astype(bool)
            levels = np.split(bits[: sum(row["sizes"])], np.cumsum(row["sizes"])[:-1])
            prints, shards = np.frombuffer(row["prints"], "<u4"), np.frombuffer(row["shards"], "<u4")
            records, copies = np.frombuffer(row["records"], "<u8"), np.frombuffer(row["copies"], "<u8")
            key, part = wanted["key"].astype("Int64").reset_index(drop=True), 0
            while len(key):
                hashed = _hash_keys(key, np.full(len(key), part))
                slots = find_slots(levels, hashed)
                hit = (slots >= 0) & (prints[slots] == _fingerprints(hashed))
                key, slots, part = key[hit].reset_index(drop=True), slots[hit], part + 1
                found.append(pd.DataFrame({"key": key, "shard": shards[slots].astype(int),
                                           "record": records[slots].astype(int), "copies": copies[slots].astype(int)}))
        return pd.concat(found) if found else pd.DataFrame({"key": [], "shard": [], "record": [], "copies": []})

    return wanted.groupBy("bucket").cogroup(store.index.groupBy("bucket")).applyInPandas(
        probe, "key long, shard int, record long, copies long")


def read_tokens(store: TokenStore, keys: DataFrame, key_col: str = "doc_id") -> DataFrame:
    """The records of the given keys, read from the shard files at the places the index names.

    One row per record: key, start (ids of all records before it), n_tokens, token_ids
    (little-endian unsigned 32-bit integers).
    """
    before = F.coalesce(F.sum("n_ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = store.shards.withColumn("before", before)
    places = locate(store, keys, key_col).join(shards, "shard").select("key", "file", "record", "copies", "before")
    folder = store.folder

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, base = _open(folder)
        for batch in batches:
            for name, rows in batch.groupby("file"):
                with system.open_input_file(f"{base}/{name}") as f:
                    width = int(np.frombuffer(f.read_at(HEADER_BYTES, 0)[8:12], "<u4")[0])
                    n = int(np.frombuffer(f.read_at(8, f.size() - 8), "<u8")[0])
                    table = f.size() - 8 * (n + 2)
                    rows = rows.loc[rows.index.repeat(rows["copies"])]
                    record = rows["record"].to_numpy() + rows.groupby(level=0).cumcount().to_numpy()
                    order = np.argsort(record, kind="stable")
                    rows, record = rows.iloc[order], record[order]
                    # Records near each other are read at once; one alone takes two offsets and its ids.
                    for some in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(record) > MAX_SKIPPED) + 1):
                        for at in range(some[0], some[-1] + 1, SLICE):
                            end = min(at + SLICE, some[-1] + 1)
                            place = record[at:end] - record[at]
                            starts = np.frombuffer(f.read_at(int(8 * (place[-1] + 2)), int(table + 8 * record[at])), "<u8").astype(np.int64)
                            low, high = int(starts[0]), int(starts[-1])
                            ids = np.frombuffer(f.read_at((high - low) * width, HEADER_BYTES + low * width), f"<u{width}").astype("<u4")
                            yield pd.DataFrame({
                                "key": rows["key"].iloc[at:end].to_numpy(), "start": rows["before"].iloc[at:end].to_numpy() + starts[place],
                                "n_tokens": starts[place + 1] - starts[place],
                                "token_ids": [ids[starts[r] - low : starts[r + 1] - low].tobytes() for r in place],
                            })

    return places.repartition("file").mapInPandas(read, "key long, start long, n_tokens long, token_ids binary")


def keyed_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """All documents written as token shards, then fetched by key: place, length and checksum of each."""
    docs = read_table(spark, tables, "documents")
    store = write_tokens(docs.select("doc_id", "text"), read_vocabulary(), end_id=0)
    return read_tokens(store, docs.select("doc_id")).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("token_ids").cast(LongType()).alias("ids_crc32"))
