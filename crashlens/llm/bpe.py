"""Exact byte-pair encoding and decoding of whole texts.

A piece of text is encoded in one pass over its prefixes.  For byte-pair encoding,
the last token of a prefix's encoding is unique: it is the one token that ends the
prefix and may follow the last token of the shorter prefix before it.  An automaton
over all tokens lists the tokens ending at each byte, a compatibility test on the
pair (would merging have crossed the border?) picks the right one, and back-pointers
from the end give the ids.  The work grows with the length of the piece, also for
pieces without any white space.

Texts are cut at single blanks and line ends, where no piece can continue, and each
distinct chunk is encoded once per worker.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from hashlib import sha256

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.json"

# Unicode white space other than the blank and the line feed.
OTHER_SPACES = "\t\x0b\x0c\r\x85\xa0" + "".join(
    map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)
SPACES = " \n" + OTHER_SPACES
# How byte-level vocabularies of this family cut text before merging.
PIECES = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACES}\p{{L}}\p{{N}}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+"
)
WORD_START = re.compile(rf" (?=[^{SPACES}])")

# Marks the first chunk of a text; no valid text holds it.
TEXT_START = "\ud800"
MAX_CACHED_CHUNKS = 250_000
MAX_KNOWN_PAIRS = 400_000


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    shifted = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(shifted)}


class BytePairCodec:
    """Encodes and decodes with a byte-level BPE vocabulary given as tokenizer JSON text.

    Inside, tokens are numbered by merge order (bytes first), because merges are
    applied in that order; ids of the vocabulary appear only at the edges.
    """

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model, symbols = spec["model"], byte_symbols()
        if model["type"] != "BPE" or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel" or spec["normalizer"]:
            raise ValueError("a byte-level BPE vocabulary without a normalizer is needed")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ids = model["vocab"]
        by_byte = {b: s for s, b in symbols.items()}
        names = [by_byte[b] for b in range(256)]
        number = {name: i for i, name in enumerate(names)}
        self.parts = [(i, i) for i in range(256)]
        self.merged: dict[tuple[int, int], int] = {}
        for merge in model["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if left + right in number:
                raise ValueError(f"two merges give {left + right!r}")
            pair = number[left], number[right]
            number[left + right] = self.merged[pair] = len(names)
            names.append(left + right)
            self.parts.append(pair)
        self.ids = [ids[name] for name in names]
        self.bytes_of = {ids[n]: bytes(symbols[c] for c in n) for n in names}
        self.bytes_of |= {i: text.encode() for text, i in self.special.items()}
        self.fits: dict[tuple[int, int], bool] = {}

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Finds all tokens in a piece; only encoding needs it."""
        automaton = ahocorasick.Automaton()
        for token, number in enumerate(self.ids):
            if token < 256 or self._border_holds(*self.parts[token], token):
                content = self.bytes_of[number].decode("latin-1")
                automaton.add_word(content, (token, len(content)))
        automaton.make_automaton()
        return automaton

    def _border_holds(self, left: int, right: int, before: float = float("inf")) -> bool:
        """Whether no merge earlier than ``before`` joins bytes across the border of two tokens.

        Undoes the later of the two tokens' merges step by step; at each step the two
        tokens touching the border existed at the same time, so a merge of them that
        comes before the undone one would have been applied.
        """
        while True:
            joined = self.merged.get((left, right))
            if joined is not None and joined < before:
                return False
            if left > right:
                before = left
                left = self.parts[left][1]
                if left == before:
                    return True
            elif right < 256:
                return True
            else:
                before = right + 1
                right = self.parts[right][0]

    def _follows(self, pair: tuple[int, int]) -> bool:
        if len(self.fits) > MAX_KNOWN_PAIRS:
            self.fits.clear()
        known = self.fits[pair] = self._border_holds(*pair)
        return known

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one piece: the unique last token of every prefix, then back from the end."""
        last: list[tuple[int, int] | None] = [None] * len(piece)
        fits = self.fits
        for end, match in self.automaton.iter(piece.decode("latin-1")):
            if last[end] is None:
                start = end - match[1]
                if start >= 0:
                    before = last[start]
                    if before is None:
                        continue
                    pair = before[0], match[0]
                    known = fits.get(pair)
                    if not (self._follows(pair) if known is None else known):
                        continue
                last[end] = match
        found, at = [], len(piece) - 1
        while at >= 0:
            token, length = last[at]
            found.append(self.ids[token])
            at -= length
        return found[::-1]

    def encode_all(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text (without special tokens) as little-endian unsigned 32-bit integers."""
        for text in texts:
            # A word of letters alone is one piece, also with the blank before it.
            pieces = [text] if text[1:].isalpha() and (text[0] == " " or text[0].isalpha()) else PIECES.findall(text)
            yield np.array([i for piece in pieces for i in self.encode_piece(piece.encode())], "<u4").tobytes()

    def decode(self, ids: Iterable[int]) -> str:
        """Text of the ids; bytes that are no valid UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", errors="replace")


class ChunkedEncoder:
    """Encodes texts chunk by chunk, each distinct chunk once.

    ``encode`` gives the ids of many strings, each as little-endian unsigned 32-bit
    integers.  Chunks start at a blank before a visible character, or at a single line
    feed: a piece never continues across these.  When the cache holds
    ``MAX_CACHED_CHUNKS``, it starts anew, keeping of the old one what is asked for again.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], special: dict[str, int]):
        self.encode, self.special = encode, special
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self._specials = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or r"(?!)")

    def _cut(self, text: str) -> list[str]:
        """Chunks without the blank that they start with; the first one is marked, as it has none."""
        chunks = None
        if not any(c in text for c in OTHER_SPACES):
            chunks = text.replace("\n", " \n").split(" ")
        if chunks is None or "" in chunks or "\n" in chunks:
            chunks = WORD_START.split(text)
        chunks[0] = TEXT_START + chunks[0]
        return chunks

    @staticmethod
    def _content(chunk: str) -> str:
        if chunk[0] == TEXT_START:
            return chunk[1:]
        return chunk if chunk[0] == "\n" else " " + chunk

    def _sections(self, text: str) -> Iterator[list[str] | bytes]:
        """Chunks of the text between special tokens, and the ids of the special tokens, in order."""
        at = 0
        if any(s in text for s in self.special):
            for m in self._specials.finditer(text):
                yield self._cut(text[at : m.start()])
                yield np.array(self.special[m[0]], "<u4").tobytes()
                at = m.end()
        yield self._cut(text[at:])

    def __call__(self, texts: Iterable[str | None]) -> list[bytes]:
        """Ids of each text; a missing text has none."""
        if len(self.known) > MAX_CACHED_CHUNKS:
            self.known, self.older = {}, self.known
        known, older = self.known, self.older
        plans = [list(self._sections(text or "")) for text in texts]
        new = list({c for plan in plans for section in plan if isinstance(section, list) for c in section if c not in known})
        known.update((c, older[c]) for c in new if c in older)
        new = [c for c in new if c not in older]
        known.update(zip(new, self.encode([self._content(c) for c in new]), strict=True))
        get = known.__getitem__
        return [b"".join(s if isinstance(s, bytes) else b"".join(map(get, s)) for s in plan) for plan in plans]


_codecs: dict[int, tuple[BytePairCodec, ChunkedEncoder]] = {}


def _codec(vocabulary: str) -> tuple[BytePairCodec, ChunkedEncoder]:
    """The codec of this worker process; building one takes a second, so later tasks reuse it."""
    key = hash(vocabulary)
    if key not in _codecs:
        codec = BytePairCodec(vocabulary)
        _codecs[key] = codec, ChunkedEncoder(codec.encode_all, codec.special)
    return _codecs[key]


def read_vocabulary(path: str | None = None) -> str:
    """A vocabulary file's text; without a path, the byte-level one in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as f:
        return f.read()


SLICE = 250


def _sliced(series: pd.Series) -> Iterator[pd.Series]:
    for at in range(0, len(series), SLICE):
        yield series.iloc[at : at + SLICE]


def encode(df: DataFrame, vocabulary: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """Add the token ids of ``text_col`` as binary little-endian unsigned 32-bit integers.

    NULL and empty texts get no ids (an empty binary).  Other columns and repeated rows
    pass through unchanged; a column already named ``ids_col`` is overwritten.
    """

    @F.pandas_udf("binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        _, encoder = _codec(vocabulary)
        for batch in batches:
            yield pd.Series([x for part in _sliced(batch) for x in encoder(part)], dtype=object)

    return df.withColumn(ids_col, ids(F.col(f"`{text_col}`").cast("string")))


def decode(df: DataFrame, vocabulary: str, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """Add the text of the ids in ``ids_col`` (as written by :func:`encode`); NULL ids give NULL.

    A column already named ``text_col`` is overwritten.
    """

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec, _ = _codec(vocabulary)
        for batch in batches:
            yield pd.Series([None if b is None else codec.decode(np.frombuffer(b, "<u4").tolist()) for b in batch], dtype=object)

    return df.withColumn(text_col, text(F.col(f"`{ids_col}`")))


def round_trip(df: DataFrame, vocabulary: str, text_col: str = "text", result_col: str = "round_trip") -> DataFrame:
    """Add a struct that sums up a text encoded and decoded again, to compare codecs and copies.

    Its fields are n_tokens, ids_sha256 (of the ids as :func:`encode` writes them) and
    decoded_sha256 (of the text that :func:`decode` gives, in UTF-8).  Ids and texts stay
    in the worker, so this needs far less memory than adding both as columns.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def sums(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec, encoder = _codec(vocabulary)
        for batch in batches:
            rows = []
            for part in _sliced(batch):
                for ids in encoder(part):
                    text = codec.decode(np.frombuffer(ids, "<u4").tolist())
                    rows.append((len(ids) // 4, sha256(ids).hexdigest(), sha256(text.encode()).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"], dtype=object).astype({"n_tokens": "int64"})

    return df.withColumn(result_col, sums(F.col(f"`{text_col}`").cast("string")))


def token_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Every document encoded and decoded again: number of tokens and digests of ids and text."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return round_trip(docs, read_vocabulary()).select("doc_id", "round_trip.*")
