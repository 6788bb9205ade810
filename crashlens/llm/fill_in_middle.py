"""Fill-in-the-middle examples: a text cut in three, with its middle moved to the end.

Cuts fall between units, which are runs of letters A to Z and single other characters.  To
find the k-th unit of each text without splitting any, the UTF-8 bytes of many texts are put in
one wavelet matrix over four character classes.  It tells how many bytes of a class lie
before any place; two such ranks add up to the units that begin before it, a third gives the
characters, and bisection on them finds the places of both cuts in all texts together.

Cut lengths and layouts are drawn from a digest of the document's key, so reruns agree.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.tables import read_table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARKERS = "<[PSM]>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

# Classes of bytes: within a character, any character but a letter, letter that begins a run, letter in a run.
INSIDE, OTHER, RUN_START, IN_RUN = range(4)
CLASS_OF_BYTE = np.full(256, OTHER, np.uint8)
CLASS_OF_BYTE[0x80:0xC0] = INSIDE
CLASS_OF_BYTE[ord("A") : ord("Z") + 1] = RUN_START
CLASS_OF_BYTE[ord("a") : ord("z") + 1] = RUN_START
# Texts handled together; a longer one is handled alone.
SLICE_BYTES = 4_000_000

RESULT = "output string, form string, n_units long, prefix_chars long, middle_chars long"


class RankedBits:
    """Bits that tell how many ones come before a place; a sixteenth of a byte per bit above the bits."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.concatenate([packed, np.zeros(-len(packed) % 8 + 8, np.uint8)]).view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, place: np.ndarray) -> np.ndarray:
        word, bit = place >> 6, (place & 63).astype(np.uint64)
        below = (np.uint64(1) << bit) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WaveletMatrix:
    """A sequence of small numbers that tells how often each occurs before a place.

    Level by level, from the highest bit on, the numbers are reordered by that bit: first
    those without it, then those with it, each in their former order.
    """

    def __init__(self, symbols: np.ndarray, n_bits: int):
        self.levels = []
        for shift in reversed(range(n_bits)):
            bits = (symbols >> shift & 1).astype(bool)
            self.levels.append((shift, RankedBits(bits), len(bits) - int(np.count_nonzero(bits))))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def rank(self, symbol: int, place: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before each place."""
        first, place = np.zeros(1, np.int64), np.asarray(place, np.int64)
        for shift, bits, zeros in self.levels:
            if symbol >> shift & 1:
                first, place = zeros + bits.ones(first), zeros + bits.ones(place)
            else:
                first, place = first - bits.ones(first), place - bits.ones(place)
        return place - first


class UnitIndex:
    """Units and characters in concatenated texts; ``starts`` are the places of the texts in ``data``."""

    def __init__(self, data: np.ndarray, starts: np.ndarray):
        classes = CLASS_OF_BYTE[data]
        goes_on = np.zeros(len(data), bool)
        goes_on[1:] = (classes[1:] == RUN_START) & (classes[:-1] == RUN_START)
        goes_on[starts[starts < len(data)]] = False
        classes[goes_on] = IN_RUN
        self.matrix = WaveletMatrix(classes, 2)

    def units(self, place: np.ndarray) -> np.ndarray:
        """Units that begin before each place."""
        return self.matrix.rank(OTHER, place) + self.matrix.rank(RUN_START, place)

    def characters(self, place: np.ndarray) -> np.ndarray:
        return place - self.matrix.rank(INSIDE, place)

    def after(self, n: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The place after the first ``n`` units of each text: the last one that no more units begin before."""
        goal, low, high = self.units(start) + n, start.copy(), end.copy()
        while (low < high).any():
            middle = (low + high + 1) >> 1
            within = self.units(middle) <= goal
            low, high = np.where(within, middle, low), np.where(within, high, middle - 1)
        return low


def _slices(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    first = 0
    while first < len(offsets) - 1:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        yield first, end
        first = end


def _rearrange(text: pa.Array, draws: np.ndarray, plain_percent: int, suffix_first_percent: int) -> pa.StructArray:
    """One row of ``RESULT`` per text; ``draws`` has four numbers for each."""
    text = text.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
    data = np.frombuffer(text.buffers()[2] or b"", np.uint8)
    has_marker, outputs, forms, columns = re.compile(MARKERS.encode()).search, [], [], []
    for first, end in _slices(offsets):
        part, places = data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        start, stop, drawn = places[:-1], places[1:], draws[first:end]
        index = UnitIndex(part, start)
        n = index.units(stop) - index.units(start)
        cuts = np.sort(drawn[:, :2] % (n + 1)[:, None], axis=1)
        one, two = index.after(cuts[:, 0], start, stop), index.after(cuts[:, 1], start, stop)
        chars = [index.characters(p) for p in (start, one, two)]
        columns.append((n, chars[1] - chars[0], chars[2] - chars[1]))
        whole = part.tobytes()
        for a, b, c, d, plain, suffix_first in zip(
                start.tolist(), one.tolist(), two.tolist(), stop.tolist(), (drawn[:, 2] % 100 >= 100 - plain_percent).tolist(),
                (drawn[:, 3] % 100 < suffix_first_percent).tolist(), strict=True):
            if plain or a == d or has_marker(whole, a, d):
                forms.append(PLAIN)
                outputs.append(whole[a:d])
            elif suffix_first:
                forms.append(SUFFIX_FIRST)
                outputs.append(b"".join([SUFFIX, whole[c:d], PREFIX, whole[a:b], MIDDLE, whole[b:c]]))
            else:
                forms.append(PREFIX_FIRST)
                outputs.append(b"".join([PREFIX, whole[a:b], SUFFIX, whole[c:d], MIDDLE, whole[b:c]]))
    n, prefix, middle = (np.concatenate(c) for c in zip(*columns, strict=True)) if columns else np.zeros((3, 0), np.int64)
    plain = np.array([f == PLAIN for f in forms], bool)
    return pa.StructArray.from_arrays(
        [pa.array(outputs, pa.binary()).cast(pa.string()), pa.array(forms, pa.string()), pa.array(n, pa.int64()),
         pa.array(prefix, pa.int64(), mask=plain), pa.array(middle, pa.int64(), mask=plain)],
        ["output", "form", "n_units", "prefix_chars", "middle_chars"])


def draws_of(key: Column, seed: int) -> list[Column]:
    """Four numbers below 2^32 that depend on the seed and the key alone; a NULL key counts as ''."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", result_col: str = "example", seed: int = 1,
                   plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Add a struct with the rearranged text and how it was made.

    Its fields: output; form ('plain' for a text left as it is, 'psm' for prefix, suffix,
    middle, 'spm' for suffix, prefix, middle); n_units; prefix_chars and middle_chars, NULL if
    plain.  ``plain_percent`` of the texts stay plain, as do empty and NULL ones (output '')
    and those that already hold a marker.  Rows that agree in key and text give equal results.
    Other columns pass through; one already named ``result_col`` is overwritten.
    """

    @F.arrow_udf(RESULT)
    def rearrange(text: pa.Array, one: pa.Array, two: pa.Array, three: pa.Array, four: pa.Array) -> pa.Array:
        draws = np.column_stack([d.to_numpy(zero_copy_only=False) for d in (one, two, three, four)])
        return _rearrange(text, draws, plain_percent, suffix_first_percent)

    return docs.withColumn(result_col, rearrange(F.col(f"`{text_col}`").cast("string"), *draws_of(F.col(f"`{id_col}`"), seed)))


def restored_text(output: Column, form: Column) -> Column:
    """The text that an example was made of, from its output and form alone."""
    parts = F.split(output, MARKERS)
    prefix, suffix = F.when(form == SUFFIX_FIRST, parts[2]).otherwise(parts[1]), F.when(form == SUFFIX_FIRST, parts[1]).otherwise(parts[2])
    return F.when(form == PLAIN, output).otherwise(F.concat(prefix, parts[3], suffix))


def fill_in_middle_examples(spark: SparkSession, tables: str) -> DataFrame:
    """Every document as an example: its form, its cuts, and digests of the output and of the text restored from it."""
    docs = fill_in_middle(read_table(spark, tables, "documents").select("doc_id", "text"))
    output, form = F.col("example.output"), F.col("example.form")
    return docs.select("doc_id", F.col("example.n_units").alias("n"), form.alias("form"), "example.prefix_chars", "example.middle_chars",
                       F.sha2(output, 256).alias("output_sha256"), F.sha2(restored_text(output, form), 256).alias("restored_sha256"))
