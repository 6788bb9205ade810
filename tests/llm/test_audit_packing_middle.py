"""Filter audit, packing and fill-in-the-middle against plain versions.  All texts are made up."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlens.llm.bpe import read_vocabulary
from crashlens.llm.fill_in_middle import WaveletMatrix, fill_in_middle, fill_in_middle_examples, restored_text
from crashlens.llm.filter_audit import audit_orders, failed_filters, filter_order_audit
from crashlens.llm.packing import VOCABULARY_FILE, joined_sequences, pack_documents, packed_documents
from crashlens.llm.sequence_plan import pattern_mix, plan_sequences
from tests.conftest import tables

WORDS = [f"word{i}" for i in range(500)]
DOCS = "doc_id long, text string, lang string, part string, n long"
LABELS = "doc_id long, quality int, toxic int"


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).sample(WORDS, n))


@pytest.fixture(scope="module")
def rows():
    texts = [
        prose(1, 150), prose(1, 150), prose(1, 150), prose(2, 150) + " #", "A" * 500, "A B " * 80, "same " * 120, "same " * 120, None, "", " \t\n ", "é è",
        "don't STOP  now\n", "<P> in text", "12 a<S", "漢字 and words 😀x", prose(3, 99), prose(4, 100), "x\x0by\xa0z", "word1 " * 4000, "<|endoftext|> a",
    ]
    langs = ["fr", "en", None, ""]
    return [(3 * i + 1, t, langs[i % 4], "clash", None) for i, t in enumerate(texts)]


def expected_audit(docs, labels):
    firsts, table = {}, []
    for i, text, lang, *_ in sorted(docs, key=lambda r: r[0]):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {f for f, bad in {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": text in firsts}.items() if bad}
        firsts.setdefault(text, i)
        quality, toxic = labels.get(i, (0, 0))
        table.append((lang or "", fails, quality == 1, toxic == 1))
    result, totals = {}, Counter()
    for part in {t[0] for t in table}:
        for order in permutations("ABCDE"):
            left = [t for t in table if t[0] == part]
            for step, f in enumerate(order, 1):
                gone = [t for t in left if f in t[1]]
                left = [t for t in left if f not in t[1]]
                failing = [t for t in table if t[0] == part and f in t[1]]
                result[part, "".join(order), step] = [len(left), len(gone), len(failing) - len(gone), sum(t[1] == {f} for t in failing),
                                                      sum(t[2] for t in gone), sum(t[3] for t in gone)]
                totals[part, f] += len(gone)
    return {k: (*v, totals[k[0], k[1][k[2] - 1]]) for k, v in result.items()}


def found_audit(df):
    return {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in df.collect()}


def test_filter_audit(spark, rows):
    labels = [(1, 1, 0), (4, None, 1), (10, 1, 1), (13, 0, None), (999, 1, 1), (25, 1, 1)]
    docs, marks = spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, LABELS)
    expected = expected_audit(rows, {i: (q, t) for i, q, t in labels})
    assert found_audit(audit_orders(failed_filters(docs, marks), "ABCDE")) == expected
    assert len(expected) == 3 * 600
    assert audit_orders(failed_filters(docs.limit(0), marks), "ABCDE").count() == 0


def test_filter_audit_on_tables(spark):
    folder = tables("sf0.001")
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang").collect()]
    labels = {r["doc_id"]: (r["quality"], r["toxic"]) for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    assert found_audit(filter_order_audit(spark, folder)) == expected_audit(docs, labels)


def test_filter_audit_limits(spark):
    counts = spark.createDataFrame([("", 1, 5, 0, 0), ("", 1, 2, 1, 0), ("", 0, 1, 0, 0)], "part string, failed int, n long, n_good long, n_toxic long")
    assert [tuple(r) for r in audit_orders(counts, "X").collect()] == [("", "X", 1, 1, 7, 0, 7, 1, 0, 7)]
    with pytest.raises(ValueError):
        audit_orders(counts, "ABCDEFGHI")


def expected_example(key, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    h = [int(sha256(f"1:{key}".encode()).hexdigest()[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return text, "plain", len(units), None, None
    if h[3] % 100 < 20:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", "spm", len(units), len(prefix), len(middle)
    return f"<P>{prefix}<S>{suffix}<M>{middle}", "psm", len(units), len(prefix), len(middle)


def test_fill_in_middle(spark, rows):
    rows = [(r[0] + 1000 * k, *r[1:]) for k in range(20) for r in rows] + [(None, "no key", "fr", None, 1)] * 2
    docs = fill_in_middle(spark.createDataFrame(rows, DOCS)).select("*", restored_text(F.col("example.output"), F.col("example.form")).alias("back"))
    found = sorted(((r["doc_id"] or -1, tuple(r["example"]), r["back"]) for r in docs.collect()), key=lambda r: r[0])
    expected = sorted(((r[0] or -1, expected_example("" if r[0] is None else r[0], r[1]), r[1] or "") for r in rows), key=lambda r: r[0])
    assert found == expected
    assert {e[1][1] for e in expected} == {"plain", "psm", "spm"}
    assert fill_in_middle(spark.createDataFrame([], DOCS)).count() == 0


def test_fill_in_middle_digests(spark):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{tables('sf0.001')}/documents.parquet").collect()}
    for r in fill_in_middle_examples(spark, tables("sf0.001")).collect():
        output, form, n, prefix, middle = expected_example(r["doc_id"], texts[r["doc_id"]])
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"]) == (n, form, prefix, middle)
        assert r["output_sha256"] == sha256(output.encode()).hexdigest()
        assert r["restored_sha256"] == sha256((texts[r["doc_id"]] or "").encode()).hexdigest()


def test_wavelet_ranks():
    symbols = np.random.default_rng(5).integers(0, 8, 700).astype(np.uint8)
    matrix = WaveletMatrix(symbols, 3)
    for s in range(8):
        assert matrix.rank(s, np.arange(701)).tolist() == [int((symbols[:i] == s).sum()) for i in range(701)]


def check_places(pieces, capacity):
    """Pieces, given as (sequence, offset, length), lie in their sequences without gaps."""
    sequences = defaultdict(list)
    for sequence, offset, length in pieces:
        sequences[sequence].append((offset, length))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == np.cumsum([0] + [n for _, n in parts])[:-1].tolist()
        assert sum(n for _, n in parts) <= capacity
    return len(sequences)


@pytest.mark.parametrize("draw", [
    lambda rng: rng.integers(1, 2049, 20_000), lambda rng: np.minimum(2048, rng.lognormal(5.8, 1, 20_000).astype(int) + 1),
    lambda rng: rng.integers(600, 760, 20_000), lambda rng: np.full(1000, 683), lambda rng: np.array([2048] * 5 + [1]), lambda rng: np.array([7])])
def test_plan(draw):
    lengths = draw(np.random.default_rng(3))
    counts = Counter(lengths.tolist())
    plan, at = plan_sequences(counts, 2048), Counter()
    for length, rank, n, _, _ in plan.placements.tolist():
        assert rank == at[length]
        at[length] += n
    assert at == counts
    n = check_places(((first + i, offset, length) for length, _, n, first, offset in plan.placements.tolist() for i in range(n)), 2048)
    # No plan can have fewer than two bounds say: all tokens, or items of which so many fit together.
    per_sequence = 2048 // int(lengths.min())
    least = max(-(-int(lengths.sum()) // 2048), -(-len(lengths) // per_sequence), int((lengths > 1024).sum()))
    assert n == plan.n_sequences <= 1.01 * least + 1
    assert plan_sequences({}, 2048).n_sequences == 0


def test_pattern_mix_is_the_best_one():
    # Of 100 items each of 5, 4 and 3 in sequences of 12, all can be packed without any room left.
    patterns, uses = pattern_mix(np.array([3, 4, 5]), np.array([100.0, 100.0, 100.0]), 12)
    assert np.allclose(patterns @ uses, 100) and abs(uses.sum() - 100) < 1e-6 and (uses > -1e-9).all()


def test_packing(spark, rows):
    from tokenizers import Tokenizer

    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    library, expected = Tokenizer.from_str(vocabulary), []
    rows = [*rows, (1, "a repeated key", "fr", None, 1), (None, "no key", "fr", None, 1)]
    for key, text, *_ in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 7]
        expected += [(key or -1, i // 300, i, ids[i : i + 300]) for i in range(0, len(ids), 300)]
    packed = pack_documents(spark.createDataFrame(rows, DOCS).repartition(3), vocabulary, end_id=7, capacity=300).cache()
    found = packed.collect()
    assert sorted((r["key"] or -1, r["piece"], r["start"], np.frombuffer(r["token_ids"], "<u4").tolist()) for r in found) == sorted(expected)
    n = check_places([(r["sequence_id"], r["offset"], r["length"]) for r in found], 300)
    assert n <= sum(len(e[3]) for e in expected) / 300 + 2
    by_place = sorted(found, key=lambda r: (r["sequence_id"], r["offset"]))
    joined = joined_sequences(packed).orderBy("sequence_id").collect()
    assert b"".join(r["token_ids"] for r in joined) == b"".join(r["token_ids"] for r in by_place)
    assert [k for r in joined for k in r["keys"]] == [r["key"] for r in by_place]
    assert pack_documents(spark.createDataFrame([], DOCS), vocabulary).count() == 0


def test_packed_table(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    expected = set()
    for r in spark.read.parquet(f"{tables('sf0.001')}/documents.parquet").collect():
        ids = np.array([*library.encode(r["text"] or "", add_special_tokens=False).ids, 0], "<u4")
        expected |= {(r["doc_id"], i // 2048, i, len(ids[i : i + 2048]), zlib.crc32(ids[i : i + 2048].tobytes())) for i in range(0, len(ids), 2048)}
    found = packed_documents(spark, tables("sf0.001")).collect()
    assert {tuple(r)[:5] for r in found} == expected and len(found) == len(expected)
    check_places([(r["sequence_id"], r["offset"], r["length"]) for r in found], 2048)
