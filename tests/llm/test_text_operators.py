"""Text operators against brute-force versions on small, partly odd tables.  All texts are made up."""

import itertools
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from crashlens.llm.backoff_scores import _packed, language_model_scores, ngrams, score_texts
from crashlens.llm.bpe import VOCABULARY_FILE, decode, encode, read_vocabulary
from crashlens.llm.jaccard_join import _prefix_keys, similar_text_groups
from crashlens.llm.line_runs import remove_repeated_runs
from crashlens.llm.repeated_bytes import remove_repeated_bytes
from crashlens.llm.token_store import keyed_token_files, read_tokens, write_tokens

SCHEMA = "doc_id long, text string, component long, size string"
WORDS = [f"w{i}" for i in range(400)]


def prose(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


def rows(texts):
    """Documents with ids from 0, and columns whose names the operators use inside."""
    return [(i, t, 7, None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def texts():
    base, passage = prose(1, 120), prose(2, 60)
    near = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in (5, 60, 119)]
    return [
        " ".join(base), *near, " ".join(base), None, "", " \n\t ", "one", "ONE", "two words", "Two  Words",
        " ".join(prose(3, 80) + passage), " ".join(passage + prose(4, 80)), " ".join(prose(5, 3000)), "é" * 70, "xé" * 70, "a" * 200, "a" * 120,
        "x\n" + " ".join(passage) + "\nshort\nlast", "y\n" + " ".join(passage) + "\nshort\nother", "\n".join(" ".join(prose(s, 20)) for s in range(6)),
        "first\n" + "\n".join(" ".join(prose(s, 20)) for s in range(1, 6)) + "\nend", "<|endoftext|> a  <|endoftext|>", "tab\there  and\r\nthere ",
    ]


def test_similar_groups(spark, texts):
    def shingles(t, k=4):
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        return {tuple(w)} if 0 < len(w) < k else {tuple(w[i : i + k]) for i in range(len(w) - k + 1)}

    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    found = similar_text_groups(spark.createDataFrame(rows(texts), SCHEMA), words=4, percent=85).collect()
    assert {r["id"]: (r["n_shingles"], r["component_id"], r["first"]) for r in found} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in range(len(texts))}


@pytest.mark.parametrize("block_nodes", [60, 1024])
def test_groups_among_many_half_similar_texts(spark, monkeypatch, block_nodes):
    monkeypatch.setattr("crashlens.llm.jaccard_join.BLOCK_NODES", block_nodes)
    rng, base = random.Random(9), prose(7, 150)
    texts = []
    for i in range(500):
        # Some differ from the common text in one place, most in several, so that few pairs reach the threshold.
        words = list(base)
        for at in rng.sample(range(150), rng.choice([1, 4, 5, 6, 7])):
            words[at] = f"new{i}"
        texts.append(" ".join(words))
    sets = [{tuple(w[i : i + 4]) for i in range(len(w) - 3)} for w in map(str.split, texts)]
    group, n_links = list(range(500)), 0
    for a, b in itertools.combinations(range(500), 2):
        if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            n_links += 1
            if group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert 100 < n_links < 20_000 and len(set(group)) > 100
    found = similar_text_groups(spark.createDataFrame(rows(texts), SCHEMA), words=4, percent=85).collect()
    assert {r["id"]: r["component_id"] for r in found} == dict(enumerate(group))


def test_repeated_line_runs(spark, texts):
    seen, expected = set(), {}
    for i, t in enumerate(texts):
        lines = (t or "").split("\n")
        gone = set()
        for a, b in itertools.combinations(range(len(lines) + 1), 2):
            if sum(len(s.split()) for s in lines[a:b]) >= 50:
                run = tuple(lines[a:b])
                gone |= set(range(a, b)) if run in seen else set()
                seen.add(run)
        expected[i] = None if t is None else "\n".join(s for j, s in enumerate(lines) if j not in gone)
    found = remove_repeated_runs(spark.createDataFrame(rows(texts), SCHEMA)).select("doc.*", "n_removed").collect()
    assert {r["doc_id"]: r["text"] for r in found} == expected
    assert sum(r["n_removed"] for r in found) > 5


def test_repeated_bytes(spark, texts):
    earlier, expected = set(), {}
    for i, t in enumerate(texts):
        data = (t or "").encode()
        strings = [data[p : p + 50] for p in range(len(data) - 49)]
        gone = {q for p, s in enumerate(strings) if s in earlier for q in range(p, p + 50)}
        earlier |= set(strings)
        expected[i] = (len(data), len(gone), sum(q - 1 not in gone for q in gone), bytes(b for q, b in enumerate(data) if q not in gone))
    found = remove_repeated_bytes(spark.createDataFrame(rows(texts), SCHEMA)).collect()
    assert {r["id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found} == expected


def test_encoding_equals_the_library(spark, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    vocabulary = read_vocabulary()
    found = decode(encode(spark.createDataFrame(rows(texts), SCHEMA), vocabulary), vocabulary).collect()
    for r in found:
        ids = tokenizer.encode(r["text"] or "", add_special_tokens=False).ids
        assert memoryview(bytes(r["token_ids"])).cast("I").tolist() == ids
        assert r["decoded"] == tokenizer.decode(ids, skip_special_tokens=False) == (r["text"] or "")


def test_token_files_by_key(spark, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    docs = spark.createDataFrame([*rows(texts), (3, "again three", 1, None), (None, "no key", 1, None)], SCHEMA)
    store = write_tokens(docs, read_vocabulary(), end_id=0)
    keys = spark.createDataFrame([(3,), (None,), (12,), (999,)], "doc_id long")
    found = {}
    for r in read_tokens(store, keys).collect():
        found.setdefault(r["key"], set()).add(tuple(memoryview(bytes(r["token_ids"])).cast("I").tolist()))
    ids = lambda t: (*tokenizer.encode(t, add_special_tokens=False).ids, 0)
    assert found == {3: {ids(texts[3]), ids("again three")}, None: {ids("no key")}, 12: {ids(texts[12])}}


def test_scores_leave_the_document_out(spark, texts):
    words = [(t or "").lower().encode().split() for t in texts]
    one, two = Counter(w for ws in words for w in ws), Counter(p for ws in words for p in zip(ws, ws[1:]))
    found = {r["id"]: r for r in score_texts(spark.createDataFrame(rows(texts), SCHEMA)).collect()}
    for i, ws in enumerate(words):
        own, pairs, total = Counter(ws), Counter(zip(ws, ws[1:])), 0.0
        rest = max(1, sum(one.values()) - len(ws))
        for before, w in zip([None, *ws], ws):
            both = two[before, w] - pairs[before, w]
            total += math.log(both / max(1, one[before] - own[before]) if both > 0 else 0.4 * max(0.5, one[w] - own[w]) / rest)
        assert found[i]["n_words"] == len(ws)
        assert found[i]["log_score"] == pytest.approx(total)


@pytest.mark.parametrize("operator", [similar_text_groups, remove_repeated_runs, remove_repeated_bytes, score_texts])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0


def test_pairs_at_the_threshold_share_a_prefix():
    rng = np.random.default_rng(8)
    missed = 0
    with np.errstate(over="ignore"):
        for shingles in rng.integers(0, 2**64, (10_000, 40), dtype=np.uint64):  # 34 of 40 are in both sets: 0.85
            missed += not set(_prefix_keys(shingles[:37])) & set(_prefix_keys(np.delete(shingles, [34, 35, 36])))
    assert missed == 0


def test_scores_depend_on_two_words_before(spark, tmp_path):
    texts = ["a x b"] * 3 + ["c x d"] * 3 + ["a x d"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    scores = {r["doc_id"]: r["log_score"] for r in language_model_scores(spark, str(tmp_path)).collect()}
    assert scores[0] > scores[6]


def test_ngrams_take_less_than_five_bytes_each():
    with np.errstate(over="ignore"):
        sent = np.unique(np.concatenate(ngrams([b" ".join(b"%d" % i for i in range(200_000))], 3)[1]))
    assert len(sent) == 1 + 200_000 + 199_999 + 199_998
    assert len(_packed(np.diff(sent, prepend=np.uint64(0)))) < 5 * len(sent)


def test_registered_token_files_agree_with_the_tokenizers_library(spark, tmp_path):
    texts = ["a plain text\nof two lines", "two  blanks,\ttab and\u00a0more ", None, "", "end <|endoftext|> mark", "\n\nlines \n", "it's"]
    docs = spark.createDataFrame([(10 * i, t) for i, t in enumerate(texts * 3)], "doc_id long, text string")
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: r for r in keyed_token_files(spark, str(tmp_path)).collect()}
    tokenizer, start = Tokenizer.from_str(read_vocabulary()), 0
    for i, text in enumerate(texts * 3):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        row = found.pop(10 * i)
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        assert row["ids_crc32"] == zlib.crc32(b"".join(n.to_bytes(4, "little") for n in ids))
        start += len(ids)
    assert not found


def test_keys_far_apart_are_read_without_the_records_between(spark):
    docs = spark.range(500).selectExpr("id as doc_id", "concat('number ', id) as text").coalesce(1)
    store = write_tokens(docs, read_vocabulary(), end_id=0)
    tokenizer = Tokenizer.from_str(read_vocabulary())
    found = {r["key"]: r["token_ids"] for r in read_tokens(store, docs.where("doc_id in (3, 4, 200, 499)")).collect()}
    assert {k: np.frombuffer(b, "<u4").tolist() for k, b in found.items()} == {
        k: [*tokenizer.encode(f"number {k}").ids, 0] for k in (3, 4, 200, 499)}
