"""The stages of the corpus pipeline on small, partly odd tables.  All texts are made up."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, id long, copy string"


def prose(seed, n=80):
    return " ".join(random.Random(seed).choices([f"w{i}" for i in range(400)], k=n))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, s, "en", len(t or ""), 7, "x") for i, t, s in rows], SCHEMA)


@pytest.fixture()
def tables(spark, tmp_path):
    """A folder with labels: of every ten documents, the first is toxic."""
    spark.range(400).selectExpr("id as doc_id", "cast(id % 10 = 0 as int) as toxic").write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


ODD = [(1000, None, "a"), (1001, "", None), (None, "text without an id", "a")]


def test_toxic_documents_go_and_odd_ones_stay(spark, tables):
    rows = [(i, prose(i, 30) + (" vile awful slurs" if i % 10 == 0 else " kind words"), "a") for i in range(400)]
    docs = documents(spark, [*rows, *ODD, (1, "vile awful slurs", "a")])
    kept = corpus_pipeline.drop_toxic(spark, docs, tables)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or -1 for r in kept.collect()) == sorted([*(i for i in range(400) if i % 10), 1000, 1001, -1])


def test_repeated_lines_go_from_later_documents(spark, tables):
    run = "\n".join(prose(s, 30) for s in (1, 2, 3))
    docs = documents(spark, [(1, run, "a"), (2, "own line\n" + run, "a"), (3, run, "a"), *ODD])
    kept = {r["doc_id"]: r["text"] for r in corpus_pipeline.drop_repeated_lines(spark, docs, tables).collect()}
    assert kept == {1: run, 2: "own line", 1000: None, 1001: "", None: "text without an id"}


def test_one_of_similar_documents_stays_also_where_ids_repeat(spark, tables):
    first, unique = prose(1), prose(2)
    rows = [(1, first, "a"), (2, first + " more", "a"), (2, unique, "a"), (3, unique, "a"), (4, prose(4), "a"), (4, prose(4), "a"),
            (5, prose(5), "a"), (5, prose(5).upper(), "a"), *ODD, (1001, "", None)]
    docs = documents(spark, rows)
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, tables)
    assert kept.columns == docs.columns
    found = sorted(((r["doc_id"] or -1, (r["text"] or "").lower()) for r in kept.collect()))
    assert found == sorted([(1, first), (2, unique), (4, prose(4)), (5, prose(5)), (1000, ""), (1001, ""), (1001, ""), (-1, "text without an id")])


def test_mix_and_token_ids(spark, tables):
    docs = documents(spark, [*((i, prose(i), "ab"[i % 2]) for i in range(40)), *ODD, (3, prose(3), "b")])
    mixed = corpus_pipeline.mix_sources(spark, docs, tables)
    assert mixed.columns == docs.columns
    words = {r["source"]: r["n"] for r in mixed.selectExpr("source", "size(split(text, ' ')) as n").groupBy("source").sum("n").toDF("source", "n").collect()}
    assert words["a"] / words["b"] == pytest.approx(5 / 2, rel=0.05)
    for r in corpus_pipeline.to_token_ids(spark, docs, tables).collect():
        assert r["n_tokens"] * 4 == len(r["token_ids"]) and (r["n_tokens"] == 0) == (r["doc_id"] in (1000, 1001))


@pytest.mark.parametrize("stage", [f for _, f in corpus_pipeline.STAGES])
def test_empty_table(spark, tables, stage):
    assert stage(spark, documents(spark, []), tables).count() == 0
