"""Classifier, mixing and vector operators on small tables that the tests make up."""

import io
import random

import numpy as np
import pandas as pd
import pytest

from crashlens.llm import vector_groups
from crashlens.llm.components import connected_components
from crashlens.llm.mixing import mix, plan_mix
from crashlens.llm.nearest import nearest_by_product
from crashlens.llm.small_world import SmallWorld
from crashlens.llm.toxicity import fit_non_negative, score, train
from crashlens.llm.vector_groups import _hits, similar_vector_groups

VECTORS = "vec_id long, embedding array<float>, score string"


def table(spark, x, extra=()):
    return spark.createDataFrame([*((i, v.tolist(), None) for i, v in enumerate(x)), *extra], VECTORS)


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(1200, 16)).astype(np.float32)
    x[100:400] = x[100] + 0.02 * rng.normal(size=(300, 16)).astype(np.float32)
    x[500:520] = x[500]
    x[600:660] = x[600] + 0.35 * rng.normal(size=(60, 16)).astype(np.float32)
    return x


ODD = [(5000, None, "a"), (5001, [0.0] * 16, "a"), (5002, [float("nan")] + [1.0] * 15, "a"), (5003, [None] + [1.0] * 15, "a"), (5020, [], "a")]


def test_components(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 100 + i) for i in range(1, 50)] + [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(150)]
    group = {n: n for link in links for n in link if link[0] != link[1]}
    for _ in range(100):
        for a, b in links:
            if a != b:
                group[a] = group[b] = min(group[a], group[b])
    found = connected_components(spark.createDataFrame([*links, (900, 900)], "a long, b long"))
    assert {r["node"]: r["component"] for r in found.collect()} == group


@pytest.mark.parametrize("shard_rows", [400, 100_000])
def test_similar_vectors(spark, vectors, shard_rows):
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    group = np.arange(len(unit))
    for _ in range(50):
        group = np.array([group[row].min() for row in near])
    found = {r["id"]: (r["n_links"], r["component_id"]) for r in similar_vector_groups(table(spark, vectors, ODD), shard_rows=shard_rows).collect()}
    assert found == {i: (near[i].sum() - 1, group[i]) for i in range(len(unit))} | {i: (0, i) for i, *_ in ODD}


def test_rare_links_are_found_where_the_graph_has_gaps():
    rng = np.random.default_rng(4)
    nodes = rng.normal(size=(3000, 32)).astype(np.float32)
    nodes /= np.linalg.norm(nodes, axis=1)[:, None]
    queries = rng.normal(size=(1000, 32)).astype(np.float32)
    queries /= np.linalg.norm(queries, axis=1)[:, None]
    queries[[5, 501, 777]] = nodes[[2000, 2500, 2999]]
    graph = SmallWorld(nodes, [np.full((3000, 32), -1)], 256)
    a, b = _hits(graph, queries, np.full(1000, 0.9, np.float32))
    assert sorted(zip(a.tolist(), b.tolist())) == [(5, 2000), (501, 2500), (777, 2999)]


@pytest.mark.parametrize("finder", [0, 1])
def test_links_found_from_one_side_count_for_both(monkeypatch, finder):
    x = np.eye(8)
    x[5] = x[1] + 0.2 * x[7]
    shards = []
    for ids in (range(4), range(4, 8)):
        rows = pd.DataFrame({"id": ids, "vector": [x[i] for i in ids], "d": 8, "shard": ids[0] // 4})
        shards.append(dict(np.load(io.BytesIO(vector_groups._index_shard(rows)["data"][0]))))
    searches = []

    def one_sided(graph, queries, least, *own):
        searches.append(len(queries))
        a, b = _hits(graph, queries, least, *own)
        return (a, b) if len(searches) - 1 == finder else (a[:0], b[:0])

    monkeypatch.setattr(vector_groups, "_hits", one_sided)
    *counts, links = vector_groups._match(*shards, False, 0.9)
    assert [dict(zip(s["ids"].tolist(), n.tolist())) for s, n in zip(shards, counts)] == [{0: 0, 1: 1, 2: 0, 3: 0}, {4: 0, 5: 1, 6: 0, 7: 0}]
    assert links.tolist() == [[1, 5]]


def test_nearest_neighbours(spark, vectors):
    x = vectors.astype(float)
    found = nearest_by_product(table(spark, vectors, ODD), "id % 20 = 0").collect()
    hits = 0
    for q in range(0, len(x), 20):
        products = (x * x[q]).sum(1)
        best = sorted((i for i in range(len(x)) if i != q), key=lambda i: (-products[i], i))[:20]
        got = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in got] == list(range(1, 21))
        assert [(-r["score"], r["vec_id"]) for r in got] == sorted((-r["score"], r["vec_id"]) for r in got)
        assert all(r["score"] == pytest.approx(products[r["vec_id"]], rel=1e-12) for r in got)
        hits += len({r["vec_id"] for r in got} & set(best))
    assert hits >= 0.9 * len(found)
    few = nearest_by_product(table(spark, vectors[:5]), "id % 20 = 0").collect()
    assert sorted(r["vec_id"] for r in few) == [1, 2, 3, 4]


def test_neighbours_among_a_few_very_long_vectors(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(12_000, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    x[[7, 4001, 9003]] *= 12
    found = nearest_by_product(table(spark, x), "id % 100 = 0").select("query_id", "vec_id").collect()
    x = x.astype(np.float32).astype(float)
    products = x[::100] @ x.T
    products[np.arange(120), np.arange(0, 12_000, 100)] = -np.inf
    best = {(100 * q, int(i)) for q, row in enumerate(products) for i in np.argsort(-row)[:20]}
    assert len(best & {tuple(r) for r in found}) >= 0.9 * len(best)


def test_toxicity_on_unseen_texts(spark):
    rng = random.Random(5)
    clean = [f"word{i}" for i in range(200)]

    def text(toxic):
        words = rng.choices(clean, k=40)
        return " ".join(words + ([f"nasty{rng.randrange(50)}"] if toxic else []))

    toxic = [i % 8 == 0 for i in range(1200)]
    rows = [(i, text(t), int(t) if i % 3 == 0 else None) for i, t in enumerate(toxic)]
    model = train(spark.createDataFrame([*rows, (9000, None, 0), (9001, "", 0)], "id long, text string, toxic int"))
    unseen = [(i, text(t), "x") for i, t in enumerate(toxic[:400])] + [(1000, None, "x"), (1001, "", "x")]
    scores = {r["id"]: r["score"] for r in score(spark.createDataFrame(unseen, "id long, text string, score string"), model).collect()}
    assert np.mean([(scores[i] >= 0.5) == toxic[i] for i in range(400)]) > 0.97
    assert scores[1000] == scores[1001] < 0.5


def test_mix_reaches_targets(spark):
    rng = random.Random(2)
    size = {"a": 300, "b": 900, "c": 500, None: 20}
    rows = [(n * 1000 + i, "w " * rng.randint(0, 30), s, 3) for n, (s, k) in enumerate(size.items()) for i in range(k)] + [(1, None, "a", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, shards int")
    plan = plan_mix(docs).select("doc.source", "doc.doc_id", "size", "source_size", "target", "shards").collect()
    total = sum(r["size"] for r in plan)
    assert sum({r["source"]: r["target"] for r in plan}.values()) == pytest.approx(total)
    for s in size:
        own = [r for r in plan if r["source"] == s]
        assert own[0]["source_size"] == sum(r["size"] for r in own) and own[0]["target"] <= 3 * own[0]["source_size"] + 1e-6
        assert sum(r["size"] * len(r["shards"]) for r in own) == pytest.approx(own[0]["target"], abs=31)
        assert max(len(r["shards"]) for r in own) <= 3
    mixed = mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(len(r["shards"]) for r in plan)
    assert mix(docs.limit(0)).count() == 0


def test_mix_comes_near_targets_with_few_documents(spark):
    rng = random.Random(5)
    docs = spark.createDataFrame([(i, "w " * rng.randint(200, 600), "abcdefgh"[i % 8]) for i in range(80)], "doc_id long, text string, source string")
    plan = plan_mix(docs).selectExpr("doc.source", "size", "source_size", "target", "size * size(shards) as taken").toPandas()
    sources = plan.groupby("source").agg({"taken": "sum", "target": "first", "source_size": "first"})
    # The share of a source without a limit is its weight's; what limited sources leave is shared again.
    weights, limits = np.resize([5.0, 2.0, 1.0], 8), 3.0 * sources["source_size"].to_numpy()
    expected, free = np.zeros(8), np.ones(8, bool)
    while True:
        expected[free] = weights[free] * (sources["source_size"].sum() - limits[~free].sum()) / weights[free].sum()
        over = free & (expected > limits)
        if not over.any():
            break
        expected[over], free = limits[over], free & ~over
    assert sources["target"].to_numpy() == pytest.approx(expected)
    assert sources["taken"].to_numpy() == pytest.approx(expected, rel=0.02)


def test_fit_lowers_the_non_negative_risk():
    rng = np.random.default_rng(4)
    # Feature 0 marks toxic texts, feature 1 occurs anywhere; a fifth of the unlabelled texts are toxic.
    toxic = np.concatenate([np.ones(200, bool), rng.random(1000) < 0.2])
    positive = np.arange(1200) < 200
    present = np.column_stack([np.where(toxic, rng.random(1200) < 0.9, rng.random(1200) < 0.05), rng.random(1200) < 0.5])
    rows, columns = np.nonzero(present)

    def risk(w):
        p = 1 / (1 + np.exp(-(present @ w[:2] + w[2])))
        return 0.2 * (1 - p[positive]).mean() + max(0, p[~positive].mean() - 0.2 * p[positive].mean())

    weights, bias = fit_non_negative(rows, columns, positive, 2, 0.2)
    fitted = np.append(weights, bias)
    # The steps are limited and large weights are held back, so the lowest risk of all is nearly reached.
    lowest = min(risk(np.array([x, y, z])) for x in range(0, 21, 2) for y in range(-4, 5, 2) for z in range(-16, 3, 2))
    assert risk(np.zeros(3)) == pytest.approx(0.5) and risk(fitted) < lowest + 0.01
    called = present @ weights + bias > 0
    assert called[toxic].mean() > 0.8 and called[~toxic].mean() < 0.1


def test_shards_of_vectors_stay_small():
    x = np.random.default_rng(1).normal(size=(6000, 64))
    rows = pd.DataFrame({"id": np.arange(len(x)), "vector": list(x), "d": 64, "shard": 0})
    assert len(vector_groups._index_shard(rows)["data"][0]) < 1.5 * x.nbytes
    assert vector_groups.SHARD_ROWS <= 20_000
