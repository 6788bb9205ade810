"""Generic operators against brute-force Python versions, on small rows built here (with odd rows)."""

import random
from collections import Counter

from pyspark.sql import functions as F

from crashlens.operators import (
    apart,
    duplicate_summary,
    first_per_key,
    heavy_keys,
    key_versions,
    multiplicity_distribution,
    orphan_audit,
    skew_aware_join,
    ties_at_max,
    until_threshold,
)


def sort_key(row):
    return tuple((v is None, v) for v in row)


def test_first_per_key_matches_brute_force(spark):
    rnd = random.Random(7)
    data = []
    for _ in range(400):
        data.append((rnd.choice([1, 2, 3, None]), rnd.choice([None, 5, 1]), rnd.choice(["b", "a", None, "é", "Z"]),
                     rnd.choice([None, 2])))
    df = spark.createDataFrame(data, "k int, x int, s string, y int")
    got = sorted((tuple(r) for r in first_per_key(df, ["k"]).collect()), key=sort_key)
    expected = []
    for k in {r[0] for r in data}:
        group = [r for r in data if r[0] == k]
        best = min(group, key=lambda r: tuple((v is None, v if v is not None else 0) for v in r[1:]))
        expected.append(best)
    assert got == sorted(expected, key=sort_key)


def test_first_per_key_orders_text_by_code_point(spark):
    df = spark.createDataFrame([(1, "é"), (1, "z"), (1, "Z"), (1, None)], "k int, s string")
    assert first_per_key(df, ["k"]).first()["s"] == "Z"


def test_skew_aware_join_equals_plain_join(spark):
    rnd = random.Random(3)
    # One key carries a third of the rows; NULL keys and keys missing from the other side included.
    many = [(1 if i % 3 == 0 else rnd.choice([None, 2, 3, 4, 5, 6, 7]), i) for i in range(3000)]
    one = [(k, f"v{k}") for k in (1, 2, 3, 4, 8)]
    many_df = spark.createDataFrame(many, "k int, i int")
    one_df = spark.createDataFrame(one, "k int, v string")
    for how in ("inner", "left_semi", "left_anti"):
        for limit in (1, 3, 1000):
            got = skew_aware_join(many_df, one_df, "k", how, limit=limit)
            want = many_df.join(one_df, "k", how)
            assert sorted(map(tuple, got.select(*want.columns).collect()), key=sort_key) == \
                sorted(map(tuple, want.collect()), key=sort_key)


def test_heavy_keys_are_bounded_and_heaviest(spark):
    data = [(k,) for k in range(50) for _ in range(k)] + [(None,)] * 500
    keys = [r[0] for r in heavy_keys(spark.createDataFrame(data, "k int"), "k", limit=5).collect()]
    assert sorted(keys) == [45, 46, 47, 48, 49]


def test_skew_aware_join_broadcasts_the_heavy_side(spark):
    many = spark.range(10000).select((F.col("id") % 7).alias("k"), "id")
    one = spark.range(7).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    plan = skew_aware_join(many, one, "k")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_duplicate_summary_and_versions(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, None), (2, None), (None, "x"), (None, "x")],
                               "k int, s string")
    got = duplicate_summary({"t": df}).first()
    assert tuple(got) == ("t", 7, 4, 3)
    versions = {r["k"]: (r["n_rows"], r["n_versions"]) for r in key_versions(df, "k").collect()}
    assert versions == {1: (3, 2), 2: (2, 1)}


def test_multiplicity_distribution(spark):
    keys = [1] * 5 + [2] * 2 + [3] * 2 + [4]
    df = spark.createDataFrame([(k,) for k in keys], "k int")
    got = {r[0]: r[1] for r in multiplicity_distribution(df, "k", "size", "n").collect()}
    assert got == {5: 1, 2: 2, 1: 1}
    counts = Counter(keys)
    assert sum(size * n for size, n in got.items()) == sum(counts.values())


def test_orphan_audit(spark):
    parents = spark.createDataFrame([(1,), (2,)], "k int")
    child = spark.createDataFrame([(1,), (1,), (3,), (3,), (4,)], "k int")
    empty = child.limit(0)
    got = {r[0]: tuple(r)[1:] for r in orphan_audit({"c": child, "e": empty}, parents, "k").collect()}
    assert got == {"c": (5, 3, 2, 60.0), "e": (0, 0, 0, None)}


def test_until_threshold_and_ties(spark):
    df = spark.createDataFrame([("a", 10.0), ("b", 49.99), ("c", 50.0), ("d", 80.0)], "d string, p double")
    got = [r[0] for r in until_threshold(df, "p", [F.col("p")], 50.0).collect()]
    assert sorted(got) == ["a", "b", "c"]
    grid = spark.createDataFrame([("x", 1, 5), ("x", 2, 5), ("x", 3, 1), ("y", 1, 2)], "g string, h int, n int")
    assert sorted(tuple(r) for r in ties_at_max(grid, ["g"], "n").collect()) == [("x", 1, 5), ("x", 2, 5), ("y", 1, 2)]


def test_first_per_key_with_a_key_holding_a_third_of_the_rows(spark):
    rnd = random.Random(11)
    rows = [(0 if i % 3 == 0 else i, rnd.randint(0, 5000), rnd.choice(["a", "b", None])) for i in range(30000)]
    df = spark.createDataFrame(rows, "k long, x int, s string").repartition(16)
    got = {r["k"]: (r["x"], r["s"]) for r in first_per_key(df, ["k"]).collect()}
    hot = [r for r in rows if r[0] == 0]
    best = min(hot, key=lambda r: (r[1], r[2] is None, r[2] or ""))
    assert got[0] == (best[1], best[2])
    assert len(got) == len({r[0] for r in rows})


def test_skew_aware_join_with_a_key_holding_a_third_of_the_rows(spark):
    many = spark.range(60000).select(F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).alias("k"), "id")
    one = spark.range(0, 60000, 5).select(F.col("id").alias("k"), (F.col("id") + 1).alias("v"))
    got = skew_aware_join(many, one, "k", limit=10)
    want = many.join(one, "k")
    assert got.count() == want.count()
    assert got.where("k = 7").count() == 0 or got.where("k = 7").count() == many.where("k = 7").count()
    assert sorted(map(tuple, got.select("k", "id", "v").collect())) == sorted(map(tuple, want.select("k", "id", "v").collect()))


def test_orphans_are_sought_in_parts_that_stay_small(spark):
    keys = spark.createDataFrame([(k,) for k in (1, 2, 2, 3)], "k long")
    audit = orphan_audit({"c": keys}, keys.where("k < 3"), "k")
    assert [tuple(r) for r in audit.collect()] == [("c", 4, 1, 1, 25.0)]
    # Spark never merges parts whose number was given, so both sides of the join keep theirs.
    assert audit._jdf.queryExecution().executedPlan().toString().count("REPARTITION_BY_NUM") >= 2


def test_only_repeated_values_are_shuffled(spark):
    rows = spark.createDataFrame([(1, None), (2, "a"), (2, "a"), (3, "b"), (2, "c")], "k long, v string")
    single, others = apart(rows, F.col("k"))
    assert sorted(r["k"] for r in single.collect()) == [1, 3]
    assert sorted(r["v"] for r in others.collect()) == ["a", "a", "c"]
    for part in (single, others):
        assert "Exchange hashpartitioning" not in part._jdf.queryExecution().toString()


def test_all_rows_count_as_repeated_where_very_many_are(spark, monkeypatch):
    monkeypatch.setattr("crashlens.operators.cleaning.MOST_REPEATED", 1)
    single, others = apart(spark.createDataFrame([(k,) for k in (1, 1, 2, 2, 3)], "k long"), F.col("k"))
    assert single.count() == 0 and others.count() == 5
