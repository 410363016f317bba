"""Table operators against brute-force results on small hand-built tables."""

import random

from pyspark.sql import functions as F

from crashlens.operators.pairs import count_pairs
from crashlens.operators.quality import (
    SENT_HASHES,
    conflicting_keys,
    distinct_rows,
    latest_versions,
    orphan_rows,
    repeated_rows,
    split_repeats,
)
from crashlens.operators.ranking import (
    filter_by_frequency_rank,
    frequency_rank,
    positions,
    rank_band,
    top_k,
    top_k_with_ties,
    top_per_group,
)


def test_count_pairs_matches_join(spark):
    rng = random.Random(7)
    left = [(rng.randint(1, 6), rng.choice(["a", "b", None])) for _ in range(80)] + [(None, "a"), (None, "b")]
    right = [(rng.randint(1, 8), rng.choice(["x", "y", None])) for _ in range(60)] + [(None, "x")]
    l_df = spark.createDataFrame(left, "k long, g string")
    r_df = spark.createDataFrame(right, "k long, h string")
    got = {(r.g, r.h): r.pairs for r in count_pairs(l_df, r_df, ["k"], ["g"], ["h"]).collect()}
    brute = {}
    for k1, g in left:
        for k2, h in right:
            if k1 is not None and k1 == k2:
                brute[(g, h)] = brute.get((g, h), 0) + 1
    assert got == brute
    total = count_pairs(l_df, r_df, ["k"], name="total").first()["total"]
    assert total == sum(brute.values())


def test_count_pairs_empty_gives_zero(spark):
    empty = spark.createDataFrame([], "k long")
    assert count_pairs(empty, empty, ["k"], name="n").collect()[0]["n"] == 0


def test_frequency_rank_null_counts_zero(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,), (None,)], "c string")
    got = {r.c: (r.n, r.rank) for r in frequency_rank(df, "c").collect()}
    assert got == {"a": (2, 1), "b": (1, 2), None: (0, 3)}


def test_filter_by_frequency_rank_keeps_null_when_ranked(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "c string")
    kept = filter_by_frequency_rank(df, "c", lambda r: r > 1).collect()
    assert sorted((r.c for r in kept), key=repr) == sorted(["b", None], key=repr)


def test_ties_rules(spark):
    df = spark.createDataFrame([("a", 5), ("b", 5), ("c", 3), ("d", 2), ("e", 2), ("f", 1)], "k string, v long")
    assert [r.k for r in top_k(df, 2, [F.desc("v"), F.asc("k")]).collect()] == ["a", "b"]
    assert sorted(r.k for r in top_k_with_ties(df, "v", 2).collect()) == ["a", "b", "c"]
    band = rank_band(df, [F.desc("v"), F.asc("k")], 2, 4).collect()
    assert [(r.k, r.pos) for r in band] == [("b", 2), ("c", 3), ("d", 4)]
    assert positions(df, [F.desc("v"), F.asc("k")]).count() == 6


def test_top_per_group_keeps_ties(spark):
    rows = [("s", "x", 3), ("s", "y", 3), ("s", "z", 1), ("t", None, 2)]
    df = spark.createDataFrame(rows, "g string, k string, v long")
    got = sorted((r.g, r.k) for r in top_per_group(df, ["g"], "v").collect())
    assert got == [("s", "x"), ("s", "y"), ("t", None)]


def test_repeats_and_conflicts(spark):
    df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (1, "a"), (2, None), (2, None), (2, "b"), (3, "c")], "k long, v string"
    )
    reps = sorted(((r.k, r.v, r.extra_copies) for r in repeated_rows(df).collect()), key=repr)
    assert reps == [(1, "a", 2), (2, None, 1)]
    conflicts = sorted(((r.k, r.v) for r in conflicting_keys(df, ["k"]).collect()), key=repr)
    assert conflicts == sorted([(2, None), (2, "b")], key=repr)


def test_rows_without_repeats_are_not_shuffled(spark, monkeypatch):
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, "c"), (None, "c"), (None, None), (2, None)]
    df = spark.createDataFrame(rows, "k long, v string")
    for most in (SENT_HASHES, 0):
        monkeypatch.setattr("crashlens.operators.quality.SENT_HASHES", most)
        single, shared = split_repeats(df, ["k"])
        assert [tuple(r) for r in single.collect()] == [(2, None)]
        assert sorted(map(tuple, shared.collect()), key=repr) == sorted(rows[:-1], key=repr)
        assert sorted(map(tuple, distinct_rows(df).collect()), key=repr) == sorted({*rows}, key=repr)
    monkeypatch.undo()
    assert "hashpartitioning" not in split_repeats(df, ["k"])[0]._jdf.queryExecution().toString()


def test_orphans_are_found_by_their_keys(spark):
    rows = [(1, 1, "a"), (1, 2, "b"), (1, 2, "b"), (2, None, "c"), (None, None, "d")]
    df = spark.createDataFrame(rows, "k long, n long, v string")
    parents = spark.createDataFrame([(1, 1), (1, 1), (2, None), (3, 1)], "k long, n long")
    found = orphan_rows(df, parents, ["k", "n"])
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(rows[1:], key=repr)
    assert "hashpartitioning" not in found._jdf.queryExecution().toString()


def test_only_amended_rows_are_merged(spark):
    rows = [(1, "old", 1), (1, "new", 5), (2, "only", 3), (None, "x", 1), (None, "y", 2), (3, "undated", None)]
    merged = latest_versions(spark.createDataFrame(rows, "k long, v string, o long"), ["k"], "o")
    got = sorted(((r.k, r.v, r.reports) for r in merged.collect()), key=repr)
    assert got == sorted([(1, "new", 2), (2, "only", 1), (None, "y", 2), (None, None, 1)], key=repr)
    assert "LeftAnti" in merged._jdf.queryExecution().toString()


def test_latest_versions(spark):
    rows = [(1, "old", 1), (1, "new", 5), (2, "only", 3), (1, "mid", 2)]
    df = spark.createDataFrame(rows, "k long, v string, o long")
    got = sorted((r.k, r.v, r.reports) for r in latest_versions(df, ["k"], "o").collect())
    assert got == [(1, "new", 3), (2, "only", 1)]


def test_keep_values_matches_null_and_takes_a_common_value(spark):
    from crashlens.operators.ranking import keep_values

    df = spark.createDataFrame([("a",)] * 30 + [("b",), ("c",), (None,)], "c string")
    values = spark.createDataFrame([("a",), (None,)], "c string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        for threshold in (before, "-1"):
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
            kept = [r.c for r in keep_values(df, "c", values).collect()]
            assert sorted(kept, key=repr) == sorted(["a"] * 30 + [None], key=repr)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
