"""Property tests: pair counting against a brute-force join, level parsing against its rule."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from crashlens.functions.damage import damage_level
from crashlens.operators.pairs import count_pairs

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.one_of(st.none(), st.integers(min_value=1, max_value=5))
labels = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))


@SETTINGS
@given(
    left=st.lists(st.tuples(keys, labels), max_size=30),
    right=st.lists(st.tuples(keys, labels), max_size=30),
)
def test_count_pairs_equals_brute_force(spark, left, right):
    l_df = spark.createDataFrame(left, "k long, g string")
    r_df = spark.createDataFrame(right, "k long, h string")
    got = {(r.g, r.h): r.pairs for r in count_pairs(l_df, r_df, ["k"], ["g"], ["h"]).collect()}
    want = {}
    for k1, g in left:
        for k2, h in right:
            if k1 is not None and k1 == k2:
                want[(g, h)] = want.get((g, h), 0) + 1
    assert got == want


def _level(text):
    """The level rule in plain Python: second single-space word of a text starting with DAMAGED."""
    if text is None or not text.startswith("DAMAGED"):
        return None
    words = text.split(" ")
    if len(words) < 2 or not re.fullmatch(r"[+-]?[0-9]+", words[1]):
        return None
    value = int(words[1])
    return value if -(2**31) <= value < 2**31 else None


damage_texts = st.one_of(
    st.none(),
    st.text(alphabet="DAMGE0123456789+-. Xx\t", max_size=14),
    st.builds(
        lambda w, rest: "DAMAGED" + w + rest,
        st.sampled_from([" ", "  ", "X ", ""]),
        st.text(alphabet="0123456789+-. A", max_size=12),
    ),
)


@SETTINGS
@given(texts=st.lists(damage_texts, min_size=1, max_size=20))
def test_damage_level_matches_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    assert [r[0] for r in df.select(damage_level("s")).collect()] == [_level(t) for t in texts]


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    batches=st.lists(
        st.dictionaries(st.integers(min_value=0, max_value=40), st.integers(min_value=0, max_value=9), max_size=12),
        min_size=1,
        max_size=3,
    )
)
def test_upsert_matches_dict_model(spark, batches):
    import tempfile

    from crashlens.streaming.upsert import key_block, read_upserted, upsert_batch

    table = tempfile.mkdtemp(prefix="upsert-") + "/t"
    model = {}
    for changes in batches:
        rows = spark.createDataFrame(list(changes.items()), "k long, v long")
        upsert_batch(rows, table, ["k"], key_block("k", 8))
        model.update(changes)
    got = {} if not model else dict(read_upserted(spark, table).select("k", "v").collect())
    assert got == model


@SETTINGS
@given(
    values=st.lists(
        st.tuples(st.sampled_from(["a", "b", "c", "d", "e", "f", "g", None]), st.integers(0, 4)), max_size=25
    ),
    lo=st.integers(1, 6),
    width=st.integers(0, 5),
)
def test_rank_band_matches_sort(spark, values, lo, width):
    from pyspark.sql import functions as F

    from crashlens.operators.ranking import rank_band

    df = spark.createDataFrame(values, "k string, v long").groupBy("k").agg(F.sum("v").alias("total"))
    totals = {}
    for k, v in values:
        totals[k] = totals.get(k, 0) + v
    ordered = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))
    hi = lo + width
    want = [(k, t, i + 1) for i, (k, t) in enumerate(ordered) if lo <= i + 1 <= hi]
    band = rank_band(df, [F.desc("total"), F.asc_nulls_last("k")], lo, hi).collect()
    assert sorted(((r.k, r.total, r.pos) for r in band), key=lambda r: r[2]) == want
