"""Groups of charge spellings, against comparing all pairs of texts."""

import random
from collections import Counter

import pytest
from crash_tables import data_dir, rows_of

from crashlens.plans.charge_spellings import charge_spelling_groups, charge_spelling_groups_job


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _by_all_pairs(charges):
    counts = Counter(c for c in charges if c is not None)
    plain = {c: "".join(x.upper() if x.isascii() else x for x in c if x != " ") for c in counts}
    digits = {c: [x for x in plain[c] if x in "0123456789"] for c in counts}
    group = {c: {c} for c in counts}
    for a in counts:
        for b in counts:
            size = max(len(plain[a]), len(plain[b]))
            allowed = 2 if size >= 16 else int(size >= 8)
            near = abs(len(plain[a]) - len(plain[b])) <= allowed and digits[a] == digits[b]
            if group[a] is not group[b] and near and _edits(plain[a], plain[b]) <= allowed:
                group[a] |= group[b]
                for c in group[a]:
                    group[c] = group[a]
    offence = {c: min(group[c], key=lambda x: (-counts[x], x)) for c in counts}
    return sorted((c, counts[c], offence[c], sum(counts[x] for x in group[c])) for c in counts)


def _got(df):
    return sorted(map(tuple, df.collect()))


def test_groups_by_hand(spark):
    rows = ["SPEEDING", "Speed ing", "SPEEDIN", "SPEEDIN", "SPEEDIN", "SPEDIN", "DWI", "DWL", "", " ", None, "SEC 545.351", "SEC 545.352"]
    got = _got(charge_spelling_groups(spark.createDataFrame([(r,) for r in rows], "CHARGE string")))
    assert got == [
        ("", 1, "", 2),
        (" ", 1, "", 2),
        ("DWI", 1, "DWI", 1),
        ("DWL", 1, "DWL", 1),
        ("SEC 545.351", 1, "SEC 545.351", 1),
        ("SEC 545.352", 1, "SEC 545.352", 1),
        ("SPEDIN", 1, "SPEDIN", 1),
        ("SPEEDIN", 3, "SPEEDIN", 5),
        ("SPEEDING", 1, "SPEEDIN", 5),
        ("Speed ing", 1, "SPEEDIN", 5),
    ]


def test_equals_all_pairs_on_made_up_slips(spark):
    rng = random.Random(3)
    rows = []
    for size in (6, 7, 8, 9, 14, 15, 16, 17, 18, 31, 90):
        base = "".join(rng.choices("ABCé1 ", k=size))
        for _ in range(25):
            text = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 2, 3])):
                place = rng.randrange(len(text))
                text[place : place + rng.randrange(2)] = rng.choice(["", "x", "É", "B"])
            rows.append("".join(text))
    # A chain of slips, each two edits from the last.
    rows += ["A" * (20 - i) + "B" * i for i in range(0, 21, 2)]
    got = _got(charge_spelling_groups(spark.createDataFrame([(r,) for r in rows], "CHARGE string")))
    assert got == _by_all_pairs(rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_all_pairs_on_extracts(spark, folder):
    charges = [r[0] for r in spark.read.parquet(f"{data_dir(folder)}/crash_charge.parquet").select("CHARGE").collect()]
    assert _got(charge_spelling_groups_job(spark, data_dir(folder))) == _by_all_pairs(charges)


def test_no_charges(spark):
    assert rows_of(charge_spelling_groups(spark.createDataFrame([(None,)], "CHARGE string")).toPandas()) == []
