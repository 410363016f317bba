"""Column functions: damage-level parsing, casualties and text predicates."""

import pytest
from pyspark.sql import functions as F

from crashlens.functions.casualties import casualties_or_zero, casualties_strict
from crashlens.functions.damage import damage_level, is_severe
from crashlens.functions.predicates import is_five_digit_zip, is_speed_charge, mentions_no_damage

LEVELS = [
    ("DAMAGED 7 HIGHEST", 7),
    ("DAMAGED 5", 5),
    ("DAMAGED +5", 5),
    ("DAMAGED -3", -3),
    ("DAMAGEDX 6", 6),
    ("DAMAGED 10", 10),
    ("DAMAGED 007", 7),
    ("DAMAGED", None),
    ("DAMAGED ", None),
    ("DAMAGED X", None),
    ("DAMAGED 5.5", None),
    ("DAMAGED  5", None),
    ("damaged 6", None),
    (" DAMAGED 6", None),
    ("NO DAMAGE", None),
    ("INVALID VALUE", None),
    ("NA", None),
    ("", None),
    (None, None),
    ("DAMAGED 5\n", None),
    ("DAMAGED 99999999999", None),
    ("DAMAGED 2147483647", 2147483647),
]


def test_damage_level_rules(spark):
    df = spark.createDataFrame([(t,) for t, _ in LEVELS], "s string")
    got = [r[0] for r in df.select(damage_level("s")).collect()]
    assert got == [level for _, level in LEVELS]


def test_severe_is_above_four_and_null_is_not(spark):
    df = spark.createDataFrame([(4,), (5,), (None,)], "l int")
    assert [r[0] for r in df.select(is_severe("l")).collect()] == [False, True, False]


def test_casualties(spark):
    df = spark.createDataFrame([(1, 2), (None, 1), (2, None), (2147483647, 1)], "i int, d int")
    strict = [r[0] for r in df.select(casualties_strict("i", "d")).collect()]
    lenient = [r[0] for r in df.select(casualties_or_zero("i", "d")).collect()]
    assert strict == [3, None, None, 2147483648]
    assert lenient == [3, 1, 2, 2147483648]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("SPEEDING", True),
        ("FAILED TO CONTROL SPEED", True),
        ("speeding", False),
        ("Speeding in construction zone", False),
        ("S P E E D I N G", False),
        (None, None),
    ],
)
def test_speed_charge(spark, text, expected):
    df = spark.createDataFrame([(text,)], "c string")
    assert df.select(is_speed_charge("c")).first()[0] == expected


def test_no_damage_and_zip(spark):
    df = spark.createDataFrame(
        [
            ("NO DAMAGE TO FENCE", "75201"),
            ("STOP SIGN (NO DAMAGE)", "7520"),
            ("no damage", " 75201"),
            ("NONE", "75201-1234"),
        ],
        "p string, z string",
    )
    rows = df.select(mentions_no_damage("p"), is_five_digit_zip("z")).collect()
    assert [tuple(r) for r in rows] == [(True, True), (True, False), (False, False), (False, False)]
