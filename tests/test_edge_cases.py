"""Small hand-built cases with literal expected answers (all rows made up for the tests)."""

import pytest

from crashlens.operators.ranking import filter_by_frequency_rank
from crashlens.plans import alcohol, body_styles, casualties, damage, fatalities, licence_states, speeding, two_wheelers
from crashlens.schemas import TABLE_COLUMNS, table_schema
from tiny import _charge, _damage, _person, _unit


def frame(spark, table, rows):
    columns = [name for name, _ in TABLE_COLUMNS[table]]
    return spark.createDataFrame([tuple(r[c] for c in columns) for r in rows], table_schema(table))


def one(df):
    return df.collect()[0][0]


def test_fatality_grain(spark):
    person = frame(spark, "crash_person", [_person(1, 1, 1, death=1), _person(1, 2, 1, death=1)])
    assert one(fatalities.male_fatality_rows(person)) == 2
    assert one(fatalities.male_fatality_crashes(person)) == 1


def test_two_wheeler_filters(spark):
    unit = frame(spark, "crash_unit", [_unit(1, 1, "MOTORCYCLE", "A"), _unit(1, 2, "VAN", "B")])
    person = frame(
        spark,
        "crash_person",
        [_person(1, 1, 1, helmet="WORN"), _person(1, 2, 1, helmet="NOT APPLICABLE"), _person(1, 3, 1, helmet=None)],
    )
    assert one(two_wheelers.unit_person_pairs(unit, person)) == 6
    assert one(two_wheelers.two_wheeler_helmet_pairs(unit, person)) == 1
    assert one(two_wheelers.two_wheeler_units(unit)) == 1


def test_null_join_key_counts_zero(spark):
    unit = frame(spark, "crash_unit", [_unit(None, 1, "VAN", "A")])
    person = frame(spark, "crash_person", [_person(None, 1, 1)])
    assert one(two_wheelers.unit_person_pairs(unit, person)) == 0


def test_female_state_placeholders_are_case_sensitive(spark):
    states = ["NA"] * 5 + ["Unknown"] * 4 + [None] * 3 + ["UNKNOWN"] * 2 + ["X"]
    person = frame(spark, "crash_person", [_person(i, 1, 1, gender="FEMALE", state=s) for i, s in enumerate(states)])
    assert [tuple(r) for r in licence_states.top_female_licence_state(person).collect()] == [("UNKNOWN", 2)]
    males = frame(spark, "crash_person", [_person(1, 1, 1, gender="MALE", state="Texas")])
    assert licence_states.top_female_licence_state(males).count() == 0


def test_casualty_null_operand(spark):
    unit = frame(
        spark, "crash_unit", [_unit(1, 1, "VAN", "M", inj=2, death=None), _unit(1, 2, "VAN", "M", inj=1, death=1)]
    )
    written = casualties.make_casualty_ranking(unit).collect()
    assert [(r.VEH_MAKE_ID, r.total_sum) for r in written] == [("M", 2)]
    asked = casualties.casualty_make_band_asked(unit, 1, 1).collect()
    assert [(r.VEH_MAKE_ID, r.total_sum) for r in asked] == [("M", 4)]


@pytest.mark.parametrize("makes,rows", [(4, 0), (5, 1), (15, 11), (20, 11)])
def test_casualty_band_size(spark, makes, rows):
    unit = frame(spark, "crash_unit", [_unit(1, i, "VAN", f"M{i:02d}", inj=i) for i in range(makes)])
    assert casualties.casualty_make_band(unit).count() == rows


def test_body_style_winner_ties(spark):
    makes = [("VAN", "A"), ("VAN", "A"), ("VAN", "B"), ("VAN", "B"), ("VAN", "C"), ("PICKUP", "A")]
    unit = frame(spark, "crash_unit", [_unit(1, i, s, m) for i, (s, m) in enumerate(makes)])
    assert sorted(r[0] for r in body_styles.body_style_winning_makes(unit).collect()) == ["A", "A", "B"]
    assert sorted(r[0] for r in body_styles.distinct_winning_makes(unit).collect()) == ["A", "B"]


def test_alcohol_fan_out(spark):
    car = "PASSENGER CAR, 4-DOOR"
    unit = frame(spark, "crash_unit", [_unit(1, 1, car, "A"), _unit(1, 2, car, "B"), _unit(1, 3, "MOTORCYCLE", "C")])
    person = frame(
        spark,
        "crash_person",
        [
            _person(1, 1, 1, alc="Negative"),
            _person(1, 2, 1, alc="Negative"),
            _person(1, 3, 1, alc="Positive", zip_="01234"),
        ],
    )
    assert [tuple(r) for r in alcohol.alcohol_zip_pairs_top5(unit, person).collect()] == [("01234", 2)]
    assert alcohol.alcohol_zip_crashes_top5(unit, person).count() == 0


@pytest.mark.parametrize(
    "properties,written,asked",
    [(["NO DAMAGE", "NO DAMAGE"], 1, 1), ([], 0, 1), (["NO DAMAGE", "FENCE"], 1, 0)],
)
def test_damage_written_and_asked(spark, properties, written, asked):
    unit = frame(spark, "crash_unit", [_unit(1, 1, "VAN", "A", s1="DAMAGED 6", s2="DAMAGED 7")])
    rows = [_damage(1, p) for p in properties]
    dmg = frame(spark, "crash_damage", rows) if rows else spark.createDataFrame([], table_schema("crash_damage"))
    assert one(damage.severe_insured_crashes(unit, dmg)) == written
    assert one(damage.severe_insured_undamaged_crashes(unit, dmg)) == asked


def test_frequency_rank_ties_and_null(spark):
    values = ["A"] * 3 + ["B"] * 3 + ["C"] * 2 + ["D"] + [None] * 9
    df = spark.createDataFrame([(v,) for v in values], "c string")
    top = {r.c for r in filter_by_frequency_rank(df, "c", lambda r: r <= 2).select("c").distinct().collect()}
    rest = {r.c for r in filter_by_frequency_rank(df, "c", lambda r: r > 2).select("c").distinct().collect()}
    assert top == {"A", "B", "C"} and rest == {"D", None}


def test_speeding_written_empty_with_few_states(spark):
    unit = frame(spark, "crash_unit", [_unit(1, 1, "VAN", "A")])
    person = frame(spark, "crash_person", [_person(1, 1, 1, state=f"S{i}") for i in range(3)])
    charge = frame(spark, "crash_charge", [_charge(1, 1, 1, "SPEEDING")])
    assert speeding.speeding_makes_outside_top_states(unit, person, charge).count() == 0
    assert [tuple(r) for r in speeding.speeding_makes_top_states(unit, person, charge).collect()] == [("A", 1)]


def test_damage_levels_as_literals(spark):
    readable = ["DAMAGED 4", "DAMAGED 5", "DAMAGED +5", "DAMAGEDX 6", "DAMAGED 7 HIGHEST", "DAMAGED 10"]
    unreadable = [
        "NO DAMAGE", "damaged 6", "", " DAMAGED 6", None, "DAMAGED", " ", "DAMAGED X", "DAMAGED 5.5", "DAMAGED  5"
    ]
    texts = readable + unreadable
    unit = frame(spark, "crash_unit", [_unit(1, i, "VAN", "A", s1=t) for i, t in enumerate(texts)])
    levels = [r.level_1 for r in damage.unit_damage_levels(unit).orderBy("UNIT_NBR").collect()]
    assert levels == [4, 5, 5, 6, 7, 10] + [None] * 10
