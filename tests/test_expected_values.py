"""Hand-computed answers on the tiny delivery, independent of the reference SQL."""

import tempfile

import pytest

from crashlens.plans import alcohol, damage, fatalities, licence_states, two_wheelers
from crashlens.sources.extracts import load_extracts
from tiny import write_tiny


@pytest.fixture(scope="module")
def x(spark):
    return load_extracts(spark, write_tiny(tempfile.mkdtemp(prefix="crashlens-tiny-")))


def _one(df):
    return df.collect()[0][0]


def test_fatalities(x):
    assert _one(fatalities.male_fatality_rows(x.person)) == 2
    assert _one(fatalities.male_fatality_crashes(x.person)) == 2
    assert _one(fatalities.male_death_time_rows(x.person)) == 2


def test_two_wheelers(x):
    assert _one(two_wheelers.two_wheeler_units(x.unit)) == 3
    # crash 1: 3 units x 3 persons, crash 2: 2 x 2, crash 3: 2 x 1, crash 4: 1 x 2, crash 6: 12 x 12
    assert _one(two_wheelers.unit_person_pairs(x.unit, x.person)) == 9 + 4 + 2 + 2 + 144


def test_damage_written_and_asked(x):
    assert _one(damage.severe_insured_crashes(x.unit, x.damage)) == 1
    assert _one(damage.severe_insured_undamaged_crashes(x.unit, x.damage)) == 4


def test_top_female_state(x):
    row = licence_states.top_female_licence_state(x.person).collect()
    assert [(r[0], r[1]) for r in row] == [("Oklahoma", 3)]
    crashes = licence_states.top_female_licence_state_crashes(x.person).collect()
    assert [(r[0], r[1]) for r in crashes] == [("Oklahoma", 2)]


def test_alcohol_zips(x):
    pairs = {r.DRVR_ZIP: r.total_crashes for r in alcohol.alcohol_zip_pair_counts(x.unit, x.person).collect()}
    # crash 1 has one car unit and one positive person (07001); crash 2 has one car and a positive ''
    # person; crash 4 one car and two positive rows; crash 6 twelve cars and twelve positive persons
    assert pairs == {"07001": 1 + 2, "": 1, "75001": 144}
    crashes = {r.DRVR_ZIP: r.total_crashes for r in alcohol.alcohol_zip_crash_counts(x.unit, x.person).collect()}
    assert crashes == {"07001": 2, "75001": 1}
