"""Profile queries on three made-up crashes, with answers worked out by hand.

Crash 1: a van (driver from Texas, alcohol found, charged with speeding) and a motorcycle
whose rider from Ohio died; a fence was hit. Crash 2: a van with two injured, its driver from
Ohio charged twice. Crash 3: a van without any person.
"""

import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from crashlens.plans import alcohol, body_styles, damage, factors, injuries, licence_states, profiles, speeding, two_wheelers
from crashlens.schemas import TABLE_COLUMNS
from tiny import _ARROW, _charge, _damage, _person, _unit

TABLES = {
    "crash_unit": [
        _unit(1, 1, "VAN", "ALPHA", inj=1, s1="DAMAGED 6"),
        _unit(1, 2, "MOTORCYCLE", "BETA", death=1, s1="NA"),
        _unit(2, 1, "VAN", "ALPHA", inj=2, s1="DAMAGED 5"),
        _unit(3, 1, "VAN", "BETA", s1="DAMAGED 1"),
    ],
    "crash_person": [
        _person(1, 1, 1, alc="Positive"),
        _person(1, 2, 1, gender="FEMALE", state="Ohio", age=41, death=1, helmet="WORN", sev="KILLED", eth="HISPANIC"),
        _person(2, 1, 1, gender="FEMALE", state="Ohio", age=38),
    ],
    "crash_charge": [_charge(1, 1, 1, "SPEEDING"), _charge(2, 1, 1, "DWI"), _charge(2, 1, 1, "SPEEDING")],
    "crash_damage": [_damage(1, "FENCE")],
}

ANSWERS = {
    injuries.age_band_casualties_job: [(30, "FEMALE", 1, 0, 0), (30, "MALE", 1, 0, 0), (40, "FEMALE", 1, 0, 1)],
    injuries.injury_severity_by_person_type_job: [("DRIVER", "KILLED", 1, 1, 1 / 3), ("DRIVER", "NOT INJURED", 2, 0, 2 / 3)],
    body_styles.body_style_make_counts_job: [("MOTORCYCLE", "BETA", 1), ("VAN", "ALPHA", 2), ("VAN", "BETA", 1)],
    body_styles.body_style_make_top_job: [("MOTORCYCLE", "BETA", 1, 1), ("VAN", "ALPHA", 2, 2), ("VAN", "BETA", 1, 2)],
    body_styles.body_style_profile_job: [("MOTORCYCLE", 1, 1, 1, 1), ("VAN", 3, 3, 0, 3)],
    body_styles.top_ethnicity_per_body_style_job: [("MOTORCYCLE", "HISPANIC", 1), ("VAN", "WHITE", 2)],
    factors.contributing_factor_profile_job: [("NA", 4, 3, 4, 1)],
    factors.crash_size_distribution_job: [(1, 2, 2), (2, 1, 2)],
    factors.model_year_casualties_job: [(2010, 4, 4, 1, 1.0)],
    damage.damage_level_distribution_job: [(1, 1, 1), (1, 5, 1), (1, 6, 1), (1, None, 1), (2, None, 4)],
    licence_states.female_state_counts_job: [("Ohio", 2, 2)],
    licence_states.licence_state_profile_job: [("Ohio", 2, 2, 0, 1, 0, 2), ("Texas", 1, 0, 1, 0, 1, 1)],
    licence_states.top_makes_per_licence_state_job: [("Ohio", "ALPHA", 1, 1), ("Ohio", "BETA", 1, 1), ("Texas", "ALPHA", 1, 1)],
    two_wheelers.helmet_use_two_wheelers_job: [("WORN", 1, 1)],
    two_wheelers.largest_fan_out_crashes_job: [(1, 2, 2, 4), (2, 1, 1, 1)],
    speeding.speeding_state_offences_job: [("Ohio", 2, 1), ("Texas", 1, 2)],
    speeding.licensed_speeding_units_job: [(1, 1), (2, 1)],
    # Both states are among the commonest, so no driver counts as from elsewhere.
    speeding.speeding_make_counts_all_job: [],
    profiles.make_profile_job: [("ALPHA", 2, 3, 0, 2, 2), ("BETA", 2, 1, 1, 0, 0)],
    profiles.unit_person_match_job: [
        (1, 1, 1, "VAN", "ALPHA", "MALE", "WHITE", "Texas"),
        (1, 2, 1, "MOTORCYCLE", "BETA", "FEMALE", "HISPANIC", "Ohio"),
        (2, 1, 1, "VAN", "ALPHA", "FEMALE", "WHITE", "Ohio"),
    ],
    profiles.units_without_person_job: [(3, 1, "MOTOR VEHICLE", "VAN")],
    # No man died. As written, all unit-person pairs count as two-wheelers, and only crashes noted as without damage as severe.
    profiles.written_vs_asked_scalars_job: [("fatal_males", 0, 0), ("severe_insured", 0, 1), ("two_wheelers", 5, 1)],
    alcohol.zip_alcohol_share_job: [("75201", 3, 1, 1 / 3)],
}


@pytest.fixture(scope="module")
def folder():
    made = tempfile.mkdtemp(prefix="crashlens-by-hand-")
    for table, rows in TABLES.items():
        schema = pa.schema([(name, _ARROW[type(kind).__name__]) for name, kind in TABLE_COLUMNS[table]])
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), f"{made}/{table}.parquet")
    return made


@pytest.mark.parametrize("job", ANSWERS, ids=lambda job: job.__name__)
def test_profile_by_hand(spark, folder, job):
    assert sorted(map(tuple, job(spark, folder).collect()), key=str) == sorted(ANSWERS[job], key=str)
