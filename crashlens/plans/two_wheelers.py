"""Two-wheelers: units and the people paired with them.

The original job builds motorcycle and helmet filters but joins the *unfiltered* tables on
the crash alone, so it counts every (unit, person) pair of every crash
(``unit_person_pairs``). ``two_wheeler_helmet_pairs`` puts its filters in effect,
``two_wheeler_units`` answers the question as asked, and ``helmet_use_two_wheelers`` looks at
the helmet status of the riders of two-wheeler units. Pair counts never materialize pairs:
pile-up crashes would make that quadratic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.predicates import count_where, died, helmet_relevant, is_two_wheeler
from crashlens.operators.pairs import count_pairs, keyed_counts, weighted_sum
from crashlens.operators.ranking import top_k
from crashlens.plans.jobs import on_extracts
from crashlens.schemas import UNIT_KEY


def unit_person_pairs(unit: DataFrame, person: DataFrame) -> DataFrame:
    """One row: the number of (unit row, person row) pairs that share a crash."""
    return count_pairs(unit, person, ["CRASH_ID"], name="total")


def unit_person_pairs_by_crash(unit: DataFrame, person: DataFrame) -> DataFrame:
    """Per crash present in both tables: unit rows, person rows and their product."""
    units = keyed_counts(unit, ["CRASH_ID"], name="unit_rows")
    persons = keyed_counts(person, ["CRASH_ID"], name="person_rows")
    return units.join(persons, "CRASH_ID").withColumn("pairs", F.col("unit_rows") * F.col("person_rows"))


def largest_fan_out_crashes(unit: DataFrame, person: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` crashes with the most unit-person pairs, which dominate crash-level pair counts."""
    by_crash = unit_person_pairs_by_crash(unit, person)
    return top_k(by_crash, k, [F.desc("pairs"), F.asc("CRASH_ID")])


def two_wheeler_helmet_pairs(unit: DataFrame, person: DataFrame) -> DataFrame:
    """One row: pairs of a two-wheeler unit and a helmet-relevant person of the same crash."""
    return count_pairs(unit.where(is_two_wheeler()), person.where(helmet_relevant()), ["CRASH_ID"], name="total")


def two_wheeler_units(unit: DataFrame) -> DataFrame:
    """One row: the number of two-wheeler unit rows."""
    return unit.agg(count_where(is_two_wheeler()).alias("total"))


def helmet_use_two_wheelers(unit: DataFrame, person: DataFrame) -> DataFrame:
    """Per helmet status of the persons of two-wheeler units: joined rows and deaths.

    Units are counted per unit key first, so each person row meets one row carrying the
    number of matching unit rows; repeats on either side multiply as in the row join.
    """
    units = keyed_counts(unit.where(is_two_wheeler()), UNIT_KEY, name="_unit_rows")
    riders = person.select(*UNIT_KEY, "PRSN_HELMET_ID", died().alias("_died"))
    return (
        riders.join(units, list(UNIT_KEY))
        .groupBy("PRSN_HELMET_ID")
        .agg(
            weighted_sum("_unit_rows").alias("persons"),
            weighted_sum("_unit_rows", F.col("_died").cast("long")).alias("killed"),
        )
    )


UNIT_PERSON_PAIRS_SQL = """
SELECT CAST(coalesce(sum(u.n * p.n), 0) AS BIGINT) AS total
FROM (SELECT CRASH_ID, count(*) AS n FROM crash_unit GROUP BY CRASH_ID) u
JOIN (SELECT CRASH_ID, count(*) AS n FROM crash_person GROUP BY CRASH_ID) p USING (CRASH_ID)
"""

UNIT_PERSON_PAIRS_BY_CRASH_SQL = """
SELECT CRASH_ID, u.n AS unit_rows, p.n AS person_rows, u.n * p.n AS pairs
FROM (SELECT CRASH_ID, count(*) AS n FROM crash_unit GROUP BY CRASH_ID) u
JOIN (SELECT CRASH_ID, count(*) AS n FROM crash_person GROUP BY CRASH_ID) p USING (CRASH_ID)
"""

LARGEST_FAN_OUT_CRASHES_SQL = f"""
SELECT * FROM ({UNIT_PERSON_PAIRS_BY_CRASH_SQL}) ORDER BY pairs DESC, CRASH_ID ASC LIMIT 10
"""

TWO_WHEELER_HELMET_PAIRS_SQL = """
SELECT count(*) AS total
FROM crash_unit u JOIN crash_person p ON u.CRASH_ID = p.CRASH_ID
WHERE u.VEH_BODY_STYL_ID IN ('MOTORCYCLE', 'POLICE MOTORCYCLE')
  AND p.PRSN_HELMET_ID IS NOT NULL AND p.PRSN_HELMET_ID <> 'NOT APPLICABLE'
"""

TWO_WHEELER_UNITS_SQL = """
SELECT count(*) AS total FROM crash_unit
WHERE VEH_BODY_STYL_ID IN ('MOTORCYCLE', 'POLICE MOTORCYCLE')
"""

HELMET_USE_TWO_WHEELERS_SQL = """
SELECT p.PRSN_HELMET_ID, count(*) AS persons, count(*) FILTER (WHERE p.DEATH_CNT > 0) AS killed
FROM crash_unit u JOIN crash_person p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
WHERE u.VEH_BODY_STYL_ID IN ('MOTORCYCLE', 'POLICE MOTORCYCLE')
GROUP BY p.PRSN_HELMET_ID
"""

unit_person_pairs_job = on_extracts(unit_person_pairs, "crash_unit", "crash_person")
unit_person_pairs_by_crash_job = on_extracts(unit_person_pairs_by_crash, "crash_unit", "crash_person")
largest_fan_out_crashes_job = on_extracts(largest_fan_out_crashes, "crash_unit", "crash_person")
two_wheeler_helmet_pairs_job = on_extracts(two_wheeler_helmet_pairs, "crash_unit", "crash_person")
two_wheeler_units_job = on_extracts(two_wheeler_units, "crash_unit")
helmet_use_two_wheelers_job = on_extracts(helmet_use_two_wheelers, "crash_unit", "crash_person")
