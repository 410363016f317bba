"""Driver licence states: where the people in crashes are licensed.

The original job names the licence state with the most *female person rows*
(``top_female_licence_state``); the question asks for accidents, so
``top_female_licence_state_crashes`` counts distinct crashes instead. ``female_state_counts``
is the full table behind both answers, ``licence_state_frequency_rank`` the frequency rank
the speeding analysis filters on, and ``licence_state_profile`` a per-state overview.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens import schemas as S
from crashlens.functions.predicates import count_where, died, is_alcohol_positive, is_female, is_male, not_placeholder
from crashlens.operators.pairs import count_pairs, keyed_counts
from crashlens.operators.ranking import frequency_rank, top_k
from crashlens.plans.jobs import on_extracts
from crashlens.schemas import PERSON_KEY, UNIT_KEY

STATE = "DRVR_LIC_STATE_ID"


def _female_rows_with_state(person: DataFrame) -> DataFrame:
    return person.where(is_female() & not_placeholder(STATE, S.STATE_PLACEHOLDERS))


def female_state_counts(person: DataFrame) -> DataFrame:
    """Per licence state (placeholders left out): female person rows and distinct crashes."""
    return (
        _female_rows_with_state(person)
        .groupBy(STATE)
        .agg(F.count(F.lit(1)).alias("female_rows"), F.count_distinct("CRASH_ID").alias("female_crashes"))
    )


def top_female_licence_state(person: DataFrame) -> DataFrame:
    """The licence state with the most female person rows; ties go to the first state name."""
    counts = _female_rows_with_state(person).groupBy(STATE).agg(F.count(F.lit(1)).alias("total_count"))
    return top_k(counts, 1, [F.desc("total_count"), F.asc(STATE)])


def top_female_licence_state_crashes(person: DataFrame) -> DataFrame:
    """The licence state with the most distinct crashes involving a female person."""
    counts = _female_rows_with_state(person).groupBy(STATE).agg(F.count_distinct("CRASH_ID").alias("total_count"))
    return top_k(counts, 1, [F.desc("total_count"), F.asc(STATE)])


def licence_state_frequency_rank(person: DataFrame) -> DataFrame:
    """Every licence state value with its row count and dense frequency rank (NULL counts 0)."""
    return frequency_rank(person, STATE, "n", "state_rank")


def licence_state_profile(person: DataFrame, charge: DataFrame) -> DataFrame:
    """Per licence state (NULL and placeholders are groups): persons, sexes, deaths, alcohol, charges.

    ``charges`` counts (person row, charge row) pairs on the full person key. Charges are
    first counted per person key, so each person row meets at most one charge-count row.
    """
    charge_counts = keyed_counts(charge, PERSON_KEY, name="_charges")
    return (
        person.select(*PERSON_KEY, STATE, "PRSN_GNDR_ID", "DEATH_CNT", "PRSN_ALC_RSLT_ID")
        .join(charge_counts, list(PERSON_KEY), "left")
        .groupBy(STATE)
        .agg(
            F.count(F.lit(1)).alias("persons"),
            count_where(is_female()).alias("females"),
            count_where(is_male()).alias("males"),
            count_where(died()).alias("killed"),
            count_where(is_alcohol_positive()).alias("alcohol_positive"),
            F.coalesce(F.sum("_charges"), F.lit(0)).cast("long").alias("charges"),
        )
    )


def top_makes_per_licence_state(unit: DataFrame, person: DataFrame, k: int = 3) -> DataFrame:
    """Per licence state, the ``k`` makes with most (unit, person) rows of the same unit, ties kept.

    NULL and placeholder states and makes are left out. ``units`` counts unit rows joined to
    the persons of the same unit (repeats multiply), without building the joined rows;
    ``make_rank`` is the dense rank within the state, computed over one row per (state, make).
    """
    pairs = count_pairs(
        unit.where(not_placeholder("VEH_MAKE_ID", S.MAKE_PLACEHOLDERS)),
        person.where(not_placeholder(STATE, S.STATE_PLACEHOLDERS)),
        UNIT_KEY,
        left_by=["VEH_MAKE_ID"],
        right_by=[STATE],
        name="units",
    )
    rank = F.dense_rank().over(Window.partitionBy(STATE).orderBy(F.desc("units"))).cast("int")
    ranked = pairs.withColumn("make_rank", rank).where(F.col("make_rank") <= k)
    return ranked.select(STATE, "VEH_MAKE_ID", "units", "make_rank")


_FEMALE_ROWS = """
SELECT * FROM crash_person
WHERE PRSN_GNDR_ID = 'FEMALE' AND DRVR_LIC_STATE_ID IS NOT NULL
  AND DRVR_LIC_STATE_ID NOT IN ('NA', 'Unknown')
"""

FEMALE_STATE_COUNTS_SQL = f"""
SELECT DRVR_LIC_STATE_ID, count(*) AS female_rows, count(DISTINCT CRASH_ID) AS female_crashes
FROM ({_FEMALE_ROWS}) GROUP BY DRVR_LIC_STATE_ID
"""

TOP_FEMALE_LICENCE_STATE_SQL = f"""
SELECT DRVR_LIC_STATE_ID, count(*) AS total_count
FROM ({_FEMALE_ROWS}) GROUP BY DRVR_LIC_STATE_ID
ORDER BY total_count DESC, DRVR_LIC_STATE_ID ASC LIMIT 1
"""

TOP_FEMALE_LICENCE_STATE_CRASHES_SQL = f"""
SELECT DRVR_LIC_STATE_ID, count(DISTINCT CRASH_ID) AS total_count
FROM ({_FEMALE_ROWS}) GROUP BY DRVR_LIC_STATE_ID
ORDER BY total_count DESC, DRVR_LIC_STATE_ID ASC LIMIT 1
"""

LICENCE_STATE_FREQUENCY_RANK_SQL = """
SELECT DRVR_LIC_STATE_ID, n, CAST(dense_rank() OVER (ORDER BY n DESC) AS INTEGER) AS state_rank
FROM (SELECT DRVR_LIC_STATE_ID, count(DRVR_LIC_STATE_ID) AS n FROM crash_person GROUP BY DRVR_LIC_STATE_ID)
"""

LICENCE_STATE_PROFILE_SQL = """
WITH c AS (SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, count(*) AS n FROM crash_charge GROUP BY ALL)
SELECT p.DRVR_LIC_STATE_ID,
       count(*) AS persons,
       count(*) FILTER (WHERE p.PRSN_GNDR_ID = 'FEMALE') AS females,
       count(*) FILTER (WHERE p.PRSN_GNDR_ID = 'MALE') AS males,
       count(*) FILTER (WHERE p.DEATH_CNT > 0) AS killed,
       count(*) FILTER (WHERE p.PRSN_ALC_RSLT_ID = 'Positive') AS alcohol_positive,
       CAST(coalesce(sum(c.n), 0) AS BIGINT) AS charges
FROM crash_person p LEFT JOIN c
  ON p.CRASH_ID = c.CRASH_ID AND p.UNIT_NBR = c.UNIT_NBR AND p.PRSN_NBR = c.PRSN_NBR
GROUP BY p.DRVR_LIC_STATE_ID
"""

TOP_MAKES_PER_LICENCE_STATE_SQL = """
SELECT DRVR_LIC_STATE_ID, VEH_MAKE_ID, units, make_rank FROM (
  SELECT p.DRVR_LIC_STATE_ID, u.VEH_MAKE_ID, count(*) AS units,
         CAST(dense_rank() OVER (PARTITION BY p.DRVR_LIC_STATE_ID ORDER BY count(*) DESC) AS INTEGER) AS make_rank
  FROM crash_unit u JOIN crash_person p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
  WHERE u.VEH_MAKE_ID IS NOT NULL AND u.VEH_MAKE_ID NOT IN ('NA', 'UNKNOWN')
    AND p.DRVR_LIC_STATE_ID IS NOT NULL AND p.DRVR_LIC_STATE_ID NOT IN ('NA', 'Unknown')
  GROUP BY p.DRVR_LIC_STATE_ID, u.VEH_MAKE_ID)
WHERE make_rank <= 3
"""

top_makes_per_licence_state_job = on_extracts(top_makes_per_licence_state, "crash_unit", "crash_person")
female_state_counts_job = on_extracts(female_state_counts, "crash_person")
top_female_licence_state_job = on_extracts(top_female_licence_state, "crash_person")
top_female_licence_state_crashes_job = on_extracts(top_female_licence_state_crashes, "crash_person")
licence_state_frequency_rank_job = on_extracts(licence_state_frequency_rank, "crash_person")
licence_state_profile_job = on_extracts(licence_state_profile, "crash_person", "crash_charge")
