"""Speeding offences by vehicle make, colour and licence state.

The question: the top five makes of licensed drivers charged with speeding, among vehicles
of the ten commonest colours, licensed in the 25 states with most offences. The original job
instead keeps persons of states ranked *below* the top 25 by person rows, joins units,
persons and charges on the crash alone (every kept unit, person and charge of a crash
combine) and ranks makes by joined rows (``speeding_makes_outside_top_states``, all makes in
``speeding_make_counts_all``). ``speeding_makes_top_states`` follows the question, joining on
the unit and ranking states by their charges.

Frequency ranks are computed on aggregated values and joined back to the fact rows; the
crash-level join is counted per crash without building its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens import schemas as S
from crashlens.functions.predicates import is_licensed_driver, is_speed_charge, not_placeholder
from crashlens.operators.pairs import count_pairs, keyed_counts
from crashlens.operators.ranking import (
    dense_rank_desc,
    filter_by_frequency_rank,
    frequency_rank,
    keep_values,
    top_k_with_ties,
)
from crashlens.plans.jobs import on_extracts
from crashlens.schemas import UNIT_KEY

COLOUR = "VEH_COLOR_ID"
STATE = "DRVR_LIC_STATE_ID"
MAKE = "VEH_MAKE_ID"
TOP_COLOURS = 10
TOP_STATES = 25
TOP_MAKES = 5


def speeding_charges(charge: DataFrame) -> DataFrame:
    """Charge rows whose text contains ``PEED`` (case-sensitive)."""
    return charge.where(is_speed_charge()).select("CRASH_ID", "UNIT_NBR", "PRSN_NBR", "CHARGE")


def colour_frequency_rank(unit: DataFrame) -> DataFrame:
    """Every colour value with its unit rows and dense frequency rank (NULL counts 0)."""
    return frequency_rank(unit, COLOUR, "n", "color_rank")


def top_colour_units(unit: DataFrame, k: int = TOP_COLOURS) -> DataFrame:
    """Unit rows whose colour has frequency rank ``k`` or better."""
    kept = filter_by_frequency_rank(unit, COLOUR, lambda rank: rank <= k)
    return kept.select("CRASH_ID", "UNIT_NBR", COLOUR, MAKE)


def speeding_state_offences(person: DataFrame, charge: DataFrame) -> DataFrame:
    """Per licence state (placeholders out): charges of its persons' units, and their dense rank.

    Offences are (person row, charge row) pairs on crash and unit number, any charge text.
    """
    offences = count_pairs(
        person.where(not_placeholder(STATE, S.STATE_PLACEHOLDERS)),
        charge,
        UNIT_KEY,
        left_by=[STATE],
        name="offences",
    )
    return dense_rank_desc(offences, "offences", "state_rank")


def _top_offence_states(person: DataFrame, charge: DataFrame, top_states: int) -> DataFrame:
    return speeding_state_offences(person, charge).where(F.col("state_rank") <= top_states).select(STATE)


def _speeding_units(drivers: DataFrame, charge: DataFrame) -> DataFrame:
    driver_units = drivers.select(*UNIT_KEY).distinct()
    charged_units = charge.where(is_speed_charge()).select(*UNIT_KEY).distinct()
    return driver_units.join(charged_units, list(UNIT_KEY))


def licensed_speeding_units(person: DataFrame, charge: DataFrame, top_states: int = TOP_STATES) -> DataFrame:
    """Unit keys with a licensed driver of a top-``top_states`` offence state and a speed charge."""
    licensed = person.where(is_licensed_driver()).select(*UNIT_KEY, STATE)
    drivers = keep_values(licensed, STATE, _top_offence_states(person, charge, top_states))
    return _speeding_units(drivers, charge)


def speeding_make_counts_all(
    unit: DataFrame,
    person: DataFrame,
    charge: DataFrame,
    top_colours: int = TOP_COLOURS,
    top_states: int = TOP_STATES,
) -> DataFrame:
    """Every make of the crash-level speeding join with its joined-row total and dense rank.

    Units of colour rank <= ``top_colours``, licensed persons of state rank > ``top_states``
    (ranked by person rows before the licence filter) and speed charges combine per crash.
    A make's total is the sum over crashes of its units times the crash's persons times its
    charges; a NULL make totals 0.
    """
    colours = frequency_rank(unit, COLOUR, "_n", "_rank").where(F.col("_rank") <= top_colours)
    states = frequency_rank(person, STATE, "_n", "_rank").where(F.col("_rank") > top_states)
    units = keep_values(unit.select("CRASH_ID", COLOUR, MAKE), COLOUR, colours)
    persons = keep_values(person.where(is_licensed_driver()).select("CRASH_ID", STATE), STATE, states)
    unit_counts = keyed_counts(units, ["CRASH_ID"], [MAKE], "_units")
    person_counts = keyed_counts(persons, ["CRASH_ID"], name="_persons")
    charge_counts = keyed_counts(charge.where(is_speed_charge()), ["CRASH_ID"], name="_charges")
    per_crash = person_counts.join(charge_counts, "CRASH_ID").join(unit_counts, "CRASH_ID")
    rows = F.col("_units") * F.col("_persons") * F.col("_charges")
    totals = per_crash.groupBy(MAKE).agg(
        F.when(F.col(MAKE).isNull(), F.lit(0)).otherwise(F.sum(rows)).cast("long").alias("total")
    )
    return dense_rank_desc(totals, "total", "make_rank")


def speeding_makes_outside_top_states(
    unit: DataFrame, person: DataFrame, charge: DataFrame, top_makes: int = TOP_MAKES
) -> DataFrame:
    """Makes of dense rank <= ``top_makes`` in :func:`speeding_make_counts_all`, ties kept."""
    ranked = speeding_make_counts_all(unit, person, charge)
    return ranked.where(F.col("make_rank") <= top_makes).select(MAKE, "total")


def speeding_makes_top_states(
    unit: DataFrame,
    person: DataFrame,
    charge: DataFrame,
    top_colours: int = TOP_COLOURS,
    top_states: int = TOP_STATES,
    top_makes: int = TOP_MAKES,
) -> DataFrame:
    """Top makes of licensed speeding drivers of top offence states, in the commonest colours.

    Colours are ranked without NULL and placeholder values; a unit counts once per row if its
    key is a :func:`licensed_speeding_units` key. Makes of dense rank <= ``top_makes``, ties kept.
    """
    real_colours = unit.where(not_placeholder(COLOUR, S.COLOUR_PLACEHOLDERS))
    colours = frequency_rank(real_colours, COLOUR, "_n", "_rank").where(F.col("_rank") <= top_colours)
    makes = unit.where(not_placeholder(MAKE, S.MAKE_PLACEHOLDERS)).select(*UNIT_KEY, COLOUR, MAKE)
    speeding = licensed_speeding_units(person, charge, top_states)
    qualifying = keep_values(makes, COLOUR, colours).join(speeding, list(UNIT_KEY), "left_semi")
    totals = qualifying.groupBy(MAKE).agg(F.count(F.lit(1)).alias("total"))
    return top_k_with_ties(totals, "total", top_makes).select(MAKE, "total")


SPEEDING_CHARGES_SQL = """
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, CHARGE FROM crash_charge WHERE CHARGE LIKE '%PEED%'
"""

COLOUR_FREQUENCY_RANK_SQL = """
SELECT VEH_COLOR_ID, n, CAST(dense_rank() OVER (ORDER BY n DESC) AS INTEGER) AS color_rank
FROM (SELECT VEH_COLOR_ID, count(VEH_COLOR_ID) AS n FROM crash_unit GROUP BY VEH_COLOR_ID)
"""

TOP_COLOUR_UNITS_SQL = f"""
SELECT u.CRASH_ID, u.UNIT_NBR, u.VEH_COLOR_ID, u.VEH_MAKE_ID
FROM crash_unit u JOIN ({COLOUR_FREQUENCY_RANK_SQL}) r ON u.VEH_COLOR_ID IS NOT DISTINCT FROM r.VEH_COLOR_ID
WHERE r.color_rank <= 10
"""

SPEEDING_STATE_OFFENCES_SQL = """
SELECT DRVR_LIC_STATE_ID, offences, CAST(dense_rank() OVER (ORDER BY offences DESC) AS INTEGER) AS state_rank
FROM (SELECT p.DRVR_LIC_STATE_ID, count(*) AS offences
      FROM crash_person p JOIN crash_charge c ON p.CRASH_ID = c.CRASH_ID AND p.UNIT_NBR = c.UNIT_NBR
      WHERE p.DRVR_LIC_STATE_ID IS NOT NULL AND p.DRVR_LIC_STATE_ID NOT IN ('NA', 'Unknown')
      GROUP BY p.DRVR_LIC_STATE_ID)
"""

LICENSED_SPEEDING_UNITS_SQL = f"""
SELECT DISTINCT p.CRASH_ID, p.UNIT_NBR
FROM crash_person p JOIN ({SPEEDING_STATE_OFFENCES_SQL}) s ON p.DRVR_LIC_STATE_ID = s.DRVR_LIC_STATE_ID
WHERE s.state_rank <= 25 AND p.DRVR_LIC_TYPE_ID = 'DRIVER LICENSE'
  AND EXISTS (SELECT 1 FROM crash_charge c WHERE c.CRASH_ID = p.CRASH_ID AND c.UNIT_NBR = p.UNIT_NBR
              AND c.CHARGE LIKE '%PEED%')
"""

_STATE_FREQUENCY_RANK = """
SELECT DRVR_LIC_STATE_ID, dense_rank() OVER (ORDER BY n DESC) AS state_rank
FROM (SELECT DRVR_LIC_STATE_ID, count(DRVR_LIC_STATE_ID) AS n FROM crash_person GROUP BY DRVR_LIC_STATE_ID)
"""

SPEEDING_MAKE_COUNTS_ALL_SQL = f"""
WITH u AS (SELECT u.* FROM crash_unit u JOIN ({COLOUR_FREQUENCY_RANK_SQL}) r
             ON u.VEH_COLOR_ID IS NOT DISTINCT FROM r.VEH_COLOR_ID WHERE r.color_rank <= 10),
     p AS (SELECT p.* FROM crash_person p JOIN ({_STATE_FREQUENCY_RANK}) r
             ON p.DRVR_LIC_STATE_ID IS NOT DISTINCT FROM r.DRVR_LIC_STATE_ID
           WHERE r.state_rank > 25 AND p.DRVR_LIC_TYPE_ID = 'DRIVER LICENSE'),
     c AS (SELECT * FROM crash_charge WHERE CHARGE LIKE '%PEED%'),
     t AS (SELECT u.VEH_MAKE_ID, count(u.VEH_MAKE_ID) AS total
           FROM u JOIN p ON u.CRASH_ID = p.CRASH_ID JOIN c ON u.CRASH_ID = c.CRASH_ID
           GROUP BY u.VEH_MAKE_ID)
SELECT VEH_MAKE_ID, total, CAST(dense_rank() OVER (ORDER BY total DESC) AS INTEGER) AS make_rank FROM t
"""

SPEEDING_MAKES_OUTSIDE_TOP_STATES_SQL = f"""
SELECT VEH_MAKE_ID, total FROM ({SPEEDING_MAKE_COUNTS_ALL_SQL}) WHERE make_rank <= 5
"""

SPEEDING_MAKES_TOP_STATES_SQL = f"""
WITH colours AS (
  SELECT VEH_COLOR_ID FROM (
    SELECT VEH_COLOR_ID, dense_rank() OVER (ORDER BY count(*) DESC) AS r FROM crash_unit
    WHERE VEH_COLOR_ID IS NOT NULL AND VEH_COLOR_ID NOT IN ('NA', 'UNKNOWN') GROUP BY VEH_COLOR_ID)
  WHERE r <= 10),
keys AS ({LICENSED_SPEEDING_UNITS_SQL}),
t AS (
  SELECT u.VEH_MAKE_ID, count(*) AS total FROM crash_unit u
  WHERE u.VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM colours)
    AND u.VEH_MAKE_ID IS NOT NULL AND u.VEH_MAKE_ID NOT IN ('NA', 'UNKNOWN')
    AND EXISTS (SELECT 1 FROM keys k WHERE k.CRASH_ID = u.CRASH_ID AND k.UNIT_NBR = u.UNIT_NBR)
  GROUP BY u.VEH_MAKE_ID)
SELECT VEH_MAKE_ID, total FROM (SELECT *, dense_rank() OVER (ORDER BY total DESC) AS r FROM t) WHERE r <= 5
"""

speeding_charges_job = on_extracts(speeding_charges, "crash_charge")
colour_frequency_rank_job = on_extracts(colour_frequency_rank, "crash_unit")
top_colour_units_job = on_extracts(top_colour_units, "crash_unit")
speeding_state_offences_job = on_extracts(speeding_state_offences, "crash_person", "crash_charge")
licensed_speeding_units_job = on_extracts(licensed_speeding_units, "crash_person", "crash_charge")
speeding_make_counts_all_job = on_extracts(speeding_make_counts_all, "crash_unit", "crash_person", "crash_charge")
speeding_makes_outside_top_states_job = on_extracts(
    speeding_makes_outside_top_states, "crash_unit", "crash_person", "crash_charge"
)
speeding_makes_top_states_job = on_extracts(speeding_makes_top_states, "crash_unit", "crash_person", "crash_charge")
