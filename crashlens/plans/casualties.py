"""Casualties by vehicle make: injuries plus deaths, summed and ranked.

The original job adds each unit's injuries and deaths with a function that yields NULL when
either count is missing, sums per make, and keeps the makes in positions 5 to 15. NULL and
placeholder makes take positions like any make. ``casualty_make_band_asked`` takes missing
counts as zero and leaves NULL and placeholder makes out. Ties are broken by make name, so
positions are repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens import schemas as S
from crashlens.functions.casualties import casualties_or_zero, casualties_strict
from crashlens.functions.predicates import not_placeholder
from crashlens.operators.ranking import positions, rank_band
from crashlens.plans.jobs import on_extracts

MAKE = "VEH_MAKE_ID"
BAND = (5, 15)


def _order() -> list:
    return [F.desc_nulls_last("total_sum"), F.asc_nulls_last(MAKE)]


def unit_casualties(unit: DataFrame) -> DataFrame:
    """Each unit row with its casualties (NULL when either count is missing)."""
    return unit.select("CRASH_ID", "UNIT_NBR", MAKE, casualties_strict().alias("casualties"))


def _make_totals(unit: DataFrame) -> DataFrame:
    return unit.groupBy(MAKE).agg(F.sum(casualties_strict()).alias("total_sum"))


def make_casualty_ranking(unit: DataFrame) -> DataFrame:
    """Every make with its casualty sum and 1-based position (NULL sums and makes last)."""
    return positions(_make_totals(unit), _order(), "pos")


def casualty_make_band(unit: DataFrame, lo: int = BAND[0], hi: int = BAND[1]) -> DataFrame:
    """The makes in positions ``lo`` to ``hi`` of :func:`make_casualty_ranking`."""
    return rank_band(_make_totals(unit), _order(), lo, hi, "pos")


def casualty_make_band_asked(unit: DataFrame, lo: int = BAND[0], hi: int = BAND[1]) -> DataFrame:
    """Positions ``lo`` to ``hi`` by injuries plus deaths, missing counts as 0, placeholder makes out."""
    totals = (
        unit.where(not_placeholder(MAKE, S.MAKE_PLACEHOLDERS))
        .groupBy(MAKE)
        .agg(F.sum(casualties_or_zero()).alias("total_sum"))
    )
    return rank_band(totals, _order(), lo, hi, "pos")


UNIT_CASUALTIES_SQL = """
SELECT CRASH_ID, UNIT_NBR, VEH_MAKE_ID, CAST(TOT_INJRY_CNT AS BIGINT) + DEATH_CNT AS casualties
FROM crash_unit
"""

_RANKING = """
SELECT VEH_MAKE_ID, total_sum,
       row_number() OVER (ORDER BY total_sum DESC NULLS LAST, VEH_MAKE_ID ASC NULLS LAST) AS pos
FROM (SELECT VEH_MAKE_ID, CAST(sum(CAST(TOT_INJRY_CNT AS BIGINT) + DEATH_CNT) AS BIGINT) AS total_sum
      FROM crash_unit GROUP BY VEH_MAKE_ID)
"""

MAKE_CASUALTY_RANKING_SQL = _RANKING

CASUALTY_MAKE_BAND_SQL = f"SELECT * FROM ({_RANKING}) WHERE pos BETWEEN 5 AND 15"

CASUALTY_MAKE_BAND_ASKED_SQL = """
SELECT * FROM (
  SELECT VEH_MAKE_ID, total_sum,
         row_number() OVER (ORDER BY total_sum DESC, VEH_MAKE_ID ASC) AS pos
  FROM (SELECT VEH_MAKE_ID,
               CAST(sum(coalesce(TOT_INJRY_CNT, 0) + coalesce(DEATH_CNT, 0)) AS BIGINT) AS total_sum
        FROM crash_unit
        WHERE VEH_MAKE_ID IS NOT NULL AND VEH_MAKE_ID NOT IN ('NA', 'UNKNOWN')
        GROUP BY VEH_MAKE_ID))
WHERE pos BETWEEN 5 AND 15
"""

unit_casualties_job = on_extracts(unit_casualties, "crash_unit")
make_casualty_ranking_job = on_extracts(make_casualty_ranking, "crash_unit")
casualty_make_band_job = on_extracts(casualty_make_band, "crash_unit")
casualty_make_band_asked_job = on_extracts(casualty_make_band_asked, "crash_unit")
