"""Body styles: which makes, and which ethnic groups, lead each body style.

The original job is meant to find the top ethnic group per body style but never reads
ethnicity: it counts units per (body style, make), attaches each style's largest count,
keeps the winning makes and finally their distinct names. Each of its four outputs is a
function here (``body_style_make_counts`` to ``distinct_winning_makes``).
``top_ethnicity_per_body_style`` answers the question as asked by joining each unit to its
own persons, and ``body_style_profile`` summarizes casualties and insurance per style.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens import schemas as S
from crashlens.functions.casualties import casualties_or_zero
from crashlens.functions.predicates import count_where, is_insured, not_placeholder
from crashlens.operators.pairs import count_pairs
from crashlens.operators.ranking import top_per_group, with_group_max
from crashlens.plans.jobs import on_extracts
from crashlens.schemas import UNIT_KEY

STYLE = "VEH_BODY_STYL_ID"
MAKE = "VEH_MAKE_ID"
ETHNICITY = "PRSN_ETHNICITY_ID"


def body_style_make_counts(unit: DataFrame) -> DataFrame:
    """Unit rows per (body style, make); placeholder and NULL styles left out, NULL make a group."""
    return (
        unit.where(not_placeholder(STYLE, S.BODY_STYLE_PLACEHOLDERS))
        .groupBy(STYLE, MAKE)
        .agg(F.count(F.lit(1)).alias("total"))
    )


def body_style_make_top(unit: DataFrame) -> DataFrame:
    """The style-make counts, each with the largest count of its body style as ``top``."""
    return with_group_max(body_style_make_counts(unit), [STYLE], "total", "top")


def body_style_winning_makes(unit: DataFrame) -> DataFrame:
    """The leading make(s) of each body style, style dropped; ties and repeats stay."""
    top = body_style_make_top(unit)
    return top.where(F.col("total") == F.col("top")).select(MAKE)


def distinct_winning_makes(unit: DataFrame) -> DataFrame:
    """The distinct makes that lead at least one body style."""
    return body_style_winning_makes(unit).distinct()


def top_ethnicity_per_body_style(unit: DataFrame, person: DataFrame) -> DataFrame:
    """Per body style, the ethnic group(s) most frequent among the persons of its units.

    Units and persons are joined on crash and unit number; the joined rows are counted
    without being built (see :func:`crashlens.operators.pairs.count_pairs`).
    """
    totals = count_pairs(
        unit.where(not_placeholder(STYLE, S.BODY_STYLE_PLACEHOLDERS)),
        person.where(not_placeholder(ETHNICITY, S.ETHNICITY_PLACEHOLDERS)),
        UNIT_KEY,
        left_by=[STYLE],
        right_by=[ETHNICITY],
        name="total",
    )
    return top_per_group(totals, [STYLE], "total")


def body_style_profile(unit: DataFrame) -> DataFrame:
    """Per body style (NULL and placeholders are groups): units, casualties, deaths, insured units."""
    return unit.groupBy(STYLE).agg(
        F.count(F.lit(1)).alias("units"),
        F.sum(casualties_or_zero()).cast("long").alias("casualties"),
        F.sum(F.coalesce(F.col("DEATH_CNT").cast("long"), F.lit(0))).alias("deaths"),
        count_where(is_insured()).alias("insured"),
    )


_STYLE_MAKE_COUNTS = """
SELECT VEH_BODY_STYL_ID, VEH_MAKE_ID, count(*) AS total FROM crash_unit
WHERE VEH_BODY_STYL_ID IS NOT NULL AND VEH_BODY_STYL_ID NOT IN ('NA', 'UNKNOWN')
GROUP BY VEH_BODY_STYL_ID, VEH_MAKE_ID
"""

BODY_STYLE_MAKE_COUNTS_SQL = _STYLE_MAKE_COUNTS

_STYLE_MAKE_TOP = f"""
SELECT *, max(total) OVER (PARTITION BY VEH_BODY_STYL_ID) AS top FROM ({_STYLE_MAKE_COUNTS})
"""

BODY_STYLE_MAKE_TOP_SQL = _STYLE_MAKE_TOP

BODY_STYLE_WINNING_MAKES_SQL = f"SELECT VEH_MAKE_ID FROM ({_STYLE_MAKE_TOP}) WHERE total = top"

DISTINCT_WINNING_MAKES_SQL = f"SELECT DISTINCT VEH_MAKE_ID FROM ({_STYLE_MAKE_TOP}) WHERE total = top"

TOP_ETHNICITY_PER_BODY_STYLE_SQL = """
WITH t AS (
  SELECT u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID, count(*) AS total
  FROM crash_unit u JOIN crash_person p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
  WHERE u.VEH_BODY_STYL_ID IS NOT NULL AND u.VEH_BODY_STYL_ID NOT IN ('NA', 'UNKNOWN')
    AND p.PRSN_ETHNICITY_ID IS NOT NULL AND p.PRSN_ETHNICITY_ID NOT IN ('NA', 'UNKNOWN')
  GROUP BY ALL)
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID, total FROM (
  SELECT *, max(total) OVER (PARTITION BY VEH_BODY_STYL_ID) AS m FROM t) WHERE total = m
"""

BODY_STYLE_PROFILE_SQL = """
SELECT VEH_BODY_STYL_ID, count(*) AS units,
       CAST(sum(coalesce(TOT_INJRY_CNT, 0) + coalesce(DEATH_CNT, 0)) AS BIGINT) AS casualties,
       CAST(sum(coalesce(DEATH_CNT, 0)) AS BIGINT) AS deaths,
       count(*) FILTER (WHERE FIN_RESP_TYPE_ID IN
         ('PROOF OF LIABILITY INSURANCE', 'LIABILITY INSURANCE POLICY', 'INSURANCE BINDER')) AS insured
FROM crash_unit GROUP BY VEH_BODY_STYL_ID
"""

body_style_make_counts_job = on_extracts(body_style_make_counts, "crash_unit")
body_style_make_top_job = on_extracts(body_style_make_top, "crash_unit")
body_style_winning_makes_job = on_extracts(body_style_winning_makes, "crash_unit")
distinct_winning_makes_job = on_extracts(distinct_winning_makes, "crash_unit")
top_ethnicity_per_body_style_job = on_extracts(top_ethnicity_per_body_style, "crash_unit", "crash_person")
body_style_profile_job = on_extracts(body_style_profile, "crash_unit")
