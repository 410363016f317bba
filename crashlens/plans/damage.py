"""Vehicle damage levels, insurance and property damage.

The original job keeps crashes that have a property record mentioning ``NO DAMAGE`` and an
insured unit damaged above level 4 (``severe_insured_crashes``). It therefore misses crashes
without any property record and accepts crashes that also have real damage. The question —
no damaged property, insured, damage above 4 — is ``severe_insured_undamaged_crashes``.
Levels are parsed from the two damage-scale texts by :func:`crashlens.functions.damage.damage_level`,
which yields NULL for malformed text instead of failing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.damage import damage_level, is_severe
from crashlens.functions.predicates import is_insured, is_real_damage, mentions_no_damage
from crashlens.plans.jobs import on_extracts

SCALE_1 = "VEH_DMAG_SCL_1_ID"
SCALE_2 = "VEH_DMAG_SCL_2_ID"


def unit_damage_levels(unit: DataFrame) -> DataFrame:
    """Each unit row with the levels parsed from both damage scales and its responsibility type."""
    return unit.select(
        "CRASH_ID",
        "UNIT_NBR",
        "FIN_RESP_TYPE_ID",
        damage_level(SCALE_1).alias("level_1"),
        damage_level(SCALE_2).alias("level_2"),
    )


def damage_level_distribution(unit: DataFrame) -> DataFrame:
    """Unit rows per (scale, level); unparsable or missing text is the NULL level.

    Rows are first counted per pair of levels, which collapses the table to a handful of
    rows before the two scales are split apart.
    """
    pairs = unit_damage_levels(unit).groupBy("level_1", "level_2").agg(F.count(F.lit(1)).alias("_n"))
    stacked = pairs.select(
        F.inline(
            F.array(
                F.struct(F.lit(1).alias("scale"), F.col("level_1").alias("level"), F.col("_n").alias("_n")),
                F.struct(F.lit(2).alias("scale"), F.col("level_2").alias("level"), F.col("_n").alias("_n")),
            )
        )
    )
    return stacked.groupBy("scale", "level").agg(F.sum("_n").cast("long").alias("units"))


def severe_insured_units(unit: DataFrame) -> DataFrame:
    """Unit rows with an insurance-type responsibility and a level above 4 on either scale."""
    levels = unit_damage_levels(unit)
    return levels.where(is_insured() & (is_severe("level_1") | is_severe("level_2")))


def crashes_with_no_damage_record(damage: DataFrame) -> DataFrame:
    """Distinct crashes that have a property record mentioning ``NO DAMAGE``."""
    return damage.where(mentions_no_damage()).select("CRASH_ID").distinct()


def _severe_insured_crash_ids(unit: DataFrame) -> DataFrame:
    return severe_insured_units(unit).select("CRASH_ID").distinct()


def severe_insured_crashes(unit: DataFrame, damage: DataFrame) -> DataFrame:
    """One row: crashes with a ``NO DAMAGE`` property record and a severely damaged insured unit."""
    matched = _severe_insured_crash_ids(unit).join(crashes_with_no_damage_record(damage), "CRASH_ID")
    return matched.agg(F.count(F.lit(1)).alias("total"))


def severe_insured_undamaged_crashes(unit: DataFrame, damage: DataFrame) -> DataFrame:
    """One row: crashes with a severely damaged insured unit and no record of real property damage."""
    damaged = damage.where(is_real_damage()).select("CRASH_ID").distinct()
    kept = _severe_insured_crash_ids(unit).join(damaged, "CRASH_ID", "left_anti")
    return kept.agg(F.count(F.lit(1)).alias("total"))


def damage_level_sql(column: str) -> str:
    """The level rule of :func:`damage_level` in DuckDB SQL."""
    word = f"split_part({column}, ' ', 2)"
    return (
        f"CASE WHEN starts_with({column}, 'DAMAGED') AND regexp_full_match({word}, '[+-]?[0-9]+') "
        f"THEN TRY_CAST({word} AS INTEGER) END"
    )


UNIT_DAMAGE_LEVELS_SQL = f"""
SELECT CRASH_ID, UNIT_NBR, FIN_RESP_TYPE_ID,
       {damage_level_sql('VEH_DMAG_SCL_1_ID')} AS level_1,
       {damage_level_sql('VEH_DMAG_SCL_2_ID')} AS level_2
FROM crash_unit
"""

DAMAGE_LEVEL_DISTRIBUTION_SQL = f"""
SELECT 1 AS scale, level_1 AS level, count(*) AS units FROM ({UNIT_DAMAGE_LEVELS_SQL}) GROUP BY level_1
UNION ALL
SELECT 2 AS scale, level_2 AS level, count(*) AS units FROM ({UNIT_DAMAGE_LEVELS_SQL}) GROUP BY level_2
"""

SEVERE_INSURED_UNITS_SQL = f"""
SELECT * FROM ({UNIT_DAMAGE_LEVELS_SQL})
WHERE FIN_RESP_TYPE_ID IN ('PROOF OF LIABILITY INSURANCE', 'LIABILITY INSURANCE POLICY', 'INSURANCE BINDER')
  AND (level_1 > 4 OR level_2 > 4)
"""

CRASHES_WITH_NO_DAMAGE_RECORD_SQL = """
SELECT DISTINCT CRASH_ID FROM crash_damage WHERE DAMAGED_PROPERTY LIKE '%NO DAMAGE%'
"""

SEVERE_INSURED_CRASHES_SQL = f"""
SELECT count(DISTINCT s.CRASH_ID) AS total FROM ({SEVERE_INSURED_UNITS_SQL}) s
WHERE s.CRASH_ID IN (SELECT CRASH_ID FROM crash_damage WHERE DAMAGED_PROPERTY LIKE '%NO DAMAGE%')
"""

SEVERE_INSURED_UNDAMAGED_CRASHES_SQL = f"""
SELECT count(DISTINCT s.CRASH_ID) AS total FROM ({SEVERE_INSURED_UNITS_SQL}) s
WHERE NOT EXISTS (SELECT 1 FROM crash_damage d WHERE d.CRASH_ID = s.CRASH_ID
                  AND d.DAMAGED_PROPERTY IS NOT NULL AND d.DAMAGED_PROPERTY NOT LIKE '%NO DAMAGE%')
"""

unit_damage_levels_job = on_extracts(unit_damage_levels, "crash_unit")
damage_level_distribution_job = on_extracts(damage_level_distribution, "crash_unit")
severe_insured_units_job = on_extracts(severe_insured_units, "crash_unit")
crashes_with_no_damage_record_job = on_extracts(crashes_with_no_damage_record, "crash_damage")
severe_insured_crashes_job = on_extracts(severe_insured_crashes, "crash_unit", "crash_damage")
severe_insured_undamaged_crashes_job = on_extracts(severe_insured_undamaged_crashes, "crash_unit", "crash_damage")
