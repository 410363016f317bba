"""Per-crash, per-make and unit-person views that combine the analyses.

``crash_summary`` gives one row per crash with its rows in all four extracts, casualties and
whether a speed charge was filed; it is computed from one union of narrow per-row
contributions and a single aggregation, so each extract is scanned once and shuffled once.
The same contributions drive the incrementally maintained summary in
:mod:`crashlens.streaming.summary`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.casualties import casualties_or_zero
from crashlens.functions.damage import damage_level, is_severe
from crashlens.functions.predicates import count_where, died, is_insured, is_speed_charge, is_two_wheeler
from crashlens.operators.pairs import keyed_counts
from crashlens.plans.damage import SEVERE_INSURED_UNITS_SQL, severe_insured_crashes, severe_insured_undamaged_crashes
from crashlens.plans.fatalities import male_fatality_crashes, male_fatality_rows
from crashlens.plans.jobs import on_extracts
from crashlens.plans.two_wheelers import two_wheeler_units, unit_person_pairs
from crashlens.schemas import UNIT_KEY
from crashlens.sources.extracts import load_extracts
from crashlens.workspace import new_work_dir

SUMMARY_COUNTS = ("unit_rows", "person_rows", "charge_rows", "damage_rows", "unit_deaths", "person_deaths", "injuries")


def _contribution(df: DataFrame, **values) -> DataFrame:
    zero = F.lit(0).cast("long")
    cols = [F.col("CRASH_ID")]
    cols += [(values[name] if name in values else zero).cast("long").alias(name) for name in SUMMARY_COUNTS]
    cols.append((values.get("speeding", F.lit(False))).alias("speeding"))
    return df.select(*cols)


def crash_contributions(unit: DataFrame, person: DataFrame, charge: DataFrame, damage: DataFrame) -> DataFrame:
    """One narrow row per extract row saying what it adds to its crash's summary."""
    one = F.lit(1)
    return (
        _contribution(unit, unit_rows=one, unit_deaths=F.col("DEATH_CNT"), injuries=F.col("TOT_INJRY_CNT"))
        .unionByName(_contribution(person, person_rows=one, person_deaths=died().cast("long")))
        .unionByName(
            _contribution(charge, charge_rows=one, speeding=F.coalesce(is_speed_charge(), F.lit(False)))
        )
        .unionByName(_contribution(damage, damage_rows=one))
    )


def summarize_contributions(contributions: DataFrame) -> DataFrame:
    """Fold contribution rows into one summary row per crash (``max`` of a flag is its OR).

    Works on batch and streaming DataFrames alike.
    """
    return contributions.groupBy("CRASH_ID").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name) for name in SUMMARY_COUNTS],
        F.max("speeding").alias("speeding"),
    )


def crash_summary(unit: DataFrame, person: DataFrame, charge: DataFrame, damage: DataFrame) -> DataFrame:
    """One row per crash found in any extract: rows per table, deaths, injuries, speeding flag."""
    return summarize_contributions(crash_contributions(unit, person, charge, damage))


def crash_summary_table(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """One row per crash with its rows per extract, deaths, injuries and speeding flag, stored as a table.

    Without ``output_path`` the table goes to a fresh folder under the checkpoint root.
    """
    x = load_extracts(spark, data_dir)
    path = output_path or new_work_dir(spark, "crash_summary")
    crash_summary(x.unit, x.person, x.charge, x.damage).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def make_profile(unit: DataFrame, charge: DataFrame) -> DataFrame:
    """Per make (NULL a group): units, casualties, two-wheelers, severe insured units, speed charges.

    Speed charges are counted per unit key first, so each unit row meets at most one row.
    """
    speed = keyed_counts(charge.where(is_speed_charge()), UNIT_KEY, name="_speed")
    severe = is_insured() & (
        is_severe(damage_level("VEH_DMAG_SCL_1_ID")) | is_severe(damage_level("VEH_DMAG_SCL_2_ID"))
    )
    rows = unit.select(
        *UNIT_KEY,
        "VEH_MAKE_ID",
        casualties_or_zero().alias("_casualties"),
        is_two_wheeler().alias("_two_wheeler"),
        severe.alias("_severe"),
    )
    return (
        rows.join(speed, list(UNIT_KEY), "left")
        .groupBy("VEH_MAKE_ID")
        .agg(
            F.count(F.lit(1)).alias("units"),
            F.sum("_casualties").cast("long").alias("casualties"),
            count_where(F.col("_two_wheeler")).alias("two_wheelers"),
            count_where(F.col("_severe")).alias("severe_insured"),
            F.coalesce(F.sum("_speed"), F.lit(0)).cast("long").alias("speed_charges"),
        )
    )


def unit_person_match(unit: DataFrame, person: DataFrame) -> DataFrame:
    """Each unit row joined to the person rows of the same unit; repeats multiply."""
    units = unit.select(*UNIT_KEY, "VEH_BODY_STYL_ID", "VEH_MAKE_ID")
    persons = person.select(*UNIT_KEY, "PRSN_NBR", "PRSN_GNDR_ID", "PRSN_ETHNICITY_ID", "DRVR_LIC_STATE_ID")
    return units.join(persons, list(UNIT_KEY)).select(
        "CRASH_ID",
        "UNIT_NBR",
        "PRSN_NBR",
        "VEH_BODY_STYL_ID",
        "VEH_MAKE_ID",
        "PRSN_GNDR_ID",
        "PRSN_ETHNICITY_ID",
        "DRVR_LIC_STATE_ID",
    )


def units_without_person(unit: DataFrame, person: DataFrame) -> DataFrame:
    """Unit rows that no person row refers to (by crash and unit number)."""
    person_units = person.select(*UNIT_KEY).distinct()
    return unit.select(*UNIT_KEY, "UNIT_DESC_ID", "VEH_BODY_STYL_ID").join(person_units, list(UNIT_KEY), "left_anti")


def _scalar_row(analysis: str, result: DataFrame, value: str, side: str) -> DataFrame:
    other = "asked" if side == "written" else "written"
    return result.select(
        F.lit(analysis).alias("analysis"),
        F.col(value).cast("long").alias(side),
        F.lit(None).cast("long").alias(other),
    )


def written_vs_asked_scalars(unit: DataFrame, person: DataFrame, damage: DataFrame) -> DataFrame:
    """The written and asked answers of the three single-number analyses, side by side."""
    rows = [
        _scalar_row("fatal_males", male_fatality_rows(person), "total_number_crashes", "written"),
        _scalar_row("fatal_males", male_fatality_crashes(person), "total_number_crashes", "asked"),
        _scalar_row("two_wheelers", unit_person_pairs(unit, person), "total", "written"),
        _scalar_row("two_wheelers", two_wheeler_units(unit), "total", "asked"),
        _scalar_row("severe_insured", severe_insured_crashes(unit, damage), "total", "written"),
        _scalar_row("severe_insured", severe_insured_undamaged_crashes(unit, damage), "total", "asked"),
    ]
    union = rows[0]
    for r in rows[1:]:
        union = union.unionByName(r)
    return union.groupBy("analysis").agg(F.max("written").alias("written"), F.max("asked").alias("asked"))


CRASH_SUMMARY_SQL = """
WITH ids AS (SELECT CRASH_ID FROM crash_unit UNION SELECT CRASH_ID FROM crash_person
             UNION SELECT CRASH_ID FROM crash_charge UNION SELECT CRASH_ID FROM crash_damage),
u AS (SELECT CRASH_ID, count(*) AS n, sum(DEATH_CNT) AS deaths, sum(TOT_INJRY_CNT) AS inj
      FROM crash_unit GROUP BY CRASH_ID),
p AS (SELECT CRASH_ID, count(*) AS n, count(*) FILTER (WHERE DEATH_CNT > 0) AS deaths
      FROM crash_person GROUP BY CRASH_ID),
c AS (SELECT CRASH_ID, count(*) AS n, bool_or(coalesce(CHARGE LIKE '%PEED%', false)) AS speeding
      FROM crash_charge GROUP BY CRASH_ID),
d AS (SELECT CRASH_ID, count(*) AS n FROM crash_damage GROUP BY CRASH_ID)
SELECT ids.CRASH_ID,
       coalesce(u.n, 0) AS unit_rows, coalesce(p.n, 0) AS person_rows,
       coalesce(c.n, 0) AS charge_rows, coalesce(d.n, 0) AS damage_rows,
       CAST(coalesce(u.deaths, 0) AS BIGINT) AS unit_deaths, coalesce(p.deaths, 0) AS person_deaths,
       CAST(coalesce(u.inj, 0) AS BIGINT) AS injuries, coalesce(c.speeding, false) AS speeding
FROM ids LEFT JOIN u USING (CRASH_ID) LEFT JOIN p USING (CRASH_ID)
LEFT JOIN c USING (CRASH_ID) LEFT JOIN d USING (CRASH_ID)
"""

MAKE_PROFILE_SQL = """
WITH s AS (SELECT CRASH_ID, UNIT_NBR, count(*) AS n FROM crash_charge WHERE CHARGE LIKE '%PEED%' GROUP BY ALL),
l AS (SELECT u.*,
        CASE WHEN starts_with(VEH_DMAG_SCL_1_ID, 'DAMAGED')
              AND regexp_full_match(split_part(VEH_DMAG_SCL_1_ID, ' ', 2), '[+-]?[0-9]+')
             THEN TRY_CAST(split_part(VEH_DMAG_SCL_1_ID, ' ', 2) AS INTEGER) END AS l1,
        CASE WHEN starts_with(VEH_DMAG_SCL_2_ID, 'DAMAGED')
              AND regexp_full_match(split_part(VEH_DMAG_SCL_2_ID, ' ', 2), '[+-]?[0-9]+')
             THEN TRY_CAST(split_part(VEH_DMAG_SCL_2_ID, ' ', 2) AS INTEGER) END AS l2
      FROM crash_unit u)
SELECT l.VEH_MAKE_ID, count(*) AS units,
       CAST(sum(coalesce(l.TOT_INJRY_CNT, 0) + coalesce(l.DEATH_CNT, 0)) AS BIGINT) AS casualties,
       count(*) FILTER (WHERE l.VEH_BODY_STYL_ID IN ('MOTORCYCLE', 'POLICE MOTORCYCLE')) AS two_wheelers,
       count(*) FILTER (WHERE l.FIN_RESP_TYPE_ID IN
           ('PROOF OF LIABILITY INSURANCE', 'LIABILITY INSURANCE POLICY', 'INSURANCE BINDER')
           AND (l.l1 > 4 OR l.l2 > 4)) AS severe_insured,
       CAST(coalesce(sum(s.n), 0) AS BIGINT) AS speed_charges
FROM l LEFT JOIN s ON l.CRASH_ID = s.CRASH_ID AND l.UNIT_NBR = s.UNIT_NBR
GROUP BY l.VEH_MAKE_ID
"""

UNIT_PERSON_MATCH_SQL = """
SELECT u.CRASH_ID, u.UNIT_NBR, p.PRSN_NBR, u.VEH_BODY_STYL_ID, u.VEH_MAKE_ID,
       p.PRSN_GNDR_ID, p.PRSN_ETHNICITY_ID, p.DRVR_LIC_STATE_ID
FROM crash_unit u JOIN crash_person p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
"""

UNITS_WITHOUT_PERSON_SQL = """
SELECT u.CRASH_ID, u.UNIT_NBR, u.UNIT_DESC_ID, u.VEH_BODY_STYL_ID FROM crash_unit u
WHERE NOT EXISTS (SELECT 1 FROM crash_person p WHERE p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR)
"""

WRITTEN_VS_ASKED_SCALARS_SQL = """
SELECT 'fatal_males' AS analysis,
  (SELECT count(*) FROM crash_person WHERE DEATH_CNT > 0 AND PRSN_GNDR_ID = 'MALE') AS written,
  (SELECT count(DISTINCT CRASH_ID) FROM crash_person WHERE DEATH_CNT > 0 AND PRSN_GNDR_ID = 'MALE') AS asked
UNION ALL
SELECT 'two_wheelers',
  (SELECT CAST(coalesce(sum(u.n * p.n), 0) AS BIGINT)
   FROM (SELECT CRASH_ID, count(*) AS n FROM crash_unit GROUP BY CRASH_ID) u
   JOIN (SELECT CRASH_ID, count(*) AS n FROM crash_person GROUP BY CRASH_ID) p USING (CRASH_ID)),
  (SELECT count(*) FROM crash_unit WHERE VEH_BODY_STYL_ID IN ('MOTORCYCLE', 'POLICE MOTORCYCLE'))
UNION ALL
SELECT 'severe_insured',
  (SELECT count(DISTINCT s.CRASH_ID) FROM ({sev}) s
   WHERE s.CRASH_ID IN (SELECT CRASH_ID FROM crash_damage WHERE DAMAGED_PROPERTY LIKE '%NO DAMAGE%')),
  (SELECT count(DISTINCT s.CRASH_ID) FROM ({sev}) s
   WHERE NOT EXISTS (SELECT 1 FROM crash_damage d WHERE d.CRASH_ID = s.CRASH_ID
     AND d.DAMAGED_PROPERTY IS NOT NULL AND d.DAMAGED_PROPERTY NOT LIKE '%NO DAMAGE%'))
""".format(sev=SEVERE_INSURED_UNITS_SQL)

make_profile_job = on_extracts(make_profile, "crash_unit", "crash_charge")
unit_person_match_job = on_extracts(unit_person_match, "crash_unit", "crash_person")
units_without_person_job = on_extracts(units_without_person, "crash_unit", "crash_person")
written_vs_asked_scalars_job = on_extracts(written_vs_asked_scalars, "crash_unit", "crash_person", "crash_damage")
