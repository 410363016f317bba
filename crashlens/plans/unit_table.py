"""The flat table of units behind questions about makes, states, colours and damage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.casualties import casualties_or_zero
from crashlens.functions.damage import damage_level
from crashlens.functions.predicates import is_alcohol_positive, is_insured, is_speed_charge
from crashlens.operators.quality import distinct_rows
from crashlens.plans.damage import damage_level_sql
from crashlens.plans.monthly import month_text
from crashlens.schemas import UNIT_KEY
from crashlens.sources.extracts import read_table
from crashlens.workspace import written


def current_drivers(report: DataFrame) -> DataFrame:
    """Per unit, the latest report on its lowest person number.

    Of reports that arrived in the same minute, the one with the highest id counts.
    """
    driver = F.struct(
        F.col("PRSN_GNDR_ID").alias("driver_gender"),
        F.col("PRSN_AGE").alias("driver_age"),
        F.col("DRVR_LIC_STATE_ID").alias("driver_state"),
        F.coalesce(is_alcohol_positive(), F.lit(False)).alias("alcohol_positive"),
    )
    latest = F.struct(-F.col("PRSN_NBR"), "REPORT_DATE", "REPORT_ID")
    return report.groupBy(*UNIT_KEY).agg(F.max_by(driver, latest).alias("_driver")).select(*UNIT_KEY, "_driver.*")


def unit_analysis_table(unit: DataFrame, event: DataFrame, report: DataFrame, charge: DataFrame) -> DataFrame:
    """Each distinct unit row with its crash month, current driver and numbers of charges.

    Persons and charges are reduced to one row per unit before they meet the units.
    """
    units = distinct_rows(unit).select(
        *UNIT_KEY,
        "VEH_MAKE_ID",
        "VEH_BODY_STYL_ID",
        "VEH_COLOR_ID",
        casualties_or_zero().alias("casualties"),
        F.coalesce(is_insured(), F.lit(False)).alias("insured"),
        F.greatest(damage_level("VEH_DMAG_SCL_1_ID"), damage_level("VEH_DMAG_SCL_2_ID")).alias("damage_level"),
    )
    charges = (
        distinct_rows(charge)
        .groupBy(*UNIT_KEY)
        .agg(F.count(F.lit(1)).alias("_charges"), F.count_if(is_speed_charge()).alias("_speeding"))
    )
    return (
        units.join(event.select("CRASH_ID", month_text("CRASH_DATE").alias("month")), "CRASH_ID", "left")
        .join(current_drivers(report), list(UNIT_KEY), "left")
        .join(charges, list(UNIT_KEY), "left")
        .select(
            *units.columns[:5],
            "month",
            *units.columns[5:],
            "driver_gender",
            "driver_age",
            "driver_state",
            "alcohol_positive",
            F.coalesce("_charges", F.lit(0)).alias("charges"),
            F.coalesce("_speeding", F.lit(0)).alias("speeding_charges"),
        )
    )


def unit_analysis_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the unit table from the extracts of a folder, store it and read it back."""
    tables = [read_table(spark, data_dir, t) for t in ("crash_unit", "crash_event", "crash_person_report", "crash_charge")]
    return written(unit_analysis_table(*tables), "unit_analysis_table")


UNIT_ANALYSIS_TABLE_SQL = f"""
WITH current_persons AS (
    SELECT * FROM crash_person_report
    QUALIFY row_number() OVER (
        PARTITION BY CRASH_ID, UNIT_NBR, PRSN_NBR ORDER BY REPORT_DATE DESC, REPORT_ID DESC) = 1
), drivers AS (
    SELECT * FROM current_persons
    QUALIFY row_number() OVER (PARTITION BY CRASH_ID, UNIT_NBR ORDER BY PRSN_NBR) = 1
), charges AS (
    SELECT CRASH_ID, UNIT_NBR, count(*) AS charges, count(*) FILTER (WHERE CHARGE LIKE '%PEED%') AS speeding
    FROM (SELECT DISTINCT * FROM crash_charge) GROUP BY ALL
)
SELECT u.CRASH_ID, u.UNIT_NBR, VEH_MAKE_ID, VEH_BODY_STYL_ID, VEH_COLOR_ID,
       strftime(CRASH_DATE, '%Y-%m') AS month,
       CAST(coalesce(u.TOT_INJRY_CNT, 0) AS BIGINT) + coalesce(u.DEATH_CNT, 0) AS casualties,
       coalesce(FIN_RESP_TYPE_ID IN
           ('PROOF OF LIABILITY INSURANCE', 'LIABILITY INSURANCE POLICY', 'INSURANCE BINDER'), false) AS insured,
       greatest({damage_level_sql('VEH_DMAG_SCL_1_ID')}, {damage_level_sql('VEH_DMAG_SCL_2_ID')}) AS damage_level,
       d.PRSN_GNDR_ID AS driver_gender, d.PRSN_AGE AS driver_age, d.DRVR_LIC_STATE_ID AS driver_state,
       CASE WHEN d.CRASH_ID IS NOT NULL THEN coalesce(d.PRSN_ALC_RSLT_ID = 'Positive', false) END AS alcohol_positive,
       coalesce(charges, 0) AS charges, coalesce(speeding, 0) AS speeding_charges
FROM (SELECT DISTINCT * FROM crash_unit) u
LEFT JOIN crash_event e ON e.CRASH_ID = u.CRASH_ID
LEFT JOIN drivers d ON d.CRASH_ID = u.CRASH_ID AND d.UNIT_NBR = u.UNIT_NBR
LEFT JOIN charges c ON c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR
"""
