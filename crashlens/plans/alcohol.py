"""Alcohol and driver ZIP codes.

The original job pairs every car unit of a crash with every alcohol-positive person of the
same crash, whether or not the person was in that car, and ranks driver ZIPs by the number
of such pairs (``alcohol_zip_pairs_top5``, full table ``alcohol_zip_pair_counts``). The
question asks for crashes of cars whose own driver tested positive:
``alcohol_zip_crashes_top5`` joins units to their own persons and counts distinct crashes.
ZIPs are text taken as given: leading zeros, blanks and odd values are kept, NULL is left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.predicates import count_where, is_alcohol_positive, is_alcohol_tested, is_car
from crashlens.operators.pairs import count_pairs
from crashlens.operators.ranking import top_k
from crashlens.plans.jobs import on_extracts
from crashlens.schemas import UNIT_KEY

ZIP = "DRVR_ZIP"
TOP = 5


def _order() -> list:
    return [F.desc("total_crashes"), F.asc(ZIP)]


def _positive_with_zip(person: DataFrame) -> DataFrame:
    return person.where(is_alcohol_positive() & F.col(ZIP).isNotNull())


def alcohol_zip_pair_counts(unit: DataFrame, person: DataFrame) -> DataFrame:
    """Per driver ZIP: (car unit, alcohol-positive person) pairs that share a crash."""
    cars = unit.where(is_car())
    return count_pairs(cars, _positive_with_zip(person), ["CRASH_ID"], right_by=[ZIP], name="total_crashes")


def alcohol_zip_pairs_top5(unit: DataFrame, person: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` ZIPs with the most car / alcohol-positive pairs; ties by ZIP text."""
    return top_k(alcohol_zip_pair_counts(unit, person), k, _order())


def alcohol_zip_crash_counts(unit: DataFrame, person: DataFrame) -> DataFrame:
    """Per driver ZIP: distinct crashes of a car whose own driver tested alcohol-positive."""
    cars = unit.where(is_car()).select(*UNIT_KEY).distinct()
    drivers = _positive_with_zip(person).select(*UNIT_KEY, ZIP).distinct()
    return (
        drivers.join(cars, list(UNIT_KEY), "left_semi")
        .groupBy(ZIP)
        .agg(F.count_distinct("CRASH_ID").alias("total_crashes"))
    )


def alcohol_zip_crashes_top5(unit: DataFrame, person: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` ZIPs with the most such crashes; ties by ZIP text."""
    return top_k(alcohol_zip_crash_counts(unit, person), k, _order())


def zip_alcohol_share(person: DataFrame) -> DataFrame:
    """Per driver ZIP: alcohol tests taken, positive results and the positive share."""
    return (
        person.where(F.col(ZIP).isNotNull())
        .groupBy(ZIP)
        .agg(count_where(is_alcohol_tested()).alias("tested"), count_where(is_alcohol_positive()).alias("positive"))
        .withColumn(
            "share",
            F.when(F.col("tested") > 0, F.col("positive").cast("double") / F.col("tested").cast("double")),
        )
    )


_CARS = "('PASSENGER CAR, 4-DOOR', 'PASSENGER CAR, 2-DOOR', 'POLICE CAR/TRUCK')"

ALCOHOL_ZIP_PAIR_COUNTS_SQL = f"""
SELECT p.DRVR_ZIP, count(*) AS total_crashes
FROM crash_unit u JOIN crash_person p ON u.CRASH_ID = p.CRASH_ID
WHERE u.VEH_BODY_STYL_ID IN {_CARS} AND p.PRSN_ALC_RSLT_ID = 'Positive' AND p.DRVR_ZIP IS NOT NULL
GROUP BY p.DRVR_ZIP
"""

ALCOHOL_ZIP_PAIRS_TOP5_SQL = f"{ALCOHOL_ZIP_PAIR_COUNTS_SQL} ORDER BY total_crashes DESC, DRVR_ZIP ASC LIMIT 5"

ALCOHOL_ZIP_CRASH_COUNTS_SQL = f"""
SELECT p.DRVR_ZIP, count(DISTINCT p.CRASH_ID) AS total_crashes
FROM crash_unit u JOIN crash_person p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
WHERE u.VEH_BODY_STYL_ID IN {_CARS} AND p.PRSN_ALC_RSLT_ID = 'Positive' AND p.DRVR_ZIP IS NOT NULL
GROUP BY p.DRVR_ZIP
"""

ALCOHOL_ZIP_CRASHES_TOP5_SQL = f"{ALCOHOL_ZIP_CRASH_COUNTS_SQL} ORDER BY total_crashes DESC, DRVR_ZIP ASC LIMIT 5"

ZIP_ALCOHOL_SHARE_SQL = """
SELECT DRVR_ZIP,
       count(*) FILTER (WHERE PRSN_ALC_RSLT_ID IN ('Positive', 'Negative')) AS tested,
       count(*) FILTER (WHERE PRSN_ALC_RSLT_ID = 'Positive') AS positive,
       CASE WHEN count(*) FILTER (WHERE PRSN_ALC_RSLT_ID IN ('Positive', 'Negative')) > 0
            THEN CAST(count(*) FILTER (WHERE PRSN_ALC_RSLT_ID = 'Positive') AS DOUBLE)
               / count(*) FILTER (WHERE PRSN_ALC_RSLT_ID IN ('Positive', 'Negative')) END AS share
FROM crash_person WHERE DRVR_ZIP IS NOT NULL GROUP BY DRVR_ZIP
"""

alcohol_zip_pair_counts_job = on_extracts(alcohol_zip_pair_counts, "crash_unit", "crash_person")
alcohol_zip_pairs_top5_job = on_extracts(alcohol_zip_pairs_top5, "crash_unit", "crash_person")
alcohol_zip_crash_counts_job = on_extracts(alcohol_zip_crash_counts, "crash_unit", "crash_person")
alcohol_zip_crashes_top5_job = on_extracts(alcohol_zip_crashes_top5, "crash_unit", "crash_person")
zip_alcohol_share_job = on_extracts(zip_alcohol_share, "crash_person")
