"""Offences charged together against the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.plans.jobs import on_extracts
from crashlens.schemas import PERSON_KEY


def charge_pair_lift(charge: DataFrame) -> DataFrame:
    """Per pair of charge texts that some person has both of: persons with each and both, and the lift.

    The lift says how much more often the two meet than if persons got them independently.
    Repeated rows are dropped first, so only a person's different texts are paired.
    """
    texts = charge.where("CHARGE IS NOT NULL").select(*PERSON_KEY, "CHARGE").distinct()
    persons = texts.select(*PERSON_KEY).distinct().agg(F.count(F.lit(1))).scalar()
    other = texts.withColumnRenamed("CHARGE", "charge_b")
    pairs = (
        texts.withColumnRenamed("CHARGE", "charge_a")
        .join(other, list(PERSON_KEY))
        .where(F.col("charge_a") < F.col("charge_b"))
        .groupBy("charge_a", "charge_b")
        .agg(F.count(F.lit(1)).alias("persons_both"))
    )
    having = texts.groupBy("CHARGE").agg(F.count(F.lit(1)).alias("_persons"))
    counted = pairs.join(having.toDF("charge_a", "persons_a"), "charge_a").join(
        having.toDF("charge_b", "persons_b"), "charge_b"
    )
    lift = F.col("persons_both").cast("double") * persons / (F.col("persons_a").cast("double") * F.col("persons_b"))
    return counted.select("charge_a", "charge_b", "persons_a", "persons_b", "persons_both", lift.alias("lift"))


CHARGE_PAIR_LIFT_SQL = """
WITH texts AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR, CHARGE FROM crash_charge WHERE CHARGE IS NOT NULL),
having_text AS (SELECT CHARGE, count(*) AS persons FROM texts GROUP BY CHARGE),
pairs AS (
    SELECT a.CHARGE AS charge_a, b.CHARGE AS charge_b, count(*) AS persons_both
    FROM texts a JOIN texts b USING (CRASH_ID, UNIT_NBR, PRSN_NBR) WHERE a.CHARGE < b.CHARGE GROUP BY 1, 2
)
SELECT charge_a, charge_b, a.persons AS persons_a, b.persons AS persons_b, persons_both,
       persons_both * (SELECT count(DISTINCT (CRASH_ID, UNIT_NBR, PRSN_NBR)) FROM texts)
           / (a.persons * b.persons) AS lift
FROM pairs JOIN having_text a ON a.CHARGE = charge_a JOIN having_text b ON b.CHARGE = charge_b
"""

charge_pair_lift_job = on_extracts(charge_pair_lift, "crash_charge")
