"""Cheap approximate profiles of very large extracts.

These use Spark's mergeable sketches, so each task keeps a fixed-size summary and only the
summaries are shuffled: HyperLogLog++ for distinct counts, a frequent-items sketch for the
most common makes and a quantile summary for ages. Memory per group does not grow with the
data, and the error bounds hold at any scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.plans.jobs import on_extracts

# Relative standard error of the distinct-count sketches (HyperLogLog++ with 2^14 registers).
DISTINCT_RSD = 0.01
# Items tracked by the frequent-items sketch; the count error is at most a few rows per
# thousand of this many, i.e. well under 0.1% of all rows.
TOP_MAKES_TRACKED = 10_000
# Rank accuracy of the quantile summary: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_vehicles(unit: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per body style (NULL and placeholders are groups): estimated distinct non-NULL VINs."""
    return (
        unit.where(F.col("VIN").isNotNull())
        .groupBy("VEH_BODY_STYL_ID")
        .agg(F.approx_count_distinct("VIN", rsd).alias("approx_vins"))
    )


def approx_distinct_crashes_by_state(person: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per licence state (NULL and placeholders are groups): estimated distinct crashes."""
    return person.groupBy("DRVR_LIC_STATE_ID").agg(F.approx_count_distinct("CRASH_ID", rsd).alias("approx_crashes"))


def approx_top_makes(unit: DataFrame, k: int = 10, tracked: int = TOP_MAKES_TRACKED) -> DataFrame:
    """The ``k`` most frequent non-NULL makes with estimated unit counts, in bounded memory."""
    top = unit.where(F.col("VEH_MAKE_ID").isNotNull()).agg(
        F.call_function("approx_top_k", F.col("VEH_MAKE_ID"), F.lit(k), F.lit(tracked)).alias("_top")
    )
    return top.select(F.inline("_top")).select(
        F.col("item").alias("VEH_MAKE_ID"), F.col("count").cast("long").alias("approx_units")
    )


def approx_age_quantiles(person: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per gender value having ages: approximate 25th, 50th and 75th percentile age."""
    q = F.percentile_approx("PRSN_AGE", [0.25, 0.5, 0.75], accuracy)
    return (
        person.where(F.col("PRSN_AGE").isNotNull())
        .groupBy("PRSN_GNDR_ID")
        .agg(q.alias("_q"))
        .select(
            "PRSN_GNDR_ID",
            F.col("_q")[0].cast("int").alias("p25"),
            F.col("_q")[1].cast("int").alias("p50"),
            F.col("_q")[2].cast("int").alias("p75"),
        )
    )


approx_distinct_vehicles_job = on_extracts(approx_distinct_vehicles, "crash_unit")
approx_distinct_crashes_by_state_job = on_extracts(approx_distinct_crashes_by_state, "crash_person")
approx_top_makes_job = on_extracts(approx_top_makes, "crash_unit")
approx_age_quantiles_job = on_extracts(approx_age_quantiles, "crash_person")
