"""Casualty arithmetic: injuries plus deaths of one row, in 64 bits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashlens.functions.predicates import col


def casualties_strict(injuries: str | Column = "TOT_INJRY_CNT", deaths: str | Column = "DEATH_CNT") -> Column:
    """Injuries plus deaths; NULL when either count is missing."""
    return col(injuries).cast("long") + col(deaths).cast("long")


def casualties_or_zero(injuries: str | Column = "TOT_INJRY_CNT", deaths: str | Column = "DEATH_CNT") -> Column:
    """Injuries plus deaths, each missing count taken as zero."""
    return F.coalesce(col(injuries).cast("long"), F.lit(0)) + F.coalesce(col(deaths).cast("long"), F.lit(0))
