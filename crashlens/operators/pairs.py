"""Counting join matches without building them.

Several analyses count the rows of a many-to-many join: every unit of a crash paired with
every person of it. A pile-up crash, or a block of repeated rows, turns that join into a
quadratic number of output rows. These operators count the same pairs exactly by first
collapsing each side to one row per join key and grouping value (a map-side partial
aggregation, so repeated rows shrink before any shuffle), then joining the counts and
summing their products. Work and shuffle volume grow with the number of distinct keys,
not with the number of pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keyed_counts(df: DataFrame, keys: Sequence[str], by: Sequence[str] = (), name: str = "_rows") -> DataFrame:
    """Rows per join key and grouping value."""
    return df.groupBy(*keys, *by).agg(F.count(F.lit(1)).alias(name))


def count_pairs(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_by: Sequence[str] = (),
    right_by: Sequence[str] = (),
    name: str = "pairs",
) -> DataFrame:
    """Number of (left row, right row) pairs with equal ``on`` keys, per ``left_by`` + ``right_by``.

    Equals ``left.join(right, on).groupBy(*left_by, *right_by).count()`` with NULL keys never
    matching, but never materializes a pair. With no grouping columns the result is one row,
    0 when nothing matches.
    """
    lc = keyed_counts(left, on, left_by, "_left_rows")
    rc = keyed_counts(right, on, right_by, "_right_rows")
    product = F.col("_left_rows") * F.col("_right_rows")
    joined = lc.join(rc, list(on))
    group = [*left_by, *right_by]
    if not group:
        return joined.agg(F.coalesce(F.sum(product), F.lit(0)).cast("long").alias(name))
    return joined.groupBy(*group).agg(F.sum(product).cast("long").alias(name))


def weighted_sum(weight: str, value: Column | None = None) -> Column:
    """Sum of ``weight`` times ``value`` (1 when absent) over a group."""
    term = F.col(weight) if value is None else F.col(weight) * value
    return F.coalesce(F.sum(term), F.lit(0)).cast("long")
