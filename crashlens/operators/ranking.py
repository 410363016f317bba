"""Ranking operators: top-k, position bands, per-group winners, dense frequency ranks.

Three tie rules coexist in the analyses and are not interchangeable:

* exact positions (``top_k``, ``rank_band``, ``positions``): one row per position, ties broken
  by the given order, so results are repeatable;
* every group winner (``top_per_group``): all rows equal to their group's maximum;
* dense ranks (``dense_rank_desc``, ``top_k_with_ties``): all keys among the k largest
  distinct values, so "top 5" can hold more than five keys.

Global orderings run over *aggregated* rows (one per make, state, colour, ...), never over
fact rows. Such a window has no partition key and runs in one task; its input is bounded by
the number of distinct values of a categorical column, not by the data volume. Top-k with a
fixed k uses ``orderBy().limit(k)``, which Spark executes as a distributed partial top-k.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``; fewer if ``df`` is smaller."""
    return df.orderBy(*order).limit(k)


def positions(df: DataFrame, order: Sequence[Column], pos_col: str = "pos") -> DataFrame:
    """Every row of an aggregated ``df`` with its 1-based position in ``order``."""
    return df.withColumn(pos_col, F.row_number().over(Window.orderBy(*order)).cast("long"))


def rank_band(df: DataFrame, order: Sequence[Column], lo: int, hi: int, pos_col: str = "pos") -> DataFrame:
    """Rows in positions ``lo`` to ``hi`` inclusive (1-based) of ``order``, with their position.

    The upper bound lets Spark cut each partition to its first ``hi`` rows before the single
    ordered task, so only ``hi`` rows per partition travel.
    """
    ranked = positions(df, order, pos_col)
    return ranked.where(F.col(pos_col) <= hi).where(F.col(pos_col) >= lo)


def dense_rank_desc(df: DataFrame, measure: str, rank_col: str) -> DataFrame:
    """Add the dense rank of ``measure``, largest first, over all rows of an aggregated ``df``."""
    return df.withColumn(rank_col, F.dense_rank().over(Window.orderBy(F.desc(measure))).cast("int"))


def top_k_with_ties(df: DataFrame, measure: str, k: int, rank_col: str = "_rank") -> DataFrame:
    """Rows whose ``measure`` is among the ``k`` largest distinct values (dense rank <= k)."""
    ranked = dense_rank_desc(df, measure, rank_col)
    return ranked.where(F.col(rank_col) <= k)


def with_group_max(df: DataFrame, group: Sequence[str], measure: str, max_col: str) -> DataFrame:
    """Add the largest ``measure`` of each row's group."""
    return df.withColumn(max_col, F.max(measure).over(Window.partitionBy(*group)))


def top_per_group(df: DataFrame, group: Sequence[str], measure: str) -> DataFrame:
    """Rows whose ``measure`` equals the largest of their group; ties all stay."""
    marker = "_group_top"
    return with_group_max(df, group, measure, marker).where(F.col(measure) == F.col(marker)).drop(marker)


def frequency_rank(df: DataFrame, column: str, count_col: str = "n", rank_col: str = "rank") -> DataFrame:
    """One row per distinct value of ``column`` with its row count and dense frequency rank.

    NULL is a value of its own whose count is 0, as ``count(column)`` gives it, so it ranks
    after every present value. Placeholders rank like any other value.
    """
    counts = df.groupBy(column).agg(F.count(column).alias(count_col))
    return dense_rank_desc(counts, count_col, rank_col)


def keep_values(df: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``column`` is among the ``column`` values of ``values``; NULL matches NULL.

    A null-safe semi join at every size. ``values`` is normally a small aggregated table, which
    Spark then broadcasts by its measured size.
    """
    tag = "_kept_value"
    kept = values.select(F.col(column).alias(tag))
    return df.join(kept, df[column].eqNullSafe(kept[tag]), "left_semi")


def filter_by_frequency_rank(
    df: DataFrame,
    column: str,
    rank_condition: Callable[[Column], Column],
    ranked_on: DataFrame | None = None,
) -> DataFrame:
    """Rows of ``df`` whose ``column`` value has a dense frequency rank meeting ``rank_condition``.

    Ranks come from ``ranked_on`` (default ``df`` itself) via :func:`frequency_rank`, computed
    on one row per distinct value; the chosen values then filter the fact rows through
    :func:`keep_values`. Fact rows are never sorted or moved to one task.
    """
    ranked = frequency_rank(ranked_on if ranked_on is not None else df, column, "_n", "_rank")
    return keep_values(df, column, ranked.where(rank_condition(F.col("_rank"))))
