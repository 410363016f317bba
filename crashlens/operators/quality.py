"""Data-quality operators: exact repeats, key conflicts, placeholder profiles, latest versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens import schemas as S
from crashlens.functions.predicates import count_where
from crashlens.workspace import written

# Up to so many hashes or keys are sent to every executor; more are joined by a shuffle.
SENT_HASHES = 2_000_000


def _stored_keys(keys: DataFrame, purpose: str) -> DataFrame:
    """Keys stored once, to be sent to every executor unless they are too many."""
    stored = written(keys, purpose)
    return F.broadcast(stored) if stored.count() <= SENT_HASHES else stored


def split_repeats(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The rows whose values in ``columns`` occur once, and the rows that share theirs (NULLs equal).

    Finds the repeated values by counting 64-bit hashes, so wide rows are neither held in memory
    nor moved to tell that nothing repeats them. Two values with one hash put their rows among
    those that share, never the other way; what follows has to compare the values themselves.
    The repeated hashes are stored once, so this runs a job.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*columns))
    repeated = _stored_keys(hashed.groupBy("_hash").count().where("count > 1").select("_hash"), "repeated_hashes")
    single, shared = (hashed.join(repeated, "_hash", how).drop("_hash") for how in ("left_anti", "left_semi"))
    return single, shared


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once (NULLs equal); only rows that may have a repeat are moved and compared."""
    single, shared = split_repeats(df, df.columns)
    return single.unionByName(shared.distinct())


def orphan_rows(df: DataFrame, parents: DataFrame, key: Sequence[str]) -> DataFrame:
    """The rows whose ``key`` no row of ``parents`` has; a key with a NULL has no parent.

    Only keys are shuffled to find those without a parent, which are stored once; this runs a job.
    """
    orphaned = df.select(*key).distinct().join(parents.select(*key).distinct(), list(key), "left_anti")
    named = _stored_keys(orphaned.select(*(F.col(k).alias(f"_orphaned_{k}") for k in key)), "orphaned_keys")
    return df.join(named, [F.col(k).eqNullSafe(F.col(f"_orphaned_{k}")) for k in key], "left_semi")


def counted_rows(df: DataFrame) -> DataFrame:
    """Each distinct row (NULLs equal) with its number of ``_copies``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))


def repeated_rows(df: DataFrame, copies_col: str = "extra_copies") -> DataFrame:
    """Each row that occurs more than once (NULLs equal), once, with its number of extra copies."""
    repeated = counted_rows(df).where(F.col("_copies") > 1)
    return repeated.select(*df.columns, (F.col("_copies") - 1).alias(copies_col))


def conflicting_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Distinct rows of the keys that have more than one distinct row."""
    versions = F.count(F.lit(1)).over(Window.partitionBy(*key))
    return counted_rows(df).withColumn("_versions", versions).where(F.col("_versions") > 1).select(*df.columns)


def placeholder_profile(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Per text column: rows, NULLs, ``NA``, unknown, not-applicable and blank values.

    One pass over the table computes every column's counts; the single wide row is then
    turned into one row per column.
    """

    def counts(c: Column) -> list[Column]:
        return [
            count_where(c.isNull()),
            count_where(c.isin(*S.NA_SPELLINGS)),
            count_where(c.isin(*S.UNKNOWN_SPELLINGS)),
            count_where(c.isin(*S.NOT_APPLICABLE_SPELLINGS)),
            count_where(c.isNotNull() & (F.length(F.trim(c)) == 0)),
        ]

    names = ["null_rows", "na_rows", "unknown_rows", "not_applicable_rows", "blank_rows"]
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(columns):
        aggs += [expr.alias(f"_{i}_{n}") for n, expr in zip(names, counts(F.col(c)))]
    wide = df.agg(*aggs)
    per_column = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.col("rows").alias("rows"),
            *[F.col(f"_{i}_{n}").alias(n) for n in names],
        )
        for i, c in enumerate(columns)
    ]
    return wide.select(F.inline(F.array(*per_column)))


def latest_versions(df: DataFrame, key: Sequence[str], order: str, count_col: str = "reports") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` value, and the key's row count.

    The only row of a key is its current one as it stands. Of the others, ``max_by`` is
    aggregated partially on each task, so a key with very many rows never gathers them in one
    place. A key without any ``order`` value has no current row and gives NULLs.
    """
    single, shared = split_repeats(df, key)
    values = F.struct(*[F.col(c) for c in df.columns if c != order])
    only = single.select(
        F.when(F.col(order).isNotNull(), values).alias("_current"), F.lit(1).cast("long").alias(count_col)
    )
    latest = shared.groupBy(*key).agg(
        F.max_by(values, F.col(order)).alias("_current"), F.count(F.lit(1)).alias(count_col)
    )
    return only.unionByName(latest.select("_current", count_col)).select("_current.*", count_col)
