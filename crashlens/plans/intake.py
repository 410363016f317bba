"""Intake of crash extract deliveries: load, de-duplicate, validate, merge amendments, profile.

These jobs prepare raw extracts for the analyses. They read by column name, never alter the
input, and write their results as Parquet tables under a folder the caller names (by default
a fresh folder under the session's shared checkpoint root). Each returns a small report
DataFrame read back from what it wrote, so the figures describe the stored tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.damage import damage_level
from crashlens.functions.predicates import is_five_digit_zip
from crashlens.operators.quality import (
    conflicting_keys,
    distinct_rows,
    latest_versions,
    orphan_rows,
    placeholder_profile,
    repeated_rows,
    split_repeats,
)
from crashlens.schemas import DAMAGED_PREFIX, PERSON_KEY, TABLE_NAMES, UNIT_KEY, string_columns
from crashlens.sources.extracts import (
    ARRIVAL,
    CrashExtracts,
    extract_path,
    load_extracts,
    read_extract,
    read_extract_with_arrival,
)
from crashlens.workspace import new_work_dir


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _row_count(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(path).agg(F.count(F.lit(1)).alias(name))


def load_crash_extracts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    fmt: str = "parquet",
    file_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load the four raw extracts by column name into typed Parquet tables under ``output_dir``.

    Required columns are picked by name and cast (a missing one fails the job with its name);
    extra columns are ignored; values and rows are kept as delivered. Reports rows written
    per table.
    """
    reports = []
    for table in TABLE_NAMES:
        target = f"{output_dir}/{table}"
        read_extract(spark, extract_path(data_dir, table, fmt, file_names), table, fmt).write.mode(
            "overwrite"
        ).parquet(target)
        reports.append(_row_count(spark, target, "rows").select(F.lit(table).alias("table_name"), "rows"))
    return _union_all(reports)


def crash_extract_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows written per extract when loading them by column name into typed tables."""
    return load_crash_extracts(spark, data_dir, new_work_dir(spark, "crash_extract_load"))


def dedup_crash_extracts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    fmt: str = "parquet",
    file_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write each extract with exact repeated rows removed; report rows before and after.

    Rows equal in every column (NULLs equal) are repeats; rows that differ anywhere, such as
    amended person reports, all stay. Only rows that may have a repeat are shuffled.
    """
    x = load_extracts(spark, data_dir, fmt, file_names)
    reports = []
    for table in TABLE_NAMES:
        target = f"{output_dir}/{table}"
        source = x.table(table)
        distinct_rows(source).write.mode("overwrite").parquet(target)
        rows_in = source.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(table).alias("table_name"), F.col("n").alias("rows_in"), F.lit(None).cast("long").alias("rows_out")
        )
        rows_out = _row_count(spark, target, "n").select(
            F.lit(table).alias("table_name"), F.lit(None).cast("long").alias("rows_in"), F.col("n").alias("rows_out")
        )
        reports += [rows_in, rows_out]
    return (
        _union_all(reports)
        .groupBy("table_name")
        .agg(F.max("rows_in").alias("rows_in"), F.max("rows_out").alias("rows_out"))
    )


def crash_extract_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after removing exact repeats, per extract, with the de-duplicated tables stored."""
    return dedup_crash_extracts(spark, data_dir, new_work_dir(spark, "crash_extract_dedup"))


def validation_rules(x: CrashExtracts) -> list[tuple[str, str, DataFrame]]:
    """The checks the analyses rely on, as (table, rule, offending rows).

    Repeats and conflicts are looked for among the rows that share their key, or all their
    values in the tables without one.
    """
    keys = {"crash_unit": UNIT_KEY, "crash_person": PERSON_KEY}
    shared = {t: split_repeats(x.table(t), keys.get(t, x.table(t).columns))[1] for t in TABLE_NAMES}
    bad_scale = F.lit(False)
    for scale in ("VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID"):
        bad_scale = bad_scale | (F.col(scale).startswith(DAMAGED_PREFIX) & damage_level(scale).isNull())
    rules = [(t, "exact_repeat", repeated_rows(shared[t])) for t in TABLE_NAMES]
    rules += [
        ("crash_unit", "key_conflict", conflicting_keys(shared["crash_unit"], UNIT_KEY)),
        ("crash_person", "key_conflict", conflicting_keys(shared["crash_person"], PERSON_KEY)),
        ("crash_person", "orphan", orphan_rows(x.person, x.unit, UNIT_KEY)),
        ("crash_charge", "orphan", orphan_rows(x.charge, x.unit, UNIT_KEY)),
        ("crash_damage", "orphan", orphan_rows(x.damage, x.unit, ("CRASH_ID",))),
        ("crash_unit", "bad_damage_scale", x.unit.where(bad_scale)),
        ("crash_person", "bad_zip", x.person.where(F.col("DRVR_ZIP").isNotNull() & ~is_five_digit_zip())),
    ]
    return rules


def _quarantine_rows(table: str, rule: str, offending: DataFrame) -> DataFrame:
    """Offending rows in the common quarantine layout: keys, copies and the row as JSON."""
    present = set(offending.columns)
    record = [c for c in offending.columns if c != "extra_copies"]
    return offending.select(
        F.lit(table).alias("table_name"),
        F.lit(rule).alias("rule"),
        *[(F.col(k) if k in present else F.lit(None)).cast("long").alias(k) for k in PERSON_KEY],
        (F.col("extra_copies") if "extra_copies" in present else F.lit(None)).cast("long").alias("extra_copies"),
        F.to_json(F.struct(*record), {"ignoreNullFields": "false"}).alias("record"),
    )


def validate_crash_extracts(
    spark: SparkSession,
    data_dir: str,
    quarantine_dir: str,
    fmt: str = "parquet",
    file_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Count rule violations per (table, rule) and write the offending rows to quarantine.

    All offending rows go, in one job, to one Parquet dataset at ``quarantine_dir``
    partitioned by ``table_name`` and ``rule``, with their key columns and the whole row as a
    JSON ``record``; the input tables are left unchanged. Exact repeats are written once with
    their number of extra copies. ``violations`` counts surplus copies (exact_repeat),
    conflicting keys (key_conflict) or offending rows (other rules); every rule gets a row,
    0 when nothing breaks it.
    """
    rules = validation_rules(load_extracts(spark, data_dir, fmt, file_names))
    offending = _union_all([_quarantine_rows(t, r, rows) for t, r, rows in rules])
    offending.write.mode("overwrite").partitionBy("table_name", "rule").parquet(quarantine_dir)
    stored = spark.read.schema(offending.schema).parquet(quarantine_dir)
    counted = stored.groupBy("table_name", "rule").agg(
        F.sum("extra_copies").alias("_copies"),
        F.count_distinct(F.struct(*PERSON_KEY)).alias("_keys"),
        F.count(F.lit(1)).alias("_rows"),
    )
    violations = (
        F.when(F.col("rule") == "exact_repeat", F.col("_copies"))
        .when(F.col("rule") == "key_conflict", F.col("_keys"))
        .otherwise(F.col("_rows"))
    )
    every_rule = spark.createDataFrame([(t, r) for t, r, _ in rules], "table_name string, rule string")
    return every_rule.join(counted, ["table_name", "rule"], "left").select(
        "table_name", "rule", F.coalesce(violations, F.lit(0)).cast("long").alias("violations")
    )


def crash_extract_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per (extract, rule) of the rules the analyses rely on, offending rows quarantined."""
    return validate_crash_extracts(spark, data_dir, new_work_dir(spark, "crash_extract_validation"))


def person_amendment_merge(person_with_arrival: DataFrame, order: str = ARRIVAL) -> DataFrame:
    """Keep the current version of each person: the latest row of each person key.

    Amended reports repeat a person key with changed values and arrive after the original,
    so by default the latest-arrived row wins (``order`` is the ``_arrival`` column of
    :func:`crashlens.sources.extracts.read_extract_with_arrival`); pass another orderable
    column, such as a report time, to decide by it instead. ``reports`` says how many rows
    the key had, repeats included.
    """
    return latest_versions(person_with_arrival, PERSON_KEY, order, "reports")


def person_amendment_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of each person (latest-arrived report per person key), with its report count."""
    people = read_extract_with_arrival(spark, extract_path(data_dir, "crash_person"), "crash_person")
    return person_amendment_merge(people)


def placeholder_counts(unit: DataFrame, person: DataFrame, charge: DataFrame, damage: DataFrame) -> DataFrame:
    """For every text column of the four extracts: NULL, blank and placeholder counts."""
    tables = {"crash_unit": unit, "crash_person": person, "crash_charge": charge, "crash_damage": damage}
    return _union_all([placeholder_profile(df, name, string_columns(name)) for name, df in tables.items()])


def placeholder_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per text column of the four extracts: NULL, blank and placeholder counts."""
    x = load_extracts(spark, data_dir)
    return placeholder_counts(x.unit, x.person, x.charge, x.damage)


def placeholder_counts_sql() -> str:
    """The placeholder profile in DuckDB SQL, one SELECT per text column."""
    parts = []
    for table in TABLE_NAMES:
        for c in string_columns(table):
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
                f"count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
                f"count(*) FILTER (WHERE {c} = 'NA') AS na_rows, "
                f"count(*) FILTER (WHERE {c} IN ('UNKNOWN', 'Unknown')) AS unknown_rows, "
                f"count(*) FILTER (WHERE {c} IN ('NOT APPLICABLE', 'Not Applicable')) AS not_applicable_rows, "
                f"count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}, ' ') = '') AS blank_rows FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


PLACEHOLDER_COUNTS_SQL = placeholder_counts_sql()

CRASH_EXTRACT_DEDUP_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_in, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS rows_out"
    for t in TABLE_NAMES
)

CRASH_EXTRACT_LOAD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in TABLE_NAMES
)


def _level_sql(column: str) -> str:
    word = f"split_part({column}, ' ', 2)"
    return (
        f"(CASE WHEN starts_with({column}, 'DAMAGED') AND regexp_full_match({word}, '[+-]?[0-9]+') "
        f"THEN TRY_CAST({word} AS INTEGER) END)"
    )


def _exact_repeat_sql(t: str) -> str:
    return (
        f"SELECT '{t}' AS table_name, 'exact_repeat' AS rule, "
        f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS violations"
    )


def _key_conflict_sql(t: str, key: tuple[str, ...]) -> str:
    k = ", ".join(key)
    return (
        f"SELECT '{t}', 'key_conflict', (SELECT count(*) FROM (SELECT {k} FROM (SELECT DISTINCT * FROM {t}) "
        f"GROUP BY {k} HAVING count(*) > 1))"
    )


def _orphan_sql(t: str, key: tuple[str, ...]) -> str:
    on = " AND ".join(f"u.{c} = x.{c}" for c in key)
    return (
        f"SELECT '{t}', 'orphan', (SELECT count(*) FROM {t} x "
        f"WHERE NOT EXISTS (SELECT 1 FROM crash_unit u WHERE {on}))"
    )


CRASH_EXTRACT_VALIDATION_SQL = "\nUNION ALL\n".join(
    [_exact_repeat_sql(t) for t in TABLE_NAMES]
    + [
        _key_conflict_sql("crash_unit", UNIT_KEY),
        _key_conflict_sql("crash_person", PERSON_KEY),
        _orphan_sql("crash_person", UNIT_KEY),
        _orphan_sql("crash_charge", UNIT_KEY),
        _orphan_sql("crash_damage", ("CRASH_ID",)),
        "SELECT 'crash_unit', 'bad_damage_scale', (SELECT count(*) FROM crash_unit WHERE "
        f"(starts_with(VEH_DMAG_SCL_1_ID, 'DAMAGED') AND {_level_sql('VEH_DMAG_SCL_1_ID')} IS NULL) OR "
        f"(starts_with(VEH_DMAG_SCL_2_ID, 'DAMAGED') AND {_level_sql('VEH_DMAG_SCL_2_ID')} IS NULL))",
        "SELECT 'crash_person', 'bad_zip', (SELECT count(*) FROM crash_person WHERE DRVR_ZIP IS NOT NULL "
        "AND NOT regexp_full_match(DRVR_ZIP, '[0-9]{5}'))",
    ]
)
