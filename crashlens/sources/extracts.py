"""Read the crash extracts by column name into typed DataFrames.

Extracts arrive as Parquet or as CSV with a header row. Either way a table is read without a
declared schema, its required columns are picked by name (order does not matter, extra columns
are ignored) and cast to the types of :mod:`crashlens.schemas`. A missing column fails at once
with its name. CSV is read with every value as text, so ZIP codes keep leading zeros and
placeholders such as ``NA`` stay distinct from NULL; no inference pass scans the file. In CSV
an empty unquoted field is NULL and a quoted empty field (``""``) is the empty string. Large
CSV files are read in parallel parts, which needs one record per line; ``multi_line`` reads
files whose text holds line breaks, each in one task.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.schemas import TABLE_COLUMNS, TABLE_NAMES


# CSV null marker that never occurs in text; it leaves only unquoted empty fields NULL.
_NEVER_A_VALUE = "\u0000"


class MissingColumnError(ValueError):
    """An extract lacks a column the analyses need."""


# File names of the four extracts in the CSV deliveries the original analysis jobs read.
DELIVERY_CSV_NAMES = {
    "crash_person": "Primary_Person_use.csv",
    "crash_unit": "Units_use.csv",
    "crash_charge": "Charges_use.csv",
    "crash_damage": "Damages_use.csv",
}


def extract_path(data_dir: str, table: str, fmt: str = "parquet", file_names: Mapping[str, str] | None = None) -> str:
    """Location of one extract inside a folder: ``<data_dir>/<table>.<fmt>`` unless named otherwise."""
    name = file_names[table] if file_names else f"{table}.{fmt}"
    return os.path.join(data_dir, name)


def conform(df: DataFrame, table: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Select the required columns of ``table`` by name and cast them to their types.

    Names match as Spark resolves them (case-insensitively unless the session sets
    ``spark.sql.caseSensitive``). Casting a column that already has the right type is a
    no-op that the optimizer removes, so Parquet input keeps its pushdown and pruning.
    Columns named in ``keep`` are passed through after the required ones.
    """
    case_sensitive = df.sparkSession.conf.get("spark.sql.caseSensitive", "false").lower() == "true"

    def norm(name: str) -> str:
        return name if case_sensitive else name.upper()

    present = {norm(field.name): field for field in df.schema.fields}
    missing = [name for name, _ in TABLE_COLUMNS[table] if norm(name) not in present]
    if missing:
        raise MissingColumnError(f"{table} lacks required column(s): {', '.join(missing)}")
    return df.select(
        *[
            (F.col(name) if present[norm(name)].dataType == dtype else F.col(name).cast(dtype)).alias(name)
            for name, dtype in TABLE_COLUMNS[table]
        ],
        *keep,
    )


def _read_raw(spark: SparkSession, path: str, fmt: str, multi_line: bool = False) -> DataFrame:
    """Read files as delivered: CSV as text with a header row, other formats as stored.

    Without ``multi_line``, a line that is not a whole CSV record fails the job. Every line is
    parsed in full for that, whatever columns are asked for.
    """
    if fmt == "csv":
        return (
            spark.read.option("header", True)
            .option("inferSchema", False)
            .option("multiLine", multi_line)
            .option("mode", "FAILFAST")
            .option("columnPruning", False)
            .option("escape", '"')
            .option("nullValue", _NEVER_A_VALUE)
            .csv(path)
        )
    return spark.read.format(fmt).load(path)


def read_extract(
    spark: SparkSession, path: str, table: str, fmt: str = "parquet", multi_line: bool = False
) -> DataFrame:
    """Read one extract from ``path`` and conform it to its table description."""
    if table not in TABLE_COLUMNS:
        raise ValueError(f"unknown crash table {table!r}; expected one of {', '.join(TABLE_NAMES)}")
    return conform(_read_raw(spark, path, fmt, multi_line), table)


@dataclass(frozen=True)
class CrashExtracts:
    """The four extracts of one delivery, each conformed to its description."""

    unit: DataFrame
    person: DataFrame
    charge: DataFrame
    damage: DataFrame

    def table(self, name: str) -> DataFrame:
        return {
            "crash_unit": self.unit,
            "crash_person": self.person,
            "crash_charge": self.charge,
            "crash_damage": self.damage,
        }[name]


def load_extracts(
    spark: SparkSession,
    data_dir: str,
    fmt: str = "parquet",
    file_names: Mapping[str, str] | None = None,
    multi_line: bool = False,
) -> CrashExtracts:
    """Read all four extracts from ``data_dir``, named ``<table>.<fmt>`` or by ``file_names``.

    Pass ``fmt="csv", file_names=DELIVERY_CSV_NAMES`` for a folder of the original CSV files.
    """
    tables = {
        t: read_extract(spark, extract_path(data_dir, t, fmt, file_names), t, fmt, multi_line) for t in TABLE_NAMES
    }
    return CrashExtracts(
        unit=tables["crash_unit"],
        person=tables["crash_person"],
        charge=tables["crash_charge"],
        damage=tables["crash_damage"],
    )


def read_table(spark: SparkSession, data_dir: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one extract from ``data_dir`` by its table name."""
    return read_extract(spark, extract_path(data_dir, table, fmt), table, fmt)


ARRIVAL = "_arrival"


def read_extract_with_arrival(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one extract with an ``_arrival`` column that orders rows by delivery.

    Arrival is (file modification time, file path, row position in the file): a later file,
    or a later row of the same file, arrived later. Row positions come from Parquet's row
    index; other formats fall back to Spark's increasing row id, which follows file order.
    """
    raw = _read_raw(spark, path, fmt)
    position = F.col("_metadata.row_index") if fmt == "parquet" else F.monotonically_increasing_id()
    arrival = F.struct(
        F.col("_metadata.file_modification_time").alias("file_time"),
        F.col("_metadata.file_path").alias("file_path"),
        position.alias("position"),
    )
    return conform(raw.withColumn(ARRIVAL, arrival), table, keep=(ARRIVAL,))
