"""Load CSV deliveries into tables and prove with control totals that nothing changed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.schemas import TABLE_NAMES, string_columns
from crashlens.sources.extracts import load_extracts


def control_totals(df: DataFrame, table: str) -> DataFrame:
    """Per column of whole numbers or text: rows, non-NULL values, and their sum or total length."""
    text = set(string_columns(table))
    totals = {c: F.sum(F.char_length(c) if c in text else F.col(c)) for c in df.columns}
    wide = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *(F.count(c).alias(f"filled_{c}") for c in df.columns),
        *(F.coalesce(total, F.lit(0)).cast("long").alias(f"total_{c}") for c, total in totals.items()),
    )
    per_column = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(c).alias("column_name"),
            "rows",
            F.col(f"filled_{c}").alias("filled"),
            F.col(f"total_{c}").alias("total"),
        )
        for c in df.columns
    ]
    return wide.select(F.inline(F.array(*per_column)))


def load_csv_delivery(spark: SparkSession, csv_dir: str, output_dir: str, multi_line: bool = False) -> DataFrame:
    """Load the four CSV extracts of ``csv_dir`` into Parquet tables; returns their control totals.

    Columns are found by name, empty text becomes NULL, and every other row and value stays as
    it is. The totals are taken from the tables as written.
    """
    extracts, totals = load_extracts(spark, csv_dir, "csv", multi_line=multi_line), []
    for table in TABLE_NAMES:
        path = f"{output_dir}/{table}.parquet"
        df = extracts.table(table)
        df = df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in string_columns(table)})
        df.write.parquet(path)
        totals.append(control_totals(spark.read.schema(df.schema).parquet(path), table))
    return reduce(DataFrame.unionByName, totals)
