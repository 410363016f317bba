"""Streaming reads of crash extracts.

A stream source is a folder (or a glob pattern) where extract files land over time. Files
are read with the table's typed schema, by column name, and each file is processed exactly
once; the source's progress is kept in the query's checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from crashlens.schemas import table_schema
from crashlens.sources.extracts import conform
from crashlens.workspace import files_match


def extract_files(data_dir: str, table: str) -> str:
    """Glob pattern that only one table's ``<table>.parquet`` in a delivery folder matches."""
    return os.path.join(data_dir, f"{table}.parque[t]")


def stream_extract(
    spark: SparkSession, source: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming DataFrame of one extract's rows as its files arrive at ``source``.

    Fails with the column's name if the files already there lack a required column.
    """
    if files_match(spark, source):
        conform(spark.read.parquet(source), table)
    reader = spark.readStream.schema(table_schema(table))
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)
