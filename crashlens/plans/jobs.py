"""Bind an analysis over DataFrames to the extracts stored in a folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from crashlens.sources.extracts import read_table

Job = Callable[[SparkSession, str], DataFrame]


def on_extracts(analysis: Callable[..., DataFrame], *tables: str, fmt: str = "parquet") -> Job:
    """A job ``(spark, data_dir) -> DataFrame`` that reads ``tables`` and runs ``analysis`` on them.

    The tables are passed to ``analysis`` positionally, in the order given.
    """

    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return analysis(*[read_table(spark, data_dir, t, fmt) for t in tables])

    job.__module__ = analysis.__module__
    job.__name__ = f"{analysis.__name__}_job"
    job.__qualname__ = job.__name__
    job.__doc__ = f"Read {', '.join(tables)} from a folder and run {analysis.__name__}.\n\n{analysis.__doc__ or ''}"
    return job
