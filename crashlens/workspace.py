"""Shared storage for the jobs' own intermediate and output tables.

Jobs that cut lineage, keep streaming state or write result tables put them under the folder
the cluster names in ``spark.checkpoint.dir``, or under the session's warehouse folder where
that is unset. Either must be shared storage that every executor and the driver can reach; a
machine-local folder would lose data with an executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, or its warehouse folder where none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    return f"{checkpoint_root(spark)}/crashlens/{purpose}/{uuid.uuid4().hex}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """The same rows, stored once as a table in shared storage and read back from it.

    Cuts the lineage: later reads cost a scan, and a lost executor costs none of the work.
    """
    folder = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def files_match(spark: SparkSession, pattern: str) -> bool:
    """Whether any file or folder matches a path or glob pattern, in any file system Spark reads."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return found is not None and len(found) > 0


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that this run made."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
