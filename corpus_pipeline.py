"""A training corpus from raw documents: filter, de-duplicate, decontaminate, mix and encode.

Each stage takes ``(spark, docs, data_dir)``, works on every row the stage before it kept and
returns the rows it keeps, with the columns of the documents table. The last one writes the
token files and returns their index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.llm import decontamination, mixing, quality, simhash, token_files
from crashlens.workspace import written

#: The quality filter leaves no junk to mix, and next to nothing toxic shall stay.
MIX_SHARES = {"plain": 0.995, "toxic": 0.005}


def quality_filter(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.keep_accepted(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one_per_group(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Thin toxic documents and repeat some plain ones until both have their wanted shares."""
    labelled = mixing.domains_of_labels(spark.read.parquet(f"{data_dir}/labels.parquet"))
    return mixing.mix(docs, labelled, MIX_SHARES)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token files and read their index back."""
    return token_files.encode_corpus(docs)


STAGES = [
    ("quality_filter", quality_filter),
    ("near_dedup", near_dedup),
    ("decontaminate", decontaminate),
    ("mix_domains", mix_domains),
    ("write_tokens", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table, each stored before the next one reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name)
    return docs
