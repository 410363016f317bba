"""Command-line entry for scheduled runs: ``python -m crashlens <command> ...``.

Batch commands read a delivery folder holding ``crash_unit``, ``crash_person``,
``crash_charge`` and ``crash_damage`` (Parquet, CSV with ``--format csv``, or the original
CSV file names with ``--original-names``) and write their tables under the output folder
given. ``stream-summary`` instead reads a landing folder with one subfolder per table, where
Parquet files keep arriving, and brings the summary table under the output folder up to date
with every file landed so far; run it on a schedule and it resumes from its checkpoint. Under
``spark-submit`` the cluster supplies the master and resources; each command only applies
the adaptive-execution settings of :mod:`crashlens.settings`.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from crashlens.plans import intake, profiles, report
from crashlens.schemas import TABLE_NAMES
from crashlens.settings import apply_adaptive_settings
from crashlens.sources.extracts import (
    DELIVERY_CSV_NAMES,
    extract_path,
    load_extracts,
    read_extract_with_arrival,
)
from crashlens.streaming.runner import prefer_rocksdb_state, run_to_completion
from crashlens.streaming.summary import start_crash_summary_upsert
from crashlens.streaming.upsert import read_upserted


def _source(args: argparse.Namespace) -> tuple[str, dict | None]:
    """File format and file names of the delivery."""
    return ("csv", DELIVERY_CSV_NAMES) if args.original_names else (args.format, None)


def _extracts(spark: SparkSession, args: argparse.Namespace):
    return load_extracts(spark, args.data_dir, *_source(args))


def _summary(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    x = _extracts(spark, args)
    profiles.crash_summary(x.unit, x.person, x.charge, x.damage).write.mode("overwrite").parquet(args.output_dir)
    return spark.read.parquet(args.output_dir).groupBy().count()


def _merge_persons(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store the current version of every person and report how many keys had amendments."""
    fmt, names = _source(args)
    path = extract_path(args.data_dir, "crash_person", fmt, names)
    people = read_extract_with_arrival(spark, path, "crash_person", fmt)
    intake.person_amendment_merge(people).write.mode("overwrite").parquet(args.output_dir)
    merged = spark.read.parquet(args.output_dir)
    return merged.groupBy((merged.reports > 1).alias("amended")).count()


def _stream_summary(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Bring the summary table up to date with every file landed so far, then stop."""
    prefer_rocksdb_state(spark)
    sources = {t: f"{args.data_dir}/{t}" for t in TABLE_NAMES}
    table = f"{args.output_dir}/summary"
    run_to_completion(start_crash_summary_upsert(spark, sources, f"{args.output_dir}/checkpoint", table))
    return read_upserted(spark, table).groupBy().count()


COMMANDS = {
    "load": lambda spark, a: intake.load_crash_extracts(spark, a.data_dir, a.output_dir, *_source(a)),
    "dedup": lambda spark, a: intake.dedup_crash_extracts(spark, a.data_dir, a.output_dir, *_source(a)),
    "validate": lambda spark, a: intake.validate_crash_extracts(spark, a.data_dir, a.output_dir, *_source(a)),
    "report": lambda spark, a: report.write_analysis_report(spark, _extracts(spark, a), a.output_dir),
    "summary": _summary,
    "merge-persons": _merge_persons,
    "stream-summary": _stream_summary,
}


def parse(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="crashlens", description=__doc__.splitlines()[0])
    parser.add_argument("command", choices=sorted(COMMANDS), help="job to run")
    parser.add_argument("data_dir", help="folder holding the four crash extracts")
    parser.add_argument("output_dir", help="folder for the job's tables (quarantine for validate)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"], help="extract file format")
    parser.add_argument(
        "--original-names",
        action="store_true",
        help="read the CSV files Units_use.csv, Primary_Person_use.csv, Charges_use.csv, Damages_use.csv",
    )
    parser.add_argument("--input-bytes", type=int, default=None, help="input size, to size shuffle partitions")
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> DataFrame:
    args = parse(argv)
    spark = SparkSession.builder.appName(f"crashlens-{args.command}").getOrCreate()
    apply_adaptive_settings(spark, args.input_bytes)
    result = COMMANDS[args.command](spark, args)
    result.show(100, truncate=False)
    return result
