"""Speed-offence charges per vehicle make, counted as charge rows arrive.

The unit table is fixed while charges stream in. It is first condensed into a lookup of
unit rows per (crash, unit, make), partitioned by blocks of crash ids. Each batch of
charges then reads only the lookup blocks of the crashes it mentions (a semi-join on the
block prunes the rest), so the work per batch follows the batch, not the unit table; new
crashes fall in the newest blocks. Each batch's per-make counts are stored under
``batch_id=<n>``, overwritten if the batch is replayed, so a restart never counts twice;
the current result sums the stored batches. Rebuild the lookup when the unit table changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashlens.functions.predicates import is_speed_charge
from crashlens.operators.pairs import keyed_counts
from crashlens.schemas import UNIT_KEY
from crashlens.sources.extracts import read_extract
from crashlens.streaming.runner import BatchWriter, run_to_completion, start
from crashlens.streaming.sources import extract_files, stream_extract
from crashlens.streaming.upsert import BUCKET, key_block
from crashlens.workspace import new_work_dir

MAKE = "VEH_MAKE_ID"
# Crash ids per partition of the unit lookup.
CRASH_BLOCK = 100_000
LOOKUP_SCHEMA = f"CRASH_ID long, UNIT_NBR long, {MAKE} string, _units long, {BUCKET} long"


def speed_charges_by_make(charge: DataFrame, unit: DataFrame) -> DataFrame:
    """Pairs of a speed charge and a unit row of the same unit, per make (NULL a group)."""
    charges = keyed_counts(charge.where(is_speed_charge()), UNIT_KEY, name="_charges")
    units = unit.select(*UNIT_KEY, MAKE)
    return (
        units.join(charges, list(UNIT_KEY))
        .groupBy(MAKE)
        .agg(F.sum("_charges").cast("long").alias("speed_charges"))
    )


def build_unit_lookup(spark: SparkSession, unit_path: str, lookup_path: str) -> DataFrame:
    """Write unit rows per (crash, unit, make), partitioned by crash-id block, and read it back."""
    unit = read_extract(spark, unit_path, "crash_unit")
    lookup = keyed_counts(unit, UNIT_KEY, [MAKE], "_units").withColumn(BUCKET, key_block("CRASH_ID", CRASH_BLOCK)())
    lookup.repartition(BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(lookup_path)
    return read_unit_lookup(spark, lookup_path)


def read_unit_lookup(spark: SparkSession, lookup_path: str) -> DataFrame:
    """The stored unit lookup; it may hold no row."""
    return spark.read.schema(LOOKUP_SCHEMA).parquet(lookup_path)


def speed_charges_by_make_from_lookup(charge: DataFrame, lookup: DataFrame) -> DataFrame:
    """Like :func:`speed_charges_by_make`, reading only the lookup blocks the charges touch."""
    charges = keyed_counts(charge.where(is_speed_charge()), UNIT_KEY, name="_charges").withColumn(
        BUCKET, key_block("CRASH_ID", CRASH_BLOCK)()
    )
    touched = lookup.join(charges.select(BUCKET).distinct(), BUCKET, "left_semi")
    return (
        touched.join(charges, [*UNIT_KEY, BUCKET])
        .groupBy(MAKE)
        .agg(F.sum(F.col("_units") * F.col("_charges")).cast("long").alias("speed_charges"))
    )


def _store_batch_counts(lookup_path: str, output: str) -> BatchWriter:
    def write(batch: DataFrame, batch_id: int) -> None:
        lookup = read_unit_lookup(batch.sparkSession, lookup_path)
        counts = speed_charges_by_make_from_lookup(batch, lookup)
        counts.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    return write


def start_speeding_charges_by_make(
    spark: SparkSession,
    charge_source: str,
    lookup_path: str,
    checkpoint: str,
    output: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Count speed charges arriving at ``charge_source`` per make, using the unit lookup.

    Build the lookup with :func:`build_unit_lookup` first.
    """
    charges = stream_extract(spark, charge_source, "crash_charge", max_files_per_trigger)
    writer = charges.writeStream.outputMode("append").foreachBatch(_store_batch_counts(lookup_path, output))
    return start(writer, checkpoint, trigger)


def read_speeding_charges_by_make(spark: SparkSession, output: str) -> DataFrame:
    """The current per-make counts: the sum of every stored batch."""
    return (
        spark.read.parquet(output)
        .groupBy(MAKE)
        .agg(F.sum("speed_charges").cast("long").alias("speed_charges"))
        .where(F.col("speed_charges") > 0)
    )


def stream_speeding_charges_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed-offence charges per vehicle make, counted as charge rows stream in."""
    work = new_work_dir(spark, "stream_speeding_charges_by_make")
    build_unit_lookup(spark, extract_files(data_dir, "crash_unit"), f"{work}/unit_lookup")
    run_to_completion(
        start_speeding_charges_by_make(
            spark,
            extract_files(data_dir, "crash_charge"),
            f"{work}/unit_lookup",
            f"{work}/checkpoint",
            f"{work}/result",
        )
    )
    return read_speeding_charges_by_make(spark, f"{work}/result")


STREAM_SPEEDING_CHARGES_BY_MAKE_SQL = """
SELECT u.VEH_MAKE_ID, count(*) AS speed_charges
FROM crash_charge c JOIN crash_unit u ON c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR
WHERE c.CHARGE LIKE '%PEED%' GROUP BY u.VEH_MAKE_ID
"""
