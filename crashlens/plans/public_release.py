"""A person table that can be published without giving anyone away."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.predicates import is_five_digit_zip
from crashlens.plans.monthly import month_text
from crashlens.schemas import PERSON_KEY
from crashlens.sources.extracts import read_table
from crashlens.workspace import new_work_dir

#: What others may know of a person, in the order in which it is hidden, last first.
TRAITS = ("month", "gender", "age_from", "ethnicity", "area")
#: Persons that must share all traits shown.
CROWD = 10
BLOCK = 10_000


def public_persons(event: DataFrame, report: DataFrame) -> DataFrame:
    """Persons' current outcomes with so few traits that at least ten share them, where there are ten.

    Area, ethnicity, age, gender and month are hidden one after another in rows that stand
    out, until only those are left that share what remains with nine others. ``hidden`` tells
    how many were. All that is decided on counts per combination of traits.
    """
    shown = ("PRSN_AGE", "PRSN_GNDR_ID", "PRSN_ETHNICITY_ID", "PRSN_INJRY_SEV_ID", "DRVR_ZIP")
    current = report.groupBy(*PERSON_KEY).agg(F.max_by(F.struct(*shown), F.struct("REPORT_DATE", "REPORT_ID")).alias("_now"))
    dated = current.join(event, "CRASH_ID", "left").select("CRASH_DATE", "_now.*")
    persons = dated.select(
        month_text("CRASH_DATE").alias("month"),
        (F.floor(F.col("PRSN_AGE") / 10) * 10).cast("int").alias("age_from"),
        F.col("PRSN_GNDR_ID").alias("gender"),
        F.col("PRSN_ETHNICITY_ID").alias("ethnicity"),
        F.when(is_five_digit_zip(), F.substring("DRVR_ZIP", 1, 3)).alias("area"),
        F.col("PRSN_INJRY_SEV_ID").alias("severity"),
    )
    groups = persons.groupBy(*TRAITS, "severity").agg(F.count(F.lit(1)).alias("_persons"))
    groups = groups.withColumn("hidden", F.lit(None).cast("int"))
    for step in range(len(TRAITS) + 1):
        open_ = F.col("hidden").isNull()
        alike = Window.partitionBy(open_, *TRAITS[: len(TRAITS) - step])
        enough = F.sum("_persons").over(alike) >= (CROWD if step < len(TRAITS) else 0)
        groups = groups.withColumn("hidden", F.when(open_ & enough, F.lit(step)).otherwise(F.col("hidden")))
    left = {t: F.when(F.col("hidden") < len(TRAITS) - i, F.col(t)).alias(t) for i, t in enumerate(TRAITS)}
    columns = (left["month"], left["age_from"], left["gender"], left["ethnicity"], left["area"], "severity", "hidden")
    # One row per person again, in blocks, so that no array grows with a large group.
    blocks = groups.select(*columns, F.explode(F.sequence("_persons", F.lit(1), F.lit(-BLOCK))).alias("_left"))
    return blocks.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.least("_left", F.lit(BLOCK))))).drop("_left", "_copy")


def write_public_release(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Write the release of a folder's person reports to ``output`` and read it back."""
    persons = public_persons(read_table(spark, data_dir, "crash_event"), read_table(spark, data_dir, "crash_person_report"))
    persons.write.parquet(output)
    return spark.read.parquet(output)


def public_person_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published person table of a folder, without ids or exact dates."""
    return write_public_release(spark, data_dir, new_work_dir(spark, "public_person_release"))


_STEPS = [
    f"""step{step} AS (
    SELECT *, count(*) OVER (PARTITION BY {", ".join(TRAITS[: len(TRAITS) - step]) or "1"}) AS crowd{step}
    FROM {f"step{step - 1} WHERE crowd{step - 1} < {CROWD}" if step else "persons"}
)"""
    for step in range(len(TRAITS) + 1)
]
_SHOWN = ("month", "age_from", "gender", "ethnicity", "area")
PUBLIC_PERSON_RELEASE_SQL = f"""
WITH persons AS (
    SELECT strftime(CRASH_DATE, '%Y-%m') AS month, CAST(floor(PRSN_AGE / 10) * 10 AS INTEGER) AS age_from, PRSN_GNDR_ID AS gender,
           PRSN_ETHNICITY_ID AS ethnicity, CASE WHEN regexp_full_match(DRVR_ZIP, '[0-9]{{5}}') THEN DRVR_ZIP[1:3] END AS area,
           PRSN_INJRY_SEV_ID AS severity
    FROM crash_person_report LEFT JOIN crash_event USING (CRASH_ID)
    QUALIFY row_number() OVER (PARTITION BY CRASH_ID, UNIT_NBR, PRSN_NBR ORDER BY REPORT_DATE DESC, REPORT_ID DESC) = 1
), {", ".join(_STEPS)}
""" + " UNION ALL ".join(
    f"SELECT {', '.join(t if t in TRAITS[: len(TRAITS) - step] else f'NULL AS {t}' for t in _SHOWN)}, severity, "
    f"{step} AS hidden FROM step{step}" + (f" WHERE crowd{step} >= {CROWD}" if step < len(TRAITS) else "")
    for step in range(len(TRAITS) + 1)
)
