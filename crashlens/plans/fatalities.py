"""Male fatalities: how many men died in crashes.

The original job counts *person rows* of dead males, so a crash with two dead men, or a
repeated row, counts twice; its column name says crashes. ``male_fatality_rows`` keeps that
behaviour, ``male_fatality_crashes`` answers the question as asked (distinct crashes), and
``male_death_time_rows`` is the job's dormant alternative that tests for a death time instead
of the death count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.predicates import died, is_male
from crashlens.plans.jobs import on_extracts

RESULT = "total_number_crashes"


def male_fatality_rows(person: DataFrame) -> DataFrame:
    """One row: the number of person rows with a death and gender exactly ``MALE``."""
    return person.where(died() & is_male()).agg(F.count(F.lit(1)).alias(RESULT))


def male_death_time_rows(person: DataFrame) -> DataFrame:
    """One row: the number of person rows of males that carry any death time."""
    return person.where(F.col("PRSN_DEATH_TIME").isNotNull() & is_male()).agg(F.count(F.lit(1)).alias(RESULT))


def male_fatality_crashes(person: DataFrame) -> DataFrame:
    """One row: the number of distinct crashes in which at least one male died."""
    return person.where(died() & is_male()).agg(F.count_distinct("CRASH_ID").alias(RESULT))


MALE_FATALITY_ROWS_SQL = """
SELECT count(*) AS total_number_crashes
FROM crash_person WHERE DEATH_CNT > 0 AND PRSN_GNDR_ID = 'MALE'
"""

MALE_DEATH_TIME_ROWS_SQL = """
SELECT count(*) AS total_number_crashes
FROM crash_person WHERE PRSN_DEATH_TIME IS NOT NULL AND PRSN_GNDR_ID = 'MALE'
"""

MALE_FATALITY_CRASHES_SQL = """
SELECT count(DISTINCT CRASH_ID) AS total_number_crashes
FROM crash_person WHERE DEATH_CNT > 0 AND PRSN_GNDR_ID = 'MALE'
"""

male_fatality_rows_job = on_extracts(male_fatality_rows, "crash_person")
male_death_time_rows_job = on_extracts(male_death_time_rows, "crash_person")
male_fatality_crashes_job = on_extracts(male_fatality_crashes, "crash_person")
