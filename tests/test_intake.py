"""Intake jobs: load, de-duplication, validation with quarantine, amendment merge, profile."""

import os
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq

from crash_tables import assert_same_rows, data_dir, duck, rows_of
from crashlens.plans import intake
from crashlens.schemas import TABLE_NAMES, table_schema
from crashlens.sources.extracts import extract_path, load_extracts, read_extract_with_arrival
from tiny import write_tiny

ODD = data_dir("odd")


def test_load_keeps_rows_and_types(spark, scratch):
    report = intake.load_crash_extracts(spark, ODD, scratch)
    assert_same_rows(report, duck(intake.CRASH_EXTRACT_LOAD_SQL, ODD))
    loaded = spark.read.parquet(os.path.join(scratch, "crash_person"))
    assert dict(loaded.dtypes)["DRVR_ZIP"] == "string"
    assert rows_of(loaded.toPandas()) == rows_of(load_extracts(spark, ODD).person.toPandas())


def test_dedup_counts_and_tables(spark, scratch):
    report = intake.dedup_crash_extracts(spark, ODD, scratch)
    assert_same_rows(report, duck(intake.CRASH_EXTRACT_DEDUP_SQL, ODD))
    written = spark.read.parquet(os.path.join(scratch, "crash_damage"))
    assert rows_of(written.toPandas()) == rows_of(duck("SELECT DISTINCT * FROM crash_damage", ODD))


def test_validation_counts_and_quarantine(spark, scratch):
    for directory in (ODD, write_tiny(tempfile.mkdtemp(prefix="crashlens-tiny-"))):
        quarantine = tempfile.mkdtemp(dir=scratch)
        report = intake.validate_crash_extracts(spark, directory, quarantine)
        assert_same_rows(report, duck(intake.CRASH_EXTRACT_VALIDATION_SQL, directory))
    stored = spark.read.parquet(quarantine)
    orphans = stored.where("table_name = 'crash_person' AND rule = 'orphan'").collect()
    assert [(r.CRASH_ID, r.UNIT_NBR, r.PRSN_NBR) for r in orphans] == [(9, 1, 1)]
    assert '"PRSN_DEATH_TIME":""' in orphans[0].record


def test_amendment_merge_takes_latest_arrival(spark, scratch):
    rows = pq.read_table(os.path.join(data_dir("sf0.001"), "crash_person.parquet")).slice(0, 5)
    first = os.path.join(scratch, "part-0.parquet")
    pq.write_table(rows, first)
    key = rows.slice(1, 1).to_pylist()[0]
    amended = dict(key, PRSN_INJRY_SEV_ID="KILLED", PRSN_ALC_RSLT_ID="Positive")
    second = os.path.join(scratch, "part-1.parquet")
    pq.write_table(pa.Table.from_pylist([amended], schema=rows.schema), second)
    later = time.time() + 60
    os.utime(second, (later, later))
    merged = intake.person_amendment_merge(read_extract_with_arrival(spark, scratch, "crash_person"))
    assert merged.count() == rows.num_rows
    current = merged.where(
        (merged.CRASH_ID == key["CRASH_ID"])
        & (merged.UNIT_NBR == key["UNIT_NBR"])
        & (merged.PRSN_NBR == key["PRSN_NBR"])
    ).collect()
    assert [(r.PRSN_INJRY_SEV_ID, r.PRSN_ALC_RSLT_ID, r.reports) for r in current] == [("KILLED", "Positive", 2)]


def test_amendment_merge_one_row_per_person(spark):
    people = read_extract_with_arrival(spark, extract_path(ODD, "crash_person"), "crash_person")
    merged = intake.person_amendment_merge(people)
    keys = duck("SELECT count(*) FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR FROM crash_person)", ODD)
    assert merged.count() == int(keys.iloc[0, 0])
    assert merged.agg({"reports": "sum"}).first()[0] == people.count()


def test_placeholder_counts(spark):
    assert_same_rows(intake.placeholder_counts_job(spark, ODD), duck(intake.PLACEHOLDER_COUNTS_SQL, ODD))


def test_validation_of_an_empty_delivery_reports_every_rule(spark, scratch):
    for table in TABLE_NAMES:
        spark.createDataFrame([], table_schema(table)).write.parquet(f"{scratch}/{table}.parquet")
    report = intake.validate_crash_extracts(spark, scratch, f"{scratch}/quarantine").collect()
    assert len(report) == 11 and {r.violations for r in report} == {0}
