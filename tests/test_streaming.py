"""Streaming jobs: results after several batches and a stop/restart equal the batch answers."""

import datetime as dt
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from crash_tables import assert_same_rows, data_dir, duck, rows_of
from crashlens.plans import damage, fatalities, profiles
from crashlens.sources.extracts import load_extracts
from crashlens.streaming import alcohol as s_alcohol
from crashlens.streaming import damage as s_damage
from crashlens.streaming import fatalities as s_fatalities
from crashlens.streaming import outcomes, overdue
from crashlens.streaming import speeding as s_speeding
from crashlens.streaming import summary as s_summary
from crashlens.streaming.runner import read_latest, run_to_completion, start
from crashlens.streaming.upsert import hash_bucket, key_block, read_upserted, upsert_batch, upsert_into

SOURCE = data_dir("odd")
PARTS = 4


def _split(table: str, target: str, parts: int = PARTS) -> list[str]:
    """Write a table as ``parts`` files of rows in reversed order, returning their paths."""
    rows = pq.read_table(os.path.join(SOURCE, f"{table}.parquet"))
    rows = rows.take(list(range(rows.num_rows - 1, -1, -1)))
    step = -(-rows.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(target, f"part-{i:03d}.parquet")
        paths.append(path)
        pq.write_table(rows.slice(i * step, step), path)
    return paths


def _staged(table: str):
    """Split files in a holding folder plus an empty landing folder for the stream."""
    hold = tempfile.mkdtemp(prefix=f"hold-{table}-")
    land = tempfile.mkdtemp(prefix=f"land-{table}-")
    return _split(table, hold), land


def _land(files, land, upto):
    for path in files[:upto]:
        target = os.path.join(land, os.path.basename(path))
        if not os.path.exists(target):
            os.link(path, target)


@pytest.fixture(scope="module")
def x(spark):
    return load_extracts(spark, SOURCE)


def _run_in_two_goes(start, files, land, work, **kwargs):
    """Process half the files, stop, land the rest, resume from the same checkpoint."""
    _land(files, land, PARTS // 2)
    run_to_completion(start(land, f"{work}/checkpoint", f"{work}/out", max_files_per_trigger=1, **kwargs))
    _land(files, land, PARTS)
    run_to_completion(start(land, f"{work}/checkpoint", f"{work}/out", max_files_per_trigger=1, **kwargs))
    return f"{work}/out"


def test_male_fatalities(spark, x):
    files, land = _staged("crash_person")
    out = _run_in_two_goes(
        lambda *a, **k: s_fatalities.start_male_fatalities(spark, *a, **k), files, land, tempfile.mkdtemp()
    )
    assert rows_of(read_latest(spark, out).toPandas()) == rows_of(fatalities.male_fatality_rows(x.person).toPandas())


def test_male_fatality_crashes(spark, x):
    files, land = _staged("crash_person")
    out = _run_in_two_goes(
        lambda *a, **k: s_fatalities.start_male_fatality_crashes(spark, *a, **k), files, land, tempfile.mkdtemp()
    )
    want = fatalities.male_fatality_crashes(x.person).toPandas()
    assert rows_of(s_fatalities.read_male_fatality_crashes(spark, out).toPandas()) == rows_of(want)


def test_alcohol_zip_counts(spark, x):
    files, land = _staged("crash_person")
    out = _run_in_two_goes(
        lambda *a, **k: s_alcohol.start_alcohol_zip_counts(spark, *a, **k), files, land, tempfile.mkdtemp()
    )
    got = read_upserted(spark, out)
    assert got.groupBy("DRVR_ZIP").count().where("count > 1").count() == 0
    want = s_alcohol.alcohol_positive_by_zip(x.person)
    assert rows_of(got.toPandas()) == rows_of(want.toPandas())


def test_speeding_charges_by_make(spark, x):
    files, land = _staged("crash_charge")
    lookup = os.path.join(tempfile.mkdtemp(), "lookup")
    s_speeding.build_unit_lookup(spark, os.path.join(SOURCE, "crash_unit.parquet"), lookup)
    out = _run_in_two_goes(
        lambda src, ck, o, **k: s_speeding.start_speeding_charges_by_make(spark, src, lookup, ck, o, **k),
        files,
        land,
        tempfile.mkdtemp(),
    )
    got = s_speeding.read_speeding_charges_by_make(spark, out)
    want = s_speeding.speed_charges_by_make(x.charge, x.unit)
    assert rows_of(got.toPandas()) == rows_of(want.toPandas())


def test_damage_dedup(spark, x):
    files, land = _staged("crash_damage")
    out = _run_in_two_goes(lambda *a, **k: s_damage.start_damage_dedup(spark, *a, **k), files, land, tempfile.mkdtemp())
    got = s_damage.read_deduplicated_damage(spark, out)
    assert rows_of(got.toPandas()) == rows_of(x.damage.distinct().toPandas())


def test_severe_insured_units(spark, x):
    files, land = _staged("crash_unit")
    out = _run_in_two_goes(
        lambda *a, **k: s_damage.start_severe_insured_units(spark, *a, **k), files, land, tempfile.mkdtemp()
    )
    got = spark.read.parquet(out)
    assert rows_of(got.toPandas()) == rows_of(damage.severe_insured_units(x.unit).toPandas())


def test_crash_summary_upsert(spark, x):
    tables = ("crash_unit", "crash_person", "crash_charge", "crash_damage")
    staged = {t: _staged(t) for t in tables}
    work = tempfile.mkdtemp()
    sources = {t: staged[t][1] for t in tables}

    def go(upto):
        for t in tables:
            _land(staged[t][0], staged[t][1], upto)
        run_to_completion(
            s_summary.start_crash_summary_upsert(
                spark, sources, f"{work}/checkpoint", f"{work}/out", max_files_per_trigger=1
            )
        )

    go(1)
    go(PARTS)
    got = read_upserted(spark, f"{work}/out")
    assert got.groupBy("CRASH_ID").count().where("count > 1").count() == 0
    want = profiles.crash_summary(x.unit, x.person, x.charge, x.damage)
    assert rows_of(got.toPandas()) == rows_of(want.toPandas())


def test_upsert_replay_is_idempotent(spark):
    table = os.path.join(tempfile.mkdtemp(), "t")
    first = spark.createDataFrame([(1, 10), (2, 20), (3, 30)], "k long, v long")
    change = spark.createDataFrame([(2, 21), (4, 40)], "k long, v long")
    upsert_batch(first, table, ["k"], hash_bucket(["k"], 4))
    upsert_batch(change, table, ["k"], hash_bucket(["k"], 4))
    upsert_batch(change, table, ["k"], hash_bucket(["k"], 4))
    got = sorted(tuple(r) for r in read_upserted(spark, table).select("k", "v").collect())
    assert got == [(1, 10), (2, 21), (3, 30), (4, 40)]


def test_upsert_rewrites_only_touched_blocks(spark):
    table = os.path.join(tempfile.mkdtemp(), "t")
    blocks = key_block("k", 10)
    upsert_batch(spark.createDataFrame([(k, 0) for k in range(0, 40)], "k long, v long"), table, ["k"], blocks)
    untouched = sorted(f for f in os.listdir(os.path.join(table, "_bucket=0")) if f.endswith(".parquet"))
    upsert_batch(spark.createDataFrame([(35, 1), (41, 1)], "k long, v long"), table, ["k"], blocks)
    assert sorted(f for f in os.listdir(os.path.join(table, "_bucket=0")) if f.endswith(".parquet")) == untouched
    got = dict(read_upserted(spark, table).select("k", "v").collect())
    assert len(got) == 41 and got[35] == 1 and got[41] == 1 and got[34] == 0


def test_replayed_batch_restores_a_partition_lost_while_publishing(spark, scratch):
    table, blocks = f"{scratch}/table", key_block("k", 10)
    upsert_batch(spark.createDataFrame([(k, 0) for k in range(40)], "k long, v long"), table, ["k"], blocks, 0)
    change = spark.createDataFrame([(35, 1)], "k long, v long")
    upsert_batch(change, table, ["k"], blocks, 1)
    shutil.rmtree(f"{table}/_bucket=3")  # as if stopped between removing and replacing the folder
    upsert_batch(change, table, ["k"], blocks, 1)
    got = dict(read_upserted(spark, table).select("k", "v").collect())
    assert got == {k: int(k == 35) for k in range(40)}


def test_upserted_table_without_rows_is_empty(spark, scratch):
    upsert_batch(spark.createDataFrame([], "k long, v long"), f"{scratch}/table", ["k"], None, 0)
    empty = read_upserted(spark, f"{scratch}/table")
    assert empty.columns == ["k", "v"] and empty.count() == 0


def test_changed_outcomes(spark):
    files, land = _staged("crash_person_report")
    out = _run_in_two_goes(lambda *a, **k: outcomes.start_changed_outcomes(spark, *a, **k), files, land, tempfile.mkdtemp())
    assert_same_rows(outcomes.read_changed_outcomes(spark, out), duck(outcomes.STREAM_CHANGED_OUTCOMES_SQL, SOURCE))


def test_late_report_corrects_changed_outcomes(spark):
    def reports(*rows):
        return [(number, 1, 1, 1, dt.datetime(2021, 1, day, hour), deaths) for number, day, hour, deaths in rows]

    schema = "REPORT_ID long, CRASH_ID long, UNIT_NBR long, PRSN_NBR long, REPORT_DATE timestamp_ntz, DEATH_CNT int"
    first = reports((9, 2, 0, 0), (4, 9, 5, 2), (7, 9, 4, None))
    late = reports((1, 4, 6, 1), (2, 4, 6, 0))
    for rows, want in ((first, [(4, True, 7)]), (first + late, [(1, True, 2), (2, False, 0), (4, True, 4)])):
        got = outcomes.outcome_changes(spark.createDataFrame(rows, schema)).collect()
        assert [tuple(change) for row in got for change in row.changes] == want


def test_overdue_reports_over_a_restart(spark):
    tables = ("crash_event", "crash_person_report")
    staged, work = {t: _staged(t) for t in tables}, tempfile.mkdtemp()
    sources = {t: staged[t][1] for t in tables}
    for upto in (1, PARTS):
        for t in tables:
            _land(staged[t][0], staged[t][1], upto)
        run_to_completion(
            overdue.start_overdue_reports(spark, sources, f"{work}/checkpoint", f"{work}/out", max_files_per_trigger=1)
        )
    assert_same_rows(overdue.read_overdue_reports(spark, f"{work}/out"), duck(overdue.STREAM_OVERDUE_REPORTS_SQL, SOURCE))


def test_overdue_reports_by_hand(spark):
    crash, minute = dt.datetime(2021, 1, 1, 12), dt.timedelta(minutes=1)
    due = crash + dt.timedelta(days=30)
    # On time to the minute, a minute late, never, never but not yet due, and without a date.
    events = [(1, crash), (2, crash), (3, crash), (4, crash + 2 * minute), (5, None)]
    reports = [(1, due), (2, due + minute), (6, due + 2 * minute)]
    times = overdue.report_times(
        spark.createDataFrame(events, "CRASH_ID long, CRASH_DATE timestamp_ntz"),
        spark.createDataFrame(reports, "CRASH_ID long, REPORT_DATE timestamp_ntz"),
    )
    assert {tuple(r) for r in overdue.overdue_crashes(times).collect()} == {(2, 30), (3, None)}


def test_upserts_survive_a_new_checkpoint(spark, scratch):
    table, land = f"{scratch}/table", f"{scratch}/land"
    for go, rows in enumerate([[(1, 10)], [(1, 11), (2, 20)], [(1, 99), (3, 30)]]):
        spark.createDataFrame(rows, "k long, v long").write.mode("append").parquet(f"{land}{go}")
        stream = spark.readStream.schema("k long, v long").parquet(f"{land}{go}").groupBy("k").agg(F.max("v").alias("v"))
        writer = stream.writeStream.outputMode("update").foreachBatch(upsert_into(table, ["k"]))
        run_to_completion(start(writer, f"{scratch}/checkpoint{go}"))
    assert {tuple(r) for r in read_upserted(spark, table).select("k", "v").collect()} == {(1, 99), (2, 20), (3, 30)}


def test_upserts_leave_one_staged_result_per_run(spark, scratch):
    table, land = f"{scratch}/table", f"{scratch}/land"
    spark.range(40).withColumn("v", F.col("id")).repartition(4).write.parquet(land)
    stream = spark.readStream.schema("id long, v long").option("maxFilesPerTrigger", 1).parquet(land)
    counts = stream.groupBy("id").agg(F.max("v").alias("v"))
    run_to_completion(start(counts.writeStream.outputMode("update").foreachBatch(upsert_into(table, ["id"])), f"{scratch}/progress"))
    assert read_upserted(spark, table).count() == 40
    assert len(os.listdir(f"{table}/_staging")) == 1
