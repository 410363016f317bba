"""The command-line entry runs jobs on a delivery folder and writes their tables."""

import os

from crash_tables import data_dir
from crashlens import cli
from crashlens.settings import shuffle_partitions_for


def test_report_command_writes_every_result(spark, scratch):
    result = cli.main(["report", data_dir("sf0.001"), scratch])
    assert result.count() == 16
    assert os.path.isdir(os.path.join(scratch, "speeding_makes", "asked"))


def test_summary_command(spark, scratch):
    out = os.path.join(scratch, "summary")
    assert cli.main(["summary", data_dir("sf0.001"), out]).first()[0] > 0


def test_shuffle_partitions_scale_with_input():
    assert shuffle_partitions_for(10) == 200
    assert shuffle_partitions_for(100 * 1024**4) == 409600


def test_report_on_original_csv_names(spark, scratch):
    from crashlens.sources.extracts import DELIVERY_CSV_NAMES, load_extracts

    x = load_extracts(spark, data_dir("sf0.001"))
    delivery = os.path.join(scratch, "delivery")
    for table, name in DELIVERY_CSV_NAMES.items():
        x.table(table).write.option("header", True).option("escape", '"').csv(os.path.join(delivery, name))
    result = cli.main(["report", delivery, os.path.join(scratch, "out"), "--original-names"])
    assert result.count() == 16
    written = load_extracts(spark, delivery, "csv", DELIVERY_CSV_NAMES)
    assert written.unit.count() == x.unit.count()
    typed = os.path.join(scratch, "typed")
    loaded = {r.table_name: r.rows for r in cli.main(["load", delivery, typed, "--original-names"]).collect()}
    assert loaded["crash_unit"] == x.unit.count()


def test_stream_summary_catches_up_in_two_runs(spark, scratch):
    import pyarrow.parquet as pq

    from crashlens.plans import profiles
    from crashlens.sources.extracts import load_extracts

    landing = os.path.join(scratch, "landing")
    source = data_dir("sf0.001")
    halves = {}
    for table in ("crash_unit", "crash_person", "crash_charge", "crash_damage"):
        rows = pq.read_table(os.path.join(source, f"{table}.parquet"))
        os.makedirs(os.path.join(landing, table))
        half = rows.num_rows // 2
        halves[table] = (rows.slice(0, half), rows.slice(half))
        pq.write_table(halves[table][0], os.path.join(landing, table, "part-0.parquet"))
    out = os.path.join(scratch, "out")
    cli.main(["stream-summary", landing, out])
    for table, (_, second) in halves.items():
        pq.write_table(second, os.path.join(landing, table, "part-1.parquet"))
    crashes = cli.main(["stream-summary", landing, out]).first()[0]
    x = load_extracts(spark, source)
    assert crashes == profiles.crash_summary(x.unit, x.person, x.charge, x.damage).count()


def test_merge_persons_command(spark, scratch):
    out = os.path.join(scratch, "persons")
    counts = {r.amended: r["count"] for r in cli.main(["merge-persons", data_dir("odd"), out]).collect()}
    assert counts.get(True, 0) > 0
    merged = spark.read.parquet(out)
    assert merged.select("CRASH_ID", "UNIT_NBR", "PRSN_NBR").distinct().count() == merged.count()


def test_dedup_and_validate_commands(spark, scratch):
    result = cli.main(["dedup", data_dir("odd"), scratch + "/d"])
    dedup = {r.table_name: (r.rows_in, r.rows_out) for r in result.collect()}
    assert all(rows_out <= rows_in for rows_in, rows_out in dedup.values())
    assert dedup["crash_charge"][1] < dedup["crash_charge"][0]
    report = cli.main(["validate", data_dir("odd"), scratch + "/q"]).collect()
    assert len(report) == 11 and any(r.violations > 0 for r in report)


def test_adaptive_settings_size_shuffle_partitions(spark):
    from crashlens.settings import ADAPTIVE_SETTINGS, apply_adaptive_settings

    before = {k: spark.conf.get(k) for k in [*ADAPTIVE_SETTINGS, "spark.sql.shuffle.partitions"]}
    try:
        apply_adaptive_settings(spark, input_bytes=1024**4)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "4096"
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
