"""Monthly figures, charge pairs, death odds, the unit table and CSV loads."""

import datetime as dt
import math
import os

import numpy as np
import pytest
from crash_tables import assert_same_rows, data_dir, duck, rows_of
from pyspark.sql import functions as F

from crashlens.plans import charge_pairs, csv_load, death_odds, monthly, unit_table
from crashlens.schemas import TABLE_NAMES, string_columns, table_schema
from crashlens.sources.extracts import MissingColumnError, read_extract, read_table

CASES = {
    charge_pairs.charge_pair_lift_job: charge_pairs.CHARGE_PAIR_LIFT_SQL,
    monthly.crash_summary_by_month_job: monthly.CRASH_SUMMARY_BY_MONTH_SQL,
    monthly.report_completeness_by_month_job: monthly.REPORT_COMPLETENESS_BY_MONTH_SQL,
    unit_table.unit_analysis_table_job: unit_table.UNIT_ANALYSIS_TABLE_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", CASES, ids=lambda job: job.__name__)
def test_equals_sql(spark, job, folder):
    assert_same_rows(job(spark, data_dir(folder)), duck(CASES[job], data_dir(folder)))


def test_charge_pairs_by_hand(spark):
    # Made-up charges; the second row is a repeat.
    rows = [(1, 1, 1, "A"), (1, 1, 1, "A"), (1, 1, 1, "b"), (2, 1, 1, "A"), (2, 1, 1, None), (3, 1, 1, "b"), (4, 1, 1, "")]
    charge = spark.createDataFrame([(*r, None) for r in rows], table_schema("crash_charge"))
    assert rows_of(charge_pairs.charge_pair_lift(charge).toPandas()) == [("A", "b", 2, 2, 1, 1)]
    assert charge_pairs.charge_pair_lift(charge.limit(0)).count() == 0


def test_report_delays_by_hand(spark):
    event = spark.createDataFrame([(1, dt.datetime(2021, 5, 31, 23, 59)), (2, None)], table_schema("crash_event"))
    times = [(1, 1, dt.datetime(2021, 6, 1)), (1, 1, dt.datetime(2021, 9, 1)), (1, 2, dt.datetime(2021, 5, 31)), (2, 1, dt.datetime(2021, 6, 1))]
    reports = spark.createDataFrame(
        [(i, crash, unit, 1, at, *[None] * 13) for i, (crash, unit, at) in enumerate(times)], table_schema("crash_person_report")
    )
    got = monthly.report_completeness_by_month(event, reports).toPandas()
    assert rows_of(got) == [("2021-05", 0, 1, 1, 0.5), ("2021-05", 1, 1, 2, 1)]


def test_death_odds_minimise_the_penalised_loss(spark):
    person = read_table(spark, data_dir("sf0.01"), "crash_person")
    got = {r.term: r for r in death_odds.death_odds_model(person).collect()}
    beta = np.array([math.log(r.odds_ratio) for r in got.values()])
    pdf = person.where("DEATH_CNT IS NOT NULL").toPandas()
    x = np.column_stack(
        [
            np.ones(len(pdf)),
            pdf.PRSN_ALC_RSLT_ID == "Positive",
            pdf.PRSN_GNDR_ID == "MALE",
            pdf.PRSN_TYPE_ID == "DRIVER OF MOTORCYCLE TYPE VEHICLE",
            pdf.PRSN_TYPE_ID == "PEDESTRIAN",
            pdf.PRSN_AGE >= 65,
        ]
    ).astype(float)
    y = (pdf.DEATH_CNT > 0).to_numpy(float)
    slope = x.T @ (1 / (1 + np.exp(-x @ beta)) - y) + np.array([0, 1, 1, 1, 1, 1]) * beta
    assert np.abs(slope).max() < 1e-6
    assert [r.persons for r in got.values()] == x.sum(0).tolist() and [r.deaths for r in got.values()] == (x.T @ y).tolist()


def test_death_odds_without_deaths_or_persons(spark):
    person = read_table(spark, data_dir("sf0.001"), "crash_person")
    assert [r.odds_ratio for r in death_odds.death_odds_model(person.where("DEATH_CNT = 0")).collect()] == [0.0, *[1.0] * 5]
    assert [r.odds_ratio for r in death_odds.death_odds_model(person.limit(0)).collect()] == [None, *[1.0] * 5]


def _write_csv(df, path):
    df.write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)


def test_csv_delivery_keeps_every_value(spark, scratch):
    for table in TABLE_NAMES:
        df = read_table(spark, data_dir("sf0.001"), table).limit(20)
        # Made-up text with everything that CSV could spoil.
        odd = ' "a", \\"b\\ é,""'
        df = df.withColumns(dict.fromkeys(string_columns(table), F.lit(odd)))
        _write_csv(df.select(*reversed(df.columns)), f"{scratch}/{table}.csv")
    totals = csv_load.load_csv_delivery(spark, scratch, f"{scratch}/tables").collect()
    assert len(totals) == 40 and all(r.filled == r.rows for r in totals if r.column_name == "CHARGE")
    charges = spark.read.parquet(f"{scratch}/tables/crash_charge.parquet")
    assert {r.CHARGE for r in charges.collect()} == {odd}


def test_csv_lines(spark, scratch):
    path = os.path.join(scratch, "crash_damage.csv")
    with open(path, "w") as f:
        f.write('CRASH_ID,DAMAGED_PROPERTY\n1,"FENCE\nAND GATE"\n' + "2,SIGN\n" * 50_000)
    whole = read_extract(spark, path, "crash_damage", "csv", multi_line=True)
    assert whole.count() == 50_001 and whole.first().DAMAGED_PROPERTY == "FENCE\nAND GATE"
    with pytest.raises(Exception, match="MALFORMED"):
        read_extract(spark, path, "crash_damage", "csv").collect()
    with pytest.raises(MissingColumnError, match="CHARGE"):
        read_extract(spark, path, "crash_charge", "csv")
