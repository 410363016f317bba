"""Revised figures, subtotals, surges, crash waves, make risks and the public release."""

import datetime as dt

import numpy as np
import pytest
from crash_tables import assert_same_rows, data_dir, duck, rows_of

from crashlens.plans import make_risks, public_release, revisions, subtotals, surges, waves
from crashlens.schemas import table_schema

CASES = {
    revisions.figures_as_known_on_job: revisions.FIGURES_AS_KNOWN_ON_SQL,
    subtotals.casualty_subtotals_job: subtotals.CASUALTY_SUBTOTALS_SQL,
    surges.unusual_months_job: surges.UNUSUAL_MONTHS_SQL,
    waves.crash_waves_by_zip_job: waves.CRASH_WAVES_BY_ZIP_SQL,
    make_risks.make_casualties_expected_job: make_risks.MAKE_CASUALTIES_EXPECTED_SQL,
    public_release.public_person_release: public_release.PUBLIC_PERSON_RELEASE_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job", CASES, ids=lambda job: job.__name__)
def test_equals_sql(spark, job, folder):
    assert_same_rows(job(spark, data_dir(folder)), duck(CASES[job], data_dir(folder)))


def made(spark, table, rows):
    """A made-up extract from partly filled rows."""
    schema = table_schema(table)
    return spark.createDataFrame([tuple(row.get(name) for name in schema.names) for row in rows], schema)


def report(number, crash, at, injured, dead, unit=1):
    names = ("REPORT_ID", "CRASH_ID", "UNIT_NBR", "PRSN_NBR", "REPORT_DATE", "TOT_INJRY_CNT", "DEATH_CNT")
    return dict(zip(names, (number, crash, unit, 1, at, injured, dead), strict=True))


def test_revised_figures_by_hand(spark):
    events = made(spark, "crash_event", [{"CRASH_ID": 1, "CRASH_DATE": dt.datetime(2021, 11, 30, 23, 59)}, {"CRASH_ID": 2}])
    reports = [
        report(5, 1, dt.datetime(2021, 12, 31, 23, 59), 1, 0),  # injured at first
        report(9, 1, dt.datetime(2022, 1, 10), 0, 1),  # then dead
        report(8, 1, dt.datetime(2022, 1, 10), 1, 0),  # replaced in the same minute
        report(1, 1, dt.datetime(2021, 10, 1), None, None, unit=2),  # dated before its crash
        report(2, 2, dt.datetime(2022, 3, 1), 1, 1),  # a crash without date, yet the latest report
    ]
    got = revisions.figures_as_known_on(events, made(spark, "crash_person_report", reports)).toPandas()
    assert rows_of(got) == [
        ("2021-11", "2021-11", 1, 0, 0),
        ("2021-11", "2021-12", 2, 1, 0),
        ("2021-11", "2022-01", 2, 0, 1),
        ("2021-11", "2022-02", 2, 0, 1),
        ("2021-11", "2022-03", 2, 0, 1),
    ]


def test_subtotals_add_up_and_keep_missing_values_apart(spark):
    units = [
        {"CRASH_ID": 1, "VEH_MAKE_ID": None, "VEH_LIC_STATE_ID": "Ohio", "TOT_INJRY_CNT": 2},
        {"CRASH_ID": 1, "VEH_MAKE_ID": "A", "VEH_LIC_STATE_ID": "Ohio", "DEATH_CNT": 1},
    ]
    got = subtotals.casualty_subtotals(made(spark, "crash_event", []), made(spark, "crash_unit", units)).collect()
    by_make = {(r.by_make, r.make): (r.crashes, r.units, r.injured, r.deaths) for r in got if not r.by_state and not r.by_month}
    assert by_make == {(False, None): (1, 2, 2, 1), (True, None): (1, 1, 2, 0), (True, "A"): (1, 1, 0, 1)}
    for level in {(r.by_make, r.by_state, r.by_month) for r in got}:
        rows = [r for r in got if (r.by_make, r.by_state, r.by_month) == level]
        assert (sum(r.units for r in rows), sum(r.injured for r in rows), sum(r.deaths for r in rows)) == (2, 2, 1)
    assert subtotals.casualty_subtotals(made(spark, "crash_event", []), made(spark, "crash_unit", [])).count() == 0


def test_months_without_crashes_count_as_zero(spark):
    # One crash in each of six months, none for seven months, then four in one month.
    months = [(2020, m) for m in range(1, 7)] + [(2021, 2)] * 4
    events = [{"CRASH_ID": i, "CRASH_DATE": dt.datetime(y, m, 28)} for i, (y, m) in enumerate(months)]
    persons = [{"CRASH_ID": i, "DRVR_LIC_STATE_ID": "Ohio"} for i in range(len(months))] * 2
    rows = surges.unusual_months(made(spark, "crash_event", events), made(spark, "crash_person", persons)).collect()
    got = {r.month: r for r in rows}
    assert len(rows) == 14 and got["2020-09"].crashes == 0 and got["2020-12"].expected is None
    last, before = got["2021-02"], [1] * 5 + [0] * 7
    assert last.crashes == 4 and last.expected == pytest.approx(np.mean(before))
    assert last.score == pytest.approx((4 - np.mean(before)) / np.std(before, ddof=1))


def _drawn_intervals(units, draws=4000):
    """Intervals by drawing whole crashes, one by one."""
    rng = np.random.default_rng(4)
    crashes = sorted({u["CRASH_ID"] for u in units})
    counts = {m: np.zeros((len(crashes), 2)) for m in {u["VEH_MAKE_ID"] for u in units}}
    for u in units:
        counts[u["VEH_MAKE_ID"]][crashes.index(u["CRASH_ID"])] += (1, u.get("DEATH_CNT") or 0)
    picks = rng.integers(0, len(crashes), (draws, len(crashes)))
    for make, table in counts.items():
        totals = table[picks].sum(1)
        rates = totals[totals[:, 0] > 0]
        yield make, np.quantile(rates[:, 1] / rates[:, 0], [0.025, 0.975])


def test_death_rate_intervals_equal_drawn_crashes(spark):
    rng = np.random.default_rng(6)
    units = [
        {"CRASH_ID": crash, "VEH_MAKE_ID": make, "DEATH_CNT": int(rng.random() < 0.2) * int(rng.integers(1, 5))}
        for crash in range(250)
        for make in rng.choice(["A", "B", None], rng.integers(1, 5)).tolist()
    ] + [{"CRASH_ID": 999, "VEH_MAKE_ID": "C"}]
    table = made(spark, "crash_unit", units)
    got = {r.VEH_MAKE_ID: r for r in make_risks.death_rate_intervals(table).collect()}
    for make, (low, high) in _drawn_intervals(units):
        allowed = (high - low) / 10 + 1 / got[make].units
        assert abs(got[make].low - low) <= allowed and abs(got[make].high - high) <= allowed
        assert got[make].low <= got[make].rate <= got[make].high
    assert (got["C"].units, got["C"].deaths, got["C"].low, got["C"].high) == (1, 0, 0, 0)
    again = make_risks.death_rate_intervals(table.repartition(7).orderBy("DEATH_CNT"))
    assert {r.VEH_MAKE_ID: r for r in again.collect()} == got
    assert make_risks.death_rate_intervals(table.limit(0)).count() == 0


def test_nobody_stands_out_in_the_release(spark):
    rows = public_release.public_person_release(spark, data_dir("sf0.01")).toPandas()
    for hidden, group in rows[rows.hidden < 5].groupby("hidden"):
        shown = [t for t in public_release.TRAITS[: 5 - hidden]]
        assert group.groupby(shown, dropna=False).size().min() >= public_release.CROWD
        assert group[[t for t in public_release.TRAITS if t not in shown]].isna().all(axis=None)


def test_crash_waves_by_hand(spark):
    def at(hour, minute=0):
        return dt.datetime(2021, 1, 1) + dt.timedelta(hours=hour, minutes=minute)

    # Crashes 1 to 3 lie six hours apart at most; 4 comes a minute too late, with 5 at the same time.
    times = {1: at(0), 2: at(6), 3: at(7), 4: at(13, 1), 5: at(13, 1), 6: None, 7: at(8)}
    events = [{"CRASH_ID": crash, "CRASH_DATE": time} for crash, time in times.items()]
    zips = [(1, "75001"), (1, "75001"), (2, " 75001-1234"), (3, "75001"), (4, "75001"), (5, "75001"), (6, "75001")]
    zips += [(1, "75002"), (4, "75002"), (7, "7500"), (3, "7500"), (7, None), (3, None), (7, "UNKNOWN"), (3, "UNKNOWN")]
    persons = [{"CRASH_ID": crash, "UNIT_NBR": 1, "PRSN_NBR": i, "DRVR_ZIP": code} for i, (crash, code) in enumerate(zips)]
    event, person = made(spark, "crash_event", events), made(spark, "crash_person", persons)
    found = sorted(map(tuple, waves.crash_waves_by_zip(event, person).collect()))
    assert found == [("75001", at(0), at(7), 3), ("75001", at(13, 1), at(13, 1), 2)]
    assert waves.crash_waves_by_zip(event.limit(0), person).count() == 0
