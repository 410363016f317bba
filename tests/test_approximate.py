"""Approximate profiles stay within their stated error of the exact answers."""

import pytest

from crash_tables import data_dir, duck
from crashlens.plans import approximate

DIRS = [data_dir("sf0.01"), data_dir("odd")]


def _close(estimate, exact):
    return abs(estimate - exact) <= (5 if exact <= 100 else 0.05 * exact)


@pytest.mark.parametrize("d", DIRS)
def test_distinct_vehicles(spark, d):
    got = {r[0]: r[1] for r in approximate.approx_distinct_vehicles_job(spark, d).collect()}
    exact = duck(
        "SELECT VEH_BODY_STYL_ID, count(DISTINCT VIN) FROM crash_unit WHERE VIN IS NOT NULL GROUP BY 1", d
    )
    want = {r[0]: r[1] for r in exact.itertuples(index=False)}
    assert set(got) == set(want)
    assert all(_close(got[k], want[k]) for k in want)


@pytest.mark.parametrize("d", DIRS)
def test_distinct_crashes_by_state(spark, d):
    got = {r[0]: r[1] for r in approximate.approx_distinct_crashes_by_state_job(spark, d).collect()}
    exact = duck("SELECT DRVR_LIC_STATE_ID, count(DISTINCT CRASH_ID) FROM crash_person GROUP BY 1", d)
    want = {r[0]: r[1] for r in exact.itertuples(index=False)}
    assert set(got) == set(want)
    assert all(_close(got[k], want[k]) for k in want)


@pytest.mark.parametrize("d", DIRS)
def test_top_makes(spark, d):
    got = {r[0]: r[1] for r in approximate.approx_top_makes_job(spark, d).collect()}
    exact = duck("SELECT VEH_MAKE_ID, count(*) AS n FROM crash_unit WHERE VEH_MAKE_ID IS NOT NULL GROUP BY 1", d)
    counts = {r[0]: r[1] for r in exact.itertuples(index=False)}
    total = int(duck("SELECT count(*) FROM crash_unit", d).iloc[0, 0])
    assert len(got) == min(10, len(counts))
    assert all(abs(got[m] - counts[m]) <= 0.005 * total for m in got)
    tenth = sorted(counts.values(), reverse=True)[min(10, len(counts)) - 1]
    assert all(m in got for m, n in counts.items() if n > tenth + 0.01 * total)


@pytest.mark.parametrize("d", DIRS)
def test_age_quantiles(spark, d):
    got = {r[0]: (r[1], r[2], r[3]) for r in approximate.approx_age_quantiles_job(spark, d).collect()}
    ages = duck("SELECT PRSN_GNDR_ID, PRSN_AGE FROM crash_person WHERE PRSN_AGE IS NOT NULL", d)
    groups = {}
    for g, a in ages.itertuples(index=False):
        groups.setdefault(None if g is None or g != g else g, []).append(int(a))
    assert set(got) == set(groups)
    for g, values in groups.items():
        values.sort()
        n = len(values)
        for q, estimate in zip((0.25, 0.5, 0.75), got[g]):
            lo = values[max(0, int(q * n - 0.01 * n) - 1)]
            hi = values[min(n - 1, int(q * n + 0.01 * n))]
            assert lo <= estimate <= hi, (g, q, estimate, lo, hi)
