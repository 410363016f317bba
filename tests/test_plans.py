"""Plan shape and invariance: no Python evaluation, no cartesian joins, order-independent results."""

import contextlib
import re
import io
import tempfile

import pytest
from pyspark.sql import functions as F

from crash_tables import data_dir, rows_of
from crashlens.plans import (
    alcohol,
    body_styles,
    casualties,
    damage,
    intake,
    licence_states,
    profiles,
    speeding,
    subtotals,
    two_wheelers,
    unit_table,
)
from crashlens.sources.extracts import CrashExtracts, load_extracts, read_table
from test_analyses import CASES

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job,sql", CASES)
def test_no_python_or_cartesian_nodes(spark, job, sql):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert not [node for node in FORBIDDEN if node in plan]


def test_pair_count_reads_only_the_key(spark):
    x = load_extracts(spark, data_dir("sf0.001"))
    plan = _plan(two_wheelers.unit_person_pairs(x.unit, x.person))
    assert plan.count("ReadSchema: struct<CRASH_ID:bigint>") == 2


def test_speed_filter_reaches_the_scan(spark):
    x = load_extracts(spark, data_dir("sf0.001"))
    plan = _plan(speeding.speeding_charges(x.charge))
    assert "StringContains(CHARGE,PEED)" in plan


def test_frequency_filter_is_a_semi_join(spark):
    x = load_extracts(spark, data_dir("sf0.001"))
    plan = _plan(speeding.top_colour_units(x.unit))
    assert "LeftSemi" in plan and "CartesianProduct" not in plan


def test_repeats_and_conflicts_are_looked_for_among_shared_keys(spark):
    rules = intake.validation_rules(load_extracts(spark, data_dir("sf0.001")))
    plans = [_plan(rows) for _, rule, rows in rules if rule in ("exact_repeat", "key_conflict")]
    assert len(plans) == 6 and all("LeftSemi" in plan for plan in plans)


def test_unit_table_shuffles_whole_rows_only_if_repeated(spark):
    tables = ("crash_unit", "crash_event", "crash_person_report", "crash_charge")
    plan = _plan(unit_table.unit_analysis_table(*(read_table(spark, data_dir("sf0.001"), t) for t in tables)))
    assert plan.count("LeftAnti") >= 2 and plan.count("LeftSemi") >= 2


def test_subtotals_shuffle_no_crash_ids_for_their_levels(spark, monkeypatch):
    monkeypatch.setattr(subtotals, "UNITS_PER_TASK", 100)
    event, unit = (read_table(spark, data_dir("sf0.001"), t) for t in ("crash_event", "crash_unit"))
    plan = _plan(subtotals.casualty_subtotals(event, unit))
    keys = re.findall(r"hashpartitioning\((.*?)\)", plan)
    assert any("by_make" in k for k in keys) and not any("by_make" in k and "CRASH_ID" in k for k in keys)


def _scrambled(x: CrashExtracts, parts: int, seed: int) -> CrashExtracts:
    def s(df):
        return df.orderBy(F.rand(seed)).repartition(parts)

    return CrashExtracts(unit=s(x.unit), person=s(x.person), charge=s(x.charge), damage=s(x.damage))


ANALYSES = [
    lambda x: casualties.casualty_make_band(x.unit),
    lambda x: casualties.make_casualty_ranking(x.unit),
    lambda x: licence_states.top_female_licence_state(x.person),
    lambda x: alcohol.alcohol_zip_pairs_top5(x.unit, x.person),
    lambda x: alcohol.alcohol_zip_crashes_top5(x.unit, x.person),
    lambda x: body_styles.body_style_winning_makes(x.unit),
    lambda x: body_styles.top_ethnicity_per_body_style(x.unit, x.person),
    lambda x: damage.severe_insured_crashes(x.unit, x.damage),
    lambda x: speeding.speeding_make_counts_all(x.unit, x.person, x.charge),
    lambda x: speeding.speeding_makes_top_states(x.unit, x.person, x.charge),
    lambda x: profiles.crash_summary(x.unit, x.person, x.charge, x.damage),
]


@pytest.mark.parametrize("analysis", ANALYSES)
def test_row_order_and_partitioning_do_not_matter(spark, analysis):
    x = load_extracts(spark, data_dir("odd"))
    want = rows_of(analysis(x).toPandas())
    for parts, seed in ((1, 3), (13, 11)):
        assert rows_of(analysis(_scrambled(x, parts, seed)).toPandas()) == want


def _windows_without_aggregate_below(plan: str) -> list[str]:
    """Window nodes of the physical tree that have no hash aggregation beneath them."""
    tree = plan.split("\n\n")[0].splitlines()
    bad = []
    for i, line in enumerate(tree):
        if not re.search(r"\bWindow \(", line):
            continue
        depth = len(line) - len(line.lstrip(" :+-"))
        below = []
        for other in tree[i + 1 :]:
            if len(other) - len(other.lstrip(" :+-")) <= depth:
                break
            below.append(other)
        if not any("HashAggregate" in b for b in below):
            bad.append(line.strip())
    return bad


@pytest.mark.parametrize("job,sql", CASES)
def test_windows_only_over_aggregates(spark, job, sql):
    assert _windows_without_aggregate_below(_plan(job(spark, data_dir("sf0.001")))) == []


def test_window_check_flags_fact_row_windows(spark):
    from pyspark.sql import Window

    units = load_extracts(spark, data_dir("sf0.001")).unit
    over_rows = units.withColumn("r", F.dense_rank().over(Window.orderBy("VEH_MAKE_ID")))
    assert _windows_without_aggregate_below(_plan(over_rows))
