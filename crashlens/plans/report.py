"""Run all eight analyses, as the original jobs compute them and as their questions ask.

Each result is written as a Parquet table ``<output_dir>/<analysis>/<form>``; the returned
report lists every result with its row count, read back from the stored table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.plans import alcohol, body_styles, casualties, damage, fatalities, licence_states, speeding, two_wheelers
from crashlens.sources.extracts import CrashExtracts, load_extracts
from crashlens.workspace import new_work_dir

Analysis = Callable[[CrashExtracts], DataFrame]

# (analysis, form, result name, how to compute it from the extracts)
ANALYSES: list[tuple[str, str, str, Analysis]] = [
    ("male_fatalities", "written", "male_fatality_rows", lambda x: fatalities.male_fatality_rows(x.person)),
    ("male_fatalities", "asked", "male_fatality_crashes", lambda x: fatalities.male_fatality_crashes(x.person)),
    ("two_wheelers", "written", "unit_person_pairs", lambda x: two_wheelers.unit_person_pairs(x.unit, x.person)),
    ("two_wheelers", "asked", "two_wheeler_units", lambda x: two_wheelers.two_wheeler_units(x.unit)),
    (
        "female_licence_state",
        "written",
        "top_female_licence_state",
        lambda x: licence_states.top_female_licence_state(x.person),
    ),
    (
        "female_licence_state",
        "asked",
        "top_female_licence_state_crashes",
        lambda x: licence_states.top_female_licence_state_crashes(x.person),
    ),
    ("casualty_makes", "written", "casualty_make_band", lambda x: casualties.casualty_make_band(x.unit)),
    ("casualty_makes", "asked", "casualty_make_band_asked", lambda x: casualties.casualty_make_band_asked(x.unit)),
    ("body_style_groups", "written", "distinct_winning_makes", lambda x: body_styles.distinct_winning_makes(x.unit)),
    (
        "body_style_groups",
        "asked",
        "top_ethnicity_per_body_style",
        lambda x: body_styles.top_ethnicity_per_body_style(x.unit, x.person),
    ),
    ("alcohol_zips", "written", "alcohol_zip_pairs_top5", lambda x: alcohol.alcohol_zip_pairs_top5(x.unit, x.person)),
    ("alcohol_zips", "asked", "alcohol_zip_crashes_top5", lambda x: alcohol.alcohol_zip_crashes_top5(x.unit, x.person)),
    ("severe_insured", "written", "severe_insured_crashes", lambda x: damage.severe_insured_crashes(x.unit, x.damage)),
    (
        "severe_insured",
        "asked",
        "severe_insured_undamaged_crashes",
        lambda x: damage.severe_insured_undamaged_crashes(x.unit, x.damage),
    ),
    (
        "speeding_makes",
        "written",
        "speeding_makes_outside_top_states",
        lambda x: speeding.speeding_makes_outside_top_states(x.unit, x.person, x.charge),
    ),
    (
        "speeding_makes",
        "asked",
        "speeding_makes_top_states",
        lambda x: speeding.speeding_makes_top_states(x.unit, x.person, x.charge),
    ),
]


def write_analysis_report(spark: SparkSession, extracts: CrashExtracts, output_dir: str) -> DataFrame:
    """Compute and store every analysis in both forms; report (analysis, form, result, rows, path)."""
    reports = []
    for analysis, form, result, compute in ANALYSES:
        target = f"{output_dir}/{analysis}/{form}"
        compute(extracts).write.mode("overwrite").parquet(target)
        reports.append(
            spark.read.parquet(target)
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(
                F.lit(analysis).alias("analysis"),
                F.lit(form).alias("form"),
                F.lit(result).alias("result"),
                "rows",
                F.lit(target).alias("path"),
            )
        )
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def crash_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every analysis in both forms, stored as tables; one row per result with its row count and path."""
    return write_analysis_report(spark, load_extracts(spark, data_dir), new_work_dir(spark, "crash_analysis_report"))
