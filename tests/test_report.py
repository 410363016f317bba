"""The report stores every analysis in both forms; each stored result equals the analysis itself."""

import os

from crash_tables import data_dir, rows_of
from crashlens.plans.report import ANALYSES, write_analysis_report
from crashlens.sources.extracts import load_extracts


def test_report_round_trip(spark, scratch):
    x = load_extracts(spark, data_dir("odd"))
    report = {(r.analysis, r.form): r for r in write_analysis_report(spark, x, scratch).collect()}
    assert len(report) == len(ANALYSES) == 16
    assert {form for _, form in report} == {"written", "asked"}
    for analysis, form, _, compute in ANALYSES:
        entry = report[(analysis, form)]
        stored = spark.read.parquet(os.path.join(scratch, analysis, form))
        assert entry.rows == stored.count()
        assert rows_of(stored.toPandas()) == rows_of(compute(x).toPandas()), (analysis, form)
