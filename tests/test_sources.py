"""Reading extracts by column name, from Parquet and CSV."""

import os

import pytest
from pyspark.sql import functions as F

from crash_tables import data_dir, rows_of
from crashlens.plans import alcohol, fatalities, speeding
from crashlens.schemas import TABLE_COLUMNS, TABLE_NAMES
from crashlens.sources.extracts import MissingColumnError, load_extracts, read_extract


def test_reads_by_name_ignoring_order_and_extras(spark, scratch):
    src = spark.read.parquet(os.path.join(data_dir("sf0.001"), "crash_person.parquet"))
    shuffled = src.select(*reversed(src.columns)).withColumn("EXTRA_COLUMN", F.lit("x"))
    path = os.path.join(scratch, "person")
    shuffled.write.parquet(path)
    df = read_extract(spark, path, "crash_person")
    assert df.columns == [name for name, _ in TABLE_COLUMNS["crash_person"]]
    assert rows_of(df.toPandas()) == rows_of(src.toPandas())


def test_missing_column_fails_with_its_name(spark, scratch):
    src = spark.read.parquet(os.path.join(data_dir("sf0.001"), "crash_unit.parquet")).drop("VEH_MAKE_ID")
    path = os.path.join(scratch, "unit")
    src.write.parquet(path)
    with pytest.raises(MissingColumnError, match="VEH_MAKE_ID"):
        read_extract(spark, path, "crash_unit")


def test_csv_round_trip_gives_same_answers(spark, scratch):
    parquet_dir = data_dir("odd")
    x = load_extracts(spark, parquet_dir)
    for table in TABLE_NAMES:
        (
            x.table(table)
            .write.option("header", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(os.path.join(scratch, f"{table}.csv"))
        )
    y = load_extracts(spark, scratch, fmt="csv")
    for table in TABLE_NAMES:
        assert rows_of(y.table(table).toPandas()) == rows_of(x.table(table).toPandas()), table
    for fn, args in [
        (fatalities.male_fatality_rows, ("person",)),
        (alcohol.alcohol_zip_pairs_top5, ("unit", "person")),
        (speeding.speeding_makes_outside_top_states, ("unit", "person", "charge")),
    ]:
        want = fn(*[getattr(x, a) for a in args]).toPandas()
        got = fn(*[getattr(y, a) for a in args]).toPandas()
        assert rows_of(got) == rows_of(want)


def test_zip_keeps_leading_zeros_and_placeholders(spark):
    x = load_extracts(spark, data_dir("odd"))
    values = {r[0] for r in x.person.select("DRVR_ZIP").distinct().collect()}
    assert any(v is not None and v.startswith("0") for v in values)
    assert dict(x.person.dtypes)["DRVR_ZIP"] == "string"


def test_names_match_case_insensitively(spark, scratch):
    src = spark.read.parquet(os.path.join(data_dir("sf0.001"), "crash_damage.parquet"))
    lower = src.select(*[F.col(c).alias(c.lower()) for c in src.columns])
    path = os.path.join(scratch, "damage")
    lower.write.parquet(path)
    df = read_extract(spark, path, "crash_damage")
    assert df.columns == ["CRASH_ID", "DAMAGED_PROPERTY"]
    assert df.count() == src.count()
