"""Helpers shared by the tests of the crash analyses."""

import math
import os

import duckdb
import pandas as pd

DATA_ROOT = os.environ["TEST_DATA_DIR"]
TABLES = ("crash_unit", "crash_person", "crash_charge", "crash_damage")
DATED_TABLES = ("crash_event", "crash_person_report")


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


def _value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() and abs(v) < 2**53 else round(v, 9)
    if isinstance(v, (str, bool)):
        return v
    try:
        return int(v)
    except (TypeError, ValueError):
        return v


def rows_of(pdf) -> list[tuple]:
    """Rows of a pandas frame as comparable tuples, sorted (a multiset)."""
    return sorted((tuple(_value(v) for v in r) for r in pdf.astype(object).itertuples(index=False)), key=repr)


def duck(sql: str, directory: str | None = None, frames: dict | None = None) -> pd.DataFrame:
    """Run DuckDB SQL over the crash tables of a folder, or over given pandas frames."""
    con = duckdb.connect()
    if directory is not None:
        for t in (*TABLES, *(t for t in DATED_TABLES if os.path.exists(f"{directory}/{t}.parquet"))):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{directory}/{t}.parquet')")
    for name, frame in (frames or {}).items():
        con.register(name, frame)
    return con.execute(sql).df()


def assert_same_rows(spark_df, expected: pd.DataFrame):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns)
    assert rows_of(got) == rows_of(expected)
