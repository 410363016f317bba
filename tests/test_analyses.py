"""Every analysis with reference SQL against DuckDB, on real and hand-built deliveries."""

import importlib
import tempfile

import pytest

from crash_tables import assert_same_rows, data_dir, duck
from tiny import write_tiny

MODULES = [
    "fatalities",
    "two_wheelers",
    "licence_states",
    "casualties",
    "body_styles",
    "alcohol",
    "damage",
    "speeding",
    "profiles",
    "injuries",
    "factors",
]


def _cases():
    for m in MODULES:
        module = importlib.import_module(f"crashlens.plans.{m}")
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                job = getattr(module, f"{name}_job", None)
                if job is not None:
                    yield pytest.param(job, getattr(module, attr), id=name)


CASES = list(_cases())


@pytest.fixture(scope="module")
def tiny_dir():
    return write_tiny(tempfile.mkdtemp(prefix="crashlens-tiny-"))


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_sql_sf0001(spark, job, sql):
    d = data_dir("sf0.001")
    assert_same_rows(job(spark, d), duck(sql, d))


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_sql_odd(spark, job, sql):
    d = data_dir("odd")
    assert_same_rows(job(spark, d), duck(sql, d))


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_sql_tiny(spark, tiny_dir, job, sql):
    assert_same_rows(job(spark, tiny_dir), duck(sql, tiny_dir))


def test_case_count():
    assert len(CASES) >= 40
