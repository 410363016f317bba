"""An empty delivery: every analysis runs, single numbers are 0, everything else is empty."""

import tempfile

import pytest

from crash_tables import duck, rows_of
from test_analyses import CASES
from tiny import write_tiny


@pytest.fixture(scope="module")
def empty_dir():
    return write_tiny(tempfile.mkdtemp(prefix="crashlens-empty-"), empty=True)


@pytest.mark.parametrize("job,sql", CASES)
def test_empty_delivery(spark, empty_dir, job, sql):
    got = job(spark, empty_dir).toPandas()
    assert rows_of(got) == rows_of(duck(sql, empty_dir))
    if len(got) == 1 and len(got.columns) == 1:
        assert got.iloc[0, 0] == 0
