"""Each table-reading job returns the same rows as its SQL statement."""

import os

import pytest

from cabmart.plans import jobs
from cabmart.plans.oracle import statements
from tests.compare import diff, duck, multiset

NAMES = sorted(statements())


@pytest.fixture(scope="module")
def sql_cache():
    return {}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_statement(spark, data_root, name, folder, sql_cache):
    data_dir = os.path.join(data_root, folder)
    if folder not in sql_cache:
        sql_cache[folder] = duck(data_dir)
    expected = sql_cache[folder].execute(statements()[name]).fetchall()
    got = getattr(jobs, name)(spark, data_dir).collect()
    assert multiset(got) == multiset(expected), diff(got, expected)
