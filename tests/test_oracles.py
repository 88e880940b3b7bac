"""Each job equals its reference SQL over the landed tables."""

import os

import pytest

from compare import diff, duck
from conftest import data_root
from oracles import ORACLES


@pytest.fixture(scope="module")
def cons():
    return {}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_reference_sql(spark, cons, folder, name):
    data_dir = os.path.join(data_root(), folder)
    if folder not in cons:
        cons[folder] = duck(data_dir)
    job, sql = ORACLES[name]
    problem = diff(job(spark, data_dir), cons[folder], sql)
    assert problem is None, problem
