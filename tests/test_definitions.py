"""Check every job with an exact result against its reference SQL on each dataset."""

import re

import pytest

from tallyweir.definitions import get_reference_sql
from tallyweir.jobs import JOBS
from tests.awkward import generate_extreme_date_tables
from tests.support import assert_matches_reference_sql, write_tables

EXACT_JOBS = [name for name, job in JOBS.items() if get_reference_sql(job)]
TIMED_JOBS = [
    name
    for name in EXACT_JOBS
    if re.search(r"_time|_at\b", get_reference_sql(JOBS[name]))
]
# This job emits a row per hour between the first and last arrival: 88 million per event type here.
TIMED_JOBS.remove("traffic_anomalies")


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_reference_sql(spark, data_dir, name):
    job = JOBS[name]
    assert_matches_reference_sql(job(spark, data_dir), job, data_dir)


@pytest.fixture(scope="module")
def far_flung_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("far_flung"), **generate_extreme_date_tables()
    )


@pytest.mark.parametrize("name", TIMED_JOBS)
def test_job_matches_reference_sql_on_extreme_dates(spark, far_flung_dir, name):
    job = JOBS[name]
    assert_matches_reference_sql(job(spark, far_flung_dir), job, far_flung_dir)
