"""Check every job with an exact result against its reference SQL, with and without slicing."""

import pytest

from rollcall.operators.slices import MAX_UNSLICED_ROWS
from rollcall.plans import streams
from tests.compare import assert_matches_sql
from tests.jobs import EXACT_JOBS, get_reference_sql

# Streaming jobs have their own tests, which feed them the edge-case tables in several batches.
BATCH_JOBS = [job for job in EXACT_JOBS if job.__module__ != streams.__name__]


@pytest.mark.parametrize("job", BATCH_JOBS)
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, job):
    assert_matches_sql(job(spark, awkward_dir), get_reference_sql(job), awkward_dir)


@pytest.mark.parametrize("job", EXACT_JOBS)
def test_matches_sql_on_sample_tables(spark, configure, small_dir, job):
    configure(MAX_UNSLICED_ROWS, "1000000")
    assert_matches_sql(job(spark, small_dir), get_reference_sql(job), small_dir)
