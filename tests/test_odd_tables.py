"""On the small tables with NULLs, repeated rows and repeated keys, every job runs and
every job with a SQL statement still matches it."""

from __future__ import annotations

import pytest

from deckhand.catalog import JOBS
from tests.compare import assert_same_rows

WITH_SQL = [j for j in JOBS if j.oracle_sql]


@pytest.mark.parametrize("job", WITH_SQL, ids=[j.name for j in WITH_SQL])
def test_matches_oracle_on_odd_rows(spark, odd_duck, odd_root, job):
    assert_same_rows(job.run(spark, odd_root), odd_duck, job.oracle_sql)


NO_SQL = [j for j in JOBS if not j.oracle_sql]


@pytest.mark.parametrize("job", NO_SQL, ids=[j.name for j in NO_SQL])
def test_runs_on_odd_rows(spark, odd_root, job):
    job.run(spark, odd_root).collect()
