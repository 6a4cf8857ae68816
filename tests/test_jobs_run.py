"""Every registered job runs on the sf0.01 tables and returns rows."""

from __future__ import annotations

import pytest

from deckhand.catalog import JOBS


@pytest.mark.parametrize("job", JOBS, ids=[j.name for j in JOBS])
def test_job_returns_rows(spark, root, job):
    df = job.run(spark, root)
    assert df.limit(1).count() == 1
    assert len(df.columns) == len(set(df.columns))
