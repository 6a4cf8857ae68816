"""Every job with an exact statement in SQL matches DuckDB on the sf0.01 tables."""

from __future__ import annotations

import pytest

from deckhand.catalog import JOBS
from tests.compare import assert_same_rows

WITH_SQL = [j for j in JOBS if j.oracle_sql]


@pytest.mark.parametrize("job", WITH_SQL, ids=[j.name for j in WITH_SQL])
def test_matches_oracle(spark, duck, root, job):
    df = job.run(spark, root)
    assert_same_rows(df, duck, job.oracle_sql)
