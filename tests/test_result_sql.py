"""Each batch job against the SQL beside it, run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from evenkeel.plans import classifier, fleet, notifications
from evenkeel.plans.statements import result_sql
from evenkeel.testing import compare, duckdb_tables

SQL = result_sql()
JOBS = {
    name: getattr(module, name)
    for name in SQL
    for module in (fleet, notifications, classifier)
    if hasattr(module, name)
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_sql(spark, small_tables, data_root, which, name):
    import os

    tables = small_tables if which == "small" else os.path.join(data_root, "odd")
    if not os.path.isdir(tables):
        pytest.skip("no odd tables")
    ok, detail = compare(JOBS[name](spark, tables), duckdb_tables(tables), SQL[name])
    assert ok, detail


def test_every_batch_job_with_sql_is_checked():
    assert len(JOBS) >= 35
