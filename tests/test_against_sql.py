"""Every job with one exact answer gives the rows of its plain-SQL statement.

The statements (``tillstar.plans.sql_equivalents``) are written independently
of the DataFrame code and run by DuckDB over the same source files, on the
smallest scale and on the folder of odd rows (nulls, repeats, repeated keys).
"""

from __future__ import annotations

import pytest

from support import assert_same_rows
from tillstar.jobs import audits, reports, storage, warehouse
from tillstar.plans import sql_equivalents as sql

JOB_MODULES = [warehouse, reports, audits, storage]


def jobs_with_sql() -> list[tuple[str, object]]:
    found = []
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and getattr(fn, "__module__", None) == module.__name__ \
                    and hasattr(sql, name.upper() + "_SQL"):
                found.append((name, fn))
    return sorted(found)


JOBS = jobs_with_sql()


def test_most_jobs_have_sql():
    assert len(JOBS) >= 60


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_job_matches_sql_small(spark, sf_small, name, job):
    assert_same_rows(job(spark, sf_small), getattr(sql, name.upper() + "_SQL"), sf_small)


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_job_matches_sql_odd(spark, odd, name, job):
    assert_same_rows(job(spark, odd), getattr(sql, name.upper() + "_SQL"), odd)
