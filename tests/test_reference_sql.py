"""Every job with reference SQL returns exactly what DuckDB computes over the same tables."""

import pytest

from tests.conftest import data_dir
from tradeflow.plans import feed, files, reconcile, records, statements, streams, updates
from tests.compare import differences, duckdb_rows, duckdb_tables, spark_rows
from tradeflow.plans.oracle import reference_jobs, reference_sql

PLAN_MODULES = (feed, files, records, updates, streams, reconcile, statements)


def job_function(job):
    for module in PLAN_MODULES:
        fn = getattr(module, job, None)
        if fn is not None and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise LookupError(job)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", reference_jobs())
def test_job_matches_reference_sql(spark, job, scale):
    folder = data_dir(scale)
    got = spark_rows(job_function(job)(spark, folder))
    want = duckdb_rows(duckdb_tables(folder), reference_sql(job))
    assert differences(got, want) == []
