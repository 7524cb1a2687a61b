"""Plan shape: no Python in the row path, one shuffle per aggregate, pruned scans."""

import pytest

from tests.conftest import data_dir
from tradeflow.plans import feed, files, records, updates

BATCH_JOBS = [
    (feed, "client_product_totals"),
    (feed, "client_daily_counts"),
    (feed, "drop_late_records"),
    (feed, "totals_changelog"),
    (feed, "counts_changelog"),
    (feed, "redelivered_lines"),
    (feed, "line_validity"),
    (files, "reject_summary_per_file"),
    (records, "totals_changelog_records"),
    (updates, "totals_snapshot"),
    (updates, "totals_json_snapshot"),
]


@pytest.fixture(autouse=True)
def nothing_cached(spark):
    """Plans here show how tables are scanned, not copies that other tests have cached."""
    spark.catalog.clearCache()


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module, job", BATCH_JOBS)
def test_no_python_evaluation(spark, module, job):
    plan = physical_plan(getattr(module, job)(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_totals_shuffle_once_and_read_only_the_line(spark):
    df = feed.client_product_totals(spark, data_dir("sf0.001"))
    plan = physical_plan(df)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "ReadSchema: struct<value:binary>" in plan
    assert "partial_sum" in plan


@pytest.mark.parametrize("job", ["totals_changelog", "drop_late_records"])
def test_running_aggregates_shuffle_rows_once(spark, job):
    # One exchange of rows, and one each of block totals to sum and to carry them.
    assert physical_plan(getattr(feed, job)(spark, data_dir("sf0.001"))).count("Exchange hashpartitioning") <= 3
