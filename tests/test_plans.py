"""Plan checks: time filters reach the Parquet scan, scans read only the
columns they need, and no plan evaluates Python."""

import os

import pytest

from feedpulse.plans import standard

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

# Queries that read a bounded time range of the logs.
RANGED = ["feed_kpis", "feed_trend", "feed_daily", "messenger_daily", "dau_by_os", "new_users_by_source",
          "user_daily", "gender_slice", "feed_metric_bins", "message_metric_bins", "intraday_metrics",
          "retention_by_source", "growth_accounting", "audience_drop", "user_ctr"]
# Queries over the whole logs.
WHOLE = ["slice_by_dims", "audience_metrics", "key_events", "service_overlap", "first_seen",
         "metric_time_bins", "daily_iqr_alerts", "period_changes", "approx_audience", "aa_test"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _log_scans(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan parquet" in line and "_actions" in line]


@pytest.mark.parametrize("name", RANGED)
def test_time_range_reaches_the_scan(spark, data_root, name):
    plan = _plan(getattr(standard, name)(spark, os.path.join(data_root, "sf0.01")))
    scans = _log_scans(plan)
    assert scans
    for line in scans:
        assert "GreaterThanOrEqual(time," in line and "LessThan(time," in line, line


@pytest.mark.parametrize("name", RANGED + WHOLE)
def test_no_python_and_pruned_columns(spark, data_root, name):
    plan = _plan(getattr(standard, name)(spark, os.path.join(data_root, "sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES)
    for line in _log_scans(plan):
        schema = line[line.index("ReadSchema: struct<") + len("ReadSchema: struct<"):]
        assert "country" not in schema or name in ("slice_by_dims", "audience_drop"), line
        assert "city" not in schema or name == "slice_by_dims", line
