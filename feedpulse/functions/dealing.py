"""Dealing rows out to tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def deal_rows(rows: DataFrame, *keys: str | Column, per_task: int = 500_000) -> DataFrame:
    """``rows`` dealt out by ``keys``, to as many tasks as give each about ``per_task``
    rows.  Grouping by these and further keys then moves no rows again, and what a task
    holds in memory doesn't grow with the input.  The rows are counted right away."""
    return rows.repartition(rows.count() // per_task + 1, *keys)
