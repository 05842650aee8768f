"""Scheduled jobs: each validates its inputs, computes, writes its sinks and
returns what it produced.

A job is safe to rerun or retry: every write replaces whole partitions (a
date of the slices table, a run of the outbox, an experiment of the results
table), so a second run leaves one copy.  Callers schedule the jobs; nothing
here keeps time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.functions.scalar import as_date, as_utc
from feedpulse.operators import alerts as alert_ops
from feedpulse.operators import etl
from feedpulse.operators import experiments as exp_ops
from feedpulse.operators import reports
from feedpulse.sources.sinks import (
    ensure_slices_table,
    ensure_table,
    outbox_rows,
    overwrite_partitions,
    read_outbox,
    read_slices,
    read_activity,
    write_activity,
    write_daily,
    write_outbox,
)

#: Days by which rows of the logs may arrive late.
LATE_DAYS = 3

CHARTS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("chart", T.StringType()),
        T.StructField("panel", T.StringType()),
        T.StructField("series", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("label", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)


def _settled(report: DataFrame) -> DataFrame:
    """A report's rows, a few per day or series, computed once and held as they are:
    nothing stays cached, so a later run reads the log anew."""
    return report.sparkSession.createDataFrame(report.toArrow(), report.schema)


def daily_slices_job(
    feed: DataFrame, messages: DataFrame, run_date: str | dt.date, table: str
) -> DataFrame:
    """The daily ETL: compute D-1's slices, replace that date's partition of
    the slices table (creating the table if absent) and return the stored rows."""
    day = etl.report_day(run_date)
    write_daily(etl.daily_slices(feed, messages, run_date), table, [day])
    return read_slices(feed.sparkSession, table).where(F.col("event_date") == F.lit(day))


PROGRESS = T.StructType(
    [T.StructField("event_date", T.DateType()), T.StructField("done", T.BooleanType())]
)


def backfill_slices(
    feed: DataFrame,
    messages: DataFrame,
    first: str | dt.date,
    last: str | dt.date,
    table: str,
    progress: str,
    days_per_job: int = 14,
) -> DataFrame:
    """Fill the slices table for every date in ``[first, last]``.

    Dates are processed in chunks; each chunk is one Spark job over its dates
    (one scan, one pass of aggregations) whose commit replaces exactly those
    date partitions.  After a chunk commits, its dates are recorded in the
    ``progress`` table, so a restarted run skips finished chunks; a chunk cut
    off mid-write is simply redone, which replaces rather than duplicates.
    """
    spark = feed.sparkSession
    first, last = as_date(first), as_date(last)
    ensure_slices_table(spark, table)
    ensure_table(spark, progress, PROGRESS, "event_date")
    done = {
        r.event_date
        for r in spark.read.schema(PROGRESS).parquet(progress)
        .where(F.col("event_date").between(F.lit(first), F.lit(last)))
        .select("event_date")
        .distinct()
        .collect()
    }
    todo = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    todo = [d for d in todo if d not in done]
    for i in range(0, len(todo), days_per_job):
        chunk = todo[i : i + days_per_job]
        lo, hi = chunk[0], chunk[-1]
        wanted = F.col("event_date").isin(*chunk)
        rows = etl.slices_for_days(feed, messages, lo, hi).where(wanted)
        write_daily(rows, table, chunk)
        marks = spark.createDataFrame([(d, True) for d in chunk], PROGRESS)
        overwrite_partitions(marks, progress, "event_date")
    return read_slices(spark, table).where(F.col("event_date").between(F.lit(first), F.lit(last)))


def feed_report_run_id(run_date: str | dt.date) -> str:
    return f"feed_report@{as_date(run_date).isoformat()}"


def app_report_run_id(run_date: str | dt.date) -> str:
    return f"app_report@{as_date(run_date).isoformat()}"


def write_charts(points: DataFrame, run_id: str, path: str) -> None:
    """Store chart points beside the outbox, replacing the run's points."""
    spark = points.sparkSession
    ensure_table(spark, path, CHARTS, "run_id")
    rows = points.select(F.lit(run_id).alias("run_id"), *[f.name for f in CHARTS.fields[1:]])
    overwrite_partitions(rows, path, "run_id")


def read_charts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CHARTS).parquet(path).select(*CHARTS.fieldNames())


def feed_report_job(
    feed: DataFrame, run_date: str | dt.date, outbox: str, charts: str
) -> DataFrame:
    """The daily feed report: write the summary text to the outbox and the
    'feed' chart points beside it under the run's id; return the trend.  The
    log is scanned once: yesterday's KPIs are the trend's last day."""
    run_id = feed_report_run_id(run_date)
    trend = _settled(reports.feed_trend(feed, run_date))
    text = reports.feed_report_text_from(reports.kpis_from_trend(trend, run_date))
    write_outbox(outbox_rows(text, run_id, "report_text"), outbox, run_id)
    write_charts(reports.chart_points(trend, "feed", [(p, p) for p in ("dau", "views", "likes", "ctr")]), run_id, charts)
    return trend


def app_report_job(
    feed: DataFrame,
    messages: DataFrame,
    run_date: str | dt.date,
    outbox: str,
    charts: str,
    activity: str | None = None,
) -> DataFrame:
    """The daily whole-app report: write the text report and the points of the
    'app', 'feed_app' and 'messenger' figures; return the fourteen KPI rows.
    The four daily series are computed once and shared by all outputs.

    With ``activity``, the path of the user-day activity table kept by
    ``activity_job``, the run first stores the user-days of D-1 and of the days
    before it that late rows may still reach, and builds the series from the
    table's last 90 days instead of rescanning 90 days of raw logs.  A table that
    lacks one of them raises an error that names it; ``activity_job`` fills it."""
    run_id = app_report_run_id(run_date)
    if activity is None:
        series = reports.DailySeries(feed, messages, run_date)
    else:
        activity_job(feed, messages, run_date, activity, days=LATE_DAYS + 1)
        needed = reports.days_before(run_date, reports.LOOKBACK_DAYS)
        series = reports.DailySeries.from_activity(read_activity(feed.sparkSession, activity, *needed), run_date)
    for name in ("feed", "messenger", "dau", "new"):
        setattr(series, name, _settled(getattr(series, name)))
    changes = _settled(reports.kpi_changes_from(series))
    daily = reports.app_daily_from(series)
    text = reports.app_report_text_from(changes, daily, series.run_date)
    write_outbox(outbox_rows(text, run_id, "report_text"), outbox, run_id)
    write_charts(reports.app_charts_from(series), run_id, charts)
    return changes


def activity_job(
    feed: DataFrame, messages: DataFrame, run_date: str | dt.date, table: str, days: int = 1
) -> None:
    """Store the user-day activity of the ``days`` dates before ``run_date``
    (D-1 by default), replacing those date partitions; a backfill passes a
    longer ``days``."""
    last = as_date(run_date) - dt.timedelta(days=1)
    first = last - dt.timedelta(days=days - 1)
    dates = [first + dt.timedelta(days=i) for i in range(days)]
    write_activity(reports.user_activity(feed, messages, first, last), table, dates)


def alert_job(
    feed: DataFrame, messages: DataFrame, run_ts: str | dt.datetime, outbox: str
) -> DataFrame:
    """The quarter-hour alert run: test the latest bin of every series, write
    one message per failed test to the outbox under the run's id, return the
    failed tests."""
    t = as_utc(run_ts)
    found = _settled(alert_ops.anomaly_alerts(feed, messages, t))
    messages_out = outbox_rows(alert_ops.alert_text(found), alert_ops.run_id_for(t), "alert")
    write_outbox(messages_out, outbox, alert_ops.run_id_for(t))
    return found


def experiment_analysis_job(
    feed: DataFrame, experiments: DataFrame, results: str
) -> DataFrame:
    """Test every experiment (per-user CTR and linearized likes) and store the
    results, replacing earlier results of the same experiments."""
    spark = feed.sparkSession
    out = exp_ops.experiment_analysis(feed, experiments)
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "experiment_id"
    ).parquet(results)
    stored = spark.read.schema(out.schema).parquet(results)
    return stored.join(experiments.select("experiment_id").distinct(), "experiment_id", "left_semi").select(*out.columns)


def outbox_replay(
    feed: DataFrame,
    messages: DataFrame,
    run_ts: str | dt.datetime,
    run_date: str | dt.date,
    outbox: str,
) -> DataFrame:
    """Write a run's alert messages, the feed report text, then the same alert
    run again, and read the outbox back: a rewritten run replaces its rows."""
    t = as_utc(run_ts)
    alert_rows = outbox_rows(
        alert_ops.alert_text(alert_ops.anomaly_alerts(feed, messages, t)), alert_ops.run_id_for(t), "alert"
    )
    write_outbox(alert_rows, outbox, alert_ops.run_id_for(t))
    write_outbox(
        outbox_rows(reports.feed_report_text(feed, run_date), feed_report_run_id(run_date), "report_text"),
        outbox,
    )
    write_outbox(alert_rows, outbox, alert_ops.run_id_for(t))
    return read_outbox(feed.sparkSession, outbox)


def slices_rerun(
    feed: DataFrame, messages: DataFrame, run_dates: list[str | dt.date], table: str
) -> DataFrame:
    """Run the daily ETL for each run date in turn into one table and read the
    table back."""
    for d in run_dates:
        write_daily(etl.daily_slices(feed, messages, d), table, [etl.report_day(d)])
    return read_slices(feed.sparkSession, table)
