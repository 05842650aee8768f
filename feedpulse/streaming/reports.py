"""Streaming daily feed report: each UTC day is reported once it has closed.

Two chained aggregations on a one-day event-time window count a day exactly: first
per user, then over users.  Closed days are kept as a table of daily metrics, one
partition per date, from which the chart of the seven days ending with each new one is
drawn.  All sinks replace what a repeated batch wrote before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedpulse.functions.scalar import count_where, is_action, ratio, round_half_even
from feedpulse.operators.reports import TREND_DAYS, chart_points, feed_report_text_from
from feedpulse.plans.jobs import CHARTS
from feedpulse.sources.sinks import ensure_table, overwrite_partitions, write_outbox
from feedpulse.streaming.slices import DAY, LATENESS, interval

METRICS = ("dau", "views", "likes", "ctr")
REPORTS = T.StructType(
    [T.StructField("report_date", T.DateType())]
    + [T.StructField(name, T.LongType()) for name in METRICS[:3]]
    + [T.StructField("ctr", T.DoubleType()), T.StructField("text", T.StringType())]
)


def daily_feed_stream(feed: DataFrame, lateness: dt.timedelta = LATENESS) -> DataFrame:
    """(date, dau, views, likes, ctr) of every closed date with rows."""
    rows = feed.select("time", "user_id", "action").withWatermark("time", interval(lateness))
    users = rows.groupBy(F.window("time", DAY).alias("day"), "user_id").agg(
        count_where(is_action("action", "view")).alias("views"), count_where(is_action("action", "like")).alias("likes")
    )
    days = users.groupBy(F.window(F.window_time("day"), DAY).alias("day")).agg(
        F.count("user_id").alias("dau"), F.sum("views").alias("views"), F.sum("likes").alias("likes")
    )
    ctr = round_half_even(ratio("likes", "views", 100.0))
    return days.select(F.to_date("day.start").alias("date"), "dau", "views", "likes", ctr.alias("ctr"))


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """The reported days with their metrics and texts."""
    return spark.read.schema(REPORTS).parquet(path).select(*REPORTS.fieldNames())


def start_report_stream(
    feed: DataFrame, reports: str, outbox: str, charts: str, checkpoint: str, lateness: dt.timedelta = LATENESS, once: bool = True
) -> StreamingQuery:
    """Deliver each closed date's text to the outbox and its chart points beside it,
    under the run id that the daily job of the following day has."""

    def run_id(date: str) -> Column:
        return F.concat(F.lit("feed_report@"), F.date_format(F.date_add(date, 1), "yyyy-MM-dd"))

    def deliver(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # a row per closed date, read by every sink
        try:
            store(batch)
        finally:
            batch.unpersist()

    def store(batch: DataFrame) -> None:
        spark = batch.sparkSession
        closed = batch.withColumn("report_date", F.col("date"))
        texts = feed_report_text_from(batch)
        ensure_table(spark, reports, REPORTS, "report_date")
        stored = closed.drop("date").join(texts, "report_date").select(*REPORTS.fieldNames())
        overwrite_partitions(stored, reports, "report_date")

        new = batch.select(F.col("date").alias("reported"))
        write_outbox(texts.select(run_id("report_date").alias("run_id"), F.lit("report_text").alias("kind"), "text"), outbox)
        series = read_reports(spark, reports).withColumnRenamed("report_date", "date")
        points = chart_points(series, "feed", [(m, m) for m in METRICS])
        shown = new.select("reported", F.explode(F.sequence(F.date_sub("reported", TREND_DAYS - 1), "reported")).alias("date"))
        ensure_table(spark, charts, CHARTS, "run_id")
        points = points.join(shown, "date").withColumn("run_id", run_id("reported"))
        overwrite_partitions(points.select(*CHARTS.fieldNames()), charts, "run_id")

    writer = daily_feed_stream(feed, lateness).writeStream.foreachBatch(deliver).option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="5 minutes")
    return writer.start()
