"""Streaming outage alerts: every traffic source or platform that falls silent in a
service for as long as the quarter-hour alert job looks back.

Both logs are one stream, so a service that is wholly silent is noticed by the time
that passes in the other.  A micro-batch reduces its rows to the first and last time of
each category per quarter hour; since a silence is longer than that, these times show
every one.  What is carried from batch to batch are the few quarter hours that a silence
may still start in, so no earlier rows or bins are read again.  State, alerts and
messages are stored under the batch's number: a batch that is repeated after a stop
replaces what it had stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedpulse.functions.scalar import as_utc, ts_lit
from feedpulse.operators.alerts import N_BINS, SPLITS, WIDTH
from feedpulse.sources.sinks import ensure_table, outbox_rows, overwrite_partitions, replace_partitions, write_outbox
from feedpulse.streaming.bins import LATENESS

_KEYS = ["service", "split", "category"]
#: First and last time of a category in a quarter hour; rows without a split hold the
#: latest time of a service.
OPEN_BINS = T.StructType(
    [
        *[T.StructField(name, T.StringType()) for name in _KEYS],
        T.StructField("bin", T.LongType()),
        T.StructField("first", T.TimestampType()),
        T.StructField("last", T.TimestampType()),
        T.StructField("batch", T.LongType()),
    ]
)
SILENCES = T.StructType(
    [
        *[T.StructField(name, T.StringType()) for name in _KEYS],
        T.StructField("last_seen", T.TimestampType()),
        T.StructField("alert_time", T.TimestampType()),
        T.StructField("batch", T.LongType()),
    ]
)


def silence_text(silences: DataFrame) -> DataFrame:
    """One readable message per silence."""
    when = F.date_format("last_seen", "yyyy-MM-dd HH:mm:ss")
    text = F.format_string("Alert! No %s activity with %s = %s since %s UTC", "service", "split", "category", when)
    return silences.select(*_KEYS, text.alias("text"))


class SilenceBatchHandler:
    """The ``foreachBatch`` function of the silence stream."""

    def __init__(self, store: str, outbox: str, end: dt.datetime, quiet: dt.timedelta = N_BINS * WIDTH, lateness: dt.timedelta = LATENESS):
        self.store, self.outbox, self.end = store, outbox, as_utc(end)
        self.quiet = F.make_dt_interval(secs=F.lit(int(quiet.total_seconds())))
        self.wait = F.make_dt_interval(secs=F.lit(int((quiet + lateness).total_seconds())))

    def _bins(self, batch: DataFrame) -> DataFrame:
        """First and last times per category and quarter hour, and per service."""
        kinds = F.explode(
            F.array(
                F.struct(F.lit(None).cast("string").alias("split"), F.lit(None).cast("string").alias("category")),
                *[F.struct(F.lit(s).alias("split"), F.col(s).alias("category")) for s in SPLITS],
            )
        ).alias("k")
        rows = batch.where(F.col("time") < ts_lit(self.end)).select("service", "time", kinds).where("k.split is null or k.category is not null")
        width = int(WIDTH.total_seconds())
        number = F.when(F.col("k.split").isNotNull(), F.floor(F.unix_seconds("time") / width)).otherwise(0)
        return rows.groupBy("service", "k.split", "k.category", number.alias("bin")).agg(F.min("time").alias("first"), F.max("time").alias("last"))

    def _latest(self, bins: DataFrame) -> Column | None:
        """The latest time seen in either log."""
        micros = bins.where("split is null").agg(F.unix_micros(F.max("last"))).first()[0]
        return None if micros is None else F.timestamp_micros(F.lit(micros))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, state = batch.sparkSession, f"{self.store}/open"
        ensure_table(spark, state, OPEN_BINS, "batch")
        ensure_table(spark, f"{self.store}/alerts", SILENCES, "batch")
        before = spark.read.schema(OPEN_BINS).parquet(state).where(F.col("batch") == batch_id - 1).drop("batch")
        # Rows from before what has been decided come too late.
        seen = self._latest(before)
        rows = batch if seen is None else batch.where(F.col("time") + self.wait > seen)
        bins = before.union(self._bins(rows)).groupBy(*_KEYS, "bin").agg(F.min("first").alias("first"), F.max("last").alias("last")).checkpoint()

        latest = self._latest(bins)
        bins = bins.withColumn("following", F.lead("first").over(Window.partitionBy(*_KEYS).orderBy("bin")))
        decided = F.lit(False) if latest is None else F.col("split").isNotNull() & (F.col("last") + self.wait <= latest)
        silent = decided & (F.col("following").isNull() | (F.col("following") > F.col("last") + self.quiet))
        number = F.lit(batch_id).cast("long").alias("batch")
        found = bins.where(silent).select(*_KEYS, F.col("last").alias("last_seen"), (F.col("last") + self.quiet).alias("alert_time"), number)
        replace_partitions(found, f"{self.store}/alerts", "batch", [batch_id])
        run_id = f"silence@batch-{batch_id}"
        write_outbox(outbox_rows(silence_text(found), run_id, "alert"), self.outbox, run_id)
        overwrite_partitions(bins.where(~decided).select(*_KEYS, "bin", "first", "last", number), state, "batch")


def start_silence_stream(
    feed: DataFrame,
    messages: DataFrame,
    end: dt.datetime,
    store: str,
    outbox: str,
    checkpoint: str,
    once: bool = True,
) -> StreamingQuery:
    """Start the stream over both logs.  Rows timed at or after ``end`` come from wrong
    clocks and are ignored.  Rows that arrive later than the allowed lateness may be
    ignored, so files of the same time have to arrive together."""
    columns = ["time", *SPLITS]
    rows = feed.select(F.lit("feed").alias("service"), *columns).unionByName(messages.select(F.lit("messenger").alias("service"), *columns))
    writer = rows.writeStream.foreachBatch(SilenceBatchHandler(store, outbox, end)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_silences(spark: SparkSession, store: str) -> DataFrame:
    """All silences that the stream has reported."""
    return spark.read.schema(SILENCES).parquet(f"{store}/alerts").select(*SILENCES.fieldNames()[:-1])
