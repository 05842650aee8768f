"""Event logs stored by UTC date, so that a job of one day reads only that day.

Log files arrive in any order, hold rows of earlier dates and are sometimes
delivered again.  Intake is a file stream that runs until every file present is
taken: its checkpoint remembers the files by path, and the sink's own log makes the
rows of a run visible together, so a run cut off halfway neither loses nor repeats
any.  Equal rows stay, in one file or in several.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.functions.scalar import as_date, event_date
from feedpulse.session import use_utc

#: The columns of both logs; one that a log does not have is NULL.
EVENTS = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("receiver_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("os", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("exp_group", T.IntegerType()),
    ]
)


def take_files(log: DataFrame, store: str, service: str) -> None:
    """Add the files of ``log``, a stream of a service's log files, that the store
    has not taken yet."""
    columns = [F.col(f.name) if f.name in log.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in EVENTS.fields[1:]]
    intake = (
        log.select(event_date("time").alias("event_date"), *columns)
        .writeStream.format("parquet")
        .partitionBy("event_date")
        .option("path", f"{store}/{service}")
        .option("checkpointLocation", f"{store}/taken-{service}")
        .trigger(availableNow=True)
        .start()
    )
    intake.awaitTermination()


def read_events(
    spark: SparkSession,
    store: str,
    service: str,
    first: str | dt.date | None = None,
    last: str | dt.date | None = None,
) -> DataFrame:
    """A service's stored rows, of ``[first, last]`` or all dates.  Only the files of
    these dates are opened, whatever a job filters later."""
    use_utc(spark)
    rows = spark.read.schema(EVENTS).parquet(f"{store}/{service}")
    if first is not None:
        rows = rows.where(F.col("event_date") >= F.lit(as_date(first)))
    if last is not None:
        rows = rows.where(F.col("event_date") <= F.lit(as_date(last)))
    return rows.select(F.lit(service).alias("service"), *EVENTS.fieldNames())
