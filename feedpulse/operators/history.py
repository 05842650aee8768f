"""Activity history: which days every user was active, kept by date, so that new
users, retention and growth need no reread of the logs.

Each date is added from its own log rows and stored as a partition of user-days, which
a repeated run replaces as a whole.  Reading a range turns a user's days into a bitmap,
one bit per date, while they are added up: one short row per user and task is shuffled,
not one per active day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.functions.scalar import as_date, dates_between, is_action, week_start
from feedpulse.operators.audience import all_events, retention_curves, weekly_growth
from feedpulse.operators.reports import DAILY_DAYS, LOOKBACK_DAYS, count_new, days_before
from feedpulse.session import use_utc
from feedpulse.sources.sinks import MissingDates, ensure_table, missing_dates, overwrite_partitions

#: A user's day in a service: time and source of its first row, and whether any row
#: came from ads or was organic.  One row without a service marks the date as added.
USER_DAYS = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("service", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("first_time", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("ads", T.BooleanType()),
        T.StructField("organic", T.BooleanType()),
    ]
)
#: Dates in one number of a bitmap.
BITS = 63


def _earliest(time_col: str) -> Column:
    """Time and source of the earliest row; of several at that time the alphabetically
    first source that isn't NULL."""
    return F.min(F.struct(F.col(time_col).alias("time"), F.col("source").isNull().alias("unknown"), "source"))


def add_date(feed: DataFrame, messages: DataFrame, day: str | dt.date, store: str) -> None:
    """Add one UTC date to the history, or replace it, from that date's log rows."""
    day, spark = as_date(day), feed.sparkSession
    rows = all_events(feed, messages).where(dates_between("time", day, day))
    users = rows.groupBy("service", "user_id").agg(
        _earliest("time").alias("e"),
        F.bool_or(is_action("source", "ads")).alias("ads"),
        F.bool_or(is_action("source", "organic")).alias("organic"),
    )
    users = users.select(F.lit(day).alias("event_date"), "service", "user_id", "e.time", "e.source", "ads", "organic")
    added = spark.createDataFrame([(day, *[None] * 6)], USER_DAYS)
    overwrite_partitions(added.union(users), store, "event_date")


def user_days(spark: SparkSession, store: str, first: str | dt.date, last: str | dt.date) -> DataFrame:
    """The stored user-days of ``[first, last]``.  Raises ``MissingDates`` if a date was
    never added, since it would pass for an idle day."""
    use_utc(spark)
    ensure_table(spark, store, USER_DAYS, "event_date")
    rows = spark.read.schema(USER_DAYS).parquet(store)
    missing = missing_dates(rows, first, last)
    if missing:
        raise MissingDates(missing)
    rows = rows.where(F.col("event_date").between(F.lit(as_date(first)), F.lit(as_date(last))))
    return rows.where("service is not null").select(*USER_DAYS.fieldNames())


def _bitmap(first: dt.date, last: dt.date) -> Column:
    """Aggregate: the active dates of ``[first, last]`` as an array of numbers, a bit for
    each date."""
    at = f"datediff(event_date, date'{first}')"
    count = (last - first).days // BITS + 1
    return F.array(*[F.expr(f"bit_or(if({at} div {BITS} = {i}, shiftleft(1L, {at} % {BITS}), 0L))") for i in range(count)])


def _dates(bitmap: Column, first: dt.date, last: dt.date) -> Column:
    """The dates of a bitmap, ascending."""
    is_set = lambda _, i: F.getbit(F.get(bitmap, F.floor(i / BITS).cast("int")), i % BITS) == 1
    return F.filter(F.sequence(F.lit(first), F.lit(last)), is_set)


def active_dates(spark: SparkSession, store: str, first: str | dt.date, last: str | dt.date) -> DataFrame:
    """Per service and user: the active dates, their ends and their number."""
    first, last = as_date(first), as_date(last)
    users = user_days(spark, store, first, last).groupBy("service", "user_id").agg(_bitmap(first, last).alias("bitmap"))
    users = users.withColumn("active_dates", _dates(F.col("bitmap"), first, last))
    return users.select(
        "service",
        "user_id",
        F.element_at("active_dates", 1).alias("first_date"),
        F.element_at("active_dates", -1).alias("last_date"),
        F.size("active_dates").cast("long").alias("active_days"),
        "active_dates",
    )


def new_users_from_history(
    spark: SparkSession, store: str, run_date: str | dt.date, days: int = DAILY_DAYS, lookback: int = LOOKBACK_DAYS
) -> DataFrame:
    """``reports.new_users`` with first use judged per service, from the history."""
    first_use = user_days(spark, store, *days_before(run_date, lookback)).groupBy("service", "user_id")
    first_use = first_use.agg(F.min("event_date").alias("first_date"), F.bool_or("ads").alias("ads"), F.bool_or("organic").alias("organic"))
    return count_new(first_use, *days_before(run_date, days))


def retention_from_history(spark: SparkSession, store: str, first: str | dt.date, last: str | dt.date) -> DataFrame:
    """``audience.retention_by_source`` from the history."""
    first, last = as_date(first), as_date(last)
    users = user_days(spark, store, first, last).groupBy("user_id").agg(_bitmap(first, last).alias("bitmap"), _earliest("first_time").alias("e"))
    users = users.withColumn("dates", _dates(F.col("bitmap"), first, last))
    users = users.select("user_id", "e.source", F.element_at("dates", 1).alias("cohort_date"), F.explode("dates").alias("date"))
    return retention_curves(users.withColumn("day_n", F.datediff("date", "cohort_date")), ("source",), last)


def growth_from_history(spark: SparkSession, store: str, first: str | dt.date, last: str | dt.date) -> DataFrame:
    """``audience.growth_accounting`` from the history."""
    first, last = as_date(first), as_date(last)
    users = user_days(spark, store, first, last).groupBy("user_id").agg(_bitmap(first, last).alias("bitmap"))
    weeks = F.array_distinct(F.transform(_dates(F.col("bitmap"), first, last), week_start))
    return weekly_growth(users.select("user_id", F.explode(weeks).alias("week")), first, last)
