"""Small daily summaries that add up: audiences of any period or combination, and
percentiles of activity, without rereading the logs.

An audience is kept as a theta sketch per date and segment, which can be united and
intersected; the events of a day's users are kept as a KLL sketch, which can be merged
and asked for any percentile.  Each date is a partition of the stored table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.scalar import as_date, dates_between, event_date, week_start
from feedpulse.operators.audience import all_events, with_periods

#: Segments are the values of these columns, and all users.
SEGMENTS = ("service", "os", "source", "country")
#: An audience sketch keeps 2**13 users: a standard error of about 1.1%.
SKETCH_SIZE = 13
#: Items of an activity sketch: a rank error of about 0.25%.
KLL_SIZE = 2000


def audience_summaries(
    feed: DataFrame, messages: DataFrame, first: str | dt.date, last: str | dt.date, segments: tuple[str, ...] = SEGMENTS
) -> DataFrame:
    """One sketch of active users per date and segment; NULL is no segment."""
    rows = all_events(feed, messages).where(dates_between("time", as_date(first), as_date(last)))
    rows = rows.select(event_date("time").alias("event_date"), "user_id", *segments).distinct()
    pairs = [F.struct(F.lit("all").alias("dimension"), F.lit("all").alias("value"))]
    pairs += [F.struct(F.lit(s).alias("dimension"), F.col(s).cast("string").alias("value")) for s in segments]
    rows = rows.select("event_date", "user_id", F.explode(F.array(*pairs)).alias("s")).where("s.value is not null")
    users = rows.groupBy("event_date", F.col("s.dimension").alias("dimension"), F.col("s.value").alias("dimension_value"))
    return users.agg(F.theta_sketch_agg("user_id", SKETCH_SIZE).alias("users"))


def audience_overlap(summaries: DataFrame) -> DataFrame:
    """For every segment and two ISO weeks that both have users in it: about how many
    users were active in both, and how many in either."""
    keys = ["dimension", "dimension_value"]
    weeks = summaries.groupBy(*keys, week_start("event_date").alias("week")).agg(F.theta_union_agg("users", SKETCH_SIZE).alias("users")).checkpoint()
    a = weeks.withColumnsRenamed({"week": "week_a", "users": "users_a"})
    b = weeks.withColumnsRenamed({"week": "week_b", "users": "users_b"})
    # One sketch per segment and week: a segment has as many pairs as pairs of weeks.
    pairs = a.join(b, keys).where("week_a <= week_b")
    same = F.col("week_a") == F.col("week_b")
    both = F.when(same, F.col("users_a")).otherwise(F.theta_intersection("users_a", "users_b"))
    either = F.when(same, F.col("users_a")).otherwise(F.theta_union("users_a", "users_b", SKETCH_SIZE))
    size = lambda sketch: F.theta_sketch_estimate(sketch).cast("long")
    return pairs.select(*keys, "week_a", "week_b", size(both).alias("users_both"), size(either).alias("users_either"))


def activity_summaries(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """One sketch per date of how many events its active users made, and their number.
    Feed rows of any action and sent messages count, repeats included."""
    rows = all_events(feed, messages).groupBy(event_date("time").alias("event_date"), "user_id").agg(F.count("*").alias("events"))
    return rows.groupBy("event_date").agg(F.count("*").alias("user_days"), F.kll_sketch_agg_bigint("events", KLL_SIZE).alias("events"))


def activity_percentiles(summaries: DataFrame) -> DataFrame:
    """Events a day of a typical, a busy and a very busy user, per day, ISO week and
    month."""
    periods = with_periods(summaries, "event_date", "user_days", "events").groupBy("grain", "period_start")
    merged = periods.agg(F.sum("user_days").alias("user_days"), F.kll_merge_agg_bigint("events", KLL_SIZE).alias("events"))
    at = lambda p: F.kll_sketch_get_quantile_bigint("events", F.lit(p))
    return merged.select("grain", "period_start", "user_days", *[at(p).alias(f"p{round(100 * p)}") for p in (0.5, 0.9, 0.99)])
