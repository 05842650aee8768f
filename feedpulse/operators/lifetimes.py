"""How long users stay: survival curves that count users still under observation, and
which early behaviour tells those who stay."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.scalar import as_date, count_where, dates_between, event_date, is_action
from feedpulse.operators.audience import cohorts

SIGNALS = ("active_days", "views", "likes", "messages_sent", "messages_received", "people_written")


def stay_curves(
    feed: DataFrame, messages: DataFrame, first: str | dt.date, last: str | dt.date, idle_days: int = 14
) -> DataFrame:
    """Kaplan-Meier curves per source: the share of users who haven't left the app by
    each day since their first, with 95% bands (Greenwood's formula).

    A user leaves on its first active date that ``idle_days`` dates without activity
    follow.  Users who may still be active count for as long as they could be seen."""
    first, last = as_date(first), as_date(last)
    seen_until = last - dt.timedelta(days=idle_days)
    days = cohorts(feed, messages, first, last).where(F.col("cohort_date") <= F.lit(seen_until))
    following = F.lead("date").over(Window.partitionBy("user_id").orderBy("date"))
    days = days.withColumn("following", following)
    leaves = (F.col("following").isNull() | (F.datediff("following", "date") > idle_days)) & (F.col("date") <= F.lit(seen_until))
    users = days.groupBy("user_id", "source", "cohort_date").agg(F.min(F.when(leaves, F.col("date"))).alias("left"))
    stayed = F.datediff(F.coalesce("left", F.lit(seen_until)), "cohort_date").alias("day_n")
    ends = users.groupBy("source", stayed).agg(F.count("*").alias("users"), F.count("left").alias("users_left"))

    # From here on one row per source and day.
    grid = ends.groupBy("source").agg(F.max("day_n").alias("longest"), F.map_from_entries(F.collect_list(F.struct("day_n", F.struct("users", "users_left")))).alias("ends"))
    grid = grid.select("source", "ends", F.explode(F.sequence(F.lit(0), F.col("longest"))).alias("day_n"))
    end = F.element_at("ends", F.col("day_n"))
    grid = grid.select("source", "day_n", *[F.coalesce(end[c], F.lit(0)).alias(c) for c in ("users", "users_left")])
    by_day = Window.partitionBy("source").orderBy("day_n")
    curve = grid.withColumn("at_risk", F.sum("users").over(by_day.rowsBetween(0, Window.unboundedFollowing)))
    curve = curve.withColumn("stay", F.product(1 - F.col("users_left") / F.col("at_risk")).over(by_day))
    spread = F.sum(F.try_divide(F.col("users_left"), F.col("at_risk").cast("double") * (F.col("at_risk") - F.col("users_left")))).over(by_day)
    curve = curve.withColumn("std_error", F.when(F.col("stay") == 0, 0.0).otherwise(F.col("stay") * F.sqrt(spread)))
    band = 1.96 * F.col("std_error")
    lower, upper = F.greatest(F.col("stay") - band, F.lit(0.0)), F.least(F.col("stay") + band, F.lit(1.0))
    return curve.select("source", "day_n", "at_risk", "users_left", "stay", "std_error", lower.alias("lower"), upper.alias("upper"))


def activation_signals(
    feed: DataFrame, messages: DataFrame, profiles: DataFrame, first: str | dt.date, last: str | dt.date
) -> DataFrame:
    """For every kind of behaviour in the first week after registration and every count
    of it: how many new users reached the count, how many of these and of the others
    were active again four weeks later, and the correlation of both (``phi``)."""
    first, last = as_date(first), as_date(last)
    signup = event_date("signup_time")
    new = profiles.select("user_id", signup.alias("signup")).where(F.col("signup").between(F.lit(first), F.lit(last - dt.timedelta(days=34))))

    # What a user did on a date, in up to one row per date and receiver.
    rows = lambda log: log.where(dates_between("time", first, last)).withColumn("date", event_date("time"))
    none, no_one = F.lit(0).cast("long"), F.lit(None).cast("long")
    viewed = rows(feed).groupBy("user_id", "date").agg(count_where(is_action("action", "view")).alias("views"), count_where(is_action("action", "like")).alias("likes"))
    viewed = viewed.select("user_id", "date", F.lit(True).alias("active"), "views", "likes", none.alias("sent"), none.alias("received"), no_one.alias("receiver"))
    pairs = rows(messages).groupBy("user_id", "receiver_id", "date").agg(F.count("*").alias("n"))
    sent = pairs.select("user_id", "date", F.lit(True), none, none, "n", none, "receiver_id")
    received = pairs.groupBy("receiver_id", "date").agg(F.sum("n").alias("n")).select("receiver_id", "date", F.lit(False), none, none, none, "n", no_one)
    acts = new.join(viewed.union(sent).union(received), "user_id", "left").withColumn("day", F.datediff("date", "signup"))

    early = F.col("day").between(0, 6)
    total = lambda c: F.coalesce(F.sum(F.when(early, F.col(c))), F.lit(0))
    users = acts.groupBy("user_id", "signup").agg(
        F.countDistinct(F.when(early & F.col("active"), F.col("date"))).alias("active_days"),
        total("views").alias("views"),
        total("likes").alias("likes"),
        total("sent").alias("messages_sent"),
        total("received").alias("messages_received"),
        F.countDistinct(F.when(early & (F.col("receiver") != F.col("user_id")), F.col("receiver"))).alias("people_written"),
        F.coalesce(F.max(F.col("active") & F.col("day").between(28, 34)), F.lit(False)).alias("stayed"),
    )
    signals = F.explode(F.array(*[F.struct(F.lit(s).alias("signal"), F.col(s).cast("long").alias("at_least")) for s in SIGNALS])).alias("s")
    counts = users.select("stayed", signals).groupBy("s.signal", "s.at_least").agg(F.count("*").alias("users"), count_where(F.col("stayed")).alias("stayed"))

    whole = Window.partitionBy("signal")
    above = whole.orderBy(F.desc("at_least"))
    a, b = F.sum("stayed").over(above), F.sum("users").over(above)
    table = counts.select(
        "signal",
        "at_least",
        b.alias("reached"),
        a.alias("reached_stayed"),
        (F.sum("users").over(whole) - b).alias("others"),
        (F.sum("stayed").over(whole) - a).alias("others_stayed"),
    ).where("at_least > 0")
    r, rs, o, os = (F.col(c).cast("double") for c in ("reached", "reached_stayed", "others", "others_stayed"))
    margins = r * o * (rs + os) * (r + o - rs - os)
    return table.withColumn("phi", F.try_divide(rs * (o - os) - (r - rs) * os, F.sqrt(margins)))
