"""How people use the app: visits, answered messages, and who is about to leave."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.scalar import as_date, count_where, dates_between, event_date, is_action, ratio

PAUSE_SECONDS = 30 * 60
MICROS = 1_000_000
#: Users by which a group's observed share of leavers is drawn towards the wider one.
PRIOR_USERS = 3.0


def user_sessions(feed: DataFrame, messages: DataFrame, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """Every user's visits: a pause longer than ``pause_seconds`` ends one.

    Events are first summed per user and time slot as long as the pause.  Events of
    one slot are never further apart, so they belong together, and the order of a
    user's slots then gives the sessions.  A very busy account thus costs a row per
    slot and task, not its whole log in one task."""
    zero = F.lit(0).cast("long")
    rows = feed.select(
        "user_id", "time", is_action("action", "view").cast("long").alias("views"), is_action("action", "like").cast("long").alias("likes"), zero.alias("messages")
    ).unionByName(messages.select("user_id", "time", zero.alias("views"), zero.alias("likes"), F.lit(1).cast("long").alias("messages")))
    slot = F.floor(F.unix_micros("time") / F.lit(pause_seconds * MICROS))
    counts = ("views", "likes", "messages")
    slots = rows.groupBy("user_id", slot.alias("slot")).agg(
        F.min("time").alias("start"), F.max("time").alias("end"), *[F.sum(c).alias(c) for c in counts], F.count("*").alias("events")
    )
    in_order = Window.partitionBy("user_id").orderBy("slot")
    gap = F.unix_micros("start") - F.unix_micros(F.lag("end").over(in_order))
    opens = F.when(gap <= pause_seconds * MICROS, 0).otherwise(1)
    numbered = slots.withColumn("opens", opens).withColumn("session", F.sum("opens").over(in_order))
    return (
        numbered.groupBy("user_id", "session")
        .agg(F.min("start").alias("session_start"), F.max("end").alias("session_end"), *[F.sum(c).alias(c) for c in (*counts, "events")])
        .drop("session")
    )


def _median_seconds(waits: DataFrame) -> DataFrame:
    """(date, median) of the waits (date, micros): the mean of the middle two values.

    Waits are counted per value and per second; the seconds that hold the middle
    ranks are found first, and only their values are put in order."""
    values = waits.groupBy("date", F.floor(F.col("micros") / MICROS).alias("second"), "micros").agg(F.count("*").alias("n"))
    seconds = values.groupBy("date", "second").agg(F.sum("n").alias("n"))
    day = Window.partitionBy("date")
    seconds = seconds.withColumn("total", F.sum("n").over(day)).withColumn("before", F.sum("n").over(day.orderBy("second")) - F.col("n"))
    low, high = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    middle = seconds.where((F.col("before") < high) & (F.col("before") + F.col("n") >= low)).select("date", "second", "total", "before")
    within = Window.partitionBy("date", "second").orderBy("micros")
    ranked = values.join(middle, ["date", "second"]).withColumn("last", F.col("before") + F.sum("n").over(within))
    holds = lambda rank: F.when((F.col("last") >= rank) & (F.col("last") - F.col("n") < rank), F.col("micros"))
    return ranked.groupBy("date").agg(((F.max(holds(low)) + F.max(holds(high))) / 2 / MICROS).alias("median"))


def messenger_reply_rate(threads: DataFrame, within_seconds: int = 24 * 3600) -> DataFrame:
    """Per day of sending: messages, how many were read, how many their receiver
    answered in less than ``within_seconds``, and the median time to the first answer.

    Messages without a receiver or to oneself are not counted."""
    counted = threads.where(F.col("receiver_id") != F.col("user_id"))
    answers = threads.where("reply_to is not null").select(F.col("reply_to").alias("message_id"), F.col("user_id").alias("receiver_id"), F.col("sent_time").alias("answered"))
    wait = F.unix_micros("answered") - F.unix_micros("sent_time")
    waits = (
        counted.select("message_id", "receiver_id", "sent_time")
        .join(answers, ["message_id", "receiver_id"])
        .where((wait >= 0) & (wait < within_seconds * MICROS))
        .groupBy("message_id", event_date("sent_time").alias("date"))
        .agg(F.min(wait).alias("micros"))
    )
    daily = counted.groupBy(event_date("sent_time").alias("date")).agg(
        F.count("*").alias("messages"), F.count("read_time").alias("messages_read")
    )
    answered = waits.groupBy("date").agg(F.count("*").alias("messages_answered"))
    daily = daily.join(answered, "date", "left").join(_median_seconds(waits), "date", "left")
    return daily.select(
        "date",
        "messages",
        "messages_read",
        F.coalesce("messages_answered", F.lit(0)).cast("long").alias("messages_answered"),
        ratio(F.coalesce("messages_answered", F.lit(0)), "messages").alias("reply_rate"),
        (F.col("median") / 60).alias("median_reply_minutes"),
    )


def _habits(active_days: DataFrame, day: dt.date, lookback: int, ahead: int) -> DataFrame:
    """Users active in the ``lookback`` days before ``day``: days since the last active
    one, a class of how many there were, and whether none follows in ``ahead`` days."""
    since = F.datediff(F.lit(day), "date")
    before = since > 0
    rows = active_days.where(since.between(1 - ahead, lookback)).groupBy("user_id")
    users = rows.agg(F.min(F.when(before, since)).alias("away"), count_where(before).alias("days"), F.bool_and(before).alias("has_left"))
    often = F.floor(F.log2("days")).cast("int")
    return users.where("away is not null").select("user_id", "away", often.alias("often"), "has_left")


def leave_scores(feed: DataFrame, messages: DataFrame, run_date: str | dt.date, lookback: int = 28, ahead: int = 14) -> DataFrame:
    """Each recently active user's chance of no activity in the next ``ahead`` days,
    and whether that came true.

    The chance is the share of leavers among users with the same habits (days since
    the last active one, number of active days) ``ahead`` days earlier, when the
    outcome is known by ``run_date``.  Small groups lean on all users as long away,
    and those on everybody.  Without earlier users the chance is one half."""
    day = as_date(run_date)
    past = day - dt.timedelta(days=ahead)
    span = dates_between("time", past - dt.timedelta(days=lookback), day + dt.timedelta(days=ahead - 1))
    rows = feed.select("user_id", "time").unionByName(messages.select("user_id", "time")).where(span)
    active_days = rows.select("user_id", event_date("time").alias("date")).distinct()

    groups = _habits(active_days, past, lookback, ahead).groupBy("away", "often").agg(F.count("*").alias("n"), count_where(F.col("has_left")).alias("left"))
    # At most one row per day of the lookback and habit class: small at any size.
    classes = active_days.sparkSession.range(1, lookback + 1).select(F.col("id").cast("int").alias("away"))
    classes = classes.select("away", F.explode(F.sequence(F.lit(0), F.lit(lookback.bit_length() - 1))).alias("often"))
    as_long_away = Window.partitionBy("away")
    grid = classes.join(groups, ["away", "often"], "left").fillna(0, ["n", "left"])
    everybody = Window.partitionBy(F.lit(0))
    share = F.coalesce(ratio(F.sum("left").over(everybody), F.sum("n").over(everybody)), F.lit(0.5))
    grid = grid.withColumn("share", share)
    wider = (F.sum("left").over(as_long_away) + PRIOR_USERS * F.col("share")) / (F.sum("n").over(as_long_away) + PRIOR_USERS)
    grid = grid.withColumn("wider", wider)
    chance = (F.col("left") + PRIOR_USERS * F.col("wider")) / (F.col("n") + PRIOR_USERS)
    chances = grid.select("away", "often", chance.alias("leave_probability"))
    now = _habits(active_days, day, lookback, ahead)
    return now.join(F.broadcast(chances), ["away", "often"]).select("user_id", "leave_probability", "has_left")
