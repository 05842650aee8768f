"""Audience analyses: dashboard series, service overlap, retention, audience
drops and growth accounting.

Raw rows are reduced to distinct user-days (or user-weeks) before any per-user
window, so a window partition holds at most one row per period of one user —
bounded by the calendar, however active the user is.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from feedpulse.functions.scalar import (
    as_date,
    as_utc,
    count_where,
    dates_between,
    day_start,
    event_date,
    is_action,
    month_start,
    ratio,
    time_between,
    week_start,
    bin_start,
)

GRAINS = ("day", "week", "month")


def all_events(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Both logs on their shared columns with a ``service`` label; for message
    rows ``user_id`` is the sender.  Nothing is merged or dropped."""
    cols = ["time", "user_id", "gender", "age", "os", "source", "country", "city"]
    shared = [c for c in cols if c in feed.columns and c in messages.columns]
    return feed.select(F.lit("feed").alias("service"), *shared).unionByName(
        messages.select(F.lit("messenger").alias("service"), *shared)
    )


def _periods(date_col: str) -> Column:
    """The (grain, period_start) pairs of a date: its day, ISO week and month."""
    d = F.col(date_col)
    return F.explode(
        F.array(
            F.struct(F.lit("day").alias("grain"), d.alias("period_start")),
            F.struct(F.lit("week").alias("grain"), week_start(d).alias("period_start")),
            F.struct(F.lit("month").alias("grain"), month_start(d).alias("period_start")),
        )
    ).alias("p")


def with_periods(rows: DataFrame, date_col: str, *cols: str) -> DataFrame:
    """Every row once for its day, ISO week and month: (grain, period_start) and ``cols``."""
    return rows.select(_periods(date_col), *cols).select("p.grain", "p.period_start", *cols)


def audience_metrics(feed: DataFrame) -> DataFrame:
    """Exact distinct active users per day, ISO week and month.

    Rows are first reduced to distinct user-days (partial aggregation drops
    repeats and a busy account's rows before the shuffle); each user-day then
    counts once per grain."""
    user_days = feed.select(event_date("time").alias("date"), "user_id").distinct()
    return (
        user_days.select(_periods("date"), "user_id")
        .groupBy(F.col("p.grain").alias("grain"), F.col("p.period_start").alias("period_start"))
        .agg(F.countDistinct("user_id").alias("users"))
    )


def approx_audience(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct active users per day, ISO week and month, estimated with a
    relative standard deviation of at most ``rsd``.  Every raw row goes into one
    HyperLogLog sketch, that of its day; weeks and months are unions of daily
    sketches.  The set of periods is exact."""
    size = math.ceil(2 * math.log2(1.04 / rsd))  # 2**size registers
    days = feed.groupBy(event_date("time").alias("date")).agg(F.hll_sketch_agg("user_id", size).alias("users"))
    periods = with_periods(days, "date", "users").groupBy("grain", "period_start")
    return periods.agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users"))


def key_events(feed: DataFrame) -> DataFrame:
    """Views, likes and CTR per day, ISO week and month.  Counts are additive,
    so weeks and months are rolled up from the per-day aggregate."""
    daily = feed.groupBy(event_date("time").alias("date")).agg(
        count_where(is_action("action", "view")).alias("views"),
        count_where(is_action("action", "like")).alias("likes"),
    )
    return (
        daily.select(_periods("date"), "views", "likes")
        .groupBy(F.col("p.grain").alias("grain"), F.col("p.period_start").alias("period_start"))
        .agg(F.sum("views").cast("long").alias("views"), F.sum("likes").cast("long").alias("likes"))
        .withColumn("ctr", ratio("likes", "views", 100.0))
    )


def intraday_metrics(
    feed: DataFrame, run_ts: dt.datetime, width: dt.timedelta = dt.timedelta(minutes=15)
) -> DataFrame:
    """Users, views, likes and CTR per bin from midnight UTC of T's date up to
    T, empty bins included; the bin holding T is partial."""
    t = as_utc(run_ts)
    midnight = day_start(t.date())
    n = int(-(-(t - midnight).total_seconds() // width.total_seconds()))
    agg = (
        feed.where(time_between("time", midnight, t))
        .groupBy(bin_start("time", midnight, width).alias("bin_start"))
        .agg(
            F.countDistinct("user_id").alias("users"),
            count_where(is_action("action", "view")).alias("views"),
            count_where(is_action("action", "like")).alias("likes"),
        )
    )
    spark = feed.sparkSession
    w_us = int(width.total_seconds() * 1_000_000)
    m_us = int(midnight.timestamp() * 1_000_000)
    grid = spark.range(n).select(F.timestamp_micros(F.col("id") * w_us + m_us).alias("bin_start"))
    return (
        grid.join(agg, "bin_start", "left")
        .select(
            "bin_start",
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("users", "views", "likes")],
        )
        .withColumn("ctr", ratio("likes", "views", 100.0))
    )


def service_overlap(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per date, users of only the feed, only the messenger, or both (sending
    counts as messenger use, receiving does not); zeros included."""
    used = (
        feed.select(event_date("time").alias("date"), "user_id", F.lit(True).alias("f"), F.lit(False).alias("m"))
        .unionByName(
            messages.select(
                event_date("time").alias("date"), "user_id", F.lit(False).alias("f"), F.lit(True).alias("m")
            )
        )
        .groupBy("date", "user_id")
        .agg(F.bool_or("f").alias("f"), F.bool_or("m").alias("m"))
    )
    per_date = used.groupBy("date").agg(
        count_where(F.col("f") & ~F.col("m")).alias("feed_only"),
        count_where(~F.col("f") & F.col("m")).alias("messenger_only"),
        count_where(F.col("f") & F.col("m")).alias("both"),
    )
    seg = F.explode(
        F.array(
            *[F.struct(F.lit(s).alias("segment"), F.col(s).alias("users")) for s in ("feed_only", "messenger_only", "both")]
        )
    ).alias("s")
    return per_date.select("date", seg).select("date", "s.segment", "s.users")


def first_seen(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Each user's first activity per service and on the whole app, from one
    aggregation per user over both logs: the per-service minima and their
    minimum are computed together, then unpivoted, dropping services the
    user never used."""
    rows = feed.select(F.lit(True).alias("is_feed"), "user_id", "time").unionByName(
        messages.select(F.lit(False).alias("is_feed"), "user_id", "time")
    )
    per_user = rows.groupBy("user_id").agg(
        F.min(F.when(F.col("is_feed"), F.col("time"))).alias("feed"),
        F.min(F.when(~F.col("is_feed"), F.col("time"))).alias("messenger"),
        F.min("time").alias("app"),
    )
    cells = F.explode(
        F.array(*[F.struct(F.lit(s).alias("service"), F.col(s).alias("first_time")) for s in ("feed", "messenger", "app")])
    ).alias("c")
    return (
        per_user.select("user_id", cells)
        .where(F.col("c.first_time").isNotNull())
        .select("c.service", "user_id", "c.first_time")
        .withColumn("first_date", event_date("first_time"))
    )


def _activity(
    feed: DataFrame, messages: DataFrame, first: dt.date, last: dt.date, attributes: tuple[str, ...] = ("source",)
) -> DataFrame:
    cols = ["time", "user_id", *attributes]
    return feed.select(*cols).unionByName(messages.select(*cols)).where(dates_between("time", first, last))


def cohorts(
    feed: DataFrame, messages: DataFrame, first: dt.date, last: dt.date, attributes: tuple[str, ...] = ("source",)
) -> DataFrame:
    """Distinct active user-days in ``[first, last]`` with each user's cohort: first
    active date and the attributes on its earliest row (ties in time: the
    alphabetically first non-NULL value of each)."""
    rows = _activity(feed, messages, first, last, attributes)
    # Earliest row of each user-day: min over (time, NULL-last, attribute).
    earliest = [F.min(F.struct("time", F.col(a).isNull().alias("is_null"), F.col(a).alias("value"))).alias(a) for a in attributes]
    days = rows.groupBy("user_id", event_date("time").alias("date")).agg(*earliest)
    w = Window.partitionBy("user_id")
    per_user = days.select("user_id", "date", F.min("date").over(w).alias("cohort_date"), *[F.min(a).over(w).alias(a) for a in attributes])
    return per_user.select(
        "user_id", "date", "cohort_date", *[F.col(f"{a}.value").alias(a) for a in attributes], F.datediff("date", "cohort_date").alias("day_n")
    )


def cohort_retention(
    feed: DataFrame, messages: DataFrame, first: str | dt.date, last: str | dt.date, attributes: tuple[str, ...]
) -> DataFrame:
    """Day-N retention of daily cohorts by attributes of acquisition, for every
    day_n from 0 to ``last - cohort_date``."""
    first, last = as_date(first), as_date(last)
    return retention_curves(cohorts(feed, messages, first, last, attributes), attributes, last)


def retention_curves(user_days: DataFrame, attributes: tuple[str, ...], last: dt.date) -> DataFrame:
    """Day-N retention from active user-days with their cohort, as ``cohorts`` gives them."""
    retained = user_days.groupBy(*attributes, "cohort_date", "day_n").agg(F.count(F.lit(1)).alias("retained_users"))
    # One row per cohort holding its day -> retained map: bounded by the days
    # of the window, so the user-day table is aggregated once and never joined
    # back.  Day 0 retains every cohort user, so it gives the cohort size.
    curves = retained.groupBy(*attributes, "cohort_date").agg(
        F.map_from_entries(F.collect_list(F.struct("day_n", "retained_users"))).alias("curve")
    )
    days = F.explode(F.sequence(F.lit(0), F.datediff(F.lit(last), F.col("cohort_date")))).alias("day_n")
    kept = F.coalesce(F.element_at("curve", F.col("day_n")), F.lit(0)).cast("long")
    return curves.select(*attributes, "cohort_date", F.col("curve")[F.lit(0)].cast("long").alias("cohort_users"), "curve", days).select(
        *attributes,
        "cohort_date",
        F.col("day_n").cast("int").alias("day_n"),
        "cohort_users",
        kept.alias("retained_users"),
        ratio(kept, F.col("cohort_users")).alias("retention"),
    )


def retention_by_source(
    feed: DataFrame, messages: DataFrame, first: str | dt.date, last: str | dt.date
) -> DataFrame:
    """Day-N retention of daily cohorts by acquisition source."""
    return cohort_retention(feed, messages, first, last, ("source",))


def retention_by_campaign_os(
    feed: DataFrame,
    messages: DataFrame,
    campaigns: DataFrame,
    first: str | dt.date,
    last: str | dt.date,
    horizon: int = 30,
) -> DataFrame:
    """``campaign_retention`` of the campaigns aimed at a platform, with the users on
    that platform ('target') apart from all others ('other')."""
    aimed = campaigns.where("target_os is not null").select("campaign_id", "source", "target_os", "start_date", "end_date")
    curves = cohort_retention(feed, messages, first, last, ("source", "os")).where(F.col("day_n") <= horizon)
    platform = F.when(F.col("os") == F.col("target_os"), "target").otherwise("other")
    cohort = F.when(F.col("cohort_date").between(F.col("start_date"), F.col("end_date")), "campaign").otherwise("baseline")
    keys = ["campaign_id", "platform", "cohort", "day_n"]
    sums = (
        curves.join(aimed, "source")
        .groupBy("campaign_id", platform.alias("platform"), cohort.alias("cohort"), "day_n")
        .agg(F.sum("cohort_users").alias("observed_users"), F.sum("retained_users").alias("retained_users"))
    )
    grid = aimed.select("campaign_id", "target_os", F.explode(F.array(F.lit("target"), F.lit("other"))).alias("platform"))
    grid = grid.select("*", F.explode(F.array(F.lit("campaign"), F.lit("baseline"))).alias("cohort"))
    grid = grid.select("*", F.explode(F.sequence(F.lit(0), F.lit(horizon))).alias("day_n"))
    rows = grid.join(sums, keys, "left").fillna(0, ["observed_users", "retained_users"])
    return rows.select(
        "campaign_id", "target_os", "platform", "cohort", "day_n", "observed_users", "retained_users", ratio("retained_users", "observed_users").alias("retention")
    )


def campaign_retention(
    feed: DataFrame,
    messages: DataFrame,
    campaigns: DataFrame,
    first: str | dt.date,
    last: str | dt.date,
    horizon: int = 30,
) -> DataFrame:
    """Retention curve of each campaign's cohort (its source, first active date
    within the campaign) beside the pooled curve of that source's other
    cohorts.  Works on the per-cohort retention table, which is bounded by
    sources x dates x days, and joins the campaign rows to it on source."""
    first, last = as_date(first), as_date(last)
    per_cohort = retention_by_source(feed, messages, first, last).where(F.col("day_n") <= horizon)
    camp = campaigns.select("campaign_id", F.col("source").alias("c_source"), "start_date", "end_date")
    labelled = per_cohort.join(camp, per_cohort["source"] == camp["c_source"]).select(
        "campaign_id",
        F.when(F.col("cohort_date").between(F.col("start_date"), F.col("end_date")), F.lit("campaign"))
        .otherwise(F.lit("baseline"))
        .alias("cohort"),
        "day_n",
        "cohort_users",
        "retained_users",
    )
    sums = labelled.groupBy("campaign_id", "cohort", "day_n").agg(
        F.sum("cohort_users").cast("long").alias("observed_users"),
        F.sum("retained_users").cast("long").alias("retained_users"),
    )
    grid = campaigns.select(
        "campaign_id",
        F.explode(F.array(F.lit("campaign"), F.lit("baseline"))).alias("cohort"),
    ).select("campaign_id", "cohort", F.explode(F.sequence(F.lit(0), F.lit(horizon))).alias("day_n"))
    return grid.join(sums, ["campaign_id", "cohort", "day_n"], "left").select(
        "campaign_id",
        "cohort",
        F.col("day_n").cast("int").alias("day_n"),
        F.coalesce("observed_users", F.lit(0)).cast("long").alias("observed_users"),
        F.coalesce("retained_users", F.lit(0)).cast("long").alias("retained_users"),
        ratio("retained_users", "observed_users").alias("retention"),
    )


def audience_drop(
    feed: DataFrame,
    day: str | dt.date,
    dims: tuple[str, ...] = ("os", "source", "country", "gender"),
    baseline_days: int = 7,
) -> DataFrame:
    """Per dimension value: users on the day, mean daily users over the
    baseline days before it, the difference, and baseline users with no feed
    row at all on the day."""
    x = as_date(day)
    b0 = x - dt.timedelta(days=baseline_days)
    pairs = F.explode(
        F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dims])
    ).alias("dv")
    rows = feed.where(dates_between("time", b0, x)).select(event_date("time").alias("date"), "user_id", pairs)
    per_user_value = rows.groupBy("user_id", F.col("dv.dimension").alias("dimension"),
                                  F.col("dv.value").alias("dimension_value")).agg(
        F.bool_or(F.col("date") == F.lit(x)).alias("on_day"),
        F.countDistinct(F.when(F.col("date") < F.lit(x), F.col("date"))).alias("base_days"),
    )
    # A user active on the day carries some value of every dimension that day.
    active = per_user_value.withColumn("active_day", F.bool_or("on_day").over(Window.partitionBy("user_id")))
    return active.groupBy("dimension", "dimension_value").agg(
        count_where(F.col("on_day")).alias("users_day"),
        (F.sum("base_days") / F.lit(float(baseline_days))).alias("baseline_mean"),
        count_where((F.col("base_days") > 0) & ~F.col("active_day")).alias("missing_users"),
    ).select(
        "dimension",
        "dimension_value",
        "users_day",
        "baseline_mean",
        (F.col("users_day") - F.col("baseline_mean")).alias("diff"),
        "missing_users",
    )


def growth_accounting(
    feed: DataFrame, messages: DataFrame, first: str | dt.date, last: str | dt.date
) -> DataFrame:
    """Weekly active users split into new, retained and returned, with the
    users gone since the previous week; quiet weeks included."""
    first, last = as_date(first), as_date(last)
    weeks = (
        _activity(feed, messages, first, last)
        .select("user_id", week_start(event_date("time")).alias("week"))
        .distinct()
    )
    return weekly_growth(weeks, first, last)


def weekly_growth(weeks: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Growth accounting from the distinct active weeks (user_id, week) of all users."""
    w = Window.partitionBy("user_id").orderBy("week")
    marked = weeks.select(
        "user_id",
        "week",
        F.lag("week").over(w).alias("prev"),
        F.lead("week").over(w).alias("next"),
    )
    status = marked.select(
        "week",
        F.when(F.col("prev").isNull(), "new")
        .when(F.date_add("prev", 7) == F.col("week"), "retained")
        .otherwise("returned")
        .alias("status"),
        # The week after an active week without a successor: the user is gone.
        F.when(
            F.col("next").isNull() | (F.col("next") != F.date_add("week", 7)), F.date_add("week", 7)
        ).alias("gone_week"),
    )
    # Each active user-week counts under its status in its own week and, when
    # no active week follows directly, as gone in the next week: one
    # aggregation over both kinds of row.
    events = status.select(
        F.explode(
            F.array(
                F.struct(F.col("week").alias("week"), F.col("status").alias("kind")),
                F.struct(F.col("gone_week").alias("week"), F.lit("gone").alias("kind")),
            )
        ).alias("e")
    ).where(F.col("e.week").isNotNull())
    counts = events.groupBy(F.col("e.week").alias("week")).agg(
        *[count_where(F.col("e.kind") == k).alias(k) for k in ("new", "retained", "returned", "gone")]
    )
    w0 = first - dt.timedelta(days=first.weekday())
    w1 = last - dt.timedelta(days=last.weekday())
    spark = weeks.sparkSession
    n = (w1 - w0).days // 7 + 1
    grid = spark.range(n).select(F.date_add(F.lit(w0), (F.col("id") * 7).cast("int")).alias("week"))
    return (
        grid.join(counts, "week", "left")
        .select(
            F.col("week").alias("week_start"),
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("new", "retained", "returned", "gone")],
        )
        .withColumn("active", F.col("new") + F.col("retained") + F.col("returned"))
    )
