"""Daily feed report and whole-app KPI report.

Every series is a ``groupBy(date)`` over a pushed-down date range, so the scan
reads only the days it reports.  Distinct users per date are planned by Spark
as a partial aggregation on ``(date, user_id)`` first, which collapses a very
active account before the shuffle.  Series have at most one row per calendar
day in their range, which bounds the joins between them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedpulse.functions.scalar import (
    as_date,
    count_where,
    dates_between,
    day_label,
    event_date,
    is_action,
    ratio,
    relative_change,
    round_half_even,
    signed_percent,
    thousands,
    two_decimals,
)

TREND_DAYS = 7
DAILY_DAYS = 8
LOOKBACK_DAYS = 90

# The fourteen KPIs of the app report, in report order, by block.
APP_METRICS = ("users", "users_ios", "users_android", "users_new", "users_ads", "users_organic")
FEED_METRICS = ("users_feed", "likes", "views", "ctr", "lpu")
MESSENGER_METRICS = ("users_msg", "messages", "mpu")
KPI_METRICS = APP_METRICS + FEED_METRICS + MESSENGER_METRICS
# KPIs printed with two decimals rather than as counts.
DECIMAL_METRICS = ("ctr", "lpu", "mpu")


def days_before(run_date: str | dt.date, n: int) -> tuple[dt.date, dt.date]:
    """First and last of the ``n`` dates before the run date."""
    d = as_date(run_date)
    return d - dt.timedelta(days=n), d - dt.timedelta(days=1)


def feed_metrics_by(df: DataFrame, key: Column) -> DataFrame:
    """Distinct users, views and likes per value of ``key``."""
    return df.groupBy(key).agg(
        F.countDistinct("user_id").alias("users"),
        count_where(is_action("action", "view")).alias("views"),
        count_where(is_action("action", "like")).alias("likes"),
    )


def feed_kpis(feed: DataFrame, run_date: str | dt.date) -> DataFrame:
    """Exactly one row for D-1: dau, views, likes and CTR in percent, rounded
    half to even at two decimals; zeros and NULL CTR when the day is empty."""
    first, last = days_before(run_date, 1)
    agg = feed.where(dates_between("time", first, last)).agg(
        F.countDistinct("user_id").alias("dau"),
        count_where(is_action("action", "view")).alias("views"),
        count_where(is_action("action", "like")).alias("likes"),
    )
    return agg.select(
        F.lit(last).alias("date"),
        "dau",
        "views",
        "likes",
        round_half_even(ratio("likes", "views", 100.0)).alias("ctr"),
    )


def feed_trend(feed: DataFrame, run_date: str | dt.date, days: int = TREND_DAYS) -> DataFrame:
    """The four feed report metrics per date of ``[D-7, D-1]`` with rows."""
    first, last = days_before(run_date, days)
    return (
        feed_metrics_by(feed.where(dates_between("time", first, last)), event_date("time").alias("date"))
        .select(
            "date",
            F.col("users").alias("dau"),
            "views",
            "likes",
            round_half_even(ratio("likes", "views", 100.0)).alias("ctr"),
        )
    )


def feed_series(feed: DataFrame) -> DataFrame:
    """Feed users, views, likes, events, CTR and per-user rates per date of
    whatever rows ``feed`` holds."""
    return feed_metrics_by(feed, event_date("time").alias("date")).select(
        "date",
        F.col("users").alias("users_feed"),
        "views",
        "likes",
        (F.col("views") + F.col("likes")).alias("events"),
        ratio("likes", "views", 100.0).alias("ctr"),
        ratio("likes", "users").alias("lpu"),
        ratio("views", "users").alias("vpu"),
    )


PERIOD_METRICS = ("users_feed", "views", "likes", "ctr", "lpu", "vpu")


def period_changes(feed: DataFrame, metrics: tuple[str, ...] = PERIOD_METRICS) -> DataFrame:
    """Day-over-day and week-over-week relative change of each daily feed
    metric over the whole log.  The earlier value is looked up by exact
    calendar offset (a range frame on the day number), so missing days give
    NULL instead of shifting the comparison.  A window partition is one
    metric's daily series, bounded by the calendar."""
    daily = long_form(feed_series(feed), metrics).withColumn(
        "day_num", F.datediff("date", F.lit(dt.date(1970, 1, 1)))
    )
    w = Window.partitionBy("metric").orderBy("day_num")
    return daily.select(
        "date",
        "metric",
        "value",
        relative_change("value", F.max("value").over(w.rangeBetween(-1, -1))).alias("day_change"),
        relative_change("value", F.max("value").over(w.rangeBetween(-7, -7))).alias("week_change"),
    )


def feed_daily(feed: DataFrame, run_date: str | dt.date, days: int = DAILY_DAYS) -> DataFrame:
    first, last = days_before(run_date, days)
    return feed_series(feed.where(dates_between("time", first, last)))


def messenger_daily(messages: DataFrame, run_date: str | dt.date, days: int = DAILY_DAYS) -> DataFrame:
    """Distinct senders, messages and messages per sender per date."""
    first, last = days_before(run_date, days)
    return (
        messages.where(dates_between("time", first, last))
        .groupBy(event_date("time").alias("date"))
        .agg(F.countDistinct("user_id").alias("users_msg"), F.count(F.lit(1)).alias("messages"))
        .withColumn("mpu", ratio("messages", "users_msg"))
    )


def active_rows(feed: DataFrame, messages: DataFrame, cols: list[str]) -> DataFrame:
    """Rows of activity in either service: feed rows and sent messages."""
    return feed.select(*cols).unionByName(messages.select(*cols))


def dau_by_os(
    feed: DataFrame, messages: DataFrame, run_date: str | dt.date, days: int = DAILY_DAYS
) -> DataFrame:
    """Distinct active users per date over both logs, in total and per
    platform.  Reduced to per-user platform flags first, so three distinct
    counts cost one shuffle of user-days instead of an Expand of raw rows."""
    first, last = days_before(run_date, days)
    rows = active_rows(feed, messages, ["time", "user_id", "os"]).where(
        dates_between("time", first, last)
    )
    per_user = rows.groupBy(event_date("time").alias("date"), "user_id").agg(
        F.bool_or(is_action("os", "iOS")).alias("ios"),
        F.bool_or(is_action("os", "Android")).alias("android"),
    )
    return per_user.groupBy("date").agg(
        F.count(F.lit(1)).alias("users"),
        count_where(F.col("ios")).alias("users_ios"),
        count_where(F.col("android")).alias("users_android"),
    )


def _first_use(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.min(event_date("time")).alias("first_date"),
        F.bool_or(is_action("source", "ads")).alias("ads"),
        F.bool_or(is_action("source", "organic")).alias("organic"),
    )


def count_new(first_use: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """New users per date and source from each user's first use (first_date, and whether
    it came from ads or by itself)."""
    per_user = (
        first_use.where(F.col("first_date").between(F.lit(first), F.lit(last)))
        .groupBy(F.col("first_date").alias("date"), "user_id")
        .agg(F.bool_or("ads").alias("ads"), F.bool_or("organic").alias("organic"))
    )
    return per_user.groupBy("date").agg(
        F.count(F.lit(1)).alias("users_new"),
        count_where(F.col("ads")).alias("users_ads"),
        count_where(F.col("organic")).alias("users_organic"),
    )


def new_users(
    feed: DataFrame,
    messages: DataFrame,
    run_date: str | dt.date,
    scope: str = "service",
    days: int = DAILY_DAYS,
    lookback: int = LOOKBACK_DAYS,
) -> DataFrame:
    """New users per date of ``[D-8, D-1]`` by traffic source, with first use
    judged over the ``[D-90, D-1]`` rows.

    ``scope="service"``: first use per log, so a user can be new in each log
    and a long-absent user is new again; the source flags come from the
    user's rows in a log where it is new that day.  ``scope="app"``: first use
    over both logs, at most once per user.  Raw rows are first reduced to one
    row per user (and log), never windowed.
    """
    lo, hi = days_before(run_date, lookback)
    first, last = days_before(run_date, days)
    cols = ["time", "user_id", "source"]
    f = feed.select(*cols).where(dates_between("time", lo, hi))
    m = messages.select(*cols).where(dates_between("time", lo, hi))
    if scope == "service":
        first_use = _first_use(f.withColumn("service", F.lit("feed")), ["service", "user_id"]).unionByName(
            _first_use(m.withColumn("service", F.lit("messenger")), ["service", "user_id"])
        )
    elif scope == "app":
        first_use = _first_use(f.unionByName(m), ["user_id"])
    else:
        raise ValueError(f"scope must be 'service' or 'app', not {scope!r}")
    return count_new(first_use, first, last)


def user_activity(
    feed: DataFrame, messages: DataFrame, first: str | dt.date, last: str | dt.date
) -> DataFrame:
    """User-days of both services in ``[first, last]``: feed views and likes,
    messages sent, and whether the user's rows that day carried os 'iOS' or
    'Android' and source 'ads' or 'organic'.  Stored daily, this compact table
    lets the app report read 90 days of user-days instead of 90 days of raw
    rows."""
    first, last = as_date(first), as_date(last)

    def side(rows: DataFrame, service: str) -> DataFrame:
        is_feed = service == "feed"
        return (
            rows.where(dates_between("time", first, last))
            .groupBy(event_date("time").alias("event_date"), "user_id")
            .agg(
                (count_where(is_action("action", "view")) if is_feed else F.lit(0).cast("long")).alias("views"),
                (count_where(is_action("action", "like")) if is_feed else F.lit(0).cast("long")).alias("likes"),
                (F.lit(0).cast("long") if is_feed else F.count(F.lit(1))).alias("messages"),
                F.bool_or(is_action("os", "iOS")).alias("ios"),
                F.bool_or(is_action("os", "Android")).alias("android"),
                F.bool_or(is_action("source", "ads")).alias("ads"),
                F.bool_or(is_action("source", "organic")).alias("organic"),
            )
            .select("event_date", F.lit(service).alias("service"), "user_id", "views", "likes", "messages",
                    "ios", "android", "ads", "organic")
        )

    return side(feed, "feed").unionByName(side(messages, "messenger"))


class DailySeries:
    """The four daily series of the app report for one run date.

    Each has at most one row per day of its eight-day range; a job may cache
    them, since the text, the changes and the charts all read them.  Built
    from the raw logs, or with ``from_activity`` from the stored user-day
    activity table, which gives the same series."""

    def __init__(self, feed: DataFrame, messages: DataFrame, run_date: str | dt.date):
        self.run_date = as_date(run_date)
        self.feed = feed_daily(feed, run_date)
        self.messenger = messenger_daily(messages, run_date)
        self.dau = dau_by_os(feed, messages, run_date)
        self.new = new_users(feed, messages, run_date)

    @classmethod
    def from_activity(cls, activity: DataFrame, run_date: str | dt.date) -> "DailySeries":
        """The series from user-day activity holding at least ``[D-90, D-1]``."""
        s = cls.__new__(cls)
        s.run_date = as_date(run_date)
        first, last = days_before(run_date, DAILY_DAYS)
        lo, hi = days_before(run_date, LOOKBACK_DAYS)
        recent = activity.where(F.col("event_date").between(F.lit(first), F.lit(last)))
        feed = recent.where(F.col("service") == "feed").groupBy(F.col("event_date").alias("date")).agg(
            F.count(F.lit(1)).alias("users"),
            F.sum("views").cast("long").alias("views"),
            F.sum("likes").cast("long").alias("likes"),
        )
        s.feed = feed.select(
            "date",
            F.col("users").alias("users_feed"),
            "views",
            "likes",
            (F.col("views") + F.col("likes")).alias("events"),
            ratio("likes", "views", 100.0).alias("ctr"),
            ratio("likes", "users").alias("lpu"),
            ratio("views", "users").alias("vpu"),
        )
        s.messenger = (
            recent.where(F.col("service") == "messenger")
            .groupBy(F.col("event_date").alias("date"))
            .agg(F.count(F.lit(1)).alias("users_msg"), F.sum("messages").cast("long").alias("messages"))
            .withColumn("mpu", ratio("messages", "users_msg"))
        )
        s.dau = (
            recent.groupBy(F.col("event_date").alias("date"), "user_id")
            .agg(F.bool_or("ios").alias("ios"), F.bool_or("android").alias("android"))
            .groupBy("date")
            .agg(
                F.count(F.lit(1)).alias("users"),
                count_where(F.col("ios")).alias("users_ios"),
                count_where(F.col("android")).alias("users_android"),
            )
        )
        first_use = (
            activity.where(F.col("event_date").between(F.lit(lo), F.lit(hi)))
            .groupBy("service", "user_id")
            .agg(
                F.min("event_date").alias("first_date"),
                F.bool_or("ads").alias("ads"),
                F.bool_or("organic").alias("organic"),
            )
        )
        s.new = count_new(first_use, first, last)
        return s

    def cache(self) -> "DailySeries":
        for df in (self.feed, self.messenger, self.dau, self.new):
            df.cache()
        return self

    def unpersist(self) -> None:
        for df in (self.feed, self.messenger, self.dau, self.new):
            df.unpersist()


def app_daily_from(s: DailySeries) -> DataFrame:
    """One wide row per date present in all four daily series, plus all events.
    The series are bounded by their eight days, so the joins broadcast sides
    of a proven size."""
    return (
        s.feed.join(F.broadcast(s.messenger), "date")
        .join(F.broadcast(s.dau), "date")
        .join(F.broadcast(s.new), "date")
        .withColumn("all_events", F.col("events") + F.col("messages"))
    )


def app_daily(feed: DataFrame, messages: DataFrame, run_date: str | dt.date) -> DataFrame:
    return app_daily_from(DailySeries(feed, messages, run_date))


def long_form(df: DataFrame, metrics: tuple[str, ...], key: str = "date") -> DataFrame:
    """``(key, metric, value)`` rows; NULL values are kept."""
    return df.select(
        key,
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
        ).alias("mv"),
    ).select(key, "mv.metric", "mv.value")


def kpi_series(s: DailySeries) -> DataFrame:
    """The fourteen KPI series over ``[D-8, D-1]`` as ``(date, metric, value)``."""
    return (
        long_form(s.dau, APP_METRICS[:3])
        .unionByName(long_form(s.new, APP_METRICS[3:]))
        .unionByName(long_form(s.feed, FEED_METRICS))
        .unionByName(long_form(s.messenger, MESSENGER_METRICS))
    )


def kpi_changes(feed: DataFrame, messages: DataFrame, run_date: str | dt.date) -> DataFrame:
    return kpi_changes_from(DailySeries(feed, messages, run_date))


def kpi_changes_from(s: DailySeries) -> DataFrame:
    """Fourteen rows: the value on D-1 and its relative change against D-2 and
    D-8, looked up by exact calendar day (a missing day gives NULL)."""
    d = s.run_date
    d1, d2, d8 = (d - dt.timedelta(days=k) for k in (1, 2, 8))
    series = kpi_series(s)
    picked = series.groupBy("metric").agg(
        F.max(F.when(F.col("date") == F.lit(d1), F.col("value"))).alias("value"),
        F.max(F.when(F.col("date") == F.lit(d2), F.col("value"))).alias("v_day"),
        F.max(F.when(F.col("date") == F.lit(d8), F.col("value"))).alias("v_week"),
    )
    spark = s.feed.sparkSession
    names = spark.createDataFrame([(m, i) for i, m in enumerate(KPI_METRICS)], "metric string, pos int")
    return (
        F.broadcast(names)
        .join(picked, "metric", "left")
        .select(
            "metric",
            "value",
            relative_change("value", "v_day").alias("day_change"),
            relative_change("value", "v_week").alias("week_change"),
        )
    )


def _metric_line(name: str) -> Column:
    value = F.col("value")
    if name in DECIMAL_METRICS:
        v = two_decimals(value)
        if name == "ctr":
            v = F.concat(v, F.lit("%"))
    else:
        v = thousands(value)
    return F.format_string(
        "%s: %s (day %s, week %s)",
        F.lit(name),
        F.coalesce(v, F.lit("n/a")),
        signed_percent("day_change"),
        signed_percent("week_change"),
    )


def app_report_text(feed: DataFrame, messages: DataFrame, run_date: str | dt.date) -> DataFrame:
    s = DailySeries(feed, messages, run_date)
    return app_report_text_from(kpi_changes_from(s), app_daily_from(s), s.run_date)


def app_report_text_from(changes: DataFrame, daily: DataFrame, run_date: dt.date) -> DataFrame:
    """One row: the three-block text report of D-1 with day and week changes."""
    day = as_date(run_date) - dt.timedelta(days=1)
    lines = changes.select(
        "metric",
        F.coalesce(
            *[F.when(F.col("metric") == m, _metric_line(m)) for m in KPI_METRICS]
        ).alias("line"),
    )
    events = (
        daily
        .where(F.col("date") == F.lit(day))
        .select(F.lit("all_events").alias("metric"), thousands("all_events").alias("line"))
    )
    rows = lines.unionByName(events)
    picked = rows.agg(
        *[F.max(F.when(F.col("metric") == m, F.col("line"))).alias(m) for m in KPI_METRICS + ("all_events",)]
    )
    parts: list[Column] = [
        F.lit(f"App report for {day.isoformat()}"),
        F.concat(F.lit("All events: "), F.coalesce(F.col("all_events"), F.lit("n/a"))),
        F.lit("App"),
        *[F.col(m) for m in APP_METRICS],
        F.lit("Feed"),
        *[F.col(m) for m in FEED_METRICS],
        F.lit("Messenger"),
        *[F.col(m) for m in MESSENGER_METRICS],
    ]
    return picked.select(F.lit(day).alias("report_date"), F.concat_ws("\n", *parts).alias("text"))


def feed_report_text(feed: DataFrame, run_date: str | dt.date) -> DataFrame:
    """One row: the five-line summary of D-1's feed metrics."""
    return feed_report_text_from(feed_kpis(feed, run_date))


def kpis_from_trend(trend: DataFrame, run_date: str | dt.date) -> DataFrame:
    """The one-row KPIs of D-1 taken from the trend, which holds the same
    metrics per date: zeros and NULL CTR when D-1 has no row."""
    day = as_date(run_date) - dt.timedelta(days=1)
    spark = trend.sparkSession
    one = spark.range(1).select(F.lit(day).alias("date"))
    return one.join(F.broadcast(trend), "date", "left").select(
        "date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("dau", "views", "likes")],
        "ctr",
    )


def feed_report_text_from(kpis: DataFrame) -> DataFrame:
    """The five-line summary of a one-row KPI frame."""
    ctr = F.coalesce(F.concat(two_decimals("ctr"), F.lit("%")), F.lit("n/a"))
    text = F.concat_ws(
        "\n",
        F.concat(F.lit("Feed metrics for "), F.date_format("date", "yyyy-MM-dd")),
        F.concat(F.lit("DAU: "), thousands("dau")),
        F.concat(F.lit("Views: "), thousands("views")),
        F.concat(F.lit("Likes: "), thousands("likes")),
        F.concat(F.lit("CTR: "), ctr),
    )
    return kpis.select(F.col("date").alias("report_date"), text.alias("text"))


# Series plotted in thousands; every other series is plotted as is.
THOUSANDS_SERIES = ("dau", "users_feed", "views", "likes", "all_events")


def chart_points(df: DataFrame, chart: str, panels: list[tuple[str, str]]) -> DataFrame:
    """Chart points from (panel, series) pairs whose series are columns of df."""
    cells = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(p).alias("panel"),
                    F.lit(s).alias("series"),
                    (F.col(s).cast("double") / F.lit(1000.0) if s in THOUSANDS_SERIES else F.col(s).cast("double")).alias(
                        "value"
                    ),
                )
                for p, s in panels
            ]
        )
    ).alias("c")
    return df.select("date", cells).select(
        F.lit(chart).alias("chart"),
        "c.panel",
        "c.series",
        "date",
        day_label("date").alias("label"),
        "c.value",
    )


def feed_chart(feed: DataFrame, run_date: str | dt.date) -> DataFrame:
    return chart_points(feed_trend(feed, run_date), "feed", [(p, p) for p in ("dau", "views", "likes", "ctr")])


def app_charts(feed: DataFrame, messages: DataFrame, run_date: str | dt.date) -> DataFrame:
    return app_charts_from(DailySeries(feed, messages, run_date))


def app_charts_from(s: DailySeries) -> DataFrame:
    """Points of the whole-app report's three figures."""
    feed_app = chart_points(s.feed, "feed_app", [(p, p) for p in ("users_feed", "views", "likes", "ctr")])
    msg = chart_points(s.messenger, "messenger", [(p, p) for p in ("users_msg", "messages", "mpu")])
    app = chart_points(
        app_daily_from(s),
        "app",
        [("events", "all_events")]
        + [("dau", s) for s in ("users", "users_ios", "users_android")]
        + [("new_users", s) for s in ("users_new", "users_ads", "users_organic")],
    )
    return feed_app.unionByName(msg).unionByName(app)


def chart_series(feed: DataFrame, messages: DataFrame, run_date: str | dt.date) -> DataFrame:
    """All plotted points of the four report figures."""
    return feed_chart(feed, run_date).unionByName(app_charts(feed, messages, run_date))
