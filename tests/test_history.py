"""The activity history gives what the logs give, and knows which dates it lacks."""

import datetime as dt
import random

import pytest

from builders import feed_frame, message_frame
from compare import assert_same_rows
from feedpulse.operators import audience, history, reports
from feedpulse.session import fresh_subdir

FIRST, LAST = dt.date(2024, 4, 1), dt.date(2024, 4, 20)
DATES = [FIRST + dt.timedelta(days=i) for i in range(20)]


@pytest.fixture(scope="module")
def logs(spark):
    """Invented activity of 30 users who come from ads, by themselves or unknown ways,
    some twice at the same moment with different sources."""
    rng = random.Random(3)
    feed, messages = [], []
    for _ in range(260):
        user, day, hour = rng.randrange(30), rng.choice(DATES[user_start(rng) :]), rng.randrange(3)
        source = rng.choice(["ads", "organic", None])
        time = f"{day} 0{hour}:00:00"
        feed.append((time, user, rng.choice(["view", "like", None]), 0, 30, "iOS", source, 1))
        messages.append((time, rng.randrange(30), 1, 0, 30, "iOS", rng.choice(["ads", "organic", None])))
    return feed_frame(spark, feed), message_frame(spark, messages)


def user_start(rng):
    return rng.randrange(15)


@pytest.fixture(scope="module")
def store(spark, logs):
    path = fresh_subdir(spark, "history")
    # Dates in any order, one of them twice.
    for day in [*DATES[::-1], DATES[4]]:
        history.add_date(*logs, day, path)
    return path


def same(left, right):
    assert_same_rows(left, right.columns, [tuple(r) for r in right.collect()])


def test_reports_from_the_history_equal_those_from_the_logs(spark, logs, store):
    run_date = LAST + dt.timedelta(days=1)
    same(history.new_users_from_history(spark, store, run_date, 8, 20), reports.new_users(*logs, run_date, days=8, lookback=20))
    same(history.retention_from_history(spark, store, FIRST, LAST), audience.retention_by_source(*logs, FIRST, LAST))
    same(history.growth_from_history(spark, store, FIRST, LAST), audience.growth_accounting(*logs, FIRST, LAST))


def test_a_range_longer_than_one_number_of_the_bitmap(spark, store):
    feed = feed_frame(spark, [(f"{d} 10:00:00", 1, "view", 0, 30, "iOS", "ads", 1) for d in ("2024-01-01", "2024-03-04", "2024-03-05")])
    path, first = fresh_subdir(spark, "history"), dt.date(2024, 1, 1)
    days = [first + dt.timedelta(days=i) for i in range(66)]
    # The dates between are idle: only their marks are stored.
    marks = spark.createDataFrame([(d, *[None] * 6) for d in days], history.USER_DAYS)
    marks.write.partitionBy("event_date").parquet(path)
    for d in (days[0], days[63], days[64]):
        history.add_date(feed, message_frame(spark, []), d, path)
    (row,) = history.active_dates(spark, path, days[0], days[-1]).collect()
    assert row.active_dates == [days[0], days[63], days[64]] and row.active_days == 3
    assert (row.first_date, row.last_date) == (days[0], days[64])
