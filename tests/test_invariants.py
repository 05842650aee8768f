"""Laws the results must obey, checked on a sample of the logs."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from feedpulse.plans import standard


@pytest.fixture(scope="module")
def sample(data_root):
    return os.path.join(data_root, "sf0.01")


def test_overlap_segments_add_up_to_all_users(spark, sample):
    seg = standard.service_overlap(spark, sample).groupBy("date").agg(F.sum("users").alias("n"))
    feed, messages = standard._logs(spark, sample)
    users = (
        feed.select(F.to_date("time").alias("date"), "user_id")
        .unionByName(messages.select(F.to_date("time").alias("date"), "user_id"))
        .groupBy("date")
        .agg(F.countDistinct("user_id").alias("n"))
    )
    assert sorted(map(tuple, seg.collect())) == sorted(map(tuple, users.collect()))


def test_day_zero_retention_is_one(spark, sample):
    day0 = standard.retention_by_source(spark, sample).where(F.col("day_n") == 0)
    assert day0.count() > 0
    assert day0.where(F.col("retention") != 1.0).count() == 0


def test_active_users_split_into_new_retained_and_returned(spark, sample):
    g = standard.growth_accounting(spark, sample).collect()
    assert all(r.active == r.new + r.retained + r.returned for r in g)
    by_week = {r.week_start: r for r in g}
    weeks = sorted(by_week)
    first = by_week[weeks[0]]
    assert first.retained == first.returned == first.gone == 0
    for prev, cur in zip(weeks, weeks[1:]):
        # Everyone active last week is either retained or gone this week.
        assert by_week[prev].active == by_week[cur].retained + by_week[cur].gone


def test_week_audience_between_largest_day_and_sum_of_days(spark, sample):
    a = {(r.grain, r.period_start): r.users for r in standard.audience_metrics(spark, sample).collect()}
    for (grain, start), users in a.items():
        if grain != "week":
            continue
        days = [a[("day", start + dt.timedelta(days=i))] for i in range(7) if ("day", start + dt.timedelta(days=i)) in a]
        assert max(days) <= users <= sum(days)
