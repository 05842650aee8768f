"""Explained drops, and what daily summaries say about any period."""

import datetime as dt
import random
from collections import defaultdict

import numpy as np

from builders import feed_frame, message_frame
from feedpulse.operators.causes import audience_drop_causes
from feedpulse.operators.summaries import activity_percentiles, activity_summaries, audience_overlap, audience_summaries


def test_the_combination_that_stays_away_comes_first(spark):
    """Invented users on two platforms in two countries and five age groups; on the
    last day most of those on Android in one country are missing."""
    rows = []
    for day in range(3, 11):
        for user in range(400):
            os, country = ("iOS", "Android")[user % 2], ("Chile", "Peru")[user // 2 % 2]
            if day == 10 and (os, country) == ("Android", "Peru") and user % 8 != 3:
                continue
            rows.append((dt.datetime(2024, 4, day, 9, tzinfo=dt.timezone.utc), user, os, country, user % 5))
    feed = spark.createDataFrame(rows + rows[:50], "time timestamp, user_id long, os string, country string, age int")
    found = audience_drop_causes(feed, "2024-04-10", attributes=("os", "country", "age")).orderBy("score", ascending=False).collect()
    assert (found[0].os, found[0].country, found[0].age) == ("Android", "Peru", None)
    assert (found[0].users_day, found[0].baseline_mean) == (50, 100.0)
    assert found[0].expected == 100.0
    assert len(found) == 3 * 3 * 6 - 1


def test_users_with_changing_and_missing_values_count_once(spark):
    """Invented users; one is seen on two platforms on the same date."""
    row = lambda day, user, os, country: (dt.datetime(2024, 4, day, 9, tzinfo=dt.timezone.utc), user, os, country)
    rows = [row(9, 1, "iOS", "Peru"), row(9, 1, "Android", "Peru"), row(9, 1, "iOS", None), row(9, 2, "iOS", "Peru"), row(10, 2, None, "Peru")]
    feed = spark.createDataFrame(rows * 2, "time timestamp, user_id long, os string, country string")
    found = audience_drop_causes(feed, "2024-04-10", attributes=("os", "country"), baseline_days=1)
    assert {(r.os, r.country): (r.users_day, r.baseline_mean) for r in found.collect()} == {
        ("iOS", None): (0, 2.0), ("Android", None): (0, 1.0), (None, "Peru"): (1, 2.0), ("iOS", "Peru"): (0, 2.0), ("Android", "Peru"): (0, 1.0),
    }


def test_rare_values_are_left_out(spark):
    row = lambda user, city: (dt.datetime(2024, 4, 9, 9, tzinfo=dt.timezone.utc), user, city)
    feed = spark.createDataFrame([row(i, "Lima" if i < 198 else f"town {i}") for i in range(200)] + [row(1, None)], "time timestamp, user_id long, city string")
    found = audience_drop_causes(feed, "2024-04-10", attributes=("city",)).collect()
    assert [r.city for r in found] == ["Lima"] and found[0].users_day == 0
    assert audience_drop_causes(feed.where("false"), "2024-04-10", attributes=("city",)).count() == 0


def test_summaries_stay_within_their_bounds(spark):
    """Invented activity of 30,000 users over two weeks, heavier for some."""
    rng = random.Random(1)
    rows = [(dt.datetime(2024, 4, rng.randrange(1, 15), 9, tzinfo=dt.timezone.utc), int(rng.paretovariate(0.4)) % 30_000) for _ in range(150_000)]
    feed = spark.createDataFrame(rows, "time timestamp, user_id long").selectExpr("*", "'iOS' as os", "'ads' as source", "cast(null as string) as country", "'view' as action")
    messages = message_frame(spark, []).selectExpr("*", "'x' as country")
    weeks, events = defaultdict(set), defaultdict(int)
    for time, user in rows:
        weeks[time.date() - dt.timedelta(days=time.weekday())].add(user)
        events[time.date(), user] += 1

    overlap = audience_overlap(audience_summaries(feed, messages, "2024-04-01", "2024-04-14")).collect()
    assert {(r.dimension, r.dimension_value) for r in overlap} == {("all", "all"), ("service", "feed"), ("os", "iOS"), ("source", "ads")}
    assert len(overlap) == 4 * 3
    for r in overlap:
        a, b = weeks[r.week_a], weeks[r.week_b]
        assert abs(r.users_both - len(a & b)) <= 0.05 * len(a | b)
        assert abs(r.users_either - len(a | b)) <= 0.05 * len(a | b)

    for r in activity_percentiles(activity_summaries(feed, messages)).where("grain = 'month'").collect():
        values = np.array(list(events.values()))
        assert r.user_days == len(values)
        for p, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert value in values
            assert (values <= value).mean() >= p - 0.005 and (values < value).mean() <= p + 0.005
