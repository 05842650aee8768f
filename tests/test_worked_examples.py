"""Analyses on a few rows each, with results worked out by hand."""

import datetime as dt

from builders import feed_frame, message_frame

from feedpulse.operators import audience, reports


def _seen(day, user, action="view", os="iOS", source="ads", time="10:00:00"):
    return (f"{day} {time}", user, action, 0, 30, os, source, 1)


def test_period_changes_compare_with_exact_dates(spark):
    # 2 users on the 1st, none on the 2nd to 6th, 3 on the 7th, 6 on the 8th.
    days = {"2024-06-01": 2, "2024-06-07": 3, "2024-06-08": 6}
    feed = feed_frame(spark, [_seen(day, user) for day, n in days.items() for user in range(n)])
    found = {r.date.day: (r.value, r.day_change, r.week_change) for r in reports.period_changes(feed, ("users_feed",)).collect()}
    assert found == {1: (2, None, None), 7: (3, None, None), 8: (6, 1.0, 2.0)}


def test_audience_drop_tells_who_stayed_away(spark):
    # User 1 comes on both days before and on the day itself, from another platform;
    # user 2 comes once before and stays away; user 3 is new.
    feed = feed_frame(spark, [
        _seen("2024-06-06", 1), _seen("2024-06-07", 1), _seen("2024-06-07", 1), _seen("2024-06-07", 2),
        _seen("2024-06-08", 1, os="Android"), _seen("2024-06-08", 3),
        _seen("2024-06-05", 4), _seen("2024-06-09", 5),  # outside of the days compared
    ])
    found = audience.audience_drop(feed, "2024-06-08", ("os",), baseline_days=2).collect()
    assert {(r.dimension_value, r.users_day, r.baseline_mean, r.diff, r.missing_users) for r in found} == {
        ("iOS", 1, 1.5, -0.5, 1), ("Android", 1, 0.0, 1.0, 0),
    }


def test_campaign_retention_beside_other_cohorts(spark):
    # User 1 comes during the campaign and returns a day later; users 2 and 3 came before
    # it, and one of them returns; user 4 comes by another source.
    feed = feed_frame(spark, [
        _seen("2024-06-03", 1), _seen("2024-06-04", 1), _seen("2024-06-01", 2), _seen("2024-06-01", 3),
        _seen("2024-06-02", 3), _seen("2024-06-03", 4, source="organic"),
    ])
    campaigns = spark.createDataFrame(
        [(1, "ads", dt.date(2024, 6, 3), dt.date(2024, 6, 4))], "campaign_id long, source string, start_date date, end_date date"
    )
    found = audience.campaign_retention(feed, message_frame(spark, []), campaigns, "2024-06-01", "2024-06-05", horizon=1)
    assert {(r.cohort, r.day_n, r.observed_users, r.retained_users, r.retention) for r in found.collect()} == {
        ("campaign", 0, 1, 1, 1.0), ("campaign", 1, 1, 1, 1.0), ("baseline", 0, 2, 2, 1.0), ("baseline", 1, 2, 1, 0.5),
    }
