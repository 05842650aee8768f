"""Sessions, answered messages, churn scores and experiment guard rails on small
inputs.  All rows are made up for the tests."""

import datetime as dt

import pytest

from builders import experiment_frame, feed_frame, message_frame, ts
from feedpulse.operators.engagement import leave_scores, messenger_reply_rate, user_sessions
from feedpulse.operators.experiments import experiment_guardrails
from feedpulse.sources.schemas import THREAD_MESSAGES


def view(time, user=1, group=0, action="view"):
    return (time, user, action, 0, 30, "iOS", "ads", group)


def message(time, user=1, receiver=2):
    return (time, user, receiver, 0, 30, "iOS", "ads")


def test_pause_of_exactly_half_an_hour_continues_a_session(spark):
    feed = feed_frame(spark, [view("2024-04-01 23:45:00"), view("2024-04-01 23:45:00", action=None), view("2024-04-02 00:45:00.000001", action="like")])
    sessions = user_sessions(feed, message_frame(spark, [message("2024-04-02 00:15:00")])).orderBy("session_start").collect()
    assert [tuple(s)[3:] for s in sessions] == [(1, 0, 1, 3), (0, 1, 0, 1)]
    assert (sessions[0].session_end - sessions[0].session_start) == dt.timedelta(minutes=30)


def test_replies_count_once_from_the_receiver_within_a_day(spark):
    rows = [
        (1, "2024-04-01 10:00:00", 1, 2, None, "2024-04-01 09:00:00"),
        (2, "2024-04-01 10:10:00", 2, 1, 1, None),  # answers 1 after 10 minutes
        (3, "2024-04-01 10:20:00", 2, 1, 1, None),  # a second answer
        (4, "2024-04-01 10:30:00", 1, 2, 1, None),  # the sender's own addition
        (5, "2024-04-02 10:10:00", 1, 2, 2, None),  # a whole day after 2: too late
        (6, "2024-04-01 10:50:00", 1, 2, 3, None),  # answers 3 after 30 minutes
        (7, "2024-04-01 11:00:00", 1, 1, None, None),
        (8, "2024-04-01 11:00:00", 1, None, None, None),
    ]
    threads = spark.createDataFrame([(m, ts(t), u, r, to, read and ts(read)) for m, t, u, r, to, read in rows], THREAD_MESSAGES.struct)
    days = [tuple(r)[1:] for r in messenger_reply_rate(threads).orderBy("date").collect()]
    assert days == [(5, 1, 2, 0.4, 20.0), (1, 0, 0, 0.0, None)]


def test_leave_scores_learn_from_the_past_only(spark):
    stay = [view(f"2024-04-{d:02d} 10:00:00", user) for user in range(10) for d in range(1, 31)]
    gone = [view("2024-03-20 10:00:00", user) for user in range(10, 20)] + [view("2024-04-03 10:00:00", user) for user in range(20, 30)]
    none = message_frame(spark, [])
    before = leave_scores(feed_frame(spark, stay + gone), none, "2024-04-16")
    scores = {r.user_id: (r.leave_probability, r.has_left) for r in before.collect()}
    assert len(scores) == 30
    assert all(scores[u][0] < 0.3 and not scores[u][1] for u in range(10))
    assert all(scores[u][0] > 0.7 and scores[u][1] for u in range(20, 30))
    later = leave_scores(feed_frame(spark, stay + gone + [view("2024-04-16 00:00:00", 25)]), none, "2024-04-16")
    changed = {r.user_id: (r.leave_probability, r.has_left) for r in later.collect()}
    assert changed == scores | {25: (scores[25][0], False)}


def test_leave_scores_without_earlier_users(spark):
    rows = leave_scores(feed_frame(spark, [view("2024-04-15 10:00:00")]), message_frame(spark, []), "2024-04-16").collect()
    assert [tuple(r) for r in rows] == [(1, 0.5, True)]


def test_guard_rails_count_days_and_messages_of_each_group(spark):
    experiments = experiment_frame(spark, [(1, "AB", 0, 1, "2024-04-01", "2024-04-03"), (2, "AA", 3, 4, "2024-04-01", "2024-04-03")])
    feed = [view("2024-04-01 10:00:00", 1), view("2024-04-01 11:00:00", 1, action=None), view("2024-04-03 11:00:00", 1), view("2024-04-01 10:00:00", 2)]
    feed += [view("2024-04-02 10:00:00", user, group=1) for user in (1, 3)] + [view("2024-04-04 10:00:00", 4, group=1), view("2024-04-02 10:00:00", 5, group=None)]
    sent = [message("2024-04-03 23:59:59"), message("2024-04-03 23:59:59"), message("2024-04-04 00:00:00"), message("2024-04-02 00:00:00", 9)]
    rows = {(r.experiment_id, r.metric): r for r in experiment_guardrails(feed_frame(spark, feed), message_frame(spark, sent), experiments).collect()}
    assert len(rows) == 4
    days, messages = rows[1, "active_days"], rows[1, "messages_sent"]
    assert (days.n_control, days.n_test, days.mean_control, days.mean_test) == (2, 2, 1.5, 1.0)
    assert days.t == pytest.approx(-1.0)
    assert (messages.mean_control, messages.mean_test, messages.t) == (1.0, 1.0, 0.0)
    assert tuple(rows[2, "active_days"])[2:] == (0, 0, None, None, None, None, None, None)
