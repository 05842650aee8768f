"""Adjusted and sequential tests and seasonal alerts against plain computations."""

import datetime as dt
import random

import numpy as np
import pytest

from builders import experiment_frame, feed_frame
from feedpulse.functions.scalar import as_date
from feedpulse.operators.experiment_monitor import adjusted_ab_test, sequential_ab_test
from feedpulse.operators.experiments import linearized_ab_test, user_ctr

START, END = "2024-04-15", "2024-04-18"


@pytest.fixture(scope="module")
def habits():
    """Invented users who like about as much during an experiment as before it:
    (user, group, date, likes, views)."""
    rng = random.Random(8)
    rows = []
    for user in range(160):
        taste = rng.choice([0.1, 0.5, 0.9])
        for day in (3, 9, 15, 16, 18):
            views = rng.randrange(1, 9)
            likes = sum(rng.random() < taste for _ in range(views))
            if rng.random() < 0.8:
                rows.append((user, user % 2, dt.date(2024, 4, day), likes, views))
    return rows


@pytest.fixture(scope="module")
def feed(spark, habits):
    rows = []
    for user, group, day, likes, views in habits:
        # Before the experiment users were in another group.
        group = group if day >= as_date(START) else 4
        rows += [(f"{day} 10:00:00", user, action, 0, 30, "iOS", "ads", group) for action in ["like"] * likes + ["view"] * views]
    return feed_frame(spark, rows)


@pytest.fixture(scope="module")
def experiments(spark):
    return experiment_frame(spark, [(1, "AB", 0, 1, START, END), (2, "AB", 2, 3, START, END)])


def test_adjusted_test_removes_what_was_known_before(habits, feed, experiments):
    sums = {}
    for user, group, day, likes, views in habits:
        total = sums.setdefault(user, [group, 0, 0, 0, 0])
        at = 1 if day >= as_date(START) else 3
        total[at] += likes
        total[at + 1] += views
    group, likes, views, before_likes, before_views = np.array([s for s in sums.values() if s[2]], float).T
    control = group == 0
    y = likes - likes[control].sum() / views[control].sum() * views
    x = before_likes - before_likes[control].sum() / before_views[control].sum() * before_views
    adjusted = y - np.cov(x, y)[0, 1] / np.var(x, ddof=1) * (x - x.mean())
    spread = lambda v: sum(v[g].var(ddof=1) / g.sum() for g in (control, ~control))

    found, empty = adjusted_ab_test(feed, experiments).orderBy("experiment_id").collect()
    assert (found.n_control, found.n_test) == (control.sum(), (~control).sum())
    assert found.diff == pytest.approx(adjusted[~control].mean() - adjusted[control].mean())
    assert found.t == pytest.approx(found.diff / spread(adjusted) ** 0.5)
    assert found.variance_ratio == pytest.approx(spread(adjusted) / spread(y))
    assert found.variance_ratio < 0.7
    assert (empty.n_control, empty.n_test, empty.diff, empty.p_value, empty.variance_ratio) == (0, 0, None, None, None)


def test_without_earlier_behaviour_nothing_is_adjusted(spark, feed, experiments):
    late = feed.where("exp_group < 4")
    plain = linearized_ab_test(late, experiments).orderBy("experiment_id").first()
    found = adjusted_ab_test(late, experiments).orderBy("experiment_id").first()
    assert found.t == pytest.approx(plain.t) and found.variance_ratio == pytest.approx(1)


def test_sequential_test_reads_each_date(spark, feed, experiments):
    rows = sequential_ab_test(feed, experiments).orderBy("experiment_id", "date").collect()
    assert [(r.experiment_id, r.date.day) for r in rows] == [(e, d) for e in (1, 2) for d in (15, 16, 17, 18)]
    smallest = 1.0
    for r in rows[:4]:
        users = user_ctr(feed, experiment_frame(spark, [(1, "AB", 0, 1, START, str(r.date))])).collect()
        control, test = (np.array([u.ctr for u in users if u.role == role]) for role in ("control", "test"))
        v = control.var(ddof=1) / len(control) + test.var(ddof=1) / len(test)
        diff, tau = test.mean() - control.mean(), 0.02
        evidence = (v / (v + tau**2)) ** 0.5 * np.exp(tau**2 * diff**2 / (2 * v * (v + tau**2)))
        smallest = min(smallest, 1 / evidence)
        assert (r.n_control, r.n_test) == (len(control), len(test))
        assert r.diff == pytest.approx(diff) and r.p_value == pytest.approx(smallest)
    assert all((r.n_test, r.diff, r.p_value, r.significant) == (0, None, 1.0, False) for r in rows[4:])


def test_equal_groups_are_rarely_flagged_at_any_date(spark):
    """200 invented experiments over ten dates whose groups behave alike."""
    rng = np.random.default_rng(4)
    rows = [(e, g, u, d) for e in range(200) for g in (0, 1) for u in range(40) for d in range(10)]
    likes = rng.binomial(4, 0.3, len(rows))
    frame = spark.createDataFrame([(dt.datetime(2024, 4, 1 + d, 9, tzinfo=dt.timezone.utc), 1000 * e + 100 * g + u, 2 * e + g, int(n)) for (e, g, u, d), n in zip(rows, likes)], "time timestamp, user_id long, exp_group int, n int")
    feed = frame.selectExpr("time", "user_id", "exp_group", "explode(concat(array_repeat('like', n), array_repeat('view', 4))) as action")
    experiments = experiment_frame(spark, [(e, "AA", 2 * e, 2 * e + 1, "2024-04-01", "2024-04-10") for e in range(200)])
    flagged = sequential_ab_test(feed, experiments, tau=0.05).where("significant").select("experiment_id").distinct().count()
    assert flagged <= 0.05 * 200
