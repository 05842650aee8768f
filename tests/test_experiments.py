"""Welch tests, linearization, A/A rounds and split balance on small inputs,
against worked examples and brute-force computations."""

import hashlib
import math
import statistics

import pytest

from builders import experiment_frame, feed_frame, user_rows
from feedpulse.operators import experiments as ex

EXP = 7


def _welch(a, b):
    va, vb = statistics.variance(a), statistics.variance(b)
    se2 = va / len(a) + vb / len(b)
    t = (statistics.mean(b) - statistics.mean(a)) / math.sqrt(se2)
    df = se2**2 / ((va / len(a)) ** 2 / (len(a) - 1) + (vb / len(b)) ** 2 / (len(b) - 1))
    return t, df


def _experiments(spark):
    return experiment_frame(spark, [(EXP, "AB", 1, 2, "2024-04-17", "2024-04-23")])


def test_ab_test_matches_worked_example(spark):
    rows = []
    for uid, (likes, views) in enumerate([(1, 4), (2, 4), (1, 4)], start=1):
        rows += user_rows(uid, 1, likes, views)
    for uid, (likes, views) in enumerate([(2, 4), (3, 4), (2, 4)], start=11):
        rows += user_rows(uid, 2, likes, views)
    # Odd rows: misspelled actions, a NULL group, a row outside the dates.
    rows += user_rows(1, 1, 0, 0, extra_actions=("View", "like ", None))
    rows += user_rows(99, None, 3, 3)
    rows += user_rows(12, 2, 5, 5, day="2024-04-30")
    r = ex.ab_test(feed_frame(spark, rows), _experiments(spark)).collect()[0]
    assert (r.n_control, r.n_test) == (3, 3)
    assert r.t == pytest.approx(2.121320, abs=1e-6)
    assert r.df == pytest.approx(4.0, abs=1e-9)
    assert r.p_value == pytest.approx(0.101192, abs=1e-6)


def test_linearized_ab_test_matches_worked_example(spark):
    rows = []
    for uid, (likes, views) in enumerate([(1, 4), (2, 4), (3, 12)], start=1):
        rows += user_rows(uid, 1, likes, views)
    for uid, (likes, views) in enumerate([(2, 4), (3, 4), (6, 12)], start=11):
        rows += user_rows(uid, 2, likes, views)
    r = ex.linearized_ab_test(feed_frame(spark, rows), _experiments(spark)).collect()[0]
    assert r.metric == "linearized_likes"
    assert r.t == pytest.approx(2.665009, abs=1e-6)
    assert r.df == pytest.approx(3.949006, abs=1e-6)
    assert r.p_value == pytest.approx(0.056853, abs=1e-6)
    assert r.mean_control == pytest.approx(0.0, abs=1e-12)


def test_too_few_users_gives_null_statistics(spark):
    rows = user_rows(1, 1, 1, 2) + user_rows(2, 2, 1, 2) + user_rows(3, 2, 2, 2)
    r = ex.ab_test(feed_frame(spark, rows), _experiments(spark)).collect()[0]
    assert (r.n_control, r.n_test) == (1, 2)
    assert r.t is None and r.df is None and r.p_value is None


def test_aa_rounds_match_brute_force(spark):
    likes_views = [(1, 5), (2, 5), (0, 3), (3, 4), (1, 1), (2, 7), (4, 9), (0, 2), (1, 6), (2, 2)]
    rows = []
    users = {}
    for uid, (likes, views) in enumerate(likes_views, start=1):
        group = 1 if uid % 2 else 2
        rows += user_rows(uid, group, likes, views)
        users[uid] = (group, likes / views)
    per_user = ex.user_ctr(feed_frame(spark, rows), _experiments(spark))
    got = {r["round"]: r for r in ex.aa_test(per_user, rounds=40).collect()}
    assert sorted(got) == list(range(1, 41))
    for rnd in range(1, 41):
        picked = [
            uid
            for uid in users
            if int(hashlib.md5(f"{rnd}:{uid}".encode()).hexdigest()[:8], 16) / 2**32 < 0.5
        ]
        a = [users[u][1] for u in picked if users[u][0] == 1]
        b = [users[u][1] for u in picked if users[u][0] == 2]
        r = got[rnd]
        assert (r.n_control, r.n_test) == (len(a), len(b))
        if len(a) < 2 or len(b) < 2 or (statistics.variance(a) == 0 and statistics.variance(b) == 0):
            assert r.t is None and not r.significant
        else:
            t, df = _welch(a, b)
            assert r.t == pytest.approx(t, rel=1e-9)
            assert r.df == pytest.approx(df, rel=1e-9)


def test_split_balance_chi_square(spark):
    rows = []
    for uid in range(1, 31):
        rows += user_rows(uid, 1, 0, 1)
    for uid in range(101, 151):
        rows += user_rows(uid, 2, 1, 1)
    rows += user_rows(200, None, 1, 1)
    r = ex.split_balance(feed_frame(spark, rows), _experiments(spark)).collect()[0]
    assert (r.n_control, r.n_test) == (30, 50)
    chi2 = ((30 - 40) ** 2 + (50 - 40) ** 2) / 40
    assert r.chi2 == pytest.approx(chi2)
    assert r.p_value == pytest.approx(math.erfc(math.sqrt(chi2 / 2)), rel=1e-9)
    assert r.share_test == pytest.approx(50 / 80)


def test_invalid_experiment_rows_are_rejected(spark):
    bad = experiment_frame(spark, [(1, "AB", 3, 3, "2024-04-17", "2024-04-23")])
    with pytest.raises(ex.ExperimentError):
        ex.validate_experiments(bad)


def test_assign_groups_is_deterministic_and_balanced(spark):
    profiles = spark.range(1, 5001).withColumnRenamed("id", "user_id")
    got = {r.user_id: r.exp_group for r in ex.assign_groups(profiles).collect()}
    for uid in (1, 77, 4999):
        digest = hashlib.md5(f"exp_2024{uid}".encode()).hexdigest()
        assert got[uid] == int(digest[:8], 16) % 5
    sizes = [list(got.values()).count(g) for g in range(5)]
    assert min(sizes) > 900 and max(sizes) < 1100


def test_moment_form_equals_per_user_linearization(spark, data_root):
    import os

    from feedpulse.plans import standard
    from pyspark.sql import functions as F

    data_dir = os.path.join(data_root, "sf0.01")
    feed = standard._feed(spark, data_dir)
    experiments = standard._experiments(spark, data_dir)
    users = ex.user_ctr(feed, experiments)
    direct = {
        r.experiment_id: r
        for r in ex.welch_by(ex.linearized_values(users), ["experiment_id"], F.col("lin"), "linearized_likes").collect()
    }
    analysis = ex.experiment_analysis(feed, experiments).collect()
    got = {r.experiment_id: r for r in analysis if r.metric == "linearized_likes"}
    assert set(got) == set(direct) and len(analysis) == 2 * len(got)
    for eid, d in direct.items():
        g = got[eid]
        assert (g.n_control, g.n_test) == (d.n_control, d.n_test)
        for name in ("mean_control", "mean_test", "t", "df", "p_value"):
            assert getattr(g, name) == pytest.approx(getattr(d, name), rel=1e-9, abs=1e-12)
    ctr = {r.experiment_id: r for r in ex.ab_test(feed, experiments).collect()}
    for r in analysis:
        if r.metric == "ctr":
            assert r.t == pytest.approx(ctr[r.experiment_id].t, rel=1e-12)
