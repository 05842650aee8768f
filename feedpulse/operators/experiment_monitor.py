"""Sharper and daily readings of experiments: a test that removes what users' earlier
behaviour explains, and one that stays valid however often one looks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.scalar import dates_between, event_date, ratio
from feedpulse.functions.stats import welch
from feedpulse.operators.experiments import experiment_days, likes_and_views, user_ctr

#: Dates before an experiment from which a user's earlier behaviour is taken.
EARLIER_DAYS = 14
#: Users that each group needs before a daily reading counts as evidence.
LEAST_USERS = 30


def _earlier(feed: DataFrame, users: DataFrame, experiments: DataFrame, days: int) -> DataFrame:
    """Each experiment user's likes and views in the dates before its start."""
    starts = experiments.select("experiment_id", "start_date")
    span = starts.agg(F.min("start_date").alias("first"), F.max("start_date").alias("last")).first()
    if span["first"] is None:
        rows = feed.where(F.lit(False))
    else:
        rows = feed.where(dates_between("time", span["first"] - dt.timedelta(days=days), span["last"] - dt.timedelta(days=1)))
    sums = likes_and_views(rows, "user_id", event_date("time").alias("date"))
    members = users.select("experiment_id", "user_id").distinct().join(starts, "experiment_id")
    before = F.datediff("start_date", "date").between(1, days)
    found = members.join(sums, "user_id").where(before).groupBy("experiment_id", "user_id")
    return found.agg(F.sum("likes").alias("earlier_likes"), F.sum("views").alias("earlier_views"))


def adjusted_ab_test(feed: DataFrame, experiments: DataFrame, days: int = EARLIER_DAYS) -> DataFrame:
    """The test on linearized likes after taking off, from each user's value, what a
    regression on the same value in the ``days`` dates before the experiment explains
    (Deng et al., WSDM 2013).  Groups still differ by as much on average, but their
    values spread less: ``variance_ratio`` tells how much is left of the difference's
    variance.  One row per experiment, also without users."""
    users = user_ctr(feed, experiments).drop("ctr").checkpoint()
    users = users.join(_earlier(feed, users, experiments, days), ["experiment_id", "user_id"], "left").fillna(0, ["earlier_likes", "earlier_views"])
    control = users.where("role = 'control'").groupBy("experiment_id")
    # One row per experiment.
    pooled = control.agg(
        ratio(F.sum("likes"), F.sum("views")).alias("ctr"),
        F.coalesce(ratio(F.sum("earlier_likes"), F.sum("earlier_views")), F.lit(0.0)).alias("earlier_ctr"),
    )
    values = users.join(F.broadcast(pooled), "experiment_id").select(
        "experiment_id",
        "role",
        (F.col("likes") - F.col("ctr") * F.col("views")).alias("y"),
        (F.col("earlier_likes") - F.col("earlier_ctr") * F.col("earlier_views")).alias("x"),
    )
    moments = [F.covar_pop("x", "y").alias("cov"), F.var_pop("x").alias("var"), F.avg("x").alias("x_mean")]
    for role in ("control", "test"):
        x, y = (F.when(F.col("role") == role, F.col(c)) for c in ("x", "y"))
        parts = {"n": F.count(y), "y": F.avg(y), "x": F.avg(x), "yy": F.var_samp(y), "xx": F.var_samp(x), "xy": F.covar_samp(x, y)}
        moments += [value.alias(f"{name}_{role}") for name, value in parts.items()]
    stats = values.groupBy("experiment_id").agg(*moments)
    stats = experiments.select("experiment_id").join(stats, "experiment_id", "left")

    theta = F.when(F.col("var") > 0, F.col("cov") / F.col("var")).otherwise(0.0)
    arms, plain = [], []
    for role in ("control", "test"):
        c = lambda name: F.col(f"{name}_{role}")
        spread = c("yy") + theta * theta * c("xx") - 2 * theta * c("xy")
        arms += [F.coalesce(c("n"), F.lit(0)), c("y") - theta * (c("x") - F.col("x_mean")), F.when(spread.isNotNull(), F.greatest(spread, F.lit(0.0)))]
        plain.append(c("yy") / c("n"))
    n_c, m_c, v_c, n_t, m_t, v_t = arms
    test = welch(*arms)
    return stats.select(
        "experiment_id",
        n_c.alias("n_control"),
        n_t.alias("n_test"),
        m_c.alias("mean_control"),
        m_t.alias("mean_test"),
        (m_t - m_c).alias("diff"),
        *[test[name].alias(name) for name in ("t", "df", "p_value")],
        F.try_divide(F.try_divide(v_t, n_t) + F.try_divide(v_c, n_c), plain[0] + plain[1]).alias("variance_ratio"),
    )


def sequential_ab_test(feed: DataFrame, experiments: DataFrame, tau: float = 0.02, least_users: int = LEAST_USERS) -> DataFrame:
    """Every experiment's CTR difference up to each of its dates, with a p-value that
    holds at all dates together: the evidence is a mixture of likelihood ratios over
    differences of about ``tau`` (Johari et al., KDD 2017), which without a difference
    ever exceeds 1/alpha with a chance of at most alpha."""
    keys = ["experiment_id", "role", "user_id"]
    by_date = Window.partitionBy(*keys).orderBy("date")
    days = experiment_days(feed, experiments).join(experiments.select("experiment_id", "end_date"), "experiment_id")
    days = days.select(
        *keys,
        "date",
        F.sum("likes").over(by_date).alias("likes"),
        F.sum("views").over(by_date).alias("views"),
        F.coalesce(F.date_sub(F.lead("date").over(by_date), 1), "end_date").alias("until"),
    )
    # A user's CTR so far stands until its next active date; the rows for the dates
    # between go straight into partial sums and aren't shuffled.
    readings = days.where("views > 0").select("experiment_id", "role", ratio("likes", "views").alias("ctr"), F.explode(F.sequence("date", "until")).alias("date"))
    sums = []
    for role in ("control", "test"):
        ctr = F.when(F.col("role") == role, F.col("ctr"))
        sums += [F.count(ctr).alias(f"n_{role}"), F.avg(ctr).alias(f"mean_{role}"), F.var_samp(ctr).alias(f"var_{role}")]
    dates = experiments.select("experiment_id", F.explode(F.sequence("start_date", "end_date")).alias("date"))
    stats = dates.join(readings.groupBy("experiment_id", "date").agg(*sums), ["experiment_id", "date"], "left").fillna(0, ["n_control", "n_test"])

    diff = F.col("mean_test") - F.col("mean_control")
    v = F.try_divide(F.col("var_test"), F.col("n_test")) + F.try_divide(F.col("var_control"), F.col("n_control"))
    enough = (F.col("n_control") >= least_users) & (F.col("n_test") >= least_users) & (v > 0)
    log_evidence = 0.5 * F.log(v / (v + tau**2)) + tau**2 * diff * diff / (2 * v * (v + tau**2))
    doubt = F.when(enough, F.exp(-log_evidence)).otherwise(1.0)
    so_far = F.min(F.least(doubt, F.lit(1.0))).over(Window.partitionBy("experiment_id").orderBy("date"))
    result = stats.select("experiment_id", "date", "n_control", "n_test", diff.alias("diff"), so_far.alias("p_value"))
    return result.withColumn("significant", F.col("p_value") < 0.05)
