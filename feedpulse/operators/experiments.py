"""Experiments: group assignment, per-user CTR, Welch tests (plain and on
linearized likes), synthetic A/A checks, split balance and daily group series.

The scan reads from the earliest start to the latest end of all experiments.  Rows
are summed per user and date, and these sums join the experiments they belong to.
Statistics come from partial aggregates (count, mean, variance) per experiment and
arm.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.scalar import (
    count_where,
    dates_between,
    event_date,
    is_action,
    md5_unit,
    ratio,
)
from feedpulse.functions.stats import chi2_1df_upper_p, welch

TEST_COLUMNS = [
    "experiment_id",
    "metric",
    "n_control",
    "n_test",
    "mean_control",
    "mean_test",
    "diff",
    "t",
    "df",
    "p_value",
]


class ExperimentError(ValueError):
    """An experiment row is inconsistent."""


def assign_groups(profiles: DataFrame, salt: str = "exp_2024", n: int = 5) -> DataFrame:
    """Deterministic salted split: MD5 of salt followed by the user id, first
    eight hex digits as an unsigned integer, modulo n."""
    h = md5_unit(F.concat(F.lit(salt), F.col("user_id").cast("string")))
    return profiles.select("user_id", (h % F.lit(n)).cast("int").alias("exp_group"))


def validate_experiments(experiments: DataFrame) -> None:
    """Raise ``ExperimentError`` when an experiment compares a group with
    itself or ends before it starts."""
    bad = experiments.where(
        (F.col("control_group") == F.col("test_group")) | (F.col("start_date") > F.col("end_date"))
    )
    total = bad.count()
    if total:
        shown = [r.experiment_id for r in bad.select("experiment_id").limit(20).collect()]
        raise ExperimentError(f"{total} invalid experiment rows, among them {shown}")


def arms(experiments: DataFrame) -> DataFrame:
    """Two rows per experiment: ``(experiment_id, exp_group, role, start_date, end_date)``."""
    return experiments.select(
        "experiment_id",
        "start_date",
        "end_date",
        F.explode(
            F.array(
                F.struct(F.col("control_group").alias("exp_group"), F.lit("control").alias("role")),
                F.struct(F.col("test_group").alias("exp_group"), F.lit("test").alias("role")),
            )
        ).alias("a"),
    ).select("experiment_id", "a.exp_group", "a.role", "start_date", "end_date")


def arm_days(experiments: DataFrame) -> DataFrame:
    """One row per (experiment, arm, date of the experiment)."""
    return arms(experiments).select(
        "experiment_id",
        "exp_group",
        "role",
        F.explode(F.sequence("start_date", "end_date")).alias("date"),
    )


def experiment_days(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Likes and views per user and date inside an experiment's dates and arms,
    with the experiment and role; rows with NULL exp_group never match.

    The scan reads from the earliest start to the latest end.  Rows are summed per
    user and date before they join the experiments' arm-days on ``(exp_group, date)``,
    so that many experiments multiply user-days and not the log."""
    span = experiments.agg(F.min("start_date").alias("first"), F.max("end_date").alias("last")).first()
    rows = feed.where(F.lit(False) if span["first"] is None else dates_between("time", span["first"], span["last"]))
    days = likes_and_views(rows, "exp_group", "user_id", event_date("time").alias("date"))
    return days.join(arm_days(experiments), ["exp_group", "date"]).select(
        "experiment_id", "exp_group", "role", "user_id", "date", "likes", "views"
    )


def likes_and_views(rows: DataFrame, *keys: str | Column) -> DataFrame:
    return rows.groupBy(*keys).agg(
        count_where(is_action("action", "like")).alias("likes"), count_where(is_action("action", "view")).alias("views")
    )


def user_ctr(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Per (experiment, arm, user): likes, views and CTR as a fraction; users
    without views are dropped."""
    return (
        experiment_days(feed, experiments)
        .groupBy("experiment_id", "exp_group", "role", "user_id")
        .agg(F.sum("likes").alias("likes"), F.sum("views").alias("views"))
        .where(F.col("views") > 0)
        .withColumn("ctr", ratio("likes", "views"))
    )


def _arm_stats(value: Column) -> list[Column]:
    out = []
    for role, tag in (("control", "c"), ("test", "t")):
        v = F.when(F.col("role") == role, value)
        out += [
            F.count(v).alias(f"n_{tag}"),
            F.avg(v).alias(f"m_{tag}"),
            F.var_samp(v).alias(f"v_{tag}"),
        ]
    return out


def _welch_columns(metric: str) -> list[Column]:
    w = welch(F.col("n_c"), F.col("m_c"), F.col("v_c"), F.col("n_t"), F.col("m_t"), F.col("v_t"))
    return [
        F.lit(metric).alias("metric"),
        F.col("n_c").cast("long").alias("n_control"),
        F.col("n_t").cast("long").alias("n_test"),
        F.col("m_c").alias("mean_control"),
        F.col("m_t").alias("mean_test"),
        (F.col("m_t") - F.col("m_c")).alias("diff"),
        w["t"].alias("t"),
        w["df"].alias("df"),
        w["p_value"].alias("p_value"),
    ]


def welch_by(values: DataFrame, keys: list[str], value: Column, metric: str) -> DataFrame:
    """Welch test of ``value`` (test minus control) per ``keys``."""
    return values.groupBy(*keys).agg(*_arm_stats(value)).select(*keys, *_welch_columns(metric))


def _per_experiment(experiments: DataFrame, tests: DataFrame, metric: str) -> DataFrame:
    """One row per experiment, also for experiments without users."""
    e = experiments.select("experiment_id", "kind")
    t = e.join(tests, "experiment_id", "left")
    return t.select(
        "experiment_id",
        "kind",
        F.lit(metric).alias("metric"),
        F.coalesce("n_control", F.lit(0)).cast("long").alias("n_control"),
        F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test"),
        *TEST_COLUMNS[4:],
    )


def ab_test(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Welch test of per-user CTR for every experiment row."""
    tests = welch_by(user_ctr(feed, experiments), ["experiment_id"], F.col("ctr"), "ctr").drop("metric")
    return _per_experiment(experiments, tests, "ctr").select(*TEST_COLUMNS)


def linearized_values(users: DataFrame) -> DataFrame:
    """Per user ``likes - ctr_control * views``, with ``ctr_control`` the pooled
    control CTR of the user's experiment.  The pooled CTR is one row per
    experiment, a side bounded by the registry."""
    pooled = users.where(F.col("role") == "control").groupBy("experiment_id").agg(
        ratio(F.sum("likes"), F.sum("views")).alias("ctr_control")
    )
    return users.join(F.broadcast(pooled), "experiment_id", "left").withColumn(
        "lin", F.col("likes") - F.col("ctr_control") * F.col("views")
    )


def arm_moments(users: DataFrame, keys: list[str]) -> DataFrame:
    """Per key and arm, from one aggregation over per-user rows: user count,
    mean and variance of CTR, and the likes and views moments (sums, means,
    variances, covariance) that give the linearized metric without joining a
    pooled CTR back to the users."""
    out = []
    for role, tag in (("control", "c"), ("test", "t")):
        arm = F.col("role") == role
        ctr = F.when(arm, F.col("ctr"))
        likes = F.when(arm, F.col("likes").cast("double"))
        views = F.when(arm, F.col("views").cast("double"))
        out += [
            F.count(ctr).alias(f"n_{tag}"),
            F.avg(ctr).alias(f"m_{tag}"),
            F.var_samp(ctr).alias(f"v_{tag}"),
            F.sum(likes).alias(f"sl_{tag}"),
            F.sum(views).alias(f"sv_{tag}"),
            F.avg(likes).alias(f"ml_{tag}"),
            F.avg(views).alias(f"mv_{tag}"),
            F.var_samp(likes).alias(f"vl_{tag}"),
            F.var_samp(views).alias(f"vv_{tag}"),
            F.covar_samp(likes, views).alias(f"cov_{tag}"),
        ]
    return users.groupBy(*keys).agg(*out)


def _linearized_inputs() -> list[Column]:
    """``(n, mean, variance)`` per arm of ``likes - c * views`` over
    ``arm_moments`` columns, with ``c`` the pooled control CTR: mean
    ``E[likes] - c E[views]``, variance
    ``Var(likes) + c^2 Var(views) - 2c Cov(likes, views)``."""
    c = ratio(F.col("sl_c"), F.col("sv_c"))
    out = []
    for tag in ("c", "t"):
        mean = F.col(f"ml_{tag}") - c * F.col(f"mv_{tag}")
        var = F.col(f"vl_{tag}") + c * c * F.col(f"vv_{tag}") - F.lit(2.0) * c * F.col(f"cov_{tag}")
        out += [
            F.when(c.isNotNull(), F.col(f"n_{tag}")).otherwise(F.lit(0)),
            F.when(c.isNotNull(), mean),
            F.when(c.isNotNull(), F.greatest(F.lit(0.0), var)),
        ]
    return out


def _ctr_inputs() -> list[Column]:
    return [F.col(f"{k}_{tag}") for tag in ("c", "t") for k in ("n", "m", "v")]


def _welch_struct(inputs: list[Column], metric: str) -> Column:
    """The test's columns as one struct, from ``(n, mean, var)`` of both arms."""
    n_c, m_c, v_c, n_t, m_t, v_t = inputs
    w = welch(n_c, m_c, v_c, n_t, m_t, v_t)
    return F.struct(
        F.lit(metric).alias("metric"),
        n_c.cast("long").alias("n_control"),
        n_t.cast("long").alias("n_test"),
        m_c.alias("mean_control"),
        m_t.alias("mean_test"),
        (m_t - m_c).alias("diff"),
        w["t"].alias("t"),
        w["df"].alias("df"),
        w["p_value"].alias("p_value"),
    )


def _tests_from_moments(moments: DataFrame, which: list[tuple[str, list[Column]]]) -> DataFrame:
    """One row per (experiment, metric) from a single pass over the moments."""
    cells = F.explode(F.array(*[_welch_struct(inputs, metric) for metric, inputs in which])).alias("w")
    return moments.select("experiment_id", cells).select("experiment_id", "w.*")


def linearized_ab_test(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """The Welch test on linearized likes for every experiment row."""
    moments = arm_moments(user_ctr(feed, experiments), ["experiment_id"])
    tests = _tests_from_moments(moments, [("linearized_likes", _linearized_inputs())]).drop("metric")
    return _per_experiment(experiments, tests, "linearized_likes").select(*TEST_COLUMNS)


def experiment_analysis(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Both tests for every experiment: two rows each, with its kind.  The
    per-user table is aggregated once and both tests come from its moments."""
    validate_experiments(experiments)
    moments = arm_moments(user_ctr(feed, experiments), ["experiment_id"])
    tests = _tests_from_moments(
        moments, [("ctr", _ctr_inputs()), ("linearized_likes", _linearized_inputs())]
    )
    e = experiments.select("experiment_id", "kind")
    metrics = e.select(
        "experiment_id", "kind", F.explode(F.array(F.lit("ctr"), F.lit("linearized_likes"))).alias("metric")
    )
    t = metrics.join(tests, ["experiment_id", "metric"], "left")
    return t.select(
        "experiment_id",
        "kind",
        "metric",
        F.coalesce("n_control", F.lit(0)).cast("long").alias("n_control"),
        F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test"),
        *TEST_COLUMNS[4:],
    )


def experiment_guardrails(feed: DataFrame, messages: DataFrame, experiments: DataFrame) -> DataFrame:
    """Welch tests of what an experiment should leave alone: its users' active days in
    the feed and the messages they send.  Two rows per experiment, also without users."""
    days = experiment_days(feed, experiments)
    users = days.groupBy("experiment_id", "role", "user_id").agg(F.count("*").alias("active_days"))
    span = experiments.agg(F.min("start_date").alias("first"), F.max("end_date").alias("last")).first()
    sent = messages.where(F.lit(False) if span["first"] is None else dates_between("time", span["first"], span["last"]))
    sent = sent.groupBy("user_id", event_date("time").alias("date")).agg(F.count("*").alias("n"))
    dates = experiments.select("experiment_id", F.explode(F.sequence("start_date", "end_date")).alias("date"))
    members = users.select("experiment_id", "user_id").distinct()
    sent = sent.join(members, "user_id").join(dates, ["experiment_id", "date"])
    sent = sent.groupBy("experiment_id", "user_id").agg(F.sum("n").alias("messages_sent"))
    users = users.join(sent, ["experiment_id", "user_id"], "left").fillna(0, ["messages_sent"])

    metrics = ("active_days", "messages_sent")
    cells = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]))
    stats = users.select("experiment_id", "role", cells.alias("c")).groupBy("experiment_id", "c.metric").agg(*_arm_stats(F.col("c.value")))
    tests = stats.select("experiment_id", "metric", *_welch_columns("")[1:])
    wanted = experiments.select("experiment_id", F.explode(F.array(*map(F.lit, metrics))).alias("metric"))
    return wanted.join(tests, ["experiment_id", "metric"], "left").fillna(0, ["n_control", "n_test"])


def aa_test(
    users: DataFrame, rounds: int = 1000, fraction: float = 0.5, alpha: float = 0.05
) -> DataFrame:
    """Synthetic A/A check over per-user CTR of one experiment's two arms.

    Each round keeps a user when the MD5 of ``'<round>:<user_id>'`` (first
    eight hex digits over 2^32) is below ``fraction``.  Rounds are generated
    per user and fed straight into a partial aggregation, so the expanded rows
    never cross the network: each task ships at most ``2 * rounds`` partial
    aggregates."""
    spark = users.sparkSession
    u = users.select("role", "user_id", "ctr").withColumn(
        "round", F.explode(F.sequence(F.lit(1), F.lit(rounds)))
    )
    key = F.concat(F.col("round").cast("string"), F.lit(":"), F.col("user_id").cast("string"))
    sampled = u.where(md5_unit(key).cast("double") / F.lit(float(2**32)) < F.lit(float(fraction)))
    stats = welch_by(sampled, ["round"], F.col("ctr"), "ctr")
    all_rounds = spark.range(1, rounds + 1).select(F.col("id").cast("int").alias("round"))
    return all_rounds.join(stats, "round", "left").select(
        "round",
        F.coalesce("n_control", F.lit(0)).cast("long").alias("n_control"),
        F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test"),
        "t",
        "df",
        "p_value",
        F.coalesce(F.col("p_value") < F.lit(alpha), F.lit(False)).alias("significant"),
    )


def split_balance(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Sample-ratio check per experiment: active users per arm, the test
    share and a one-degree-of-freedom chi-square test of equal sizes."""
    counts = (
        experiment_days(feed, experiments)
        .select("experiment_id", "role", "user_id")
        .distinct()
        .groupBy("experiment_id")
        .agg(
            count_where(F.col("role") == "control").alias("n_control"),
            count_where(F.col("role") == "test").alias("n_test"),
        )
    )
    e = experiments.select("experiment_id").join(counts, "experiment_id", "left")
    nc = F.coalesce("n_control", F.lit(0)).cast("long")
    nt = F.coalesce("n_test", F.lit(0)).cast("long")
    m = (nc + nt) / 2.0
    chi2 = F.when(m > 0, ((nc - m) ** 2 + (nt - m) ** 2) / m)
    return e.select(
        "experiment_id",
        nc.alias("n_control"),
        nt.alias("n_test"),
        ratio(nt, nc + nt).alias("share_test"),
        chi2.alias("chi2"),
        chi2_1df_upper_p(chi2).alias("p_value"),
    )


def experiment_daily_ctr(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Users, views, likes and pooled CTR per experiment, date and arm; every
    date of the experiment appears, zeros when empty."""
    agg = (
        experiment_days(feed, experiments)
        .groupBy("experiment_id", "date", "role")
        .agg(F.count("*").alias("users"), F.sum("views").alias("views"), F.sum("likes").alias("likes"))
    )
    grid = arms(experiments).select(
        "experiment_id", "role", F.explode(F.sequence("start_date", "end_date")).alias("date")
    )
    return grid.join(agg, ["experiment_id", "date", "role"], "left").select(
        "experiment_id",
        "date",
        "role",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("users", "views", "likes")],
        ratio(F.coalesce("likes", F.lit(0)), F.coalesce("views", F.lit(0))).alias("ctr"),
    )


def one_experiment(experiments: DataFrame, experiment_id: int) -> DataFrame:
    return experiments.where(F.col("experiment_id") == F.lit(experiment_id))

