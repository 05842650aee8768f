"""Small hand-built inputs for tests.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from feedpulse.sources.schemas import EXPERIMENTS, FEED_ACTIONS, MESSAGE_ACTIONS

UTC = dt.timezone.utc


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def feed_frame(spark, rows):
    """rows: (time, user_id, action, gender, age, os, source, exp_group)."""
    return spark.createDataFrame(
        [(ts(r[0]) if isinstance(r[0], str) else r[0], *r[1:]) for r in rows], FEED_ACTIONS.struct
    )


def message_frame(spark, rows):
    """rows: (time, user_id, receiver_id, gender, age, os, source)."""
    return spark.createDataFrame(
        [(ts(r[0]) if isinstance(r[0], str) else r[0], *r[1:]) for r in rows], MESSAGE_ACTIONS.struct
    )


def experiment_frame(spark, rows):
    """rows: (experiment_id, kind, control_group, test_group, start, end)."""
    return spark.createDataFrame(
        [
            (eid, f"exp {eid}", kind, c, t, dt.date.fromisoformat(s), dt.date.fromisoformat(e), "ctr")
            for eid, kind, c, t, s, e in rows
        ],
        EXPERIMENTS.struct,
    )


def user_rows(user_id, group, likes, views, day="2024-04-20", extra_actions=()):
    """Feed rows giving one user ``likes`` likes and ``views`` views in ``group``."""
    out = []
    for i in range(views):
        out.append((f"{day} 10:{i:02d}:00", user_id, "view", 0, 30, "iOS", "ads", group))
    for i in range(likes):
        out.append((f"{day} 11:{i:02d}:00", user_id, "like", 0, 30, "iOS", "ads", group))
    for i, a in enumerate(extra_actions):
        out.append((f"{day} 12:{i:02d}:00", user_id, a, 0, 30, "iOS", "ads", group))
    return out


SCHEMA_ONLY_TIME = T.StructType([T.StructField("time", T.TimestampType())])
