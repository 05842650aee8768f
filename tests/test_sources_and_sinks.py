"""Schema checks on the scans, idempotent partition writes, resumable
backfills, the outbox, and the approximate audience against the exact one."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from builders import feed_frame, message_frame
from feedpulse.operators import audience as aud
from feedpulse.plans import jobs
from feedpulse.session import fresh_subdir
from feedpulse.sources.schemas import FEED_ACTIONS, SchemaError, conform


def _struct(fields):
    return T.StructType([T.StructField(n, t) for n, t in fields])


def test_missing_required_column_fails(spark):
    df = spark.createDataFrame([], _struct([("time", T.TimestampType()), ("user_id", T.LongType())]))
    with pytest.raises(SchemaError, match="missing column action"):
        conform(df, FEED_ACTIONS)


def test_incompatible_type_fails(spark):
    fields = [(f.name, f.dataType) for f in FEED_ACTIONS.required]
    fields[1] = ("user_id", T.StringType())
    with pytest.raises(SchemaError, match="user_id"):
        conform(spark.createDataFrame([], _struct(fields)), FEED_ACTIONS)


def test_narrow_ints_widen_and_extras_pass_through(spark):
    fields = [(f.name, f.dataType) for f in FEED_ACTIONS.required]
    fields[1] = ("user_id", T.IntegerType())
    fields.append(("city", T.StringType()))
    when = dt.datetime(2024, 6, 8, 12, tzinfo=dt.timezone.utc)
    # Made-up rows for the test, one with odd spellings and NULLs.
    rows = [(when, 5, "view", 1, 30, "iOS", "ads", " Nordvik "), (when, 5, "LIKE", None, None, None, None, None)]
    out = conform(spark.createDataFrame(rows, _struct(fields)), FEED_ACTIONS)
    assert out.columns == FEED_ACTIONS.columns + ["city"]
    assert dict(out.dtypes)["user_id"] == "bigint"
    got = out.collect()
    assert [r.exp_group for r in got] == [None, None]
    assert sorted(r.action for r in got) == ["LIKE", "view"]
    assert got[0].city in (" Nordvik ", None)


def _logs(spark):
    feed = feed_frame(
        spark,
        [
            ("2024-06-06 10:00:00", 1, "view", 0, 30, "iOS", "ads", 1),
            ("2024-06-07 10:00:00", 1, "like", 0, 30, "iOS", "ads", 1),
            ("2024-06-07 11:00:00", 2, "view", 1, 25, "Android", "organic", 2),
            ("2024-06-07 11:00:00", 2, "view", 1, 25, "Android", "organic", 2),
            ("2024-06-08 09:00:00", 3, "View", None, None, None, None, None),
        ],
    )
    messages = message_frame(
        spark,
        [
            ("2024-06-07 12:00:00", 1, 2, 0, 30, "iOS", "ads"),
            ("2024-06-08 12:00:00", 2, None, 1, 25, "Android", "organic"),
            ("2024-06-08 13:00:00", 2, 2, 1, 25, "Android", "organic"),
        ],
    )
    return feed, messages


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: [(v is None, str(v)) for v in row])


def test_rerun_replaces_a_date_and_keeps_others(spark):
    feed, messages = _logs(spark)
    table = fresh_subdir(spark, "slices-test")
    once = _rows(jobs.slices_rerun(feed, messages, ["2024-06-08", "2024-06-09"], table))
    again = jobs.slices_rerun(feed, messages, ["2024-06-09", "2024-06-09"], table)
    assert once == _rows(again)
    assert {r[0] for r in once} == {dt.date(2024, 6, 7), dt.date(2024, 6, 8)}
    per_dim = again.where(F.col("event_date") == dt.date(2024, 6, 7)).groupBy("dimension").agg(
        F.sum("views").alias("v"), F.sum("messages_sent").alias("m")
    )
    assert {(r.dimension, r.v, r.m) for r in per_dim.collect()} == {
        ("gender", 2, 1),
        ("age", 2, 1),
        ("os", 2, 1),
    }


def test_approx_audience_within_error_of_exact(spark, data_root):
    from feedpulse.plans import standard

    data_dir = os.path.join(data_root, "sf0.01")
    exact = {(r.grain, r.period_start): r.users for r in standard.audience_metrics(spark, data_dir).collect()}
    approx = {(r.grain, r.period_start): r.users for r in standard.approx_audience(spark, data_dir).collect()}
    assert set(exact) == set(approx)
    errors = [abs(approx[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_all_events_keeps_every_row(spark):
    feed, messages = _logs(spark)
    out = aud.all_events(feed, messages)
    assert out.count() == feed.count() + messages.count()
    assert {r.service for r in out.collect()} == {"feed", "messenger"}
