"""Reruns replace what they stored before, also when nothing is left to store, and
see what the logs hold by then."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import experiment_frame, feed_frame, message_frame, user_rows
from feedpulse.operators.experiments import user_ctr
from feedpulse.plans import jobs
from feedpulse.session import fresh_subdir

DAY = "2024-04-20"


@pytest.fixture
def folder(spark):
    return fresh_subdir(spark, "reruns")


def test_a_day_without_rows_any_more_ends_up_empty(spark, folder):
    feed, nothing = feed_frame(spark, user_rows(1, 0, 1, 3, day=DAY)), feed_frame(spark, [])
    messages = message_frame(spark, [])
    assert jobs.daily_slices_job(feed, messages, "2024-04-21", folder).count() == 3
    assert jobs.daily_slices_job(nothing, messages, "2024-04-21", folder).count() == 0
    jobs.daily_slices_job(feed, messages, "2024-04-21", folder)
    days = (dt.date(2024, 4, 19), dt.date(2024, 4, 21))
    assert jobs.backfill_slices(nothing, messages, *days, folder, f"{folder}-progress").count() == 0


def test_a_rerun_sees_files_added_meanwhile(spark, folder):
    log = f"{folder}/log"
    feed_frame(spark, user_rows(1, 0, 0, 5, day=DAY)).write.parquet(log)
    run = lambda: jobs.feed_report_job(spark.read.parquet(log), "2024-04-21", f"{folder}/outbox", f"{folder}/charts")
    assert run().agg(F.sum("views")).first()[0] == 5
    feed_frame(spark, user_rows(2, 0, 0, 50, day=DAY)).write.mode("append").parquet(log)
    assert run().agg(F.sum("views")).first()[0] == 55


def test_thousands_of_experiments_take_one_plan(spark):
    feed = feed_frame(spark, user_rows(1, 0, 1, 2, day=DAY) + user_rows(2, 1, 0, 2, day=DAY))
    experiments = experiment_frame(spark, [(i, "AB", 0, 1, DAY, DAY) for i in range(5000)])
    assert user_ctr(feed, experiments).count() == 10_000
