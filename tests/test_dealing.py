"""What a task holds in memory while it counts users doesn't grow with the log."""

import datetime as dt
from feedpulse.functions.dealing import deal_rows


def test_more_rows_are_dealt_to_more_tasks(spark):
    assert deal_rows(spark.range(50), "id", per_task=100).rdd.getNumPartitions() == 1
    assert deal_rows(spark.range(1000), "id", per_task=100).rdd.getNumPartitions() == 11
