"""Explaining a one-day fall in audience by combinations of user attributes.

A combination can't have more users than any part of it, so the search starts from
single attributes and only looks into combinations whose parts are large enough.  What
is left to count stays small, however many attributes and values there are.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.dealing import deal_rows
from feedpulse.functions.scalar import as_date, count_where, dates_between, event_date

ATTRIBUTES = ("gender", "age", "country", "city", "os", "source")


def _key(mask: Column, values: Column, attributes: tuple[str, ...]) -> Column:
    """The attributes fixed by ``mask``, with their ``values``; the others are NULL."""
    return F.struct(mask.alias("mask"), *[F.when(mask.bitwiseAND(1 << i) != 0, values[a]).alias(a) for i, a in enumerate(attributes)])


def _has_all(mask: Column, values: Column, attributes: tuple[str, ...]) -> Column:
    """Whether no attribute fixed by ``mask`` is NULL."""
    return reduce(and_, [(mask.bitwiseAND(1 << i) == 0) | values[a].isNotNull() for i, a in enumerate(attributes)])


def _highest_bit(mask: Column, count: int) -> Column:
    return F.greatest(*[F.when(mask.bitwiseAND(1 << i) != 0, F.lit(1 << i)).otherwise(0) for i in range(count)])


def audience_drop_causes(
    feed: DataFrame,
    day: str | dt.date,
    attributes: tuple[str, ...] = ATTRIBUTES,
    baseline_days: int = 7,
    least_percent: int = 1,
) -> DataFrame:
    """One row per combination of attribute values whose mean daily users over the days
    before ``day`` are at least ``least_percent`` of all: its users on the day, that
    mean, the users expected had it moved like the rest, and how far it fell short of
    them (``score``, in units of the expected spread; the highest explain the fall).

    A user is in a combination on a date when one of its rows carries all the values.
    NULL is no value.  Repeated rows change nothing."""
    x = as_date(day)
    rows = feed.where(dates_between("time", x - dt.timedelta(days=baseline_days), x))
    rows = deal_rows(rows.select(event_date("time").alias("date"), "user_id", *attributes), "date", "user_id", per_task=50_000)
    # Mostly one set of values per user and date, so that what follows needs no further
    # distinct users and holds no more than the counts.
    users = rows.groupBy("date", "user_id").agg(F.collect_set(F.struct(*attributes)).alias("seen")).checkpoint()
    counts = [count_where(F.col("date") == F.lit(x)).alias("users_day"), count_where(F.col("date") < F.lit(x)).alias("base")]
    everyone = users.agg(*counts).first()

    levels = []
    mask, key = F.col("mask"), F.col("key")
    for size in range(1, len(attributes) + 1):
        masks = [m for m in range(1 << len(attributes)) if m.bit_count() == size]
        wide = users.withColumn("mask", F.explode(F.array(*map(F.lit, masks))))
        complete = F.filter("seen", lambda values: _has_all(mask, values, attributes))
        wide = wide.select("date", F.explode(F.array_distinct(F.transform(complete, lambda values: _key(mask, values, attributes)))).alias("key"))
        if levels:
            # Large enough without its last and without its first attribute.  Few are.
            last, first = _highest_bit(key["mask"], len(attributes)), key["mask"].bitwiseAND(-key["mask"])
            large = F.broadcast(levels[-1].select(F.col("key").alias("part")))
            for end in (last, first):
                wide = wide.withColumn("part", _key(key["mask"].bitwiseAND(F.bitwise_not(end)), key, attributes)).join(large, "part", "left_semi")
        found = wide.groupBy("key").agg(*counts).where(F.col("base") * 100 >= least_percent * everyone["base"])
        levels.append(found.checkpoint())

    result = levels[0]
    for level in levels[1:]:
        result = result.union(level)
    mean, all_mean = F.col("base") / float(baseline_days), everyone["base"] / baseline_days
    expected = F.when(F.col("base") != everyone["base"], mean * (everyone["users_day"] - F.col("users_day")) / (all_mean - mean))
    result = result.select(*[F.col(f"key.{a}").alias(a) for a in attributes], "users_day", mean.alias("baseline_mean"), expected.alias("expected"))
    score = F.when(F.col("expected") != 0, (F.col("expected") - F.col("users_day")) / F.sqrt("expected"))
    return result.withColumn("score", score)
