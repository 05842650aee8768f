"""Picking rows of a large table by a list of keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Up to so many keys are sent to all tasks to pick rows by; more are joined.
KEYS_TO_SEND = 1_000_000


def _joined(rows: DataFrame, values: DataFrame, key: str, how: str) -> DataFrame:
    values = values.checkpoint()
    return rows.join(F.broadcast(values) if values.count() <= KEYS_TO_SEND else values, key, how)


def with_keys(rows: DataFrame, keys: DataFrame, key: str, how: str = "left_semi") -> DataFrame:
    """The rows whose key is among ``keys`` or, with "left_anti", is not.  A list of
    keys counted to be short goes to the rows, so that these need no shuffle; a long
    one is joined."""
    return _joined(rows, keys.distinct(), key, how)


def with_numbers(rows: DataFrame, numbers: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """The rows with the columns of ``numbers``, a table of a few numbers per key."""
    return _joined(rows, numbers, key, how)
