"""Picking the most frequent entries of a table of counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def most_frequent(counts: DataFrame, n_col: str, most: int) -> tuple[DataFrame, DataFrame | None]:
    """The entries that occur most often, at most ``most`` of them, and the others (None
    if there are none).  The line between them is drawn at a count, found from how many
    entries have each order of magnitude, so nothing is sorted or gathered; entries of
    the same magnitude stay together."""
    # Sixteen steps between powers of two.
    step = F.floor(F.log2(F.col(n_col)) * 16)
    sizes = counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect()
    total, line = 0, None
    for row in sizes:
        total += row["count"]
        if total > most:
            return counts.where(step > row["step"]), counts.where(step <= row["step"])
    return counts, None
