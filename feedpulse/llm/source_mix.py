"""Mixing sources of documents to target weights by weighted random sampling.

Each source gets a share of the word budget by its weight, up to a number of
passes over its words.  Whole passes come first: every document is taken that
often.  What is left of a target is drawn without replacement: each document gets
an exponential random key divided by its quality weight, and documents are taken
in the order of their keys until the budget is used.  The keys depend on the
document alone, so a rerun takes the same documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.llm.keys import with_numbers

#: Parts into which each source is cut by key, so that running totals are taken
#: over small parts and not over a whole source in one task.
PARTS = 4096
#: How often the words still missing from a target are drawn again among
#: documents that fit.
REFILLS = 3

_SEPARATORS = r"[\x20\x09-\x0D]+"


def word_diversity(words: Column) -> Column:
    """Quality weight of a document: the share of its words that are different,
    at least 0.05."""
    return F.greatest(F.size(F.array_distinct(words)) / F.greatest(F.size(words), F.lit(1)), F.lit(0.05))


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Adds ``target`` to the rows (source, source_size): the sum of all sizes
    shared by weight, none above ``most`` times its size.  Weights go to the
    sources in code point order (null last), repeating."""
    everything = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cap = F.col("source_size") * float(most)
    rows = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int")))
    rows = rows.withColumn("cap", cap).withColumn("ratio", F.col("cap") / F.col("weight"))
    # In the order in which sources reach their caps, the level of a row is what
    # a unit of weight gets when exactly the sources before it are at theirs.
    order = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    after = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("level", (F.sum("source_size").over(everything) - before) / after)
    level = -F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", (-F.col("level")).alias("down")))).over(everything)["down"]
    return rows.withColumn("target", F.least("cap", F.col("weight") * level)).select("source", "source_size", "target")


def _budgets(rows: DataFrame) -> DataFrame:
    """What the documents drawn so far leave of each source's budget."""
    used = F.sum(F.when(F.col("drawn"), F.col("size")).otherwise(0))
    return rows.groupBy("mixed").agg((F.max("budget") - used).alias("left"))


def _fill(rows: DataFrame) -> DataFrame:
    """Draws the first documents by key that fit into the budget left.  The budgets go
    to the rows, so that a large source stays spread over its parts."""
    rows = with_numbers(rows, _budgets(rows), "mixed")
    open_size = F.when(~F.col("drawn") & (F.col("size") <= F.col("left")), F.col("size")).otherwise(0)
    rows = rows.withColumn("open_size", open_size)
    parts = rows.groupBy("mixed", "part").agg(F.sum("open_size").alias("in_part"))
    earlier = Window.partitionBy("mixed").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("earlier", F.coalesce(F.sum("in_part").over(earlier), F.lit(0))).drop("in_part")
    within = Window.partitionBy("mixed", "part").orderBy("key", "row").rowsBetween(Window.unboundedPreceding, 0)
    total = F.col("earlier") + F.sum("open_size").over(within)
    taken = (F.col("open_size") > 0) & (total <= F.col("left"))
    rows = rows.repartition("mixed", "part").join(parts, ["mixed", "part"]).withColumn("drawn", F.col("drawn") | taken)
    return rows.drop("left", "earlier", "open_size")


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    most: float = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 0,
) -> DataFrame:
    """One row (id, row, size, source_size, target, times, taken) per document:
    its words, the words of its source and their target, how often the mix takes
    the document, and the words that makes.  ``row`` is a hash of id and text
    by which to join the result to the documents.

    The documents' words are shared among the sources by weight; no source gets
    more than ``most`` times its words, and others share the excess.  Null texts
    have no words; a null source is a source of its own.  Equal rows may be taken
    differently often.  A document without words is never taken.
    """
    words = F.array_remove(F.split(F.coalesce(F.col(text_col), F.lit("")), _SEPARATORS), "")
    row = F.xxhash64(F.col(id_col), F.col(text_col))
    # The hash gives a number in (0, 1), and its logarithm an exponential key.  Keys
    # are brought into (0, 1) in their order, spread widely also for small weights.
    unit = (F.pmod(F.xxhash64(F.lit(seed), row), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    docs = documents.select(F.col(id_col).alias("id"), row.alias("row"), F.col(source_col).alias("source"), words.alias("words"), unit.alias("unit"))
    docs = docs.select("id", "row", "source", F.size("words").cast("long").alias("size"), (-F.log("unit") / word_diversity(F.col("words"))).alias("key"))
    docs = docs.withColumn("key", F.col("key") / (F.col("key") + 1)).checkpoint()

    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    mixed = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("null")).alias("mixed")
    passes = F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("source_size").cast("double"))), F.lit(0))
    targets = source_targets(sizes, weights, most).select(mixed, "source_size", "target", passes.alias("passes"))
    rows = with_numbers(docs.withColumn("mixed", mixed), targets, "mixed")
    rows = rows.withColumn("budget", F.col("target") - F.col("passes") * F.col("source_size"))
    rows = rows.withColumn("part", F.least(F.floor(F.col("key") * PARTS), F.lit(PARTS - 1))).withColumn("drawn", F.lit(False))
    for _ in range(REFILLS):
        rows = _fill(rows).checkpoint()
    times = F.when(F.col("size") > 0, F.col("passes") + F.col("drawn").cast("long")).otherwise(0)
    rows = rows.withColumn("times", times)
    return rows.select(F.col("id").alias(id_col), "row", "size", "source_size", "target", "times", (F.col("times") * F.col("size")).alias("taken"))
