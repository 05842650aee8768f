"""Near-duplicate embeddings by nearest-neighbour descent.

Each vector keeps a list of neighbours.  A neighbour's neighbours are likely
neighbours too, so in each round the members of every list are compared with each
other, and better ones enter the lists.  Lists start from vectors on the same side
of random planes and hold the best few neighbours and some random ones above the
threshold; all links ever found join their ends into components.

Where near-duplicates fill a list, the list is enlarged to the whole component: its
members are compared with each other block by block, and only the number of links
of each is kept, so that a large group never becomes a table of all its pairs.

The search starts again from new planes, and adds what it finds, until two lone vectors
at the threshold have met in a start list with the chance wanted, and until an audit,
which compares some vectors with all others, finds the recall wanted.  Every audited
vector counts alike, and those outside large groups are audited by themselves, so that
the many links of a large group don't hide missing small ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.llm.components import connected_components
from feedpulse.llm.keys import with_numbers

#: Vectors compared with each other at a time; larger lists are dealt out anew in
#: every round.
BLOCK = 256
#: Members of a component compared with each other at a time, to count links.
COUNT_BLOCK = 1024
#: Nearest neighbours in a list, and random ones above the threshold.
NEAREST, OTHERS = 6, 6
#: Rounds of comparing lists after each start.
ROUNDS = 2
#: Sets of random planes from which a search starts.
STARTS = 10
#: Vectors that the audit compares with all others, of all and of those in no
#: component larger than a list.
AUDITED = 200

_FOUND = "a long, b long, cosine double"


def _bits(vector: Column, size: int, count: int, seed: int) -> Column:
    """On which side of ``count`` random planes a vector lies, as text."""
    planes = np.random.default_rng(seed).normal(size=(count, size)).round(4)
    side = lambda plane: F.aggregate(F.zip_with(vector, F.array(*map(F.lit, plane.tolist())), lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x) > 0
    return F.concat_ws("", F.lit(f"{seed}:"), *[side(plane).cast("int") for plane in planes])


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _compare(lists: DataFrame, vectors: DataFrame, least: float, turn: int) -> DataFrame:
    """Compares the members of every list (center, node); gives each member's nearest
    others and some random ones above the threshold."""
    lists = lists.distinct()
    blocks = lists.groupBy("center").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).where("blocks > 1")
    lists = lists.join(blocks, "center", "left")
    lists = lists.withColumn("block", F.pmod(F.xxhash64("node", F.lit(turn)), F.coalesce("blocks", F.lit(1))))
    groups = lists.join(vectors, "node").groupBy("center", "block")
    groups = groups.agg(F.collect_list("node").alias("nodes"), F.flatten(F.collect_list("vector")).alias("vectors"))

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(turn)
        for batch in batches:
            found = [np.empty((3, 0))]
            for nodes, values in zip(batch["nodes"], batch["vectors"]):
                nodes = nodes.values.to_numpy()
                if len(nodes) < 2:
                    continue
                unit = _unit(values.values.to_numpy().reshape(len(nodes), -1))
                cosine = unit @ unit.T
                np.fill_diagonal(cosine, -2)
                keep = np.zeros(cosine.shape, bool)
                best = np.argpartition(-cosine, min(NEAREST, len(nodes) - 1), axis=1)[:, :NEAREST]
                np.put_along_axis(keep, best, True, axis=1)
                if (cosine >= least).sum(1).max() > NEAREST:
                    drawn = np.where(cosine >= least, random.random(cosine.shape), 0)
                    best = np.argpartition(-drawn, min(OTHERS, len(nodes) - 1), axis=1)[:, :OTHERS]
                    np.put_along_axis(keep, best, np.take_along_axis(drawn, best, 1) > 0, axis=1)
                keep &= cosine > -2
                i, j = np.nonzero(np.triu(keep | keep.T, 1))
                a, b = np.minimum(nodes[i], nodes[j]), np.maximum(nodes[i], nodes[j])
                found.append((a.view(np.float64), b.view(np.float64), cosine[i, j]))
            a, b, cosine = np.concatenate(found, axis=1)
            yield pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), pa.array(cosine)], ["a", "b", "cosine"])

    return groups.select("nodes", "vectors").mapInArrow(pairs, _FOUND).groupBy("a", "b").agg(F.max("cosine").alias("cosine"))


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"), "cosine"))


def _lists(edges: DataFrame, least: float) -> DataFrame:
    """The edges that are in the list of one of their ends."""
    above = F.col("cosine") >= least
    kept = _both_ways(edges).withColumn("near", F.row_number().over(Window.partitionBy("a").orderBy(F.desc("cosine"), "b")))
    kept = kept.withColumn("drawn", F.row_number().over(Window.partitionBy("a").orderBy(F.desc(above), F.xxhash64("a", "b"))))
    kept = kept.where((F.col("near") <= NEAREST) | above & (F.col("drawn") <= OTHERS))
    return kept.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "cosine").distinct()


def _starts_needed(bits: int, least: float, recall: float) -> int:
    """Searches after which two vectors at the threshold have shared a start list with
    a chance of ``recall``."""
    side = 1 - math.acos(max(min(least, 1.0), -1.0)) / math.pi
    missed = (1 - side**bits) ** STARTS
    if not 0 < missed < 1 or recall >= 1:
        return 1
    return max(math.ceil(math.log(1 - recall) / math.log(missed)), 1)


def _recall(groups: DataFrame, vectors: DataFrame, least: float) -> float:
    """Average share of a vector's links whose ends are in one component, by AUDITED
    vectors compared with all: the lower of that among all vectors and that among
    those outside large components."""
    large = groups.groupBy("component").agg(F.count("*").alias("members")).where(F.col("members") > NEAREST + OTHERS)
    placed = with_numbers(groups.select("node", "component"), large, "component", "left")
    placed = vectors.join(placed, "node", "left").withColumn("component", F.coalesce("component", "node")).checkpoint()
    outside = placed.where("members is null")
    recalls = []
    for asked in (placed, outside):
        asked = asked.select("node", "component", "vector").orderBy(F.xxhash64("node", F.lit(7))).limit(AUDITED).toArrow()
        if not len(asked):
            continue
        nodes, components = asked["node"].to_numpy(), asked["component"].to_numpy()
        unit = _unit(np.array(asked["vector"].to_pylist()))

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            links, found = np.zeros((2, len(nodes)), np.int64)
            for batch in batches:
                if len(batch):
                    linked = unit @ _unit(batch["vector"].flatten().to_numpy().reshape(len(batch), -1)).T >= least
                    linked &= nodes[:, None] != batch["node"].to_numpy()
                    links += linked.sum(1)
                    found += (linked & (components[:, None] == batch["component"].to_numpy())).sum(1)
            yield pa.record_batch([pa.array(nodes), pa.array(links), pa.array(found)], ["node", "links", "found"])

        counts = placed.select("node", "component", "vector").mapInArrow(scan, "node long, links long, found long")
        counts = counts.groupBy("node").agg(F.sum("links").alias("links"), F.sum("found").alias("found")).where("links > 0")
        recalls.append(counts.agg(F.avg(F.col("found") / F.col("links"))).first()[0])
    return min((r for r in recalls if r is not None), default=1.0)


def _count_links(members: DataFrame, least: float) -> DataFrame:
    """(node, others): the copies of all vectors linked with each member's own."""
    blocks = members.groupBy("component").agg(F.ceil(F.count("*") / COUNT_BLOCK).cast("int").alias("blocks"))
    members = members.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    # Every two blocks of a component meet once, also each block with itself.
    members = members.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    members = members.withColumn("low", F.least("block", "with")).withColumn("high", F.greatest("block", "with"))
    # Dealt by pairs of blocks, not by component, so that a large one is shared by many tasks.
    groups = members.repartition("component", "low", "high").groupBy("component", "low", "high")
    groups = groups.agg(F.collect_list(F.struct("node", "copies", "block")).alias("nodes"), F.flatten(F.collect_list("vector")).alias("vectors"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, nodes, values in zip(*(batch[c] for c in ("low", "high", "nodes", "vectors"))):
                node, copies, block = (nodes.values.field(f).to_numpy() for f in ("node", "copies", "block"))
                unit = _unit(values.values.to_numpy().reshape(len(node), -1))
                linked = unit @ unit.T >= least
                np.fill_diagonal(linked, False)
                if low.as_py() != high.as_py():
                    linked &= block[:, None] != block
                yield pa.record_batch([pa.array(node), pa.array(linked @ copies)], ["node", "others"])

    counted = groups.mapInArrow(count, "node long, others long")
    return counted.groupBy("node").agg(F.sum("others").alias("others"))


def near_vectors(
    embeddings: DataFrame, least: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding", recall: float = 0.99, searches: int = 20
) -> DataFrame:
    """One row (id, n_links, component_id, kept) per vector.

    Vectors link when their cosine, in double precision, is at least ``least``;
    none below links.  n_links counts the others linked directly, component_id is
    the smallest id that links lead to, kept marks the row with that id.  Searching
    ends at the ``recall`` wanted, by audit; if ``searches`` starts don't reach it, a
    RuntimeError gives the recall found.

    Vectors that are null, empty, zero, or hold null or non-finite components link
    with nothing, and so do vectors of different lengths.  Equal vectors are one
    node of the search and link with each other.
    """
    vector = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    rows = embeddings.select(F.col(id_col).alias("id"), vector.alias("vector"))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(~bad & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("node", F.when(usable, F.xxhash64("vector"))).checkpoint()

    copies = rows.where("node is not null").groupBy("node").agg(F.count("*").alias("copies"))
    groups = rows.sparkSession.createDataFrame([], "node long, component long, others long")
    for (size,) in rows.where("node is not null").select(F.size("vector")).distinct().collect():
        vectors = rows.where(F.col("node").isNotNull() & (F.size("vector") == size)).select("node", "vector").dropDuplicates(["node"]).checkpoint()
        bits = max(int(math.log2(vectors.count() / (BLOCK / 2))), 0)
        lists = joined = None
        for search in range(searches):
            sides = [_bits(F.col("vector"), size, bits, search * STARTS + i) for i in range(STARTS)]
            around = vectors.select(F.explode(F.array(*sides)).alias("center"), "node")
            for turn in range(ROUNDS + 1):
                found = _compare(around, vectors, least, 100 * search + turn).checkpoint()
                lists = found if lists is None else lists.union(found).groupBy("a", "b").agg(F.max("cosine").alias("cosine"))
                lists = _lists(lists, least).checkpoint()
                links = found.where(F.col("cosine") >= least).select("a", "b")
                joined = links if joined is None else joined.union(links)
                around = _both_ways(lists).select(F.col("a").cast("string").alias("center"), F.col("b").alias("node"))
                around = around.union(vectors.select(F.col("node").cast("string"), "node"))
            components = connected_components(joined).checkpoint()
            joined = components.toDF("a", "b")
            if search + 1 < min(_starts_needed(bits, least, recall), searches):
                continue
            reached = _recall(components, vectors, least)
            if reached >= recall:
                break
        else:
            raise RuntimeError(f"{searches} searches found links at a recall of {reached}, not {recall}")
        members = components.join(vectors, "node").join(copies, "node")
        groups = groups.union(components.join(_count_links(members, least), "node").select("node", "component", "others"))

    result = rows.select("id", "node").join(copies, "node", "left").join(groups, "node", "left")
    result = result.withColumn("component", F.coalesce("component", "node"))
    lowest = result.where("component is not null").groupBy("component").agg(F.min("id").alias("lowest"))
    result = result.join(lowest, "component", "left").withColumn("lowest", F.when(F.col("component").isNull(), F.col("id")).otherwise(F.col("lowest")))
    return result.select(
        F.col("id").alias(id_col),
        (F.coalesce("others", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        F.col("lowest").alias("component_id"),
        F.coalesce(F.col("id") == F.col("lowest"), F.lit(True)).alias("kept"),
    )
