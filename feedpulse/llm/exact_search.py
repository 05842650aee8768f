"""Exact search for the rows with the highest inner products, by selecting in
histograms.

All rows stay where they are, and blocks of queries come to them.  A first pass
scores every row and counts the scores in wide bins; the counts of all tasks
together show in which bin a query's k-th score lies.  Further passes count within
that bin until it is a single value.  A last pass then returns the rows that reach
it, so hardly more than k rows per query ever travel, and ties are broken by id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.llm.integer_vectors import usable, whole_numbers
from feedpulse.session import fresh_subdir

#: Components of the queries that are sent to all tasks at a time.
SENT_VALUES = 1 << 22
#: Scores computed at a time.
BLOCK_SCORES = 1 << 21
#: Bits by which a pass narrows down the k-th score: 2,048 bins a query.
BITS = 11
#: Bounds of scaled components, which have to fit a 64-bit integer.
MOST = 1 << 62
LOWEST = np.iinfo(np.int64).min


class Queries:
    """A block of queries as sent to the tasks: ids, scaled vectors, and the lowest
    score that still matters to each."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, low: np.ndarray, k: int):
        self.ids, self.vectors, self.low, self.k = ids, vectors, low, k

    def scores(self, batches: Iterator[pa.RecordBatch], scale: int) -> Iterator[tuple]:
        """(query, id, score) of the rows that can be among a query's k best, as
        arrays, block by block.  What k other rows of this task surpass is left out."""
        least = np.full(len(self.ids), LOWEST)
        for batch in batches:
            ids = batch["id"].to_numpy()
            rows = whole_numbers(batch["vector"], scale, self.vectors.shape[1], MOST).astype(self.vectors.dtype)
            for a in range(0, len(rows), 4096):
                some, names = rows[a : a + 4096], ids[a : a + 4096]
                step = max(1, BLOCK_SCORES // len(some))
                for q in range(0, len(self.ids), step):
                    part = slice(q, q + step)
                    scores = (self.vectors[part] @ some.T).astype(np.int64)
                    own = np.nonzero(self.ids[part, None] == names)
                    scores[own] = LOWEST
                    wanted = scores >= np.maximum(least[part], self.low[part])[:, None]
                    if len(some) > self.k and wanted.sum() > 2 * self.k * len(wanted):
                        least[part] = np.maximum(least[part], np.partition(scores, -self.k, axis=1)[:, -self.k])
                        wanted &= scores >= least[part, None]
                    wanted[own] = False
                    i, j = np.nonzero(wanted)
                    yield i + q, names[j], scores[i, j]


def _first(keys: tuple[np.ndarray, ...], group: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k first members of every group, ordered by ``keys``."""
    order = np.lexsort((*keys[::-1], group))
    at = group[order]
    rank = np.arange(len(at)) - np.searchsorted(at, at)
    return order[rank < k]


def _pass(rows: DataFrame, queries: Queries, scale: int, make: Callable[..., list], schema: str) -> DataFrame:
    sent = rows.sparkSession.sparkContext.broadcast(queries)
    names = [column.split()[0] for column in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in sent.value.scores(batches, scale):
            if len(found[0]):
                yield pa.record_batch([pa.array(column) for column in make(sent.value, *found)], names)

    return rows.mapInArrow(run, schema)


def _kth_scores(rows: DataFrame, queries: Queries, scale: int, bits: int) -> np.ndarray:
    """Each query's k-th highest score, or the lowest number where fewer rows exist;
    all scores lie within 2**bits from ``queries.low`` on."""
    while bits:
        shift = max(bits - BITS, 0)

        def bins(block: Queries, query: np.ndarray, _: np.ndarray, score: np.ndarray) -> list:
            above = (score.view(np.uint64) - block.low[query].view(np.uint64)) >> np.uint64(shift)
            # Scores above the bin found before share one more bin at the top.
            cells = query * (2 << BITS) + np.minimum(above, 1 << BITS).astype(np.int64)
            return np.unique(cells, return_counts=True)

        counts = _pass(rows, queries, scale, bins, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
        counts = counts.select(F.expr(f"cell div {2 << BITS}").alias("query"), F.expr(f"cell % {2 << BITS}").alias("bin"), "n")
        seen = F.sum("n").over(Window.partitionBy("query").orderBy(F.desc("bin")))
        found = counts.withColumn("seen", seen).where((F.col("seen") >= queries.k) & (F.col("seen") - F.col("n") < queries.k))
        found = found.select("query", "bin").toArrow()
        low = np.full(len(queries.ids), LOWEST)
        at = found["query"].to_numpy()
        low[at] = queries.low[at] + (found["bin"].to_numpy() << shift)
        queries, bits = Queries(queries.ids, queries.vectors, low, queries.k), shift
    return queries.low


def highest_products(
    vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """One row (query_id, rank, id, score) for each of the k highest inner products of
    every query with the rows of ``vectors``, equal ones in order of id; all rows where
    there are fewer.  Components count as floor(scale * x).

    A row with the query's own id is no candidate.  Rows without an id, without a
    vector, or with a null or non-finite component take no part on either side.
    Repeated candidates count each; a query given twice is answered once.  Of vectors
    of different lengths the shorter counts as filled up with zeros.  Scores are right
    as long as they fit a bigint.  Without queries or candidates there are no rows."""
    spark = vectors.sparkSession
    shape = lambda df: usable(df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where("id is not null"), "vector")
    rows, asked = shape(vectors), shape(queries).distinct()
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + (F.abs(x) * scale + 1) ** 2))
    longest, norm = rows.union(asked).agg(F.max(F.size("vector")), F.max(norm)).first()
    waves = -(-asked.count() * max(longest or 1, 1) // SENT_VALUES)
    # No score is further from zero than the product of two lengths.
    bound = min(int((norm or 0) * 1.001) ** 2 + 1 if norm != float("inf") else MOST * 2, MOST * 2)
    start, bits = max(-bound, LOWEST), min((2 * bound).bit_length(), 64)
    exact = np.float64 if bound < 1 << 53 else np.int64

    schema = f"query_id long, rank int, `{id_col}` long, score long"
    folder = fresh_subdir(spark, "highest-products")
    spark.createDataFrame([], schema).write.parquet(f"{folder}/wave=-1")
    for wave in range(waves):
        block = asked.where(F.pmod(F.xxhash64("id", "vector"), F.lit(waves)) == wave).toArrow().combine_chunks()
        if not len(block):
            continue
        ids = block["id"].to_numpy()
        values = np.concatenate([whole_numbers(c, scale, longest, MOST) for c in block["vector"].chunks]).astype(exact)
        low = _kth_scores(rows, Queries(ids, values, np.full(len(ids), start), k), scale, bits)

        def best(block: Queries, query: np.ndarray, name: np.ndarray, score: np.ndarray) -> list:
            kept = _first((~score, name), query, block.k)
            return [query[kept], block.ids[query[kept]], name[kept], score[kept]]

        found = _pass(rows, Queries(ids, values, low, k), scale, best, "query long, query_id long, id long, score long")
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
        found = found.withColumn("rank", rank).where(F.col("rank") <= k)
        found.select("query_id", "rank", F.col("id").alias(id_col), "score").write.parquet(f"{folder}/wave={wave}")
    return spark.read.schema(schema).parquet(folder).drop("wave")
