"""Compressing vectors to short codes: each vector is cut into parts, and each part
is replaced by the number of the nearest entry of a codebook for its position.

Codebooks are learned by Lloyd's rounds.  Parts live with the owner of their entry: a
partition keyed by position, entry and a salt that spreads popular entries.  Owners
add up their residents to renew the entries, and then only the parts that are now
nearer to another entry move there; all others stay in their partition.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.integer_vectors import usable, whole_numbers

#: Parts that an owner keeps in one block.
BLOCK_PARTS = 1 << 16
#: Values compared at a time.
BLOCK_VALUES = 1 << 21


def _most(length: int) -> int:
    """The largest component for which the squared distance of two vectors fits a
    64-bit integer."""
    return math.isqrt((1 << 63) // (4 * max(length, 1))) - 1


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every part, the number of the nearest entry (the first of equally near ones)
    and its squared distance."""
    step = max(1, BLOCK_VALUES // max(entries.size, 1))
    codes, errors = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    for a in range(0, len(parts), step):
        apart = ((parts[a : a + step, None, :] - entries) ** 2).sum(axis=2)
        codes[a : a + step] = apart.argmin(axis=1)
        errors[a : a + step] = apart.min(axis=1)
    return codes, errors


class Owners:
    """The owners of all parts: their numbers, and blocks of parts by owner."""

    def __init__(self, books: np.ndarray, salts: int):
        self.positions, self.entries, self.length = books.shape
        self.books, self.salts = books, salts

    def of(self, position: int, code: np.ndarray, salt: np.ndarray) -> np.ndarray:
        return (position * self.entries + code) * self.salts + salt

    def place(self, owner: int) -> tuple[int, int, int]:
        """Position, entry and salt of an owner."""
        return owner // self.salts // self.entries, owner // self.salts % self.entries, owner % self.salts

    def parts(self, block: bytes) -> np.ndarray:
        return np.frombuffer(block, np.int32).reshape(-1, self.length)


def _dealt(owners: np.ndarray, parts: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """The parts of each owner as one block."""
    order = np.argsort(owners, kind="stable")
    names, first = np.unique(owners[order], return_index=True)
    for name, group in zip(names.tolist(), np.split(order, first[1:])):
        yield name, parts[group].astype(np.int32).tobytes()


def _joined(blocks: Iterable[tuple[int, bytes]], size: int) -> Iterator[tuple[int, bytes]]:
    """Small blocks of one owner put together to blocks of about ``size`` bytes."""
    held: dict[int, list[bytes]] = defaultdict(list)
    sizes: dict[int, int] = defaultdict(int)
    for owner, block in blocks:
        held[owner].append(block)
        sizes[owner] += len(block)
        if sizes[owner] >= size:
            yield owner, b"".join(held.pop(owner))
            sizes[owner] = 0
    for owner, some in held.items():
        yield owner, b"".join(some)


def _renewed(members: RDD, owners: Owners) -> np.ndarray:
    """The codebooks with every entry at the mean, rounded down, of its residents."""

    def totals(blocks: Iterable[tuple[int, bytes]]) -> Iterator[tuple]:
        for owner, block in blocks:
            parts = owners.parts(block)
            yield owners.place(owner)[:2], np.concatenate(([len(parts)], parts.sum(axis=0, dtype=np.int64)))

    books = owners.books.copy()
    for (position, entry), total in members.mapPartitions(totals).reduceByKey(np.add).collect():
        books[position, entry] = total[1:] // total[0]
    return books


def _move(members: RDD, owners: Owners) -> RDD:
    """The members with every part at the owner of the entry nearest to it now."""

    def split(moving: bool):
        def run(blocks: Iterable[tuple[int, bytes]]) -> Iterator[tuple[int, bytes]]:
            for owner, block in blocks:
                position, entry, salt = owners.place(owner)
                parts = owners.parts(block)
                codes, _ = nearest(parts.astype(np.int64), owners.books[position])
                if moving:
                    away = codes != entry
                    yield from _dealt(owners.of(position, codes[away], salt), parts[away])
                elif (codes == entry).any():
                    yield owner, parts[codes == entry].tobytes()

        return lambda blocks: _joined(run(blocks), BLOCK_PARTS * owners.length * 4)

    stay = members.mapPartitions(split(False), preservesPartitioning=True)
    return stay.union(members.mapPartitions(split(True)).partitionBy(members.getNumPartitions()))


def learn_codebooks(
    vectors: DataFrame, positions: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096, id_col: str = "vec_id", vector_col: str = "embedding"
) -> np.ndarray:
    """Codebooks (position, entry, component) of whole numbers for the vectors, whose
    components count as floor(scale * x).

    A codebook starts as the parts of the vectors with the smallest ids, so there are
    fewer entries where there are fewer vectors.  In every round each part goes to the
    nearest entry and each entry to the mean of its parts, rounded down; one without
    parts stays.  Vectors that are null or hold null or non-finite components are left
    out; shorter ones are filled up with zeros to the longest, and the longest to equal
    parts.  Components too large for distances to fit a bigint are cut to what fits."""
    rows = usable(vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")), "vector")
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    length = -(-longest // positions)
    most = _most(length * positions)
    first = rows.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).select("vector").toArrow()["vector"].combine_chunks()
    first = whole_numbers(first, scale, length * positions, most)
    books = np.ascontiguousarray(first.reshape(len(first), positions, length).swapaxes(0, 1))
    if not books.size:
        return books

    # As many salts as let each entry fill its position's share of the partitions.
    partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    owners = Owners(books, salts=-(-partitions // positions))

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = whole_numbers(batch["vector"], scale, length * positions, most).reshape(-1, positions, length)
            salt = batch["salt"].to_numpy()
            for position in range(positions):
                codes, _ = nearest(values[:, position], books[position])
                dealt = list(_dealt(owners.of(position, codes, salt), values[:, position]))
                yield pa.record_batch([pa.array([o for o, _ in dealt], pa.int64()), pa.array([b for _, b in dealt], pa.binary())], ["owner", "parts"])

    salted = rows.select("vector", F.pmod(F.xxhash64("id"), F.lit(owners.salts)).alias("salt"))
    members = salted.mapInArrow(settle, "owner long, parts binary").rdd.map(lambda row: (row.owner, bytes(row.parts))).partitionBy(partitions)
    for number in range(rounds):
        before = members
        if number:
            members = _move(members, owners)
        # Kept for the passes of this round; the checkpoint is what survives.
        members.persist(StorageLevel.MEMORY_AND_DISK)
        members.checkpoint()
        owners = Owners(_renewed(members, owners), owners.salts)
        before.unpersist()
    members.unpersist()
    return owners.books


def encode_vectors(
    vectors: DataFrame, books: np.ndarray, scale: int = 4096, vector_col: str = "embedding"
) -> DataFrame:
    """The usable rows with ``code``, a byte for each part of the vector, and ``error``,
    the squared distance between the vector and what its code stands for."""
    positions, _, length = books.shape
    rows = usable(vectors, vector_col)
    other = [c for c in vectors.columns if c not in ("code", "error")]
    types = ", ".join(f"`{c}` {vectors.schema[c].dataType.simpleString()}" for c in other)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = whole_numbers(batch[vector_col], scale, length * positions, _most(length * positions)).reshape(-1, positions, length)
            codes, errors = zip(*[nearest(values[:, p], books[p]) for p in range(positions)])
            codes = [row.tobytes() for row in np.stack(codes, axis=1).astype(np.uint8)]
            yield pa.record_batch([*[batch[c] for c in other], pa.array(codes, pa.binary()), pa.array(sum(errors))], [*other, "code", "error"])

    return rows.select(*[F.col(f"`{c}`") for c in other]).mapInArrow(encode, f"{types}, code binary, error long")
