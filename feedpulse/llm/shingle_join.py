"""Groups of documents whose sets of word shingles are alike (Jaccard join).

The join treats light and heavy sets differently.  All shingles are ordered from
rare to common; two alike sets must then share two shingles near the start of
both.  A light (small) set is filed under every pair of shingles from its start,
which keeps the lists short even where shingles are common.  A heavy (large) set
has too many pairs and is filed under single shingles, and the inverted lists of
those are scanned.  The size where light ends and heavy begins is the one that
costs the fewest list entries and comparisons, taken from the sets themselves.

Documents with the same set are one node throughout, so a thousand copies cost
as much as one.  Each set is first compared with the most typical member of its
lists, the one whose rarest shingles are the most common: the original of a group of
edited copies has none of its own.  Sets still apart then meet the most typical
member of every list.  What these links join is not compared again, so a large group
of near copies is not expanded into all its pairs, and only sets that are still apart
are compared in full.  Most pairs of those are ruled out inside the join by parity bits,
which bound from below how many shingles only one of the two sets has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.llm.array_sums import array_sum
from feedpulse.llm.components import connected_components
from feedpulse.llm.keys import with_keys, with_numbers
from feedpulse.llm.words import SMALL_SLICE_BYTES, find_words, lists, mix, powers, ranges, signed, slices

#: Buckets in which the occurrences of shingles are counted, to order them.
COUNT_BITS = 20
#: Parts in which the tasks' counts are added up.
COUNT_PARTS = 64
#: Sets of more shingles than this are always heavy.
LARGEST_LIGHT = 400
#: 64-bit words of a set's parity bits, by which pairs are ruled out.
PARITY_WORDS = 8


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of every text (repeats included) and their number
    per text.  A text of fewer than ``size`` words has one shingle, all of it."""
    words = find_words(texts, lower=True)
    _, hashes = words.windows(size)
    counts = np.maximum(words.counts - size + 1, 0)
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    if len(short):
        owner = np.repeat(np.arange(len(counts)), counts)
        for n in range(1, size):
            at = short[words.counts[short] == n]
            which = words.first[at][:, None] + np.arange(n)
            whole = mix((words.hashes[which] * powers(0xD1342543DE82EF95, n)).sum(1) + np.uint64(n))
            hashes, owner = np.concatenate((hashes, whole)), np.concatenate((owner, at))
        hashes = hashes[np.argsort(owner, kind="stable")]
        counts[short] = 1
    return hashes, counts


def distinct(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct keys in rising order, and their number per text."""
    owner = np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((keys, owner))
    keys, owner = keys[order], owner[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    return keys[new], np.bincount(owner[new], minlength=len(counts))


def _shingle_classes(docs: DataFrame, size: int) -> tuple[np.ndarray, float]:
    """A class from 0 (rare) to 127 (common) for every bucket of shingles, and the
    mean count of a bucket.  All tasks count into the same fixed number of
    buckets, whatever the data's size."""

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(1 << COUNT_BITS, np.int64)
        for piece in slices(batches, "text", SMALL_SLICE_BYTES):
            hashes, _ = shingles(piece["text"], size)
            np.add.at(total, (hashes >> np.uint64(64 - COUNT_BITS)).astype(np.int64), 1)
        return total.reshape(COUNT_PARTS, -1)

    total = array_sum(docs.select("text"), count, (COUNT_PARTS, (1 << COUNT_BITS) // COUNT_PARTS)).reshape(-1)
    mean = max(total.mean(), 1.0)
    return np.clip(16 * np.log2(1 + total / mean), 0, 127).astype(np.uint8), float(mean)


def _least(n: np.ndarray | Column, percent: int):
    """Shingles that a set of n must share with any set alike."""
    if isinstance(n, Column):
        return F.ceil(n * percent / 100)
    return -(-n * percent // 100)


def _parities(keys: np.ndarray, first: np.ndarray) -> pa.Array:
    """For every set keys[first[i]:first[i + 1]], the parities of how many of its
    keys fall on each of 64 * PARITY_WORDS bits."""
    place = mix(keys ^ np.uint64(0x9E3779B97F4A7C15))
    bit = np.uint64(1) << (place & np.uint64(63))
    word = (place >> np.uint64(6)) % np.uint64(PARITY_WORDS)
    out = np.empty((len(first) - 1, PARITY_WORDS), np.uint64)
    total = np.zeros(len(keys) + 1, np.uint64)
    for w in range(PARITY_WORDS):
        np.bitwise_xor.accumulate(np.where(word == w, bit, np.uint64(0)), out=total[1:])
        out[:, w] = total[first[1:]] ^ total[first[:-1]]
    return lists(signed(out.reshape(-1)), np.full(len(out), PARITY_WORDS))


def _sets(docs: DataFrame, classes: np.ndarray, size: int, percent: int) -> DataFrame:
    """Per document its number of distinct shingles, a 128-bit fingerprint of the
    set, its parity bits, the start of the set: as many of its rarest shingles as any
    set alike must meet twice, and how typical it is: the mean class of its start."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text", SMALL_SLICE_BYTES):
            keys, counts = shingles(piece["text"], size)
            rank = classes[keys >> np.uint64(64 - COUNT_BITS)].astype(np.uint64) << np.uint64(56)
            keys, n = distinct(rank | (mix(keys) >> np.uint64(8)), counts)
            first = np.concatenate(([0], np.cumsum(n)))
            prints = []
            for salt in (0x2545F4914F6CDD1D, 0x9FB21C651E98DF25):
                total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(keys * np.uint64(salt)), dtype=np.uint64)))
                prints.append(signed(mix(total[first[1:]] - total[first[:-1]] + n.astype(np.uint64))))
            head = np.minimum(n, n - _least(n, percent) + 2)
            starts = keys[ranges(first[:-1], head)]
            common = np.bincount(np.repeat(np.arange(len(n)), head), starts >> np.uint64(56), len(n))
            typical = pa.array(common / np.maximum(head, 1))
            columns = [piece["row"], piece["id"], pa.array(n), *map(pa.array, prints), _parities(keys, first), lists(signed(starts), head), typical]
            yield pa.record_batch(columns, ["row", "id", "n", "print1", "print2", "parity", "start", "typical"])

    schema = "row long, id long, n long, print1 long, print2 long, parity array<long>, start array<long>, typical double"
    return docs.mapInArrow(build, schema)


def _light_limit(nodes: DataFrame, mean: float, percent: int) -> int:
    """The largest size of a light set: the one for which filing light sets under
    pairs and scanning single-shingle lists for the rest costs least together."""
    # A shingle's class gives its bucket's count; what that has above the mean,
    # chance differences aside, is the length of the shingle's list.
    longer = lambda key: mean * (F.pow(2.0, F.shiftright(key, 56) / 16) - 2) - 4 * mean**0.5
    singles = F.slice("start", 1, F.greatest(F.size("start") - 1, F.lit(1)))
    surplus = F.aggregate(singles, F.lit(0.0), lambda total, key: total + 1 + F.greatest(F.lit(0.0), longer(key) / 2))
    size = F.size("start")
    costs = (
        nodes.where(F.col("n") <= LARGEST_LIGHT)
        .groupBy("n")
        .agg(F.sum(size * (size - 1) / 2).alias("light"), F.sum(surplus).alias("heavy"))
        .collect()  # one row per size up to LARGEST_LIGHT
    )
    best, saved, limit = 0.0, 0.0, 0
    for row in sorted(costs):
        saved += row.heavy - row.light
        if saved > best:
            best, limit = saved, row.n
    return limit


def _filed(nodes: DataFrame, limit: int, percent: int) -> DataFrame:
    """The lists that each set is filed in: those of pairs of its start up to the
    light limit, those of single shingles where it may meet a heavy set."""
    start = F.col("start")
    firsts = nodes.select("node", "n", "start", F.posexplode("start").alias("at", "key"))
    none = F.array().cast("array<long>")
    later = F.when(F.col("n") <= limit, F.slice(start, F.col("at") + 2, F.size(start))).otherwise(none)
    # The smallest heavy set has one shingle more than the limit.
    alone = (F.col("n") >= _least(F.lit(limit + 1), percent)) & (F.col("at") < F.size(start) - 1)
    partners = F.concat(later, F.when(alone, F.array(F.lit(None).cast("long"))).otherwise(none))
    filed = firsts.select("node", "key", F.explode(partners).alias("partner"))
    key = F.when(F.col("partner").isNull(), F.col("key")).otherwise(F.xxhash64("key", "partner"))
    return filed.select("node", key.alias("list"))


def _alike_in_size(a: str, b: str, percent: int) -> Column:
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def _parities_allow(a: str, b: str, percent: int) -> Column:
    """Whether two sets can be alike, judged from their parity bits: each bit that
    differs needs a shingle of its own that only one of the sets has."""
    words = (F.bit_count(F.col(f"{a}.parity")[w].bitwiseXOR(F.col(f"{b}.parity")[w])) for w in range(PARITY_WORDS))
    return sum(words, F.lit(0)) * (100 + percent) <= (F.col(f"{a}.n") + F.col(f"{b}.n")) * (100 - percent)


def _can_be_alike(percent: int) -> Column:
    """Whether two sets can still reach the threshold, judged from their starts:
    up to the last shingle that both starts cover, the shared ones are known."""
    end = F.least(F.element_at("start_a", -1), F.element_at("start_b", -1))
    within = lambda keys: F.size(F.filter(keys, lambda k: k <= end))
    known = within(F.array_intersect("start_a", "start_b"))
    rest = F.least(F.col("n_a") - within("start_a"), F.col("n_b") - within("start_b"))
    return (known + rest) * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent


def _verified(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) of rows whose whole texts are alike."""
    pairs = pairs.checkpoint()
    rows = pairs.select(F.explode(F.array("a", "b")).alias("row"))
    texts = with_keys(docs.select("row", "text"), rows, "row").dropDuplicates(["row"])
    both = pairs
    for end in ("a", "b"):
        both = both.join(texts.select(F.col("row").alias(end), F.col("text").alias(f"text_{end}")), end)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text_a", SMALL_SLICE_BYTES):
            sets = [distinct(*shingles(piece[f"text_{end}"], size)) for end in ("a", "b")]
            keys = np.concatenate([keys for keys, _ in sets])
            owner = np.concatenate([np.repeat(np.arange(len(n)), n) for _, n in sets])
            order = np.lexsort((keys, owner))
            keys, owner = keys[order], owner[order]
            same = (keys[1:] == keys[:-1]) & (owner[1:] == owner[:-1])
            shared = np.bincount(owner[1:][same], minlength=len(piece))
            alike = 100 * shared >= percent * (sets[0][1] + sets[1][1] - shared)
            yield piece.select(["a", "b"]).filter(pa.array(alike))

    return both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def _apart(entries: DataFrame, joined: DataFrame) -> DataFrame:
    """The entries of lists whose members are not all in one component yet."""
    entries = with_numbers(entries, joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    members = Window.partitionBy("list")
    entries = entries.withColumn("low", F.min("component").over(members)).withColumn("high", F.max("component").over(members))
    return entries.where("low < high").drop("low", "high")


def _near_typical(entries: DataFrame, percent: int, one_each: bool) -> DataFrame:
    """Pairs (a, b) of each set with the most typical member of its lists or, unless
    ``one_each``, with that of every list and with the next more typical one."""
    by_rank = Window.partitionBy("list").orderBy(F.desc("typical"), "node")
    member = F.struct("typical", "node", "n", "component")
    near = entries.select(F.col("node").alias("a"), "n", "component", F.lag(member).over(by_rank).alias("before"), F.first(member).over(by_rank).alias("first"))
    near = near.select("a", "n", "component", F.explode(F.array("before", "first")).alias("other"))
    near = near.where(_alike_in_size("n", "other.n", percent) & (F.col("component") != F.col("other.component")))
    if one_each:
        near = near.groupBy("a").agg(F.max("other").alias("other"))
    return near.select("a", F.col("other.node").alias("b"))


def similar_groups(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """One row (id, n_shingles, component_id, row, kept) per document.

    Two documents are linked when their sets of ``shingle_words``-word shingles,
    A-Z lower-cased, have a Jaccard similarity of at least ``percent`` / 100;
    component_id is the smallest id that links lead to, the document itself
    included.  No link between different texts is missed.  ``row`` is a hash of id and
    text by which to join the documents; ``kept`` marks one such hash per group, of a
    document with the smallest id, and all documents that link with nothing.

    ``percent`` must be above 50, so that alike sets share two shingles at least.
    A text of fewer words is one shingle.  Null, empty and blank texts have no
    shingles and link with nothing.  Rows with equal ids stay separate rows; a
    null id is never the smallest unless all ids of its group are null.  Other
    columns are not read; an empty table gives an empty result.
    """
    if not 50 < percent <= 100:
        raise ValueError("percent must be above 50 and at most 100")
    row = F.xxhash64(F.col(id_col), F.col(text_col)).alias("row")
    docs = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), row)
    classes, mean = _shingle_classes(docs, shingle_words)
    # Rows may repeat, their places don't.
    sets = _sets(docs, classes, shingle_words, percent).withColumn("place", F.monotonically_increasing_id()).checkpoint()

    same_set = ["print1", "print2", "n"]
    copies = sets.where("n > 0").groupBy(*same_set).agg(F.min("row").alias("node"), F.min_by("place", "row").alias("place")).checkpoint()
    # Sets so small that one shingle more is too many meet as copies only.
    starts = sets.where(F.col("n") * 100 >= (F.col("n") + 1) * percent).select(F.col("row").alias("node"), "place", "n", "parity", "start", "typical")
    nodes = with_keys(starts, copies.select("place"), "place")
    limit = _light_limit(starts, mean, percent)
    # Most lists have one member, so what else is known of a set follows afterwards.
    entries = _filed(nodes, limit, percent).withColumn("members", F.count("*").over(Window.partitionBy("list"))).where("members > 1")
    entries = with_numbers(entries, nodes.select("node", "n", "typical"), "node").checkpoint()
    filed = with_keys(copies.select("node", "place"), entries.select("node"), "node")
    nodes = with_keys(starts, filed.select("place"), "place").drop("place").checkpoint()

    def worth_comparing(pairs: DataFrame) -> DataFrame:
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        # Parity bits are short and rule most pairs out; only the others need the starts.
        bits = nodes.select("node", "n", "parity")
        pairs = pairs.join(bits.alias("x"), F.col("a") == F.col("x.node")).join(bits.alias("y"), F.col("b") == F.col("y.node"))
        pairs = pairs.where(_parities_allow("x", "y", percent)).select("a", "b").checkpoint()
        starts = with_keys(nodes.select("node", "n", "start"), pairs.select(F.explode(F.array("a", "b")).alias("node")), "node")
        for end in ("a", "b"):
            pairs = pairs.join(starts.toDF(end, f"n_{end}", f"start_{end}"), end)
        return pairs.where(_can_be_alike(percent)).select("a", "b")

    # Nothing is joined yet.  An empty list of rows would start further Python workers.
    none = pa.array([], pa.int64())
    joined = docs.sparkSession.createDataFrame(pa.table({"node": none, "component": none}))
    for one_each in (True, False):
        near = _near_typical(_apart(entries, joined), percent, one_each)
        links = _verified(worth_comparing(near), docs, shingle_words, percent)
        joined = connected_components(joined.toDF("a", "b").union(links)).checkpoint()
    # Of lists of two or three members, every pair has been compared by now.
    still_apart = _apart(entries.where("members > 3"), joined).select("list", "node", "n", "component")
    still_apart = still_apart.join(nodes.select("node", "parity"), "node").checkpoint()
    apart = still_apart.alias("x").join(still_apart.alias("y"), "list")
    different = (F.col("x.node") < F.col("y.node")) & (F.col("x.component") != F.col("y.component"))
    apart = apart.where(different & _alike_in_size("x.n", "y.n", percent) & _parities_allow("x", "y", percent))
    rest = _verified(worth_comparing(apart.select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))), docs, shingle_words, percent)

    groups = connected_components(joined.toDF("a", "b").union(rest))
    result = sets.select("row", "id", "n", *same_set[:2]).join(copies, same_set, "left")
    result = result.join(groups, "node", "left").select("row", "id", "n", F.coalesce("component", "node").alias("component")).checkpoint()
    first = F.min(F.struct(F.col("id").isNull(), "id", "row"))["row"].alias("first")
    lowest = result.where("component is not null").groupBy("component").agg(F.min("id").alias("lowest"), first, F.count("*").alias("members"))
    lowest = lowest.where("members > 1").select("component", "lowest", "first")
    return with_numbers(result, lowest, "component", "left").select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        F.coalesce("lowest", "id").alias("component_id"),
        "row",
        F.coalesce(F.col("row") == F.col("first"), F.lit(True)).alias("kept"),
    )
