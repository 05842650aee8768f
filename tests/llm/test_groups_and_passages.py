"""Joins that search a corpus for alike texts, passages and vectors, against
comparing everything with everything."""

import math
import re
import tracemalloc
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from corpus_pipeline import one_of_each_group
from feedpulse.llm.components import connected_components
from feedpulse.llm.neighbour_graph import _recall, _starts_needed, near_vectors
from feedpulse.llm.quality_votes import judge_quality
from feedpulse.llm.repeated_passages import COVERS, without_repeats
from feedpulse.llm.shingle_join import LARGEST_LIGHT, _filed, _least, distinct, shingles, similar_groups
from feedpulse.llm.words import SMALL_SLICE_BYTES, slices

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def lowest(ids, links):
    group = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_components_of_a_chain_a_star_and_loops(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, k) for k in range(101, 140)] + [(7, 7), (3, 2), (None, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 140)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("size, percent", [(4, 85), (2, 60)])
def test_similar_groups_match_brute_force(documents, prose, size, percent):
    texts = []
    for n in (3, 8, 30, 120, 300):
        base = prose(n).split()
        for edit in range(8):
            copy = list(base)
            copy[edit * n // 8] = "edited"
            texts += [" ".join(copy), " ".join(copy).upper() if edit % 4 == 0 else " ".join(copy + ["more"] * edit)]
        texts += [" ".join(base), prose(n)]
    table = documents(texts)
    sets = {}
    for r in table.select("doc_id", "text").collect():
        w = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        sets[r.doc_id] = {tuple(w[i : i + size]) for i in range(max(len(w) - size + 1, 1))} if w else set()
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    group = lowest(sets, links)
    got = similar_groups(table, shingle_words=size, percent=percent).collect()
    assert len(got) == table.count()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {(i, len(s), group[i]) for i, s in sets.items()}


@pytest.mark.parametrize("percent", [80, 85])
def test_nested_sets_share_a_list_at_every_light_limit(spark, percent):
    # Of two sets, the smaller one lacks the larger one's rarest shingles.
    def start(n, lacking=0):
        return list(range(lacking, lacking + min(n, n - _least(n, percent) + 2)))

    rows, asked = [], []  # sets 2 * limit and 2 * limit + 1 are to meet at that limit
    for limit in range(1, LARGEST_LIGHT + 1):
        heavy, light = limit + 1, _least(limit + 1, percent)
        if light * 100 >= (light + 1) * percent:  # smaller sets meet as copies only
            asked.append(limit)
            rows += [(2 * limit, heavy, start(heavy)), (2 * limit + 1, light, start(light, heavy - light))]
    table = spark.createDataFrame(rows, "node long, n long, start array<long>").withColumn("typical", F.lit(0.0))
    lists = _filed(table, F.shiftright("node", 1), percent).groupBy(F.shiftright("node", 1).alias("limit"), "list")
    shared = lists.agg(F.countDistinct("node").alias("sets")).where("sets > 1").select("limit").distinct().collect()
    assert sorted(r.limit for r in shared) == asked


def test_lists_carry_nothing_but_the_set(spark):
    table = spark.createDataFrame([(1, 9, 0.5, [3, 4, 5])], "node long, n long, typical double, start array<long>")
    assert sorted(_filed(table, 10, 80).columns) == ["list", "node"]


def test_small_tables_start_no_workers_of_their_own(documents, prose, monkeypatch):
    """Rows from a Python list go through workers besides those that read the texts."""
    docs = documents([prose(80) for _ in range(6)])

    def refuse(*_, **__):
        raise AssertionError("a table was made from a list of rows")

    monkeypatch.setattr(SparkContext, "parallelize", refuse)
    assert judge_quality(docs).count() == similar_groups(docs).count() == 11


def test_shingles_of_many_texts_take_little_memory(prose):
    batch = pa.record_batch({"text": [prose(500) for _ in range(1000)]})
    tracemalloc.start()
    for piece in slices([batch], "text", SMALL_SLICE_BYTES):
        distinct(*shingles(piece["text"], 5))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 20e6


def test_similar_groups_of_an_empty_table(documents):
    assert similar_groups(documents([], odd=False)).count() == 0


def test_one_row_of_each_group_stays_whatever_the_ids(spark, prose):
    a, b, c, d = (prose(60) for _ in range(4))
    rows = [(1, a), (1, a), (2, a + " more"), (2, b), (None, c), (None, c + " more"), (None, c), (3, d), (4, None), (4, None)]
    left = one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    kept = [(r.doc_id, r.text) for r in left]
    assert sorted(i for i, _ in kept if i) == [1, 2, 3, 4, 4] and {(1, a), (2, b), (3, d)} < set(kept)
    assert len([t for i, t in kept if i is None]) == 1


def test_covers_hold_every_difference():
    for period, cover in COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("window", [5, 12, 35])
def test_repeated_passages_match_brute_force(documents, prose, window):
    passage = prose(window + 3)
    texts = [prose(40) + " " + passage + "\n" + prose(k) for k in range(6)]
    texts += [passage, " ".join(passage.split()[:-3]), " ".join(passage.split()[: window - 1]), prose(200), "again " * 80]
    table = documents(texts + texts[:2])
    rows = [(r.doc_id, WORDS.findall(r.text or "")) for r in table.select("doc_id", "text").collect()]
    seen = Counter(tuple(w[i : i + window]) for _, w in rows for i in range(len(w) - window + 1))
    expected = []
    for doc_id, w in rows:
        gone = {i + k for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for k in range(window)}
        expected.append((doc_id, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    got = [tuple(r) for r in without_repeats(table, window_words=window).collect()]
    assert sorted(got) == sorted(expected)


def test_near_vectors_match_brute_force(spark):
    import numpy as np

    rng = np.random.default_rng(3)
    centers = rng.normal(size=(30, 16))
    vectors = [c + rng.normal(size=16) * 0.12 * (k % 4) for c in centers for k in range(12)]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None] * 8, [float("inf")] * 16, [1.0, 0.0], [2.0, 0.0]]
    rows += [(1000 + i, v) for i, v in enumerate(odd)]
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    cosine = lambda a, b: np.dot(a, b) / math.sqrt(np.dot(a, a) * np.dot(b, b))
    links = [(a, b) for a, b in combinations(range(len(vectors)), 2) if cosine(vectors[a], vectors[b]) >= 0.9] + [(1006, 1007)]
    group, count = lowest([i for i, _ in rows], links), Counter(i for pair in links for i in pair)
    assert {i: (r.n_links, r.component_id, r.kept) for i, r in got.items()} == {i: (count[i], group[i], group[i] == i) for i, _ in rows}


def test_audit_sees_missed_pairs_beside_a_large_group(spark):
    import numpy as np

    centers = np.eye(32)
    vectors = [centers[0] + 0.01 * centers[1 + k % 20] * (1 + k) / 60 for k in range(60)]
    vectors += [centers[21 + k // 2] + 0.01 * (k % 2) for k in range(20)]
    table = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vectors)], "node long, vector array<double>")
    large = [(i, 0) for i in range(60)]
    groups = lambda pairs: spark.createDataFrame(large + pairs, "node long, component long")
    assert _recall(groups([]), table, 0.9) == 0
    assert _recall(groups([(i, i // 2 * 2) for i in range(60, 70)]), table, 0.9) == 0.5
    assert _recall(groups([(i, i // 2 * 2) for i in range(60, 80)]), table, 0.9) == 1
    assert [_starts_needed(bits, 0.9, 0.99) for bits in (0, 5, 12, 16)] == [1, 1, 3, 6]


def test_search_fails_rather_than_miss_its_recall(spark):
    table = spark.createDataFrame([(i, [1.0, i / 100]) for i in range(4)], "vec_id long, embedding array<double>")
    with pytest.raises(RuntimeError, match="recall of 1.0"):
        near_vectors(table, recall=1.1, searches=1)
