"""Quality filter in which rules vote and their accuracy is learned.

Each rule looks at one measure of a text and votes good, votes bad, or abstains.
No rule decides alone.  How often each rule is right is estimated from the whole
corpus without labels by expectation-maximisation: texts are taken to be good or
bad with some probability, the rules' accuracies follow from these, and the
probabilities from the accuracies, until nothing changes.  Only the number of
texts per combination of votes is needed for that, a table of fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.words import BYTE_VALUES, SMALL_SLICE_BYTES, Words, find_words, slices, span_hashes

SYMBOLS = b"#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_distinct", "n_upper", "n_lower", "n_shouts"]

#: A rule worth having votes bad on no more than this share of good texts.
FALSE_ALARMS = 0.02

_VALUES = np.arange(256)
_SYMBOL = np.isin(_VALUES, list(SYMBOLS))
_UPPER = (_VALUES >= ord("A")) & (_VALUES <= ord("Z"))
_LOWER = (_VALUES >= ord("a")) & (_VALUES <= ord("z"))
_SHOUT = np.isin(_VALUES, list(b"!?"))
_CHARACTER = (_VALUES & 0xC0) != 0x80


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(flags)))
    return total[offsets[1:]] - total[offsets[:-1]]


def _repeats(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every item, whether its text has an equal item, and an earlier one."""
    order = np.lexsort((hashes, owner))
    h, o = hashes[order], owner[order]
    like_last = np.concatenate(([False], (h[1:] == h[:-1]) & (o[1:] == o[:-1])))
    like_next = np.concatenate((like_last[1:], [False]))
    any_equal, earlier = np.empty(len(h), bool), np.empty(len(h), bool)
    any_equal[order], earlier[order] = like_last | like_next, like_last
    return any_equal, earlier


def _measure(texts: pa.Array) -> dict[str, np.ndarray]:
    words: Words = find_words(texts)
    data, offsets, n = words.data, words.offsets, len(texts)
    in_words = np.concatenate(([0], np.cumsum(_CHARACTER[data])))
    owner = words.owners()

    start, hashes = words.windows(3)
    twice, _ = _repeats(owner[start], hashes)
    covered = np.zeros(len(owner) + 3, bool)
    for i in range(3):
        covered[start[twice] + i] = True

    breaks = np.append(np.flatnonzero(data == 10), len(data))
    begins = np.unique(np.concatenate((breaks[:-1] + 1, offsets[:-1])))
    begins = begins[begins < len(data)]
    ends = np.minimum(breaks[np.searchsorted(breaks, begins)], offsets[np.searchsorted(offsets, begins, "right")]) if len(begins) else begins
    has_word = np.searchsorted(words.starts, begins) < np.searchsorted(words.starts, ends)
    begins, ends = begins[has_word], ends[has_word]
    line_owner = np.searchsorted(offsets, begins, "right") - 1
    _, dup_line = _repeats(line_owner, span_hashes(BYTE_VALUES[data], begins, ends))
    _, seen_word = _repeats(owner, words.hashes)

    count = lambda of, flags=None: np.bincount(of if flags is None else of[flags], minlength=n)
    return {
        "n_words": words.counts,
        "word_chars": np.bincount(owner, in_words[words.ends] - in_words[words.starts], minlength=n).astype(np.int64),
        "n_symbols": _per_text(_SYMBOL[data], offsets),
        "n_lines": count(line_owner),
        "n_dup_lines": count(line_owner, dup_line),
        "n_repeat_words": count(owner, covered[: len(owner)]),
        "n_distinct": count(owner, ~seen_word),
        "n_upper": _per_text(_UPPER[data], offsets),
        "n_lower": _per_text(_LOWER[data], offsets),
        "n_shouts": _per_text(_SHOUT[data], offsets),
    }


def _rules() -> list[tuple[Column, float, float]]:
    """Measures with the value up to which a text looks good and the value from
    which it looks bad; between the two the rule abstains."""
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    length = share("word_chars", "n_words")
    return [
        (share("n_repeat_words", "n_words"), 0.15, 0.4),
        (share("n_symbols", "n_words"), 0.05, 0.2),
        (F.col("n_upper") / F.greatest(F.col("n_upper") + F.col("n_lower"), F.lit(1)), 0.15, 0.5),
        (share("n_dup_lines", "n_lines"), 0.1, 0.4),
        (share("n_shouts", "n_words"), 0.1, 0.4),
        (1 - share("n_distinct", "n_words"), 0.7, 0.9),
        (F.abs(length - 6.5), 3.5, 6.0),
    ]


def learn_accuracies(votes: np.ndarray, counts: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Posterior probability of being good for every combination of votes.

    votes: one row per combination with -1 (bad), 0 (abstains) or 1 (good) for
    each rule; counts: the texts with that combination.  Abstaining says nothing.

    Texts go bad in different ways, and most rules see only one of them, so there
    is one kind of good text and one kind of bad text per rule to begin with.
    For each kind, EM learns how often each rule votes bad on it.
    """
    n_rules = votes.shape[1]
    good, bad = (votes == 1).astype(float), (votes == -1).astype(float)
    usual = np.full((n_rules + 1, n_rules), 0.2)
    usual[0] = 0.02
    usual[1 + np.arange(n_rules), np.arange(n_rules)] = 0.9
    prior = np.array([0.8, *[0.2 / n_rules] * n_rules])
    says_bad, share = usual, prior
    weight = 5.0  # texts that the starting values count for
    for _ in range(rounds):
        log = np.log(share) + bad @ np.log(says_bad).T + good @ np.log(1 - says_bad).T
        kinds = np.exp(log - log.max(1, keepdims=True))
        kinds /= kinds.sum(1, keepdims=True)
        texts = kinds * counts[:, None]
        new = (texts.T @ bad + weight * usual) / (texts.T @ (good + bad) + weight)
        new[0] = np.minimum(new[0], FALSE_ALARMS)
        share = (texts.sum(0) + weight * prior) / (counts.sum() + weight)
        done, says_bad = np.abs(new - says_bad).max() < 1e-6, new
        if done:
            break
    return kinds[:, 0]


def judge_quality(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.5) -> DataFrame:
    """One row per document: id, row, the measures, base_failed, probability and
    kept.  ``row`` is a hash of id and text by which to join the documents.

    base_failed: fewer than 50 words, or more than half of the words in three-word
    phrases that the text repeats.  kept: not base_failed, and good with a
    probability of at least ``least``.  Null and empty texts have no words and
    fail.  Measures: n_words; word_chars, code points in words; n_symbols, any of
    #*$%&|<>; n_lines with a word; n_dup_lines, those equal to an earlier one;
    n_repeat_words, words in repeated three-word phrases, first ones included;
    n_distinct words; n_upper, n_lower and n_shouts (! or ?) characters.
    """
    id_type = documents.schema[id_col].dataType.simpleString()
    docs = documents.select(F.col(id_col).alias("id"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("row"), F.col(text_col).alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text", SMALL_SLICE_BYTES):
            found = _measure(piece["text"])
            columns = [piece["id"], piece["row"], *(pa.array(found[m], pa.int64()) for m in MEASURES)]
            yield pa.record_batch(columns, ["id", "row", *MEASURES])

    measured = docs.mapInArrow(measure, f"id {id_type}, row long, " + ", ".join(f"{m} long" for m in MEASURES))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    votes = F.array(*[F.when(x <= good, 1).when(x >= bad, -1).otherwise(0) for x, good, bad in _rules()])
    measured = measured.withColumn("base_failed", failed).withColumn("votes", votes).checkpoint()

    # At most three to the power of the number of rules, whatever the corpus.
    seen = measured.where("n_words > 0").groupBy("votes").count().collect()
    # Without any words there is nothing to learn from, and every text has failed.
    learned = learn_accuracies(np.array([r["votes"] for r in seen]), np.array([r["count"] for r in seen], float)) if seen else []
    # Spark reads an Arrow table itself; for a list of rows it would start further Python workers.
    table = pa.table({"votes": pa.array([r["votes"] for r in seen], pa.list_(pa.int32())), "probability": pa.array(learned, pa.float64())})
    table = documents.sparkSession.createDataFrame(table)
    judged = measured.join(F.broadcast(table), "votes", "left").withColumn("probability", F.coalesce("probability", F.lit(0.0)))
    kept = ~F.col("base_failed") & (F.col("probability") >= least)
    return judged.select(F.col("id").alias(id_col), "row", *MEASURES, "base_failed", "probability", kept.alias("kept"))
