"""A hidden Markov language model trained on a corpus and scoring its texts.

The model writes a text as a walk through hidden states.  Each state prefers some
classes of words; a frequent word is a class of its own, other words share one by
their last letters.  Within its class a word has the frequency it has in the
training texts, so the model gives every text a proper probability.

Training is Baum-Welch: tasks compute the expected counts of moves and classes for
their texts, the counts are added up, and new probabilities follow.  Every pass takes
all training texts, since its counts alone make the new probabilities.  Scoring runs
the forward recursion over the whole text, scaled at each word.  Word counts are
joined by word, since the vocabulary grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.llm.array_sums import array_sum
from feedpulse.llm.words import find_words, mix, signed, slices

STATES = 8
PASSES = 6
#: Words with a class of their own, and words whose counts all tasks are given.
OWN_CLASS, COUNTED = 2_000, 100_000
#: Classes shared by other words.
ENDINGS = 1_024
#: Added to every count, also to that of the one slot for all unknown words.
EXTRA = 0.1

_END = np.uint64(0xE7D3A5C1B9F08642)
_LONG, _COUNTS = pa.int64(), "word long, ending int, times long"


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending of every token, and the tokens per text: its words, A-Z
    lower-cased, and one end."""
    words = find_words(texts, lower=True)
    last = words.data[words.ends - 1].astype(np.uint64)
    second = np.where(words.ends - words.starts > 1, words.data[words.ends - 2], 0).astype(np.uint64)
    ending = (mix(last * np.uint64(256) + second) % np.uint64(ENDINGS)).astype(np.int32)
    at = words.first[1:]
    return np.insert(words.hashes, at, _END), np.insert(ending, at, 0), words.counts + 1


def _word_counts(train: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for piece in slices(iter([batch]), "text"):
                hashes, endings, _ = _tokens(piece["text"])
                word, first, times = np.unique(hashes, return_index=True, return_counts=True)
                parts.append((word, endings[first], times))
            if parts:
                words, endings, times = map(np.concatenate, zip(*parts))
                word, first, where = np.unique(words, return_index=True, return_inverse=True)
                total = np.bincount(where, times).astype(np.int64)
                yield pa.record_batch([signed(word), endings[first], total], ["word", "ending", "times"])

    return train.select("text").mapInArrow(count, _COUNTS).groupBy("word", "ending").agg(F.sum("times").alias("times"))


class _Classes:
    """Class of every token: its own for the most frequent words, else its ending's."""

    def __init__(self, words: np.ndarray, times: np.ndarray):
        self.words, self.times = words, times  # the COUNTED most frequent, by falling count
        self.order = np.argsort(words)
        self.sorted = words[self.order]

    def rank(self, hashes: np.ndarray) -> np.ndarray:
        """Place among the most frequent words, or -1."""
        if not len(self.sorted):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.sorted, hashes), len(self.sorted) - 1)
        return np.where(self.sorted[at] == hashes, self.order[at], -1)

    def of(self, rank: np.ndarray, endings: np.ndarray) -> np.ndarray:
        return np.where((rank >= 0) & (rank < OWN_CLASS), ENDINGS + rank, endings)


def _expected_counts(classes: np.ndarray, sizes: np.ndarray, start: np.ndarray, move: np.ndarray, emit: np.ndarray) -> np.ndarray:
    """Expected starts, moves and classes per state, for whole texts of one token at
    least.  Texts advance together, longest first, so that those that have ended drop
    off the end; the arrays hold all first tokens, then all second ones, and so on."""
    order = np.argsort(-sizes, kind="stable")
    length = sizes[order]
    running = len(length) - np.searchsorted(length[::-1], np.arange(length.max(initial=0)), "right")
    at = np.concatenate(([0], np.cumsum(running)))
    place = np.repeat(np.arange(len(running)), running)
    text = np.arange(at[-1]) - at[place]
    classes = classes[(np.cumsum(sizes) - sizes)[order][text] + place]
    # ``ahead`` starts as the chance of each token in each state.
    forward, ahead = np.empty((len(classes), STATES)), np.ascontiguousarray(emit.T)[classes]
    ends = at.tolist()
    for t, (a, b) in enumerate(zip(ends, ends[1:])):
        now = forward[a:b]
        if t:
            np.matmul(forward[before : before + b - a], move, out=now)
            now *= ahead[a:b]
        else:
            np.multiply(ahead[a:b], start, out=now)
        scale = now.sum(1, keepdims=True)
        now /= scale
        ahead[a:b] /= scale
        before = a
    out = np.zeros((STATES, 1 + STATES + emit.shape[1]))
    if len(running) > 1:
        back = move.T.copy()
        for t in range(len(running) - 1, 0, -1):
            a, b = ends[t], ends[t + 1]
            n = ends[t + 2] - b if t + 2 < len(ends) else 0
            if n:
                ahead[a : a + n] *= ahead[b : b + n] @ back
        later = np.arange(ends[1], ends[-1])
        earlier = later - running[place[ends[1] :] - 1]
        out[:, 1 : 1 + STATES] = move * (forward[earlier].T @ ahead[ends[1] :])
        # What follows a token weighs its states; nothing follows a text's last one.
        forward[earlier] *= ahead[ends[1] :] @ back
    out[:, 0] = forward[: ends[1]].sum(0) if len(running) else 0
    for state in range(STATES):
        out[state, 1 + STATES :] = np.bincount(classes, forward[:, state], minlength=emit.shape[1])
    return out


def _first_guess(share: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, move and class probabilities to begin with: lasting states that differ
    at random.  ``share``: each class's part of all tokens."""
    random = np.random.default_rng(0)
    start = np.full(STATES, 1 / STATES)
    move = np.full((STATES, STATES), 0.1 / (STATES - 1)) + np.eye(STATES) * (0.9 - 0.1 / (STATES - 1))
    emit = share * np.exp(random.normal(0, 0.5, (STATES, len(share))))
    return start, move, emit / emit.sum(1, keepdims=True)


def _probabilities(counts: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, move and class probabilities by the expected counts of all texts."""
    start, move, emit = counts[:, 0] + 1, counts[:, 1 : 1 + STATES] + 1, counts[:, 1 + STATES :] + 20 * share
    return start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(1, keepdims=True)


def _train(train: DataFrame, classes: _Classes, share: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, move and class probabilities.  ``share``: each class's part of all tokens."""

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            hashes, endings, sizes = _tokens(piece["text"])
            found = classes.of(classes.rank(hashes), endings).astype(np.uint16)
            ends = np.concatenate(([0], 2 * np.cumsum(sizes))).astype(np.int32)
            texts = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(found)])
            yield pa.record_batch([texts], ["classes"])

    texts = train.select("text").mapInArrow(classify, "classes binary").checkpoint()
    start, move, emit = _first_guess(share)
    for _ in range(PASSES):

        def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            total = np.zeros((STATES, 1 + STATES + len(share)))
            for piece in slices(batches, "classes"):
                found = np.frombuffer(b"".join(piece["classes"].to_pylist()), np.uint16)
                total += _expected_counts(found, pc.binary_length(piece["classes"]).to_numpy() // 2, start, move, emit)
            return total

        counts = array_sum(texts, count, (STATES, 1 + STATES + len(share)))
        start, move, emit = _probabilities(counts, share)
    return start, move, emit


def _log_likelihood(classes: np.ndarray, sizes: np.ndarray, start: np.ndarray, move: np.ndarray, emit: np.ndarray) -> np.ndarray:
    """log10 probability of each text's classes.  Texts advance together, longest
    first, so that those that have ended drop off the end."""
    order = np.argsort(-sizes, kind="stable")
    first = (np.cumsum(sizes) - sizes)[order]
    length = sizes[order]
    total = np.zeros(len(sizes))
    by_class = np.ascontiguousarray(emit.T)
    state = np.broadcast_to(start, (len(sizes), STATES))
    running = len(length) - np.searchsorted(length[::-1], np.arange(length.max(initial=0)), "right")
    for t, n in enumerate(running):
        now = (state[:n] @ move if t else state[:n]) * by_class[classes[first[:n] + t]]
        scale = now.sum(1)
        total[:n] += np.log10(scale)
        state = now / scale[:, None]
    out = np.empty(len(sizes))
    out[order] = total
    return out


def score_texts(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", folds: int = 10) -> DataFrame:
    """One row per document: id, held_out, n_tokens, n_known, train_tokens,
    base_score and score.

    The model learns from documents whose id's CRC-32 (of the id as text) is not
    divisible by ``folds``; the others are held out.  A null id counts as held out.
    Tokens are words, A-Z lower-cased, and one end; n_known of them occur in the
    train_tokens training tokens.  base_score is the log10 probability by word
    frequency alone, score that by the model.  Null and empty texts are one end.
    """
    held_out = F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == 0, F.lit(True))
    docs = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), held_out.alias("held_out"))
    docs = docs.withColumn("row", F.xxhash64("id", "text"))
    train = docs.where(~F.col("held_out"))

    words = _word_counts(train).checkpoint()
    endings = words.groupBy("ending").agg(F.sum("times"), F.count("*")).collect()  # at most ENDINGS rows
    most = words.orderBy(F.desc("times"), "word").limit(COUNTED).toArrow()
    top = _Classes(most["word"].to_numpy().view(np.uint64), most["times"].to_numpy())
    own = min(OWN_CLASS, len(top.words))
    tokens, different = np.zeros(ENDINGS + OWN_CLASS), np.zeros(ENDINGS + OWN_CLASS)
    for ending, times, count in endings:
        tokens[ending], different[ending] = times, count
    n_train, vocabulary = int(tokens.sum()), int(different.sum())
    np.subtract.at(tokens, most["ending"].to_numpy()[:own], top.times[:own])
    np.subtract.at(different, most["ending"].to_numpy()[:own], 1)
    tokens[ENDINGS : ENDINGS + own], different[ENDINGS : ENDINGS + own] = top.times[:own], 1
    share = (tokens + EXTRA) / (tokens + EXTRA).sum()
    start, move, emit = _train(train, top, share)
    in_class = np.log10(tokens + EXTRA * (different + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for piece in slices(iter([batch]), "text"):
                hashes, endings, sizes = _tokens(piece["text"])
                rank = top.rank(hashes)
                classes = top.of(rank, endings)
                owner = np.repeat(np.arange(len(sizes)), sizes)
                known = rank >= 0
                worth = np.bincount(owner[known], np.log10(top.times[rank[known]] + EXTRA), minlength=len(sizes))
                parts.append((classes.astype(np.int32), sizes, worth, np.bincount(owner, known), np.bincount(owner, in_class[classes])))
            if parts:
                classes, sizes, worth, known, norm = map(np.concatenate, zip(*parts))
                model = _log_likelihood(classes, sizes, start, move, emit) - norm
                yield pa.record_batch([batch["id"], batch["held_out"], batch["row"], *map(pa.array, (sizes.astype(np.int64), known.astype(np.int64), worth, model))], ["id", "held_out", "row", "n_tokens", "n_counted", "worth", "model"])

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            hashes, _, sizes = _tokens(piece["text"])
            use = top.rank(hashes) < 0
            word, row = signed(hashes[use]), np.repeat(piece["row"].to_numpy(), sizes)[use]
            yield pa.record_batch([word, row], ["word", "row"])

    id_type = documents.schema[id_col].dataType.simpleString()
    scored = docs.mapInArrow(score, f"id {id_type}, held_out boolean, row long, n_tokens long, n_counted long, worth double, model double")
    found = docs.select("row", "text").mapInArrow(rare, "word long, row long").join(words, "word")
    found = found.groupBy("row").agg(F.count("*").alias("n_found"), F.sum(F.log10(F.col("times") + EXTRA)).alias("found"))
    # Equal rows have found their words together.
    scored = scored.withColumn("copies", F.count("*").over(Window.partitionBy("row")))
    result = scored.join(found, "row", "left").na.fill(0, ["n_found", "found"])
    result = result.withColumn("n_found", F.floor(F.col("n_found") / F.col("copies"))).withColumn("found", F.col("found") / F.col("copies"))
    known = F.col("n_counted") + F.col("n_found")
    all_words = F.col("worth") + F.col("found") + (F.col("n_tokens") - known) * float(np.log10(EXTRA))
    return result.select(
        F.col("id").alias(id_col),
        "held_out",
        "n_tokens",
        known.alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        (all_words - F.col("n_tokens") * float(np.log10(n_train + EXTRA * (vocabulary + 1)))).alias("base_score"),
        (all_words + F.col("model")).alias("score"),
    )
