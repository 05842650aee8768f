"""Removal of passages that occur more than once in a corpus.

A passage counts from ``window_words`` words on.  Hashing every run of that many
words of every text would send one row per word through a shuffle.  Instead only
short runs ("anchors") are hashed, and only at positions whose remainder is in a
difference cover: a small set of remainders such that, however two equal
passages are placed in their texts, some anchor lies at the same place within
both.  Where an anchor occurs twice, the full windows around it are hashed, and
those found twice are repeated passages.  Texts without a repeated anchor are
not looked at again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.llm.keys import with_keys
from feedpulse.llm.words import find_words, mix, ranges, signed, slices, text_bytes

#: Difference covers by period: every number below the period is a difference of
#: two members, modulo the period.
COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 6, 8, 18),
    31: (0, 1, 3, 8, 12, 18),
}
_FOUND = "key long, check int, times int, row long, at int"


def cover_for(window_words: int) -> tuple[int, tuple[int, ...]]:
    """Period and cover for a window: the longest period that leaves anchors of
    at least two fifths of the window."""
    period = max(p for p in COVERS if p == 1 or p <= 0.6 * window_words)
    return period, COVERS[period]


def _occurrences(rows: np.ndarray, at: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    """One row per occurrence of a hash.  Hashes that this slice holds several
    times are already known to repeat: one occurrence goes out under the hash to
    tell the other tasks, the rest under keys of their own, so that a passage
    found everywhere doesn't send all its occurrences to one task."""
    _, first, times = np.unique(hashes, return_index=True, return_counts=True)
    count = np.full(len(hashes), 2, np.int32)
    count[first] = np.minimum(times, 2)
    own = np.ones(len(hashes), bool)
    own[first] = False
    key = np.where(own, mix(hashes + rows.view(np.uint64) * np.uint64(31) + at.astype(np.uint64)), hashes)
    check = (mix(hashes * np.uint64(0x9FB21C651E98DF25)) >> np.uint64(33)).astype(np.int32)
    return pa.record_batch([signed(key), check, count, rows, at.astype(np.int32)], ["key", "check", "times", "row", "at"])


def _repeated(found: DataFrame) -> DataFrame:
    """The occurrences (row, at) whose hash occurs at least twice."""
    times = F.sum("times").over(Window.partitionBy("key", "check"))
    return found.withColumn("times", times).where("times > 1").select("row", "at")


def without_repeats(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", window_words: int = 50
) -> DataFrame:
    """One row (id, n_words, n_removed, text) per document: the text without the
    words of passages that also start somewhere else, in any document or in the
    same one; kept words are joined by one space.

    A word is removed when a run of ``window_words`` consecutive words holding it
    occurs at least twice in the input.  Comparison is exact as to case and
    punctuation.  Texts shorter than a window keep all words; null, empty and
    blank texts give an empty text.  Repeated rows are copies of each other and
    lose all windows.  Other columns are not read.
    """
    docs = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # Equal texts are handled as one, known to be repeated.
    docs = docs.withColumn("row", F.xxhash64("text"))
    same = docs.groupBy("row").agg(F.count("*").alias("copies"), F.min(F.xxhash64("id", "text")).alias("one")).checkpoint()
    single = with_keys(docs.withColumn("one", F.xxhash64("id", "text")), same.select("one"), "one")
    period, cover = cover_for(window_words)
    anchor = window_words - period + 1
    at_cover = np.isin(np.arange(period), cover)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            words = find_words(piece["text"])
            start, hashes = words.windows(anchor)
            owner = np.repeat(np.arange(len(piece)), np.maximum(words.counts - anchor + 1, 0))
            at = start - words.first[owner]
            # A text of fewer words than a window has no passage to lose.
            use = at_cover[at % period] & (words.counts[owner] >= window_words)
            yield _occurrences(piece["row"].to_numpy()[owner[use]], at[use], hashes[use])

    hits = _repeated(single.select("row", "text").mapInArrow(anchors, _FOUND))
    hits = hits.groupBy("row").agg(F.collect_set("at").alias("hits")).checkpoint()

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            words = find_words(piece["text"])
            start, hashes = words.windows(window_words)
            per_text = np.maximum(words.counts - window_words + 1, 0)
            begin = np.concatenate(([0], np.cumsum(per_text)))
            hit = piece["hits"]
            owner = np.repeat(np.arange(len(piece)), np.diff(hit.offsets.to_numpy()))
            at = hit.flatten().to_numpy().astype(np.int64)
            low = np.clip(at - period + 1, 0, per_text[owner])
            high = np.clip(at + 1, 0, per_text[owner])
            near = np.zeros(len(start) + 1, np.int64)
            np.add.at(near, begin[owner] + low, 1)
            np.add.at(near, begin[owner] + high, -1)
            use = np.flatnonzero(np.cumsum(near[:-1]) > 0)
            of = np.searchsorted(begin, use, "right") - 1
            yield _occurrences(piece["row"].to_numpy()[of], use - begin[of], hashes[use])

    around = with_keys(single.select("row", "text"), hits.select("row"), "row").join(hits, "row")
    starts = _repeated(around.mapInArrow(windows, _FOUND)).groupBy("row").agg(F.collect_set("at").alias("starts"))
    copied = same.where("copies > 1").select("row", F.lit(True).alias("copied"))
    marks = starts.join(copied, "row", "full").checkpoint()

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            data, offsets = text_bytes(piece["text"])
            data = data.tobytes()
            texts, counts, removed = [], [], []
            marked = piece.schema.get_field_index("starts") >= 0
            for i, (a, b) in enumerate(zip(offsets, offsets[1:])):
                words = data[a:b].split()
                counts.append(len(words))
                if marked and len(words) >= window_words:
                    gone = np.zeros(len(words) + 1, np.int64)
                    at = np.arange(len(words) - window_words + 1) if piece["copied"][i].as_py() else piece["starts"][i].values.to_numpy()
                    gone[at] += 1
                    gone[at + window_words] -= 1
                    words = [w for w, covered in zip(words, np.cumsum(gone)) if not covered]
                removed.append(counts[-1] - len(words))
                texts.append(b" ".join(words))
            columns = [piece["id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())]
            yield pa.record_batch(columns, [id_col, "n_words", "n_removed", "text"])

    schema = f"`{id_col}` {documents.schema[id_col].dataType.simpleString()}, n_words long, n_removed long, text string"
    touched = with_keys(docs, marks.select("row"), "row").join(marks, "row").select("id", "text", "starts", "copied")
    clean = with_keys(docs, marks.select("row"), "row", "left_anti").select("id", "text")
    return touched.mapInArrow(keep, schema).union(clean.mapInArrow(keep, schema))
