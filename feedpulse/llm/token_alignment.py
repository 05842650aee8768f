"""Aligning the tokens that two tokenizers make of the same texts.

Tokens of both are laid over the bytes of a text.  Where a token of each ends at the
same byte, the text is cut, and the tokens between two cuts form a group: they stand
for the same bytes.  Every token of a group is linked with every token of the other
tokenizer in it.  How many documents link two ids, over the whole corpus, tells which
id of one vocabulary corresponds best to one of the other.

Neither tokenizer joins what lies on both sides of the gap before a word, so texts are
cut there and every different piece is aligned once per task, whatever its number of
occurrences.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedpulse.llm.frequent import most_frequent
from feedpulse.llm.keys import with_numbers
from feedpulse.llm.tokenizers import read_tokenizer
from feedpulse.llm.words import BYTE_VALUES, lists, ranges, slices, span_hashes, text_bytes

#: Pairs of ids sent to all tasks; counts of rarer ones are joined.
SENT_PAIRS = 1_000_000
#: Pieces that a task remembers, and their bytes, before it starts afresh.
REMEMBERED, REMEMBERED_BYTES = 600_000, 1 << 26
#: Pairs that a task counts before it hands the counts on.
COUNTED = 1 << 20
#: A pair of ids is one number, first * _PAIR + second, so that one more number for the
#: text still fits beside it.
_PAIR = 1 << 20

_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E), *range(0x1C, 0x20)]] = True
# The last two bytes of white space beyond ASCII in UTF-8, and of few letters.
_BEFORE_LAST, _LAST = np.zeros(256, bool), np.zeros(256, bool)
_BEFORE_LAST[[0xC2, 0x80, 0x81, 0x9A]] = True
_LAST[[*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = True


def _bytes_by_letter() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable
    characters for themselves, the other bytes in order from code point 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@dataclass
class Aligned:
    """What is known of some pieces of text: for each its numbers of tokens of either
    tokenizer, of groups and of links, and whether the tokens don't spell it; how many
    different pairs of ids it links, these pairs, and how often it links them; and its
    groups written out."""

    numbers: np.ndarray
    sizes: np.ndarray
    pairs: np.ndarray
    times: np.ndarray
    written: pa.Array

    def take(self, rows: np.ndarray) -> Aligned:
        at = self.links_of(rows)
        return Aligned(self.numbers[rows], self.sizes[rows], self.pairs[at], self.times[at], self.written.take(pa.array(rows)))

    def links_of(self, rows: np.ndarray) -> np.ndarray:
        """Where the pairs of these pieces are, one piece after another."""
        return ranges((np.cumsum(self.sizes) - self.sizes)[rows], self.sizes[rows])


def _together(parts: list[Aligned]) -> Aligned:
    arrays = [np.concatenate([getattr(p, name) for p in parts]) for name in ("numbers", "sizes", "pairs", "times")]
    return Aligned(*arrays, pa.concat_arrays([p.written for p in parts]))


def _unaligned(count: int) -> Aligned:
    none = np.empty(0, np.int64)
    return Aligned(np.tile([0, 0, 0, 0, 1], (count, 1)), np.zeros(count, np.int64), none, none, pa.array([""] * count, pa.string()))


class Aligner:
    """Two tokenizers and the bytes of all their tokens."""

    def __init__(self, first: str, second: bytes):
        self.first = Tokenizer.from_str(first)
        self.first.no_truncation()
        self.first.no_padding()
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=second)
        letters = _bytes_by_letter()
        names = [self.first.id_to_token(i) or "" for i in range(self.first.get_vocab_size())]
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.first_bytes = [bytes(letters[c] for c in name) if set(name) <= letters.keys() else name.encode() for name in names]
        self.second_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.lengths = [np.array(list(map(len, tokens)), np.int64) for tokens in (self.first_bytes, self.second_bytes)]
        if max(len(names), len(pieces)) > _PAIR:
            raise ValueError(f"a tokenizer has more than {_PAIR} tokens")
        self.ids = pa.array([str(i) for i in range(max(len(names), len(pieces)))])
        made = json.loads(first)
        #: Whether neither tokenizer has tokens that reach over the gap before a word.
        self.cuts_at_gaps = (
            made["normalizer"] is None
            and made["pre_tokenizer"]["type"] == "ByteLevel"
            and made["pre_tokenizer"].get("use_regex", True)
            and not any("▁" in piece.lstrip("▁") for piece in pieces)
        )

    def align(self, texts: list[str]) -> Aligned:
        """The alignment of each text; all start with a space."""
        if not texts:
            return _unaligned(0)
        # One long text is encoded faster than its pieces, which may follow each other
        # where none ends with a space.
        runs: list[list[str]] = [[]]
        for text in texts:
            runs[-1].append(text)
            if text[-1].isspace():
                runs.append([])
        encoded = self.first.encode_batch_fast(["".join(run) for run in runs], add_special_tokens=False)
        a = [i for e in encoded for i in e.ids]
        b = list(chain.from_iterable(self.second.encode([text[1:] for text in texts], num_threads=1)))
        raw = [text.encode() for text in texts]
        if not b"".join(map(self.first_bytes.__getitem__, a)) == b"".join(raw) == b"".join(map(self.second_bytes.__getitem__, b)):
            if len(texts) == 1:
                return _unaligned(1)
            half = len(texts) // 2
            return _together([self.align(texts[:half]), self.align(texts[half:])])
        return self._groups(np.cumsum(list(map(len, raw))), np.array(a, np.int64), np.array(b, np.int64))

    def _groups(self, ends: np.ndarray, a: np.ndarray, b: np.ndarray) -> Aligned:
        """Cuts the ids of texts that end at ``ends`` where tokens of both end."""
        ends_a, ends_b = (np.cumsum(size[ids]) for size, ids in zip(self.lengths, (a, b)))
        cuts, *last = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
        sizes_a, sizes_b = (np.diff(at, prepend=-1) for at in last)
        owner = np.searchsorted(ends, cuts)
        total = lambda values: np.bincount(owner, values, len(ends)).astype(np.int64)
        groups = total(np.ones(len(cuts)))
        numbers = np.column_stack((total(sizes_a), total(sizes_b), groups, total(sizes_a * sizes_b), np.zeros_like(groups)))

        group_a, a_ids, times_a = _counted(a, sizes_a)
        group_b, b_ids, times_b = _counted(b, sizes_b)
        partners = np.bincount(group_b, minlength=len(cuts))
        left = np.repeat(np.arange(len(group_a)), partners[group_a])
        right = ranges((np.cumsum(partners) - partners)[group_a], partners[group_a])
        text, pairs, times = _per_text(owner[group_a[left]], a_ids[left] * _PAIR + b_ids[right], times_a[left] * times_b[right])

        sides = [pc.binary_join(lists(self.ids.take(pa.array(ids)), sizes), ",") for ids, sizes in ((a, sizes_a), (b, sizes_b))]
        written = pc.binary_join(lists(pc.binary_join_element_wise(*sides, "|"), groups), ";")
        return Aligned(numbers, np.bincount(text, minlength=len(ends)), pairs, times, written)


def _counted(ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different ids of every group: the group, the id, and how often it occurs."""
    keys, times = np.unique(np.repeat(np.arange(len(sizes)), sizes) * _PAIR + ids, return_counts=True)
    return keys // _PAIR, keys % _PAIR, times


def _per_text(text: np.ndarray, values: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every text's different values, with their times added up, in order of texts."""
    span = int(values.max(initial=0)) + 1
    keys, at = np.unique(text * span + values, return_inverse=True)
    text, values = np.divmod(keys, span)
    return text, values, np.bincount(at, times, len(keys)).astype(np.int64)


class Pieces:
    """Texts as runs of pieces, each aligned once while it is remembered."""

    def __init__(self, aligner: Aligner):
        self._aligner = aligner
        self.known = _unaligned(0)
        # Hashes in order, the piece that each belongs to, and how often it was met.
        self._hashes, self._rows, self._met = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The pieces that the texts are made of, one after another, as rows of
        ``known``, and the number of pieces of each text."""
        if len(self._rows) > REMEMBERED or self.known.written.nbytes > REMEMBERED_BYTES:
            self._forget()
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        # Both tokenizers see a space before the text; an empty text has no pieces.
        none, space = (pa.scalar(s, pa.large_string()) for s in ("", " "))
        data, offsets = text_bytes(pc.if_else(pc.equal(texts, none), none, pc.binary_join_element_wise(none, texts, space)))
        before = np.concatenate(([0], data[:-1])) if len(data) else data
        gap = (data == 0x20) & ~_SPACES[before]
        gap[2:] &= ~(_BEFORE_LAST[data[:-2]] & _LAST[data[1:-1]])
        if not self._aligner.cuts_at_gaps:
            gap[:] = False
        filled = np.diff(offsets) > 0
        # A space at the end would be a piece without a word, which has no tokens alone.
        gap[offsets[1:][filled] - 1] = False
        gap[offsets[:-1][filled]] = True
        starts = np.flatnonzero(gap)
        ends = np.concatenate((starts[1:], [len(data)])).astype(np.int64)
        hashes, at, which, times = np.unique(span_hashes(BYTE_VALUES[data], starts, ends), return_index=True, return_inverse=True, return_counts=True)
        self._learn(hashes, data.tobytes(), starts[at], ends[at])
        rows = self._rows[np.searchsorted(self._hashes, hashes)]
        self._met[rows] += times
        return rows[which], np.diff(np.searchsorted(starts, offsets))

    def _learn(self, hashes: np.ndarray, data: bytes, starts: np.ndarray, ends: np.ndarray) -> None:
        place = np.searchsorted(self._hashes, hashes)
        new = np.ones(len(hashes), bool)
        inside = place < len(self._hashes)
        new[inside] = self._hashes[place[inside]] != hashes[inside]
        texts = [data[a:b].decode() for a, b in zip(starts[new].tolist(), ends[new].tolist())]
        self._hashes = np.insert(self._hashes, place[new], hashes[new])
        self._rows = np.insert(self._rows, place[new], len(self._met) + np.arange(len(texts)))
        self._met = np.concatenate((self._met, np.zeros(len(texts), np.int64)))
        self.known = _together([self.known, self._aligner.align(texts)])

    def _forget(self) -> None:
        """Keeps a part of the pieces, those met most often."""
        keep = np.sort(np.argsort(-self._met, kind="stable")[: REMEMBERED // 2])
        keep = keep[np.cumsum(pc.binary_length(self.known.written).to_numpy()[keep]) < REMEMBERED_BYTES // 2]
        now = np.full(len(self._met), -1)
        now[keep] = np.arange(len(keep))
        self.known, self._met = self.known.take(keep), self._met[keep] // 2
        left = now[self._rows] >= 0
        self._hashes, self._rows = self._hashes[left], now[self._rows[left]]


@lru_cache(maxsize=1)
def _pieces(first: str, second: bytes) -> Pieces:
    """Kept by a worker for its next tasks."""
    return Pieces(Aligner(first, second))


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of the next counts[i] values (or rows) for every i."""
    total = np.concatenate((np.zeros((1, *values.shape[1:]), np.int64), np.cumsum(values, axis=0)))
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


def _links(known: Aligned, rows: np.ndarray, counts: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every text's different pairs among the ``wanted`` of the known ones: the text's
    number, the pair, and how often the text links it.  Texts with a piece that isn't
    spelled have none."""
    fits = _sums(known.numbers[rows, 4], counts) == 0
    text = np.repeat(np.arange(len(counts)), counts)
    text, rows, times = _per_text(text[fits[text]], rows[fits[text]], np.ones(fits[text].sum()))
    at, size = known.links_of(rows), known.sizes[rows]
    text, times = np.repeat(text, size)[wanted[at]], np.repeat(times, size)[wanted[at]]
    at = at[wanted[at]]
    return _per_text(text, known.pairs[at], known.times[at] * times)


def _count_pairs(docs: DataFrame, pieces: Callable[[], Pieces]) -> DataFrame:
    """(pair, n): how many texts link each pair of ids."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, numbers = np.empty(0, np.int64), np.empty(0, np.int64)
        for piece in slices(batches, "text"):
            rows, counts = pieces().read(piece["text"])
            known = pieces().known
            _, pairs, _ = _links(known, rows, counts, np.ones(len(known.pairs), bool))
            new, n = np.unique(pairs, return_counts=True)
            names, at = np.unique(np.concatenate((names, new)), return_inverse=True)
            numbers = np.bincount(at, np.concatenate((numbers, n)), len(names)).astype(np.int64)
            if len(names) > COUNTED:
                yield pa.record_batch([pa.array(names), pa.array(numbers)], ["pair", "n"])
                names, numbers = names[:0], numbers[:0]
        yield pa.record_batch([pa.array(names), pa.array(numbers)], ["pair", "n"])

    return docs.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def align_tokens(
    documents: DataFrame,
    byte_level_file: str | None = None,
    piece_file: str | None = None,
    sent_pairs: int = SENT_PAIRS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: ``groups``, the aligned groups of token ids of its text
    (``1,2|3;4|5,6``: the ids of both tokenizers, by group), the numbers n_a and n_b of
    tokens, n_groups of groups and n_links of links; ``n_best``, how many of its links
    join an id of the first vocabulary with the one it is linked with in most documents
    (all of them in a tie); and ``count_sum``, in how many documents its links occur,
    added up.

    Both tokenizers see the text after a space and take strings of special tokens for
    plain text.  Null and empty texts, and texts that the tokens of either don't spell
    byte by byte, have no tokens: zeros and an empty string.  Repeated rows count as
    documents of their own.  The files default to byte_bpe_50k.json (tokenizers) and
    piece_bpe_32k.model (sentencepiece) in the folder that TOKENIZER_DIR names.

    Counts of the ``sent_pairs`` most frequent pairs go to all tasks; those of rarer
    ones, each of few documents, are joined to these."""
    first = read_tokenizer(byte_level_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    with open(piece_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        second = file.read()
    pieces = lambda: _pieces(first, second)

    docs = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counts = _count_pairs(docs, pieces).checkpoint()
    top = counts.groupBy(F.expr(f"pair div {_PAIR}").alias("a")).agg(F.max("n").alias("top"))
    counts = counts.withColumn("a", F.expr(f"pair div {_PAIR}")).join(top, "a")
    counts = counts.select("pair", "n", (F.col("n") == F.col("top")).alias("best")).checkpoint()
    often, rare = most_frequent(counts, "n", sent_pairs)
    sent = often.orderBy("pair").toArrow()
    table = docs.sparkSession.sparkContext.broadcast([sent[c].to_numpy() for c in ("pair", "n", "best")])

    def known_counts(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each pair was sent, its number of documents, and whether it is best."""
        names, n, best = table.value
        if not len(names):
            return np.zeros(len(pairs), bool), np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
        at = np.minimum(np.searchsorted(names, pairs), len(names) - 1)
        hit = names[at] == pairs
        return hit, np.where(hit, n[at], 0), np.where(hit, best[at], False).astype(np.int64)

    # Equal rows have equal sums, so one of them stands for all.
    docs = docs.withColumn("row", F.struct(F.xxhash64("id", "text").alias("x"), F.xxhash64("text", "id").alias("y")))
    if rare is not None:
        docs = with_numbers(docs, _rare_sums(docs, rare, pieces, known_counts), "row", "left")
    else:
        docs = docs.select("*", F.lit(0).cast("long").alias("rare_best"), F.lit(0).cast("long").alias("rare_sum"))

    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            rows, counts = pieces().read(piece["text"])
            # Each different piece once, with what its links add up to.
            rows, which = np.unique(rows, return_inverse=True)
            known = pieces().known.take(rows)
            _, n, best = known_counts(known.pairs)
            numbers = np.column_stack((known.numbers, _sums(known.times * best, known.sizes), _sums(known.times * n, known.sizes)))
            totals = _sums(numbers[which], counts)
            fits = totals[:, 4] == 0
            totals = np.delete(totals, 4, axis=1)
            for column, name in ((4, "rare_best"), (5, "rare_sum")):
                totals[:, column] += pc.fill_null(piece[name], 0).to_numpy(zero_copy_only=False)
            totals *= fits[:, None]
            groups = pc.binary_join(lists(known.written.take(pa.array(which)), counts), ";")
            yield pa.record_batch([piece["id"], *map(pa.array, np.ascontiguousarray(totals.T)), pc.if_else(pa.array(fits), groups, "")], [id_col, *columns, "groups"])

    id_type = documents.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, {', '.join(c + ' long' for c in columns)}, groups string"
    return docs.select("id", "text", "rare_best", "rare_sum").mapInArrow(write, schema)


def _rare_sums(docs: DataFrame, rare: DataFrame, pieces: Callable[[], Pieces], known_counts: Callable) -> DataFrame:
    """Per row, what its pairs that were not sent add to n_best and count_sum."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            rows, counts = pieces().read(piece["text"])
            known = pieces().known
            text, pairs, times = _links(known, rows, counts, ~known_counts(known.pairs)[0])
            yield pa.record_batch([piece["row"].take(pa.array(text)), pa.array(pairs), pa.array(times)], ["row", "pair", "times"])

    found = docs.select("row", "text").mapInArrow(find, "row struct<x: long, y: long>, pair long, times long").distinct()
    sums = found.join(rare, "pair").groupBy("row")
    return sums.agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("rare_best"), F.sum(F.col("times") * F.col("n")).alias("rare_sum"))
