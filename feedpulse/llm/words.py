"""Words, word hashes and word windows of a column of texts, computed for whole
Arrow batches at once.

A word is a run of characters other than space and the control characters tab
to carriage return.  Those separators are single bytes in UTF-8, so texts are
cut at the byte level and never decoded.  Every word gets a 64-bit hash, and
every run of consecutive words gets one combined from the hashes of its words,
so a word or a phrase has the same hash in every document and every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked through in slices of about so many bytes (or one text, if
#: it is longer), which bounds the memory of a task.
SLICE_BYTES = 1 << 20
#: The same for work that needs many numbers per word: its arrays then stay within a
#: few megabytes, which a worker keeps once it has had them.
SMALL_SLICE_BYTES = 1 << 17

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_AS_IS = np.arange(256, dtype=np.uint8)
_LOWER = _AS_IS.copy()
_LOWER[ord("A") : ord("Z") + 1] += 32
BYTE_VALUES = np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64, endpoint=False)
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95


@lru_cache(maxsize=8)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def powers(base: int, n: int) -> np.ndarray:
    """The first n powers of base modulo 2**64."""
    return _powers(base, 1 << max(n, 1).bit_length())[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hashes of values[start:end] for many spans: differences of one running
    sum of value * base**position, shifted back to position 0."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(base, len(values)), out=total[1:])
    back = powers(pow(base, -1, 1 << 64), len(values) + 1)
    return mix((total[ends] - total[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of spans of byte values."""
    return _spans(values, starts, ends, _BYTE_BASE)


@dataclass
class Words:
    """The words of some texts: their bytes, bounds and hashes, in text order;
    the words of text i are those from first[i] up to first[i + 1], its bytes
    those from offsets[i] up to offsets[i + 1]."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def windows(self, size: int, base: int = _WORD_BASE) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words within one text."""
        per_text = np.maximum(self.counts - size + 1, 0)
        at = ranges(self.first[:-1], per_text)
        return at, _spans(self.hashes, at, at + size, base)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The integers of many ranges (start, start + 1, ...) one after another."""
    total = int(counts.sum())
    shift = np.repeat(starts - np.concatenate(([0], np.cumsum(counts)[:-1])), counts)
    return np.arange(total) + shift.astype(np.int64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts in them."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def find_words(texts: pa.Array, lower: bool = False) -> Words:
    """The words of every text (none for null), with A-Z lower-cased on request."""
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = ~_SEPARATOR[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[0] = edge[-1] = True
    edge[offsets] = True
    apart = np.concatenate(([False], inside))
    starts = np.flatnonzero(inside & (~apart[:-1] | edge[:-1]))
    ends = np.flatnonzero(inside & (~np.concatenate((inside[1:], [False])) | edge[1:])) + 1
    hashes = _spans(BYTE_VALUES[data], starts, ends, _BYTE_BASE)
    return Words(data, offsets, starts, ends, hashes, np.searchsorted(starts, offsets))


def slices(batches: Iterator[pa.RecordBatch], text_col: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into pieces holding about ``size`` bytes of text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[text_col]), 0).to_numpy(zero_copy_only=False)
        piece = (np.cumsum(sizes, dtype=np.int64) - sizes) // size
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1), len(sizes)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def signed(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values as Spark's bigint, bit for bit."""
    return values.view(np.int64)


def lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """A list column whose row i holds the next counts[i] values."""
    offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
