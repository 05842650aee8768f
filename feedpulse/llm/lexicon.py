"""A lexicon as a minimal acyclic automaton that is read in place from a file.

Words share their beginnings and their endings.  Each arc carries how many words
come before it at its state, so that a walk through the automaton also gives the
word's number in sorted order, under which its output is kept in the same file.
"""

from __future__ import annotations

import io
import tempfile

import numpy as np
import pyarrow as pa

#: Longest word in bytes.
LONGEST = 40


def compile_words(words: list[bytes], outputs: pa.RecordBatch | None = None) -> bytes:
    """The automaton of the sorted, distinct words, followed by their outputs, a row for
    each.  The automaton has per arc, in order, its state
    and byte (as one number), its target and its count of earlier words; states
    that end a word have an arc for byte 0."""
    known: dict[tuple, int] = {}
    sizes: list[int] = []
    arcs: list[tuple] = []

    def settle(state: dict) -> int:
        """The number of the state equal to this one, whose targets are settled."""
        key = tuple(state.items())
        if key not in known:
            known[key] = len(arcs)
            arcs.append(key)
            sizes.append(sum(1 if byte == 0 else sizes[target] for byte, target in key))
        return known[key]

    path: list[dict] = [{}]
    last = b""
    for word in [*words, b""]:
        same = 0
        while same < min(len(word), len(last)) and word[same] == last[same]:
            same += 1
        for depth in range(len(last), same, -1):
            path[depth - 1][last[depth - 1]] = settle(path.pop())
        for _ in word[same:]:
            path.append({})
        if word:
            path[-1][0] = 0
        last = word
    root = settle(path[0])
    rows = []
    for state, key in enumerate(arcs):
        before = 0
        for byte, target in key:
            rows.append((state * 256 + byte, target, before))
            before += 1 if byte == 0 else sizes[target]
    out = io.BytesIO()
    np.save(out, np.array([(root, 0, 0), *rows], np.int64).T)
    if outputs is not None:
        with pa.ipc.new_stream(out, outputs.schema) as stream:
            stream.write_batch(outputs)
    return out.getvalue()


class Lexicon:
    """A compiled lexicon, mapped into memory from a file of the task's own that
    the system removes with it."""

    def __init__(self, compiled: bytes):
        self._file = tempfile.NamedTemporaryFile()
        self._file.write(compiled)
        self._file.flush()
        table = np.load(self._file.name, mmap_mode="r")
        mapped = pa.memory_map(self._file.name)
        mapped.seek(table.offset + table.nbytes)
        #: The words' outputs by number, read in place.
        self.outputs = pa.ipc.open_stream(mapped).read_next_batch() if mapped.tell() < mapped.size() else None
        self._root = int(table[0, 0])
        self._arcs, self._targets, self._before = table[:, 1:]

    def numbers(self, words: list[str]) -> np.ndarray:
        """Each word's number in sorted order, or -1 where it is not in the lexicon."""
        raw = [w.encode() for w in words]
        fits = np.array([len(w) <= LONGEST and b"\0" not in w for w in raw], bool)
        letters = np.array([w if ok else b"" for w, ok in zip(raw, fits)], f"S{LONGEST + 1}")
        letters = letters.view(np.uint8).reshape(len(raw), LONGEST + 1)
        state = np.full(len(raw), self._root)
        number = np.zeros(len(raw), np.int64)
        found = np.full(len(raw), -1)
        alive = np.flatnonzero(fits)
        for column in range(LONGEST + 1):
            if not len(alive) or not len(self._arcs):
                break
            wanted = state[alive] * 256 + letters[alive, column]
            at = np.minimum(np.searchsorted(self._arcs, wanted), len(self._arcs) - 1)
            hit = self._arcs[at] == wanted
            alive, at = alive[hit], at[hit]
            number[alive] += self._before[at]
            state[alive] = self._targets[at]
            ended = letters[alive, column] == 0
            found[alive[ended]] = number[alive[ended]]
            alive = alive[~ended]
        return found
