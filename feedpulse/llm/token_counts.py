"""Counting the tokens of texts without tokenizing most of their words.

A byte-level BPE tokenizer first cuts a text into pre-tokens and then merges the
bytes of each.  For most entries of its vocabulary it can be shown beforehand
that the string, standing alone, comes out as that one token.  Pre-tokens among
these strings count as one at a glance; only the others are merged.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.tokenizers import Memory, evenly_spaced, read_tokenizer, special_strings, tokenizer
from feedpulse.llm.words import slices

#: How byte-level BPE vocabularies of this family cut a text into pre-tokens.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: A text that other ways of cutting cut elsewhere.
_SAMPLE = "It's 12345 words,  and\n\n more: I'LL see\t(été) "


def _check_cuts(definition: str) -> None:
    """Raises an error for a tokenizer that doesn't cut texts as ``PRE_TOKENS`` does."""
    made = tokenizer(definition)
    cuts = made.pre_tokenizer.pre_tokenize_str(_SAMPLE) if made.pre_tokenizer else []
    if made.normalizer or [_SAMPLE[a:b] for _, (a, b) in cuts] != regex.findall(PRE_TOKENS, _SAMPLE):
        raise ValueError("this tokenizer cuts texts in a way that counting doesn't know")


def whole_tokens(definition: str) -> frozenset[str]:
    """The vocabulary strings that are one token when encoded alone."""
    made = tokenizer(definition)
    strings = [made.decode([i], skip_special_tokens=False) for i in range(made.get_vocab_size())]
    special = set(special_strings(definition))
    encoded = made.encode_batch(strings, add_special_tokens=False)
    return frozenset(s for i, (s, e) in enumerate(zip(strings, encoded)) if e.ids == [i] and s not in special)


@lru_cache(maxsize=1)
def _word_sizes(definition: str) -> Memory:
    """The number of tokens of every word that follows a single space, which belongs to
    the word.  Kept by a worker for its next tasks."""
    made, special = tokenizer(definition), special_strings(definition)
    starts = np.array([(made.id_to_token(i) or "").startswith("Ġ") for i in range(made.get_vocab_size())])

    def find(words: list[str]) -> list[int]:
        # One long text is encoded faster than its words, which begin where a token
        # begins with the space.
        text = "".join(" " + w for w in words)
        if not any(s in text for s in special):
            ids = np.array(made.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int64)
            first = np.flatnonzero(starts[ids])
            if len(first) == len(words):
                return np.diff(first, append=len(ids)).tolist()
        return list(map(len, made.encode_batch_fast([" " + w for w in words], add_special_tokens=False)))

    return Memory(find)


def count_tokens(
    documents: DataFrame, tokenizer_file: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row (id, n_bytes, n_tokens) per document: the UTF-8 bytes of its text
    and the tokens that the tokenizer makes of it, without added special tokens.
    Strings of special tokens inside a text count as these tokens.  Null and empty
    texts have no tokens.  The file defaults to byte_bpe_50k.json in the folder
    that TOKENIZER_DIR names; one that cuts texts in another way is an error."""
    definition = read_tokenizer(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    _check_cuts(definition)
    single = whole_tokens(definition)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, special = tokenizer(definition), special_strings(definition)
        cut = regex.compile(PRE_TOKENS).findall

        def sizes(texts: list[str]) -> list[int]:
            parts = [cut(text) for text in texts]
            merge = list({p for pieces in parts for p in pieces if p not in single})
            merged = dict(zip(merge, map(len, made.encode_batch_fast(merge, add_special_tokens=False))))
            return [sum(merged.get(p, 1) for p in pieces) for pieces in parts]

        known = _word_sizes(definition)
        for piece in slices(batches, "text"):
            texts = pc.fill_null(piece["text"], "").to_pylist()
            plain = {i: t.split(" ") for i, t in enumerate(texts) if evenly_spaced(t) and not any(s in t for s in special)}
            known.learn({w for words in plain.values() for w in words[1:]})
            totals = [sum(map(known.__getitem__, plain[i][1:])) if i in plain else 0 for i in range(len(texts))]
            first = sizes([words[0] for words in plain.values()])
            for i, n in zip(plain, first):
                totals[i] += n
            for i, text in enumerate(texts):
                if i not in plain:
                    with_special = any(s in text for s in special)
                    totals[i] = len(made.encode(text, add_special_tokens=False)) if with_special else sizes([text])[0]
            yield pa.record_batch([piece["id"], pc.fill_null(pc.binary_length(piece["text"]), 0).cast(pa.int64()), pa.array(totals, pa.int64())], [id_col, "n_bytes", "n_tokens"])

    id_type = documents.schema[id_col].dataType.simpleString()
    docs = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return docs.mapInArrow(count, f"`{id_col}` {id_type}, n_bytes long, n_tokens long")
