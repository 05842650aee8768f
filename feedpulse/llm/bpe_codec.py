"""Encoding texts to BPE token ids and decoding them, for tokenizers that drop
white space and so treat every word by itself, and that have no decoder, so that
ids decode to their vocabulary strings joined by spaces.

The corpus's most frequent words are encoded once and compiled into a lexicon
with their ids, which every task maps into memory.  Words outside it are merged
by the tokenizer.  Both ways give the tokenizer's own ids.  Nothing else is kept
from one slice of texts to the next, so a task's memory doesn't grow.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.frequent import most_frequent
from feedpulse.llm.lexicon import LONGEST, Lexicon, compile_words
from feedpulse.llm.tokenizers import read_tokenizer, tokenizer
from feedpulse.llm.words import find_words, lists, slices

#: Words in the lexicon at most, which bounds what is collected and sent out.
LEXICON_WORDS = 200_000
#: Different words that a task counts before it hands the counts on.
COUNTED = 1 << 17
#: Words given to the tokenizer at a time.
ENCODED = 1 << 13
#: Bytes of text worked through at a time.
SLICE_BYTES = 1 << 18


def _different_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The different words of some texts, which of them each text is made of, one after
    another, and the number of words of each text."""
    found = find_words(texts)
    _, at, which = np.unique(found.hashes, return_index=True, return_inverse=True)
    data = found.data.tobytes()
    return [data[a:b].decode() for a, b in zip(found.starts[at].tolist(), found.ends[at].tolist())], which, found.counts


def frequent_words(docs: DataFrame, most: int = LEXICON_WORDS) -> list[str]:
    """The words that occur most often in all texts, ``most`` at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = pa.table({"word": pa.array([], pa.string()), "n": pa.array([], pa.int64())})
        for piece in slices(batches, "text", SLICE_BYTES):
            words, which, _ = _different_words(piece["text"])
            fits = [len(w.encode()) <= LONGEST and "\0" not in w for w in words]
            new = pa.table({"word": pa.array(words, pa.string()), "n": np.bincount(which, minlength=len(words))}).filter(pa.array(fits, pa.bool_()))
            seen = pa.concat_tables([seen, new]).group_by("word", use_threads=False).aggregate([("n", "sum")]).rename_columns(["word", "n"])
            if len(seen) > COUNTED:
                yield from seen.to_batches()
                seen = seen.slice(0, 0)
        yield from seen.to_batches()

    counts = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    return most_frequent(counts, "n", most)[0].select("word").toArrow()["word"].to_pylist()


@lru_cache(maxsize=1)
def _names(definition: str) -> tuple[pa.Array, pa.Array]:
    """Every id as text, and its vocabulary string."""
    ids = range(tokenizer(definition).get_vocab_size())
    return pa.array(map(str, ids), pa.string()), pa.array([tokenizer(definition).id_to_token(i) or "" for i in ids], pa.string())


def encode_words(definition: str, words: list[str]) -> pa.RecordBatch:
    """Number of ids (n), the ids, and what they decode to (decoded), for each word."""
    parts = []
    # What the tokenizer returns takes a kilobyte a word, so only few are held at a time.
    for at in range(0, max(len(words), 1), ENCODED):
        found = [e.ids for e in tokenizer(definition).encode_batch_fast(words[at : at + ENCODED], add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        ids = pa.array(np.fromiter(chain.from_iterable(found), np.int64, sizes.sum()))
        texts = [pc.binary_join(lists(names.take(ids), sizes), " ") for names in _names(definition)]
        parts.append(pa.record_batch([pa.array(sizes), *texts], ["n", "ids", "decoded"]))
    return pa.concat_batches(parts)


#: A text whose words other tokenizers don't treat by themselves.
_SAMPLE = "It's  12345 words,\n\n and unbelievably more "


def _check_words(definition: str) -> None:
    """Raises an error for a tokenizer that doesn't treat every word by itself."""
    made = tokenizer(definition)
    whole = made.encode(_SAMPLE, add_special_tokens=False)
    apart = [i for word in _SAMPLE.split() for i in made.encode(word, add_special_tokens=False).ids]
    if whole.ids != apart or made.decode(whole.ids, skip_special_tokens=False) != " ".join(whole.tokens):
        raise ValueError("this tokenizer doesn't treat every word by itself")


def encode_and_decode(
    documents: DataFrame, tokenizer_file: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row (id, row, n_tokens, ids, decoded) per document: the token ids of its
    text joined by spaces, and the text that they decode to.  ``row`` is a hash of
    id and text by which to join the documents.

    No special tokens are added; their strings inside a text become these tokens.
    Null and empty texts give no ids and an empty text.  The file defaults to
    word_bpe_49k.json in the folder that TOKENIZER_DIR names; one that doesn't treat
    every word by itself is an error."""
    definition = read_tokenizer(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    _check_words(definition)
    docs = documents.select(F.col(id_col).alias("id"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("row"), F.col(text_col).alias("text"))

    words = sorted(frequent_words(docs), key=str.encode)
    compiled = compile_words([w.encode() for w in words], encode_words(definition, words))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(compiled)
        for piece in slices(batches, "text", SLICE_BYTES):
            words, which, counts = _different_words(piece["text"])
            numbers = lexicon.numbers(words)
            unseen = np.flatnonzero(numbers < 0)
            numbers[unseen] = len(lexicon.outputs) + np.arange(len(unseen))
            outputs = [lexicon.outputs, encode_words(definition, [words[i] for i in unseen])]
            n, ids, decoded = (pa.concat_arrays([batch[c] for batch in outputs]).take(pa.array(numbers)) for c in ("n", "ids", "decoded"))

            # Words of which the tokenizer leaves nothing leave no gap either.
            sizes = n.to_numpy()[which]
            text = np.repeat(np.arange(len(counts)), counts)
            used = pa.array(which[sizes > 0])
            parts = np.bincount(text[sizes > 0], minlength=len(counts))
            joined = [pc.binary_join(lists(column.take(used), parts), " ") for column in (ids, decoded)]
            totals = np.bincount(text, sizes, len(counts)).astype(np.int64)
            yield pa.record_batch([piece["id"], piece["row"], pa.array(totals), *joined], [id_col, "row", "n_tokens", "ids", "decoded"])

    id_type = documents.schema[id_col].dataType.simpleString()
    return docs.mapInArrow(code, f"`{id_col}` {id_type}, row long, n_tokens long, ids string, decoded string")
