"""Token alignment, exact search and vector codes against brute-force versions."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from feedpulse.llm.exact_search import highest_products
from feedpulse.llm.token_alignment import _PAIR, _per_text, align_tokens
from feedpulse.llm.vector_codes import encode_vectors, learn_codebooks

NAN, INF = float("nan"), float("inf")


def aligned_plainly(texts):
    """Groups, links and counts by the definitions, text by text."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    piece = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    docs, counts = [], Counter()
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a, bytes_b = [bytes(letters[c] for c in first.id_to_token(i)) for i in a], [piece(i) for i in b]
        groups = []
        if text and b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            i = j = end_a = end_b = 0
            while i < len(a):
                group = ([], [])
                while not group[0] or end_a != end_b:
                    if end_a <= end_b:
                        group[0].append(a[i])
                        end_a, i = end_a + len(bytes_a[i]), i + 1
                    else:
                        group[1].append(b[j])
                        end_b, j = end_b + len(bytes_b[j]), j + 1
                groups.append(group)
        links = Counter((x, y) for g in groups for x in g[0] for y in g[1])
        counts.update(links.keys())
        docs.append((groups, links))
    top = defaultdict(int)
    for (x, _), n in counts.items():
        top[x] = max(top[x], n)
    return [
        (
            sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), sum(links.values()),
            sum(n for (x, y), n in links.items() if counts[x, y] == top[x]), sum(n * counts[pair] for pair, n in links.items()),
            ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups),
        )
        for groups, links in docs
    ]


#: Invented texts with unusual white space, scripts, signs and special strings.
ODD_TEXTS = [
    None, "", " ", "\n", "  two  spaces ", "tab\tand\r\nlines\n\n  indented", "no break   space  wide　 x", "déjà vu à la carte", "один два  три",
    "漢字 かな交じり文", "🙂🙂 🙂x", "▁ underscore▁", "nul\0 byte", "<|endoftext|> and <s> </s>", "a" * 300, " " * 40 + "x", "don't can't 's 12345,67 !!!???", "ﬁ ½ ①", "x\x1c y\x85 z",
]


@pytest.mark.parametrize("sent", [1_000_000, 40, 0])
def test_alignment_equals_plain_reading(spark, documents, prose, sent):
    texts = [*ODD_TEXTS, *[prose(60) for _ in range(25)], *[prose(8)] * 5]
    rows = documents(texts).repartition(3)
    found = align_tokens(rows, sent_pairs=sent).collect()
    all_texts = [r.text for r in rows.select("doc_id", "text").orderBy("doc_id").collect()]
    wanted = aligned_plainly(all_texts)
    assert [tuple(r)[1:] for r in sorted(found, key=lambda r: r.doc_id)] == wanted


def test_pairs_leave_room_for_a_million_texts():
    highest = _PAIR * _PAIR - 1
    assert (highest + 1) * 1_000_000 < 2**63
    text, pairs, times = _per_text(np.array([999_999, 0, 999_999]), np.array([highest, 5, highest]), np.array([2, 1, 3]))
    assert (text.tolist(), pairs.tolist(), times.tolist()) == ([0, 999_999], [5, highest], [1, 5])


def test_alignment_of_no_documents(spark, documents):
    assert align_tokens(documents([], odd=False)).count() == 0


@pytest.fixture(scope="module")
def vectors(spark):
    """Makes a table (vec_id, embedding, label) around the given vectors: unusable ones,
    a repeated row, a row without id, and columns named like the operators' own."""

    def make(values, odd=True):
        rows = [(i, v, i % 3 if i % 4 else None) for i, v in enumerate(values)]
        if odd:
            size = len(values[0])
            rows += [(900, None, 1), (901, [None] * size, 1), (902, [NAN] * size, None), (1000, [INF] * size, 2), (None, [0.5] * size, 2), rows[7], rows[7]]
        df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
        return df.selectExpr("*", "1 as id", "2 as code", "3 as query", "4 as score", "5 as vector").repartition(3)

    return make


@pytest.mark.parametrize("size, most", [(8, 1.0), (3, 1e7), (5, 0.0)])
def test_search_equals_sorting_all_scores(vectors, monkeypatch, size, most):
    random = np.random.default_rng(size)
    values = (random.integers(-9, 9, (150, size)) / 9 * most).astype(np.float32)
    values[40:90] = values[40]
    rows = vectors(values.tolist())
    # Several blocks of queries.
    monkeypatch.setattr("feedpulse.llm.exact_search.SENT_VALUES", 5 * size)
    found = highest_products(rows, rows.where("vec_id % 10 = 0"), k=10)
    whole = np.floor(values.astype(float) * 1024).astype(np.int64)
    wanted = []
    for q in range(0, 150, 10):
        others = [(-int(whole[q] @ whole[i]), i) for i in [*range(150), 7, 7] if i != q]
        wanted += [(q, rank, i, -score) for rank, (score, i) in enumerate(sorted(others)[:10], 1)]
    assert sorted(map(tuple, found.collect())) == wanted


def test_search_with_few_or_no_candidates(vectors):
    rows = vectors([[1.0, 0.0], [0.5, 0.5], [-1.0, 2.0]], odd=False)
    found = highest_products(rows, rows.where("vec_id = 0"), k=10)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 1, 524288), (0, 2, 2, -1048576)]
    assert highest_products(rows, rows.where("vec_id = 5")).count() == 0
    assert highest_products(rows.where("vec_id = 5"), rows.where("vec_id = 5")).count() == 0


def learned_plainly(values, positions, entries, rounds, scale):
    """Codebooks and codes by the definitions, with all parts in one place."""
    parts = np.floor(values.astype(float) * scale).astype(np.int64).reshape(len(values), positions, -1)
    books = parts[:entries].swapaxes(0, 1).copy()
    apart = lambda: ((parts[:, :, None, :] - books[None]) ** 2).sum(axis=3)
    for _ in range(rounds):
        codes = apart().argmin(axis=2)
        for p in range(positions):
            for e in range(books.shape[1]):
                if (codes[:, p] == e).any():
                    books[p, e] = np.floor_divide(parts[codes[:, p] == e, p].sum(axis=0), (codes[:, p] == e).sum())
    return books, apart().argmin(axis=2), apart().min(axis=2).sum(axis=1)


@pytest.mark.parametrize("count", [400, 9])
def test_codes_equal_those_of_plain_rounds(vectors, count):
    values = np.random.default_rng(count).normal(size=(count, 12)).astype(np.float32)
    values[count // 2 :] = values[3]
    rows = vectors(values.tolist(), odd=False)
    books = learn_codebooks(rows, positions=4, entries=16, rounds=6)
    wanted, codes, errors = learned_plainly(values, 4, 16, 6, 4096)
    assert np.array_equal(books, wanted)
    found = encode_vectors(rows, books).orderBy("vec_id").collect()
    assert [list(r.code) for r in found] == codes.tolist()
    assert [r.error for r in found] == errors.tolist()


def test_codes_of_unusable_vectors_and_empty_tables(vectors):
    rows = vectors([[0.25 * i, 1.0, -1.0] for i in range(20)])
    books = learn_codebooks(rows, positions=2, entries=4, rounds=3)
    assert books.shape == (2, 4, 2)
    assert encode_vectors(rows, books).count() == 23
    none = rows.where("vec_id = 900")
    assert encode_vectors(none, learn_codebooks(none)).count() == 0
