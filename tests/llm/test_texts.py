"""Operators on single texts, against plain Python or the tokenizer library."""

import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedpulse.llm import bpe_codec
from feedpulse.llm.bpe_codec import encode_and_decode, encode_words, frequent_words
from feedpulse.llm.hidden_markov import ENDINGS, PASSES, STATES, _Classes, _first_guess, _log_likelihood, _probabilities, _tokens, _train, score_texts
from feedpulse.llm.lexicon import Lexicon, compile_words
from feedpulse.llm.main_text import main_text
from feedpulse.llm.personal_data import find_personal_data, masked, written
from feedpulse.llm.quality_votes import judge_quality
from feedpulse.llm.source_mix import mix_sources
from feedpulse.llm.token_counts import _word_sizes, count_tokens

# Made up for the tests: spacing, scripts and special strings that tokenizers treat oddly.
ODD_TEXTS = [
    "  a  b ", "x\n\ny  z", "a<|endoftext|> b", "don't I'LL we've", "a b \x85 c", "é é Σ ΑΣ İ", "a\x1cb \x1c c",
    "½ Ⅷ 12a3 日本語", "a </w> b</w>", " ́a b\n", "<|startoftext|>x <|ENDOFTEXT|>", "🙂🙂 👩‍👩‍👧", "long" * 3000,
]


def test_token_counts_equal_the_library(documents, prose):
    table = documents(ODD_TEXTS + [prose(300)])
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = sorted((r.doc_id, len((r.text or "").encode()), len(plain.encode(r.text or "", add_special_tokens=False).ids)) for r in table.select("doc_id", "text").collect())
    assert sorted(map(tuple, count_tokens(table).collect())) == expected


def test_word_sizes_are_found_together_and_kept():
    # Invented words with signs, line ends and a special string.
    with open(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", encoding="utf-8") as file:
        definition = file.read()
    made = Tokenizer.from_str(definition)
    for words in (["don't", "la.\nDe", "été,", "12345x", "漢字", "end\n"], ["plain", "<|endoftext|>", "x<|endoftext|>y"]):
        _word_sizes(definition).learn(set(words))
        assert [_word_sizes(definition)[w] for w in words] == [len(made.encode(" " + w, add_special_tokens=False)) for w in words]
    assert len(_word_sizes(definition)) >= 9


def test_encoding_and_decoding_equal_the_library(documents, prose):
    table = documents(ODD_TEXTS + [prose(300)])
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = []
    for r in table.select("doc_id", "text").collect():
        ids = plain.encode(r.text or "", add_special_tokens=False).ids
        expected.append((r.doc_id, len(ids), " ".join(map(str, ids)), plain.decode(ids, skip_special_tokens=False)))
    got = encode_and_decode(table).select("doc_id", "n_tokens", "ids", "decoded").collect()
    assert sorted(map(tuple, got)) == sorted(expected)


def test_words_are_encoded_a_few_at_a_time(monkeypatch):
    with open(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", encoding="utf-8") as file:
        definition = file.read()
    words = ["some", "invented", "wordsxyz", "été", "12345", "漢字", "last"]
    whole = encode_words(definition, words)
    monkeypatch.setattr(bpe_codec, "ENCODED", 3)
    assert encode_words(definition, words).equals(whole) and len(whole) == 7
    assert len(encode_words(definition, [])) == 0


@pytest.mark.parametrize("operator, other", [(count_tokens, "word_bpe_49k.json"), (encode_and_decode, "byte_bpe_50k.json")])
def test_tokenizers_of_another_kind_are_refused(documents, operator, other):
    with pytest.raises(ValueError, match="this tokenizer"):
        operator(documents(["a b"]), os.path.join(os.environ["TOKENIZER_DIR"], other))


def test_words_met_once_in_each_of_many_slices_are_frequent(spark):
    rows = spark.sparkContext.parallelize([(f"everywhere only{i}",) for i in range(6)], 6)
    assert frequent_words(spark.createDataFrame(rows, "text string"), most=1) == ["everywhere"]


def test_lexicon_numbers_its_words():
    words = sorted({"a", "an", "and", "band", "hand", "éa", "x" * 40}, key=str.encode)
    lexicon = Lexicon(compile_words([w.encode() for w in words]))
    asked = [*words, "", "ha", "hands", "x" * 41, "é"]
    assert lexicon.numbers(asked).tolist() == [*range(len(words)), -1, -1, -1, -1, -1]
    assert Lexicon(compile_words([])).numbers(["a"]).tolist() == [-1]


def test_main_text_leaves_out_what_surrounds_the_article():
    page = """<html><head><title>T</title><script>var a = "<p>";</script></head><body><header>Site, name.</header>
    <nav><ul><li><a href=x>One, two.</a></ul></nav><div class="cookie-notice"><p>We use cookies, really. Yes.</div>
    <main><article><h1>Head</h1><p>First&nbsp;part, <b>bold</b>ly &amp; well.<br>Next\n line. <p>Short.</article></main>
    <section id="comments"><p>I disagree, strongly. With every word, that is.</p></section><footer>&copy; us</footer>"""
    assert main_text(page) == "Head First part, boldly & well. Next line. Short."
    assert [main_text(x) for x in (None, "", "<", "<!-- ", "<p>a < b")] == ["", "", "<", "", "a < b"]


def test_main_text_keeps_short_parts_of_the_article():
    long = "<p>" + "Running text, of some length. " * 20 + "</p>"
    short = "<ul><li>One item.<li><a href=x>A source</a></ul><table><tr><td>7<td>8</table><figure><figcaption>A view</figcaption></figure>"
    text = " ".join(["Running text, of some length."] * 20)
    menu = "<div><ul><li><a href=x>Home</a><li><a href=y>News</a></ul></div>"
    for around in ("article", "main", "div"):
        page = f"<body>{menu}<{around}><header class=top><h1>Title</h1></header><section>{long}{short}</section>{long}</{around}></body>"
        title = "" if around == "div" else "Title "
        assert main_text(page) == f"{title}{text} One item. {'' if around == 'div' else 'A source '}7 8 A view {text}"


def test_main_text_is_found_in_wrappers_named_after_other_parts():
    text = "Running text, of some length."
    for name in ("site has-sidebar", "no-sidebar", "ad-free", "sidebar", "promo"):
        assert main_text(f'<div class="{name}"><article><p>{text}</article></div><div class="site-footer">Us, here.</div>') == text
        assert main_text(f'<form><div class="{name}"><p>{text}</div></form><div id="ad-slot-3">Buy, now.</div>') == text
    comments = f"<ol class=comment-list><li><article>{text}</article><li><article>{text}</article></ol>"
    assert main_text(f"<article><p>{text} {text}</article>{comments}") == f"{text} {text}"


def test_personal_data_spans_and_mask(documents):
    # The people, numbers and keys in these texts are made up.
    key = "0123456789abcdef" * 2
    texts = [f"é a@b.c_x@y.org, staff code K{i}-55{i}21 or staff code {key[i:]}{key[:i]}" for i in range(9)]
    texts += ["1.2.3.4.5.6.7.8 256.1.1.1", "4111 1111-1111 1111 and 4111111111111112", "+49 (30) 123-4567) +12", "9" * 20000]
    table = documents(texts)
    found = find_personal_data(table).select("doc_id", written("base").alias("base"), written("spans").alias("spans"))
    got = {r.doc_id: r for r in found.collect()}
    assert got[0].base == "email:2:7,email:7:15"
    assert [got[i].base for i in (9, 10, 11, 12, 900)] == ["ip:0:7,ip:8:15", "card:0:19", "phone:0:17", "", ""]
    assert got[0].spans.startswith(got[0].base + ",key:")
    text = table.where("doc_id = 11").join(find_personal_data(table).select("doc_id", "spans"), "doc_id")
    assert text.select(masked(F.col("text"), F.col("spans"))).first()[0] == "<phone>) +12"


def test_patterns_find_identifiers_of_unknown_form(documents):
    # Made-up addresses after "write to"; one is written in a way no form covers.
    texts = [f"please write to user{i}@mail.example soon" for i in range(12)] + ["please write to user77.at.mail soon"]
    got = {r.doc_id: r.spans for r in find_personal_data(documents(texts)).select("doc_id", written("spans").alias("spans")).collect()}
    assert got[12] == "key:16:30"


def test_quality_votes_reject_junk_of_every_kind(documents, prose):
    good = [prose(150) + ".\n" + prose(30) for _ in range(150)]
    junk = [" ".join(w + "###" for w in prose(120).split()) for _ in range(12)] + [(prose(4) + " ") * 40 for _ in range(12)]
    got = {r.doc_id: r for r in judge_quality(documents(good + junk + [prose(20)])).collect()}
    assert all(got[i].kept for i in range(150))
    assert not any(got[i].kept for i in [*range(150, 175), 900, 901, 902, 903])
    assert (got[903].n_words, got[903].word_chars, got[903].base_failed) == (2, 9, True)


def test_mix_meets_its_targets(spark, prose):
    rows = [(i, prose(20), f"s{min(i % 10, 3)}" if i % 10 else None) for i in range(600)] + [(700, None, "s9")]
    source = {i: s for i, _, s in rows}
    got = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    taken, target, size = {}, {}, {}
    for r in got:
        key = source[r.doc_id]
        taken[key] = taken.get(key, 0) + r.taken
        target[key], size[key] = r.target, r.source_size
        assert r.taken <= 3 * r.size
    # By code point s1, s2, s3, s9, null weigh 5, 2, 1, 5, 2; s1 reaches three times its size.
    assert size == {"s1": 1200, "s2": 1200, "s3": 8400, "s9": 0, None: 1200}
    assert target == pytest.approx({"s1": 3600, "s2": 3360, "s3": 1680, "s9": 0, None: 3360})
    assert all(abs(taken[k] - target[k]) <= 20 for k in target)
    again = mix_sources(spark.createDataFrame(rows[::-1], "doc_id long, text string, source string")).collect()
    assert {(r.doc_id, r.taken) for r in again} == {(r.doc_id, r.taken) for r in got}


def test_scaled_forward_recursion_sums_over_all_paths():
    rng = np.random.default_rng(0)
    start, move, emit = rng.dirichlet([1] * STATES), rng.dirichlet([1] * STATES, STATES), rng.dirichlet([1] * 5, STATES)
    texts = [[0, 3, 1], [4], [2, 2]]
    paths = []
    for text in texts:
        state = start * emit[:, text[0]]
        for c in text[1:]:
            state = np.array([sum(state[i] * move[i, j] for i in range(STATES)) * emit[j, c] for j in range(STATES)])
        paths.append(np.log10(state.sum()))
    got = _log_likelihood(np.array(sum(texts, [])), np.array([3, 1, 2]), start, move, emit)
    assert np.allclose(got, paths)


def test_training_counts_all_of_all_texts_in_every_pass(documents, prose):
    table = documents([prose(n) for n in (1, 5, 40, 90, 300)])
    share = np.random.default_rng(1).dirichlet([1] * ENDINGS)
    texts = [_tokens(pa.array([r.text]))[1] for r in table.select("text").collect()]
    start, move, emit = _first_guess(share)
    for _ in range(PASSES):
        counts = np.zeros((STATES, 1 + STATES + ENDINGS))
        seen = emit / emit.mean(0)  # near 1, so that long products stay in range
        for text in texts:
            forward, after = [start * seen[:, text[0]]], [np.ones(STATES)]
            for c in text[1:]:
                forward.append(forward[-1] @ move * seen[:, c])
            for c in text[:0:-1]:
                after.insert(0, move @ (seen[:, c] * after[0]))
            whole = forward[-1].sum()
            counts[:, 0] += forward[0] * after[0] / whole
            for t, c in enumerate(text):
                counts[:, 1 + STATES + c] += forward[t] * after[t] / whole
                if t:
                    counts[:, 1 : 1 + STATES] += np.outer(forward[t - 1], seen[:, c] * after[t]) * move / whole
        start, move, emit = _probabilities(counts, share)
    none = _Classes(np.array([], np.uint64), np.array([], np.int64))
    for got, expected in zip(_train(table.selectExpr("text", "doc_id as row"), none, share), (start, move, emit)):
        assert np.allclose(got, expected, rtol=1e-6)


def test_model_beats_word_frequency_on_held_out_texts(documents, prose):
    other = str.maketrans("abdeiknorstu", "zpqflmvwxyhg")
    texts = [prose(80) if i % 2 else prose(80).translate(other) for i in range(300)]
    got = score_texts(documents(texts)).collect()
    held = [r for r in got if r.held_out and r.n_tokens > 50]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert {r.n_tokens for r in got if r.doc_id in (900, 901, 902)} == {1}
    assert len({(r.base_score, r.n_known) for r in got if r.doc_id == 903}) == 1
