"""Encoding, decoding and token files against the tokenizers library."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer as Library

from streamtally.llm import bpe, token_files

ODD = [
    None, "", " ", "   ", "\n", " \n  a \u3000b", "it's 12 O'Clock!!", "a" * 5000, "ab" * 3000, "日本語 text", "e\u0301 É\u00a0x",
    "<|endoftext|>x <|endoftext|>", "<|ENDOFTEXT|>", "a | b || c|d", "word. Word, word.", "tab\tand\r\nmore", "ΣΑΣ İ K",
]


def _texts():
    rng = random.Random(2)
    letters = "aabcdeeehilnorstthe  '\n.,|é1A "
    return ODD + ["".join(rng.choices(letters, k=rng.randint(0, 80))) for _ in range(3000)]


TEXTS = _texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, [k]) for k, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[6]], "doc_id long, text string, ids array<int>").repartition(4).cache()


def test_automaton_encodes_and_decodes_like_the_library(docs):
    library = Library.from_file(bpe.vocabulary_path())
    encoded = bpe.encode_texts(docs, bpe.vocabulary_path())
    got = bpe.decode_ids(encoded, bpe.vocabulary_path()).collect()
    assert len(got) == len(TEXTS) + 1
    for r in got:
        text = TEXTS[r.doc_id] or ""
        assert r.ids == library.encode(text, add_special_tokens=False).ids, text[:50]
        assert r.text == library.decode(r.ids, skip_special_tokens=False)


def test_automaton_of_a_few_merges():
    ids = {b"a": 0, b"b": 1, b"aa": 2, b"ab": 3, b"aab": 4}
    automaton = bpe.MergeAutomaton({b"a": 0, b"b": 1}, [(b"a", b"a"), (b"a", b"b"), (b"aa", b"b")], ids)
    assert automaton.encode(b"aaa") == [2, 0]
    assert automaton.encode(b"aaab") == [2, 3]
    assert automaton.encode(b"aab") == [4]
    with pytest.raises(ValueError):
        automaton.encode(b"abc")


def test_token_files_hold_what_the_library_encodes(spark, docs, scratch):
    path, vocabulary = f"{scratch}/tokens", bpe.vocabulary_path(token_files.VOCABULARY)
    token_files.write_token_files(docs.dropDuplicates(["doc_id"]), path, vocabulary)
    library, at = Library.from_file(vocabulary), 0
    for r in token_files.read_token_files(spark, path).orderBy("doc_id").collect():
        text = TEXTS[r.doc_id] or ""
        want = [*library.encode(text, add_special_tokens=False).ids, token_files.END_ID]
        assert np.frombuffer(r.ids, "<u4").tolist() == want, text[:50]
        assert r.start == at
        at += len(want)


def _word_cache():
    with open(bpe.vocabulary_path(token_files.VOCABULARY), encoding="utf-8") as f:
        return token_files.WordCache(f.read())


def test_letters_are_encoded_once_whatever_closes_the_word(monkeypatch):
    cache, encoded = _word_cache(), []
    cache.encode(["stone rivière"])
    ids = cache._ids
    monkeypatch.setattr(cache, "_ids", lambda text, *of: encoded.append(text) or ids(text, *of))
    cache.encode(["stone. stone?! rivière. rivière?!"])
    assert sorted(encoded) == [".", "?!"]


def test_words_of_any_letters_and_signs_are_encoded_like_the_library():
    library = Library.from_file(bpe.vocabulary_path(token_files.VOCABULARY))
    signs = [chr(c) for c in [*range(0x250), *range(0x300, 0x600), *range(0x1E00, 0x2200), 0x3000, 0xAC00, 0x1D400]]
    texts = [f"a{c}b {c} {c}. x{c}.' {c}s {c}'s ." for c in signs]
    ids, lengths = _word_cache().encode(texts)
    for text, got in zip(texts, np.split(ids, np.cumsum(lengths)[:-1])):
        assert got.tolist() == [*library.encode(text, add_special_tokens=False).ids, token_files.END_ID], ascii(text)


def test_pairs_that_share_a_hash_get_rules_of_their_own(monkeypatch):
    ids = np.tile(np.arange(40), 50).astype("<u4")
    ends = np.array([700, len(ids)])
    apart = token_files.compress(ids, ends)
    monkeypatch.setattr(token_files, "_short_hash", lambda pairs: (pairs % np.uint64(3)).astype(np.int64))
    for a, b in zip(apart, token_files.compress(ids, ends), strict=True):
        assert a.tolist() == b.tolist()


def test_grammar_round_trip_and_random_access():
    rng = np.random.default_rng(4)
    ids = np.concatenate([rng.choice([5, 6, 7], 20_000), np.full(3001, 9), np.tile([1, 2, 3, 4], 500)]).astype("<u4")
    ends = np.array([1, 700, 19_000, 23_001, len(ids)])
    symbols, own_ends, rules, expands = token_files.compress(ids, ends)
    assert len(symbols) < len(ids) / 3
    assert (token_files.expand(symbols, rules) == ids).all()
    block = {"ends": own_ends.astype("<u4"), "rules": rules, "expands": expands, "symbols": symbols}
    block = {k: v.tobytes() for k, v in block.items()}
    for k, (start, stop) in enumerate(zip([0, *ends[:-1]], ends)):
        for a, b in ((0, stop - start), (0, 1), ((stop - start) // 3, (stop - start) // 2)):
            assert (token_files.decode_range(block, k, a, b) == ids[start + a : start + b]).all()


def test_empty_tables(spark, scratch):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode_texts(empty, bpe.vocabulary_path()).collect() == []
    token_files.write_token_files(empty, f"{scratch}/none", bpe.vocabulary_path(token_files.VOCABULARY))
    assert token_files.read_token_files(spark, f"{scratch}/none").collect() == []
