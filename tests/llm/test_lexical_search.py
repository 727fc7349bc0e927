"""Lexical search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from streamtally.llm import lexical_search

DOCS = "doc_id long, text string, query int, score string"
ITEMS = "item_id string, text string, doc_id int"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return TERM.findall(lower)


def _expected(docs, items):
    counted = [(k, Counter(_terms(text)), len(_terms(text))) for k, text, *_ in docs]
    n_docs, all_terms = sum(n > 0 for *_, n in counted), sum(n for *_, n in counted)
    held = Counter(t for _, c, _ in counted for t in c)
    rows = []
    for item, text in {(i, t) for i, t, _ in items}:
        found = []
        for k, counts, n in counted:
            long, score = 25 + 75 * n * n_docs // all_terms, 0
            for term in _terms(text):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[term] + 1)))
                score += weight * (10**9 * counts[term] // (1000 * counts[term] + 8 * long))
            found.append((-score, k is None, k or 0))
        best = sorted(f for f in found if f[0])[:10]
        rows += [(item, rank, None if none else k, -score) for rank, (score, none, k) in enumerate(best, 1)]
    return Counter(rows)


def test_results_equal_those_of_scoring_everything(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERIES_PER_BLOCK", 25)
    rng = random.Random(8)
    words = [f"{rng.choice('ÄéXaßñ')}w{k}" for k in range(400)]
    text = lambda n: "".join(rng.choices(words, [1 / (k + 1) for k in range(400)])[0] + rng.choice([" ", ", ", "\n", "--", " "]) for _ in range(n))
    docs = [(k, text(rng.randint(1, 90)), 1, "x") for k in range(1500)]
    docs += [(9000, None, 1, None), (9001, "", 1, None), (9002, ".,-", 1, None), (9003, text(20_000), 1, None), (None, docs[3][1], 1, None)]
    docs += docs[:40] + [(k, docs[7][1], 1, "copy") for k in range(5000, 5030)]
    items = [(f"q{k}", text(rng.randint(1, 30)), 1) for k in range(60)]
    items += [("copy", docs[7][1], 1), ("none", None, 1), ("unknown", "zzzz", 1), items[0], (None, docs[3][1], 1)]
    got = lexical_search.rank_documents(spark.createDataFrame(docs, DOCS).repartition(4), spark.createDataFrame(items, ITEMS))
    assert Counter(map(tuple, got.collect())) == _expected(docs, items)


def test_without_documents_or_queries(spark):
    docs, items = spark.createDataFrame([(1, "a b", 1, "")], DOCS), spark.createDataFrame([("q", "a", 1)], ITEMS)
    assert lexical_search.rank_documents(docs.limit(0), items).collect() == []
    assert lexical_search.rank_documents(docs, items.limit(0)).collect() == []
    assert lexical_search.rank_documents(spark.createDataFrame([(1, None, 1, "")], DOCS), items).collect() == []
