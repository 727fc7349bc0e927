"""License scans: whole texts, notices, and texts that only look like them."""

from __future__ import annotations

import random

import numpy as np
import pytest

from streamtally.llm import licenses

KNOWN = licenses.known_licenses()
SCANNER = licenses.LicenseScanner(KNOWN, 0.8)
TEXTS = {t.license: t.text for t in KNOWN if t.kind == "text"}


def _found(text):
    return [(f["license"], f["kind"]) for f in SCANNER.scan(text)]


def _common(a, b):
    """Length of the longest common subsequence."""
    row = np.zeros(len(b) + 1, int)
    codes = {w: k for k, w in enumerate({*a, *b})}
    right = np.array([codes[w] for w in b])
    for word in a:
        diagonal = np.where(right == codes[word], row[:-1] + 1, 0)
        row[1:] = np.maximum.accumulate(np.maximum(diagonal, row[1:]))
    return int(row[-1])


@pytest.mark.parametrize("name", sorted(TEXTS))
def test_whole_texts_with_changes(name):
    """Words dropped, replaced and added; coverage is that of the best alignment."""
    rng, words = random.Random(name), licenses.words_of(TEXTS[name])
    for share in (0, 0.02, 0.1):
        text = []
        for word in words:
            luck = rng.random()
            text += [] if luck < share / 2 else ["changed"] if luck < share else [word, "more"] if luck < 1.2 * share else [word]
        around = " ".join(rng.choices(["some", "other", "prose", "the", "of"], k=300))
        passages = SCANNER.scan(f"{around}\n{' '.join(text)}\n{around}")
        assert [(p["license"], p["kind"]) for p in passages] == [(name, "text")], share
        best = _common(text, words) / len(words)
        assert best - 0.03 <= passages[0]["coverage"] <= best + 0.01


def test_licenses_in_odd_places(spark):
    notice, text = licenses.MIT_GRANT, TEXTS["ISC"]
    texts = {
        1: f"x y\n{notice.upper()}.\nmore", 2: "Licensed under CC BY-NC 4.0.", 3: "Released under the\n MIT\tLicense!" * 2,
        4: "the license of this software was discussed", 5: None, 6: "", 7: notice.replace("free of charge", "at no cost"),
        8: f"{text}\nİİ\n{text}\n{TEXTS['BSD-3-Clause']}",
    }
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id long, text string, license string")
    rows = licenses.scan_licenses(docs).collect()
    isc, bsd = ("ISC", "text"), ("BSD-3-Clause", "text")
    assert sorted((r.doc_id, r.license, r.kind) for r in rows) == [
        (1, "MIT", "notice"), (2, "CC-BY-NC-4.0", "notice"), (3, "MIT", "notice"), (3, "MIT", "notice"), (7, "MIT", "notice"),
        (8, *bsd), (8, *isc), (8, *isc),
    ]
    assert texts[2][rows[1].start : rows[1].end] == "Licensed under CC BY-NC 4.0"
    assert licenses.scan_licenses(docs.limit(0)).collect() == []


def test_notices_with_a_word_changed():
    texts = {
        "Licensed under the MIT License": "MIT",
        "Released under CC BY 4.0": "CC-BY-4.0",
        "Released under CC BY-SA 4.0": "CC-BY-SA-4.0",
        "Licensed under the Apache License 2.0": "Apache-2.0",
        "licensed under the GNU General Public License, version 3": "GPL-3.0",
        "licensed under the GNU General Public License, version 2": "GPL-2.0",
        "licensed under the GNU Lesser General Public License, version 3": "LGPL-3.0",
        "released under the 3-Clause BSD License": "BSD-3-Clause",
    }
    assert {t: _found(f"some {t}, more") for t in texts} == {t: [(name, "notice")] for t, name in texts.items()}


@pytest.mark.parametrize(
    "text",
    [
        "released under the MIT Press label, a license for fun",
        "Released under the BSD License",
        "licensed under the GNU General Public License, version 1",
        "Licensed under CC BY-ND 4.0",
        "Licensed under the Apache License, Version 1.1",
        "Permission is hereby granted to any person",
    ],
)
def test_notices_of_other_licenses(text):
    assert _found(text) == []


def test_long_texts_of_license_words():
    """A megabyte that repeats the words of a license, but not its text."""
    rng, words = random.Random(1), licenses.words_of(TEXTS["MIT"])
    assert _found(" ".join(rng.choices(words, k=160_000))) == []
