"""Packing: whole documents, full windows, and the mix within them."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer as Library

from streamtally.llm import packing
from streamtally.llm.bpe import vocabulary_path
from streamtally.llm.token_files import VOCABULARY as OTHER_VOCABULARY

SCHEMA = "doc_id long, text string, source string, start long, ids int"


def _rows():
    """Made-up texts: one source has half of them, one is tiny, some rows are odd."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdeéñ", k=rng.randint(1, 8)))
    rows = []
    for k in range(900):
        source = rng.choice(["big"] * 10 + ["a", "b", "c", "d", "e", "f", "g", "h", "i"]) if k % 300 else "tiny"
        rows.append((k, " ".join(word() for _ in range(rng.randint(1, 120))), source, 1, 1))
    rows += [(2000, None, "a", 1, 1), (2001, "", None, 1, 1), (2002, "x <|endoftext|>\r\n  y", None, 1, 1)]
    rows += [(3000, " ".join(word() for _ in range(20_000)), "b", 1, 1), rows[0], (None, "no id", "a", 1, 1)]
    return rows


@pytest.mark.parametrize("weights", [None, {"big": 1, "a": 3}])
def test_every_token_has_one_place(spark, weights):
    rows = _rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = packing.pack_documents(docs, vocabulary_path(), weights=weights).collect()

    library = Library.from_file(vocabulary_path())
    whole = Counter()
    for k, text, *_ in rows:
        whole[k, tuple(library.encode(text or "", add_special_tokens=False).ids) + (packing.END_ID,)] += 1
    pieces = defaultdict(list)
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and r.offset + r.length <= packing.WINDOW
        pieces[r.id].append((r.start, ids, r.doc_tokens))
    for (k, ids), times in whole.items():
        own = sorted(pieces.pop(k), key=lambda p: p[0])
        assert sum(len(p[1]) for p in own) == times * len(ids) and all(p[2] == len(ids) for p in own)
        assert all(list(ids[s : s + len(p)]) == p for s, p, _ in own)
        assert Counter(i for s, p, _ in own for i in range(s, s + len(p))) == Counter({i: times for i in range(len(ids))})
    assert not pieces

    windows = defaultdict(list)
    for r in got:
        windows[r.sequence_id].append((r.offset, r.length))
    assert sorted(windows) == list(range(len(windows)))
    for k, own in windows.items():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert k == len(windows) - 1 or sum(n for _, n in own) == packing.WINDOW


def test_windows_follow_the_mix(spark):
    got = packing.pack_documents(spark.createDataFrame(_rows(), SCHEMA).repartition(5), vocabulary_path()).collect()
    total, sizes = sum(r.length for r in got), Counter()
    for r in got:
        sizes[r.source] += r.length
    served = Counter()
    last = max(r.sequence_id for r in got)
    by_window = defaultdict(Counter)
    for r in got:
        by_window[r.sequence_id][r.source] += r.length
    for k in range(last):
        served.update(by_window[k])
        for source, size in sizes.items():
            piece = max(packing.LEAST_PIECE, packing.WINDOW * size / total)
            # the rounds themselves drift from the windows by less than a piece of each source
            assert abs(served[source] - (k + 1) * packing.WINDOW * size / total) < 3 * piece, (k, source)


def test_empty_table_and_unfit_vocabulary(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert packing.pack_documents(empty, vocabulary_path()).collect() == []
    with pytest.raises(ValueError):
        packing.pack_documents(empty, vocabulary_path(OTHER_VOCABULARY))
