"""Exact and near copies against brute force, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from streamtally.llm import exact_dedup, simhash
from streamtally.llm.components import connected_components

SCHEMA = "doc_id long, text string, recipe string, mark int"


def texts(n=120, seed=5):
    rng = random.Random(seed)
    words = ["salt", "Über", "river", "a", "stone", "METAL", "日本", "glass"]
    out = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(n)]
    long = " ".join(rng.choices(words, k=40_000))
    return [*out, *out[:20], *(t.upper() for t in out[:10]), long, long, long + " x", None, "", "   ", None]


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "clash", k % 3) for k, t in enumerate(texts())]
    rows += [rows[0], rows[0], (None, "salt", None, None), (None, "salt", None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def test_copies_match_brute_force(docs):
    groups = defaultdict(list)
    for r in docs.collect():
        groups[lowered(r.text)].append(r.doc_id)
    order = lambda k: (k is not None, k)
    want = sorted(
        ((k, max(ids, key=order), len(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for k in ids),
        key=str,
    )
    got = exact_dedup.find_copies(docs).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=str) == want
    kept = [r for r in got if r.kept]
    assert len(kept) == len(groups) and all(r.doc_id == r.keep_id for r in kept)


def test_weak_identifiers_are_found_out(docs):
    weak = {"one byte": lambda c: hashlib.sha256(c).digest()[:1], "sha256": lambda c: hashlib.sha256(c).digest()}
    assert exact_dedup.verified_digest(docs.select("text"), weak) == "sha256"
    with pytest.raises(ValueError):
        exact_dedup.verified_digest(docs.select("text"), {"one byte": weak["one byte"]})


def test_chunks_follow_content():
    data = random.Random(1).randbytes(400_000)
    cut = lambda d: [d[a:b] for a, b in zip([0, *exact_dedup.chunk_ends(d)], exact_dedup.chunk_ends(d))]
    assert b"".join(cut(data)) == data
    assert all(len(c) <= exact_dedup.MOST_CHUNK for c in cut(bytes(500_000)))
    shared = set(cut(data)) & set(cut(b"something before it" + data))
    assert len(shared) >= len(cut(data)) - 3


def plain_fingerprint(text):
    words = [w for w in lowered(text).translate({c: " " for c in range(9, 14)}).split(" ") if w]
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_match_brute_force(docs):
    rows = [(r.doc_id, plain_fingerprint(r.text)) for r in docs.collect()]
    group = list(range(len(rows)))
    for a, (_, x) in enumerate(rows):
        for b, (_, y) in enumerate(rows[:a]):
            if (x ^ y).bit_count() <= 3 and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((k for (k, _), h in zip(rows, group) if h == g and k is not None), default=None) for g in set(group)}
    want = sorted(((k, f"{x:016x}", least[g]) for (k, x), g in zip(rows, group)), key=str)
    got = simhash.find_near_copies(docs).collect()
    assert sorted(((r.doc_id, r.fingerprint, r.component_id) for r in got), key=str) == want


def test_a_crowded_key_is_split_again():
    """Many unlike fingerprints with one key hide a few close pairs."""
    rng = np.random.default_rng(6)
    high = np.unique(rng.integers(0, 1 << 32, 200_000, np.uint64))
    near = high[:50] ^ np.uint64(0b10000100000000000001000000000000)
    marks = np.unique(np.concatenate([high, near])) << np.uint64(32) | np.uint64(12345)
    columns = [pa.array(np.zeros(len(marks), np.int16)), pa.array(np.full(len(marks), 12345)), pa.array(marks.view(np.int64))]
    batches = simhash._links_within_bands(3)([pa.RecordBatch.from_arrays(columns, ["band", "key", "mark"])])
    links = {frozenset(pair) for b in batches for pair in zip(*(c.to_numpy().view(np.uint64).tolist() for c in b.columns))}
    planted = {frozenset((int(x), int(y))) for x, y in zip(high[:50] << np.uint64(32) | np.uint64(12345), near << np.uint64(32) | np.uint64(12345))}
    group = {}
    for a, b in map(sorted, links):  # links join what close pairs join
        both = group.get(a, {a}) | group.get(b, {b})
        group.update(dict.fromkeys(both, both))
    assert all(b in group[a] for a, b in map(tuple, planted))


@pytest.mark.parametrize("crowded", [1024, 4])
def test_links_connect_what_close_pairs_connect(spark, monkeypatch, crowded):
    """Fingerprints in clusters, in chains and alone."""
    of_bands = simhash._links_within_bands
    monkeypatch.setattr(simhash, "_links_within_bands", lambda bits: of_bands(bits, crowded))
    rng = random.Random(3)
    marks = {rng.getrandbits(64) for _ in range(300)}
    for _ in range(6):
        at = rng.getrandbits(64)
        for _ in range(150):
            at ^= sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4)))
            marks.add(at)
    marks = sorted(marks)
    values = np.array(marks, np.uint64)
    frame = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "mark long")
    found = connected_components(simhash.near_links(frame), "a", "b")
    got = {r.node: r.root for r in found.collect()}
    group = {int(v): int(v) for v in values.view(np.int64)}
    signed = values.view(np.int64)
    for a in range(len(values)):
        for b in np.flatnonzero(np.bitwise_count(values[:a] ^ values[a]) <= 3):
            old, new = sorted((group[int(signed[a])], group[int(signed[b])]), reverse=True)
            group = {k: new if g == old else g for k, g in group.items()} if old != new else group
    assert {k: got.get(k, k) for k in group} == group


def test_components_of_paths_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (500, 500), (None, 3), (9, 8)]
    found = connected_components(spark.createDataFrame(links, "x long, y long"), "x", "y")
    want = {**dict.fromkeys(range(1, 41), 0), **dict.fromkeys(range(101, 160), 100)}
    assert {r.node: r.root for r in found.collect()} == want


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.find_copies(empty).collect() == []
    assert simhash.find_near_copies(empty).collect() == []
