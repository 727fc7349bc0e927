"""Finding license texts and notices in documents by patience alignment.

Words that occur once in both a passage and a license text are anchors.  The
longest run of anchors in the same order is kept, and the gaps between them
are aligned in the same way; the share of the license's words that find their
place is its coverage.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from importlib import resources

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streamtally.sources.tables import read_table
from streamtally.workers import ensure_importable

WORD = regex.compile(r"[\p{L}\p{N}]+(?:\.\p{N}+)*")
LEAST_COVERAGE = 0.8
EDGE_WORDS = 8  # looked at before and after where a license should lie
LEAST_SEEDS = 0.1  # of a text's own word triples, before it is aligned

# Licenses as they are commonly named in a notice, and what the name must look
# like there (lower case, single spaces between words): other licenses and
# versions have notices that differ in these words only.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0", r"apache license (version |v ?)?2\.0"),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        r"apache license (version |v ?)?2\.0",
    ),
    ("MIT", "Released under the MIT License", r"mit license"),
    ("ISC", "Released under the ISC License", r"isc license"),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License", r"bsd 2 clause license|2 clause bsd license"),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License", r"bsd 3 clause license|3 clause bsd license"),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0", r"mozilla public license (version |v ?)?2\.0"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2", r"gnu general public license (version |v ?)?2(\.0)?"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3", r"gnu general public license (version |v ?)?3(\.0)?"),
    ("LGPL-2.1", "licensed under the GNU Lesser General Public License, version 2.1", r"gnu lesser general public license (version |v ?)?2\.1"),
    ("LGPL-3.0", "licensed under the GNU Lesser General Public License, version 3", r"gnu lesser general public license (version |v ?)?3(\.0)?"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0", r"cc by 4\.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0", r"cc by sa 4\.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0", r"cc by nc 4\.0"),
]

# The grant of the MIT license is often quoted without the rest.
MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    'associated documentation files (the "Software"), to deal in the Software without restriction, including '
    "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
    "copies of the Software, and to permit persons to whom the Software is furnished to do so"
)


@dataclass(frozen=True)
class Template:
    """Wording of a license: its whole ``text``, or a ``notice`` that names it.
    ``name`` is the pattern of that name."""

    license: str
    kind: str
    text: str
    name: str | None = None


def known_licenses() -> list[Template]:
    """The license texts that come with the library, and common notices."""
    folder = resources.files("streamtally.llm") / "license_texts"
    texts = [Template(f.name.removesuffix(".txt"), "text", f.read_text("utf-8")) for f in folder.iterdir()]
    notices = [Template(license, "notice", text, name) for license, text, name in NOTICES]
    return [*sorted(texts, key=lambda t: t.license), Template("MIT", "notice", MIT_GRANT), *notices]


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Pairs of positions at which text and template have the same word, in order."""
    matched, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            matched.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            matched.append((b, d))
        if a == b or c == d:
            continue
        here, there = Counter(text[a:b]), Counter(template[c:d])
        at = {w: k for k, w in enumerate(text[a:b], a) if here[w] == 1}
        anchors = [(at[w], k) for k, w in enumerate(template[c:d], c) if there[w] == 1 and w in at]
        if chain := _longest_rise(anchors):
            ends = [(a - 1, c - 1), *chain, (b, d)]
            matched += chain
            gaps += [(p + 1, q, r + 1, s) for (p, r), (q, s) in zip(ends, ends[1:])]
    return sorted(matched)


def _longest_rise(anchors: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of the anchors whose text positions increase, too."""
    tails: list[int] = []  # lowest last text position of a chain of each length
    last: list[int] = []  # the anchor it belongs to
    before: list[int] = []
    for k, (at, _) in enumerate(anchors):
        size = bisect_left(tails, at)
        before.append(last[size - 1] if size else -1)
        tails[size : size + 1] = [at]
        last[size : size + 1] = [k]
    chain, k = [], last[-1] if last else -1
    while k >= 0:
        chain.append(anchors[k])
        k = before[k]
    return chain[::-1]


class LicenseScanner:
    """Looks for all templates in a text.

    Where a license may lie is told by its name, or else by triples of words
    that its template has once; only there is it aligned.
    """

    def __init__(self, templates: Sequence[Template], least: float):
        self.templates = templates
        self.words = [words_of(t.text) for t in templates]
        self.needed = [math.ceil(least * len(words) - 1e-9) for words in self.words]
        self.names = [(n, regex.compile(rf"(?<!\S)(?:{t.name})(?!\S)")) for n, t in enumerate(templates) if t.name]
        self.triples: dict[tuple[str, ...], list[tuple[int, int]]] = {}
        self.seeds = [0] * len(templates)
        for n, words in enumerate(self.words):
            if templates[n].name:
                continue
            triples = list(zip(words, words[1:], words[2:]))
            counts = Counter(triples)
            for at, triple in enumerate(triples):
                if counts[triple] == 1:
                    self.triples.setdefault(triple, []).append((n, at))
                    self.seeds[n] += 1

    def _named(self, joined: str) -> Iterator[tuple[int, int, int]]:
        """Templates whose name occurs, and between which words they may lie."""
        if " license" in joined or "cc by" in joined:
            for n, name in self.names:
                at = " ".join(self.words[n])
                before = at.count(" ", 0, name.search(at).start())
                for match in name.finditer(joined):
                    start = joined.count(" ", 0, match.start()) - before
                    yield n, start, start + len(self.words[n])

    def _seeded(self, words: list[str]) -> Iterator[tuple[int, int, int]]:
        """Templates that share many triples with a stretch of words, and its bounds."""
        hits: dict[int, list[tuple[int, int]]] = {}
        for at, triple in enumerate(zip(words, words[1:], words[2:])):
            if triple in self.triples:
                for n, place in self.triples[triple]:
                    hits.setdefault(n, []).append((at - place, place))
        for n, found in hits.items():
            found.sort()
            slack = len(self.words[n]) // 4
            ends = [k for k in range(1, len(found)) if found[k][0] - found[k - 1][0] > slack]
            for a, b in zip([0, *ends], [*ends, len(found)]):
                if len({place for _, place in found[a:b]}) >= LEAST_SEEDS * self.seeds[n]:
                    yield n, found[a][0], found[b - 1][0] + len(self.words[n])

    def scan(self, text: str | None) -> list[dict]:
        """Passages found: license, kind, coverage, first character and end."""
        joined = " ".join(WORD.findall(text or "")).lower()
        words = joined.split(" ")
        found = []
        for n, start, end in [*self._named(joined), *self._seeded(words)]:
            for edge in (0, EDGE_WORDS):  # without more words first, as a copy may follow
                low = max(0, start - edge)
                matched = align(words[low : end + edge], self.words[n])
                if len(matched) >= self.needed[n]:
                    first, last = low + matched[0][0], low + matched[-1][0] + 1
                    # words of the passage that the license lacks count against it
                    fit = 2 * len(matched) ** 2 / (len(self.words[n]) + last - first)
                    found.append((-fit, first, last, n, len(matched) / len(self.words[n])))
        if not found:
            return []
        spans = [m.span() for m in WORD.finditer(text)]
        kept: list[tuple] = []
        for passage in sorted(found):
            if all(passage[2] <= k[1] or passage[1] >= k[2] for k in kept):
                kept.append(passage)
        return [
            {"license": self.templates[n].license, "kind": self.templates[n].kind, "coverage": coverage,
             "start": spans[first][0], "end": spans[last - 1][1]}
            for _, first, last, n, coverage in sorted(kept, key=lambda k: k[1])
        ]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    least_coverage: float = LEAST_COVERAGE,
) -> DataFrame:
    """Every passage that covers the text or a notice of a license: one row each
    with ``doc_id``, ``license``, ``kind`` (text or notice), ``coverage`` and the
    characters from ``start`` to ``end``.

    ``templates`` are :func:`known_licenses` unless given.  Case, punctuation and
    line breaks do not matter.  A license that occurs twice in a document gives
    two rows.  Of licenses that fit the same words, the one with most words in
    common is reported, less what either side has more.  A notice must hold the
    name of its license as one phrase.  Null and empty texts have none, and an
    empty table gives no rows.
    """
    ensure_importable(docs.sparkSession)
    scanner = LicenseScanner(known_licenses() if templates is None else templates, least_coverage)
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = StructType([docs.schema["doc_id"]]).add("license", "string").add("kind", "string").add("coverage", "double")
    schema = schema.add("start", "integer").add("end", "integer")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for k, text in enumerate(batch.column(1)):
                hits = scanner.scan(text.as_py())
                rows += [k] * len(hits)
                found += hits
            columns = [pa.array([f[c] for f in found], t) for c, t in (
                ("license", pa.string()), ("kind", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("end", pa.int32())
            )]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), *columns], schema.names)

    return docs.mapInArrow(run, schema)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every license notice in the documents."""
    return scan_licenses(read_table(spark, folder, "documents"))
