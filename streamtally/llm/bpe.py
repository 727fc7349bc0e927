"""Byte-pair encoding by a tokenization automaton.

The automaton reads token ids instead of bytes, and accepts exactly the id
sequences that applying the merges in order would produce.  It starts as one
state with an arc for each byte.  Each merge (a, b) then adds a gadget: the
state reached by ``a`` is copied without its arc ``b``, and wherever an arc
``a`` starts, an arc ``ab`` is added that leads where ``b`` led.  A text has a
single accepted sequence whose arc labels spell it, so encoding is a walk along
arcs and decoding writes out their labels.
"""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from streamtally.sources.tables import read_table
from streamtally.workers import ensure_importable

VOCABULARY = "byte_bpe_50k.json"
# How byte-level vocabularies of this kind split text into words.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# White space before a space: there, a word may start elsewhere than at a space.
UNEVEN_SPACE = regex.compile(r"\s ")
NEVER = 1 << 40
PREFIX = 5  # bytes that tell how long an arc may be
MOST_REMEMBERED = 200_000  # words whose ids a worker keeps at hand
MOST_ARCS = 1_000_000  # table entries a worker keeps at hand
IDS_PER_BATCH = 4_000_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary file.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class MergeAutomaton:
    """The automaton for a list of merges.

    States are named by the token that leads to them.  A state copied from
    another shares its arcs but those cut since, so only the cuts are stored:
    ``cut[a, b]`` is the merge at which state ``a`` lost arc ``b``.  A row of
    the transition table is filled in from them as words first need it.
    """

    def __init__(self, alphabet: dict[bytes, int], merges: Iterable[tuple[bytes, bytes]], ids: dict[bytes, int]):
        self.labels = {number: label for label, number in ids.items()}
        self.arcs = dict(alphabet)
        self.halves: dict[int, tuple[int, int, int]] = {}
        self.cut: dict[tuple[int, int], int] = {}
        self.table: dict[int, dict[int, bool]] = {}  # rows by state
        self.filled = 0
        for rank, (a, b) in enumerate(merges):
            if a not in self.arcs or b not in self.arcs or not self._has_arc(self.arcs[a], self.arcs[b]):
                continue  # no text leads here, so the merge never applies
            if a + b in self.arcs:
                raise ValueError(f"two merges make the token {a + b!r}")
            made = self.arcs[a + b] = ids[a + b]
            self.halves[made] = (self.arcs[a], self.arcs[b], rank)
            self.cut[self.arcs[a], self.arcs[b]] = rank
        self.longest = max(map(len, self.arcs), default=0)
        self.reach: dict[bytes, int] = {}  # length of the longest arc that starts with PREFIX bytes
        for label in self.arcs:
            if len(label) >= PREFIX:
                self.reach[label[:PREFIX]] = max(len(label), self.reach.get(label[:PREFIX], 0))

    def _has_arc(self, state: int, token: int) -> bool:
        """Whether ``token`` may follow ``state``: no cut was made before the
        copies that the state and the arc come from."""
        copied = NEVER
        while True:
            arc, added = token, NEVER
            while True:
                when = self.cut.get((state, arc))
                if when is not None and when < copied and when <= added:
                    return False
                if arc not in self.halves:
                    break
                arc, _, added = self.halves[arc]
            if state not in self.halves:
                return True
            _, state, copied = self.halves[state]

    def encode(self, word: bytes) -> list[int]:
        """The ids along the one accepted path that spells ``word``.

        Longer arcs are tried first.  Accepted paths to a position are unique,
        so a position without a way on is never visited again.
        """
        arcs, reach, rows, size = self.arcs.get, self.reach.get, self.table.get, len(word)
        if size <= self.longest and (whole := arcs(word)) is not None:
            return [whole]
        path: list[int] = []
        starts: list[int] = []
        dead: set[int] = set()
        at, row, end = 0, None, reach(word[:PREFIX], PREFIX - 1)
        while at < size:
            while end > at:
                token = arcs(word[at:end])
                if token is not None and end not in dead:
                    if row is None:
                        break
                    open_ = row.get(token)
                    if open_ is None:
                        open_ = row[token] = self._has_arc(path[-1], token)
                        self.filled += 1
                    if open_:
                        break
                end -= 1
            if end > at:
                path.append(token)
                starts.append(at)
                at, row = end, rows(token)
                if row is None:
                    row = self._new_row(token)
                end = at + reach(word[at : at + PREFIX], PREFIX - 1)
                if end > size:
                    end = size
            else:
                if not path:
                    raise ValueError(f"the vocabulary cannot spell {word[:40]!r}")
                dead.add(at)
                path.pop()
                end, at = at - 1, starts.pop()
                if path and (row := rows(path[-1])) is None:
                    row = self._new_row(path[-1])
                elif not path:
                    row = None
        return path

    def _new_row(self, state: int) -> dict[int, bool]:
        """An empty row of the transition table, to be filled in as words need it."""
        if self.filled > MOST_ARCS:
            self.table.clear()
            self.filled = 0
        row = self.table[state] = {}
        return row


class _Remembered(dict):
    """Ids of words met lately, as 32-bit numbers one after another.

    When full, it starts anew and takes over those words that occur again.
    """

    def __init__(self, encode):
        self.encode = encode
        self.before: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self.before.get(word)
        if ids is None:
            ids = self.encode(word)
        if len(word) < 64:
            if len(self) >= MOST_REMEMBERED:
                self.before = dict(self)
                self.clear()
            self[word] = ids
        return ids


class Tokenizer:
    """Encodes and decodes texts with a byte-level vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters, model = byte_letters(), spec["model"]
        plain = lambda token: bytes(map(letters.__getitem__, token))
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ids = {plain(t): n for t, n in model["vocab"].items() if t not in special}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        alphabet = {bytes([b]): ids[bytes([b])] for b in range(256) if bytes([b]) in ids}
        self.automaton = MergeAutomaton(alphabet, [(plain(a), plain(b)) for a, b in merges], ids)
        self.special = special
        self.labels = self.automaton.labels | {n: t.encode() for t, n in special.items()}
        longest_first = sorted(special, key=len, reverse=True)
        self.marks = regex.compile("|".join(map(regex.escape, longest_first))) if special else None
        self._start()

    def _start(self) -> None:
        split, encode = WORDS.findall, self.automaton.encode
        whole = lambda word: array("i", encode(word.encode())).tobytes()

        def after_space(part: str) -> bytes:
            first, *others = split(" " + part)
            if not others:
                return whole(first)
            return b"".join([self.spaced[first[1:]], *map(self.words.__getitem__, others)])

        self.words = _Remembered(whole)
        self.spaced = _Remembered(after_space)  # parts of a text that follow a space

    def __getstate__(self) -> dict:
        kept = dict(self.__dict__)
        for name in ("words", "spaced"):
            kept.pop(name)
        return kept

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._start()

    def _plain(self, text: str) -> bytes:
        if UNEVEN_SPACE.search(text):
            return b"".join(map(self.words.__getitem__, WORDS.findall(text)))
        first, *others = text.split(" ")  # a word starts at each space
        start = map(self.words.__getitem__, WORDS.findall(first))
        return b"".join([*start, *map(self.spaced.__getitem__, others)])

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of the text (null: none); special tokens it spells count as such."""
        text = text or ""
        if self.marks is None or not (marks := list(self.marks.finditer(text))):
            return np.frombuffer(self._plain(text), "<i4")
        parts, at = [], 0
        for mark in marks:
            parts += [self._plain(text[at : mark.start()]), np.array([self.special[mark[0]]], "<i4").tobytes()]
            at = mark.end()
        return np.frombuffer(b"".join([*parts, self._plain(text[at:])]), "<i4")

    def decode(self, ids: Iterable[int]) -> str:
        """The text that the ids spell; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.labels.__getitem__, ids)).decode("utf-8", "replace")


def _encoded(shared):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared.value

        def full(start: int, stop: int, ids: list[np.ndarray]) -> pa.RecordBatch:
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
            kept = [column[start:stop] for column in batch.columns[2:]]
            return pa.RecordBatch.from_arrays([batch.column(0)[start:stop], lists, *kept], ["doc_id", "ids", *batch.schema.names[2:]])

        for batch in batches:
            start, held, ids = 0, 0, []
            for k, text in enumerate(batch.column(1)):
                ids.append(tokenizer.encode(text.as_py()))
                held += len(ids[-1])
                if held >= IDS_PER_BATCH or k == batch.num_rows - 1:
                    yield full(start, k + 1, ids)
                    start, held, ids = k + 1, 0, []

    return run


def _decoded(shared):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                part = batch.slice(k, 256)
                texts = [shared.value.decode(ids.values.to_numpy().tolist()) for ids in part.column(1)]
                digests = [hashlib.sha256(t.encode()).hexdigest() for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(digests, pa.string())],
                    ["doc_id", "ids", "text", "text_sha256"],
                )

    return run


def encode_texts(
    docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", keep: Sequence[str] = ()
) -> DataFrame:
    """Token ids of whole texts: ``doc_id``, ``ids`` and the columns named in
    ``keep``, one row per input row.

    ``vocabulary`` is the path of a byte-level vocabulary file, read once where
    the job is started.  A null or empty text has no ids.
    """
    spark = docs.sparkSession
    ensure_importable(spark)
    shared = spark.sparkContext.broadcast(Tokenizer(vocabulary))
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), *keep)
    schema = StructType().add("doc_id", "long").add("ids", ArrayType(IntegerType()))
    for name in keep:
        schema.add(docs.schema[name])
    return docs.mapInArrow(_encoded(shared), schema)


def decode_ids(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Adds the ``text`` that ``ids`` spell, and its SHA-256, to ``doc_id`` and ``ids``."""
    spark = encoded.sparkSession
    ensure_importable(spark)
    shared = spark.sparkContext.broadcast(Tokenizer(vocabulary))
    return encoded.select("doc_id", F.coalesce("ids", F.array().cast("array<int>")).alias("ids")).mapInArrow(
        _decoded(shared), "doc_id long, ids array<int>, text string, text_sha256 string"
    )


def vocabulary_path(name: str = VOCABULARY) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of both."""
    path = vocabulary_path()
    encoded = encode_texts(read_table(spark, folder, "documents"), path)
    return decode_ids(encoded, path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.col("text_sha256").alias("decoded_sha256"),
    )
