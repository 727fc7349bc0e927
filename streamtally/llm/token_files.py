"""Token-id files compressed by grammars (Re-Pair).

Documents are encoded in id order and packed into blocks.  Within a block,
pairs of ids that occur often are replaced by a new symbol, and again pairs of
those.  The rules and the length that each symbol expands to are stored beside
the symbols, so one document, or a range of its ids, is decoded without the
rest of its block.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterable, Iterator, Mapping
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from streamtally.llm.bpe import byte_letters, vocabulary_path
from streamtally.sources.tables import read_table
from streamtally.streaming.storage import new_job_dir
from streamtally.workers import ensure_importable

VOCABULARY = "word_bpe_49k.json"
END_ID = 2  # closes every document
BLOCK_CHARS = 6_000_000
ROUNDS = 6  # each replaces pairs of what the one before has made
LEAST_COUNT = 24  # a pair seen less often is not worth a rule
MOST_RULES = 8192  # added in a round
SLOTS = 1 << 20  # pairs are first counted by a hash of 20 bits
MOST_REMEMBERED = 1_000_000
# How the vocabulary spells bytes; spaces part words.
BYTE_LETTERS = {byte: letter for letter, byte in byte_letters().items() if byte != ord(" ")}
BLOCKS = "shard int, block int, n_ids long, doc_ids array<long>, lengths binary, ends binary, rules binary, expands binary, symbols binary"


def _plain_letters(word: str) -> str:
    """The word composed and lower-cased, if it is letters alone before and
    after; else "".  A capital sigma is left out, as Python lower-cases it by
    its place in the word."""
    if not word.isalpha() or "Σ" in word:
        return ""
    plain = word.lower() if word.isascii() else unicodedata.normalize("NFC", word).lower()
    return plain if plain.isalpha() else ""


class WordCache:
    """Encodes texts with the tokenizers library, each distinct word once.

    Words of these vocabularies never span white space and do not depend on
    case, so the ids of a text are those of its parts between spaces.  Texts
    that spell a special token, in any case, are encoded whole.

    Parts made of letters alone, perhaps closed by punctuation, need neither
    the normaliser nor the splitting pattern.  Their letters go through a
    tokenizer that has the same vocabulary and only parts words at white space;
    the punctuation is a word of its own.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content.encode().lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        spaced = json.loads(vocabulary) | {"normalizer": None, "pre_tokenizer": {"type": "WhitespaceSplit"}}
        self.spaced = Tokenizer.from_str(json.dumps(spaced))
        self.spaced.no_truncation()
        self.spaced.no_padding()
        ids = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(ids.values()) + 1, bool)  # tokens that end a word
        self.closes[[n for token, n in ids.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}

    def _ids(self, text: str, tokenizer: Tokenizer | None = None) -> np.ndarray:
        found = (tokenizer or self.tokenizer).encode_batch_fast([text], add_special_tokens=False)
        return np.array(found[0].ids, "<u4")

    def _learn(self, words: list[str]) -> None:
        plain, closed = {}, []
        for word in words:
            letters = word.rstrip(punctuation)
            if not (spelled := _plain_letters(letters)):
                self.known[word] = self._ids(word).tobytes()
                continue
            if letters not in self.known:
                plain[letters] = spelled
            if letters != word:
                closed.append((word, letters, word[len(letters) :]))
        new, spelled = list(plain), list(plain.values())
        for k in range(0, len(new), 1000):
            text = " ".join(spelled[k : k + 1000])
            if not text.isascii():
                text = text.encode().decode("latin-1").translate(BYTE_LETTERS)
            ids = self._ids(text, self.spaced)
            data, ends = ids.tobytes(), ((np.flatnonzero(self.closes[ids]) + 1) * 4).tolist()
            self.known.update((w, data[a:b]) for w, a, b in zip(new[k : k + 1000], [0, *ends], ends))
        for word, letters, end in closed:
            if end not in self.known:
                self.known[end] = self._ids(end).tobytes()
            self.known[word] = self.known[letters] + self.known[end]

    def _words(self, words: list[str]) -> list[bytes]:
        found = list(map(self.known.get, words))
        if missing := [k for k, ids in enumerate(found) if ids is None]:
            if len(self.known) > MOST_REMEMBERED:
                self.known.clear()
            self._learn([words[k] for k in missing])
            for k in missing:
                found[k] = self.known[words[k]]
        return found

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts one after another, each text closed by END_ID, and
        how many ids each has."""
        data = [(text or "").encode().lower().replace(b"\n", b" ") for text in texts]
        whole = {k: self._ids(texts[k]) for k, d in enumerate(data) if any(s in d for s in self.special)}
        for k in whole:
            data[k] = b""
        parts = pc.split_pattern(pa.array(data, pa.large_binary()).cast(pa.large_string()), " ")
        words = parts.flatten().dictionary_encode()
        ids = self._words(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        sizes = np.array([len(i) // 4 for i in ids], np.int64)
        starts = np.cumsum(sizes) - sizes
        at = words.indices.to_numpy()
        per_word = sizes[at]
        stops = np.cumsum(per_word)
        places = np.repeat(starts[at] - stops + per_word, per_word) + np.arange(stops[-1] if len(stops) else 0)
        found = np.frombuffer(b"".join(ids), "<u4")[places]
        ends = np.r_[0, stops][parts.offsets.to_numpy()[1:]]
        lengths = np.diff(ends, prepend=0) + 1
        if whole:
            pieces = np.split(found, ends[:-1])
            for k, own in whole.items():
                pieces[k], lengths[k] = own, len(own) + 1
            found, ends = np.concatenate(pieces), np.cumsum(lengths - 1)
        return np.insert(found, ends, END_ID), lengths


def _short_hash(pairs: np.ndarray) -> np.ndarray:
    return ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int64)


def compress(ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Replace frequent pairs within documents that end before ``ends``.

    Returns the symbols, their document ends, the rules (two symbols each) and
    the number of ids that each rule expands to.  Symbols from the first free
    number on stand for rules; it is stored as the rules' first row.
    """
    first = int(ids.max(initial=0)) + 1
    symbols, ends = ids.astype(np.uint64), ends.copy()
    rules, expands = [], [np.ones(first, np.int64)]
    made = first
    for _ in range(ROUNDS):
        pairs = symbols[:-1] << np.uint64(32) | symbols[1:]
        inside = np.ones(len(pairs), bool)
        inside[ends[:-1] - 1] = False
        slots = _short_hash(pairs)
        across = np.bincount(slots[~inside], minlength=SLOTS)
        filled = np.bincount(slots, minlength=SLOTS) - across >= LEAST_COUNT
        likely = np.flatnonzero(filled[slots] & inside)  # no pair seen often is left out
        kept = pairs[likely]
        chosen, counts = np.unique(kept, return_counts=True)
        often = np.flatnonzero(counts >= LEAST_COUNT)
        if len(often) > MOST_RULES:
            often = np.sort(often[np.argsort(-counts[often], kind="stable")[:MOST_RULES]])
        if not len(often):
            break
        chosen = chosen[often]
        by_slot = np.zeros(SLOTS, np.int64)
        by_slot[_short_hash(chosen)] = np.arange(len(chosen))
        rule = by_slot[slots[likely]]
        other = np.flatnonzero(chosen[rule] != kept)  # no rule, or one that shares its slot
        rule[other] = np.minimum(np.searchsorted(chosen, kept[other]), len(chosen) - 1)
        same = chosen[rule] == kept
        hits, rule = likely[same], rule[same]
        runs = np.flatnonzero(np.r_[True, np.diff(hits) > 1])  # overlapping pairs: every second one counts
        even = (np.arange(len(hits)) - np.repeat(runs, np.diff(np.r_[runs, len(hits)]))) % 2 == 0
        hits, rule = hits[even], rule[even]
        symbols[hits] = made + rule
        stay = np.ones(len(symbols), bool)
        stay[hits + 1] = False
        symbols, ends = symbols[stay], np.cumsum(stay)[ends - 1]
        both = np.column_stack([chosen >> np.uint64(32), chosen & np.uint64(0xFFFFFFFF)]).astype(np.int64)
        sizes = np.concatenate(expands)
        rules.append(both)
        expands.append(sizes[both].sum(axis=1))
        made += len(chosen)
    rules = np.concatenate([np.array([[first, 0]]), *rules])
    return symbols.astype("<u4"), ends, rules.astype("<u4"), np.concatenate([[0], *expands[1:]]).astype("<u4")


def expand(symbols: np.ndarray, rules: np.ndarray) -> np.ndarray:
    """The ids that the symbols stand for."""
    first = int(rules[0, 0])
    while len(made := np.flatnonzero(symbols >= first)):
        twice = np.ones(len(symbols), np.int64)
        twice[made] = 2
        at = np.cumsum(twice) - twice
        wider = np.repeat(symbols, twice)
        both = rules[symbols[made] - first + 1]
        wider[at[made]], wider[at[made] + 1] = both[:, 0], both[:, 1]
        symbols = wider
    return symbols


def _packed(vocabulary: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, shard, block = _word_cache(vocabulary), TaskContext.get().partitionId(), 0
        doc_ids, texts, held = [], [], 0

        def full() -> pa.RecordBatch:
            ids, lengths = words.encode(texts)
            symbols, ends, rules, expands = compress(ids, np.cumsum(lengths))
            blobs = [x.tobytes() for x in (lengths.astype("<u4"), ends.astype("<u4"), rules, expands, symbols)]
            columns = [pa.array([shard], pa.int32()), pa.array([block], pa.int32()), pa.array([len(ids)], pa.int64()), pa.array([doc_ids], pa.list_(pa.int64()))]
            columns += [pa.array([x], pa.binary()) for x in blobs]
            return pa.RecordBatch.from_arrays(columns, ["shard", "block", "n_ids", "doc_ids", "lengths", "ends", "rules", "expands", "symbols"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                texts.append(text.as_py())
                held += len(texts[-1] or "") + 1
                if held >= BLOCK_CHARS:
                    yield full()
                    block, doc_ids, texts, held = block + 1, [], [], 0
        if texts:
            yield full()

    return run


_caches: dict[int, WordCache] = {}


def _word_cache(vocabulary: str) -> WordCache:
    """One cache for each vocabulary, kept by the worker between tasks."""
    key = hash(vocabulary)
    if key not in _caches:
        _caches.clear()
        _caches[key] = WordCache(vocabulary)
    return _caches[key]


def _unpacked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            lengths, ends, rules, symbols = (np.frombuffer(row[c], "<u4") for c in ("lengths", "ends", "rules", "symbols"))
            ids = memoryview(expand(symbols, rules.reshape(-1, 2)).tobytes())
            stops = np.cumsum(lengths, dtype=np.int64).tolist()
            starts = [0, *stops[:-1]]
            for k in range(0, len(stops), 1000):
                own = slice(k, k + 1000)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"][own], pa.int64()),
                        pa.array([row["before"] + s for s in starts[own]], pa.int64()),
                        pa.array([bytes(ids[4 * a : 4 * b]) for a, b in zip(starts[own], stops[own])], pa.binary()),
                    ],
                    ["doc_id", "start", "ids"],
                )


def decode_range(block: Mapping, document: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of one document of a block (by its place there).

    Walks symbols by the lengths they expand to and expands only those that
    overlap the range.
    """
    ends, rules, expands, symbols = (np.frombuffer(block[c], "<u4") for c in ("ends", "rules", "expands", "symbols"))
    rules = rules.reshape(-1, 2)
    own = symbols[ends[document - 1] if document else 0 : ends[document]]
    first = rules[0, 0]
    sizes = np.where(own < first, 1, expands[np.where(own < first, 0, own.astype(np.int64) - first + 1)]).astype(np.int64)
    stops = np.cumsum(sizes)
    a, b = np.searchsorted(stops, start, "right"), np.searchsorted(stops, stop, "left") + 1
    skipped = int(stops[a - 1]) if a else 0
    return expand(own[a:b], rules)[start - skipped : stop - skipped]


def write_token_files(docs: DataFrame, path: str, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode whole texts and write them to Parquet files at ``path``.

    ``vocabulary`` is the path of a word-level vocabulary file of the
    tokenizers library.  Documents are in ascending order of id (nulls first)
    by (shard, block, place in the block), each closed by END_ID; a null text
    has that id only.
    """
    ensure_importable(docs.sparkSession)
    with open(vocabulary, encoding="utf-8") as f:
        content = f.read()
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_packed(content), BLOCKS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start`` (ids of all documents
    before it) and ``ids``, as little-endian unsigned 32-bit numbers."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    before = lambda window: F.coalesce(F.sum("n_ids").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    shards = shards.select("shard", before(Window.orderBy("shard")).alias("shard_start"))
    starts = blocks.select("shard", "block", before(Window.partitionBy("shard").orderBy("block")).alias("start"))
    starts = starts.join(shards, "shard").select("shard", "block", (F.col("start") + F.col("shard_start")).alias("before"))
    return blocks.join(starts, ["shard", "block"]).mapInArrow(_unpacked, "doc_id long, start long, ids binary")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes token files of all documents, reads them back, and returns each
    document's place among all ids, its length and a checksum of its ids."""
    path = new_job_dir(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path, vocabulary_path(VOCABULARY))
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
