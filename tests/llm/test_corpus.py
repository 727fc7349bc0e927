"""Language identification, sharding, mixing, URL filter, neighbours, licenses."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from streamtally.llm import language_id, licenses, mixing, nearest, sharding, url_filter

WORDS = {
    "en": "the of and that with from this have which their would there".split(),
    "de": "der die und nicht eine auch wird durch über werden können zwischen".split(),
    "fr": "les des une dans pour est qui avec être cette également où".split(),
}


@pytest.fixture(scope="module")
def docs(spark):
    rng, rows = random.Random(7), []
    for k in range(600):
        lang = rng.choice(list(WORDS))
        text = " ".join(rng.choices(WORDS[lang], k=rng.randint(5, 80)))
        rows.append((k, text, lang if k % 5 else None, rng.choice(["s0", "s0", "s0", "s1", f"www.x.{lang}"]), len(text), lang))
    rows += [(600, None, None, None, None, None), (601, "", "en", "s1", 0, None), (602, "123 !!", None, "s1", 6, None), rows[0], rows[0]]
    schema = "doc_id long, text string, lang string, source string, n_chars long, language string"
    return spark.createDataFrame(rows, schema).repartition(4).cache()


def test_languages_are_told_on_rows_that_declare_none(docs):
    rows = language_id.identify_languages(docs).collect()
    assert len(rows) == docs.count()
    assert all(r.language == r.record.language and not r.rejected for r in rows if r.record.language)
    assert {r.record.doc_id for r in rows if r.rejected} == {600, 601, 602}


def test_host_tips_the_balance(spark):
    """A text that says nothing takes the language of its host."""
    rows = [("der die und " * 5, "de", "a.example.de")] * 30 + [("the of and " * 5, "en", "b.example.com")] * 30
    found = language_id.identify_languages(
        spark.createDataFrame([*rows, ("xq", None, "a.example.de"), ("xq", None, "b.example.com")], "text string, lang string, source string")
    )
    assert {r.record.source: r.language for r in found.where("record.text = 'xq'").collect()} == {"a.example.de": "de", "b.example.com": "en"}


def test_more_languages_than_a_few(spark):
    """Forty made-up languages with words of their own; one has most of the records."""
    rng, rows = random.Random(3), []
    tags = [a + b for a in "abcdefgh" for b in "vwxyz"]
    words = {t: ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(12)] for t in tags}
    for k in range(1600):
        tag = tags[k % 40] if k < 400 else tags[0]
        rows.append((" ".join(rng.choices(words[tag], k=30)), tag if k % 400 > 39 else None, "s", tag))
    found = language_id.identify_languages(spark.createDataFrame(rows, "text string, lang string, source string, truth string"), training_rows=200)
    assert found.where("language != record.truth OR rejected").count() == 0


def test_a_language_declared_once_is_kept(spark, docs):
    """The words are made up, and no other record has them."""
    rare = spark.createDataFrame([(700, "qamiz wolko tirep zunav " * 6, "eo", "s0", 1, "eo")], docs.schema)
    found = language_id.identify_languages(docs.unionByName(rare)).where("record.doc_id = 700").first()
    assert (found.language, found.rejected) == ("eo", False)


def test_without_declared_languages_texts_stay(spark, docs):
    bare = docs.withColumn("lang", F.lit(None).cast("string"))
    rows = language_id.identify_languages(bare).collect()
    assert len(rows) == docs.count() and all(r.language is None for r in rows)
    assert {r.record.doc_id for r in rows if r.rejected} == {600, 601, 602}
    assert corpus_pipeline.identify_language(spark, bare, "").count() == docs.count() - 3


def test_shards_are_equal_and_numbered(docs):
    rows = sharding.shard_documents(docs, 7).collect()
    assert len(rows) == docs.count()
    sizes, slots = Counter(), {}
    for r in rows:
        sizes[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(sizes) == list(range(7))
    assert max(sizes.values()) - min(sizes.values()) < 0.15 * max(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_copies_beyond_a_shard_are_split(spark):
    docs = spark.range(3000).selectExpr("id doc_id", "'same text' text", "'en' lang", "9L n_chars")
    sizes = Counter(r.shard for r in sharding.shard_documents(docs, target_bytes=25 * 300).collect())
    assert len(sizes) == 10 and max(sizes.values()) < 1.1 * min(sizes.values())


def ideal_mix(blocks, weights, slots):
    """Blocks that each source should have had after ``slots`` blocks, by its exact weight."""
    had, left = dict.fromkeys(blocks, Fraction(0)), Fraction(slots)
    while left:
        live = {s: Fraction(weights[s]) for s in blocks if had[s] < blocks[s]}
        step = min(left / sum(live.values()), *((blocks[s] - had[s]) / w for s, w in live.items()))
        for s, w in live.items():
            had[s] += step * w
        left -= step * sum(live.values())
    return had


@pytest.mark.parametrize(
    "blocks, weights",
    [
        ({"a": 400, "b": 100, "c": 3, "d": 1}, {"a": 1, "b": 2, "c": 3, "d": 4}),
        ({"a": 1}, {"a": 1}),
        ({"a": 50, "b": 50}, {"a": 1, "b": 2}),
        ({"big": 5000, "small": 50}, {"big": 999, "small": 1}),
        ({"big": 1500, **{f"s{k}": 75 for k in range(20)}}, {"big": 4472, **{f"s{k}": 1000 for k in range(20)}}),
    ],
)
def test_schedule_stays_within_a_block_of_the_weights(blocks, weights):
    sources = sorted(((s, n, weights[s]) for s, n in blocks.items()), key=lambda x: (-x[2], x[0]))
    order = list(mixing.schedule(sources, sum(weights.values())))
    assert sorted(order) == sorted((s, k) for s, n in blocks.items() for k in range(n))
    taken = Counter()
    for t, (s, k) in enumerate(order, 1):
        assert k == taken[s]
        taken[s] += 1
        if t % 7 == 0 or t < 100:
            ideal = ideal_mix(blocks, weights, t)
            assert all(abs(taken[x] - ideal[x]) <= 1 for x in blocks)


def test_mix_of_many_sources(spark):
    docs = spark.range(3000).selectExpr("id doc_id", "'some text' text", "concat('host', id % 1200) source")
    rows = mixing.mix_sources(docs, weights={"host1": 2.0, "elsewhere": 0.5}, block_bytes=10).collect()
    assert len(rows) == 3000
    assert len({r.source for r in rows}) == 1200
    assert len({(r.source, r.block) for r in rows}) == len({r.position for r in rows})


def test_mix_places_every_row(docs):
    rows = mixing.mix_sources(docs, weights={"s0": 3.0, "s1": 1.0}, block_bytes=500).collect()
    assert len(rows) == docs.count()
    assert len({(r.source, r.block) for r in rows}) == len({r.position for r in rows})


def test_url_rules_and_parts(spark):
    """The addresses are made up."""
    urls = {
        "http://Example.ORG/es/1?q": ("example.org", "/es/1", "example.org/es/", "block"),
        "https://a.example.org/en/2": ("a.example.org", "/en/2", "org/", "allow"),
        "https://a.example.org/en/12": ("a.example.org", "/en/12", "example.org/en/1", "block"),
        "x://b.com/de/#f": ("b.com", "/de/", "com/de/", "block"),
        "http://notexample.org": ("notexample.org", "", None, None),
        "no scheme": ("", "", None, None),
        None: ("", "", None, None),
    }
    rows = url_filter.filter_urls(spark.createDataFrame([(k, u) for k, u in enumerate(urls)], "page_id long, url string")).collect()
    for r in rows:
        host, path, rule, verdict = urls[r.url]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == (verdict or r.verdict) and r.verdict in ("allow", "block")


def test_url_model_on_held_out_urls(spark):
    """Made-up addresses: blocked ones have many digits and parameters."""
    rng, rows = random.Random(9), []
    for k in range(1200):
        bad = rng.random() < 0.4
        tail = "".join(rng.choices("0123456789" if bad else "abcdefghij", k=12))
        query = "?a=1&b=2&c=3" if bad and rng.random() < 0.8 else ""
        rows.append((f"http://h{k % 9}.example/{tail}{query}", bad, k % 4 == 0))
    data = spark.createDataFrame(rows, "url string, bad boolean, held boolean").cache()
    judged = url_filter.judge_by_looks(data.where("held"), data.where("NOT held").withColumnRenamed("bad", "blocked"))
    right = judged.agg(F.avg((F.col("bad") == F.col("blocked")).cast("double"))).first()[0]
    assert right > 0.95


def brute_force(vectors, query, own):
    usable = lambda v: v is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)
    scores = [(-(np.array(v) * np.array(query)).sum(), k) for k, v in vectors if k != own and usable(v)]
    return [k for _, k in sorted(scores)[:20]]


@pytest.mark.parametrize("factor, least", [(1.0, 1.0), (1.2, 0.9)])
def test_neighbours_and_recall(spark, factor, least, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_NUMBERS", 4000)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 8))
    vectors = [(k, (centres[k % 12] + rng.normal(size=8) * 0.2).tolist()) for k in range(1500)]
    vectors += [(2000 + k, vectors[0][1]) for k in range(400)]  # equal vectors rank by id
    vectors += [(3000, None), (3001, [0.0] * 8), (3002, [float("nan")] * 8), (3020, [None] * 8)]
    odd = [(None, vectors[0][1]), (3040, [9.0] * 7)]
    frame = spark.createDataFrame([*vectors, *odd], "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for r in nearest.nearest_neighbours(frame, frame.where("vec_id % 20 = 0"), factor=factor).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    want = {k: brute_force(vectors, v, k) for k, v in vectors[:1900] if k % 20 == 0}
    assert found.keys() == want.keys()
    hits = sum(len(set(found[k]) & set(want[k])) for k in want)
    assert hits >= least * 20 * len(want)
    assert factor > 1 or found == want


def test_pipeline_stages(spark, docs):
    docs = docs.withColumn("place", F.lit("a column of the input"))
    columns, kept = docs.columns, docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, "")
        assert kept.columns == columns, name
    ids = sorted(r.doc_id for r in kept.collect())
    assert not {600, 601, 602} & set(ids) and len(ids) == len(set(ids)) and len(ids) > 500
    last = corpus_pipeline.STAGES[-1][1](spark, kept, "")
    assert sorted(r.doc_id for r in last.collect()) == ids


def test_token_ids_keep_the_order_of_the_mix(spark, docs, scratch):
    """Small and large files in turn, so that they are not read in the order of their names."""
    texts = docs.where("text IS NOT NULL").withColumn("text", F.expr("repeat(text, 1 + cast(doc_id % 7 AS int))"))
    mixed = corpus_pipeline.mix(spark, texts.dropDuplicates(["doc_id"]), "")
    want = [r.doc_id for r in mixed.collect()]
    mixed.write.option("maxRecordsPerFile", 37).parquet(f"{scratch}/mixed")
    last = corpus_pipeline.tokenize(spark, spark.read.parquet(f"{scratch}/mixed"), "")
    rows = last.repartition(5).orderBy("place").collect()
    assert [r.place for r in rows] == list(range(len(want)))
    assert [r.doc_id for r in rows] == want


def test_empty_tables(spark, docs):
    empty = docs.limit(0)
    assert language_id.identify_languages(empty).collect() == []
    assert sharding.shard_documents(empty, 5).collect() == []
    assert mixing.mix_sources(empty).collect() == []
    assert licenses.scan_licenses(empty).collect() == []
    assert url_filter.filter_urls(spark.createDataFrame([], "page_id long, url string")).collect() == []
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert nearest.nearest_neighbours(vectors, vectors).collect() == []
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, "").collect() == []
