"""Learned operators on held-out documents, the mix of sources, and the pipeline's stages."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from llm_samples import SCHEMA, sentence

import corpus_pipeline
from shopcast.llm import language, mixing, quality
from shopcast.llm.arrays import held_out


@pytest.fixture(scope="module")
def two_languages(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng, lang, rng.randint(3, 60)), lang, f"s{i % 5}", 0) for i, lang in enumerate(["aa", "bb"] * 200)]
    return spark.createDataFrame(rows, SCHEMA).cache()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    net = language._start(["a", "b", "c"], 3, rng)
    for name in ("table", "mix", "out", "bias"):
        setattr(net, name, getattr(net, name).astype(np.float64))
    data, label = rng.integers(0, 256, (6, 5)), rng.integers(0, 3, 5)
    _, grads = language._gradients(net, data, label)
    for weights, grad in zip((net.mix, net.out, net.bias), grads[1:]):
        for at in list(np.ndindex(weights.shape))[::7]:
            kept = weights[at]
            weights[at] = kept + 1e-2
            above, _ = language._gradients(net, data, label)
            weights[at] = kept - 1e-2
            below, _ = language._gradients(net, data, label)
            weights[at] = kept
            assert abs((above - below) / 2e-2 - grad[at]) < 2e-3


def test_languages_of_held_out_documents(two_languages, make_docs, odd_texts):
    net = language.fit_language_model(two_languages, steps=80)
    named = language.identify_languages(two_languages.where(held_out(F.col("doc_id"))), net)
    assert named.agg(F.avg((F.col("language.lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.95
    odd = [r.language for r in language.identify_languages(make_docs(odd_texts), net).orderBy("doc_id").collect()]
    assert [odd[i].lang_pred for i in (0, 1, 2, 3, 9)] == ["und", "und", "und", "aa", "bb"]
    assert all(0 <= x.score <= 1 for x in odd)
    nothing = language.fit_language_model(two_languages.limit(0))
    assert {r.language.lang_pred for r in language.identify_languages(make_docs(["", None, "1"]), nothing).collect()} == {"und"}


def test_quality_of_held_out_documents(spark, make_docs, odd_texts):
    rng = random.Random(4)
    good = [sentence(rng, rng.choice(["aa", "bb"]), rng.randint(20, 80)) for _ in range(450)]
    bad = [" ".join(w + rng.choice(["###", "$$$"]) for w in sentence(rng, "aa", 40).split()) for _ in range(75)]
    bad += [(sentence(rng, "bb", 4) + " ") * 12 for _ in range(75)]
    docs = make_docs(good + bad)
    labels = spark.createDataFrame([(i, int(i < 450)) for i in range(0, 600, 2)], "doc_id long, quality int")
    model = quality.fit_quality_model(docs, labels, steps=300)
    scored = docs.where(held_out(F.col("doc_id"))).select(
        "doc_id", (quality.predict_quality(model, F.col("text")) >= quality.GOOD).alias("good")).collect()
    assert np.mean([r.good == (r.doc_id < 450) for r in scored]) > 0.95
    scores = [r.s for r in make_docs(odd_texts).select(quality.predict_quality(model, F.col("text")).alias("s")).collect()]
    assert len(scores) == len(odd_texts) and all(0 <= s <= 1 for s in scores)
    unlearned = quality.fit_quality_model(docs.limit(0), labels.limit(0))
    assert make_docs(["a"]).select(quality.predict_quality(unlearned, F.col("text"))).first()[0] == 0.5


def test_every_source_stays_within_one_block_of_its_weight(spark):
    weights = {"a": 5.0, "b": 3.0, "c": 1.0, "d": 1.0}
    sizes = {"a": 400, "b": 200, "c": 90, "d": 80, None: 30}
    rows = [(i, s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, source string").withColumns(
        {"units": F.lit("own"), "nth": F.lit("own"), "slot": F.lit("replaced")})
    mixed = mixing.mix_sources(docs, weights | {"": 0.5}, block_docs=5)
    assert mixed.columns == ["doc_id", "source", "units", "nth", "slot", "position", "balanced"]
    got = sorted(mixed.collect(), key=lambda r: r.position)
    assert sorted(r.doc_id for r in got) == list(range(800)) and len({r.position for r in got}) == 800
    slots = {}
    for r in got:
        assert slots.setdefault(r.slot, r.source) == r.source
    end = max(r.slot for r in got if r.balanced) + 1
    share, done = {**weights, None: 0.5}, Counter()
    assert end > 30
    for slot in range(end):
        done[slots[slot]] += 1
        assert all(abs(done[s] - (slot + 1) * w / 10.5) < 1 for s, w in share.items())
    assert mixing.mix_sources(docs.limit(0)).count() == 0


@pytest.mark.parametrize("n_sources", [2, 7, 60, 1000])
def test_random_mixes_follow_release_times_and_deadlines(n_sources):
    rng = random.Random(n_sources)
    for _ in range(40 if n_sources < 100 else 1):
        weights = mixing.whole_weights([rng.choice([rng.random(), 10 * rng.random(), 1e-3]) for _ in range(n_sources)])
        total, length = sum(weights), min(4000, 40 * n_sources)
        slots = mixing.fair_schedule(weights, [length * w // total + 2 for w in weights])
        order = dict(sorted((slot, i) for i, own in enumerate(slots) for slot in own))
        assert list(order) == list(range(len(order)))
        done = [0] * n_sources
        for slot in range(length):
            # By definition: of all sources whose next block is released, the one whose block is due first.
            released = [i for i, w in enumerate(weights) if done[i] * total // w <= slot]
            due = min(released, key=lambda i: (-(-(done[i] + 1) * total // weights[i]), i))
            assert order[slot] == due
            done[due] += 1
            assert all(abs(n * total - (slot + 1) * w) < total for n, w in zip(done, weights))


def test_sources_of_weight_zero_come_last_and_large_corpora_get_large_blocks(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MOST_BLOCKS", 10)
    docs = spark.range(900).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 300, "none").otherwise("some").alias("source"))
    got = sorted(mixing.mix_sources(docs, {"none": 0, "some": 2}, block_docs=1).collect(), key=lambda r: r.position)
    assert [r.source for r in got] == ["some"] * 600 + ["none"] * 300 and len({r.slot for r in got}) == 11
    with pytest.raises(ValueError, match="negative"):
        mixing.whole_weights([1.0, -1.0])


def test_a_long_tail_of_sources_takes_no_more_than_its_weight(spark):
    docs = spark.range(12_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 3000, "large").otherwise(
        F.concat(F.lit("s"), (F.col("id") % 3000).cast("string"))).alias("source"))
    third = 1500 * 3 ** mixing.TEMPERATURE   # half of what the 3,000 small ones weigh together
    mixed = mixing.mix_sources(docs, {"large": third}, block_docs=1).where("balanced").collect()
    order = [r.source for r in sorted(mixed, key=lambda r: r.slot)]
    assert [r.slot for r in sorted(mixed, key=lambda r: r.slot)] == list(range(len(order))) and len(order) > 4000
    done = 0
    for slot, source in enumerate(order):
        done += source == "large"
        assert abs(done - (slot + 1) / 3) < 1


def test_numbering_is_the_same_however_many_buckets(spark, monkeypatch):
    docs = spark.range(500).select(F.col("id").alias("doc_id"), F.lit("only").alias("source"))
    monkeypatch.setattr(mixing, "BUCKET_DOCS", 40)
    got = mixing.mix_sources(docs, block_docs=10)
    assert sorted(r.position for r in got.collect()) == list(range(500))


def test_stages_keep_clean_documents_and_columns(spark, two_languages, scratch):
    rng = random.Random(9)
    passage = sentence(rng, "aa", 30)
    copied = sentence(rng, "bb", 2000)
    extra = [(1000, copied, "bb", "s1", 0), (1001, copied + " end", "bb", "s2", 0), (1002, f"x {passage} y", "aa", "s1", 0),
             (1003, None, None, None, None), (1004, "12 34", "aa", "s1", 0)]
    docs = two_languages.union(spark.createDataFrame(extra, SCHEMA)).withColumns(
        {"language": F.lit("own"), "n_removed": F.lit("own"), "fp": F.lit("own")})
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    mixed = corpus_pipeline.run(spark, scratch)
    assert mixed.columns == [*docs.columns, "slot", "position", "balanced"]
    rows = mixed.collect()
    ids = {r.doc_id for r in rows}
    assert 1000 in ids and not ids & {1001, 1002, 1003, 1004}
    assert len(ids & set(range(400))) > 390 and {(r.language, r.n_removed, r.fp) for r in rows} == {("own", "own", "own")}
