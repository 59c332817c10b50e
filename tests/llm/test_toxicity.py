"""Training on all labelled documents and scoring whole tables. All texts are made up for the tests."""

from __future__ import annotations

import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from trailmark.llm import toxicity


def tables(spark, n=600):
    rng = random.Random(2)
    toxic = [i % 4 == 0 for i in range(n)]
    texts = [" ".join(["scum"] * t + [f"w{rng.randrange(200)}" for _ in range(40)]) for t in toxic] + [None, "", "scum " + "fine words " * 50_000]
    docs = spark.createDataFrame([(i, t, 0.5, "x") for i, t in enumerate(texts)], "doc_id long, text string, score double, words string")
    return docs, spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic)] + [(n, 1), (None, 1), (5, None)], "doc_id long, toxic int"), toxic


def test_held_out_documents_are_told_apart(spark):
    docs, labels, toxic = tables(spark)
    model = toxicity.fit(docs, labels.filter(~toxicity.held_out(F.col("doc_id"))))
    found = {r.doc_id: r for r in toxicity.score_documents(docs, model).withColumn("held", toxicity.held_out(F.col("doc_id"))).collect()}
    assert all(r.held == (zlib.crc32(str(i).encode()) % 3 == 1) for i, r in found.items())
    held = [i for i, r in found.items() if r.held and i < len(toxic)]
    assert sum((found[i].score >= toxicity.CUT_OFF) == toxic[i] for i in held) > 0.97 * len(held)
    assert found[600].score == found[601].score < toxicity.CUT_OFF <= found[602].score
    assert found[0].words == "x"


def test_sample_is_bounded_and_repeatable(spark):
    """A part of the examples is bounded, all of them are used, and training gives the same model however rows are dealt."""
    docs, labels, toxic = tables(spark)
    read, saved = [], toxicity.saved
    toxicity.saved = lambda df, label: read.append(saved(df, label)) or read[-1]
    try:
        models = [toxicity.fit(docs.repartition(n), labels, part_bytes=300_000) for n in (1, 5)]
    finally:
        toxicity.saved = saved
    parts = [sorted((r.part, r.words, r.toxic) for r in df.collect()) for df in read]
    assert parts[0] == parts[1] and len(parts[0]) > 1
    # The 600 texts; the null one is none. Nothing is left out.
    assert sum(len(t) for _, _, t in parts[0]) == len(toxic) and sum(sum(t) for _, _, t in parts[0]) == sum(toxic)
    assert all(sum(map(len, words)) < 300_000 for _, words, _ in parts[0])
    assert (models[0].table == models[1].table).all() and (models[0].offsets == models[1].offsets).all()


def test_long_texts_are_examples_as_a_whole(monkeypatch):
    model, text = toxicity._untrained(), np.random.default_rng(1).integers(0, 1 << 16, (50, 2)).astype(np.uint16)
    whole = toxicity._peaks(model, text)
    monkeypatch.setattr(toxicity, "PIECE_WORDS", 7)
    pieces = toxicity._peaks(model, text)
    assert np.allclose(whole[0], pieces[0]) and (whole[1] == pieces[1]).all()
    assert np.allclose(whole[0].ravel(), model.strongest(text, np.array([0, 50]))[0], atol=1e-6)


def test_without_labels_all_scores_are_equal(spark):
    docs, labels, _ = tables(spark, 20)
    found = toxicity.score_documents(docs, toxicity.fit(docs, labels.limit(0))).select("score").distinct().collect()
    assert len(found) == 1 and found[0].score < toxicity.CUT_OFF
    assert toxicity.score_documents(docs.limit(0), toxicity.fit(docs.limit(0), labels)).count() == 0
