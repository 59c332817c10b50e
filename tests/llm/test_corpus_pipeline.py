"""The steps of the corpus pipeline on small tables. All texts are made up for the tests."""

from __future__ import annotations

from collections import defaultdict

import pytest

import corpus_pipeline
from tests.conftest import data_dir
from trailmark.llm.mixing import mix_sources
from trailmark.runtime import saved


def test_every_shard_keeps_the_order_of_the_mix(spark):
    rows = [(i, f"text {i // 2 if i < 40 else i} " + "x" * 20_000, "small" if i % 5 == 0 else "big", "old") for i in range(600)]
    docs = saved(spark.createDataFrame(rows, "doc_id long, text string, source string, shard string"), "documents")
    mixed = mix_sources(docs, exponent=0.7).orderBy("mix_slot", "mix_offset").select("doc_id").collect()
    place = {r.doc_id: k for k, r in enumerate(mixed)}
    found = corpus_pipeline.shard(spark, saved(corpus_pipeline.mix(spark, docs, ""), "mixed"), "").collect()
    shards = defaultdict(list)
    for r in sorted(found, key=lambda r: r.slot):
        assert r.text == rows[r.doc_id][1]
        shards[r.shard].append((r.slot, place[r.doc_id]))
    assert sorted(r.doc_id for r in found) == list(range(600)) and len(shards) == 16
    for own in shards.values():
        assert [slot for slot, _ in own] == list(range(len(own)))
        assert [p for _, p in own] == sorted(p for _, p in own)


@pytest.mark.parametrize("name", ["sf0.001", "odd", "empty"])
def test_all_stages_run_on_whole_tables(spark, tmp_path, name):
    folder = str(tmp_path) if name == "empty" else data_dir(name)
    if name == "empty":
        for table in ("documents", "labels", "benchmark"):
            spark.read.parquet(f"{data_dir('odd')}/{table}.parquet").limit(0).write.parquet(f"{folder}/{table}.parquet")
    docs = {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = corpus_pipeline.run(spark, folder).collect()
    assert all(r[:len(docs[r.doc_id])] == docs[r.doc_id] for r in found)
    assert sorted({r.shard for r in found}) == list(range(min(16, len(found))))
    assert len(found) >= len(docs) * 0.6
    texts = [r.text for r in found if r.text]
    assert len(set(texts)) == len(texts)
