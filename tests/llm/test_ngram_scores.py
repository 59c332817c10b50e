"""Stupid-backoff scores against counting with dictionaries."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter
from math import isclose, log

import numpy as np
import pyarrow as pa
import pytest

from trailmark.llm.jobs import document_language_scores
from trailmark.llm.ngram_scores import GROUP_BLOCKS, _distinct, _groups, _packed, _scores, score_by_ngrams


def by_dictionary(texts, order, backoff=0.4, least=2):
    split = [(t or "").encode().lower().split() for t in texts]
    counts = Counter(tuple(w[i:i + n]) for w in split for n in range(1, order + 1) for i in range(len(w) - n + 1))
    total = sum(map(len, split))

    def score(gram):
        if len(gram) == 1:
            return log(counts[gram] / total)
        if counts[gram] >= least:
            return log(counts[gram] / counts[gram[:-1]])
        return log(backoff) + score(gram[1:])

    return [(len(w), sum(score(tuple(w[max(0, i - order + 1):i + 1])) for i in range(len(w)))) for w in split]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_dictionary_counts(spark, order):
    rng = random.Random(order)
    texts = [" ".join(rng.choice("a b c dd Ee f g".split()) for _ in range(rng.randint(0, 40))) for _ in range(60)]
    texts += [None, "", " \n ", "only", texts[0], texts[0]]
    rows = list(enumerate(texts))
    found = {r.doc_id: r for r in score_by_ngrams(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), order=order).collect()}
    assert len(found) == len(texts)
    for i, (n, score) in enumerate(by_dictionary(texts, order)):
        assert found[i].n_words == n and isclose(found[i].log_score, score, rel_tol=1e-9, abs_tol=1e-9)
        assert (found[i].mean_log_score is None) == (n == 0)


def test_the_job_scores_words_by_the_two_before_them(spark, tmp_path):
    texts = ["a b c", "a b c", "x b d", "x b d"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r.log_score for r in document_language_scores(spark, str(tmp_path)).collect()}
    assert all(isclose(found[i], score) for i, (_, score) in enumerate(by_dictionary(texts, 3)))


def test_texts_stay_where_they_are_when_counts_come_back(spark):
    # Only the counts are shuffled, once for the tables and once on their way back.
    scored = score_by_ngrams(spark.createDataFrame([(1, "a b"), (2, "a b c")], "doc_id long, text string"))
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2 and "Exchange hashpartitioning(part" in plan


def test_groups_of_blocks_share_their_ngrams():
    rng = random.Random(7)
    texts = [" ".join(rng.choice("a b c dd e".split()) for _ in range(30)).encode() for _ in range(6)]
    batches = [pa.RecordBatch.from_pydict({"id": [i], "text": pa.array([t], pa.binary())}) for i, t in enumerate(texts)]
    groups = [row for batch in _groups(iter(batches)) for row in batch.to_pylist()]
    assert [len(g["blocks"]) for g in groups] == [GROUP_BLOCKS] * (6 // GROUP_BLOCKS)
    known, counts = _distinct(groups[0]["blocks"], 2)
    expected = Counter(tuple(w[i:i + n]) for w in map(bytes.split, texts[:GROUP_BLOCKS]) for n in (1, 2) for i in range(len(w) - n + 1))
    assert sorted(counts) == sorted(expected.values()) and (known[1:] > known[:-1]).all()


def test_scoring_a_group_takes_little_memory():
    rng = random.Random(3)
    texts = [" ".join(str(rng.randrange(5000)) for _ in range(50_000)).encode() for _ in range(GROUP_BLOCKS)]
    batches = [pa.RecordBatch.from_pydict({"id": [i], "text": pa.array([t], pa.binary())}) for i, t in enumerate(texts)]
    group = next(_groups(iter(batches)))
    known, counts = _distinct(group.to_pylist()[0]["blocks"], 3)
    answers = pa.array([[{"part": 0, "totals": _packed(counts.astype(np.uint64))}]])
    batch = pa.RecordBatch.from_arrays([group.column("blocks"), answers], ["blocks", "answers"])
    tracemalloc.start()
    try:
        assert sum(b.num_rows for b in _scores(3, 0.4, 2, 50_000 * GROUP_BLOCKS)(iter([batch]))) == GROUP_BLOCKS
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 52 * len(known)


def test_empty_table(spark):
    assert score_by_ngrams(spark.createDataFrame([], "doc_id long, text string, block int")).count() == 0
