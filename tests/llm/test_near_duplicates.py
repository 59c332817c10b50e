"""Near-duplicate search against a comparison of every two documents."""

from __future__ import annotations

import random

import pytest

from trailmark.llm import near_duplicates as near_duplicates_module
from trailmark.llm.near_duplicates import BAND_ROWS, band_count, fewest_matches, near_duplicates


def brute_force(rows, percent):
    """Sets of word shingles compared pair by pair; returns id -> (set size, smallest linked id)."""
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in ids}


def made_up_corpus(seed: int) -> list[tuple]:
    """Texts made up for the test: families of copies that drift apart, exact copies and odd rows."""
    rng = random.Random(seed)
    words = [f"w{k}" for k in range(400)] + ["É", "é", "Ab"]
    texts = []
    for _ in range(12):
        text = [rng.choice(words) for _ in range(rng.randint(3, 150))]
        for _ in range(rng.choice([1, 2, 3, 25])):
            texts.append(" ".join(text))
            text = list(text)
            text[rng.randrange(len(text))] = rng.choice(words)
    texts += [None, "", "  \n", "one", "ONE", "one two", "x" * 3_000_000, "a b c d e", "a\tb\x0bc d  e", texts[0].upper()]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("seed, cell_bytes", [(1, near_duplicates_module.CELL_BYTES), (2, 5_000)])
def test_same_components_as_comparing_every_pair(spark, monkeypatch, seed, cell_bytes):
    monkeypatch.setattr(near_duplicates_module, "CELL_BYTES", cell_bytes)
    rows = made_up_corpus(seed)
    expected = brute_force(rows, 85)
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_odd_tables(spark):
    schema = "doc_id long, text string, node string, bucket int"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c d e f", "x", 1), (4, "a b c d e f", None, None), (4, "a b c d e f", None, None), (5, "A b c d e f", "y", 2)]
    found = sorted(map(tuple, near_duplicates(spark.createDataFrame(rows, schema)).collect()), key=str)
    assert found == [(4, 2, 4, True), (4, 2, 4, True), (5, 2, 4, False), (None, 2, None, True)]


def test_fewest_matches_keep_pairs_at_the_threshold():
    from math import comb
    for n, fewest in fewest_matches(0.85, 1e-6).items():
        lost = sum(comb(n, m) * 0.85**m * 0.15**(n - m) for m in range(fewest))
        assert lost < 1e-5 and fewest > n // 4


@pytest.mark.parametrize("threshold", [0.7, 0.8, 0.85, 1.0])
def test_pairs_at_the_threshold_share_a_band(threshold):
    assert (1 - threshold**BAND_ROWS) ** band_count(threshold, 1e-6) <= 1e-6
