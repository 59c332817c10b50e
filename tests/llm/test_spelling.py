"""Spelling variants against a comparison of every two words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from trailmark.llm.spelling import letter_runs, spelling_variants


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(words, min_length, min_count):
    counts = {w: n for w, n in Counter(words).items() if w is not None and len(w) >= min_length and n >= min_count}
    found, forms = {}, {}
    for w, n in counts.items():
        others = [(-counts[v], v) for v in counts if near(w, v)]
        best = min(others, default=None)
        forms[w] = best[1] if best and -best[0] >= 2 * n else None
        found[w] = (n, len(others), counts.get(forms[w]))
    out = []
    for w, rest in found.items():
        root = w
        while forms[root]:
            root = forms[root]
        out.append((w, forms[w], root, *rest))
    return sorted(out)


@pytest.mark.parametrize("filter_bytes", [1 << 20, 128])
def test_same_variants_as_comparing_every_pair(spark, filter_bytes):
    rng = random.Random(8)
    words = []
    for _ in range(60):  # made-up words and chains of misspellings, each half as frequent
        word, n = "".join(rng.choice("abcé") for _ in range(rng.randint(3, 9))), rng.choice([4, 9, 40])
        while n:
            words += [word] * n
            at = rng.randrange(len(word))
            word, n = rng.choice([word[:at] + word[at + 1:], word[:at] + rng.choice("abcéü") + word[at:], word[:at] + "b" + word[at + 1:]]), n // 2
    words += ["x" * 70] * 3 + ["x" * 71] * 7 + ["x" * 70 + "y"] * 3 + ["hello\U0001F600"] * 3 + ["hello\U0001F601"] * 8 + [None, "", "a" * 3_000_000]
    table = spark.createDataFrame([(w, 1, "x") for w in words], "word string, n int, near string").repartition(4)
    found = spelling_variants(table, min_length=4, min_count=3, filter_bytes=filter_bytes)
    assert sorted(map(tuple, found.collect())) == brute_force(words, 4, 3)


def test_letter_runs(spark):
    rows = [(1, "Öl, Ärger-x2y ÉTÉ"), (2, None), (3, ""), (4, " 12 ")]
    found = letter_runs(spark.createDataFrame(rows, "doc_id int, text string"), keep=("doc_id",))
    assert sorted(map(tuple, found.collect())) == sorted([(1, "Öl"), (1, "Ärger"), (1, "x"), (1, "y"), (1, "ÉtÉ")])


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
    assert spelling_variants(spark.createDataFrame([("alone",)] * 3, "word string")).collect() == [("alone", None, "alone", 3, 0, None)]
