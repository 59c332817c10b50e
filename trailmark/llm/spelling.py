"""Groups spelling variants: words one letter apart, each pointing to its most frequent neighbour.

Comparing every two words is out of the question, and so is shuffling every
possible edit of every word.  Instead the vocabulary goes into blocked Bloom
filters, one for each word length, that are broadcast.  Tasks generate the
deletions and replacements of their words as hashes, without building strings,
and probe the filters; insertions are found from the longer word's side.  Only
positives are shuffled, as hashes, to a join with the vocabulary, in which
comparing the words themselves removes the false ones.

A broadcast holds ``FILTER_BYTES`` at most: a larger vocabulary is searched in
several passes, a few word lengths each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.llm.words import mixed, slices
from trailmark.runtime import saved

LATIN_LETTERS = "a-zÀ-ÿ"
FILTER_BYTES = 64 << 20
BITS_PER_WORD = 16
# Words of this length or more share one filter.
LONG = 64
# Edits whose hashes a task holds at once.
_EDITS = 1 << 20
_BASE = 0x9E3779B97F4A7C15


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each word length, the places of its words in the list and their code points."""
    lengths = np.array([len(w) for w in words])
    for n in np.unique(lengths[lengths > 0]):
        at = np.flatnonzero(lengths == n)
        points = np.frombuffer("".join([words[i] for i in at]).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        yield at, points.reshape(-1, n)


def _letter_values(points: np.ndarray) -> np.ndarray:
    return mixed(points.astype(np.uint64) + np.uint64(1))


def word_hashes(words: list[str]) -> np.ndarray:
    """A polynomial over the letters, from which the hash of any edit follows in one step."""
    out = np.zeros(len(words), dtype=np.uint64)
    for at, points in _by_length(words):
        out[at] = (_letter_values(points) * _powers(points.shape[1])).sum(axis=1, dtype=np.uint64)
    return out


def _bits(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """A word's block and, for each of the block's eight numbers, the bit that the word sets there."""
    spread = mixed(hashes)
    block = ((spread >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
    places = (mixed(spread)[..., None] >> np.arange(0, 48, 6, dtype=np.uint64)) & np.uint64(63)
    return block.astype(np.int64), np.uint64(1) << places


class Filters:
    """Bloom filters of some word lengths, laid out one after another in ``blocks`` of eight numbers."""

    def __init__(self, layout: dict[int, tuple[int, int]], letters: dict[int, np.ndarray], blocks: np.ndarray):
        self.layout, self.letters, self.blocks = layout, letters, blocks

    def hold(self, hashes: np.ndarray, length: int) -> np.ndarray:
        """Whether each hash may be that of a word of this length."""
        start, size = self.layout[min(length, LONG)]
        block, bits = _bits(hashes, size)
        return ((self.blocks[start + block] & bits) == bits).all(axis=-1)

    def edits(self, points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """(row, place, letter, hash) of every deletion (letter 0) and replacement that a filter holds.

        Of each pair of words only one finds the other: the longer one, or the one with the smaller letter.
        """
        n = points.shape[1]
        powers, values = _powers(n), _letter_values(points)
        terms = values * powers
        before = np.cumsum(terms, axis=1, dtype=np.uint64) - terms
        whole = before[:, -1] + terms[:, -1]
        if n > 1 and min(n - 1, LONG) in self.layout:
            shorter = before + (whole[:, None] - before - terms) * np.uint64(pow(_BASE, -1, 2**64))
            fresh = np.ones(points.shape, dtype=bool)  # leaving out either of two equal neighbours gives the same word
            fresh[:, 1:] = points[:, 1:] != points[:, :-1]
            row, place = np.nonzero(fresh)
            found = self.hold(shorter[row, place], n - 1)
            yield row[found], place[found], np.zeros(found.sum(), dtype=np.uint32), shorter[row, place][found]
        letters = self.letters.get(min(n, LONG), ())
        if len(letters):
            at_once = max(1, _EDITS // (len(points) * len(letters)))
            worth = _letter_values(letters)
            for low in range(0, n, at_once):
                part = slice(low, low + at_once)
                row, place, letter = np.nonzero(letters > points[:, part, None])
                place += low
                hashes = whole[row] + (worth[letter] - values[row, place]) * powers[place]
                found = self.hold(hashes, n)
                yield row[found], place[found], letters[letter[found]], hashes[found]


def _vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "word"):
        hashes = word_hashes(batch.column("word").to_pylist()).view(np.int64)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hashes)], [*batch.schema.names, "hash"])


def _filters(vocabulary: DataFrame, sizes: dict[int, int], lengths: list[int], filter_bytes: int) -> Filters:
    """Build the filters of some lengths: tasks set bits, Spark merges the blocks, the driver gets them once."""
    layout, start = {}, 0
    for length in lengths:
        layout[length] = (start, _blocks(sizes[length], filter_bytes))
        start += layout[length][1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, length = batch.column("hash").to_numpy().view(np.uint64), batch.column("length").to_numpy()
            block, bits = np.zeros(len(hashes), dtype=np.int64), np.zeros((len(hashes), 8), dtype=np.uint64)
            for n in np.unique(length):
                of = length == n
                block[of], bits[of] = _bits(hashes[of], layout[n][1])
                block[of] += layout[n][0]
            yield pa.RecordBatch.from_arrays([pa.array(block), *[pa.array(b.copy().view(np.int64)) for b in bits.T]], names)

    names = ["block", *[f"b{k}" for k in range(8)]]
    own = vocabulary.filter(F.col("length").isin(lengths))
    merged = (own.select("hash", "length").mapInArrow(run, ", ".join(f"{c} bigint" for c in names))
              .groupBy("block").agg(*[F.bit_or(c).alias(c) for c in names[1:]]).toArrow())
    blocks = np.zeros((start, 8), dtype=np.uint64)
    for k, name in enumerate(names[1:]):
        blocks[merged["block"].to_numpy(), k] = merged[name].to_numpy().view(np.uint64)
    letters = own.select("length", F.explode(F.split("word", "")).alias("letter")).distinct().filter("letter != ''").collect()
    used = {n: np.array(sorted(ord(r.letter) for r in letters if r.length == n), dtype=np.uint32) for n in lengths}
    return Filters(layout, used, blocks)


def _blocks(words: int, filter_bytes: int) -> int:
    return min(-(-words * BITS_PER_WORD // 512), filter_bytes // 64)


def _passes(sizes: dict[int, int], filter_bytes: int) -> list[list[int]]:
    passes, room = [], 0
    for length in sorted(sizes):
        need = _blocks(sizes[length], filter_bytes)
        if need > room:
            passes.append([])
            room = filter_bytes // 64
        passes[-1].append(length)
        room -= need
    return passes


def near_words(vocabulary: DataFrame, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """Pairs of words that differ by one letter inserted, deleted or replaced, each pair in both orders.

    ``vocabulary`` is a saved table of distinct (word, n, length, hash);
    returns (word, n, near, near_n).
    """
    spark = vocabulary.sparkSession
    sizes = {r["length"]: r["count"] for r in vocabulary.groupBy("length").count().collect()}
    found = spark.createDataFrame([], "source bigint, place int, letter int, hash bigint")
    for lengths in _passes(sizes, filter_bytes):
        filters = spark.sparkContext.broadcast(_filters(vocabulary, sizes, lengths, filter_bytes))

        def run(batches: Iterator[pa.RecordBatch], filters=filters) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "word"):
                hashes = batch.column("hash").to_numpy()
                for at, points in _by_length(batch.column("word").to_pylist()):
                    for low in range(0, len(at), 1024):
                        for row, place, letter, edit in filters.value.edits(points[low:low + 1024]):
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(hashes[at[low + row]]), pa.array(place.astype(np.int32)), pa.array(letter.astype(np.int32)),
                                 pa.array(edit.view(np.int64))], ["source", "place", "letter", "hash"])

        reach = lengths + [n + 1 for n in lengths if n < LONG]
        found = found.union(vocabulary.filter(F.col("length").isin(reach)).select("word", "hash").mapInArrow(run, found.schema))

    words = vocabulary.select("word", "n", "hash")
    edited = F.concat(F.substring("word", F.lit(1), F.col("place")), F.when(F.col("letter") > 0, F.decode(F.unhex(F.lpad(F.hex("letter"), 8, "0")), "UTF-32")).otherwise(""),
                      F.substring("word", F.col("place") + 2, F.length("word")))
    pairs = (found.join(words.select("hash", F.col("word").alias("near"), F.col("n").alias("near_n")), "hash")
             .drop("hash").join(words.withColumnRenamed("hash", "source"), "source")
             .filter(edited == F.col("near")).select("word", "n", "near", "near_n"))
    pairs = saved(pairs, "near-words")
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def letter_runs(documents: DataFrame, text: str = "text", letters: str = LATIN_LETTERS, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row (``keep``, word) for each run of letters in the whole texts, ``A-Z`` as ``a-z``; null texts have none.

    ``letters`` is the inside of a character class.
    """
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    runs = F.split(F.translate(F.col(text), upper, lower), f"[^{letters}]+")
    return documents.select(*keep, F.explode(runs).alias("word")).filter("word != ''")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where following the forms ends.  Every round doubles the steps taken."""
    reached = saved(forms.select("word", F.col("form").alias("root"), F.lit(False).alias("final")), "roots")
    while not reached.filter("not final").isEmpty():
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("next"), F.col("final").alias("ends"))
        moved = (reached.filter("not final").join(ahead, "root", "left")
                 .select("word", F.coalesce("next", "root").alias("root"), F.coalesce("ends", F.lit(True)).alias("final")))
        reached = saved(reached.filter("final").union(moved), "roots")
    return reached.select("word", "root")


def spelling_variants(words: DataFrame, word: str = "word", min_length: int = 5, min_count: int = 3, ratio: int = 2,
                      filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every distinct word of a table with one row for each use of a word.

    Words of ``min_length`` letters and ``min_count`` uses count.  A word's
    ``form`` is its most frequent near word (of equals the first in code-point
    order) if that has ``ratio`` times its uses, else null; ``root`` is where
    following the forms ends, ``n_near`` the number of near words.  Null words
    are ignored, and so are further columns.  ``ratio`` must be above 1.
    """
    counts = (words.select(F.col(word).alias("word")).filter(F.length("word") >= max(min_length, 1)).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
              .filter(F.col("n") >= min_count).withColumn("length", F.least(F.length("word"), F.lit(LONG))))
    vocabulary = saved(counts.mapInArrow(_vocabulary, "word string, n bigint, length int, hash bigint"), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word")))
    near = (near_words(vocabulary, filter_bytes).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
            .withColumn("far", -F.col("best.less") >= ratio * F.col("n")))
    near = saved(near.select("word", "n_near", F.when(F.col("far"), F.col("best.word")).alias("form"), F.when(F.col("far"), -F.col("best.less")).alias("form_n")), "forms")
    return (vocabulary.select("word", "n").join(near, "word", "left").join(_roots(near.filter("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), "form_n"))
