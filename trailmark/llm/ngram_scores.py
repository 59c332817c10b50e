"""Stupid-backoff scores of all documents under an n-gram model of the whole corpus.

The corpus is stored once in blocks of hashed words, a few to a group.  Each
group sends its distinct n-grams with their counts to tables partitioned by
n-gram hash, where the counts of all groups are added up, and joins the totals
of its own n-grams.  What is shuffled is one entry for each n-gram and group,
so a frequent n-gram weighs no more than others, and nothing is pruned.  Sorted
n-gram hashes travel as the steps between them.  The groups themselves are
stored in buckets, and stay where they are when the totals come back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.llm.words import mixed, slices, word_hashes
from trailmark.runtime import new_work_dir, unique_name

# Text per block.  Larger blocks and groups send fewer entries, but take more memory: a task needs about 18 bytes per byte of a group's text.
CORPUS_BLOCK = 4 << 20
# Blocks per group; an n-gram found in several of them is one entry.
GROUP_BLOCKS = 3
# Entries that one count table should hold; 12 bytes each.
TABLE_ENTRIES = 1 << 22
_STEP = np.uint64(0xA0761D6478BD642F)


def _packed(values: np.ndarray) -> bytes:
    """Their number of bytes, then, compressed, the values' first bytes, their second ones and so on; small values take little."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd")
    return np.frombuffer(planes, dtype=np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _packed_hashes(hashes: np.ndarray) -> bytes:
    """The steps from each hash to the next, which are small where hashes are sorted."""
    return _packed(np.diff(hashes, prepend=np.uint64(0)))


def _unpacked_hashes(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data, np.uint64), dtype=np.uint64)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    group, kind = [], None
    for batch in slices(batches, "text", CORPUS_BLOCK):
        words, offsets = word_hashes(batch.column("text"))
        vocabulary, places, counts = np.unique(words, return_inverse=True, return_counts=True)
        frequent = np.argsort(-counts, kind="stable")  # frequent words get small places
        rank = np.empty(len(frequent), dtype=np.uint32)
        rank[frequent] = np.arange(len(frequent))
        kind = pa.list_(pa.struct([("ids", pa.list_(batch.column("id").type)), ("offsets", pa.list_(pa.int64())), ("vocabulary", pa.binary()), ("places", pa.binary())]))
        group.append({"ids": batch.column("id").to_pylist(), "offsets": offsets, "vocabulary": _packed_hashes(vocabulary[frequent]), "places": _packed(rank[places])})
        if len(group) == GROUP_BLOCKS:
            yield pa.RecordBatch.from_arrays([pa.array([group], kind)], ["blocks"])
            group = []
    if group:
        yield pa.RecordBatch.from_arrays([pa.array([group], kind)], ["blocks"])


def _bucketed(df: DataFrame, key: str, label: str) -> DataFrame:
    """``df`` saved as a table in buckets by ``key``, so that a join on it moves only the other side."""
    spark, name = df.sparkSession, unique_name(label)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.format("parquet").bucketBy(buckets, key).option("path", new_work_dir(spark, label)).saveAsTable(name)
    return spark.table(name)


def _ngrams(vocabulary: bytes, places: bytes, order: int) -> Iterator[np.ndarray]:
    """For n = 1 to ``order``: the hash of the n words up to each word, across the edges of texts too."""
    words = _unpacked_hashes(vocabulary)[_unpacked(places, np.uint32)]
    grams = mixed(words + np.uint64(1))
    yield grams
    for n in range(2, order + 1):
        longer = np.zeros_like(words)
        longer[n - 1:] = mixed(grams[n - 2:-1] * _STEP + words[n - 1:] + np.uint64(n))
        grams = longer
        yield grams


def _whole(offsets: np.ndarray, n: int) -> np.ndarray:
    """Whether the ``n`` words up to each word lie in one text."""
    whole = np.ones(offsets[-1], dtype=bool)
    for ahead in range(n - 1):
        starts = offsets[:-1] + ahead
        whole[starts[starts < offsets[1:]]] = False
    return whole


def _first_places(values: np.ndarray) -> np.ndarray:
    """Where each distinct value begins among sorted ones."""
    fresh = np.ones(len(values), dtype=bool)
    fresh[1:] = values[1:] != values[:-1]
    return np.flatnonzero(fresh)


def _distinct(blocks: list[dict], order: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a group in the order of their hashes, and how often each occurs in it."""
    every = np.concatenate([grams[_whole(np.array(block["offsets"]), n)] for block in blocks
                            for n, grams in enumerate(_ngrams(block["vocabulary"], block["places"], order), 1)])
    every.sort()
    first = _first_places(every)
    return every[first], np.diff(first, append=len(every)).astype(np.uint32)


def _found(grams: np.ndarray, known: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Totals of n-grams that are all known; sorted ones are found faster than those in the order of the text."""
    order = np.argsort(grams)
    found = np.empty(len(grams), dtype=np.uint64)
    found[order] = totals[np.searchsorted(known, grams[order])]
    return found


def _row_by_row(step: Callable[[dict, pa.Schema], Iterator[pa.RecordBatch]]):
    """``step`` applied to one row after the other, as each holds megabytes; it keeps nothing of the row before."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                yield from step(batch.slice(k, 1).to_pylist()[0], batch.schema)
    return run


def _entries(order: int, bits: int):
    def entries(row: dict, _: pa.Schema) -> Iterator[pa.RecordBatch]:
        known, counts = _distinct(row["blocks"], order)
        edges = [0, *np.searchsorted(known, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)), len(known)]
        cuts = [(p, a, b) for p, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if b > a]
        yield pa.RecordBatch.from_arrays([
            pa.array([p for p, _, _ in cuts], pa.int32()), pa.array([row["group"]] * len(cuts), pa.int64()),
            pa.array([_packed_hashes(known[a:b]) for _, a, b in cuts], pa.binary()),
            pa.array([_packed(counts[a:b]) for _, a, b in cuts], pa.binary())], ["part", "group", "ngrams", "counts"])
    return _row_by_row(entries)


def _totals(part: pa.Table) -> pa.Table:
    """Add up the groups' counts of one table and answer each group in the order in which it asked."""
    asked = [_unpacked_hashes(x) for x in part["ngrams"].to_pylist()]
    ngrams = np.concatenate(asked)
    counts = np.concatenate([_unpacked(x, np.uint32) for x in part["counts"].to_pylist()])
    ends = np.cumsum([len(x) for x in asked])
    del asked
    order = np.argsort(ngrams)
    ngrams = ngrams[order]
    first = _first_places(ngrams)
    sums = np.add.reduceat(counts[order], first, dtype=np.uint64)
    totals = np.empty(len(ngrams), dtype=np.uint64)
    totals[order] = np.repeat(sums, np.diff(first, append=len(ngrams)))
    return pa.table({"group": part["group"], "part": part["part"],
                     "totals": pa.array([_packed(x) for x in np.split(totals, ends[:-1])], pa.binary())})


def _scores(order: int, backoff: float, least: int, corpus_words: int):
    def scores(row: dict, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        kind = schema.field("blocks").type.value_type.field("ids").type.value_type
        known, _ = _distinct(row["blocks"], order)
        answers = sorted(row["answers"] or [], key=lambda a: a["part"])
        totals = np.concatenate([np.zeros(0, np.uint64), *(_unpacked(a["totals"], np.uint64) for a in answers)])
        for block in row["blocks"]:
            offsets = np.array(block["offsets"])
            context, score = np.full(offsets[-1], float(corpus_words)), np.zeros(offsets[-1])
            for n, grams in enumerate(_ngrams(block["vocabulary"], block["places"], order), 1):
                fits = _whole(offsets, n)
                count = np.zeros(len(fits))
                count[fits] = _found(grams[fits], known, totals)
                if n > 1:
                    context = np.concatenate(([1.0], shorter[:-1]))
                seen = fits & (count >= (least if n > 1 else 1))
                longer = np.log(np.maximum(count, 1) / np.maximum(context, 1))
                score = np.where(seen, longer, np.where(fits, score + np.log(backoff), score))
                shorter = count
            sums = np.concatenate(([0.0], np.cumsum(score)))
            sizes = np.diff(offsets)
            total = sums[offsets[1:]] - sums[offsets[:-1]]
            yield pa.RecordBatch.from_arrays([pa.array(block["ids"], kind), pa.array(sizes, pa.int64()),
                                              pa.array(np.where(sizes > 0, total, 0.0))], ["id", "n_words", "log_score"])
    return _row_by_row(scores)


def score_by_ngrams(documents: DataFrame, id: str = "doc_id", text: str = "text", order: int = 2, backoff: float = 0.4,
                    least: int = 2) -> DataFrame:
    """(id, n_words, log_score, mean_log_score) for every row of ``documents``.

    A word scores count(n-gram) / count(its first n - 1 words) for the longest
    n-gram of up to ``order`` words that the corpus has ``least`` times, so
    more than in this one place; each step to a shorter one costs the factor
    ``backoff``.  Single words score their share of all words.  ``log_score``
    adds up the natural logarithms over the whole text.  Texts without words,
    null ones included, have 0 and a null mean.  Repeated rows count each time.
    """
    texts = documents.select(F.col(id).alias("id"), F.col(text).cast("binary").alias("text"))
    kind = dict(texts.dtypes)["id"]
    groups = _bucketed(texts.mapInArrow(_groups, f"blocks array<struct<ids: array<{kind}>, offsets: array<bigint>, vocabulary: binary, places: binary>>")
                       .withColumn("group", F.monotonically_increasing_id()), "group", "word_blocks")
    ends = F.transform("blocks", lambda b: F.element_at(b["offsets"], -1))
    words = groups.agg(F.sum(F.aggregate(ends, F.lit(0).cast("bigint"), lambda n, end: n + end))).first()[0] or 0
    bits = max(0, int(words * order / TABLE_ENTRIES).bit_length())
    entries = groups.mapInArrow(_entries(order, bits), "part int, group bigint, ngrams binary, counts binary")
    answers = (entries.groupBy("part").applyInArrow(_totals, "group bigint, part int, totals binary")
               .groupBy("group").agg(F.collect_list(F.struct("part", "totals")).alias("answers")))
    scores = (groups.join(answers, "group", "left")
              .mapInArrow(_scores(order, backoff, least, int(words)), f"id {kind}, n_words bigint, log_score double"))
    return scores.select(F.col("id").alias(id), "n_words", "log_score",
                         F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")).alias("mean_log_score"))
