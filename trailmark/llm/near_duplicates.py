"""Near-duplicate documents by MinHash, sequential Bayesian pruning and exact confirmation.

1. Every text becomes its set of distinct word shingles, a MinHash signature
   and a fingerprint of the set.  Texts with equal sets form one class, and
   only one text per class goes on.
2. Classes that agree in all values of a signature band share a bucket.
3. The first member of each bucket is compared with all others.  This settles
   a bucket of many true copies in linear time.
4. Buckets whose members are still in several components are compared in cells
   of bounded size: the members outside the bucket's main component with all
   members of other components.  Only links leave a cell, never the pairs.
5. A pair's signatures are compared batch by batch.  A pair is dropped as soon
   as the posterior probability of a similarity above the threshold falls
   below the chosen miss probability; the rest is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, comb, log, log1p

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.llm.words import mixed, shingle_hashes, slices, word_hashes
from trailmark.operators.graphs import link_components
from trailmark.runtime import saved

BAND_ROWS = 5
_SHINGLES_AT_ONCE = 1 << 15
# Signatures and shingles on each side of a cell.
CELL_BYTES = 4 << 20


def band_count(threshold: float, miss: float) -> int:
    """The fewest bands with which a pair at the threshold shares none with a probability of ``miss`` at most."""
    return ceil(log(miss) / log1p(-threshold**BAND_ROWS)) if threshold < 1 else 1


def multipliers(hashes: int) -> np.ndarray:
    """Two odd factors for each hash function."""
    return np.random.default_rng(7).integers(1, 2**31, (2, hashes), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def distinct_shingles(texts: pa.Array) -> list[np.ndarray]:
    """Each text's sorted distinct shingle hashes."""
    hashes, offsets = shingle_hashes(*word_hashes(texts))
    return [np.unique(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]


def set_fingerprint(shingles: np.ndarray) -> bytes:
    """16 bytes that depend on the set alone."""
    other = mixed(shingles + np.uint64(0x9E3779B97F4A7C15))
    return np.array([np.sum(shingles, dtype=np.uint64), np.sum(other, dtype=np.uint64)], dtype=">u8").tobytes()


def minhash(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The smallest value of a non-empty set under each hash function."""
    least = np.full(factors.shape[1], 2**32 - 1, dtype=np.uint32)
    for low in range(0, len(shingles), _SHINGLES_AT_ONCE):
        part = shingles[low:low + _SHINGLES_AT_ONCE]
        high_half, low_half = (part >> np.uint64(32)).astype(np.uint32), part.astype(np.uint32)
        value, other = np.empty_like(high_half), np.empty_like(high_half)
        for k in range(factors.shape[1]):
            np.multiply(high_half, factors[0, k], out=value)
            np.multiply(low_half, factors[1, k], out=other)
            np.add(value, other, out=value)
            least[k] = min(least[k], value.min())
    return least


def _sketches(hashes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = multipliers(hashes)
        for batch in slices(batches, "text"):
            sets = distinct_shingles(batch.column("text"))
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([set_fingerprint(s) if len(s) else None for s in sets], pa.binary()),
                pa.array([minhash(s, factors).tobytes() if len(s) else None for s in sets], pa.binary()),
            ], ["id", "n_shingles", "node", "signature"])
    return run


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        sets = distinct_shingles(batch.column("text"))
        yield pa.RecordBatch.from_arrays([
            pa.array([set_fingerprint(s) for s in sets], pa.binary()),
            pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
        ], ["node", "shingles"])


def fewest_matches(threshold: float, miss: float, batch: int = BAND_ROWS * 4) -> dict[int, int]:
    """For 20, 40, ... compared values: the fewest matches with which a pair stays.

    With every similarity equally likely beforehand, a similarity of at least
    ``threshold`` has, after m matches in n values, the posterior probability
    that a binomial variable of n + 1 trials with chance ``threshold`` is m at
    most.  Pairs below ``miss`` go.
    """
    out = {}
    for n in range(batch, band_count(threshold, miss) * BAND_ROWS + 1, batch):
        total = 0.0
        for m in range(n + 2):
            total += comb(n + 1, m) * threshold**m * (1 - threshold)**(n + 1 - m)
            if total >= miss:
                out[n] = m
                break
    return out


def _still_close(signatures: np.ndarray, left: np.ndarray, others: np.ndarray, right: np.ndarray, needed: dict[int, int]) -> np.ndarray:
    """Positions k at which ``signatures[left[k]]`` and ``others[right[k]]`` stay close in every batch of values."""
    at, matches, done = np.arange(len(right)), np.zeros(len(right), dtype=np.int64), 0
    for n, fewest in needed.items():
        matches = matches + (signatures[left[at], done:n] == others[right[at], done:n]).sum(axis=1)
        stays = matches >= fewest
        at, matches, done = at[stays], matches[stays], n
    return at


def _unpacked(signatures: pa.Array | pa.ChunkedArray) -> np.ndarray:
    rows = signatures.to_pylist()
    return np.frombuffer(b"".join(rows), dtype=np.uint32).reshape(len(rows), len(rows[0]) // 4 if rows else 0)


def _prune(needed: dict[int, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.arange(batch.num_rows)
            close = _still_close(_unpacked(batch.column("signature")), rows, _unpacked(batch.column("lead_signature")), rows, needed)
            yield batch.select(["node", "lead"]).take(pa.array(close))
    return run


def _compare(needed: dict[int, int], percent: int):
    def run(cell: pa.Table) -> pa.Table:
        """Links that join the components of a cell's members; one for each two components at most."""
        signatures = _unpacked(cell["signature"])
        group = cell["component"].combine_chunks().dictionary_encode().indices.to_numpy().copy()
        sizes = pc.list_value_length(cell["shingles"]).to_numpy().astype(np.int64)
        ends = np.cumsum(sizes)
        values, places = np.unique(pc.list_flatten(cell["shingles"]).to_numpy(), return_inverse=True)
        left, right = (np.flatnonzero(cell[side].to_numpy()) for side in ("left", "right"))
        links, own = [], np.zeros(len(values), dtype=np.int32)
        for i in left:
            others = right[group[right] != group[i]]
            others = others[_still_close(signatures, np.full(len(others), i), signatures, others, needed)]
            if not len(others):
                continue
            mine = places[ends[i] - sizes[i]:ends[i]]
            own[mine] = 1
            common = np.add.reduceat(own[places], ends - sizes)[others].astype(np.int64)
            own[mine] = 0
            for j in others[100 * common >= percent * (sizes[i] + sizes[others] - common)]:
                if group[j] != group[i]:
                    links.append((i, j))
                    group[group == group[j]] = group[i]
        ends_of = np.array(links, dtype=np.int64).reshape(-1, 2)
        return pa.table({"node": cell["node"].take(pa.array(ends_of[:, 0])), "lead": cell["node"].take(pa.array(ends_of[:, 1]))})
    return run


def _confirmed(pairs: DataFrame, classes: DataFrame, sets: DataFrame, percent: int, needed: dict[int, int]) -> DataFrame:
    """The (node, lead) pairs whose sets overlap enough."""
    signed = (pairs.join(classes.select("node", "signature"), "node")
              .join(classes.select(F.col("node").alias("lead"), F.col("signature").alias("lead_signature")), "lead")
              .select("node", "lead", "signature", "lead_signature"))
    close = saved(signed.mapInArrow(_prune(needed), "node binary, lead binary"), "pairs")
    # The leader's set, which many pairs share, is joined last, so that no copy of it is shuffled.
    both = (close.join(sets, "node")
            .join(sets.select(F.col("node").alias("lead"), F.col("shingles").alias("lead_shingles")), "lead")
            .withColumn("common", F.size(F.array_intersect("shingles", "lead_shingles"))))
    union = F.size("shingles") + F.size("lead_shingles") - F.col("common")
    return both.filter(100 * F.col("common") >= percent * union).select("node", "lead")


def _cells(buckets: DataFrame, classes: DataFrame, components: DataFrame) -> DataFrame:
    """(bucket, i, j, left, right, node, component): what is left to compare in buckets that hold several components.

    Cell (i, j) compares the i-th part of the members outside the main
    component with the j-th part of all members.  Of buckets with the same
    members one is enough.
    """
    placed = (buckets.filter("size > 2").join(classes.select("node", (F.col("n_shingles") * 8 + F.octet_length("signature")).alias("bytes")), "node")
              .join(components, "node", "left").select("bucket", "node", "bytes", F.coalesce("component", "node").alias("component")))
    of_component = placed.groupBy("bucket", "component").agg(
        F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("bytes"), F.bit_xor(F.xxhash64("node")).alias("members"))
    parts = lambda size: F.ceil(size / CELL_BYTES).cast("int")
    open_buckets = (of_component.groupBy("bucket").agg(
        F.max(F.struct("n", "component", "bytes")).alias("main"), F.sum("bytes").alias("bytes"), F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("components"), F.bit_xor("members").alias("members")).filter("components > 1")
        .groupBy("members", "n", "bytes").agg(F.min(F.struct("bucket", "main")).alias("b"))
        .select("b.bucket", F.col("b.main.component").alias("main"), parts(F.col("bytes") - F.col("b.main.bytes")).alias("lefts"),
                parts(F.col("bytes")).alias("rights")))
    spread = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    as_left = F.transform(F.sequence(F.lit(0), F.col("rights") - 1), lambda j: F.struct(F.col("own_i").alias("i"), j.alias("j")))
    as_right = F.transform(F.sequence(F.lit(0), F.col("lefts") - 1), lambda i: F.struct(i.alias("i"), F.col("own_j").alias("j")))
    return (placed.join(open_buckets, "bucket").withColumns({"own_i": spread("lefts"), "own_j": spread("rights"), "minor": F.col("component") != F.col("main")})
            .withColumn("cell", F.explode(F.array_union(as_right, F.when(F.col("minor"), as_left).otherwise(as_right))))
            .select("bucket", "cell.i", "cell.j", (F.col("minor") & (F.col("cell.i") == F.col("own_i"))).alias("left"),
                    (F.col("cell.j") == F.col("own_j")).alias("right"), "node", "component"))


def near_duplicates(documents: DataFrame, id: str = "doc_id", text: str = "text", percent: int = 80,
                    miss: float = 1e-6) -> DataFrame:
    """(id, n_shingles, component_id, kept) for every row of ``documents``.

    Two documents are linked when the intersection of their shingle sets is at
    least ``percent`` % of the union.  ``component_id`` is the smallest id that
    links lead to, ``kept`` marks the documents that have their own.  Texts
    without words, null ones included, have no shingles and no links.  A row
    without an id is linked with nothing, has no component and is kept.  Rows
    that repeat an id count as one document each and share the smallest id.
    """
    texts = documents.select(F.col(id).alias("id"), F.col(text).cast("binary").alias("text"))
    kind = dict(texts.dtypes)["id"]
    n_bands = band_count(percent / 100, miss)
    sketches = saved(texts.mapInArrow(_sketches(n_bands * BAND_ROWS), f"id {kind}, n_shingles bigint, node binary, signature binary"),
                     "sketches")
    classes = saved(sketches.filter("id is not null and node is not null").groupBy("node")
                    .agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")), "classes")

    width = 4 * BAND_ROWS
    bands = F.array(*[F.xxhash64(F.lit(b), F.substring("signature", b * width + 1, width)) for b in range(n_bands)])
    filed = classes.select("node", F.explode(bands).alias("bucket"))
    rank = F.shiftrightunsigned(F.xxhash64("node"), 11) / float(1 << 53)
    shared = filed.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"), F.min(F.struct(rank.alias("r"), "node"))["node"].alias("first"))
    buckets = saved(filed.join(shared.filter("size > 1"), "bucket"), "buckets")

    # The texts are shuffled once, for the sets of all classes that have bucket mates.
    ids = classes.join(buckets.select("node").distinct(), "node", "left_semi").select("id")
    sets = saved(texts.join(ids, "id", "left_semi").select("text").mapInArrow(_sets, "node binary, shingles array<bigint>"), "sets")

    needed = fewest_matches(percent / 100, miss)
    pairs = buckets.filter("node != first").select("node", F.col("first").alias("lead")).distinct()
    links = saved(_confirmed(pairs, classes, sets, percent, needed), "links")
    cells = saved(_cells(buckets, classes, link_components(links, "node", "lead")), "cells")
    found = (cells.join(classes.select("node", "signature"), "node").join(sets, "node")
             .groupBy("bucket", "i", "j").applyInArrow(_compare(needed, percent), "node binary, lead binary"))
    components = link_components(links.union(found), "node", "lead")

    # From classes back to documents, with the smallest id of each component.
    placed = classes.select("node", "id").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = placed.groupBy("component").agg(F.min("id").alias("component_id"))
    of_class = placed.join(smallest, "component").select("node", "component_id")
    found = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return (sketches.select("id", "n_shingles", "node").join(of_class, "node", "left")
            .select(F.col("id").alias(id), "n_shingles", found.alias("component_id"),
                    F.coalesce(found == F.col("id"), F.lit(True)).alias("kept")))
