"""Exact nearest neighbours by inner product, as a block matrix join.

Blocks of queries meet stripes of candidates in cells, one task each.  A cell
keeps its queries in memory and streams the candidates past them, tile by
tile.  A vector x is stored as ``scale * q`` with q in -127 to 127; with r the
length of what that leaves out, an inner product differs from that of the
stored vectors by at most ``r_x * |stored_y| + |x| * r_y``.  Only pairs that
may still be among a query's nearest within that bound are computed in double
precision and offered to the query's heap.  The heaps of all stripes are then
merged.

The comparisons grow with queries times candidates, as exact search asks for;
memory and output don't: a task holds one block of queries and one tile.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trailmark.runtime import saved

QUERY_ROWS = 32_768
# A stripe has few enough candidates for a task of minutes, and enough to be worth a task.
STRIPE_ROWS = (8_192, 4_000_000)
# Cells to aim for where there are few queries; enough to keep a cluster busy.
CELLS = 1024
TILE = (1024, 2048)
# Sums of 1,000 products of int8 values are exact in single precision.
_EXACT_DIMS = 1000
_ROUNDING = 1e-12


def usable(vector: Column) -> Column:
    """Whether a vector is not null, not zero and without null or non-finite entries."""
    finite = F.forall(vector, lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


class Quantised:
    """Rows as int8 values with scales, and the lengths that the error bound needs."""

    def __init__(self, rows: np.ndarray):
        self.scale = np.abs(rows).max(axis=1) / 127
        self.values = np.rint(rows / self.scale[:, None]).astype(np.float32)
        stored = self.values * self.scale[:, None]
        length = lambda v: np.sqrt((v * v).sum(axis=1)) * (1 + _ROUNDING)
        self.stored, self.left_out, self.length = length(stored), length(rows - stored), length(rows)


def product_bounds(x: Quantised, y: Quantised) -> tuple[np.ndarray, np.ndarray]:
    """The products of the stored rows, and how far the true inner products may be from them."""
    product = np.zeros((len(x.scale), len(y.scale)))
    for d in range(0, x.values.shape[1], _EXACT_DIMS):
        product += x.values[:, d:d + _EXACT_DIMS] @ y.values[:, d:d + _EXACT_DIMS].T
    product *= x.scale[:, None]
    product *= y.scale
    error = np.outer(x.left_out, y.stored) + np.outer(x.length, y.left_out + _ROUNDING * y.length)
    return product, error


def inner_products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Row by row, summed in the order of the dimensions, so that equal vectors always get equal results."""
    total = np.zeros(len(x))
    for a, b in zip(x.T, y.T):
        total += a * b
    return total


class QueryBlock:
    """Queries and the heap of the nearest candidates that each has met so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in ids]
        self.bar = np.full(len(ids), -np.inf)  # a score below it can't be among the k nearest
        self.parts = [(low, Quantised(vectors[low:low + TILE[0]])) for low in range(0, len(ids), TILE[0])]

    def offer(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        for start in range(0, len(ids), TILE[1]):
            tile_ids, tile = ids[start:start + TILE[1]], vectors[start:start + TILE[1]]
            stored = Quantised(tile)
            for low, part in self.parts:
                product, error = product_bounds(part, stored)
                bar = self.bar[low:low + TILE[0]]
                # One place more than k, as a query may meet itself.
                if len(tile) > self.k and np.isneginf(bar).any():
                    sure = product - error
                    bar = np.maximum(bar, np.partition(sure, -self.k - 1, axis=1)[:, -self.k - 1])
                product += error
                rows, columns = np.nonzero(product >= bar[:, None])
                self._push(rows + low, columns, tile_ids, tile)

    def _push(self, rows: np.ndarray, columns: np.ndarray, ids: np.ndarray, vectors: np.ndarray, at_once: int = 1 << 16) -> None:
        for low in range(0, len(rows), at_once):
            r, c = rows[low:low + at_once], columns[low:low + at_once]
            scores = inner_products(self.vectors[r], vectors[c])
            worth = (scores >= self.bar[r]) & (self.ids[r] != ids[c])
            for row, score, i in zip(r[worth].tolist(), scores[worth].tolist(), ids[c[worth]].tolist()):
                heap, entry = self.heaps[row], (score, -i)
                if len(heap) < self.k:
                    heapq.heappush(heap, entry)
                elif entry > heap[0]:
                    heapq.heapreplace(heap, entry)
                if len(heap) == self.k:
                    self.bar[row] = heap[0][0]

    def nearest(self) -> pa.RecordBatch:
        """For each query with any candidate, scores and ids from the nearest on."""
        found = [(i, sorted(heap, reverse=True)) for i, heap in zip(self.ids.tolist(), self.heaps) if heap]
        return pa.RecordBatch.from_arrays(
            [pa.array([i for i, _ in found], pa.int64()), pa.array([[s for s, _ in heap] for _, heap in found], pa.list_(pa.float64())),
             pa.array([[-i for _, i in heap] for _, heap in found], pa.list_(pa.int64()))], ["query_id", "scores", "ids"])


def _search(k: int):
    """Search one cell: for each vector length, its queries come first, then its candidates."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dims, block, waiting = None, None, []
        for batch in batches:
            kind = batch.column("dims").to_numpy() * 2 + batch.column("candidate").to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(kind)) + 1), batch.num_rows]
            for low, high in zip(cuts, cuts[1:]):
                if high == low:
                    continue
                part, size = batch.slice(low, high - low), int(kind[low]) // 2
                ids = part.column("id").to_numpy()
                vectors = part.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
                if size != dims:
                    if block:
                        yield block.nearest()
                    dims, block, waiting = size, None, []
                if kind[low] % 2 == 0:
                    waiting.append((ids, vectors))
                elif waiting or block:
                    if waiting:
                        block, waiting = QueryBlock(*[np.concatenate(c) for c in zip(*waiting)], k), []
                    block.offer(ids, vectors)
        if block:
            yield block.nearest()
    return run


def _merge(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {"query_id": [], "rank": [], "id": [], "score": []}
            for row in batch.to_pylist():
                heaps = [[(-s, i) for s, i in zip(h["scores"], h["ids"])] for h in row["heaps"]]
                for rank, (score, i) in enumerate(islice(heapq.merge(*heaps), k), 1):
                    for name, value in zip(out, (row["query_id"], rank, i, -score)):
                        out[name].append(value)
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(out.values(), (pa.int64(), pa.int32(), pa.int64(), pa.float64()))], list(out))
    return run


def _by_id(rows: DataFrame, id: str, vector: str) -> DataFrame:
    found = rows.select(F.col(id).cast("bigint").alias("id"), F.col(vector).alias("vector")).filter(F.col("id").isNotNull() & usable(F.col("vector")))
    return found.groupBy("id").agg(F.min("vector").alias("vector"))


def nearest_vectors(queries: DataFrame, candidates: DataFrame, k: int = 20, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): each query's ``k`` candidates of the largest inner product, from the nearest on.

    All candidates are searched but the one with the query's own id; equal
    scores are ordered by id.  A query with fewer candidates gets them all.
    Vectors that are null, empty or zero or hold null or non-finite entries
    take no part, nor do rows without an id; of rows that repeat an id the one
    with the smallest vector counts.  Only vectors of equal length are
    compared.  Further columns are ignored.
    """
    # Of equal vectors only those of the k + 1 smallest ids can be among the k nearest of any query.
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    kept = _by_id(candidates, id, vector).withColumn("place", place).filter(F.col("place") <= k + 1).drop("place")
    asked, kept = saved(_by_id(queries, id, vector), "queries"), saved(kept, "candidates")
    blocks = max(1, -(-asked.count() // QUERY_ROWS))
    n = kept.count()
    stripes = max(1, -(-n // STRIPE_ROWS[1]), min(-(-n // STRIPE_ROWS[0]), -(-CELLS // blocks)))

    number = lambda of: F.pmod(F.xxhash64("id"), F.lit(of)).cast("int")
    columns = lambda candidate: [F.size("vector").alias("dims"), F.lit(candidate).alias("candidate"), "id", "vector"]
    sides = (asked.select(*columns(False), number(blocks).alias("i"), F.explode(F.sequence(F.lit(0), F.lit(stripes - 1))).alias("j"))
             .unionByName(kept.select(*columns(True), number(stripes).alias("j"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("i"))))
    cells = (sides.repartitionById(blocks * stripes, (F.col("i") * stripes + F.col("j")).cast("int"))
             .sortWithinPartitions("dims", "candidate").select("dims", "candidate", "id", "vector"))
    found = cells.mapInArrow(_search(k), "query_id bigint, scores array<double>, ids array<bigint>")
    heaps = found.groupBy("query_id").agg(F.collect_list(F.struct("scores", "ids")).alias("heaps"))
    return heaps.mapInArrow(_merge(k), "query_id bigint, rank int, id bigint, score double")
