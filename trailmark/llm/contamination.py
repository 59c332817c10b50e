"""Finding benchmark items inside documents, however long the documents are.

Items are partitioned by size.  Of each item the smallest shingle hashes are
kept as its sketch: one more than an item of its partition may miss at the
asked containment.  A document that contains enough of an item therefore holds
at least one value of its sketch, so the search misses nothing, and counting
shared shingles confirms each candidate.  Documents are read once; a bit table
of bounded size drops the shingles that no item has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.llm.near_duplicates import distinct_shingles
from trailmark.llm.words import shingle_hashes, slices, word_hashes
from trailmark.runtime import saved

# The bit table takes up 2 MB to 16 MB, however many shingles the items have.
LEAST_BITS, MOST_BITS = 24, 27


def _item_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        sets = distinct_shingles(batch.column("text"))
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                                         ["id", "shingles"])


def _bit_table(items: DataFrame) -> tuple[np.ndarray, int]:
    """Bits set at the last ``bits`` bits of every item shingle."""
    shingles = items.agg(F.sum(F.size("shingles"))).first()[0] or 0
    bits = min(max(LEAST_BITS, int(shingles).bit_length() + 8), MOST_BITS)
    place = F.col("s").bitwiseAND(F.lit((1 << bits) - 1)) + 1
    parts = (items.select(F.explode("shingles").alias("s")).select(place.alias("at"))
             .groupBy(F.bitmap_bucket_number("at").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bytes")).collect())
    table = np.zeros(1 << (bits - 3), dtype=np.uint8)
    for part in parts:
        start = (part["part"] - 1) * len(part["bytes"])
        table[start:start + len(part["bytes"])] = np.frombuffer(part["bytes"], dtype=np.uint8)
    return table, bits


def _hits(table: Broadcast, bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = table.value
        for batch in slices(batches, "text"):
            hashes, offsets = shingle_hashes(*word_hashes(batch.column("text")))
            at = hashes & np.uint64((1 << bits) - 1)
            found = np.flatnonzero((known[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1)
            edges = np.searchsorted(found, offsets)
            rows = np.flatnonzero(np.diff(edges))
            sets = [np.unique(hashes[found[edges[r]:edges[r + 1]]]).view(np.int64) for r in rows]
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(rows)), pa.array(sets, pa.list_(pa.int64()))],
                                             ["id", "hits"])
    return run


def contained_items(documents: DataFrame, items: DataFrame, id: str = "doc_id", item: str = "item_id", text: str = "text",
                    percent: int = 80) -> DataFrame:
    """(id, item, n_shared, n_item): each document with each item of which it holds ``percent`` % of the shingles.

    An item of fewer words than a shingle is found only in documents that
    consist of the same words.  Items without words, rows without an id and
    null texts match nothing; a repeated row adds no further result.
    """
    source = items.filter(F.col(item).isNotNull()).select(F.col(item).alias("id"), F.col(text).cast("binary").alias("text"))
    sets = source.mapInArrow(_item_sets, f"id {dict(source.dtypes)['id']}, shingles array<bigint>").filter(F.size("shingles") > 0)
    sets = saved(sets, "items")
    texts = documents.filter(F.col(id).isNotNull()).select(F.col(id).alias("id"), F.col(text).cast("binary").alias("text"))
    table, bits = _bit_table(sets)
    hits = texts.mapInArrow(_hits(documents.sparkSession.sparkContext.broadcast(table), bits),
                            f"id {dict(texts.dtypes)['id']}, hits array<bigint>")
    hits = saved(hits, "hits")

    # Partition k holds the items of 2**(k-1) to 2**k - 1 shingles.
    largest = F.pow(F.lit(2), F.floor(F.log2(F.size("shingles").cast("double"))) + 1) - 1
    kept = F.least(largest - F.ceil(largest * percent / 100) + 1, F.size("shingles")).cast("int")
    sketches = sets.select(F.col("id").alias("item"), F.explode(F.slice(F.array_sort("shingles"), F.lit(1), kept)).alias("value"))
    candidates = (hits.select("id", F.explode("hits").alias("value")).join(sketches, "value").select("id", "item").distinct())
    shared = F.size(F.array_intersect("hits", "shingles"))
    return (candidates.join(hits, "id").join(sets.withColumnRenamed("id", "item"), "item")
            .select(F.col("id").alias(id), F.col("item").alias(item), shared.cast("bigint").alias("n_shared"),
                    F.size("shingles").cast("bigint").alias("n_item"))
            .filter(100 * F.col("n_shared") >= percent * F.col("n_item"))
            .groupBy(id, item, "n_item").agg(F.max("n_shared").alias("n_shared")).select(id, item, "n_shared", "n_item"))
