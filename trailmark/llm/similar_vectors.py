"""Near-duplicate embeddings by quantised tile products with proven error bounds.

Vectors with equal labels are cut into tiles, and every two tiles of a label
are multiplied.  A unit vector x is stored as ``scale * q`` with q in -127 to
127.  With r the length of what quantising leaves out, two vectors' cosine
differs from the product of the stored ones by at most
``r_x * |stored_y| + r_y``.  Only pairs that may reach the threshold within
that bound are computed again in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.operators.graphs import link_components
from trailmark.runtime import saved

TILE_ROWS = 4096
_ROWS_AT_ONCE = 256
# Products of 1,000 int8 values add up exactly in single precision, which is what fast matrix products offer.
_EXACT_DIMS = 1000
_ROUNDING = 1e-9


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors' int8 values, scales, stored lengths and lengths of the rest."""
    unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    unit /= np.sqrt((unit * unit).sum(axis=1, keepdims=True))
    scale = np.abs(unit).max(axis=1) / 127
    q = np.rint(unit / scale[:, None])
    stored = q * scale[:, None]
    return q.astype(np.int8), scale, np.sqrt((stored**2).sum(axis=1)), np.sqrt(((unit - stored)**2).sum(axis=1))


def similar_pairs(left: np.ndarray, right: np.ndarray, threshold: float):
    """Yield (row of left, rows of right with a cosine of at least ``threshold``)."""
    (ql, sl, _, rl), (qr, sr, nr, rr) = quantised(left), quantised(right)
    lengths = [np.sqrt((v * v).sum(axis=1)) for v in (left, right)]
    columns = qr.astype(np.float32).T
    for low in range(0, len(left), _ROWS_AT_ONCE):
        rows = slice(low, low + _ROWS_AT_ONCE)
        product = np.zeros((len(ql[rows]), len(right)))
        for d in range(0, ql.shape[1], _EXACT_DIMS):
            product += ql[rows, d:d + _EXACT_DIMS].astype(np.float32) @ columns[d:d + _EXACT_DIMS]
        product *= sl[rows, None]
        product *= sr
        product += rl[rows, None] * nr + rr + _ROUNDING
        possible = product >= threshold
        for i in np.flatnonzero(possible.any(axis=1)):
            at = np.flatnonzero(possible[i])
            cosine = right[at] @ left[low + i] / (lengths[1][at] * lengths[0][low + i])
            if (cosine >= threshold).any():
                yield low + i, at[cosine >= threshold]


def _compare(threshold: float):
    def run(key: tuple[pa.Scalar, ...], cell: pa.Table) -> pa.Table:
        left, right = cell.filter(pc.field("left")), cell.filter(~pc.field("left"))
        out = {"id": [], "n_links": [], "near": []}
        if left.num_rows and right.num_rows:
            same = key[-2].as_py() == key[-1].as_py()
            unpack = lambda t: (t["id"].to_numpy(), t["n"].to_numpy(), np.stack(t["vector"].to_numpy()).astype(np.float64))
            (ids, n, a), (ids_r, n_r, b) = unpack(left), unpack(right)
            back, group = np.zeros(len(b), dtype=np.int64), np.arange(len(b))
            for i, linked in similar_pairs(a, b, threshold):
                first = np.unique(group[linked])
                group[np.isin(group, first)] = first[0]  # right-hand vectors that a left-hand one links
                back[linked] += n[i]
                own = n_r[linked].sum() - (n_r[linked][ids_r[linked] == ids[i]].sum() if same else 0)
                out["id"].append(ids[i]), out["n_links"].append(own), out["near"].append(ids_r[linked[0]])
            for j in np.flatnonzero(back):
                out["id"].append(ids_r[j]), out["n_links"].append(0 if same else back[j]), out["near"].append(ids_r[group[j]])
        return pa.table({k: pa.array(v, pa.int64()) for k, v in out.items()})
    return run


def similar_vectors(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", label: str = "label",
                    threshold: float = 0.98) -> DataFrame:
    """(id, n_links, component_id, kept) for every row of ``vectors``.

    Vectors of equal label and length are linked from a cosine of
    ``threshold`` on.  ``n_links`` counts the other vectors that a vector is
    linked with directly, ``component_id`` is the smallest id that links lead
    to, ``kept`` marks vectors that have their own.  Rows with a null label or
    id, and null or zero vectors or ones with null or non-finite components,
    are linked with nothing; without an id there is no component.  Rows that
    repeat id, label and vector count as one vector.
    """
    x = F.col("vector")
    usable = (F.col("label").isNotNull() & F.col("id").isNotNull() & F.exists(x, lambda v: v != 0)
              & F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf"))))
    rows = (vectors.select(F.col(id).cast("bigint").alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
            .withColumn("copy", F.when(usable, F.struct("label", F.size("vector").alias("dims"), F.xxhash64(F.lit(1), "vector").alias("a"),
                                                        F.xxhash64(F.lit(2), "vector").alias("b")))))
    # Equal vectors are compared once; n says how many there are.
    classes = (rows.filter("copy is not null").groupBy("copy")
               .agg(F.min("id").alias("id"), F.count_distinct("id").alias("n"), F.first("vector").alias("vector")))
    classes = saved(classes, "vectors").withColumn("part", F.struct("copy.label", "copy.dims"))
    tiles = classes.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).cast("int").alias("tiles"))
    tiled = (classes.join(tiles, "part").withColumn("tile", F.pmod(F.xxhash64("copy"), F.col("tiles")).cast("int"))
             .select("part.label", "part.dims", "tile", "tiles", "id", "n", "vector"))
    # Cell (i, j) multiplies tile i with tile j >= i.
    sides = (tiled.select("*", F.explode(F.sequence("tile", F.col("tiles") - 1)).alias("j")).select("*", F.col("tile").alias("i"), F.lit(True).alias("left"))
             .unionByName(tiled.select("*", F.explode(F.sequence(F.lit(0), "tile")).alias("i")).select("*", F.col("tile").alias("j"), F.lit(False).alias("left"))))
    found = saved(sides.groupBy("label", "dims", "i", "j").applyInArrow(_compare(threshold), "id bigint, n_links bigint, near bigint"), "links")

    counts = found.groupBy("id").agg(F.sum("n_links").alias("linked"))
    components = link_components(found, "id", "near").withColumnRenamed("node", "id")
    of_class = (classes.join(counts, "id", "left").join(components, "id", "left")
                .select("copy", (F.col("n") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"),
                        F.coalesce("component", "id").alias("component_id")))
    component = F.coalesce("component_id", "id")
    return (rows.select("id", "copy").join(of_class, "copy", "left")
            .select(F.col("id").alias(id), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")))
