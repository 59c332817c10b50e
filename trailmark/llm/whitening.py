"""Whitening of vectors by shifted CholeskyQR over a distributed table.

The centred rows A are never gathered.  Each pass adds up the Gram matrix of
the rows as they are so far, takes its Cholesky factor with a small shift,
which keeps it defined for dependent dimensions, and from then on divides rows
by that factor in a triangular solve.  After a few passes the rows are
orthonormal, A = Q R with R the product of the factors, and the singular
values and vectors of R are those of A.  Working on R, not on the covariance,
keeps small components exact.  Only matrices of dimensions times dimensions
reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_PASSES = 12
_UNIT = np.finfo(np.float64).eps / 2
# Components shorter than this share of the longest, times the dimensions, are rounding errors.
_RANK = 1e-12


@dataclass
class Whitening:
    """``n`` vectors with per-dimension ``sums``; ``components`` are unit columns by falling ``variances``.

    ``explained`` is each component's share of the whole variance.
    ``identity_error`` is the largest entry of the whitened rows' covariance
    minus the identity, measured on the rows.
    """

    n: int
    sums: list
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums], dtype=np.float64)


def finite(vector: Column) -> Column:
    """Whether a vector is neither null nor empty and all its entries are finite."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda v: v.isNotNull() & (F.abs(v) < float("inf"))), F.lit(False))


def _rows(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)


def divided(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows @ inverse(factor)`` for an upper triangular factor, by forward substitution."""
    out = np.empty_like(rows)
    for j in range(len(factor)):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


def _gram(vectors: DataFrame, dims: int, change) -> np.ndarray:
    """The sum of ``xᵀx`` over all changed rows x; tasks send one matrix each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                rows = change(_rows(batch.column("vector"), dims))
                total = rows.T @ rows if total is None else total + rows.T @ rows
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size), pa.int64()), pa.array(total.ravel())], ["cell", "value"])

    cells = vectors.select("vector").mapInArrow(run, "cell bigint, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    values = np.zeros(cells.num_rows)
    values[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    return values.reshape(int(np.sqrt(len(values))), -1)


def fit_whitening(vectors: DataFrame, vector: str = "vector") -> Whitening | None:
    """Fit on every row of a table that the caller has saved; None without any usable row.

    Each pass reads the table again.  Vectors of the most frequent length
    count (of equally frequent ones the longest); null and empty vectors and
    ones with null or non-finite entries don't.  Dimensions without variance
    and dependent ones are fine: there are as many components as independent
    dimensions, none where all rows are equal.  Sums of whole numbers are exact.
    """
    rows = vectors.select(F.col(vector).alias("vector")).filter(finite(F.col("vector")))
    lengths = rows.groupBy(F.size("vector").alias("dims")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.desc("dims")).first()
    if lengths is None:
        return None
    dims, n = lengths
    rows = rows.filter(F.size("vector") == dims)
    sums = [r["s"] for r in rows.select(F.posexplode("vector").alias("d", "x")).groupBy("d").agg(F.sum("x").alias("s")).orderBy("d").collect()]
    mean = np.array([s / n for s in sums], dtype=np.float64)

    factors: list[np.ndarray] = []

    def orthogonal(x: np.ndarray) -> np.ndarray:
        x = x - mean
        for factor in factors:
            x = divided(x, factor)
        return x

    gram, whole = _gram(rows, dims, orthogonal), np.eye(dims)
    for _ in range(MAX_PASSES):
        values, directions = np.linalg.eigh(gram)
        # Done once every direction is either of length 1 or gone; the first Gram matrix counts in the rows' own units.
        if not gram.any() or factors and (np.minimum(np.abs(values), np.abs(values - 1)) < 1e-3).all():
            break
        shift = 11 * (n * dims + dims * (dims + 1)) * _UNIT * np.trace(gram)
        factor = np.linalg.cholesky(gram + min(shift, 1e-3 * np.trace(gram)) * np.eye(dims)).T
        factors.append(factor)
        whole = factor @ whole
        gram = _gram(rows, dims, orthogonal)
    # The root of the last Gram matrix puts back what the shifts took.
    values, directions = np.linalg.eigh(gram)
    _, lengths, components = np.linalg.svd(np.sqrt(np.maximum(values, 0))[:, None] * directions.T @ whole)
    kept = lengths > lengths[0] * dims * _RANK
    variances = lengths**2 / n
    model = Whitening(n, sums, components[kept].T, variances[kept], variances[kept] / max(variances.sum(), np.finfo(float).tiny))
    if kept.any():
        covariance = _gram(rows, dims, lambda x: whitened(x, model)) / n
        model.identity_error = float(np.abs(covariance - np.eye(len(covariance))).max())
    return model


def whitened(rows: np.ndarray, model: Whitening) -> np.ndarray:
    return (rows - model.mean) @ model.components / np.sqrt(model.variances)


def whiten(rows: DataFrame, model: Whitening, vector: str = "vector", out: str = "whitened") -> DataFrame:
    """``rows`` with ``out``: the centred vector along each component, scaled to variance 1, largest component first.

    Null for vectors that the fit doesn't take, among them those of another length.
    An input column named ``out`` is replaced.
    """
    dims = len(model.sums)

    @F.pandas_udf("array<double>")
    def project(column):
        good = column.notna().to_numpy()
        result = column.__class__([None] * len(column), dtype=object)
        if good.any():
            changed = whitened(np.stack(column[good].to_list()).astype(np.float64), model)
            result[good] = column.__class__(list(changed), index=column.index[good], dtype=object)
        return result

    return rows.withColumn(out, project(F.when(finite(F.col(vector)) & (F.size(vector) == dims), F.col(vector))))
