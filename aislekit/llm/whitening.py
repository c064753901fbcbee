"""Whiten embeddings: centre them and scale their leading directions to variance one.

Entries become whole numbers in steps of 1/64, so that sums over any number of
rows are exact and don't depend on how the rows are spread. The mean and the
covariance rest on each distinct vector once, so copies don't bend them. Spark
adds up the moments; only a matrix of the vectors' dimension reaches the
driver, which finds the leading eigenpairs and sends them to the projection.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislekit.llm.eigen import leading_eigenpairs
from aislekit.sources.staging import materialize

STEPS, OFFSET = 64, 1_000_000
#: Rows of an Arrow batch that are projected at once.
ROWS = 4096
#: Directions with less than this share of the largest variance hold rounding errors only and are left out.
LEAST_VARIANCE = 1e-12


@dataclass
class Whitening:
    """``n`` distinct vectors with the sums ``total``, and the components' variances and directions (columns)."""

    n: int
    total: list[int]
    trace: float
    variances: np.ndarray
    directions: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``n * x - total``, exact."""
        if (np.abs(x).max(initial=0) + OFFSET) * self.n * 2 < 2**62:
            return x * self.n - np.array(self.total, np.int64)
        return x.astype(object) * self.n - np.array(self.total, object)

    def project(self, x: np.ndarray) -> np.ndarray:
        return (self.centred(x).astype(float) / self.n) @ (self.directions / np.sqrt(self.variances))


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the entries in whole steps as packed longs, of the vectors that are complete."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, packed = [], []
            for key, vector in zip(batch.column(0), batch.column(1)):
                if not vector.is_valid or vector.values.null_count:
                    continue
                entries = vector.values.to_numpy(zero_copy_only=False).astype(float)
                if len(entries) and np.abs(entries).max() < 2**31:
                    ids.append(key)
                    packed.append((np.floor(STEPS * entries).astype(np.int64) + OFFSET).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array([x.as_py() for x in ids], batch.schema[0].type), pa.array(packed, pa.binary())], ["vec_id", "x"])

    whole = vectors.select("vec_id", F.col("embedding").cast("array<double>")).mapInArrow(pack, f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, x binary")
    return materialize(whole)


def matrix(column: pa.Array) -> np.ndarray:
    """The packed vectors of a batch, one row each."""
    return np.frombuffer(b"".join(column.to_pylist()), np.int64).reshape(len(column), -1)


def exact_product(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` without rounding."""
    if float(np.abs(x).max(initial=0))**2 * len(x) < 2**53:
        return (x.astype(float).T @ x.astype(float)).astype(np.int64).astype(object)
    return x.astype(object).T @ x.astype(object)


def add_up(fit: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """The sum of ``measure`` over all batches of packed vectors, cell by cell; Spark adds the tasks' sums."""
    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((measure(matrix(batch.column(0))).ravel() for batch in batches if batch.num_rows), start=0)
        if np.ndim(total):
            values = pa.array([str(x) for x in total]) if kind != "double" else pa.array(total.astype(float))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), values], ["cell", "value"])

    sums = fit.select("x").mapInArrow(cells, f"cell int, value {'double' if kind == 'double' else 'string'}").groupBy("cell").agg(F.sum(F.col("value").cast(kind)).alias("value"))
    return [row["value"] for row in sums.orderBy("cell").collect()]


def fit_whitening(fit: DataFrame, components: int) -> Whitening | None:
    """The whitening of distinct packed vectors; None if they don't vary."""
    n = fit.count()
    if not n:
        return None
    total = [int(x) for x in add_up(fit, lambda x: x.astype(object).sum(axis=0), "decimal(38,0)")]
    size, middle = len(total), np.array([(2 * t + n) // (2 * n) for t in total], np.int64)
    products = np.array([int(x) for x in add_up(fit, lambda x: exact_product(x - middle), "decimal(38,0)")], object).reshape(size, size)
    # The products are about the nearest whole mean; the part of a step that is left comes off exactly.
    left = np.array([t - n * int(m) for t, m in zip(total, middle)], object)
    covariance = np.array([[(n * products[i, j] - left[i] * left[j]) / n**2 for j in range(size)] for i in range(size)], float)
    variances, directions = leading_eigenpairs(covariance, components)
    real = variances > LEAST_VARIANCE * variances[0]
    return Whitening(n, total, float(np.trace(covariance)), variances[real], directions[:, real]) if real.any() else None


def identity_error(fit: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened distinct vectors is from the identity, at most in any entry."""
    def moments(x: np.ndarray) -> np.ndarray:
        white = model.project(x)
        return np.vstack([white.sum(axis=0), white.T @ white])

    sums = np.array(add_up(fit, moments, "double")).reshape(-1, len(model.variances)) / model.n
    return float(np.abs(sums[1:] - np.outer(sums[0], sums[0]) - np.eye(len(model.variances))).max())


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Project the ``embedding`` of every row on the leading components of all of them.

    Returns a row for each row of ``vectors`` and component, numbered from 1 by
    falling variance: ``vec_id``, ``component``, ``n`` distinct vectors,
    ``deviation`` (sum of squares of n * x less the sums; NULL beyond a long),
    ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error``. Vectors that are NULL, empty or hold NULL, infinite
    or no numbers, or any of 2^31 or more, are left out, and so are those whose length isn't the
    most common one (of equally common ones, the greatest). Repeated rows give
    repeated results. Components without variance don't exist, so a table of
    equal vectors has no result. Other columns are ignored.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors)
    length = whole.groupBy(F.length("x").alias("bytes")).count().orderBy(F.desc("count"), F.desc("bytes")).first()
    whole = whole.where(F.length("x") == (length["bytes"] if length else 0))
    fit = materialize(whole.select("x").distinct())
    model = fit_whitening(fit, components)
    schema = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return spark.createDataFrame([], schema)
    error, shared = identity_error(fit, model), spark.sparkContext.broadcast(model)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        count = len(model.variances)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                rows = batch.slice(start, ROWS)
                x = matrix(rows.column(1))
                off = model.centred(x)
                if off.dtype == object or float(np.abs(off).max())**2 * off.shape[1] >= 2**63:
                    off = off.astype(object)
                squares = [s if s < 2**63 else None for s in (off * off).sum(axis=1).tolist()]
                each = np.repeat(np.arange(len(x)), count)
                yield pa.RecordBatch.from_arrays([
                    rows.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))), pa.array(np.full(len(each), model.n)),
                    pa.array(squares, pa.int64()).take(pa.array(each)), pa.array(model.project(x).ravel()),
                    pa.array(np.tile(model.variances / model.trace, len(x))), pa.array(np.full(len(each), error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return whole.mapInArrow(project, schema)
