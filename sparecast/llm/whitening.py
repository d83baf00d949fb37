"""Whitens embeddings by components that come from exact integer sums.

Entries are rounded down to whole steps. Each task lays the bits of a dimension across its rows, one plane
for each bit, 64 rows to a word. The product sum of two dimensions is then the number of ones in the
AND of each two planes, weighted by their places: exact, whatever the order of the rows. Sums of all
tasks are added as whole numbers and centred before anything is rounded; only the covariance
becomes floating point, so an offset far above the spread costs no digits.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparecast.sources.storage import work_root

#: Rows whose bits are packed together.
PACKED_ROWS = 1 << 14
#: Entries are kept within so many steps of 0; larger ones count as this.
LARGEST = 1 << 40


def whole_steps(vectors: np.ndarray, scale: int) -> np.ndarray:
    return np.clip(np.floor(vectors.astype(np.float64) * scale), -LARGEST, LARGEST).astype(np.int64)


def cross_products(x: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Sums of the columns of whole numbers ``x``, and of the products of each two columns, as Python integers."""
    rows, dims = x.shape
    least = x.min(axis=0)
    shifted = (x - least).astype(np.uint64)
    bits = max(1, int(shifted.max()).bit_length())
    planes = (shifted.T[:, None, :] >> np.arange(bits, dtype=np.uint64)[:, None] & np.uint64(1)).astype(np.uint8)
    packed = np.ascontiguousarray(np.packbits(np.pad(planes, ((0, 0), (0, 0), (0, -rows % 64))), axis=2)).view(np.uint64)
    # Products of planes whose places add up to the same weight.
    counts = np.zeros((2 * bits - 1, dims, dims), np.int64)
    for at in range(bits):
        for other in range(bits):
            for i in range(dims):
                counts[at + other, i] += np.bitwise_count(packed[i, at] & packed[:, other]).sum(axis=1, dtype=np.int64)
    products = sum(c.astype(object) << place for place, c in enumerate(counts))
    sums = np.bitwise_count(packed).sum(axis=2, dtype=np.int64).astype(object) @ np.array([1 << b for b in range(bits)], object)
    shift = least.astype(object)
    return (list(sums + rows * shift),
            products + np.outer(shift, sums) + np.outer(sums, shift) + rows * np.outer(shift, shift))


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Vectors of the commonest length without missing or infinite entries, as doubles."""
    v = F.col(vector_col).cast("array<double>")
    whole = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    rows = vectors.select(F.col(id_col).alias("id"), v.alias("vector")).where(F.col("vector").isNotNull() & whole & (F.size("vector") > 0))
    lengths = rows.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    return rows.where(F.size("vector") == (lengths["dims"] if lengths else 0))


def fit_components(rows: DataFrame, scale: int) -> tuple[int, list[int], np.ndarray]:
    """Number of rows, sum of each dimension and n * n times the covariance, all as Python integers.

    The driver gets one number for each two dimensions, however many rows there are.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, PACKED_ROWS):
                x = whole_steps(_vectors(batch.column("vector").slice(at, PACKED_ROWS)), scale)
                sums, products = cross_products(x)
                # Row -1 holds the sums, and its column -1 the number of vectors.
                one, two = np.triu_indices(len(sums))
                cells = [(-1, -1, len(x)), *((-1, i, s) for i, s in enumerate(sums)), *zip(one.tolist(), two.tolist(), products[one, two])]
                i, j, value = zip(*cells)
                yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(map(Decimal, value), pa.decimal128(38, 0))],
                                                 names=["i", "j", "value"])

    cells = rows.select("vector").mapInArrow(add, "i int, j int, value decimal(38,0)").groupBy("i", "j").agg(F.sum("value").alias("value")).collect()
    if not cells:
        return 0, [], np.zeros((0, 0), object)
    found = {(c["i"], c["j"]): int(c["value"]) for c in cells}
    n, dims = found[-1, -1], max(c["j"] for c in cells) + 1
    sums = np.array([found[-1, i] for i in range(dims)], object)
    products = np.array([[found[min(i, j), max(i, j)] for j in range(dims)] for i in range(dims)], object)
    return n, list(sums), n * products - np.outer(sums, sums)


def whitened(vectors: DataFrame, components: int = 8, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector: ``id``, ``n`` (vectors in all), ``deviation`` (n * n times its squared distance from
    the mean, in steps, exact), ``whitened`` (its first components over their standard deviations),
    ``explained`` (the share of the variance that each has) and ``identity_error``, the largest
    difference between the covariance of the whitened values and the identity.

    Entries are rounded down to steps of 1 / ``scale``. Vectors that are null, empty, of another length than
    most, or hold a null or a number that isn't finite, are left out; an empty table gives no rows.
    Repeated vectors count each time and get equal rows. There are at most as many components as
    dimensions; one without variance has null for ``whitened`` and stays out of ``identity_error``.
    """
    work_root(vectors.sparkSession)
    rows = _usable(vectors, id_col, vector_col)
    n, sums, scatter = fit_components(rows, scale)
    dims = len(sums)
    values, axes = np.linalg.eigh(np.array([[float(c) for c in row] for row in scatter]).reshape(dims, dims) / max(n, 1) ** 2)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    total = sum(int(scatter[i, i]) for i in range(dims)) / max(n, 1) ** 2
    varies = values > total * dims * np.finfo(np.float64).eps
    shares = [float(v) / total if total else 0.0 for v in values]
    scaled = axes / np.sqrt(np.where(varies, values, np.inf))
    sums_ = np.array(sums, object)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, PACKED_ROWS):
                part = batch.slice(at, PACKED_ROWS)
                x = whole_steps(_vectors(part.column("vector")), scale)
                middle = np.array([int(s) // n for s in sums_])
                left = np.array([int(s) % n for s in sums_])
                near = x - middle
                # n * x - sums, as whole numbers; Python's own where 64 bits could be too few.
                far = int(np.abs(near).max()) + 1
                apart = n * near - left if n * far < 1 << 52 else n * near.astype(object) - left.astype(object)
                high, low = apart >> 26, apart & ((1 << 26) - 1)
                squares = [(a * b).sum(axis=1).astype(object) for a, b in ((high, high), (high, low), (low, low))]
                deviation = (squares[0] << 52) + (squares[1] << 27) + squares[2]
                out = (near - left / n) @ scaled
                flat = pa.array(out.ravel(), mask=np.tile(~varies, len(x)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(map(Decimal, deviation), pa.decimal128(38, 0)),
                     pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * out.shape[1], flat)], names=["id", "deviation", "whitened"])

    id_type = rows.schema["id"].dataType.simpleString()
    done = rows.mapInArrow(project, f"id {id_type}, deviation decimal(38,0), whitened array<double>").checkpoint()
    kept = [int(k) for k in np.flatnonzero(varies)]
    error = 0.0
    if kept:
        pairs = [(i, j) for i in kept for j in kept if i <= j]
        measured = done.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first()
        error = max(abs(m - (i == j)) for m, (i, j) in zip(measured, pairs))
    return done.select("id", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                       F.array(*[F.lit(s) for s in shares]).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))
