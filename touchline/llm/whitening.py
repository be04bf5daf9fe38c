"""Whitening of embeddings: decorrelated components of unit variance.

Two passes over the vectors give their mean and their covariance, centred
before multiplying. The covariance has one row and column per dimension,
whatever the number of vectors, so its leading eigenvectors are found on the
driver: Householder reflections make it tridiagonal, Sturm counts bisect for the
largest eigenvalues, and inverse iteration finds a vector for each, made
orthogonal to those of close eigenvalues. They are broadcast, and every vector
is projected on them where it lies.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import read_texts
from touchline.llm.vector_search import usable

CLOSE = 1e-3      # eigenvalues nearer than this part of the largest one share a cluster


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal d, off-diagonal e and orthogonal q of a symmetric matrix that
    equals q T q', where T is tridiagonal with d and e."""
    a, size = np.array(matrix, float), len(matrix)
    q = np.eye(size)
    for k in range(size - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length:
            v /= length
            a[k + 1:] -= 2 * np.outer(v, v @ a[k + 1:])
            a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
            q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return a.diagonal().copy(), a.diagonal(1).copy(), q


def count_below(d: np.ndarray, e: np.ndarray, x: float) -> int:
    """How many eigenvalues of a tridiagonal matrix lie below ``x``: the
    negative pivots of its Sturm sequence."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    below, pivot = 0, 1.0
    for i in range(len(d)):
        pivot = d[i] - x - (e[i - 1] ** 2 / pivot if i else 0)
        if abs(pivot) < tiny:
            pivot = -tiny
        below += pivot < 0
    return below


def largest_eigenvalues(d: np.ndarray, e: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues of a tridiagonal matrix, falling."""
    reach = np.abs(np.append(e, 0)) + np.abs(np.append(0, e))
    found = []
    for nth in range(len(d) - 1, len(d) - 1 - k, -1):
        low, high = (d - reach).min(), (d + reach).max()
        while True:
            middle = (low + high) / 2
            if not low < middle < high:
                break
            if count_below(d, e, middle) > nth:
                high = middle
            else:
                low = middle
        found.append(low)
    return np.array(found)


def eigenvectors(d: np.ndarray, e: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of a tridiagonal matrix, one column per eigenvalue
    (falling), by inverse iteration. Within a cluster of close eigenvalues, each
    is kept orthogonal to those before it."""
    matrix = np.diag(d) + np.diag(e, 1) + np.diag(e, -1)
    scale = max(np.abs(values).max(initial=0), np.finfo(float).tiny)
    noise, found, first = np.random.default_rng(0), np.zeros((len(d), len(values))), 0
    for i, value in enumerate(values):
        if i and values[i - 1] - value > CLOSE * scale:
            first = i
        cluster, vector = found[:, first:i], noise.standard_normal(len(d))
        # A shift off the eigenvalue keeps the system solvable, and repeated ones apart.
        shifted = matrix - (value + (i - first + 1) * 4 * np.finfo(float).eps * scale) * np.eye(len(d))
        for _ in range(5):
            vector = np.linalg.solve(shifted, vector)
            vector /= np.linalg.norm(vector)
            for _ in range(2):
                vector -= cluster @ (cluster.T @ vector)
            vector /= np.linalg.norm(vector)
        found[:, i] = vector
    return found


def leading_components(covariance: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues and their unit eigenvectors (columns).
    Directions in which the data don't vary, but for rounding, are left out."""
    d, e, q = tridiagonal(covariance)
    values = largest_eigenvalues(d, e, min(k, len(d)))
    values = values[values > len(d) * np.finfo(float).eps * max(values.max(initial=0), 0)]
    return values, q @ eigenvectors(d, e, values)


def _rows(column: pa.Array, width: int) -> np.ndarray:
    """Lists of integers as rows; missing and null components are 0."""
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    found = np.zeros((len(column), width), np.int64)
    at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    found[np.repeat(np.arange(len(column)), sizes), at] = column.flatten().fill_null(0).to_numpy()
    return found


def _covariance(rows: DataFrame, to_matrix, width: int, n: int) -> np.ndarray:
    """Of centred rows that ``to_matrix`` takes from a batch. Each task adds up
    its own products; Spark adds those of all tasks, entry by entry."""
    def products(batches):
        total = np.zeros((width, width))
        for batch in batches:
            centred = to_matrix(batch)
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(total.tolist(), pa.list_(pa.float64()))], ["i", "products"])

    entries = rows.mapInArrow(products, "i bigint, products array<double>").select("i", F.posexplode("products").alias("j", "product"))
    found = np.zeros((width, width))
    for row in entries.groupBy("i", "j").agg(F.sum("product").alias("product")).collect():
        found[row["i"], row["j"]] = row["product"] / n
    return found


def whiten(vectors: DataFrame, k: int = 8) -> DataFrame:
    """Each vector's first ``k`` whitened components: vec_id, component (from
    1), n, deviation, whitened, explained and identity_error.

    ``vectors`` has vec_id and ``vector`` (array of bigint); all rows with a
    vector are fitted and returned, repeated ones each time. Missing and null
    components count as 0. ``n`` is their number, ``deviation`` the exact sum
    of (n * x - sum)^2 over a vector's components, ``explained`` a component's
    share of all variance, and ``identity_error`` how far the covariance of what
    is returned is from the identity matrix. Directions without variance give
    no components, so equal vectors or a single one give no rows, and neither
    does an empty table.
    """
    rows = vectors.filter("vector is not null").select("vec_id", "vector")
    schema = "vec_id {}, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double" \
        .format(vectors.schema["vec_id"].dataType.simpleString())
    # Sums are decimals, one per dimension: exact for any number of vectors.
    sums = rows.select(F.posexplode("vector").alias("i", "x")).groupBy("i").agg(
        F.sum(F.coalesce("x", F.lit(0)).cast("decimal(38,0)")).alias("total")).collect()
    n, width = rows.count(), len(sums)
    if not width:
        return rows.sparkSession.createDataFrame([], schema)
    total = [int(row["total"]) for row in sorted(sums, key=lambda row: row["i"])]
    # A mean is kept as a whole number and a rest, so that centring loses nothing.
    whole = np.array([t // n for t in total])
    rest = np.array([t % n / n for t in total])

    def centred(batch):
        return _rows(batch["vector"], width) - whole - rest

    covariance = _covariance(rows, centred, width, n)
    values, directions = leading_components(covariance, k)
    if not len(values):
        return rows.sparkSession.createDataFrame([], schema)
    scaled = directions / np.sqrt(values)
    shared = rows.sparkSession.sparkContext.broadcast((scaled, values / covariance.trace()))
    result = _covariance(rows, lambda batch: centred(batch) @ shared.value[0], len(values), n)
    error = float(np.abs(result - np.eye(len(values))).max())
    left = np.array([t % n for t in total])

    def project(batches):
        components, explained = shared.value
        count = len(explained)
        for batch in batches:
            off = _rows(batch["vector"], width) - whole
            # n * x - sum, which may need more than 64 bits once squared.
            exact = off * n - left if float(np.abs(off).max(initial=0) + 1) * n < 2 ** 62 else off.astype(object) * n - left
            if float(np.abs(exact).max(initial=0)) ** 2 * width >= 2 ** 62:
                exact = exact.astype(object)
            deviation = [Decimal(int(d)) for d in (exact * exact).sum(1)]
            rows_of = pa.array(np.repeat(np.arange(len(off)), count))
            yield pa.RecordBatch.from_arrays([
                batch["vec_id"].take(rows_of), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(off))),
                pa.array(np.full(len(rows_of), n)), pa.array(deviation, pa.decimal128(38, 0)).take(rows_of),
                pa.array(((off - rest) @ components).ravel()), pa.array(np.tile(explained, len(off))),
                pa.array(np.full(len(rows_of), error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 8 whitened components of all usable embeddings, on components
    rounded down to 1024ths."""
    rows = read_texts(spark, folder, "embeddings")
    fixed = F.when(usable(F.col("embedding")), F.transform("embedding", lambda c: F.floor(1024 * c.cast("double")) + 100_000))
    return whiten(rows.select("vec_id", fixed.alias("vector"))).withColumn("deviation", F.col("deviation").cast("bigint"))
