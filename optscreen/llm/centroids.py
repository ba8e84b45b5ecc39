"""Cluster vectors around centroids, found by a progressive search over Walsh-Hadamard coefficients.

The transform keeps distances (times the number of components) and gathers what
vectors have in common in few coarse coefficients. Differences are summed from
coarse to fine, and a centroid leaves as soon as its sum alone is above the full
distance of another one. All arithmetic is in whole numbers, so results are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optscreen.sources.scratch import materialize

CHUNK = 4096
# Whole numbers below this keep every sum of squared differences within 64 bits.
_SMALL = 1 << 20


def _sequency(size: int) -> np.ndarray:
    """Natural positions of the transform's coefficients from coarse to fine, by sign changes."""
    matrix = transform(np.eye(size, dtype=np.int64), np.arange(size))
    return np.argsort((matrix[:, 1:] != matrix[:, :-1]).sum(axis=1), kind="stable")


def transform(vectors: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients of each row, in whole numbers; the row length is a power of two."""
    out = vectors.copy()
    n, size = out.shape
    half = 1
    while half < size:
        pairs = out.reshape(n, size // (2 * half), 2, half)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, size)
        half *= 2
    return out[:, order]


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(axis=-1)


def nearest(coefficients: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each row and its squared distance; ties go to the first one.

    Both sides are transformed. The first eighth of the coefficients picks a
    favourite, whose full distance bounds all others.
    """
    n, size = coefficients.shape
    step = max(1, size // 8)
    partial = _squares(coefficients[:, None, :step], centroids[None, :, :step])
    bound = _squares(coefficients, centroids[partial.argmin(axis=1)])
    row, number = np.nonzero(partial <= bound[:, None])
    total = partial[row, number]
    for at in range(step, size, step):
        total = total + _squares(coefficients[row, at : at + step], centroids[number, at : at + step])
        left = total <= bound[row]
        row, number, total = row[left], number[left], total[left]
    # The favourite itself always stays, so every row has an entry; rows and centroids are still in order.
    order = np.lexsort((number, total, row)) if total.dtype != object else np.array(sorted(range(len(row)), key=lambda i: (row[i], total[i], number[i])), np.int64)
    first = order[np.flatnonzero(np.diff(row[order], prepend=-1))]
    return number[first], total[first] // size


def _whole(column: pa.Array, size: int, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of each component; as Python integers where 64 bits could overflow."""
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale).reshape(-1, size)
    if len(values) and np.abs(values).max() >= _SMALL:
        return np.array([[int(x) for x in row] for row in values], object)
    return values.astype(np.int64)


def usable_vectors(table: DataFrame, size: int) -> DataFrame:
    """``vec_id, embedding`` of the vectors with exactly ``size`` components, none of them null, NaN or infinite."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.select(F.col("vec_id").cast("long"), "embedding").where((F.size("embedding") == size) & finite)


def _assigned(vectors: DataFrame, centroids: np.ndarray, scale: int, rows: bool) -> DataFrame:
    """Per vector its ``cluster`` and ``distance``; or per cluster and component ``at`` the sum and number of its vectors."""
    size = centroids.shape[1]
    order = _sequency(size)
    known = transform(centroids, order)
    if known.dtype == object and max(map(abs, known.ravel())) < _SMALL:
        known = known.astype(np.int64)

    def found(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        for at in range(0, batch.num_rows, CHUNK):
            whole = _whole(batch.column(1).slice(at, CHUNK), size, scale)
            yield at, whole, *nearest(transform(whole, order), known)

    def label(batches):
        for batch in batches:
            for at, _, cluster, distance in found(batch):
                key = batch.column(0).slice(at, len(cluster))
                yield pa.RecordBatch.from_arrays([key, pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())], ["vec_id", "cluster", "distance"])

    def add(batches):
        sums, counts = np.full(centroids.shape, 0, object), np.zeros(len(centroids), np.int64)
        for batch in batches:
            for _, whole, cluster, _ in found(batch):
                part = np.zeros(centroids.shape, whole.dtype)
                np.add.at(part, cluster, whole)
                sums += part
                counts += np.bincount(cluster, minlength=len(centroids))
        used = np.flatnonzero(counts)
        cells = [np.repeat(used, size), np.tile(np.arange(size), len(used)), np.repeat(counts[used], size)]
        total = pa.array([Decimal(int(x)) for x in sums[used].ravel()], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([*(pa.array(c, k) for c, k in zip(cells, (pa.int32(), pa.int32(), pa.int64()))), total], ["cluster", "at", "n", "total"])

    if rows:
        return vectors.mapInArrow(label, "vec_id long, cluster int, distance long")
    parts = vectors.mapInArrow(add, "cluster int, at int, n long, total decimal(38,0)")
    return parts.groupBy("cluster", "at").agg(F.sum("n").alias("n"), F.sum("total").cast("decimal(38,0)").alias("total"))


def centroid_clusters(table: DataFrame, k: int = 40, rounds: int = 5, size: int = 64, scale: int = 256, seed: int = 2) -> DataFrame:
    """Cluster ``table``'s vectors around ``k`` centroids, refined ``rounds`` times.

    ``table`` needs ``vec_id`` and ``embedding``; other columns are ignored. Vectors
    of another length than ``size`` (a power of two) or with null, NaN or infinite components have
    no row in the result. Components count as ``floor(scale * x)``. The centroids start as
    the vectors whose ids hash lowest with ``seed``, and become the floored mean of
    their vectors; without vectors they stay. Fewer vectors than ``k`` give fewer centroids.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``,
    ``inertia`` and ``centroid_sha256``. The driver holds ``k`` vectors at a time.
    """
    vectors = usable_vectors(table, size)
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(rank.asc_nulls_last(), "embedding").limit(k).toArrow()
    if not first.num_rows:
        return table.sparkSession.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    centroids = _whole(first["embedding"].combine_chunks(), size, scale)
    for _ in range(rounds):
        centroids = centroids.astype(object)
        for cell in _assigned(vectors, _narrow(centroids), scale, rows=False).collect():  # k x size cells
            centroids[cell["cluster"], cell["at"]] = int(cell["total"]) // cell["n"]
    found = materialize(_assigned(vectors, _narrow(centroids), scale, rows=True), "clusters")
    inertia = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}  # one row a centroid
    whole = sum(inertia.values())
    digest = {i: hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for i, c in enumerate(centroids.tolist())}
    known = table.sparkSession.createDataFrame([(i, n, whole, digest[i]) for i, n in inertia.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(known), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def _narrow(values: np.ndarray) -> np.ndarray:
    """``values`` in 64 bits if all are small."""
    return values.astype(np.int64) if max(map(abs, values.ravel())) < _SMALL else values
