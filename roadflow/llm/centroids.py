"""Clustering of integer vectors around centroids, exact in every step.

The nearest centroid is found by the equal-average equal-variance search.
For vectors of length L, with component sums S and V = sqrt(L * sum of
squares - S^2), the squared distance of x and c obeys

    L * distance >= (S(x) - S(c))^2 + (V(x) - V(c))^2

Centroids are kept in the order of their sums. A vector looks at them outward
from its own sum: a side is finished once its sums alone are too far, and a
centroid whose V is too far is passed over. Only the rest are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.llm.tables import broadcast_if_small
from roadflow.session import checkpointed


def largest_component(dims: int) -> int:
    """Greatest component for which all sums and products below fit 64 bits."""
    return (1 << 30) // dims


def integer_vectors(column: pa.Array, dims: int, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a list column that hold ``dims`` finite numbers, and these as
    ``floor(scale * x)``, cut off at ``largest_component``."""
    lists = column.cast(pa.list_(pa.float64()))
    full = np.asarray(lists.value_lengths().fill_null(-1)) == dims
    values = lists.filter(pa.array(full)).flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
    finite = np.isfinite(values).all(1)
    most = largest_component(dims)
    return np.flatnonzero(full)[finite], np.clip(np.floor(values[finite] * scale), -most, most).astype(np.int64)


def _spread(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    s = x.sum(1)
    return s, np.sqrt((x.shape[1] * (x * x).sum(1) - s * s).astype(np.float64))


def nearest(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """For every row of ``x``: its nearest centroid (the smaller number if two
    are equally near), the squared distance, and for all rows together the
    number of full comparisons."""
    n, dims = x.shape
    sums, spreads = _spread(centroids)
    order = np.argsort(sums, kind="stable")
    sums, spreads = sums[order], spreads[order]
    own_sum, own_spread = _spread(x)
    start = np.searchsorted(sums, own_sum)
    best = np.full(n, np.iinfo(np.int64).max)
    chosen = np.full(n, len(centroids))
    compared = 0
    sides = {1: np.arange(n), -1: np.arange(n)}  # rows still looking upward and downward
    for step in range(len(centroids)):
        for way, rows in sides.items():
            at = start[rows] + (step if way > 0 else -1 - step)
            inside = (at >= 0) & (at < len(sums))
            rows, at = rows[inside], at[inside]
            by_sum = (sums[at] - own_sum[rows]) ** 2
            # a row without a centroid yet has no bound; capped so that the product fits
            bound = np.minimum(best[rows], np.iinfo(np.int64).max // dims) * dims
            open_ = by_sum <= bound
            rows, at, by_sum, bound = rows[open_], at[open_], by_sum[open_], bound[open_]
            sides[way] = rows
            # the margins cover rounding of the square roots; equally near centroids must not be lost
            by_spread = np.maximum(np.abs(spreads[at] - own_spread[rows]) - 1e-3, 0) ** 2
            near = (by_sum + by_spread) * (1 - 1e-12) <= bound
            rows, number = rows[near], order[at[near]]
            distance = ((x[rows] - centroids[number]) ** 2).sum(1)
            compared += len(rows)
            better = (distance < best[rows]) | ((distance == best[rows]) & (number < chosen[rows]))
            best[rows[better]], chosen[rows[better]] = distance[better], number[better]
    return chosen, best, compared


def _first_centroids(vectors: DataFrame, k: int, dims: int, scale: float, seed: int) -> np.ndarray:
    name = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)

    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, x = integer_vectors(batch.column(1), dims, scale)
            names = np.array(batch.column(0).to_pylist(), object)[at]
            kept = names <= np.sort(names)[:k][-1] if len(names) else np.zeros(0, bool)
            yield pa.record_batch([pa.array(names[kept], pa.string()), pa.array(x[kept].tolist(), pa.list_(pa.int64()))],
                                  ["name", "x"])

    rows = vectors.select(name.alias("name"), "x").mapInArrow(smallest, "name string, x array<long>")
    chosen = rows.orderBy("name", "x").limit(k).collect()
    return np.array([r["x"] for r in chosen], np.int64).reshape(len(chosen), dims)


def _moved(vectors: DataFrame, centroids: np.ndarray, scale: float) -> np.ndarray:
    """Each centroid replaced by the floor of its vectors' mean; one without vectors stays."""
    k, dims = centroids.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, x = integer_vectors(batch.column(1), dims, scale)
            own, _, _ = nearest(x, centroids)
            used = np.unique(own)
            sums = [x[own == i].sum(0).tolist() for i in used]
            yield pa.record_batch([pa.array(used, pa.int32()), pa.array(np.bincount(own, minlength=k)[used], pa.int64()),
                                   pa.array(sums, pa.list_(pa.int64()))], ["cluster", "found", "sums"])

    parts = vectors.mapInArrow(summed, "cluster int, found long, sums array<long>")
    total = [F.sum(F.get("sums", F.lit(i)).cast("decimal(28,0)")).alias(f"s{i}") for i in range(dims)]
    moved = centroids.copy()
    for row in parts.groupBy("cluster").agg(F.sum("found").alias("found"), *total).collect():
        moved[row["cluster"]] = [int(s) // row["found"] for s in row[2:]]
    return moved


def fit(vectors: DataFrame, k: int = 16, dims: int = 64, scale: float = 64.0, rounds: int = 3, seed: int = 1,
        id_col: str = "vec_id", vector_col: str = "embedding") -> np.ndarray:
    """Centroids after ``rounds`` rounds, one row each; fewer than ``k`` if there are fewer vectors.

    The first ones are the vectors whose id has the smallest SHA-256 together
    with ``seed``. The driver holds ``k`` rows; vectors are added up by Spark.
    """
    vectors = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("x"))
    centroids = _first_centroids(vectors, k, dims, scale, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(vectors, centroids, scale)
    return centroids


def assign(vectors: DataFrame, centroids: np.ndarray, scale: float = 64.0, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """Nearest centroid of every vector, as ``id_col``, ``cluster`` and the squared ``distance``.

    A vector is taken if it has as many components as the centroids, none of
    them null, infinite or NaN; other rows are left out. Components count as
    ``floor(scale * x)``, and beyond ``largest_component`` (2^24 for 64
    dimensions) as that number. Of equally near centroids the first is taken.
    Repeated rows give repeated results, and a null id stays null. Without
    vectors or centroids the result is empty. Other columns aren't read.
    """
    k, dims = centroids.shape
    id_type = vectors.schema[id_col].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if k else ():
            at, x = integer_vectors(batch.column(1), dims, scale)
            own, distance, _ = nearest(x, centroids)
            yield pa.record_batch([batch.column(0).take(pa.array(at)), pa.array(own, pa.int32()), pa.array(distance)],
                                  ["id", "cluster", "distance"])

    return (vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("x"))
            .mapInArrow(search, f"id {id_type}, cluster int, distance long").withColumnRenamed("id", id_col))


def with_inertia(assigned: DataFrame) -> DataFrame:
    """``assigned`` with its squared distances summed per cluster (``cluster_inertia``)
    and over all rows (``inertia``); null where a sum passes 64 bits."""
    def whole(total: Column) -> Column:
        return total.try_cast("long")

    assigned = checkpointed(assigned)
    sums = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(28,0)")).alias("part"))
    every = sums.agg(F.sum("part").alias("every"))
    sums = broadcast_if_small(sums.select("cluster", whole(F.col("part")).alias("cluster_inertia"),
                                          whole(every.scalar()).alias("inertia")))
    return assigned.join(sums, "cluster")
