"""Cluster integer vectors around centroids, exactly, with few distances computed.

Every vector remembers its nearest and second-nearest centroid, an upper bound on its
distance to the first and a lower bound on its distance to all others. While the bounds
stay apart, however the centroids moved, nothing is computed. Otherwise the search starts
at the closer of the two and visits the other centroids by their distance from that one.
It ends where that distance exceeds the distances of the best two found so far together,
as nothing beyond can be nearer; the ball thus shrinks with every find. Bounds are
floating-point numbers with a margin; what survives them is compared in integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.session import discard, store

MARGIN = 1 + 1e-9
# Sizes of components below this keep every squared distance of up to 64 components within 64 bits.
LARGEST = 1 << 27


def whole_numbers(vector: Column | str, size: int, scale: int) -> Column:
    """``floor(scale * x)`` of every component, or null for a vector that can't take part."""
    numbers = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    fits = (F.size(vector) == size) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) * scale < LARGEST))
    return F.when(fits, numbers.cast("array<int>"))


def squared(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distance of each row of x from the same row of y."""
    apart = x.astype(np.int64) - y
    return np.einsum("ij,ij->i", apart, apart)


@dataclass
class Centroids:
    """Centroids, how far each has moved, their distances, and per centroid all by distance."""

    at: np.ndarray
    moved: np.ndarray
    gap: np.ndarray
    order: np.ndarray

    @classmethod
    def after(cls, at: np.ndarray, before: np.ndarray) -> Centroids:
        gap = np.sqrt(np.stack([squared(at, one) for one in at]).astype(np.float64))
        inside = gap.copy()
        np.fill_diagonal(inside, -1)
        return cls(at, np.sqrt(squared(at, before).astype(np.float64)), gap, np.argsort(inside, axis=1, kind="stable"))


def reassign(x: np.ndarray, centroids: Centroids, first: np.ndarray, second: np.ndarray, upper: np.ndarray,
             lower: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Nearest and second-nearest centroid of each row of x, and both bounds, after the centroids moved.

    Of equally near centroids the one with the smaller number counts.
    """
    at, gap, k = centroids.at, centroids.gap, len(centroids.at)
    others = np.where(np.eye(k, dtype=bool), 0, centroids.moved).max(axis=1)
    half = np.where(np.eye(k, dtype=bool), np.inf, gap).min(axis=1) / 2
    first, second = first.copy(), np.minimum(second, k - 1)
    upper, lower = (upper + centroids.moved[first]) * MARGIN, (lower - others[first]) / MARGIN
    rows = np.flatnonzero(upper * MARGIN >= np.maximum(lower, half[first]))
    upper[rows] = np.sqrt(squared(x[rows], at[first[rows]]))
    rows = rows[upper[rows] * MARGIN >= np.maximum(lower[rows], half[first[rows]])]

    near, next_ = first[rows], second[rows]
    near_to, next_to = squared(x[rows], at[near]), squared(x[rows], at[next_])
    swap = (next_to < near_to) | ((next_to == near_to) & (next_ < near))
    near, next_ = np.where(swap, next_, near), np.where(swap, near, next_)
    near_to, next_to = np.where(swap, next_to, near_to), np.where(swap, near_to, next_to)
    start, known, reach = near.copy(), next_.copy(), np.sqrt(near_to)
    left = np.arange(len(rows))
    for turn in range(1, k):
        one = centroids.order[start[left], turn]
        inside = gap[start[left], one] <= (reach[left] + np.sqrt(next_to[left])) * MARGIN
        left, one = left[inside], one[inside]
        fresh = one != known[left]
        place, one = left[fresh], one[fresh]
        far = squared(x[rows[place]], at[one])
        closest = (far < near_to[place]) | ((far == near_to[place]) & (one < near[place]))
        better = ~closest & ((far < next_to[place]) | ((far == next_to[place]) & (one < next_[place])))
        down = place[closest]
        next_[down], next_to[down] = near[down], near_to[down]
        near[down], near_to[down] = one[closest], far[closest]
        next_[place[better]], next_to[place[better]] = one[better], far[better]
    first[rows], second[rows] = near, next_
    upper[rows], lower[rows] = np.sqrt(near_to), np.sqrt(next_to)
    return first, second, upper, lower


def _rows(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def assign(vectors: DataFrame, centroids: Centroids) -> DataFrame:
    """The vectors with their state (first, second, upper, lower) brought up to date."""
    size = centroids.at.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            state = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(2, 6)]
            found = reassign(_rows(batch.column(1), size), centroids, *state)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(pa.array, found)], batch.schema.names)

    return vectors.mapInArrow(run, vectors.schema)


def sums(vectors: DataFrame, k: int, size: int) -> DataFrame:
    """Per centroid with vectors: their number as place 0, then the sum of each component."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, size + 1), np.int64)
        for batch in batches:
            rows = _rows(batch.column(0), size).astype(np.int64)
            np.add.at(total, batch.column(1).to_numpy(), np.column_stack([np.ones(len(rows), np.int64), rows]))
        number, place = np.nonzero(np.broadcast_to(total[:, :1] > 0, (k, size + 1)))
        yield pa.RecordBatch.from_arrays([pa.array(number, pa.int32()), pa.array(place, pa.int32()), pa.array(total[number, place])],
                                         ["cluster", "place", "total"])

    parts = vectors.select("x", "first").mapInArrow(run, "cluster int, place int, total bigint")
    return parts.groupBy("cluster", "place").agg(F.sum("total").alias("total"))


def distances(vectors: DataFrame, at: np.ndarray) -> DataFrame:
    """id, cluster and squared distance from its centroid of every vector."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = at[batch.column(2).to_numpy()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(squared(_rows(batch.column(1), at.shape[1]), own))],
                                             ["id", "cluster", "distance"])

    return vectors.select("id", "x", "first").mapInArrow(run, f"id {vectors.schema['id'].dataType.simpleString()}, cluster int, distance bigint")


def cluster(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, size: int = 64, scale: int = 1024,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Group vectors around ``k`` centroids of least squared distance.

    Components count as ``floor(scale * x)``. The first centroids are the vectors whose
    ``<seed>:<id>`` has the smallest SHA-256. Each round assigns every vector to the
    nearest centroid, ties to the smaller number, and moves each centroid to the floor of
    its vectors' mean; one without vectors stays. Rounds end early once nothing moves.

    Returns one row per vector that takes part: id, cluster, distance (squared),
    cluster_inertia and inertia (its sum over the cluster and over all) and centroid
    (components). Vectors that are null, of another length, or hold components that are
    null, not finite or too large for exact 64-bit distances (``LARGEST`` after scaling) take
    no part and have no row. Repeated rows count each time; rows without an id take part,
    and start a centroid only if rows with one run out. With fewer vectors than ``k`` there
    are as many centroids as vectors; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    x = whole_numbers(vector_col, size, scale)
    fresh = [F.lit(0).alias("first"), F.lit(1).alias("second"), F.lit(float("inf")).alias("upper"), F.lit(0.0).alias("lower")]
    state = store(vectors.select(F.col(id_col).alias("id"), x.alias("x")).filter("x is not null").select("id", "x", *fresh), "vectors")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    at = np.array([row.x for row in state.orderBy(drawn.asc_nulls_last(), "x").limit(k).select("x").collect()], np.int64).reshape(-1, size)
    centroids = Centroids.after(at, at) if len(at) else None
    for _ in range(rounds if len(at) else 0):
        before, state = state, store(assign(state, centroids), "vectors")
        discard(before)
        total = np.zeros((len(at), size + 1), np.int64)
        for number, place, part in sums(state, len(at), size).collect():
            total[number, place] = part
        filled = total[:, 0] > 0
        moved = centroids.at.copy()
        moved[filled] = total[filled, 1:] // total[filled, :1]
        still = np.array_equal(moved, centroids.at)
        centroids = Centroids.after(moved, centroids.at)
        if still:
            break
    placed = store(distances(assign(state, centroids), centroids.at) if len(at) else
                   state.select("id", F.col("first").alias("cluster"), F.lit(0).cast("long").alias("distance")), "clusters")
    discard(state)
    inertia = {row.cluster: row.inertia for row in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [(number, total, sum(inertia.values()), centroids.at[number].tolist()) for number, total in inertia.items()]
    table = spark.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return placed.join(F.broadcast(table), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
