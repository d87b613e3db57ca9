"""Vectors in Spark columns: which ones count, samples, and blocks of bounded size."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column | str) -> Column:
    """Whether a vector is there, finite in every component and not zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of a list column without nulls as one float64 matrix."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def sample(vectors: DataFrame, most: int) -> np.ndarray:
    """At most ``most`` vectors of (id, vector) rows, picked by a hash of the id."""
    rows = vectors.orderBy(F.xxhash64("id"), "id").limit(most).select("vector").toArrow()
    return matrix(rows["vector"].combine_chunks()) if rows.num_rows else np.zeros((0, 0))


def add_columns(frame: DataFrame, work: Callable[[np.ndarray], list[pa.Array]], schema: str) -> DataFrame:
    """Append the columns that ``work`` makes from the ``vector`` column's matrix."""
    names = [*frame.columns, *(part.split()[0] for part in schema.split(", "))]
    own = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in frame.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([*batch.columns, *work(matrix(batch.column("vector")))], names)

    return frame.mapInArrow(run, f"{own}, {schema}")


def blocks(rows: DataFrame, keys: list[str], size: int) -> tuple[DataFrame, DataFrame]:
    """Deal the rows of each key to blocks of about ``size`` rows.

    Returns the rows with a ``block`` number, and per key its number of ``blocks``.
    """
    counts = rows.groupBy(*keys).agg(F.ceil(F.count("*") / F.lit(size)).cast("int").alias("blocks"))
    dealt = rows.join(counts, keys).withColumn("block", F.pmod(F.xxhash64("id", F.lit(7)), F.col("blocks")).cast("int"))
    return dealt.drop("blocks"), counts


def meet(left: DataFrame, right: DataFrame, keys: list[str], size: int) -> tuple[DataFrame, DataFrame]:
    """Deal the rows of each key to blocks of about ``size`` on both sides, for a cogroup of bounded groups.

    Both sides get the columns ``left_block`` and ``right_block``: each row has one block of its
    own and comes once for every block of the other side, so each pair of rows meets once.
    """
    left, lefts = blocks(left, keys, size)
    right, rights = blocks(right, keys, size)

    def to_each(rows: DataFrame, own: str, counts: DataFrame, other: str) -> DataFrame:
        return rows.withColumnRenamed("block", own).join(counts, keys) \
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")

    return to_each(left, "left_block", rights, "right_block"), to_each(right, "right_block", lefts, "left_block")


def spherical_kmeans(x: np.ndarray, k: int, steps: int = 12) -> np.ndarray:
    """Unit centres of unit vectors; the first k vectors are the start."""
    centres = x[:k].copy()
    for _ in range(steps):
        nearest = np.argmax(x @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, x)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.maximum(length, math.ulp(1)), centres)
    return centres
