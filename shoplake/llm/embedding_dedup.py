"""Near-duplicate vectors: spherical k-means cells and blocked cosine products.

Each vector has a home in the cell of its nearest centre. It also visits every
cell that may be home to a vector within the wanted cosine: the plane halfway
between two centres parts their cells, so a vector farther from that plane than
the largest allowed distance has no near copy beyond it. Each pair thus meets in
the home cell of either vector, and no link is lost.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.vectors import add_columns, meet, sample, spherical_kmeans, unit, usable
from shoplake.operators.graph import components
from shoplake.session import store

BLOCK = 2048
CELL = 16_384
MOST_CELLS = 1024


def cells_to_visit(x: np.ndarray, centres: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Home cell of each unit vector, and a mask of cells that lie within ``reach``."""
    near = x @ centres.T
    home = np.argmax(near, axis=1)
    apart = np.linalg.norm(centres[:, None] - centres[None], axis=2)[home]
    margin = np.take_along_axis(near, home[:, None], 1) - near
    return home, margin <= reach * apart + 1e-9


def local_groups(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group number of each row and column of a link matrix: its smallest linked column."""
    rows, columns = linked.shape
    column = np.arange(columns)
    while True:
        row = np.where(linked, column, columns).min(axis=1, initial=columns)
        least = np.minimum(column, np.where(linked, row[:, None], columns).min(axis=0, initial=columns))
        if (least == column).all():
            return row, column
        column = least


def near_duplicates(vectors: DataFrame, least: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
                    group_col: str = "label", max_sample: int = 50_000) -> DataFrame:
    """Link vectors of one group whose cosine is ``least`` or more.

    Returns one row per input row: vec_id, n_links (other vectors linked
    directly), component_id (smallest id reachable) and kept. Vectors that are
    null, zero or not finite, or whose group is null, link with nothing. Repeated
    rows of one id count as one vector. Centres are fitted to at most
    ``max_sample`` vectors; all vectors are compared.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.col(group_col).alias("part"))
    valid = rows.filter(usable("vector") & F.col("part").isNotNull() & F.col("id").isNotNull()).dropDuplicates(["id"])
    drawn = sample(valid, max_sample)
    ids = vectors.select(F.col(id_col).alias("vec_id"))
    if not len(drawn):
        return ids.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                          F.lit(True).alias("kept"))
    centres = spherical_kmeans(unit(drawn), min(MOST_CELLS, len(drawn), 1 + valid.count() // CELL))
    reach = math.sqrt(max(0.0, 2 - 2 * least))

    def visit(x: np.ndarray) -> list[pa.Array]:
        home, mask = cells_to_visit(unit(x), centres, reach)
        ends = np.concatenate([[0], np.cumsum(mask.sum(axis=1))])
        return [pa.array(home, pa.int32()),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.nonzero(mask)[1], pa.int32()))]

    placed = store(add_columns(valid, visit, "cell int, visits array<int>"), "cells")
    visitors, homes = meet(placed.select("id", "vector", "part", F.explode("visits").alias("cell")), placed.drop("visits"),
                           ["part", "cell"], BLOCK)

    def compare(guests: pd.DataFrame, hosts: pd.DataFrame) -> pd.DataFrame:
        if guests.empty or hosts.empty:
            return pd.DataFrame({"a": [], "b": [], "n": []})
        a, b = guests["id"].to_numpy(), hosts["id"].to_numpy()
        x, y = (unit(np.stack(side["vector"].to_list()).astype(np.float64)) for side in (guests, hosts))
        linked = (x @ y.T >= least) & (a[:, None] != b[None])
        some, other = linked.any(axis=1), linked.any(axis=0)
        linked, a, b = linked[some][:, other], a[some], b[other]
        row, column = local_groups(linked)
        # A host joins its group through a row without a count of its own.
        return pd.DataFrame({"a": np.concatenate([a, b]), "b": np.concatenate([b[row], b[column]]),
                             "n": np.concatenate([linked.sum(axis=1), np.zeros(len(b), np.int64)])})

    kind = valid.schema["id"].dataType.simpleString()
    place = ["part", "cell", "left_block", "right_block"]
    links = store(visitors.groupBy(*place).cogroup(homes.toDF(*homes.columns).groupBy(*place))
                  .applyInPandas(compare, f"a {kind}, b {kind}, n bigint"), "pairs")
    degree = links.groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("n_links"))
    member = components(links).withColumnsRenamed({"node": "vec_id", "component": "component_id"})
    return ids.join(degree, "vec_id", "left").join(member, "vec_id", "left") \
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                F.coalesce("component_id", "vec_id").alias("component_id")) \
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
