"""Approximate nearest neighbours through a permutation index.

Every vector is represented by the order in which it sees a set of pivots, and is
posted in the files of its nearest ones. A query opens the files of its own
nearest pivots, ranks what they hold by the footrule distance between the two
orders, and compares the better part exactly.

The inner product also prefers long vectors. For the index, each vector therefore gets
one more component that makes all of them equally long; with 0 there for the queries,
inner products stay the same and the direction alone decides.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.vectors import add_columns, meet, sample, unit, usable
from shoplake.session import store

BLOCK = 4096
QUERIES = 512


def nearest(vectors: DataFrame, queries: Column, k: int = 20, pivots: int = 64, posted: int = 2, opened: int = 32,
            share: float = 0.4, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for each row where ``queries`` holds.

    Returns query_id, rank (from 1), vec_id and score, best first and ties to the
    smaller id. Every usable vector is posted in ``posted`` files, a query opens
    ``opened`` of them, and of each block the ``share`` with the smallest footrule
    distance (but at least 1000, and all ties) is compared exactly. There is one
    pivot for each 200 vectors, up to ``pivots``, so small tables are searched
    whole. On random directions in 64 dimensions, the hardest case, the defaults
    find about 97 % of the true neighbours. Null, zero and not finite vectors take
    no part; repeated rows of one id count as one.
    """
    valid = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), queries.alias("asks")) \
        .filter(usable("vector") & F.col("id").isNotNull()).dropDuplicates(["id"])
    kind = valid.schema["id"].dataType.simpleString()
    schema = f"query_id {kind}, vec_id {kind}, score double"
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    count, longest = valid.agg(F.count("*"), F.sqrt(F.max(square))).first()
    if not count:
        return vectors.sparkSession.createDataFrame([], f"query_id {kind}, rank int, vec_id {kind}, score double")

    def level(x: np.ndarray) -> np.ndarray:
        x = x / longest
        return np.column_stack([x, np.sqrt(np.maximum(0.0, 1 - (x * x).sum(axis=1)))])

    chosen = level(sample(valid, min(pivots, 1 + count // 200)))

    def order(near: np.ndarray) -> list[pa.Array]:
        seen = np.argsort(-near, axis=1, kind="stable")
        ends = pa.array(np.arange(len(near) + 1) * len(chosen), pa.int32())
        return [pa.ListArray.from_arrays(ends, pa.array(seen.ravel(), pa.int16()))]

    held = store(add_columns(valid.drop("asks"), lambda x: order(level(x) @ chosen.T), "seen array<smallint>"), "orders")
    asking = add_columns(valid.filter("asks").drop("asks"), lambda x: order(unit(x) @ chosen[:, :-1].T), "seen array<smallint>")

    def files(rows: DataFrame, first: int) -> DataFrame:
        return rows.select("id", "vector", "seen", F.explode(F.slice("seen", 1, first)).alias("pivot"))

    asked, posts = meet(files(store(asking, "queries"), opened), files(held, posted), ["pivot"], BLOCK)

    def places(rows: pd.DataFrame) -> np.ndarray:
        return np.argsort(np.stack(rows["seen"].to_list()), axis=1).astype(np.int16)

    def search(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        held = held.sort_values("id")
        ids = held["id"].to_numpy()
        if len(asking) and len(held):
            vectors_held, places_held = np.stack(held["vector"].to_list()).astype(np.float64), places(held).T.copy()
        for lo in range(0, len(asking) if len(held) else 0, QUERIES):
            part = asking.iloc[lo:lo + QUERIES]
            x = np.stack(part["vector"].to_list()).astype(np.float64)
            footrule = np.zeros((len(part), len(held)), np.int16 if len(places_held) < 180 else np.int32)
            for mine, theirs in zip(places(part).T, places_held):
                footrule += np.abs(mine[:, None] - theirs[None])
            keep = min(len(held), max(1000, int(share * len(held)))) - 1
            near = footrule <= np.partition(footrule, keep, axis=1)[:, keep:keep + 1]
            score = np.where(near & (part["id"].to_numpy()[:, None] != ids[None]), x @ vectors_held.T, -np.inf)
            last = max(0, len(held) - k)
            edge = np.partition(score, last, axis=1)[:, last]
            for query, vector, row, least in zip(part["id"], x, score, edge):
                # Equal vectors get equal sums here, unlike in the matrix product.
                hit = np.flatnonzero((row >= least - 1e-9) & (row > -np.inf))
                exact = (vectors_held[hit] * vector).sum(axis=1)
                best = np.lexsort((ids[hit], -exact))[:k]
                found.append((np.full(len(best), query), ids[hit][best], exact[best]))
        columns = [np.concatenate(part) for part in zip(*found)] if found else [[], [], []]
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns)))

    place = ["pivot", "left_block", "right_block"]
    pairs = asked.groupBy(*place).cogroup(posts.toDF(*posts.columns).groupBy(*place)) \
        .applyInPandas(search, schema)
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return pairs.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(best)) \
        .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
