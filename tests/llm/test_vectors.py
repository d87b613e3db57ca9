"""Vector operators against brute force on small made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.llm import embedding_dedup, pivot_index
from shoplake.llm.embedding_dedup import near_duplicates
from shoplake.llm.pivot_index import nearest

SCHEMA = "vec_id long, embedding array<float>, label int"


def made_up(count=600, seed=4):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(count, 16)).astype(np.float32)
    x[::7] = x[0] + rng.normal(size=x[::7].shape) * 0.12
    x[5] = x[10]
    rows = [(i, [float(v) for v in row], i % 2) for i, row in enumerate(x)]
    return x.astype(float), rows + [(count, None, 1), (count + 1, [0.0] * 16, 1), (count + 2, [float("nan")] * 16, 0),
                                    (count + 3, [None] + [1.0] * 15, 0)]


def test_links_and_groups(spark):
    x, rows = made_up()
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    part = np.arange(len(x)) % 2
    linked = (unit @ unit.T >= 0.93) & (part[:, None] == part)
    np.fill_diagonal(linked, False)
    group = np.arange(len(x))
    while (new := np.minimum(group, np.where(linked, group, len(x)).min(axis=1))).tolist() != group.tolist():
        group = new
    got = {r.vec_id: r for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [got[i].n_links for i in range(len(x))] == linked.sum(axis=1).tolist()
    assert [got[i].component_id for i in range(len(x))] == group.tolist()
    assert all(got[i].kept and got[i].n_links == 0 for i in range(len(x), len(rows)))
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_crowded_cells_are_compared_in_blocks(spark, monkeypatch):
    x, rows = made_up(300)
    frame = spark.createDataFrame(rows, SCHEMA)
    whole = sorted(map(tuple, near_duplicates(frame).collect()), key=repr)
    monkeypatch.setattr(embedding_dedup, "BLOCK", 16)
    monkeypatch.setattr(embedding_dedup, "CELL", 40)
    assert sorted(map(tuple, near_duplicates(frame).collect()), key=repr) == whole


@pytest.mark.parametrize("shortest", [1.0, 0.1])
def test_recall_of_the_index(spark, shortest):
    x, rows = made_up(6000)
    length = np.random.default_rng(1).uniform(shortest, 1, len(x)).astype(np.float32)
    x = (x.astype(np.float32) * length[:, None]).astype(float)
    rows = [(i, [float(v) for v in x[i]], 0) for i in range(len(x))] + rows[len(x):]
    got = {}
    for r in nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for query in range(0, 6000, 100):
        score = x @ x[query]
        score[query] = -np.inf
        best = np.argsort(-score, kind="stable")[:20]
        assert len(got[query]) == 20 and all(abs(score[i] - s) < 1e-9 for i, s in got[query])
        hits += len(set(best) & {i for i, _ in got[query]})
    assert hits >= 0.9 * 20 * 60


def test_queries_and_files_meet_in_blocks(spark, monkeypatch):
    frame = spark.createDataFrame(made_up(500)[1], SCHEMA)
    whole = sorted(nearest(frame, F.col("vec_id") % 3 == 0).collect())
    monkeypatch.setattr(pivot_index, "BLOCK", 50)
    assert sorted(nearest(frame, F.col("vec_id") % 3 == 0).collect()) == whole


def test_few_vectors_are_all_found(spark):
    rows = made_up(11)[1]
    got = nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 3).orderBy("rank").collect()
    assert sorted(r.vec_id for r in got) == [0, 1, 2, 4, 5, 6, 7, 8, 9, 10]
    assert nearest(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
