"""Connected components of a link table, by contraction in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.session import discard, store


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links(a, b)``; a component is its smallest node.

    In each round every node moves to the first of its neighbours and itself in a
    fixed random order, and links follow their ends; links within one node go.
    Rounds are few, as the number of nodes falls by a constant factor each time, also in
    long chains and around a node with very many links. Only one round's links are kept.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = store(both.filter("a <> b").distinct(), "links")
    moves = []
    while not moves or not edges.isEmpty():
        first = F.min(F.struct(F.xxhash64("b").alias("h"), F.col("b").alias("to")))
        stays = F.xxhash64("a") < F.col("m.h")
        picked = edges.groupBy("a").agg(first.alias("m"))
        ends = store(picked.select("a", F.when(stays, F.col("a")).otherwise(F.col("m.to")).alias("to")), "moves")
        moved = edges.join(ends, "a").select(F.col("to").alias("x"), F.col("b").alias("a")) \
            .join(ends, "a").select(F.col("x").alias("a"), F.col("to").alias("b"))
        left = store(moved.filter("a <> b").distinct(), "links")
        discard(edges)
        edges = left
        moves.append(ends)
    nodes = moves[0].select(F.col("a").alias("node"), F.col("to").alias("last"))
    for move in moves[1:]:
        nodes = nodes.join(move.withColumnsRenamed({"a": "last"}), "last", "left") \
            .select("node", F.coalesce("to", "last").alias("last"))
    nodes = store(nodes, "nodes")
    discard(edges, *moves)
    names = nodes.groupBy("last").agg(F.min("node").alias("component"))
    return nodes.join(names, "last").select("node", "component")
