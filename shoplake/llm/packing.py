"""Pack tokenised documents into training sequences of a fixed length.

Only lengths matter for a packing, so Spark counts the pieces of each length and
the sum-of-squares rule packs that histogram, of at most ``limit`` entries. Large
counts are divided by a common factor first and each packed sequence is used that
many times; the remainders are packed in the same way. Pieces then take their
places in joins on the length and a running number.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.texts import map_texts
from shoplake.llm.vocabulary import Vocabulary, encoding

SHARDS = 256
PLANNED = 150_000


def cut_tokens(docs: DataFrame, vocabulary: Vocabulary, limit: int = 2048, end: int = 0,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of at most ``limit`` tokens of every whole text with ``end`` appended.

    Returns doc_id, piece (from 0), start (tokens of the text before it), length
    and ids (binary, little-endian unsigned 32-bit). Only longer texts are cut:
    the first piece takes what full ones leave over. A null or empty text is one
    piece holding ``end``.
    """
    def make():
        encode = encoding(vocabulary).encode_to_numpy

        def work(texts: pa.Array) -> list[pa.Array]:
            rows = []
            for text in texts.to_pylist():
                ids = np.append(encode(text, allowed_special="all"), end).astype("<u4")
                cuts = [0, *range((len(ids) - 1) % limit + 1, len(ids) + 1, limit)]
                rows.append([{"start": a, "length": b - a, "ids": ids[a:b].tobytes()} for a, b in zip(cuts, cuts[1:])])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]))
            return [pa.array(rows, kind)]

        return work

    cut = map_texts(docs, make, "pieces array<struct<start:bigint,length:bigint,ids:binary>>", id_col, text_col)
    return cut.select("doc_id", F.posexplode("pieces").alias("piece", "_cut")).select("doc_id", "piece", "_cut.*")


def sum_of_squares(counts: dict[int, int], limit: int) -> list[tuple[int, int, int, int]]:
    """(length, number among its length, bin, offset) of each item of a histogram.

    Longest first, each item goes where the squared counts of open bins per gap
    become smallest; a full bin is closed.
    """
    bins: list[list[int]] = [[] for _ in range(limit + 1)]  # open bins by gap
    open_bins, placed, made = np.zeros(limit + 1, np.int64), [], 0
    for size in sorted(counts, reverse=True):
        for number in range(counts[size]):
            # The gap left over is the index; the sum changes by these amounts.
            change = np.where(open_bins[size:] > 0, 2 * (open_bins[:limit + 1 - size] - open_bins[size:]) + 2, 1 << 60)
            if open_bins[size]:
                change[0] = 1 - 2 * open_bins[size]
            fresh = 2 * open_bins[limit - size] + 1 if size < limit else 0
            gap = int(np.argmin(change))
            if change[gap] < fresh:
                at = bins[gap + size].pop()
                open_bins[gap + size] -= 1
            else:
                gap, at, made = limit - size, made, made + 1
            placed.append((size, number, at, limit - gap - size))
            if gap:
                bins[gap].append(at)
                open_bins[gap] += 1
    return placed


def plan(counts: dict[int, int], limit: int, planned: int = PLANNED) -> tuple[pd.DataFrame, pd.DataFrame]:
    """(levels, slots): how often packed sequences are used, and what they hold.

    A piece that is number n of its length belongs to the level with
    first <= n < first + slots * copies.
    """
    first, sequence, level = dict.fromkeys(counts, 0), 0, 0
    levels, slots = [], []

    def add(part: dict[int, int], copies: int) -> None:
        nonlocal sequence, level
        packed = sum_of_squares(part, limit)
        for size, n in part.items():
            levels.append((size, level, first[size], first[size] + n * copies, copies))
            first[size] += n * copies
        slots.extend((size, level, number, sequence + at * copies, offset) for size, number, at, offset in packed)
        sequence += copies * (1 + max(at for _, _, at, _ in packed))
        level += 1

    if limit in counts:
        add({limit: 1}, counts[limit])
    rest = {size: n for size, n in counts.items() if size < limit}
    while rest:
        copies = max(1, -(-sum(rest.values()) // planned))
        if part := {size: n // copies for size, n in rest.items() if n >= copies}:
            add(part, copies)
        rest = {size: n % copies for size, n in rest.items() if n % copies}
    return (pd.DataFrame(levels, columns=["length", "_level", "_first", "_last", "_copies"], dtype="int64"),
            pd.DataFrame(slots, columns=["length", "_level", "_slot", "_sequence", "offset"], dtype="int64"))


def pack(pieces: DataFrame, keys: list[str], limit: int = 2048) -> DataFrame:
    """Add sequence_id and offset to pieces with a ``length`` of 1 to ``limit``.

    ``keys`` tell pieces apart; equal rows still get places of their own. The
    frame is read twice, so pass a stored table.
    """
    sharded = pieces.withColumn("_shard", F.pmod(F.xxhash64(*keys), F.lit(SHARDS)))
    sizes = sharded.groupBy("length", "_shard").agg(F.count("*").alias("_n"))
    totals = {row["length"]: row["n"] for row in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    if not totals:
        return pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    spark = pieces.sparkSession
    levels, slots = (spark.createDataFrame(part) for part in plan(totals, limit))
    before = Window.partitionBy("length").orderBy("_shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    numbered = sharded.withColumn("_row", F.row_number().over(Window.partitionBy("length", "_shard").orderBy(*keys))) \
        .join(starts, ["length", "_shard"]).withColumn("_row", F.col("_start") + F.col("_row") - 1)
    # A few levels for each length, whatever the number of pieces.
    leveled = numbered.join(F.broadcast(levels), (numbered["length"] == levels["length"])
                            & (F.col("_row") >= F.col("_first")) & (F.col("_row") < F.col("_last"))) \
        .drop(levels["length"]).withColumn("_row", F.col("_row") - F.col("_first")) \
        .withColumn("_slot", F.floor(F.col("_row") / F.col("_copies")))
    placed = leveled.join(slots, ["length", "_level", "_slot"]) \
        .withColumn("sequence_id", F.col("_sequence") + F.col("_row") % F.col("_copies"))
    return placed.select(*pieces.columns, "sequence_id", "offset")


def sequences(placed: DataFrame) -> DataFrame:
    """sequence_id and ids (binary) of whole sequences, from placed pieces with their ids."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(
        F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids"))
