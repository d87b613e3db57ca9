"""Near-duplicate texts by fast similarity sketching, banding and exact verification.

A sketch has a fixed number of bins. In each round every shingle is thrown into
one bin with a fresh hash and the smallest value stays; bins filled in an earlier
round keep theirs. As many rounds again then serve one bin each, so every bin of
every text fills, and two texts agree in a bin with the probability of their
Jaccard similarity, with little spread.

Texts that share a band of their sketches are candidates. A group of copies may
hold a large part of all texts, so candidates are not paired with each other but
with the best-connected member of their band. Texts of a band that are still apart
after that are compared by their sketches, in blocks, and then in full.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.texts import map_texts
from shoplake.llm.words import mix, shingles, split_words
from shoplake.operators.graph import components
from shoplake.session import discard, store

BLOCK = 2048
EMPTY = np.uint64((1 << 64) - 1)
_STEP = 0x9E3779B97F4A7C15


def _seed(n: int) -> np.uint64:
    return np.uint64((n + 1) * _STEP % (1 << 64))


def sketch(text: np.ndarray, shingle: np.ndarray, texts: int, bins: int) -> np.ndarray:
    """Matrix of ``texts`` x ``bins`` sketch values from (text, shingle hash) pairs sorted by text.

    Texts without shingles keep EMPTY bins.
    """
    values = np.full(texts * bins, EMPTY, np.uint64)
    waiting = np.zeros(texts, bool)
    waiting[text] = True
    for turn in range(2 * bins):
        if turn:
            waiting = (values.reshape(texts, bins) == EMPTY).any(axis=1)
            left = waiting[text]
            text, shingle = text[left], shingle[left]
        if not len(text):
            break
        drawn = mix(shingle ^ _seed(turn))
        place = text * bins + (drawn % np.uint64(bins)).astype(np.int64) if turn < bins else text * bins + turn - bins
        free = values[place] == EMPTY
        np.minimum.at(values, place[free], mix(drawn[free]))
    return values.reshape(texts, bins)


def band_keys(values: np.ndarray, bands: int) -> np.ndarray:
    """One hash for each text and band of sketch values."""
    texts, bins = values.shape
    weights = mix(np.arange(bins, dtype=np.uint64) + np.uint64(1)) | np.uint64(1)
    return mix((values * weights).reshape(texts, bands, bins // bands).sum(axis=2, dtype=np.uint64))


def _set_ids(text: np.ndarray, shingle: np.ndarray, texts: int) -> np.ndarray:
    """128-bit fingerprint of each text's shingle set."""
    ids = np.zeros((texts, 2), np.uint64)
    first = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]])) if len(text) else np.zeros(0, np.int64)
    for half in range(2):
        if len(first):
            ids[text[first], half] = mix(np.add.reduceat(mix(shingle ^ _seed(1000 + half)), first))
    return ids


def _binary(rows: np.ndarray) -> pa.Array:
    """Rows of a matrix as binary values."""
    data = pa.py_buffer(np.ascontiguousarray(rows).tobytes())
    at = np.arange(len(rows) + 1, dtype=np.int32) * (rows.shape[1] * rows.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(at.tobytes()), data])


def signatures(docs: DataFrame, size: int, bands: int, rows: int, id_col: str, text_col: str) -> DataFrame:
    """doc_id, n_shingles, set_id (fingerprint of the shingle set), bands and low bytes of the sketch of each text."""
    def work(texts: pa.Array) -> list[pa.Array]:
        text, shingle = shingles(split_words(texts, lower=True), size)
        values = sketch(text, shingle, len(texts), bands * rows)
        keys = band_keys(values, bands).view(np.int64)
        ends = pa.array(np.arange(len(texts) + 1) * bands, pa.int32())
        return [pa.array(np.bincount(text, minlength=len(texts)), pa.int64()),
                _binary(_set_ids(text, shingle, len(texts))),
                pa.ListArray.from_arrays(ends, pa.array(keys.ravel(), pa.int64())),
                _binary(values.astype(np.uint8))]

    return map_texts(docs, lambda: work, "n_shingles bigint, set_id binary, bands array<bigint>, sketch binary",
                     id_col, text_col)


def with_set_id(docs: DataFrame, size: int) -> DataFrame:
    """set_id and text of each of the documents (doc_id, text)."""
    def work(texts: pa.Array) -> list[pa.Array]:
        text, shingle = shingles(split_words(texts, lower=True), size)
        return [_binary(_set_ids(text, shingle, len(texts))), texts.cast(pa.string())]

    return map_texts(docs, lambda: work, "set_id binary, text string").drop("doc_id")


def confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough.

    Texts are moved instead of their sets, as they take less room.
    """
    def work(left: pa.Array, right: pa.Array) -> list[pa.Array]:
        (row, shingle), (other, theirs) = (shingles(split_words(side.cast(pa.large_string()), lower=True), size) for side in (left, right))
        both, all_ = np.concatenate([row, other]), np.concatenate([shingle, theirs])
        order = np.lexsort((all_, both))
        both, all_ = both[order], all_[order]
        shared = np.bincount(both[1:][(both[1:] == both[:-1]) & (all_[1:] == all_[:-1])], minlength=len(left))
        union = np.bincount(both, minlength=len(left)) - shared
        return [pa.array(100 * shared >= percent * union)]

    left = texts.select(F.col("set_id").alias("a"), F.col("text").alias("x"))
    right = texts.select(F.col("set_id").alias("b"), F.col("text").alias("y"))
    joined = pairs.join(left, "a").join(right, "b").select(F.struct("a", "b").alias("pair"), "x", "y")
    return map_texts(joined, lambda: work, "close boolean", "pair", "x", extra=("y",)).filter("close").select("doc_id.a", "doc_id.b")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, bands: int = 32, rows: int = 6,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group texts whose sets of ``size``-word shingles have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: doc_id, n_shingles, component_id (the smallest
    doc_id reachable over links) and kept. Words are split at ASCII white space
    and A-Z are lower-cased; a text of fewer words has its word sequence as the
    only shingle. Null and blank texts have no shingles and link with nothing,
    and neither do rows without an id. A link at the threshold shares a band with
    a probability of 1 - (1 - 0.8 ** rows) ** bands, 99.99 % as set.
    """
    marked = store(signatures(docs, size, bands, rows, id_col, text_col), "signatures")
    linkable = marked.filter((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    # Texts with equal sets stand together as one from here on.
    distinct = store(linkable.groupBy("set_id").agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands")), "sets")
    keyed = distinct.select("set_id", F.explode("bands").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1")
    members = store(keyed.join(shared, "key"), "bands")
    named = distinct.select("set_id", "first_id")
    wanted = named.join(members.select("set_id").distinct(), "set_id", "left_semi").select(F.col("first_id").alias("doc_id"))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).join(wanted, "doc_id", "left_semi")
    texts = store(with_set_id(texts, size).dropDuplicates(["set_id"]), "texts")

    # The member that shares most with others stands nearest to what a group has in common.
    fame = members.groupBy("set_id").agg(F.sum("size").alias("fame"))
    known = members.select("key", "set_id").join(fame, "set_id")
    centres = known.groupBy("key").agg(F.max(F.struct("fame", "set_id"))["set_id"].alias("b"))
    pairs = store(members.join(centres, "key").select(F.col("set_id").alias("a"), "b").filter("a <> b").distinct(), "pairs")
    links = store(confirmed(pairs, texts, size, percent), "links")
    found = store(components(links), "components")
    sketches = linkable.select("set_id", "sketch").join(members.select("set_id").distinct(), "set_id", "left_semi")
    more = store(apart(members, found, sketches.dropDuplicates(["set_id"]), texts, size, percent), "links")
    # The new links join whole components.
    home = found.withColumnRenamed("component", "home")

    def homes(side: str) -> DataFrame:
        return more.select("a", "b").join(home.withColumnRenamed("node", side), side, "left").select("a", "b", F.coalesce("home", side).alias(f"_{side}"))

    joined = homes("a").join(homes("b"), ["a", "b"]).select(F.col("_a").alias("a"), F.col("_b").alias("b"))
    merged = components(joined).select(F.col("node").alias("home"), "component")
    groups = named.join(home.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("home", F.coalesce("home", "set_id")) \
        .join(merged, "home", "left").select("set_id", "first_id", F.coalesce("component", "home").alias("component"))
    groups = store(groups, "groups")
    names = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    placed = groups.join(names, "component").select("set_id", "component_id")
    rest = marked.select("doc_id", "n_shingles", "set_id").join(placed, "set_id", "left")
    alone = (F.col("n_shingles") == 0) | F.col("doc_id").isNull()
    result = store(rest.select("doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
                   .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))), "near_duplicates")
    discard(marked, distinct, members, texts, pairs, links, found, more, groups)
    return result


def deal(hosts: DataFrame, guests: DataFrame, key: str) -> DataFrame:
    """Rows of both sides in blocks, so that all hosts and guests of a key meet and no task holds many.

    Keys with few rows share a ``bundle``; a large key is cut to blocks of hosts
    by blocks of guests.
    """
    def blocks(name: str) -> Column:
        return F.ceil(F.count("*") / BLOCK).cast("int").alias(name)

    counts = hosts.groupBy(key).agg(blocks("blocks")).join(guests.groupBy(key).agg(blocks("visits")), key)
    bundles = F.lit(1 + hosts.count() // BLOCK)

    def side(rows: DataFrame, guest: bool) -> DataFrame:
        own, other = ("visit", "block") if guest else ("block", "visit")
        return rows.join(counts, key).withColumn(own, F.pmod(F.xxhash64("set_id"), f"{own}s").cast("int")) \
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1))) \
            .select(*hosts.columns, F.lit(guest).alias("guest"), F.pmod(F.xxhash64(key), bundles).alias("bundle"), "block", "visit")

    return side(hosts, False).union(side(guests.select(*hosts.columns), True))


def apart(members: DataFrame, found: DataFrame, sketches: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) that join the components in ``found`` of texts which share a band but are not connected yet.

    In each band, the texts outside its largest component meet all others. A text
    that agrees with another in no fewer bins than six standard deviations below
    what the threshold predicts is then compared in full with that text's whole
    component, and its first link there is returned.
    """
    placed = members.select("key", "set_id").join(found.withColumnRenamed("node", "set_id"), "set_id", "left") \
        .withColumn("component", F.coalesce("component", "set_id"))
    parts = placed.groupBy("key", "component").agg(F.count("*").alias("n"))
    mixed = parts.groupBy("key").agg(F.max(F.struct("n", "component"))["component"].alias("main"), F.count("*").alias("parts")) \
        .filter("parts > 1")
    rest = store(placed.join(mixed, "key").join(sketches, "set_id"), "apart")
    rows = rest.select("key", "set_id", "component", "sketch")
    share = percent / 100

    def resemble(rows: pd.DataFrame) -> pd.DataFrame:
        pairs = set()
        for _, band in rows.groupby("key", sort=False):
            guest, ids, component = (band[name].to_numpy() for name in ("guest", "set_id", "component"))
            sketch = np.frombuffer(b"".join(band["sketch"]), np.uint8).reshape(len(band), -1)
            bins = sketch.shape[1]
            least = share * bins - 6 * math.sqrt(bins * share * (1 - share))
            held, held_component = sketch[~guest], component[~guest]
            for one in np.flatnonzero(guest):
                near = np.count_nonzero(held == sketch[one], axis=1) >= least
                pairs |= {(ids[one], other) for other in set(held_component[near]) if other != component[one]}
        return pd.DataFrame(list(pairs), columns=["set_id", "component"])

    place = ["bundle", "block", "visit"]
    likely = store(deal(rows, rows.join(rest.filter("component <> main").select("key", "set_id"), ["key", "set_id"]), "key")
                   .groupBy(*place).applyInPandas(resemble, "set_id binary, component binary").distinct(), "likely")
    whole = store(placed.select("set_id", "component").distinct().join(likely.select("component").distinct(), "component"), "whole")
    hosts, guests = (side.select("component", "set_id").join(texts, "set_id") for side in (whole, likely))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, part in rows.groupby("component", sort=False):
            guest, ids = part["guest"].to_numpy(), part["set_id"].to_numpy()
            if guest.all():
                continue
            row, shingle = shingles(split_words(pa.array(part["text"], pa.large_string()), lower=True), size)
            bounds = np.searchsorted(row, np.arange(len(part) + 1))
            count, held = np.diff(bounds), ~guest[row]
            flat, start = shingle[held], np.cumsum(count[~guest]) - count[~guest]
            for one in np.flatnonzero(guest):
                own = shingle[bounds[one]:bounds[one + 1]]
                at = np.minimum(np.searchsorted(own, flat), len(own) - 1)
                shared = np.add.reduceat((own[at] == flat).astype(np.int64), start)
                linked = np.flatnonzero(100 * shared >= percent * (count[one] + count[~guest] - shared))
                found += [(ids[one], ids[~guest][i]) for i in linked[:1]]
        return pd.DataFrame(found, columns=["a", "b"])

    return deal(hosts, guests, "component").groupBy(*place).applyInPandas(compare, "a binary, b binary")
