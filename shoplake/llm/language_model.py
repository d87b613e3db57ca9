"""Score texts with a log-bilinear language model over words.

Every word that a corpus holds often enough has a vector as context and one as
outcome; rarer words share those of their last letter, which tells much about
language and word form, and split its probability by their counts, with one share
for all unknown words. Noise-contrastive estimation fits the vectors: they learn to
tell the words that follow a context from words drawn by frequency alone.

Outcomes with similar vectors form groups. The model first gives a probability to
each group, from the mean and spread of its vectors, then to each word of a group,
so that all probabilities sum to one without a sum over the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.texts import map_texts
from shoplake.llm.words import slices, split_words, text_bytes
from shoplake.session import store

END = np.uint64(1)
TAILS = 64
HELD = 2_000_000
# Numbers in a vector for the word just before, for the one before that, and in an outcome's vector (with its bias).
NEAR, FAR = 20, 11
SIZE = NEAR + FAR + 1
BATCH, DRAWN, NOISE = 4096, 128, 16.0
# Contexts scored at once: few enough that their scores stay in a core's cache.
BLOCK = 512
BUNDLES = 256


@dataclass
class Vectors:
    """Vectors of all units: of a context word (``seen``), and of an outcome (``out``).

    They are kept and sent in half precision; work on them takes copies in single precision.
    """

    seen: np.ndarray
    out: np.ndarray

    @classmethod
    def start(cls, units: int) -> Vectors:
        return cls(np.random.default_rng(1).normal(0, 0.3, (units, SIZE - 1)).astype(np.float16), np.zeros((units, SIZE), np.float16))


@dataclass
class Model:
    """Most frequent words with counts and ranks, sizes of the tails, and the fitted units.

    The first ``own`` words by rank are units of their own, followed by the tails.
    ``order`` lists the units group by group, ``bounds`` says where each group starts.
    """

    words: np.ndarray
    counts: np.ndarray
    rank: np.ndarray
    own: int
    tail_size: np.ndarray
    share: np.ndarray
    vectors: Vectors
    order: np.ndarray
    bounds: np.ndarray
    tokens: int
    distinct: int


def token_stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, word hash, last byte) of all lower-cased words, with an END after each text."""
    data, _ = text_bytes(texts)
    words = split_words(texts, lower=True)
    after = words.firsts()[1:]
    letter = data[words.end - 1]
    letter = np.where((letter >= 65) & (letter <= 90), letter + 32, letter)
    return (np.insert(words.text, after, np.arange(len(texts))), np.insert(words.hash, after, END),
            np.insert(letter, after, 0).astype(np.int64))


def units(words: np.ndarray, rank: np.ndarray, own: int, word: np.ndarray, letter: np.ndarray) \
        -> tuple[np.ndarray, np.ndarray]:
    """Unit of each token, and its place among the frequent words (or -1).

    ``words`` are sorted keys of frequent words, ``rank`` their places by frequency.
    """
    place = np.minimum(np.searchsorted(words, word), len(words) - 1)
    place = np.where(words[place] == word, place, -1)
    ranks = np.where(place >= 0, rank[place], own)
    return np.where(ranks < own, ranks, own + letter % TAILS), place


def before(text: np.ndarray, unit: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Units of the last and the second last token before each; an end stands before each text."""
    padded = np.concatenate([[end, end], unit])
    first = np.concatenate([[True], text[1:] != text[:-1]])
    return padded[1:-1], np.where(first, end, padded[:-2])


def totals(docs: DataFrame, values: Callable[[pa.Array], np.ndarray], text_col: str) -> DataFrame:
    """Sum of the counts that ``values`` finds for 64-bit keys in slices of the texts.

    ``values(texts)`` returns keys, one for each occurrence; each task adds up
    what it can hold before it passes it on.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for _, texts in slices(batch.column(0)):
                new, n = np.unique(values(texts), return_counts=True)
                both = np.concatenate([keys, new])
                keys, at = np.unique(both, return_inverse=True)
                counts = np.bincount(at, np.concatenate([counts, n]), len(keys)).astype(np.int64)
                if len(keys) > HELD:
                    yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["key", "n"])
                    keys, counts = keys[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["key", "n"])

    return docs.select(F.col(text_col).cast("string")).mapInArrow(run, "key bigint, n bigint") \
        .groupBy("key").agg(F.sum("n").alias("n"))


def context(seen: np.ndarray, near: np.ndarray, far: np.ndarray) -> np.ndarray:
    """Vectors of contexts: a part from each of the two words before, and 1 for the bias."""
    found = np.ones((len(near), SIZE), seen.dtype)
    found[:, :NEAR] = seen[near, :NEAR]
    found[:, NEAR:-1] = seen[far, NEAR:]
    return found


def _move(table: np.ndarray, spread: np.ndarray, index: np.ndarray, slope: np.ndarray, rate: float) -> None:
    """Adaptive gradient step for the rows in ``index``, which may repeat."""
    order = np.argsort(index, kind="stable")
    index = index[order]
    first = np.flatnonzero(np.concatenate([[True], index[1:] != index[:-1]]))
    slope, index = np.add.reduceat(slope[order], first, axis=0), index[first]
    spread[index] += np.einsum("ij,ij->i", slope, slope) / slope.shape[1]
    table[index] -= rate * slope / np.sqrt(spread[index])[:, None]


class Learner:
    """A task's own copy of the vectors, moved by noise-contrastive estimation."""

    def __init__(self, vectors: Vectors | None, share: np.ndarray, rate: float):
        vectors = vectors or Vectors.start(len(share))
        self.seen, self.out, self.rate = vectors.seen.astype(np.float32), vectors.out.astype(np.float32), rate
        self.spread = [np.ones(len(share), np.float32) for _ in range(3)]
        self.used = np.zeros(len(share), np.int64)
        self.sums, self.rng = np.cumsum(share), np.random.default_rng(1)

    def learn(self, near: np.ndarray, far: np.ndarray, unit: np.ndarray) -> None:
        """One step for each batch of tokens; scores are relative to the frequency of a unit."""
        size = min(BATCH, max(128, len(unit) // 64))
        for lo in range(0, len(unit), size):
            n, f, u = near[lo:lo + size], far[lo:lo + size], unit[lo:lo + size]
            drawn = np.minimum(np.searchsorted(self.sums, self.rng.random(DRAWN) * self.sums[-1]), len(self.sums) - 1)
            given, true, false = context(self.seen, n, f), self.out[u], self.out[drawn]
            miss = -1 / (1 + np.exp(np.einsum("ij,ij->i", given, true) - np.float32(np.log(NOISE))))[:, None]
            alarm = np.float32(NOISE / DRAWN) / (1 + np.exp(np.float32(np.log(NOISE)) - given @ false.T))
            pull = miss * true + alarm @ false
            _move(self.out, self.spread[0], np.concatenate([u, drawn]), np.concatenate([miss * given, alarm.T @ given]), self.rate)
            _move(self.seen[:, :NEAR], self.spread[1], n, pull[:, :NEAR], self.rate)
            _move(self.seen[:, NEAR:], self.spread[2], f, pull[:, NEAR:-1], self.rate)
        self.used += np.bincount(unit, minlength=len(self.used))


def train(docs: DataFrame, text_col: str, vectors: Vectors | None, share: np.ndarray, read: Callable, repeats: int,
          rate: float = 0.1) -> Vectors:
    """The vectors after each task has learned from its texts, ``repeats`` times from each slice.

    Without ``vectors`` every task draws the same ones to start from. A unit's vectors are averaged over the tasks that have it, by its tokens there.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner = Learner(vectors, share, rate)
        for batch in batches:
            for _, texts in slices(batch.column(0)):
                near, far, unit = read(texts)
                for _ in range(repeats):
                    mixed = learner.rng.permutation(len(unit))
                    learner.learn(near[mixed], far[mixed], unit[mixed])
        used = np.flatnonzero(learner.used)
        for bundle in range(BUNDLES):
            unit = used[used % BUNDLES == bundle]
            if len(unit):
                rows = np.hstack([learner.seen[unit], learner.out[unit]]).astype(np.float16)
                yield pa.RecordBatch.from_arrays([pa.array([value]) for value in (
                    bundle, unit.tobytes(), learner.used[unit].tobytes(), rows.tobytes())], ["bundle", "unit", "n", "vectors"])

    width = 2 * SIZE - 1

    def average(table: pa.Table) -> pa.Table:
        height = len(share) // BUNDLES + 1
        total, weight = np.zeros((height, width)), np.zeros(height)
        for unit, n, rows in zip(*(table[name].to_pylist() for name in ("unit", "n", "vectors"))):
            at, n = np.frombuffer(unit, np.int64) // BUNDLES, np.frombuffer(n, np.int64)
            total[at] += n[:, None] * np.frombuffer(rows, np.float16).reshape(-1, width)
            weight[at] += n
        at = np.flatnonzero(weight)
        return pa.table({"unit": [(at * BUNDLES + table["bundle"][0].as_py()).tobytes()],
                         "vectors": [(total[at] / weight[at, None]).astype(np.float16).tobytes()]})

    learned = docs.select(F.col(text_col).cast("string")).mapInArrow(run, "bundle bigint, unit binary, n binary, vectors binary") \
        .groupBy("bundle").applyInArrow(average, "unit binary, vectors binary").toArrow()
    found = vectors or Vectors.start(len(share))
    seen, out = found.seen.copy(), found.out.copy()
    for unit, rows in zip(learned["unit"], learned["vectors"]):
        at, rows = np.frombuffer(unit.as_py(), np.int64), np.frombuffer(rows.as_py(), np.float16).reshape(-1, width)
        seen[at], out[at] = rows[:, :SIZE - 1], rows[:, SIZE - 1:]
    return Vectors(seen, out)


def groups(out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Units in order of groups of similar vectors, and the bounds of the groups.

    There are about as many groups as units in each. Every part is halved across
    the direction in which it spreads most.
    """
    parts = [np.arange(len(out))]
    for _ in range(round(np.log2(len(out)) / 2)):
        halves = []
        for part in parts:
            rows = out[part].astype(np.float64)
            rows -= rows.mean(axis=0)
            order = np.argsort(rows @ np.linalg.eigh(rows.T @ rows)[1][:, -1], kind="stable")
            halves += [part[order[:len(part) // 2]], part[order[len(part) // 2:]]]
        parts = halves
    return np.concatenate(parts), np.cumsum([0, *map(len, parts)])


def _log_sum(score: np.ndarray) -> np.ndarray:
    """Base 2 logarithm of the sum of 2 ** score in each row."""
    total = np.exp2(score) @ np.ones(score.shape[1], score.dtype)
    if total.min() > 1e-30 and total.max() < 1e30:
        return np.log2(total)
    # Sums near the limits of single precision are taken relative to the largest score.
    top = score.max(axis=1)
    return top + np.log2(np.exp2(score - top[:, None]).sum(axis=1))


def chances(model: Model, kind: type = np.float32) -> Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]:
    """Function of (near, far, unit) that returns the log10 probability of each unit after its context."""
    out, seen = model.vectors.out[model.order].astype(kind), model.vectors.seen.astype(kind)
    share, first = model.share[model.order], model.bounds[:-1]
    whole = np.add.reduceat(share, first)
    mean = np.add.reduceat(out * share[:, None], first, axis=0) / whole[:, None]
    spread = np.maximum(np.add.reduceat(out ** 2 * share[:, None], first, axis=0) / whole[:, None] - mean ** 2, 0)
    # Scores are base 2 logarithms. A context ends in 1, so the last column takes in the frequencies.
    mean, spread, out = mean / np.log(2), (spread / np.log(4)).astype(kind), out / kind(np.log(2))
    mean[:, -1] += np.log2(whole)
    out[:, -1] += np.log2(share)
    mean = mean.astype(kind)
    middle = np.hstack([mean, spread]).T.copy()
    place = np.argsort(model.order)
    group = np.searchsorted(model.bounds, place, "right") - 1

    @np.errstate(over="ignore")
    def chance(near: np.ndarray, far: np.ndarray, unit: np.ndarray) -> np.ndarray:
        # The sum over all groups depends on the context alone, so each context needs it once.
        pairs, at = np.unique(near * len(seen) + far, return_inverse=True)
        given, total = context(seen, *np.divmod(pairs, len(seen))), np.zeros(len(pairs), kind)
        for lo in range(0, len(pairs), BLOCK):
            part = given[lo:lo + BLOCK]
            total[lo:lo + BLOCK] = _log_sum(np.hstack([part, part ** 2]) @ middle)
        order = np.argsort(group[unit], kind="stable")
        at, own, home = at[order], place[unit[order]], group[unit[order]]
        given, found = given[at], -total[at]
        for lo in range(0, len(unit), BATCH):
            part, one = given[lo:lo + BATCH], home[lo:lo + BATCH]
            found[lo:lo + BATCH] += np.einsum("ij,ij->i", part, out[own[lo:lo + BATCH]] + mean[one] + part * spread[one])
        ends = np.searchsorted(home, np.arange(len(model.bounds)))
        for one in np.flatnonzero(np.diff(ends)):
            outcomes = out[slice(*model.bounds[one:one + 2])].T
            for lo in range(ends[one], ends[one + 1], BLOCK):
                hi = min(lo + BLOCK, ends[one + 1])
                found[lo:hi] -= _log_sum(given[lo:hi] @ outcomes)
        chosen = np.zeros(len(unit))
        chosen[order] = np.exp2(found.astype(np.float64))
        # A little of the plain frequency bounds what a wrong guess can cost.
        return np.log10(0.99 * chosen + 0.01 * model.share[unit])

    return chance


def fit(docs: DataFrame, text_col: str = "text", least: int = 10, most: int = 1 << 17, repeats: int = 1) -> tuple[Model, DataFrame]:
    """The model of a corpus, and the counts of all of its words (key, n).

    Words seen ``least`` times or more get vectors of their own, so the vocabulary
    grows with the corpus; ``most`` bounds it to the most frequent ones, as every task
    holds all vectors. All texts are learned from ``repeats`` times: a tenth first, the
    rest from what that gave. A small corpus gains from more repeats.
    """
    def keyed(texts: pa.Array) -> np.ndarray:
        _, word, letter = token_stream(texts)
        return _keys(word, letter)

    counts = store(totals(docs, keyed, text_col), "words")
    top = counts.orderBy(F.col("n").desc(), "key").limit(most).toPandas()
    if top.empty:
        top = pd.DataFrame({"key": _keys(np.array([END]), np.array([0])), "n": [0]})
    key, n = top["key"].to_numpy(), top["n"].to_numpy()
    rank = np.argsort(key)  # rows come by frequency, so this is the rank of each word in key order
    words, own = key[rank], int((n >= least).sum())
    by_tail = counts.groupBy(F.pmod("key", F.lit(TAILS)).alias("tail")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    tokens, distinct = int(by_tail["n"].sum()), int(by_tail["words"].sum())
    rare = np.zeros((2, TAILS))
    rare[:, by_tail["tail"].to_numpy(np.int64)] = by_tail[["n", "words"]].to_numpy().T
    rare -= [np.bincount(key[:own] % TAILS, n[:own], TAILS), np.bincount(key[:own] % TAILS, minlength=TAILS)]
    share = np.concatenate([n[:own], rare[0]]) + 1.0
    share /= share.sum()
    end = _end_unit(words, rank, own)

    def read(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        text, word, letter = token_stream(texts)
        unit, _ = units(words, rank, own, _keys(word, letter), letter)
        return *before(text, unit, end), unit

    vectors = None
    tenth = F.expr(f"pmod(xxhash64(`{text_col}`), 10) = 0")
    for part in (tenth, ~tenth):
        vectors = train(docs.filter(part), text_col, vectors, share, read, repeats)
    return Model(words, n[rank], rank, own, rare[0] + 0.5 * (rare[1] + 1), share, vectors, *groups(vectors.out), tokens, distinct), counts


def _keys(word: np.ndarray, letter: np.ndarray) -> np.ndarray:
    """Signed word keys whose lowest bits are the last letter's class."""
    return ((word & ~np.uint64(TAILS - 1)) | (letter.astype(np.uint64) % np.uint64(TAILS))).view(np.int64)


def _end_unit(words: np.ndarray, rank: np.ndarray, own: int) -> int:
    return int(units(words, rank, own, _keys(np.array([END]), np.array([0])), np.array([0]))[0][0])


def score(docs: DataFrame, model: Model, counts: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """log10 probability of each whole text under the model and under single words.

    Returns one row per input row: doc_id, n_tokens (words and one end), n_known
    (tokens that the corpus has), base_score (by smoothed counts alone) and score.
    A null or blank text holds just its end.
    """
    end = _end_unit(model.words, model.rank, model.own)
    tail, size, known = np.log10(model.tail_size), np.log10(model.counts + 0.5), model.counts > 0

    def make() -> Callable[[pa.Array], list[pa.Array]]:
        chance = chances(model)

        def work(texts: pa.Array) -> list[pa.Array]:
            text, word, letter = token_stream(texts)
            key = _keys(word, letter)
            unit, place = units(model.words, model.rank, model.own, key, letter)
            held = place >= 0
            base = np.where(held, size[place], 0.0)
            own = chance(*before(text, unit, end), unit) + np.where(unit >= model.own, base - tail[letter % TAILS], 0.0)
            rare_text, rare = text[~held], key[~held]
            ends = pa.array(np.searchsorted(rare_text, np.arange(len(texts) + 1)), pa.int32())
            return [pa.array(np.bincount(text, minlength=len(texts)), pa.int64()),
                    pa.array(np.bincount(text, held & known[place], len(texts)).astype(np.int64)),
                    pa.array(np.bincount(text, base, len(texts))), pa.array(np.bincount(text, own, len(texts))),
                    pa.ListArray.from_arrays(ends, pa.array(rare))]

        return work

    read = map_texts(docs, make, "n_tokens bigint, n_known bigint, base double, own double, rare array<bigint>",
                     id_col, text_col)
    read = store(read.withColumn("row", F.monotonically_increasing_id()), "tokens")
    rare = read.select("row", F.explode("rare").alias("key")).join(counts, "key", "left") \
        .groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_score"), F.count("n").alias("rare_known"))
    whole = F.log10(F.lit(model.tokens + 0.5 * (model.distinct + 1)))
    extra: Column = F.coalesce("rare_score", F.lit(0.0))
    return read.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        (F.col("base") + extra - F.col("n_tokens") * whole).alias("base_score"), (F.col("own") + extra).alias("score"))
