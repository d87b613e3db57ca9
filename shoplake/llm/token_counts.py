"""Token counts by merging batches of pieces rank by rank in numpy.

Pieces that a task has not met lie behind each other in one array of symbols. In
each step every piece merges its own lowest-ranked pair, at all places at once,
until no piece has a pair left; the symbols that remain are its tokens. Very long
pieces have thousands of different pairs, so theirs are kept in lists by rank, and a
step touches only the places of one rank and their neighbours.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoplake.llm.texts import map_texts
from shoplake.llm.vocabulary import Vocabulary, splitter
from shoplake.llm.words import text_bytes

KNOWN = 3_000_000  # characters of pieces that a task remembers
LONG = 1024  # bytes
NEVER = np.iinfo(np.int32).max


class PairMerger:
    """Counts the tokens of many pieces at once."""

    def __init__(self, vocabulary: Vocabulary):
        names = {i: b for b, i in vocabulary.ranks.items()}
        left, right = np.array(vocabulary.merges, np.int64).reshape(-1, 2).T
        self.base = max(names) + 1
        keys = left * self.base + right
        order = np.argsort(keys, kind="stable")
        self.keys, self.rank = keys[order], order.astype(np.int32)
        self.made = np.array([vocabulary.ranks[names[a] + names[b]] for a, b in vocabulary.merges], np.int64)[order]
        self.letter = np.array([vocabulary.ranks[bytes([b])] for b in range(256)], np.int64)

    def pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair of symbols (NEVER if it doesn't merge) and the symbol it makes."""
        key = left * self.base + right
        found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[found] == key, self.rank[found], NEVER), self.made[found]

    def count(self, pieces: list[str]) -> np.ndarray:
        """Number of tokens of each piece."""
        data, at = text_bytes(pa.array(pieces, pa.large_string()))
        counts = np.diff(at)
        symbol, piece = self.letter[data], np.repeat(np.arange(len(pieces)), counts)
        long = counts[piece] > LONG
        merged = self.merge_long(symbol[long], piece[long], len(pieces))
        return self.merge_short(symbol[~long], piece[~long], counts) - merged

    def merge_short(self, symbol: np.ndarray, piece: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """``counts`` less the merges in each piece."""
        while len(symbol) > 1:
            rank, made = self.pairs(symbol[:-1], symbol[1:])
            rank = np.append(np.where(piece[:-1] == piece[1:], rank, NEVER), NEVER)
            first = np.flatnonzero(np.concatenate([[True], piece[1:] != piece[:-1]]))
            size = np.diff(np.append(first, len(symbol)))
            lowest = np.repeat(np.minimum.reduceat(rank, first), size)
            place = np.flatnonzero((rank == lowest) & (rank < NEVER))
            if not len(place):
                break
            place = place[every_other(np.diff(place) > 1)]
            symbol[place] = made[place]
            counts = counts - np.bincount(piece[place], minlength=len(counts))
            stays = lowest < NEVER  # pieces without a pair are done
            stays[place + 1] = False
            symbol, piece = symbol[stays], piece[stays]
        return counts

    def merge_long(self, symbol: np.ndarray, piece: np.ndarray, pieces: int) -> np.ndarray:
        """Number of merges in each piece, for pieces with very many different pairs."""
        size, merged = len(symbol), np.zeros(pieces, np.int64)
        after, before = np.arange(1, size + 1), np.arange(-1, size)
        rank, made = np.full(size, NEVER, np.int64), np.zeros(size, np.int64)
        waiting: dict[int, list[np.ndarray]] = {}
        ranks: list[int] = []

        def look(place: np.ndarray) -> None:
            """Note the pairs that start at these places under their ranks."""
            rank[place] = NEVER
            place = place[after[place] < size]
            place = place[piece[place] == piece[after[place]]]
            rank[place], made[place] = self.pairs(symbol[place], symbol[after[place]])
            place = place[rank[place] < NEVER]
            place = place[np.argsort(rank[place], kind="stable")]
            cuts = np.flatnonzero(np.diff(rank[place])) + 1
            for part in np.split(place, cuts) if len(place) else []:
                at = int(rank[part[0]])
                if at not in waiting:
                    waiting[at] = []
                    heappush(ranks, at)
                waiting[at].append(part)

        look(np.arange(size))
        while ranks:
            lowest = heappop(ranks)
            place = np.unique(np.concatenate(waiting.pop(lowest)))
            place = place[rank[place] == lowest]  # others have merged with a neighbour since
            if not len(place):
                continue
            place = place[every_other(place[1:] != after[place[:-1]])]
            gone = after[place]
            symbol[place], rank[gone] = made[place], NEVER
            after[place] = after[gone]
            before[after[place]] = place
            merged += np.bincount(piece[place], minlength=pieces)
            look(np.unique(np.concatenate([place, before[place][before[place] >= 0]])))
        return merged


def every_other(apart: np.ndarray) -> np.ndarray:
    """Which of several places merge: in a run like aaa the pairs overlap, so every other one from the left.

    ``apart`` tells for each place but the first whether it lies apart from the one before.
    """
    turn = np.arange(len(apart) + 1)
    return (turn - np.maximum.accumulate(np.where(np.concatenate([[True], apart]), turn, 0))) % 2 == 0


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Size of every whole text: doc_id, n_bytes (UTF-8) and n_tokens (long).

    A special string of the vocabulary counts as one token wherever it stands in
    a text. A null or empty text has no tokens.
    """
    def make():
        split, merger = splitter(vocabulary), PairMerger(vocabulary)
        known: dict[str, int] = {}
        held = 0

        def work(texts: pa.Array) -> list[pa.Array]:
            nonlocal held
            rows = [split(text) for text in texts.to_pylist()]
            new = list({piece for pieces, _ in rows for piece in pieces} - known.keys())
            if held + sum(map(len, new)) > KNOWN:
                known.clear()
                held, new = 0, list({piece for pieces, _ in rows for piece in pieces})
            held += sum(map(len, new))
            known.update(zip(new, merger.count(new).tolist()))
            tokens = [sum(map(known.__getitem__, pieces)) + marks for pieces, marks in rows]
            return [pa.array(np.diff(text_bytes(texts)[1]), pa.int64()), pa.array(tokens, pa.int64())]

        return work

    return map_texts(docs, make, "n_bytes bigint, n_tokens bigint", id_col, text_col)
