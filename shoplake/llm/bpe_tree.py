"""Byte-level BPE encoding and decoding as a tree reduction.

A text piece is encoded by encoding its halves and joining them. Around the seam
a window of tokens is encoded again from its bytes, and it grows until its outer
tokens come back unchanged. This is exact: a token sequence is the encoding of
its bytes if each neighbouring pair is the encoding of the pair's own bytes, as a
merge across a seam between two tokens depends on the merges inside these two
alone. Pairs outside a stable window were neighbours before, so they stay valid.
"""

from __future__ import annotations

from array import array
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame

from shoplake.llm.texts import map_texts, ragged
from shoplake.llm.vocabulary import Vocabulary, splitter

KNOWN = 500_000
SHORT = 12


class TreeCodec:
    """Encodes and decodes single pieces; results of short ones are remembered."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: b for b, i in ranks.items()}
        self.short: dict[bytes, tuple[int, ...]] = {}
        self.seams: dict[tuple[int, ...], tuple[int, ...]] = {}

    def encode(self, piece: bytes) -> tuple[int, ...]:
        """Token ids of one match of the split pattern."""
        whole = self.ranks.get(piece)
        return (whole,) if whole is not None else self._reduce(piece)

    def _reduce(self, data: bytes) -> tuple[int, ...]:
        if len(data) < 2:
            return tuple(self.ranks[data[i:i + 1]] for i in range(len(data)))
        ids = self.short.get(data)
        if ids is None:
            # Cuts of long pieces at multiples of 64 keep runs of one character aligned.
            middle = len(data) // 2 & -64 or len(data) // 2
            ids = self.join(self._reduce(data[:middle]), self._reduce(data[middle:]))
            if len(data) <= SHORT:
                if len(self.short) >= KNOWN:
                    self.short.clear()
                self.short[data] = ids
        return ids

    def join(self, left: tuple[int, ...], right: tuple[int, ...]) -> tuple[int, ...]:
        """Encoding of the bytes of two encodings put together."""
        width = 1
        while True:
            a, b = left[-width:], right[:width]
            window = self._again(a + b)
            if (window[0] == a[0] or len(a) == len(left)) and (window[-1] == b[-1] or len(b) == len(right)):
                return left[:-width] + window + right[width:]
            width *= 2

    def _again(self, ids: tuple[int, ...]) -> tuple[int, ...]:
        if len(ids) > 2:
            return self._merge(b"".join(map(self.tokens.__getitem__, ids)))
        window = self.seams.get(ids)
        if window is None:
            if len(self.seams) >= KNOWN:
                self.seams.clear()
            window = self.seams[ids] = self._merge(self.tokens[ids[0]] + self.tokens[ids[1]])
        return window

    def _merge(self, data: bytes) -> tuple[int, ...]:
        """Merge the lowest-ranked pair, leftmost first, until none is left."""
        rank, n = self.ranks.get, len(data)
        after = list(range(1, n + 1))  # where the symbol that starts here ends; 0 once it is merged away
        before = list(range(-1, n))
        queue = [(r, i, i + 2) for i in range(n - 1) if (r := rank(data[i:i + 2])) is not None]
        heapify(queue)
        while queue:
            _, i, end = heappop(queue)
            j = after[i]
            if not j or j >= n or after[j] != end:
                continue
            after[i], after[j] = end, 0
            before[end] = i
            if end < n and (r := rank(data[i:after[end]])) is not None:
                heappush(queue, (r, i, after[end]))
            if i and (r := rank(data[before[i]:end])) is not None:
                heappush(queue, (r, before[i], end))
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[data[i:after[i]]])
            i = after[i]
        return tuple(ids)

    def decode(self, ids: tuple[int, ...]) -> bytes:
        """Bytes of a token sequence, concatenated up the same tree."""
        if len(ids) < 2:
            return self.tokens[ids[0]] if ids else b""
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


class _Pieces(dict):
    """Piece to (its ids as bytes of 32-bit integers, the bytes decoded from them)."""

    def __init__(self, codec: TreeCodec):
        super().__init__()
        self.codec = codec

    def __missing__(self, piece: str) -> tuple[bytes, bytes]:
        ids = self.codec.encode(piece.encode())
        entry = array("i", ids).tobytes(), self.codec.decode(ids)
        if len(piece) <= 4 * SHORT:
            if len(self) >= KNOWN:
                self.clear()
            self[piece] = entry
        return entry


_seen: dict[int, _Pieces] = {}


def seen_pieces(name: int, ranks: dict[bytes, int]) -> _Pieces:
    """The pieces that this Python worker has met with the vocabulary ``name``; they outlive its tasks."""
    if name not in _seen:
        _seen.clear()
        _seen[name] = _Pieces(TreeCodec(ranks))
    return _seen[name]


def encode_decode(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Token ids of every whole text and the bytes that they decode to.

    Returns doc_id, ids (array<int>) and decoded (binary), one row per input row.
    Special strings are ordinary text. A null or empty text has no ids.
    """
    plain = Vocabulary(vocabulary.ranks)
    name = hash(frozenset(plain.ranks.items()))

    def make():
        split, pieces = splitter(plain), seen_pieces(name, plain.ranks)

        def work(texts: pa.Array) -> list[pa.Array]:
            ids, decoded = [], []
            for text in texts.to_pylist():
                entries = list(map(pieces.__getitem__, split(text)[0]))
                ids.append(b"".join([entry[0] for entry in entries]))
                decoded.append(b"".join([entry[1] for entry in entries]))
            return [ragged(ids, pa.int32()), pa.array(decoded, pa.binary())]

        return work

    return map_texts(docs, make, "ids array<int>, decoded binary", id_col, text_col)
