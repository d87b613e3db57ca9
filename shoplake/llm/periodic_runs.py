"""Find stretches of texts that repeat themselves with a fixed period, by string synchronising sets.

At each scale t = 4, 8, 16 and so on a hash selects positions that depend on the
next 2t words alone. Equal passages thus hold the same positions, and any stretch of
3t words has one in its first t words unless it repeats with a period of t/3 or less.
In a run of period p, positions p words apart have equal contexts; pairs of
positions with equal contexts, less than 6t words apart, propose p, and the run is
the longest stretch around them that keeps it. Every period belongs to one scale.

Highly periodic regions hold no positions. They are the runs of smaller periods: those
of the smallest are found by comparing each word with the one p words on, all others at
the scales before.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoplake.llm.substrings import kept_text
from shoplake.llm.texts import map_texts
from shoplake.llm.words import Words, between, prefix_sums, split_words

REPEATS = 3
FIRST_SCALE = 4
NONE = np.uint64((1 << 64) - 1)

Runs = tuple[np.ndarray, np.ndarray, np.ndarray]


def short_runs(words: Words, period: int) -> Runs:
    """(first word, end, period) of all runs of a given period, from direct comparison."""
    same = np.zeros(max(len(words.hash) - period, 0) + 2, bool)
    same[1:-1] = (words.hash[:-period] == words.hash[period:]) & (words.text[:-period] == words.text[period:])
    edge = np.flatnonzero(same[1:] != same[:-1])
    start, end = edge[::2], edge[1::2] + period
    long = end - start >= REPEATS * period
    return start[long], end[long], np.full(long.sum(), period)


def covered(n: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of ``n`` places lie in any of the ranges; ranges that end before they start hold none."""
    filled = start < end
    steps = np.bincount(start[filled], minlength=n + 1) - np.bincount(end[filled], minlength=n + 1)
    return np.cumsum(steps)[:n] > 0


def least_ahead(values: np.ndarray, reach: int) -> np.ndarray:
    """Smallest of each value and the ``reach - 1`` after it."""
    least, width = values.copy(), 1
    while width < reach:
        step = min(width, reach - width)
        least[:-step] = np.minimum(least[:-step], least[step:])
        width += step
    return least


def synchronising(sums: np.ndarray, stop: np.ndarray, scale: int, runs: Runs) -> np.ndarray:
    """Places selected by the hashes of the next 2 * ``scale`` words; ``stop`` is the end of each word's text."""
    n = len(stop)
    place = np.arange(n)
    names = np.full(n, NONE, np.uint64)
    whole = place[place + scale <= stop]
    names[whole] = between(sums, whole, whole + scale)
    start, end, period = runs
    small = 3 * period <= scale
    names[covered(n, start[small], end[small] - scale + 1)] = NONE
    least = least_ahead(names, scale + 1)
    place = place[place + 2 * scale <= stop]
    smallest = least[place]
    return place[(smallest != NONE) & ((names[place] == smallest) | (names[np.minimum(place + scale, n - 1)] == smallest))]


def common_length(sums: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray, side: int) -> np.ndarray:
    """How many words after (side 1) or before (side -1) the places a and b agree, up to ``most``."""
    low, high = np.zeros_like(most), most.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        ends = [(x, x + middle) if side > 0 else (x - middle, x) for x in (a, b)]
        equal = between(sums, *ends[0]) == between(sums, *ends[1])
        low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
    return low


def proposed_runs(sums: np.ndarray, words: Words, bounds: np.ndarray, scale: int, runs: Runs) -> Runs:
    """Runs with a period from 3 * ``scale`` - 2 up to twice that, from pairs of places with equal contexts."""
    place = synchronising(sums, bounds[words.text + 1], scale, runs)
    context = between(sums, place, place + 2 * scale)
    order = np.argsort(context, kind="stable")
    place, context = place[order], context[order]
    found, ahead = [], 1
    while True:
        a, b = place[:-ahead], place[ahead:]
        near = (context[:-ahead] == context[ahead:]) & (b - a < 6 * scale - 2) & (words.text[a] == words.text[b])
        if not near.any():
            break
        wide = near & (b - a >= 3 * scale - 2)
        found.append((a[wide], b[wide]))
        ahead += 1
    if not found:
        return (np.zeros(0, np.int64),) * 3
    a, b = (np.concatenate(side) for side in zip(*found))
    text = words.text[a]
    start = a - common_length(sums, a, b, a - bounds[text], -1)
    end = b + common_length(sums, a, b, bounds[text + 1] - b, 1)
    long = end - start >= REPEATS * (b - a)
    return start[long], end[long], (b - a)[long]


def all_runs(words: Words) -> Runs:
    """All runs that hold their smallest period three times or more, by first word, then period."""
    bounds = words.firsts()
    runs = tuple(np.concatenate(side) for side in zip(*(short_runs(words, p) for p in range(1, 3 * FIRST_SCALE - 2))))
    scale, sums = FIRST_SCALE, prefix_sums(words.hash)
    while REPEATS * (3 * scale - 2) <= np.diff(bounds).max(initial=0):
        runs = tuple(np.concatenate(side) for side in zip(runs, proposed_runs(sums, words, bounds, scale, runs)))
        scale *= 2
    # The same stretch also comes with multiples of its period, and once for each pair in it.
    start, end, period = (side[np.lexsort((runs[2], runs[1], runs[0]))] for side in runs)
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def find_runs(docs: DataFrame, least: int = 24, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Runs of every text, and the text with one period left of each.

    A run is a stretch of consecutive words with a smallest period p, of ``least``
    words and 3 * p words or more, that no neighbouring word extends. Returns one row
    per input row: doc_id, runs (array of start, length and period in words, by start,
    then period) and text (words that no run holds after its first p words, joined by
    single spaces). Words are split at ASCII white space and compared as they are. A
    null or blank text has no runs and gives an empty text; repeated rows and rows
    without an id are treated like all others; extra columns are not read. Ranges of
    words are compared by 64-bit hashes.
    """
    def work(texts: pa.Array) -> list[pa.Array]:
        words = split_words(texts)
        start, end, period = all_runs(words)
        long = end - start >= least
        start, end, period = start[long], end[long], period[long]
        bounds = words.firsts()
        text = words.text[start]
        ends = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32())
        fields = {"start": start - bounds[text], "length": end - start, "period": period}
        runs = pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in fields.values()], list(fields))
        gone = covered(len(words.hash), start + period, end)
        return [pa.ListArray.from_arrays(ends, runs), kept_text(texts, words, ~gone)]

    return map_texts(docs, lambda: work, "runs array<struct<start:bigint,length:bigint,period:bigint>>, text string",
                     id_col, text_col)
