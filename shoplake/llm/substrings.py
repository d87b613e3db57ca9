"""Remove long word sequences that repeat anywhere in a corpus, by recompression.

Rounds of renaming replace neighbouring symbols by one: a hash puts each symbol on
the left or right side, and a left symbol followed by a right one gets a name that
is a hash of both. Names thus mean the same in every task. In a repeated passage
only symbols near its ends can differ between its places, so inside of it the same
symbols start at the same words. The smallest name there stands for the passage:
names that occur once in the corpus rule their passages out, and what is left is
verified by hashes of whole windows.

Runs of one symbol stay as they are. The length of a run depends on words outside
a window, so a name for it would hide windows that were cut from longer runs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.texts import map_texts, with_row
from shoplake.llm.words import Words, mix, range_hashes, split_words, text_bytes, windows
from shoplake.session import store

ROUNDS = 3
NONE = np.uint64((1 << 64) - 1)


def symbol_starts(words: Words, rounds: int = ROUNDS) -> np.ndarray:
    """First words of the symbols that ``rounds`` of pairing leave.

    A symbol has at most 2 ** rounds words, and words of a passage that lie
    2 ** rounds - 1 or more from its ends start a symbol in all places or in none.
    """
    name, start, text = words.hash, np.arange(len(words.hash)), words.text
    for turn in range(rounds):
        right = (mix(name + np.uint64(turn + 1)) & np.uint64(1)).astype(bool)
        pair = np.flatnonzero(~right[:-1] & right[1:] & (text[:-1] == text[1:]))
        name = name.copy()
        name[pair] = mix(name[pair] * np.uint64(3) + mix(name[pair + 1]))
        stays = np.ones(len(name), bool)
        stays[pair + 1] = False
        name, start, text = name[stays], start[stays], text[stays]
    return start


def passage_names(words: Words, size: int, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word, name, place of the name) of every window of ``size`` words.

    Candidates are symbols that start well inside the window; a candidate's name
    covers its next 2 ** rounds words, and the first of the smallest is taken.
    """
    margin, span = 2 ** rounds - 1, 2 ** rounds
    first = windows(words, size)[0]
    n, reach = len(words.hash), size - span - margin + 1
    if not len(first):
        return first, np.zeros(0, np.uint64), first
    starts = symbol_starts(words, rounds)
    starts = starts[starts + span <= n]
    names = np.full(n, NONE, np.uint64)
    names[starts] = range_hashes(words.hash, starts, starts + span)
    # Place of the smallest of ``reach`` neighbours, by doubling.
    place, width = np.arange(n), 1
    while width < reach:
        step = min(width, reach - width)
        left, right = place[:-step], place[step:]
        place, width = np.where(names[left] <= names[right], left, right), width + step
    place = place[first + margin]
    return first, names[place], place


def singles(rows: DataFrame, column: str) -> DataFrame:
    """Per document the values of an array column that stand in one place of the whole table.

    ``rows`` has doc_id, the values and ``once``, as long: whether the document has
    the value in one place only. A value's only document comes with its count, so
    neither a common value nor its documents ever meet in one task.
    """
    pair = F.explode(F.arrays_zip(F.col(column).alias("value"), F.col("once").alias("once"))).alias("v")
    return rows.select("doc_id", pair).groupBy("v.value") \
        .agg(F.sum(F.when(F.col("v.once"), 1).otherwise(2)).alias("n"), F.first("doc_id").alias("_id")).filter("n = 1") \
        .groupBy("_id").agg(F.collect_list("value").alias(column))


def _grouped(text: np.ndarray, value: np.ndarray, place: np.ndarray, texts: int) -> list[pa.Array]:
    """Distinct values of each text, and whether they stand in one place only."""
    order = np.lexsort((place, value, text))
    text, value, place = text[order], value[order], place[order]
    new = np.concatenate([[True], (text[1:] != text[:-1]) | (value[1:] != value[:-1])]) if len(text) else np.zeros(0, bool)
    first = np.flatnonzero(new)
    last = np.append(first, len(text))[1:] - 1
    ends = pa.array(np.searchsorted(text[first], np.arange(texts + 1)), pa.int32())
    return [pa.ListArray.from_arrays(ends, pa.array(value[first].view(np.int64), pa.int64())),
            pa.ListArray.from_arrays(ends, pa.array(place[first] == place[last]))]


def _among(values: np.ndarray, wanted: pa.Array) -> np.ndarray:
    """Whether each value is in any of the lists."""
    known = np.unique(wanted.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64))
    if not len(known) or not len(values):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def remove_repeats(docs: DataFrame, size: int = 35, id_col: str = "doc_id", text_col: str = "text",
                   keep_row: bool = False) -> DataFrame:
    """Remove every word that a repeated window of ``size`` words covers.

    A window repeats if its word sequence also starts elsewhere, in the same or
    another text; all its places lose it. Returns one row per input row: doc_id,
    n_words, n_removed and text (kept words joined by single spaces). A null or
    blank text has no words. Windows are told apart by 64-bit hashes. ``keep_row``
    adds the input row as ``row``.
    """
    if size < 2 ** (ROUNDS + 1) + 2 ** ROUNDS - 2:
        raise ValueError("a window must be long enough to hold a whole symbol in all its places")
    # Names are handed back to a text under its own key, so that rows without an id share no list.
    key = F.xxhash64("doc_id", F.col("text").cast("string"))
    whole = with_row(docs, id_col, text_col) if keep_row else docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    texts = whole.select(key.alias("doc_id"), "text")

    def name(part: pa.Array) -> list[pa.Array]:
        words = split_words(part)
        first, names, place = passage_names(words, size)
        return _grouped(words.text[first], names, place, len(part))

    def candidates(part: pa.Array, single: pa.Array) -> list[pa.Array]:
        words = split_words(part)
        first, names, _ = passage_names(words, size)
        near = ~_among(names, single)
        hashes = windows(words, size)[1]
        return _grouped(words.text[first][near], hashes[near], first[near], len(part))

    def cut(part: pa.Array, single: pa.Array, alone: pa.Array) -> list[pa.Array]:
        words = split_words(part)
        first, names, _ = passage_names(words, size)
        hit = first[~_among(names, single) & ~_among(windows(words, size)[1], alone)]
        cover = np.zeros(len(words.hash) + 1, np.int64)
        np.add.at(cover, hit, 1)
        np.add.at(cover, hit + size, -1)
        gone = np.cumsum(cover)[:-1] > 0
        return [pa.array(np.bincount(words.text, minlength=len(part)), pa.int64()),
                pa.array(np.bincount(words.text[gone], minlength=len(part)), pa.int64()), kept_text(part, words, ~gone)]

    lists = "array<bigint>, once array<boolean>"
    named = store(singles(map_texts(texts, lambda: name, f"names {lists}"), "names"), "names")
    suspects = texts.join(named, F.expr("doc_id = _id"), "left").drop("_id")
    alone = singles(map_texts(suspects, lambda: candidates, f"windows {lists}", extra=("names",)), "windows")
    marked = whole.withColumn("key", key).join(named, F.expr("key = _id"), "left").drop("_id").join(alone, F.expr("key = _id"), "left")
    return map_texts(marked, lambda: cut, "n_words bigint, n_removed bigint, text string", extra=("names", "windows"),
                     keep="row" if keep_row else None)


def kept_text(texts: pa.Array, words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    data, _ = text_bytes(texts)
    text, start, end = words.text[keep], words.start[keep], words.end[keep]
    inside = np.zeros(len(data) + 1, np.int8)
    inside[start] += 1
    inside[end] -= 1
    wanted = np.cumsum(inside[:-1], dtype=np.int8) > 0
    gap = end[:-1][text[:-1] == text[1:]]  # a blank follows each of these words
    wanted[gap] = True
    data = data.copy()
    data[gap] = ord(" ")
    size = np.bincount(text, end - start, len(texts)) + np.maximum(np.bincount(text, minlength=len(texts)) - 1, 0)
    at = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(at.tobytes()), pa.py_buffer(data[wanted].tobytes())])
