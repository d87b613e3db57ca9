"""Find licence notices in texts by a positional index of their rarest words.

Each notice is posted in the index under its few rarest words, with their places in it;
how rare a word is comes from the texts themselves. In a text, the words in the index are
looked up, and each gives the place where the notice would start. Where the postings of a
notice meet, its mandatory key phrases are compared word by word.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.texts import map_texts
from shoplake.llm.words import Words, between, prefix_sums, split_words

# Letters, digits and all characters beyond ASCII make up words.
GAP = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


@dataclass(frozen=True)
class Notice:
    """Words of a licence notice, and the phrases in it that a text must hold.

    Without key phrases the whole notice must stand there word by word. With them, words
    may be missing, added or changed between the phrases.
    """

    label: str
    text: str
    keys: tuple[str, ...] = ()


# Short forms by which texts name their licence.
PHRASES = (
    Notice("mit", "under the mit license"),
    Notice("apache-2", "apache license version 2"),
    Notice("cc-by-nc", "cc by nc"),
)

# Other short forms, and sentences from the notices of common licences.
NOTICES = (
    Notice("gpl-2", "gnu general public license version 2"),
    Notice("gpl-3", "gnu general public license version 3"),
    Notice("lgpl-2.1", "gnu lesser general public license version 2 1"),
    Notice("lgpl-3", "gnu lesser general public license version 3"),
    Notice("agpl-3", "gnu affero general public license version 3"),
    Notice("mpl-2", "mozilla public license v 2 0"),
    Notice("mpl-2", "mozilla public license version 2 0"),
    Notice("cc-by", "creative commons attribution 4 0 international"),
    Notice("cc-by", "cc by 4 0"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by-nc", "creative commons attribution noncommercial"),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc0", "cc0 1 0 universal"),
    Notice("all-rights-reserved", "all rights reserved"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
           "documentation files the software to deal in the software without restriction",
           ("permission is hereby granted free of charge", "to deal in the software without restriction")),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
           "the following conditions are met", ("redistribution and use in source and binary forms", "with or without modification")),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
           "granted", ("permission to use copy modify", "with or without fee is hereby granted")),
    Notice("unlicense", "this is free and unencumbered software released into the public domain",
           ("free and unencumbered software", "public domain")),
    Notice("gpl-3", "redistribute it and or modify it under the terms of the gnu general public license as published by the free "
           "software foundation either version 3 of the license or at your option any later version",
           ("gnu general public license", "either version 3 of the license")),
    Notice("gpl-2", "redistribute it and or modify it under the terms of the gnu general public license as published by the free "
           "software foundation either version 2 of the license or at your option any later version",
           ("gnu general public license", "either version 2 of the license")),
)


def _hashes(text: str) -> np.ndarray:
    return split_words(pa.array([text], pa.large_string()), lower=True, gap=GAP).hash


def rarity(docs: DataFrame, notices: tuple[Notice, ...], id_col: str = "doc_id", text_col: str = "text") -> dict[int, float]:
    """Inverse document frequency of every word of the notices, by its hash, over all texts."""
    known = np.unique(np.concatenate([_hashes(n.text) for n in notices]))

    def present(texts: pa.Array) -> list[pa.Array]:
        words = split_words(texts, lower=True, gap=GAP)
        place = np.minimum(np.searchsorted(known, words.hash), len(known) - 1)
        hit = known[place] == words.hash
        pair = np.unique(words.text[hit] * len(known) + place[hit])
        ends = pa.array(np.searchsorted(pair // len(known), np.arange(len(texts) + 1)), pa.int32())
        return [pa.ListArray.from_arrays(ends, pa.array(pair % len(known), pa.int32()))]

    found = map_texts(docs, lambda: present, "words array<int>", id_col, text_col)
    # Texts are counted under -1.
    counts = dict(found.select(F.explode(F.concat(F.array(F.lit(-1)), "words")).alias("word")).groupBy("word").count().collect())
    return {int(word): math.log((1 + counts.get(-1, 0)) / (1 + counts.get(i, 0))) for i, word in enumerate(known)}


class Index:
    """Notices posted under their rarest words."""

    def __init__(self, notices: tuple[Notice, ...], rare: dict[int, float], postings: int = 4, slack: int = 8):
        self.notices, self.slack = notices, slack
        self.words = [_hashes(n.text) for n in notices]
        self.keys = [[_hashes(key) for key in n.keys or (n.text,)] for n in notices]
        rows = []
        for number, words in enumerate(self.words):
            rarest = sorted(range(len(words)), key=lambda at: (-rare[int(words[at])], at))
            # Half of the words at most, so that the frequent words of a short phrase open no postings.
            rows += [(int(words[at]), number, at) for at in rarest[:min(postings, (len(words) + 1) // 2)]]
        rows.sort()
        self.word = np.array([r[0] for r in rows], np.uint64)
        self.notice, self.place = (np.array([r[i] for r in rows], np.int64) for i in (1, 2))
        self.posted = np.bincount(self.notice, minlength=len(notices))

    def candidates(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """(notice, start) wherever the postings of a notice meet in the texts.

        All of them must meet at one start, or two for a notice whose wording may vary.
        """
        low, high = np.searchsorted(self.word, words.hash), np.searchsorted(self.word, words.hash, "right")
        hit = np.flatnonzero(high > low)
        many = high[hit] - low[hit]
        posting = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(low[hit], many)
        notice, start = self.notice[posting], np.repeat(hit, many) - self.place[posting]
        order = np.lexsort((start, notice))
        notice, start = notice[order], start[order]
        new = np.flatnonzero(np.concatenate([[True], (notice[1:] != notice[:-1]) | (start[1:] != start[:-1])])) if len(start) else order
        votes = np.diff(np.append(new, len(start)))
        notice, start = notice[new], start[new]
        exact = np.array([not n.keys for n in self.notices])[notice]
        met = votes >= np.where(exact, self.posted[notice], 2)
        return notice[met], start[met]

    def find(self, words: Words) -> list[tuple[int, int, float]]:
        """(notice, first word, share of its words found there) of every notice in the texts, first words counted over all texts."""
        n, sums, bounds = len(words.hash), prefix_sums(words.hash), words.firsts()
        found = []
        notices, starts = self.candidates(words)
        for number in np.unique(notices):
            start, whole = starts[notices == number], self.words[number]
            # The text is the one that holds the notice's middle; a varying notice may lose words at both ends.
            middle = np.clip(start + len(whole) // 2, 0, n - 1)
            first, last = bounds[words.text[middle]], bounds[words.text[middle] + 1]
            if not self.notices[number].keys:
                start = start[(start >= first) & (start + len(whole) <= last)]
                equal = between(sums, start, start + len(whole)) == between(prefix_sums(whole), np.array([0]), np.array([len(whole)]))
                found += [(int(number), int(at), 1.0) for at in start[equal]]
                continue
            low, high = np.maximum(start - self.slack, first), np.minimum(start + len(whole) + self.slack, last)
            end = -1
            for a, b in zip(low, high):
                if a < end:
                    continue
                keys = [_places(words.hash[a:b], key) for key in self.keys[number]]
                if all(len(places) for places in keys):
                    found.append((int(number), int(a + min(places[0] for places in keys)), float(np.isin(whole, words.hash[a:b]).mean())))
                    end = b - self.slack
        return found


def _places(words: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Where ``phrase`` stands in ``words``."""
    if len(words) < len(phrase):
        return np.zeros(0, np.int64)
    return np.flatnonzero((np.lib.stride_tricks.sliding_window_view(words, len(phrase)) == phrase).all(axis=1))


def find_licences(docs: DataFrame, notices: tuple[Notice, ...] = PHRASES + NOTICES, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Licence notices in every text.

    Returns one row per input row: doc_id, n_words and places: array of label, notice (its
    number in ``notices``), word (number of its first word found, from 0) and share (of the
    notice's words found there), by word, then notice. Words are runs of letters, digits and
    characters beyond ASCII, with A-Z lower-cased. A null or empty text has no words and no
    places; repeated rows and rows without an id are treated like all others; extra
    columns are not read. Reads the texts twice, first to see which words are rare.
    """
    index = Index(notices, rarity(docs, notices, id_col, text_col))

    def work(texts: pa.Array) -> list[pa.Array]:
        words = split_words(texts, lower=True, gap=GAP)
        bounds = words.firsts()
        found = index.find(words)
        number, at, share = (np.array([f[i] for f in found], kind) for i, kind in enumerate((np.int64, np.int64, np.float64)))
        order = np.lexsort((number, at))
        number, at, share = number[order], at[order], share[order]
        text = words.text[at]
        labels = pa.array([notices[i].label for i in number], pa.string())
        places = pa.StructArray.from_arrays([labels, pa.array(number, pa.int32()), pa.array(at - bounds[text], pa.int64()), pa.array(share)],
                                            ["label", "notice", "word", "share"])
        ends = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32())
        return [pa.array(np.diff(bounds), pa.int64()), pa.ListArray.from_arrays(ends, places)]

    return map_texts(docs, lambda: work, "n_words bigint, places array<struct<label:string,notice:int,word:bigint,share:double>>",
                     id_col, text_col)
