"""Find secrets in texts: known forms, and random strings by their token efficiency.

A BPE vocabulary packs words and code into few tokens. A string in which a token
covers hardly more than two characters is random, unless it is a digest or
identifier of a well-known form.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.texts import map_texts, with_row
from shoplake.llm.vocabulary import Vocabulary, encoding

KINDS = ("assign", "access", "hex", "random")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
# A run shorter than 24 fails whole, so asking for 24 at once finds the same runs.
HEX = re.compile(r"[0-9a-f]{24,}")

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# Digests (MD5, SHA-1, SHA-2 in hex, with or without their name) and UUIDs.
KNOWN_FORM = re.compile(r"(?:(?:md5|sha\d*)[-_=])?(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}"
                        r"|[0-9a-f]{128}|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})", re.IGNORECASE)
# Parts in one case without five consonants in a row read like words. Languages that the vocabulary packs less
# well have long ones just below the usual ratio, where hardly any random string lies.
WORDS = re.compile(r"(?:(?:[A-Z]?[a-z]+|[A-Z]+)(?:[_/-]+|$))+")
CONSONANTS = re.compile(r"[b-df-hj-np-tv-xz]{5}", re.IGNORECASE)
WORD_RATIO = 1.9

Span = tuple[int, int, int]


def known_spans(text: str) -> list[Span]:
    """(start, kind, end) of assignments, access keys and long hex runs, in order."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    return sorted(spans + [(m.start(), 2, m.end()) for m in HEX.finditer(text)])


def random_spans(text: str, encode, ratio: float, known: list[Span]) -> list[Span]:
    """Spans of random strings that no known span (in order) overlaps.

    ``ratio`` is the largest number of characters per token that still counts as
    random; numbers never do, and what reads like words only up to WORD_RATIO.
    """
    spans, starts = [], [start for start, _, _ in known]
    reach = list(accumulate((end for _, _, end in known), max))
    for match in CANDIDATE.finditer(text):
        word, (start, end) = match[0], match.span()
        most = min(ratio, WORD_RATIO) if WORDS.fullmatch(word) and not CONSONANTS.search(word) else ratio
        before = bisect_left(starts, end)
        if not word.isdigit() and not KNOWN_FORM.fullmatch(word) and len(word) <= most * len(encode(word)) \
                and (not before or reach[before - 1] <= start):
            spans.append((start, 3, end))
    return spans


def hidden(text: str, spans: list[Span]) -> str:
    """The text with each span (in order) replaced by <secret>; overlapping spans count as one."""
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], "<secret>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def find_secrets(docs: DataFrame, vocabulary: Vocabulary, ratio: float = 2.2, id_col: str = "doc_id",
                 text_col: str = "text", keep_row: bool = False) -> DataFrame:
    """doc_id and spans: array of (kind, start, end) by start, then kind.

    Positions are code points, the end exclusive. A null or empty text has none.
    ``keep_row`` adds the input row as ``row``, and as ``masked`` its text with
    <secret> in place of every span (null for a null text).
    """
    plain = Vocabulary(vocabulary.ranks)

    def make():
        encode = encoding(plain).encode_ordinary

        def work(texts: pa.Array) -> list[pa.Array]:
            rows, masks = [], []
            for text in texts.to_pylist():
                known = known_spans(text)
                spans = sorted(known + random_spans(text, encode, ratio, known))
                rows.append([{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in spans])
                if keep_row:
                    masks.append(hidden(text, spans))
            found = pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))
            return [found, pa.array(masks, pa.string())] if keep_row else [found]

        return work

    kind = "spans array<struct<kind:string,start:bigint,end:bigint>>"
    if not keep_row:
        return map_texts(docs, make, kind, id_col, text_col)
    found = map_texts(with_row(docs, id_col, text_col), make, f"{kind}, masked string", keep="row")
    return found.withColumn("masked", F.when(F.col("row")[text_col].isNotNull(), F.col("masked")))


def written(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
