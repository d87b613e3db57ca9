"""Toxicity by multiple-instance learning.

Labels belong to documents, but a few sentences make a document toxic. Each
sentence gets a logistic score from its words, and a document is toxic unless all
of its sentences are clean (noisy-or). The weights are fitted to document labels
through that rule, so the sentence scores tell which sentences gave offence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.texts import map_texts, with_row
from shoplake.llm.words import split_words, text_bytes

_BYTES = np.arange(256)
# Everything in ASCII but letters and digits separates words here.
_GAP = (_BYTES < 128) & ~np.array([chr(b).isalnum() for b in range(256)])
_STOP = np.isin(_BYTES, list(b".!?\n"))
# Languages with many endings have few examples of each form, so words count by their first bytes.
STEM = 6


@dataclass
class Model:
    """Sorted word hashes with their weights, and the score of a sentence without any."""

    words: np.ndarray
    weights: np.ndarray
    bias: float


def sentence_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, sentence number, word hash) of the distinct words of each sentence, and sentences per text."""
    data, at = text_bytes(texts)
    stops = np.concatenate([[0], np.cumsum(_STOP[data])])
    words = split_words(texts, lower=True, gap=_GAP, most=STEM)
    sentence = stops[words.start] - stops[at[words.text]]
    order = np.lexsort((words.hash, sentence, words.text))
    text, sentence, word = words.text[order], sentence[order], words.hash[order]
    new = np.ones(len(text), bool)
    new[1:] = (np.diff(text) != 0) | (np.diff(sentence) != 0) | (word[1:] != word[:-1])
    return text[new], sentence[new], word[new], stops[at[1:]] - stops[at[:-1]] + 1


def features(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document the distinct words of each sentence, as parallel arrays."""
    def work(texts: pa.Array) -> list[pa.Array]:
        text, sentence, word, _ = sentence_words(texts)
        ends = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32())
        return [pa.ListArray.from_arrays(ends, pa.array(sentence, pa.int64())),
                pa.ListArray.from_arrays(ends, pa.array(word.view(np.int64), pa.int64()))]

    return map_texts(docs, lambda: work, "sentences array<bigint>, words array<bigint>", id_col, text_col)


def choose_words(doc: np.ndarray, word: np.ndarray, toxic: np.ndarray, least: float = 3.0) -> np.ndarray:
    """Sorted hashes of words whose share of documents differs clearly between the labels.

    ``least`` is the difference in standard errors; words that chance alone could
    bring to one side would only teach label noise.
    """
    words, place = np.unique(word, return_inverse=True)
    place, doc = np.divmod(np.unique(place * len(toxic) + doc), len(toxic))
    seen, hits = np.bincount(place, minlength=len(words)), np.bincount(place, toxic[doc], len(words))
    rate = toxic.mean()
    return words[np.abs(hits - seen * rate) >= least * np.sqrt(seen * rate * (1 - rate) + 1)]


def fit(docs: DataFrame, labels: DataFrame, max_docs: int = 6_000, steps: int = 300, rate: float = 0.1,
        decay: float = 1e-5, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Model:
    """Fit the noisy-or model to at most ``max_docs`` labelled documents.

    They are picked by a hash of the id, so the sample is random and repeatable.
    A document with several labels takes the highest; labels without a value or
    id are left out. Without any document left, every sentence is as good as clean.
    """
    known = labels.filter(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()) \
        .groupBy(F.col(id_col).alias("doc_id")).agg(F.max(label_col).cast("double").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    picked = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")) \
        .join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi")
    rows = features(picked).join(F.broadcast(chosen), "doc_id").toArrow()
    if not rows.num_rows:
        return Model(np.zeros(0, np.uint64), np.zeros(0), -8.0)
    toxic = rows["label"].to_numpy()
    doc = np.repeat(np.arange(len(toxic)), pc.list_value_length(rows["words"]).to_numpy())
    word, sentence = (pc.list_flatten(rows[column]).to_numpy() for column in ("words", "sentences"))
    word = word.view(np.uint64)
    words = choose_words(doc, word, toxic)
    # A sentence without a chosen word has the score of the bias; it needs no row of its own.
    place, known = _look_up(words, word)
    doc, sentence, place = doc[known], sentence[known], place[known]
    _, first, instance = np.unique(doc * (sentence.max(initial=0) + 1) + sentence, return_index=True, return_inverse=True)
    owner = doc[first]
    weights, bias = np.zeros(len(words)), -3.0
    moment, spread = np.zeros(len(words) + 1), np.zeros(len(words) + 1)
    for step in range(1, steps + 1):
        score = bias + np.bincount(instance, weights[place], len(owner))
        clean = np.bincount(owner, np.logaddexp(0, score), len(toxic)) + np.logaddexp(0, bias)
        blame = np.where(toxic > 0, -np.exp(-clean) / np.maximum(-np.expm1(-clean), 1e-9), 1.0)
        pull = blame[owner] / (1 + np.exp(-score))
        slope = np.append(np.bincount(place, pull[instance], len(words)),
                          pull.sum() + blame.sum() / (1 + np.exp(-bias))) / len(toxic)
        slope[:-1] += decay * weights
        moment += (slope - moment) * 0.1
        spread += (slope ** 2 - spread) * 0.01
        change = rate * moment / (1 - 0.9 ** step) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
        weights, bias = weights - change[:-1], bias - change[-1]
    return Model(words, weights, float(bias))


def _look_up(words: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each hash among the sorted ones, and whether it is there."""
    if not len(words):
        return np.zeros(len(word), np.int64), np.zeros(len(word), bool)
    place = np.minimum(np.searchsorted(words, word), len(words) - 1)
    return place, words[place] == word


def score(docs: DataFrame, model: Model, offending: float = 0.5, id_col: str = "doc_id",
          text_col: str = "text", keep_row: bool = False) -> DataFrame:
    """doc_id, score (0 to 1) and the sentences that score ``offending`` or more.

    ``sentences`` holds (position, score) by position; the sentence at position n
    follows the text's n-th stop (one of . ! ? or a line break). A null or empty
    text scores as one empty sentence. ``keep_row`` adds the input row as ``row``.
    """
    def work(texts: pa.Array) -> list[pa.Array]:
        text, sentence, word, _ = sentence_words(texts)
        place, known = _look_up(model.words, word)
        text, sentence, place = text[known], sentence[known], place[known]
        new = np.ones(len(text), bool)
        new[1:] = (np.diff(text) != 0) | (np.diff(sentence) != 0)
        first = np.flatnonzero(new)
        score = model.bias + (np.add.reduceat(model.weights[place], first) if len(first) else np.zeros(0))
        clean = np.bincount(text[first], np.logaddexp(0, score), len(texts)) + np.logaddexp(0, model.bias)
        chance = 1 / (1 + np.exp(-score))
        worst = chance >= offending
        kind = pa.struct([("position", pa.int64()), ("score", pa.float64())])
        found = pa.StructArray.from_arrays([pa.array(sentence[first][worst]), pa.array(chance[worst])], fields=list(kind))
        ends = pa.array(np.searchsorted(text[first][worst], np.arange(len(texts) + 1)), pa.int32())
        return [pa.array(-np.expm1(-clean)), pa.ListArray.from_arrays(ends, found)]

    if keep_row:
        docs, id_col, text_col = with_row(docs, id_col, text_col), "doc_id", "text"
    return map_texts(docs, lambda: work, "score double, sentences array<struct<position:bigint,score:double>>",
                     id_col, text_col, keep="row" if keep_row else None)
