"""Text operators against plain statements of what they return, on small made-up texts."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shoplake.llm import bpe_tree, language_model, minhash, packing, secret_scan, substrings, token_counts, toxicity
from shoplake.llm.vocabulary import PATTERN, encoding, read_vocabulary

WORDS = ["the", "Kefir", "is", "naïve", "ferment", "brew", "42", "tea", "of", "中文字", "it's", "--"]
ODD = [None, "", " \n\t ", "x", "x " * 60, "a" * 5000, "ab" * 900, "<|endoftext|> end", "tea\x0bof\x0cbrew", "the the the"]


def made_up(count=60, seed=1):
    rng = random.Random(seed)
    texts = [" ".join(rng.choice(WORDS) for _ in range(rng.randrange(1, 120))) for _ in range(count)]
    return texts + texts[:3] + ODD


@pytest.fixture(scope="module")
def texts():
    return made_up()


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The extra columns have the names of result columns.
    return spark.createDataFrame([(i, t, 1, "s") for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_tokens int, spans string").repartition(3).cache()


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def by_id(frame):
    return {row.doc_id: row for row in frame.collect()}


def test_tree_encoding_equals_the_library(docs, texts):
    vocabulary = read_vocabulary(path("byte_bpe_multi_50k.tiktoken"))
    plain = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    got = by_id(bpe_tree.encode_decode(docs, vocabulary))
    for i, text in enumerate(texts):
        assert got[i].ids == plain.encode_ordinary(text or "")
        assert bytes(got[i].decoded).decode() == (text or "")


def test_token_counts_and_pieces_equal_the_library(docs, texts):
    library = Tokenizer.from_file(path("byte_bpe_50k.json"))
    vocabulary = read_vocabulary(path("byte_bpe_50k.json"))
    want = [library.encode(text or "", add_special_tokens=False).ids for text in texts]
    got = by_id(token_counts.count_tokens(docs, vocabulary))
    assert [got[i].n_tokens for i in range(len(texts))] == [len(ids) for ids in want]
    pieces = packing.cut_tokens(docs, vocabulary, limit=64).cache()
    ids = {}
    for row in pieces.orderBy("doc_id", "piece").collect():
        assert row.length == len(row.ids) // 4 <= 64 and row.start == len(ids.get(row.doc_id, b"")) // 4
        ids[row.doc_id] = ids.get(row.doc_id, b"") + bytes(row.ids)
    assert all(ids[i] == b"".join(t.to_bytes(4, "little") for t in [*want[i], 0]) for i in range(len(texts)))
    placed = packing.pack(pieces, ["doc_id", "piece"], limit=64).collect()
    ends = {}
    for row in sorted(placed, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert len(placed) == pieces.count() and max(ends.values()) <= 64
    assert len(ends) <= 1.1 * sum(ends.values()) / 64 + 1


def test_large_histograms_are_packed_by_copies():
    counts = {3: 1000, 5: 777, 8: 12, 2: 901}
    levels, slots = packing.plan(counts, 8, planned=50)
    assert {size: int(part["_last"].max()) for size, part in levels.groupby("length")} == counts
    joined = levels.merge(slots, on=["length", "_level"])
    filled = {}
    for row in joined.itertuples():
        for copy in range(row._5):
            filled.setdefault(row._7 + copy, []).append((row.offset, row.length))
    assert sum(map(len, filled.values())) == sum(counts.values())
    for parts in filled.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 8


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(7)
    base = [[rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n)] for n in (60, 80, 12)]
    texts = []
    for _ in range(120):
        words = list(rng.choice(base))
        for _ in range(rng.randrange(5)):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(1000)}"
        texts.append(" ".join(words))
    texts += [t.upper() for t in texts[:3] if t.isascii()] + ODD
    sets = []
    for text in texts:
        words = [w.encode().lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        sets.append({tuple(words[i:i + 2]) for i in range(max(1, len(words) - 1))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(minhash.near_duplicates(rows, size=2))
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [got[i].component_id for i in range(len(texts))] == group


def test_repeated_passages_equal_a_plain_count(spark):
    rng = random.Random(3)
    base = [[f"w{rng.randrange(30)}" for _ in range(n)] for n in (200, 90, 35, 34)]
    texts = []
    for _ in range(50):
        source = rng.choice(base)
        at = rng.randrange(len(source))
        own = [[f"w{rng.randrange(30)}" for _ in range(rng.randrange(50))] for _ in range(2)]
        texts.append("  ".join(own[0] + source[at:at + rng.choice([20, 34, 35, 36, 70])] + own[1]))
    texts += ["a b " * 40, *ODD]
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    seen = {}
    for row in words:
        for i in range(len(row) - 34):
            seen[tuple(row[i:i + 35])] = seen.get(tuple(row[i:i + 35]), 0) + 1
    got = by_id(substrings.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)))
    for n, row in enumerate(words):
        gone = {j for i in range(len(row) - 34) if seen[tuple(row[i:i + 35])] > 1 for j in range(i, i + 35)}
        assert (got[n].n_words, got[n].n_removed) == (len(row), len(gone))
        assert got[n].text == " ".join(w for j, w in enumerate(row) if j not in gone)


def test_texts_without_repeats_stay_whole(spark):
    texts = [" ".join(f"{name}{i}" for i in range(60)) for name in "abc"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(substrings.remove_repeats(rows))
    assert [got[i].text for i in range(3)] == texts and all(r.n_removed == 0 for r in got.values())


def test_secrets(spark):
    # The credentials in these texts are made up.
    texts = ['é Password = "hunter2x" and token: abc', "AKIA" + "Q7" * 8 + " AKIASHORT", "sum " + "0f" * 12 + "!",
             "id 123e4567-e89b-12d3-a456-426614174000 key q8Zx7Lp2Vt9Rk4Wm6Yb3", None, ""]
    found = secret_scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                     read_vocabulary(path("byte_bpe_50k.tiktoken")), keep_row=True)
    got = {r.doc_id: (r.s, r.masked) for r in found.select("doc_id", secret_scan.written(F.col("spans")).alias("s"), "masked").collect()}
    assert got[0] == ("assign:2:22", 'é <secret>" and token: abc')
    assert got[1] == ("access:0:20", "<secret> AKIASHORT")
    assert got[2] == ("hex:4:28", "sum <secret>!")
    assert got[3][0] == "random:44:64"
    assert got[4] == ("", None) and got[5] == ("", "")


def test_secrets_equal_a_comparison_of_all_spans(spark):
    # Made-up keys, many of them overlapping a known form or one another.
    rng = random.Random(8)
    parts = ["token=", "secret: '", "AKIA", "0f3a" * 6, "q8Zx7Lp2Vt9Rk4Wm6Yb3", "Zk7Qp2Xv9Lm4", " ", "\n", "é", "/", "kefir", "api_key:"]
    texts = ["".join(rng.choice(parts) for _ in range(60)) for _ in range(80)]
    vocabulary = read_vocabulary(path("byte_bpe_50k.tiktoken"))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encode = encoding(vocabulary).encode_ordinary
    for row in secret_scan.find_secrets(frame, vocabulary, keep_row=True).collect():
        text = texts[row.doc_id]
        known = secret_scan.known_spans(text)
        alone = [s for s in secret_scan.random_spans(text, encode, 2.2, []) if not any(a < s[2] and s[0] < b for a, _, b in known)]
        spans = [(s.start, secret_scan.KINDS.index(s.kind), s.end) for s in row.spans]
        assert spans == sorted(known + alone)
        covered = {at for start, _, end in spans for at in range(start, end)}
        assert row.masked.replace("<secret>", "") == "".join(c for at, c in enumerate(text) if at not in covered)


def test_long_texts_without_a_break(spark):
    rng = random.Random(9)
    texts = ["".join(rng.choice("etaoinshrdlu") for _ in range(30_000)), "a" * 5001, "ab" * 3000 + "é" * 2000, "tea " * 9 + "na" * 700, "x" * 1024]
    library = Tokenizer.from_file(path("byte_bpe_50k.json"))
    got = by_id(token_counts.count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                          read_vocabulary(path("byte_bpe_50k.json"))))
    assert [got[i].n_tokens for i in range(5)] == [len(library.encode(text, add_special_tokens=False).ids) for text in texts]


def test_toxicity_finds_the_sentence(spark):
    # Made-up insults and labels; one label is wrong and one text is empty.
    rng = random.Random(5)
    rows = []
    for i in range(400):
        parts = [" ".join(rng.choice(WORDS) for _ in range(8)) for _ in range(4)]
        if i % 4 == 0:
            parts[2] += " you blorgface"
        rows.append((i, ". ".join(parts) if i != 7 else "", int(i % 4 == 0 or i == 9)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(frame.select("doc_id", "text"), frame.select("doc_id", "toxic"))
    got = by_id(toxicity.score(frame, model))
    assert all((got[i].score >= 0.7) == (i % 4 == 0) for i in range(400))
    assert [s.position for s in got[8].sentences] == [2]
    empty = toxicity.fit(frame.limit(0).select("doc_id", "text"), frame.limit(0).select("doc_id", "toxic"))
    assert by_id(toxicity.score(frame, empty))[8].score < 0.5


def test_language_model_beats_single_words_and_sums_to_one(spark):
    rng = random.Random(2)
    tongues = [["le", "de", "vie", "tre"], ["the", "of", "ing", "day"]]
    texts = [" ".join(rng.choice(tongues[i % 2]) for _ in range(40)) for i in range(200)] + ODD
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model, counts = language_model.fit(frame.filter("doc_id % 5 <> 1"), repeats=20)
    every, chance = np.arange(len(model.share)), language_model.chances(model, np.float64)
    for near in every:
        assert abs((10 ** chance(np.full_like(every, near), every[::-1] * 0, every)).sum() - 1) < 1e-9
    rows = [r for r in language_model.score(frame, model, counts).collect() if r.doc_id < 200 and r.doc_id % 5 == 1]
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows) + 5 * len(rows)


def test_language_model_learns_what_follows_a_less_frequent_word(spark):
    # 400 made-up pairs of words with one last letter; only the first word tells the second.
    rng = random.Random(4)
    texts = [" ".join(f"a{n}x b{n}x" for n in rng.choices(range(400), k=60)) for _ in range(250)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    model, counts = language_model.fit(frame.filter("doc_id % 5 <> 1"), repeats=20)
    rows = [r for r in language_model.score(frame, model, counts).collect() if r.doc_id % 5 == 1]
    assert sum(r.score - r.base_score for r in rows) > 0.8 * sum(r.n_tokens for r in rows)


@pytest.mark.parametrize("width", [0.3, 3])  # the wide vectors give sums beyond single precision
def test_language_model_sums_over_all_groups_once_per_context(monkeypatch, width):
    rng, none = np.random.default_rng(5), np.zeros(0)
    vectors = language_model.Vectors(*(rng.normal(0, width, (600, n)).astype(np.float16) for n in (language_model.SIZE - 1, language_model.SIZE)))
    share = rng.random(600) + 0.1
    model = language_model.Model(none, none, none, 600, none, share / share.sum(), vectors, *language_model.groups(vectors.out), 0, 0)
    chance, plain, rows = language_model.chances(model), language_model._log_sum, []
    monkeypatch.setattr(language_model, "_log_sum", lambda score: rows.append(len(score)) or plain(score))
    every = np.arange(600)
    found = chance(np.full(600, 7), np.full(600, 9), every)
    assert abs((10 ** found).sum() - 1) < 1e-3 and np.isfinite(found).all()
    assert sum(rows) == 1 + 600  # one sum over the groups, and one within its group for each word


def test_random_strings_need_no_digits(spark):
    # Keys made up for this test, with two digits or none, and long ordinary words.
    keys = ["qZxWvLpRtJkMwYbHs4n7", "xqzjvkwpfgbtrmhdnclsqxvz", "QGXZKWVPJHTBRMFDLNCS"]
    words = ["lentokonesuihkuturbiinimoottori", "internationalization", "getElementsByClassName", "12345678901234567890"]
    frame = spark.createDataFrame(list(enumerate(keys + words)), "doc_id long, text string")
    got = by_id(secret_scan.find_secrets(frame, read_vocabulary(path("byte_bpe_50k.tiktoken"))))
    assert [len(got[i].spans) for i in range(7)] == [1, 1, 1, 0, 0, 0, 0]


def test_repeated_rows_and_rows_without_id_leave_one_copy(spark):
    texts = [" ".join(f"{name}{i}" for i in range(40)) for name in "abcd"]
    rows = [(1, texts[0]), (1, texts[0]), (None, texts[1]), (None, texts[1]), (3, texts[2]), (2, texts[2]), (3, texts[3]), (None, texts[3])]
    left = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert {tuple(r) for r in left.collect()} == {(1, texts[0]), (None, texts[1]), (2, texts[2]), (3, texts[3])} and left.count() == 4


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    vocabulary = read_vocabulary(path("byte_bpe_50k.json"))
    assert minhash.near_duplicates(none).count() == 0 and substrings.remove_repeats(none).count() == 0
    assert packing.pack(packing.cut_tokens(none, vocabulary), ["doc_id", "piece"]).count() == 0
    model, counts = language_model.fit(none)
    assert language_model.score(docs, model, counts).count() == docs.count()
    assert hashlib.sha256(b"").hexdigest() and token_counts.count_tokens(none, vocabulary).count() == 0
