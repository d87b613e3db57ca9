"""Periodic runs, centroid clusters and licence notices against plain statements of what they return."""

import hashlib
import random
import re

import numpy as np
import pytest

from shoplake.llm import centroids, jobs, licences, periodic_runs

ODD = [None, "", " \n\t ", "x", "x " * 60, "a" * 5000, "ab " * 900, "中文 b " * 9, "tea\x0bof\x0cbrew"]


def by_id(frame):
    return {row.doc_id: row for row in frame.collect()}


def plain_runs(words, least):
    """(start, length, period) of every run, trying each period at each word."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(least, 3 * period):
                found.setdefault((start, at + period - start), period)
            at += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive(rng):
    words = []
    few = rng.choice([1, 2, 3, 50])
    for _ in range(rng.randrange(1, 5)):
        words += [f"w{rng.randrange(few)}" for _ in range(rng.randrange(40))]
        block = [f"w{rng.randrange(few)}" for _ in range(rng.randrange(1, rng.choice([6, 30, 110])))]
        # A block that repeats within itself holds equal contexts less than a period apart.
        block = block[:len(block) // 2] * 2 + block if rng.random() < 0.4 else block
        words += (block * 8)[:int(len(block) * rng.uniform(1, 6))]
    return words


@pytest.fixture(scope="module")
def repeats(spark):
    rng = random.Random(1)
    texts = [" ".join(repetitive(rng)) for _ in range(150)] + ODD
    # The extra columns have the names of result columns.
    frame = spark.createDataFrame([(i, t, 1, "s") for i, t in enumerate(texts)], "doc_id long, text string, runs int, period string")
    return texts, frame.repartition(3).cache()


def test_runs_equal_a_search_of_all_periods(repeats):
    texts, frame = repeats
    got = by_id(periodic_runs.find_runs(frame))
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words, 24)
        assert [tuple(run) for run in got[i].runs] == runs
        gone = {at for start, length, period in runs for at in range(start + period, start + length)}
        assert got[i].text == " ".join(word for at, word in enumerate(words) if at not in gone)


def test_run_figures_tell_of_the_most_repetitive_run(repeats):
    texts, frame = repeats
    got = by_id(jobs.runs_of_documents(frame))
    for i, text in enumerate(texts):
        runs = plain_runs(re.findall(r"[^\x20\x09-\x0D]+", text or ""), 24)
        assert got[i].n_runs == len(runs)
        assert got[i].runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        if runs:
            most = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]))
            assert (got[i].start, got[i].length, got[i].period, got[i].exponent_milli) == (*most, 1000 * most[1] // most[2])
        else:
            assert got[i].start is got[i].length is got[i].period is got[i].exponent_milli is None


def test_clusters_equal_a_search_of_all_centroids(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(300, 4)).round(1).tolist()
    vectors += vectors[:20] + [None, [], [1.0], [1.0, None, 0.0, 0.0], [float("nan"), 0, 0, 0], [float("inf"), 0, 0, 0], [1e30, 0, 0, 0]]
    rows = [(i if i != 250 else None, [float(x) if x is not None else None for x in v] if v is not None else None, 9)
            for i, v in enumerate(vectors)] + [(3, vectors[3], 9)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster int").repartition(4)
    kept = [(i, np.floor(np.array(v) * 16).astype(int)) for i, v, _ in rows if i is None or i < 320]
    x = np.stack([v for _, v in kept])
    drawn = sorted((hashlib.sha256(f"3:{i}".encode()).hexdigest(), tuple(v)) for i, v in kept if i is not None)
    at = np.array([v for _, v in drawn[:6]])
    for turn in range(5):
        near = ((x[:, None] - at[None]) ** 2).sum(axis=2).argmin(axis=1)
        if turn < 4:
            at = np.array([x[near == j].sum(axis=0) // (near == j).sum() if (near == j).any() else at[j] for j in range(6)])
    apart = ((x - at[near]) ** 2).sum(axis=1)
    want = sorted((-1 if i is None else i, int(c), int(d), int(apart[near == c].sum()), int(apart.sum()), tuple(at[c]))
                  for (i, _), c, d in zip(kept, near, apart))
    got = centroids.cluster(frame, k=6, rounds=4, size=4, scale=16).collect()
    assert sorted((-1 if r.id is None else r.id, *r[1:5], tuple(r.centroid)) for r in got) == want


def test_clusters_of_few_vectors(spark):
    frame = spark.createDataFrame([(1, [0.5]), (2, [0.25])], "vec_id long, embedding array<float>")
    assert {(r.id, r.distance) for r in centroids.cluster(frame, size=1).collect()} == {(1, 0), (2, 0)}
    assert [tuple(r)[:3] for r in centroids.cluster(frame.filter("vec_id = 1"), size=1).collect()] == [(1, 0, 0)]
    assert centroids.cluster(frame.limit(0), size=1).collect() == []


def test_licence_phrases_equal_a_plain_search(spark):
    rng = random.Random(2)
    parts = ["under the MIT License", "Apache-License, version 2", "CC BY-NC", "under", "the mit", "license", "cc by", "version 2", "öl", "mit",
             "All rights reserved."]
    texts = [" / ".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(200)] + ODD + ["cc", "by nc", "CCé by nc"]
    frame = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, places string").repartition(3)
    got = by_id(licences.find_licences(frame, licences.PHRASES))
    for i, text in enumerate(texts):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        want = [(n.label, at) for at in range(len(words)) for n in licences.PHRASES
                if words[at:at + len(n.text.split())] == n.text.split()]
        assert got[i].n_words == len(words)
        assert [(p.label, p.word) for p in got[i].places] == want


def test_longer_notices_may_vary_between_key_phrases(spark):
    mit = next(n for n in licences.NOTICES if n.label == "mit")
    words = mit.text.split()
    changed = " ".join([*words[:14], "new", "words", *words[15:]])
    texts = [f"Copyright (c) someone\n{mit.text.upper()}", "so " * 50 + changed + " so" * 9, mit.text.replace("free of charge", "for a fee"), ""]
    got = by_id(licences.find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [[(p.label, p.word) for p in got[i].places] for i in range(4)] == [[("mit", 3)], [("mit", 50)], [], []]
    assert got[0].places[0].share == 1 > got[1].places[0].share > 0.9


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert periodic_runs.find_runs(none).count() == 0 and licences.find_licences(none).count() == 0
