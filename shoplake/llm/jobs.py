"""Corpus jobs over a folder of tables: ``(spark, base, **parameters)``.

``base`` holds ``documents``, ``labels`` and ``embeddings`` as Parquet files or
folders. ``tokenizers`` is a folder of public tokenizer files and defaults to the
environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import (bpe_tree, centroids, embedding_dedup, language_model, licences, minhash, packing, periodic_runs,
                          pivot_index, secret_scan, substrings, token_counts, toxicity)
from shoplake.llm.vocabulary import Vocabulary, read_vocabulary
from shoplake.session import store
from shoplake.sources.tables import read_table


def vocabulary(name: str, tokenizers: str | None = None) -> Vocabulary:
    return read_vocabulary(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name))


def fold(doc_id: Column | str, folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to, by the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id) % folds


def encode_documents(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of the token ids of every document and of the text they decode to."""
    coded = bpe_tree.encode_decode(read_table(spark, base, "documents"),
                                   vocabulary("byte_bpe_multi_50k.tiktoken", tokenizers))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def pack_documents(spark: SparkSession, base: str, tokenizers: str | None = None, limit: int = 2048) -> DataFrame:
    """Place of every piece of every document in training sequences of ``limit`` tokens."""
    pieces = packing.cut_tokens(read_table(spark, base, "documents"), vocabulary("byte_bpe_50k.json", tokenizers), limit)
    stored = store(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")
    return packing.pack(stored, ["doc_id", "piece"], limit)


def document_tokens(spark: SparkSession, base: str, tokenizers: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    counted = token_counts.count_tokens(read_table(spark, base, "documents"), vocabulary("byte_bpe_50k.json", tokenizers))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def toxic_documents(spark: SparkSession, base: str, least: float = 0.7) -> DataFrame:
    """Toxicity score of every document, with the sentences that give offence.

    Learns from labels outside the held-out third of the documents.
    """
    docs = read_table(spark, base, "documents")
    model = toxicity.fit(docs, read_table(spark, base, "labels").filter(fold("doc_id", 3) != 1))
    return toxicity.score(docs, model).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score",
        (F.col("score") >= least).cast("int").alias("predicted"), "sentences")


def document_secrets(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Secrets in every document: how many of each known form, and all spans."""
    found = secret_scan.find_secrets(read_table(spark, base, "documents"), vocabulary("byte_bpe_50k.tiktoken", tokenizers))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(secret_scan.written(known), 256).alias("base_sha256"),
                        secret_scan.written(F.col("spans")).alias("spans"), count("random"))


def vector_neighbours(spark: SparkSession, base: str, k: int = 20, every: int = 20) -> DataFrame:
    """The ``k`` nearest vectors of every embedding whose id is divisible by ``every``."""
    return pivot_index.nearest(read_table(spark, base, "embeddings"), F.col("vec_id") % every == 0, k)


def vector_duplicates(spark: SparkSession, base: str, least: float = 0.93) -> DataFrame:
    """Groups of embeddings of one label with a cosine of ``least`` or more; one of each group is kept."""
    return embedding_dedup.near_duplicates(read_table(spark, base, "embeddings"), least)


def similar_documents(spark: SparkSession, base: str, size: int = 2, percent: int = 80) -> DataFrame:
    """Groups of near-duplicate documents by their ``size``-word shingles; one of each group is kept."""
    return minhash.near_duplicates(read_table(spark, base, "documents"), size, percent)


def documents_without_repeats(spark: SparkSession, base: str, size: int = 35) -> DataFrame:
    """Words of every document, how many lie in repeated passages, and a digest of the rest."""
    left = substrings.remove_repeats(read_table(spark, base, "documents"), size)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_likelihoods(spark: SparkSession, base: str) -> DataFrame:
    """Log probability of every document under a language model of the documents outside the held-out fifth."""
    docs = read_table(spark, base, "documents")
    held_out = F.coalesce(fold("doc_id", 5) == 1, F.lit(False))
    model, counts = language_model.fit(docs.filter(~held_out))
    return language_model.score(docs, model, counts).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def runs_of_documents(docs: DataFrame) -> DataFrame:
    """Stretches of every document that repeat with a fixed period three times or more.

    The columns start, length, period and exponent_milli are those of the run that repeats
    most often; the digests are of all runs and of the text with one period left of each.
    """
    found = periodic_runs.find_runs(docs)
    none = F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>")
    # Runs come by their start, then period: a later one must repeat more often, compared without rounding.
    longest = F.reduce("runs", none, lambda most, run: F.when(
        most.isNull() | (run["length"] * most["period"] > most["length"] * run["period"]), run).otherwise(most))
    written = F.array_join(F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))), "")
    return found.withColumn("most", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(written, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))


def vector_clusters(spark: SparkSession, base: str, k: int = 8, rounds: int = 10) -> DataFrame:
    """Cluster of every embedding, its squared distance from the centroid, and the sums of these distances."""
    found = centroids.cluster(read_table(spark, base, "embeddings"), k, rounds)
    return found.select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))


def document_licences(spark: SparkSession, base: str) -> DataFrame:
    """Licences that every document names or carries a notice of.

    n_base, first_word, last_word and base_labels tell of the short forms in ``licences.PHRASES`` alone.
    """
    found = licences.find_licences(read_table(spark, base, "documents"), licences.PHRASES + licences.NOTICES)
    short = F.filter("places", lambda p: p["notice"] < len(licences.PHRASES))

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(places["label"])), ",")

    return found.select("doc_id", "n_words", F.size(short).cast("long").alias("n_base"), F.array_min(short["word"]).alias("first_word"),
                        F.array_max(short["word"]).alias("last_word"), labels(short).alias("base_labels"),
                        labels(F.col("places")).alias("labels"), F.coalesce(F.array_max("places.share"), F.lit(0.0)).alias("score"))
