"""Clean a document table for training and pack it into sequences.

STAGES lists (name, function) in order. A function takes the session, the
documents that the stage before it kept, and the folder of tables; all but the
last return documents with the columns they came with. ``run`` applies them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import minhash, packing, secret_scan, substrings, toxicity
from shoplake.llm.jobs import vocabulary
from shoplake.session import discard, store
from shoplake.sources.tables import read_table


def with_text(docs: DataFrame, text, changed) -> DataFrame:
    """``docs`` (columns ``row``) with a new text, and its length in ``n_chars``, where it changed."""
    old = F.col("row.text")
    new = {"text": F.when(changed, text).otherwise(old)}
    if "n_chars" in docs.schema["row"].dataType.names:
        new["n_chars"] = F.when(changed, F.length(text)).otherwise(F.col("row.n_chars")).cast(
            docs.schema["row"].dataType["n_chars"].dataType)
    return docs.select(*(new.get(name, F.col("row")[name]).alias(name) for name in docs.schema["row"].dataType.names))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str, least: float = 0.7) -> DataFrame:
    """Documents with a toxicity score below ``least``; the labels in the folder teach the score."""
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score(docs, model, keep_row=True).filter(F.col("score") < least).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group with a five-word shingle similarity of 0.8 or more: the one with the smallest id.

    Rows are told apart by a key of their own, so repeated rows and rows without id are copies like any
    other; a row with an id is kept before one without. Rows without words stay.
    """
    rows = store(docs.select(F.monotonically_increasing_id().alias("key"), F.struct(*docs.columns).alias("row")), "rows")
    groups = minhash.near_duplicates(rows.select("key", "row.text"), id_col="key").select(F.col("doc_id").alias("key"), "component_id")
    first = F.min(F.struct(F.col("row.doc_id").isNull(), F.col("row.doc_id"), F.col("key").alias("key")))
    kept = rows.select("key", "row").join(groups, "key").groupBy("component_id").agg(first["key"].alias("key"))
    return rows.join(kept, "key", "left_semi").select("row.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 35 words or more that occur again; texts without any stay as they are."""
    left = substrings.remove_repeats(docs, keep_row=True)
    return with_text(left, F.col("text"), F.col("n_removed") > 0)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with every secret replaced by <secret>."""
    found = secret_scan.find_secrets(docs, vocabulary("byte_bpe_50k.tiktoken"), keep_row=True)
    return with_text(found, F.col("masked"), F.size("spans") > 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 2048 tokens."""
    pieces = packing.cut_tokens(docs, vocabulary("byte_bpe_50k.json"))
    return packing.pack(store(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces"), ["doc_id", "piece"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each on the stored result of the one before."""
    docs, stored = read_table(spark, sf_dir, "documents"), []
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, sf_dir), name)
        discard(*stored)
        stored = [docs]
    return STAGES[-1][1](spark, docs, sf_dir)
