"""Reading landed tables and picking the current version of each document."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Tables of the shop back office, as landed Parquet.
SHOP_TABLES = (
    "shop_orders", "shop_subscriptions", "shop_customers", "shop_products", "customer_export",
    "stock_feed", "fulfilment_batches", "webhook_requests", "crm_contacts", "webhook_checks",
    "host_samples", "subscription_edits",
)


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A landed table. Only the columns a job uses are read (Parquet pruning)."""
    return spark.read.parquet(table_path(base, name))


def latest_by(df: DataFrame, keys, order: list[Column]) -> DataFrame:
    """Per key, the first row in ``order``.

    A ``row_number() == 1`` filter is planned with a partial group limit before
    the shuffle, so repeated versions of one key are cut map-side.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def latest_documents(df: DataFrame, key: str = "id", version: str = "fetched_at") -> DataFrame:
    """Per document id, the version with the greatest fetch time.

    Rows equal in id and fetch time are verbatim copies, so any one of them is
    the document.
    """
    return latest_by(df, key, [F.col(version).desc()])


def latest_where(df: DataFrame, candidate: Column, key: str = "id", version: str = "fetched_at") -> DataFrame:
    """Latest version of the documents that have any version matching ``candidate``.

    The caller still applies its own filter to the latest version; this only
    narrows what is shuffled. Keys are found with a narrow scan (only the key
    and the predicate's columns are read), so a filter on a recent window
    shuffles the versions of those documents instead of the whole history.
    """
    keys = df.filter(candidate).select(key).distinct()
    return latest_documents(df.join(keys, key, "left_semi"), key, version)


def read_documents(spark: SparkSession, base: str, name: str, key: str = "id") -> DataFrame:
    """The latest version of every document of a landed shop table."""
    return latest_documents(read_table(spark, base, name), key)


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Hint a broadcast only after counting that ``df`` has at most ``max_rows``.

    Dimension tables (catalogue, rule lists) pass; anything larger is left to a
    shuffle join, so a growing table never overloads executors.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number every row 1..n in ``order`` without moving all rows into one task.

    A range-partitioned sort spreads the rows; each sorted partition numbers its
    own rows, and the row counts of the partitions (one small row each) give the
    offsets. The sorted data is checkpointed so that both uses see the same
    partitions, also after an executor is lost.
    """
    ranked = df.sort(*order).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    local = ranked.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    sizes = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_pid", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1))).alias("_off"))
    return (local.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local"))
            .drop("_pid", "_local", "_off"))


def top_k(df: DataFrame, order: list[Column], k: int, key: str = "id", order_cols: list[str] | None = None,
          small_k: int = 1000) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``; ``key`` must be unique.

    Small ``k`` uses Spark's per-partition top-k. Large ``k`` numbers only the
    narrow projection (``order_cols`` and ``key``) with a distributed sort, then
    keeps the full rows of the first ``k`` keys, a set whose size ``k`` bounds.
    """
    if k <= small_k:
        return df.orderBy(*order).limit(k)
    narrow = df.select(*dict.fromkeys([*(order_cols or df.columns), key]))
    keys = global_position(narrow, order, "_pos").filter(F.col("_pos") <= k).select(key)
    return df.join(F.broadcast(keys), key, "left_semi")
