"""Merges of fresh documents into existing warehouse and wide tables.

Each function takes the current table as a DataFrame and the fresh documents,
and returns the merged table and, where useful, the merge counts. Writing the
result is the caller's choice (``replace_table`` swaps it in atomically).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions import parse_shop_datetime
from shoplake.operators import warehouse as wh
from shoplake.operators import wide as wd
from shoplake.plans.warehouse import order_tables
from shoplake.sources.parts import read_parts, replace_parts
from shoplake.sources.sinks import append_table, merge_counts, upsert
from shoplake.sources.tables import latest_documents

def upsert_recent_orders(orders_table: DataFrame, docs: DataFrame, as_of: str = "2025-01-01 00:00:00",
                         days: int = 30) -> tuple[DataFrame, DataFrame]:
    """Overwrite or add Orders rows from orders created and modified in the window.

    Returns the merged table with a ``source`` column (update or target) and the
    processed, updated, inserted and failed counts. Merging the same documents
    again gives the same table.
    """
    updates = wh.recent_order_updates(docs, as_of, days)
    return upsert(orders_table, updates, ["OrderID"], source_col="source"), merge_counts(orders_table, updates, ["OrderID"])


def sync_orders(spark: SparkSession, folder: str, docs: DataFrame, as_of: str, days: int = 60) -> DataFrame:
    """Bring Orders, OrderItems and OrderShipping in ``folder`` up to date with every edit of the last ``days`` days.

    ``docs`` are landed versions of orders of any age. The latest one of an order that was
    modified in the window replaces its header, lines and shipping, even by none; lines
    without a name or a quantity of at least 1 are left out. All three tables change
    together. Versions that the tables already hold are skipped, so a second run rewrites
    nothing. Counts of updated and inserted orders go to ``_merges/Orders``.

    Returns one row per order in the tables with the number of its lines and ``source``:
    update if an edit of the window gave its present state, else target.
    """
    parsed = parse_shop_datetime("date_created").isNotNull() & wh.lookback(parse_shop_datetime("date_modified"), as_of, days)
    named = F.filter("line_items", lambda li: (li["name"] != "") & (li["quantity"] >= 1))
    edits = latest_documents(docs).filter(parsed).withColumn("line_items", named)
    held = read_parts(spark, folder, "Orders")
    fresh = edits
    if held is not None:
        known = held.select(F.col("OrderID").alias("id"), F.col("FetchedAt").alias("fetched_at"))
        fresh = edits.join(known, ["id", "fetched_at"], "left_anti")
    fresh = fresh.checkpoint(eager=True)
    if not fresh.isEmpty():
        ids = ids_of(fresh)
        counts = merge_counts(ids.limit(0) if held is None else held, ids, ["OrderID"]).checkpoint(eager=True)
        replace_parts(spark, folder, order_tables(fresh))
        append_table(counts, f"{folder}/_merges/Orders")

    def lines(table: str, name: str) -> DataFrame:
        rows = read_parts(spark, folder, table)
        return (ids_of(edits).limit(0) if rows is None else rows).groupBy("OrderID").agg(F.count("*").alias(name))

    orders = read_parts(spark, folder, "Orders")
    updated = ids_of(edits).withColumn("source", F.lit("update"))
    return orders.select("OrderID", "OrderStatus", "OrderModified", "OrderTotal").join(lines("OrderItems", "item_rows"), "OrderID", "left") \
        .join(lines("OrderShipping", "shipping_rows"), "OrderID", "left").join(updated, "OrderID", "left") \
        .fillna(0, ["item_rows", "shipping_rows"]).fillna("target", ["source"])


def ids_of(orders: DataFrame) -> DataFrame:
    return orders.select(F.col("id").alias("OrderID"))


def refresh_known_items(items_table: DataFrame, docs: DataFrame) -> DataFrame:
    """Upsert lines only of subscriptions already in the SubscriptionItems table.

    ``docs`` are current subscription documents; lines of unknown subscriptions
    are ignored and target lines without an update stay.
    """
    known = items_table.select("SubscriptionID").distinct()
    updates = wh.subscription_item_updates(docs.join(known.withColumnRenamed("SubscriptionID", "id"), "id",
                                                     "left_semi"))
    return upsert(items_table, updates, ["SubscriptionItemID"])


def remerge_orders(wide_table: DataFrame, docs: DataFrame, as_of: str = "2025-01-01 00:00:00",
                   days: int = 7) -> tuple[DataFrame, DataFrame]:
    """Re-merge orders created in the last ``days`` into the wide orders table."""
    recent = docs.filter(wh.lookback(wh.parse_shop_datetime("date_created"), as_of, days))
    return wd.remerge(wide_table, wd.wide_orders(recent), "order_id")


def remerge_subscriptions(wide_table: DataFrame, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Re-merge every current subscription into the wide subscriptions table."""
    return wd.remerge(wide_table, wd.wide_subscriptions(docs), "subscription_id")
