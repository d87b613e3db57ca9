"""Wide order and subscription tables: one row per document, lines as parallel arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions import parse_shop_datetime, to_int, to_money, to_unit_price
from shoplake.sources.sinks import merge_counts, upsert
from shoplake.sources.tables import latest_where


def _arr(col: str, f) -> F.Column:
    return F.transform(F.coalesce(F.col(col), F.array()), f)


def wide_orders(orders: DataFrame) -> DataFrame:
    """Header columns plus one array per line field, all in document order."""
    return orders.select(
        F.col("id").alias("order_id"), F.col("number").alias("order_number"), "status", "customer_id",
        parse_shop_datetime("date_created").alias("date_created"),
        parse_shop_datetime("date_modified").alias("date_modified"), to_money("total", None).alias("total"),
        F.col("billing.email").alias("billing_email"), "payment_method_title",
        F.lit(None).cast("string").alias("transaction_id"), F.lit("").alias("cart_hash"),
        _arr("line_items", lambda x: x["id"]).alias("lineitems_id"),
        _arr("line_items", lambda x: x["name"]).alias("lineitems_product_name"),
        _arr("line_items", lambda x: x["quantity"].cast("int")).alias("lineitems_quantity"),
        _arr("line_items", lambda x: to_money(x["subtotal"], None)).alias("lineitems_subtotal"),
        _arr("line_items", lambda x: to_money(x["total"], None)).alias("lineitems_total"),
        _arr("line_items", lambda x: x["product_id"]).alias("lineitems_product_id"),
        _arr("coupon_lines", lambda x: x["code"]).alias("discount_code"),
        _arr("coupon_lines", lambda x: to_money(x["discount"], None)).alias("discount_per_code"))


def wide_subscriptions(subs: DataFrame) -> DataFrame:
    return subs.select(
        F.col("id").alias("subscription_id"), "parent_id", "status", "customer_id", "billing_period",
        to_int("billing_interval").alias("billing_interval"),
        parse_shop_datetime("start_date_gmt").alias("start_date"),
        parse_shop_datetime("next_payment_date_gmt").alias("next_payment_date"),
        parse_shop_datetime("end_date_gmt").alias("end_date"), to_money("total", None).alias("total"),
        _arr("line_items", lambda x: x["quantity"].cast("int")).alias("lineitems_quantity"),
        _arr("line_items", lambda x: to_money(x["subtotal"], None)).alias("lineitems_subtotal"),
        _arr("line_items", lambda x: to_money(x["total"], None)).alias("lineitems_total"),
        _arr("line_items", lambda x: to_unit_price(x["price"])).alias("lineitems_price"),
        _arr("line_items", lambda x: x["product_id"]).alias("lineitems_product_id"))


def orders_in_year(orders: DataFrame, year: int) -> DataFrame:
    return orders.filter(F.year(parse_shop_datetime("date_created")) == year)


def year_candidates(docs: DataFrame, year: int) -> DataFrame:
    """Current versions of the orders that may have been created in ``year``."""
    return latest_where(docs, F.year(parse_shop_datetime("date_created")) == year)


def regroup_lines(wide: DataFrame) -> DataFrame:
    """One row per order line from the parallel arrays of the wide table."""
    z = F.arrays_zip("lineitems_id", "lineitems_product_name", "lineitems_quantity", "lineitems_total",
                     "lineitems_product_id")
    return wide.select("order_id", F.posexplode(z).alias("position", "l")).select(
        "order_id", F.col("position").cast("int").alias("position"), F.col("l.lineitems_id").alias("line_id"),
        F.col("l.lineitems_product_name").alias("product_name"),
        F.col("l.lineitems_quantity").alias("quantity"), F.col("l.lineitems_total").alias("total"),
        F.col("l.lineitems_product_id").alias("product_id"))


def remerge(target: DataFrame, updates: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Merge wide ``updates`` into ``target`` by ``key``; returns (table, counts)."""
    return upsert(target, updates, [key]), merge_counts(target, updates, [key])


