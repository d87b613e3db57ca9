"""Wide order and subscription tables: backfills, regrouping and re-merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import wide as wd
from shoplake.plans.sql_parts import latest as _latest, ts as _ts
from shoplake.session import scratch_path
from shoplake.sources.sinks import append_table, read_current, replace_table
from shoplake.sources.tables import read_documents, read_table


def merge_into(spark: SparkSession, table: str, updates: DataFrame, key: str) -> DataFrame:
    """Merge wide rows into the table at ``table`` by ``key``; returns the counts.

    The merged table is written as a new snapshot and swapped in, so a rerun
    after a stop leaves the same table.
    """
    old = read_current(spark, table)
    if old is None:
        old = updates.limit(0)
    merged, counts = wd.remerge(old, updates, key)
    counts = counts.checkpoint(eager=True)
    replace_table(merged, table, keep_when_empty=False)
    return counts


def wide_orders_backfill(spark: SparkSession, base: str, year: int = 2024, table: str | None = None) -> DataFrame:
    """Backfill one calendar year of orders into the wide orders table; the merge counts go to its ``_merges``."""
    docs = wd.year_candidates(read_table(spark, base, "shop_orders"), year)
    rows = wd.wide_orders(wd.orders_in_year(docs, year))
    table = table or scratch_path(spark, "wide_orders")
    append_table(merge_into(spark, table, rows, "order_id"), f"{table}/_merges")
    return rows


def wide_subscriptions_backfill(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Backfill every current subscription into the wide subscriptions table."""
    rows = wd.wide_subscriptions(read_documents(spark, base, "shop_subscriptions"))
    merge_into(spark, table or scratch_path(spark, "wide_subscriptions"), rows, "subscription_id")
    return rows


def order_lines_wide_regroup(spark: SparkSession, base: str) -> DataFrame:
    """One row per order line from the parallel arrays of the wide orders."""
    return wd.regroup_lines(wd.wide_orders(read_documents(spark, base, "shop_orders")))


# Reference SQL (DuckDB) for the regrouped order lines, over the landed tables.
ORDER_LINES_WIDE_REGROUP_SQL = """
WITH o AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1),
l AS (SELECT id, generate_subscripts(line_items, 1) - 1 AS position, unnest(line_items) AS li FROM o)
SELECT id AS order_id, CAST(position AS INTEGER) AS position, li.id AS line_id, li.name AS product_name,
       li.quantity, TRY_CAST(trim(li.total) AS DECIMAL(18,2)) AS total, li.product_id
FROM l
"""

WIDE_SUBSCRIPTIONS_BACKFILL_SQL = f"""
WITH {_latest('shop_subscriptions', 's')}
SELECT id AS subscription_id, parent_id, status, customer_id, billing_period,
       TRY_CAST(trim(billing_interval) AS INTEGER) AS billing_interval, {_ts('start_date_gmt')} AS start_date,
       {_ts('next_payment_date_gmt')} AS next_payment_date, {_ts('end_date_gmt')} AS end_date,
       TRY_CAST(trim(total) AS DECIMAL(18,2)) AS total,
       [x.quantity FOR x IN line_items] AS lineitems_quantity,
       [TRY_CAST(trim(x.subtotal) AS DECIMAL(18,2)) FOR x IN line_items] AS lineitems_subtotal,
       [TRY_CAST(trim(x.total) AS DECIMAL(18,2)) FOR x IN line_items] AS lineitems_total,
       [CAST(CAST(x.price AS VARCHAR) AS DECIMAL(18,6)) FOR x IN line_items] AS lineitems_price,
       [x.product_id FOR x IN line_items] AS lineitems_product_id
FROM s
"""

WIDE_ORDERS_BACKFILL_SQL = f"""
WITH {_latest('shop_orders', 'o')}
SELECT id AS order_id, number AS order_number, status, customer_id, {_ts('date_created')} AS date_created,
       {_ts('date_modified')} AS date_modified, TRY_CAST(trim(total) AS DECIMAL(18,2)) AS total,
       billing.email AS billing_email, payment_method_title, CAST(NULL AS VARCHAR) AS transaction_id, '' AS cart_hash,
       [x.id FOR x IN line_items] AS lineitems_id, [x.name FOR x IN line_items] AS lineitems_product_name,
       [x.quantity FOR x IN line_items] AS lineitems_quantity,
       [TRY_CAST(trim(x.subtotal) AS DECIMAL(18,2)) FOR x IN line_items] AS lineitems_subtotal,
       [TRY_CAST(trim(x.total) AS DECIMAL(18,2)) FOR x IN line_items] AS lineitems_total,
       [x.product_id FOR x IN line_items] AS lineitems_product_id,
       [x.code FOR x IN coupon_lines] AS discount_code,
       [TRY_CAST(trim(x.discount) AS DECIMAL(18,2)) FOR x IN coupon_lines] AS discount_per_code
FROM o WHERE year({_ts('date_created')}) = 2024
"""
