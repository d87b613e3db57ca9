"""Customer-service jobs: serving tables, searches, lookups and dashboard figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import serving as sv
from shoplake.plans.sql_parts import email as _e, latest as _latest, money as _m, ts as _ts
from shoplake.session import scratch_path
from shoplake.sources.sinks import conform_schema, replace_table
from shoplake.sources.tables import read_documents, read_table

WHOLESALE_EMAIL = "inkoop@groothandel-noord.example"


def _subs(spark, base):
    return read_documents(spark, base, "shop_subscriptions")


def _orders(spark, base):
    return read_documents(spark, base, "shop_orders")


def _serve(rows: DataFrame, target: str, name: str) -> DataFrame:
    """Replace a serving table; a kept older one gets the columns it lacks as nulls."""
    live = replace_table(rows, f"{target}/{name}")
    if set(rows.columns) - set(live.columns):
        live = replace_table(conform_schema(live, rows), f"{target}/{name}")
    return live


def serving_subscriptions(spark: SparkSession, base: str, rows: int = sv.SERVING_ROWS,
                          target: str | None = None) -> DataFrame:
    """Replace the serving table of the newest subscriptions with labels; without any, the old one stays."""
    return _serve(sv.serving_subscriptions(_subs(spark, base), rows), target or scratch_path(spark, "serving"),
                  "subscriptions")


def serving_orders(spark: SparkSession, base: str, rows: int = sv.SERVING_ROWS, target: str | None = None) -> DataFrame:
    """Replace the serving table of the newest orders with labels and (name, quantity) lines; see above."""
    return _serve(sv.serving_orders(_orders(spark, base), rows), target or scratch_path(spark, "serving"), "orders")


def product_listing(spark: SparkSession, base: str) -> DataFrame:
    """Published subscription products offered for subscription edits."""
    return sv.product_listing(read_table(spark, base, "shop_products"))


def lookup_subscription(spark: SparkSession, base: str, ids: list[int] | None = None) -> DataFrame:
    """Subscriptions by id (default the ten smallest ids) for the detail view."""
    subs = _subs(spark, base)
    return sv.lookup_subscriptions(subs, ids if ids is not None else sv.smallest_ids(subs))


def lookup_order(spark: SparkSession, base: str, ids: list[int] | None = None) -> DataFrame:
    """Orders by id (default the ten smallest ids) for the detail view."""
    orders = _orders(spark, base)
    return sv.lookup_orders(orders, ids if ids is not None else sv.smallest_ids(orders))


def last_order_date_by_email(spark: SparkSession, base: str) -> DataFrame:
    """Every subscription with the latest order date and order count of its billing email."""
    return sv.with_last_order_date(_subs(spark, base), _orders(spark, base))


def search_subscriptions_by_email(spark: SparkSession, base: str, q: str = "example.net") -> DataFrame:
    """Subscriptions whose billing email contains the query, with the last order date."""
    return sv.search_by_email(_subs(spark, base), _orders(spark, base), q)


def search_subscriptions_by_name(spark: SparkSession, base: str, q: str = "de vries") -> DataFrame:
    """Subscriptions found by first and last name."""
    return sv.search_by_name(_subs(spark, base), q)


def search_orders_by_name(spark: SparkSession, base: str, q: str = "anna") -> DataFrame:
    """The newest 50 orders whose billing name contains the query."""
    return sv.search_orders_by_name(_orders(spark, base), q)


def search_products(spark: SparkSession, base: str, q: str = "mix") -> DataFrame:
    """The first 50 products by name whose name or SKU contains the query."""
    return sv.search_products(read_table(spark, base, "shop_products"), q)


def email_suggestions(spark: SparkSession, base: str, prefix: str = "an") -> DataFrame:
    """Up to ten subscription emails starting with the typed prefix."""
    return sv.email_suggestions(_subs(spark, base), prefix)


def customer_id_by_email(spark: SparkSession, base: str, q: str = WHOLESALE_EMAIL) -> DataFrame:
    """The customer id behind a billing email among subscriptions."""
    return sv.customer_id_by_email(_subs(spark, base), q)


def order_history(spark: SparkSession, base: str, k: int = 50) -> DataFrame:
    """The newest orders of every subscription email."""
    return sv.order_history(_subs(spark, base), _orders(spark, base), k)


def order_overview(spark: SparkSession, base: str, ids: list[int] | None = None) -> DataFrame:
    """Order detail rows with the customer's subscriptions and the margin when known."""
    orders = _orders(spark, base)
    return sv.order_overview(orders, _subs(spark, base), ids if ids is not None else sv.smallest_ids(orders))


def subscription_status_summary(spark: SparkSession, base: str) -> DataFrame:
    """Count and value of subscriptions per status."""
    return sv.status_summary(_subs(spark, base))


def subscription_totals(spark: SparkSession, base: str) -> DataFrame:
    """One row of dashboard totals over subscriptions."""
    return sv.subscription_totals(_subs(spark, base))


def monthly_order_stats(spark: SparkSession, base: str, as_of: str = "2024-12-15") -> DataFrame:
    """Count and revenue of orders created in the month of ``as_of``."""
    return sv.monthly_order_stats(_orders(spark, base), as_of)


def shipping_summary(spark: SparkSession, base: str) -> DataFrame:
    """Shipping total and method titles per subscription."""
    return sv.shipping_summary(_subs(spark, base))


def recent_activity(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The latest orders and subscriptions for the dashboard."""
    return sv.recent_activity(_orders(spark, base), _subs(spark, base), k)


def subscription_page(spark: SparkSession, base: str, page: int = 1, size: int = 20) -> DataFrame:
    """One page of the subscription list with total rows and page count."""
    return sv.subscription_page(_subs(spark, base), page, size)


def reconcile_order_copies(spark: SparkSession, base: str, since: str | None = None) -> DataFrame:
    """Row counts and date ranges of the full and serving copies of the orders."""
    orders = _orders(spark, base)
    return sv.reconcile_copies(orders, sv.serving_orders(orders), since)


def serving_sync(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Rebuild the serving subscriptions, orders and products tables.

    Each table is a new snapshot swapped in by pointer; an empty source keeps
    the old table, with new columns added as nulls.
    Returns (table_name, rows) of the live tables.
    """
    target = target or scratch_path(spark, "serving")
    built = {
        "subscriptions": sv.serving_subscriptions(_subs(spark, base)),
        "orders": sv.serving_orders(_orders(spark, base)),
        "products": sv.serving_products(read_table(spark, base, "shop_products")),
    }
    counts = [(name, _serve(df, target, name).count()) for name, df in built.items()]
    return spark.createDataFrame(counts, "table_name string, rows bigint")




# Reference SQL (DuckDB) for the jobs above, over the landed tables.

LAST_ORDER_DATE_BY_EMAIL_SQL = f"""
WITH {_latest('shop_subscriptions', 's')}, {_latest('shop_orders', 'o')},
per_email AS (SELECT {_e('billing.email')} AS email, max({_ts('date_created')}) AS last_order_date,
                     count(DISTINCT id) AS order_count
              FROM o WHERE {_e('billing.email')} IS NOT NULL GROUP BY 1)
SELECT s.id, {_e('s.billing.email')} AS email, p.last_order_date, coalesce(p.order_count, 0) AS order_count
FROM s LEFT JOIN per_email p ON p.email = {_e('s.billing.email')}
"""

ORDER_HISTORY_SQL = f"""
WITH {_latest('shop_subscriptions', 's')}, {_latest('shop_orders', 'o')},
emails AS (SELECT DISTINCT {_e('billing.email')} AS email FROM s WHERE {_e('billing.email')} IS NOT NULL),
ranked AS (SELECT {_e('billing.email')} AS email, id AS order_id, {_ts('date_created')} AS created_date, status,
                  TRY_CAST(trim(total) AS DECIMAL(18,2)) AS total,
                  row_number() OVER (PARTITION BY {_e('billing.email')}
                                     ORDER BY {_ts('date_created')} DESC NULLS LAST, id DESC) AS rank
           FROM o WHERE {_e('billing.email')} IS NOT NULL)
SELECT email, order_id, rank, created_date, status, total FROM ranked
WHERE rank <= 50 AND email IN (SELECT email FROM emails)
"""

SUBSCRIPTION_STATUS_SUMMARY_SQL = f"""
WITH {_latest('shop_subscriptions', 's')}
SELECT status,
       CASE status WHEN 'active' THEN 'Actief' WHEN 'on-hold' THEN 'On-hold' WHEN 'cancelled' THEN 'Geannuleerd'
         WHEN 'pending' THEN 'In afwachting' WHEN 'pending-cancel' THEN 'Annulering in behandeling'
         WHEN 'expired' THEN 'Verlopen' WHEN 'trash' THEN 'Verwijderd' ELSE status END AS status_display,
       count(*) AS count, CAST(sum({_m('total')}) AS DECIMAL(18,2)) AS total_value
FROM s GROUP BY status
"""

SUBSCRIPTION_TOTALS_SQL = f"""
WITH {_latest('shop_subscriptions', 's')},
x AS (SELECT status, {_m('total')} AS v,
             (SELECT coalesce(sum({_m('y.total')}), 0) FROM unnest(shipping_lines) AS t(y)) AS ship FROM s)
SELECT count(*) AS total_count, count(*) FILTER (WHERE status = 'active') AS active_count,
       CAST(coalesce(sum(v) FILTER (WHERE status = 'active'), 0) AS DECIMAL(18,2)) AS active_value,
       CAST(coalesce(sum(v) FILTER (WHERE status = 'on-hold'), 0) AS DECIMAL(18,2)) AS on_hold_value,
       CAST(coalesce(sum(ship) FILTER (WHERE status = 'active'), 0) AS DECIMAL(18,2)) AS active_shipping,
       CAST(coalesce(sum(v) FILTER (WHERE status = 'active'), 0)
            + coalesce(sum(ship) FILTER (WHERE status = 'active'), 0) AS DECIMAL(18,2)) AS value_plus_shipping
FROM x
"""

MONTHLY_ORDER_STATS_SQL = f"""
WITH {_latest('shop_orders', 'o')}
SELECT DATE '2024-12-01' AS month_start, count(*) AS count,
       CAST(coalesce(sum({_m('total')}), 0) AS DECIMAL(18,2)) AS revenue
FROM o WHERE {_ts('date_created')} >= TIMESTAMP '2024-12-01' AND {_ts('date_created')} < TIMESTAMP '2025-01-01'
"""

SHIPPING_SUMMARY_SQL = f"""
WITH {_latest('shop_subscriptions', 's')}
SELECT id, CAST((SELECT coalesce(sum({_m('y.total')}), 0) FROM unnest(shipping_lines) AS t(y)) AS DECIMAL(18,2))
         AS shipping_total,
       [CASE WHEN trim(coalesce(y.method_title, '')) = '' THEN 'Onbekend' ELSE y.method_title END
        FOR y IN shipping_lines] AS methods
FROM s
"""

RECENT_ACTIVITY_SQL = f"""
WITH {_latest('shop_subscriptions', 's')}, {_latest('shop_orders', 'o')},
ro AS (SELECT 'order' AS kind, id, row_number() OVER (ORDER BY {_ts('date_created')} DESC NULLS LAST, id DESC)
              AS rank, status FROM o),
rs AS (SELECT 'subscription' AS kind, id, row_number() OVER (ORDER BY id DESC) AS rank, status FROM s)
SELECT * FROM ro WHERE rank <= 5 UNION ALL SELECT * FROM rs WHERE rank <= 5
"""

SUBSCRIPTION_PAGE_SQL = f"""
WITH {_latest('shop_subscriptions', 's')},
p AS (SELECT id, status, row_number() OVER (ORDER BY id DESC) AS position, count(*) OVER () AS total_rows FROM s)
SELECT id, status, position, total_rows, CAST(ceil(total_rows / 20.0) AS BIGINT) AS page_count
FROM p WHERE position BETWEEN 1 AND 20
"""

EMAIL_SUGGESTIONS_SQL = f"""
WITH {_latest('shop_subscriptions', 's')}
SELECT DISTINCT {_e('billing.email')} AS email FROM s
WHERE starts_with({_e('billing.email')}, 'an') ORDER BY email LIMIT 10
"""

SEARCH_PRODUCTS_SQL = f"""
SELECT id, name, sku, TRY_CAST(trim(price) AS DECIMAL(18,2)) AS price FROM shop_products
WHERE contains(lower(name), 'mix') OR contains(lower(sku), 'mix') ORDER BY name, id LIMIT 50
"""

SEARCH_ORDERS_BY_NAME_SQL = f"""
WITH {_latest('shop_orders', 'o')}
SELECT id, billing.first_name || ' ' || billing.last_name AS full_name, {_ts('date_created')} AS created_date,
       status, TRY_CAST(trim(total) AS DECIMAL(18,2)) AS total
FROM o
WHERE contains(lower(billing.first_name || ' ' || billing.last_name), 'anna')
   OR contains(lower(billing.first_name), 'anna') OR contains(lower(billing.last_name), 'anna')
ORDER BY created_date DESC NULLS LAST, id DESC LIMIT 50
"""

CUSTOMER_ID_BY_EMAIL_SQL = f"""
WITH {_latest('shop_subscriptions', 's')}
SELECT 'inkoop@groothandel-noord.example' AS email, min(customer_id) AS customer_id,
       count(DISTINCT customer_id) AS candidates
FROM s WHERE {_e('billing.email')} = 'inkoop@groothandel-noord.example'
  AND customer_id IS NOT NULL AND customer_id <> 0
"""

PRODUCT_LISTING_SQL = """
SELECT id, name, sku, TRY_CAST(trim(price) AS DECIMAL(18,2)) AS price, stock_status,
       [i.src FOR i IN images] AS images
FROM shop_products WHERE status = 'publish' AND type = 'subscription'
"""

SERVING_SUBSCRIPTIONS_SQL = f"""
WITH {_latest('shop_subscriptions', 's')},
v AS (SELECT id, status,
             CASE status WHEN 'active' THEN 'Actief' WHEN 'on-hold' THEN 'In afwachting'
               WHEN 'pending' THEN 'In afwachting van betaling' WHEN 'cancelled' THEN 'Geannuleerd'
               WHEN 'expired' THEN 'Verlopen' WHEN 'pending-cancel' THEN 'Wordt geannuleerd'
               WHEN 'paused' THEN 'Gepauzeerd' ELSE status END AS status_display,
             customer_id, billing.email AS billing_email, billing.first_name AS billing_first_name,
             billing.last_name AS billing_last_name, {_ts('date_created_gmt')} AS date_created,
             {_ts('next_payment_date_gmt')} AS next_payment_date,
             CASE WHEN status = 'paused' THEN NULL ELSE TRY_CAST(trim(total) AS DECIMAL(18,2)) END AS total,
             billing_period, TRY_CAST(trim(billing_interval) AS INTEGER) AS billing_interval FROM s)
SELECT *, CAST(billing_interval AS VARCHAR) || CASE billing_period WHEN 'day' THEN ' dagen' WHEN 'week' THEN ' weken'
            WHEN 'month' THEN ' maanden' WHEN 'year' THEN ' jaar' ELSE '' END AS frequency
FROM v ORDER BY date_created DESC NULLS LAST, id DESC LIMIT 100000
"""

SERVING_ORDERS_SQL = f"""
WITH {_latest('shop_orders', 'o')}
SELECT id, status,
       CASE status WHEN 'completed' THEN 'Afgerond' WHEN 'processing' THEN 'In behandeling'
         WHEN 'on-hold' THEN 'In afwachting' WHEN 'pending' THEN 'In afwachting van betaling'
         WHEN 'cancelled' THEN 'Geannuleerd' WHEN 'refunded' THEN 'Terugbetaald' WHEN 'failed' THEN 'Mislukt'
         WHEN 'trash' THEN 'Verwijderd' ELSE status END AS status_display,
       customer_id, billing.email AS billing_email, {_ts('date_created')} AS created_date,
       CASE WHEN status = 'completed' THEN {_ts('date_completed')} END AS completed_date,
       TRY_CAST(trim(total) AS DECIMAL(18,2)) AS total, payment_method_title,
       [{{'name': x.name, 'quantity': x.quantity}} FOR x IN line_items] AS line_items
FROM o ORDER BY created_date DESC NULLS LAST, id DESC LIMIT 100000
"""

LOOKUP_SUBSCRIPTION_SQL = f"""
WITH {_latest('shop_subscriptions', 's')}
SELECT id, status,
       CASE status WHEN 'active' THEN 'Actief' WHEN 'on-hold' THEN 'Gepauzeerd' WHEN 'cancelled' THEN 'Geannuleerd'
         WHEN 'pending' THEN 'In afwachting' WHEN 'expired' THEN 'Verlopen' ELSE status END AS status_display,
       billing.first_name || ' ' || billing.last_name AS full_name,
       CAST({_ts('start_date_gmt')} AS DATE) AS start_date, CAST({_ts('next_payment_date_gmt')} AS DATE)
         AS next_payment_date, billing
FROM s ORDER BY id LIMIT 10
"""

LOOKUP_ORDER_SQL = f"""
WITH {_latest('shop_orders', 'o')}
SELECT id, status,
       CASE status WHEN 'completed' THEN 'Voltooid' WHEN 'processing' THEN 'In behandeling' WHEN 'on-hold' THEN 'On-hold'
         WHEN 'cancelled' THEN 'Geannuleerd' WHEN 'pending' THEN 'In afwachting' WHEN 'failed' THEN 'Mislukt'
         WHEN 'refunded' THEN 'Terugbetaald' ELSE status END AS status_display,
       billing.first_name || ' ' || billing.last_name AS full_name, CAST({_ts('date_created')} AS DATE) AS created_date,
       [{{'name': x.name, 'quantity': x.quantity}} FOR x IN line_items] AS lines
FROM o ORDER BY id LIMIT 10
"""

SEARCH_SUBSCRIPTIONS_BY_EMAIL_SQL = f"""
WITH {_latest('shop_subscriptions', 's')}, {_latest('shop_orders', 'o')},
last AS (SELECT {_e('billing.email')} AS email, max({_ts('date_created')}) AS d FROM o GROUP BY 1)
SELECT s.id, s.status, s.billing.email AS billing_email, TRY_CAST(trim(s.total) AS DECIMAL(18,2)) AS total,
       last.d AS last_order_date
FROM s LEFT JOIN last ON last.email = {_e('s.billing.email')}
WHERE contains(lower(s.billing.email), 'example.net')
"""

SEARCH_SUBSCRIPTIONS_BY_NAME_SQL = f"""
WITH {_latest('shop_subscriptions', 's')}
SELECT id, billing.first_name AS billing_first_name, billing.last_name AS billing_last_name, status FROM s
WHERE coalesce(contains(lower(billing.first_name), 'de vries') OR contains(lower(billing.last_name), 'de vries')
               OR (contains(lower(billing.first_name), 'de') AND contains(lower(billing.last_name), 'vries')), false)
"""

ORDER_OVERVIEW_SQL = f"""
WITH {_latest('shop_subscriptions', 's')}, {_latest('shop_orders', 'o')},
picked AS (SELECT * FROM o ORDER BY id LIMIT 10),
subs AS (SELECT {_e('billing.email')} AS email, list_sort(list(DISTINCT id)) AS ids FROM s
         WHERE {_e('billing.email')} IS NOT NULL GROUP BY 1)
SELECT p.id AS order_id, p.status, {_e('p.billing.email')} AS billing_email,
       TRY_CAST(trim(p.total) AS DECIMAL(18,2)) AS total, coalesce(subs.ids, []) AS subscription_ids,
       CAST(NULL AS DECIMAL(18,2)) AS margin
FROM picked p LEFT JOIN subs ON subs.email = {_e('p.billing.email')}
"""

RECONCILE_ORDER_COPIES_SQL = f"""
WITH {_latest('shop_orders', 'o')},
serving AS (SELECT {_ts('date_created')} AS d FROM o ORDER BY d DESC NULLS LAST, id DESC LIMIT 100000)
SELECT 'full' AS copy, count(*) AS rows, min({_ts('date_created')}) AS earliest, max({_ts('date_created')}) AS latest
FROM o
UNION ALL
SELECT 'serving', count(*), min(d), max(d) FROM serving
"""

SERVING_SYNC_SQL = f"""
SELECT 'subscriptions' AS table_name, (SELECT count(*) FROM ({SERVING_SUBSCRIPTIONS_SQL})) AS rows
UNION ALL SELECT 'orders', (SELECT count(*) FROM ({SERVING_ORDERS_SQL}))
UNION ALL SELECT 'products', (SELECT count(DISTINCT id) FROM shop_products)
"""
