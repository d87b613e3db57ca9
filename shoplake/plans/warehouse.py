"""Warehouse refresh jobs: nine normalised tables, stock and the CSV customer load.

Customers, products and subscriptions are written as new snapshots swapped in by pointer
(see ``shoplake.sources.sinks``). Stock and the three order tables are parted by day and
month, and a refresh rewrites the parts it changes (see ``shoplake.sources.parts``). Rejected
rows are quarantined with a reason. Without a ``target`` folder the tables go to a fresh
folder under the session's checkpoint root. Each job returns the rows it wrote.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import warehouse as wh
from shoplake.session import scratch_path
from shoplake.sources.landing import check_columns
from shoplake.sources.parts import Change, replace_parts
from shoplake.sources.sinks import add_rows, append_table, read_current, read_written, replace_table, upsert
from shoplake.sources.tables import read_documents, read_table
from shoplake.plans.sql_parts import clean as _c, email as _e, latest as _latest, money as _m, ts as _ts

AS_OF = "2025-01-01 00:00:00"
STOCK_DAY = "2024-12-31"
CUSTOMER_COLUMNS = ["CustomerID", "Email", "FirstName", "LastName", "Phone", "Company", "DateRegistered"]


def _target(spark: SparkSession, target: str | None, name: str) -> str:
    return target or scratch_path(spark, name)


def _publish(accepted: DataFrame, rejected: DataFrame | None, folder: str, table: str,
             keep_when_empty: bool = True, partition_by: list[str] | None = None) -> DataFrame:
    if rejected is not None:
        append_table(rejected.withColumn("quarantined_at", F.current_timestamp()), f"{folder}/_quarantine/{table}")
    return replace_table(accepted, f"{folder}/{table}", keep_when_empty, partition_by)


def refresh_customers(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Full refresh of Customers from current customer documents; rejects are quarantined."""
    ok, bad = wh.refresh_customers(read_documents(spark, base, "shop_customers"))
    return _publish(ok, bad, _target(spark, target, "warehouse"), "Customers")


def refresh_products(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Full refresh of Products from the catalogue documents; products without a name are quarantined."""
    ok, bad = wh.refresh_products(read_table(spark, base, "shop_products"))
    return _publish(ok, bad, _target(spark, target, "warehouse"), "Products")


def _refreshed_orders(spark, base, as_of, days):
    """(accepted, rejected) orders of the window, from one pass over the landed versions.

    The candidates of a lookback window are a small slice of the history, so
    they are checkpointed once and both halves read from there.
    """
    docs = wh.recent_order_candidates(read_table(spark, base, "shop_orders"), as_of, days)
    return wh.recent_orders(docs.checkpoint(eager=True), as_of, days)


def order_tables(orders: DataFrame) -> dict[str, Change]:
    """Changes of the three order tables by which these orders replace their old versions.

    Orders also keep when their document was fetched.
    """
    docs = wh.order_month(orders)
    ids = docs.select(F.col("id").alias("OrderID"))
    rows = {"Orders": wh.order_rows(docs, F.col("fetched_at").alias("FetchedAt"), "OrderMonth"), "OrderItems": wh.order_item_rows(docs, "OrderMonth"),
            "OrderShipping": wh.order_shipping_rows(docs, "OrderMonth")}
    return {name: Change(table, "OrderMonth", ids, "OrderID") for name, table in rows.items()}


def _refresh_order_table(spark: SparkSession, folder: str, table: str, orders: DataFrame) -> DataFrame:
    change = order_tables(orders)[table]
    replace_parts(spark, folder, {table: change})
    return change.rows.drop("OrderMonth", "FetchedAt")


def refresh_orders(spark: SparkSession, base: str, as_of: str = AS_OF, days: int = 30,
                   target: str | None = None, refreshed: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Replace the Orders rows of every order created in the lookback window.

    ``refreshed`` lets a caller share one (accepted, rejected) split of the
    current documents between the three order tables.
    """
    folder = _target(spark, target, "warehouse")
    ok, bad = refreshed or _refreshed_orders(spark, base, as_of, days)
    append_table(bad.select("id", "reason").withColumn("quarantined_at", F.current_timestamp()),
                 f"{folder}/_quarantine/Orders")
    return _refresh_order_table(spark, folder, "Orders", ok)


def refresh_order_items(spark: SparkSession, base: str, as_of: str = AS_OF, days: int = 30,
                        target: str | None = None, refreshed: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Replace all OrderItems of every refreshed order, also when it now has none."""
    ok, _ = refreshed or _refreshed_orders(spark, base, as_of, days)
    return _refresh_order_table(spark, _target(spark, target, "warehouse"), "OrderItems", ok)


def refresh_order_shipping(spark: SparkSession, base: str, as_of: str = AS_OF, days: int = 30,
                           target: str | None = None,
                           refreshed: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Replace all OrderShipping rows of every refreshed order."""
    ok, _ = refreshed or _refreshed_orders(spark, base, as_of, days)
    return _refresh_order_table(spark, _target(spark, target, "warehouse"), "OrderShipping", ok)


def _subs(spark: SparkSession, base: str, docs: DataFrame | None) -> DataFrame:
    return docs if docs is not None else read_documents(spark, base, "shop_subscriptions")


def refresh_subscriptions(spark: SparkSession, base: str, target: str | None = None,
                          docs: DataFrame | None = None) -> DataFrame:
    """Full refresh of Subscriptions from current subscription documents."""
    rows = wh.subscription_rows(_subs(spark, base, docs))
    return _publish(rows, None, _target(spark, target, "warehouse"), "Subscriptions")


def refresh_subscription_items(spark: SparkSession, base: str, target: str | None = None,
                               docs: DataFrame | None = None) -> DataFrame:
    """Full refresh of SubscriptionItems: one row per line of every current subscription."""
    rows = wh.subscription_item_rows(_subs(spark, base, docs))
    return _publish(rows, None, _target(spark, target, "warehouse"), "SubscriptionItems")


def refresh_subscription_shipping(spark: SparkSession, base: str, target: str | None = None,
                                  docs: DataFrame | None = None) -> DataFrame:
    """Full refresh of SubscriptionShipping: one row per shipping line."""
    rows = wh.subscription_shipping_rows(_subs(spark, base, docs))
    return _publish(rows, None, _target(spark, target, "warehouse"), "SubscriptionShipping")


def load_stock_day(spark: SparkSession, base: str, day: str = STOCK_DAY, names: DataFrame | None = None,
                   target: str | None = None) -> DataFrame:
    """Replace one day of the date-partitioned Stock table; no rows, no change."""
    folder = _target(spark, target, "warehouse")
    rows, bad = wh.stock_day(read_table(spark, base, "stock_feed"), day, names or wh.stock_names(spark))
    append_table(bad.select("Warehouse", "Sku", "stock_date", "reason").withColumn(
        "quarantined_at", F.current_timestamp()), f"{folder}/_quarantine/Stock")
    rows = rows.checkpoint(eager=True)
    if not rows.isEmpty():
        replace_parts(spark, folder, {"Stock": Change(rows, "StockDate")})
    return rows


def stock_by_day(spark: SparkSession, base: str, lo: str = STOCK_DAY, hi: str = STOCK_DAY, names: DataFrame | None = None,
                 target: str | None = None) -> DataFrame:
    """Stamp the current snapshot on every date of [lo, hi] in the Stock table."""
    rows = wh.stock_by_day(read_table(spark, base, "stock_feed"), lo, hi, names or wh.stock_names(spark))
    replace_parts(spark, _target(spark, target, "warehouse"), {"Stock": Change(rows, "StockDate")})
    return rows.select("StockDate", "Warehouse", "ProductSKU", "StockAll", "StockAvailable")


def latest_stock_per_sku(spark: SparkSession, base: str) -> DataFrame:
    """Newest stock per warehouse and SKU."""
    return wh.latest_stock(read_table(spark, base, "stock_feed"))


def stock_daily_changes(spark: SparkSession, base: str) -> DataFrame:
    """Day-over-day change of stock per warehouse and SKU, for the stock dashboards."""
    return wh.stock_daily_changes(read_table(spark, base, "stock_feed"))


def load_customer_export(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Clean the customer CSV export rows; quarantine bad lines, append the rest to Customers."""
    export = read_table(spark, base, "customer_export")
    check_columns(export, [*wh.EXPORT_COLUMNS, "export_file", "line_no"])
    ok, bad = wh.load_customer_export(export)
    folder = _target(spark, target, "warehouse")
    append_table(bad.withColumn("quarantined_at", F.current_timestamp()), f"{folder}/_quarantine/CustomerExport")
    add_rows(ok.select(*CUSTOMER_COLUMNS), f"{folder}/Customers")
    return ok


def upsert_customers_by_email(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Customer rows keyed by email, merged into Customers; returns the merged rows without phone and company."""
    ok, bad = wh.customer_updates_by_email(read_documents(spark, base, "shop_customers"))
    folder = _target(spark, target, "warehouse")
    append_table(bad.select("CustomerID", "reason").withColumn("quarantined_at", F.current_timestamp()),
                 f"{folder}/_quarantine/Customers")
    _merge(spark, f"{folder}/Customers", ok.select(*CUSTOMER_COLUMNS), "Email")
    return ok.drop("Phone", "Company")


def upsert_subscriptions(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Subscription rows merged into Subscriptions by id; rows without a start date are quarantined."""
    ok, bad = wh.subscription_updates(read_documents(spark, base, "shop_subscriptions"))
    folder = _target(spark, target, "warehouse")
    append_table(bad.select("SubscriptionID", "reason").withColumn("quarantined_at", F.current_timestamp()),
                 f"{folder}/_quarantine/Subscriptions")
    _merge(spark, f"{folder}/Subscriptions", ok, "SubscriptionID")
    return ok.drop("BillingEmail")


def _merge(spark: SparkSession, table: str, rows: DataFrame, key: str) -> None:
    old = read_current(spark, table)
    replace_table(rows if old is None else upsert(old, rows, [key]), table)


def customers_from_orders(spark: SparkSession, base: str) -> DataFrame:
    """Fallback customers: the oldest order of every billing email."""
    return wh.customers_from_orders(read_documents(spark, base, "shop_orders"))


# Refresh steps in their fixed order: table name and job.
STEPS = [
    ("Customers", refresh_customers), ("Products", refresh_products), ("Orders", refresh_orders),
    ("OrderItems", refresh_order_items), ("OrderShipping", refresh_order_shipping),
    ("Subscriptions", refresh_subscriptions), ("SubscriptionItems", refresh_subscription_items),
    ("SubscriptionShipping", refresh_subscription_shipping), ("Stock", load_stock_day),
]


def warehouse_update_all(spark: SparkSession, base: str, skip: set[str] | None = None, orders_days_back: int = 30,
                         as_of: str = AS_OF, stock_day: str = STOCK_DAY, target: str | None = None,
                         run_id: str | None = None) -> DataFrame:
    """Run the nine refreshes in order, skipping named tables.

    One run record per finished step is appended to ``_runs``. A call with the
    arguments of a run that stopped half-way, skipped tables included, resumes that
    run; after a finished run it starts a new one and refreshes every table again. ``run_id`` names the
    run to resume. Returns (table_name, rows) per step.
    """
    folder = _target(spark, target, "warehouse")
    skip = set(skip or ())
    log_path = f"{folder}/_runs"
    done = {}
    prev = read_written(spark, log_path)
    wanted = {name for name, _ in STEPS if name not in skip}
    job = f"{as_of}|{stock_day}|{orders_days_back}|{','.join(sorted(wanted))}|"
    if prev is not None:
        last = prev.filter(F.col("run_id").startswith(job)).orderBy(F.col("finished_at").desc()).first()
        resumed = run_id or (last["run_id"] if last else None)
        done = {r["table_name"]: r["rows"] for r in prev.filter(F.col("run_id") == resumed).collect()}
        if run_id is None and wanted <= done.keys():
            done = {}
        elif done:
            run_id = resumed
    run_id = run_id or job + uuid.uuid4().hex
    pending = [name for name, _ in STEPS if name not in skip and name not in done]
    shared_orders = shared_subs = None
    if set(pending) & {"Orders", "OrderItems", "OrderShipping"}:
        # One scan and one window over the orders for the three order tables;
        # the refreshed set (the lookback window) is small, so it is written once.
        shared_orders = _refreshed_orders(spark, base, as_of, orders_days_back)
    if set(pending) & {"Subscriptions", "SubscriptionItems", "SubscriptionShipping"}:
        shared_subs = read_documents(spark, base, "shop_subscriptions").checkpoint(eager=True)
    for name, job in STEPS:
        if name not in pending:
            continue
        if name in ("Orders", "OrderItems", "OrderShipping"):
            rows = job(spark, base, as_of=as_of, days=orders_days_back, target=folder, refreshed=shared_orders)
        elif name in ("Subscriptions", "SubscriptionItems", "SubscriptionShipping"):
            rows = job(spark, base, target=folder, docs=shared_subs)
        elif name == "Stock":
            rows = job(spark, base, day=stock_day, target=folder)
        else:
            rows = job(spark, base, target=folder)
        n = rows.count()
        done[name] = n
        record = spark.createDataFrame(
            [(run_id, name, n, datetime.now(timezone.utc).replace(tzinfo=None))],
            "run_id string, table_name string, rows bigint, finished_at timestamp_ntz")
        append_table(record, log_path)
    result = [(name, done[name]) for name, _ in STEPS if name not in skip]
    return spark.createDataFrame(result, "table_name string, rows bigint")


# Reference SQL (DuckDB) for the jobs above, over the landed tables.
LATEST_STOCK_PER_SKU_SQL = """
SELECT Warehouse, Sku, CAST(stock_date AS DATE) AS stock_date, coalesce(Stock.StockAll, 0) AS StockAll,
       coalesce(Stock.StockAvailable, 0) AS StockAvailable, coalesce(Stock.StockReserved, 0) AS StockReserved
FROM stock_feed WHERE trim(Sku) <> ''
QUALIFY row_number() OVER (PARTITION BY Warehouse, Sku
                           ORDER BY TRY_CAST(stock_date AS DATE) DESC NULLS LAST, fetched_at DESC) = 1
"""

STOCK_BY_DAY_SQL = """
WITH snap AS (SELECT * FROM stock_feed WHERE trim(Sku) <> ''
              QUALIFY row_number() OVER (PARTITION BY Warehouse, Sku ORDER BY fetched_at DESC) = 1)
SELECT DATE '2024-12-31' AS StockDate, Warehouse, Sku AS ProductSKU, coalesce(Stock.StockAll, 0) AS StockAll,
       coalesce(Stock.StockAvailable, 0) AS StockAvailable
FROM snap
"""

CUSTOMERS_FROM_ORDERS_SQL = f"""
WITH {_latest('shop_orders', 'o')},
x AS (SELECT {_e('billing.email')} AS Email, nullif(customer_id, 0) AS CustomerID,
             nullif(trim(billing.first_name), '') AS FirstName, nullif(trim(billing.last_name), '') AS LastName,
             coalesce({_ts('date_created')}, {_ts('date_modified')}) AS DateRegistered, id AS OrderID
      FROM o)
SELECT * FROM x WHERE Email IS NOT NULL AND DateRegistered IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY Email ORDER BY DateRegistered, OrderID) = 1
"""

REFRESH_SUBSCRIPTION_SHIPPING_SQL = f"""
WITH {_latest('shop_subscriptions', 's')}, l AS (SELECT id, unnest(shipping_lines) AS sl FROM s)
SELECT sl.id AS SubscriptionShippingID, id AS SubscriptionID, sl.method_title AS ShippingMethodName,
       {_m('sl.total')} AS ShippingCost, {_m('sl.total_tax')} AS ShippingTax
FROM l
"""

REFRESH_ORDER_SHIPPING_SQL = f"""
WITH {_latest('shop_orders', 'o')},
r AS (SELECT * FROM o WHERE {_ts('date_created')} >= TIMESTAMP '2024-12-02'
                        AND {_ts('date_created')} < TIMESTAMP '2025-01-01' AND {_ts('date_modified')} IS NOT NULL),
l AS (SELECT id, unnest(shipping_lines) AS sl FROM r)
SELECT sl.id AS ShippingItemID, id AS OrderID,
       coalesce(nullif(trim(sl.method_title), ''), nullif(trim(sl.method_id), ''), 'shipping') AS ShippingMethod,
       {_m('sl.total')} AS ShippingCost, {_m('sl.total_tax')} AS ShippingTax
FROM l
"""

REFRESH_CUSTOMERS_SQL = f"""
WITH {_latest('shop_customers', 'c')},
x AS (SELECT id AS CustomerID, {_e('email')} AS Email, {_c('first_name')} AS FirstName,
             {_c('last_name')} AS LastName, {_c('billing.phone')} AS Phone, {_c('billing.company')} AS Company,
             {_ts('date_created')} AS DateRegistered, role FROM c)
SELECT CustomerID, Email, FirstName, LastName, Phone, Company, DateRegistered FROM x
WHERE role IN ('customer', 'subscriber') AND Email IS NOT NULL AND DateRegistered IS NOT NULL
"""

REFRESH_PRODUCTS_SQL = f"""
SELECT id AS ProductID, {_c('name')} AS Name, coalesce({_c('status')}, 'publish') AS Status,
       CAST(NULL AS BIGINT) AS ProductTypeTaxonomyID, {_c('sku')} AS SKU, {_m('regular_price')} AS RegularPrice,
       {_m('sale_price')} AS SalePrice, {_c('tax_class')} AS TaxClass, {_ts('date_created')} AS CreatedDate,
       {_ts('date_modified')} AS ModifiedDate, type AS ProductType
FROM shop_products WHERE {_c('name')} IS NOT NULL
"""

REFRESH_SUBSCRIPTIONS_SQL = f"""
WITH {_latest('shop_subscriptions', 's')}
SELECT id AS SubscriptionID, coalesce({_c('status')}, 'unknown') AS Status, nullif(customer_id, 0) AS CustomerID,
       {_c('billing.email')} AS BillingEmail, coalesce(TRY_CAST(trim(billing_interval) AS INTEGER), 0)
         AS BillingInterval,
       coalesce({_c('billing_period')}, 'month') AS BillingPeriod,
       coalesce({_ts('date_created_gmt')}, {_ts('start_date_gmt')}) AS StartDate,
       {_ts('next_payment_date_gmt')} AS NextPaymentDate, {_ts('end_date_gmt')} AS EndDate
FROM s
"""

REFRESH_SUBSCRIPTION_ITEMS_SQL = f"""
WITH {_latest('shop_subscriptions', 's')}, l AS (SELECT id, unnest(line_items) AS li FROM s)
SELECT li.id AS SubscriptionItemID, id AS SubscriptionID, 'line_item' AS SubscriptionItemType,
       li.name AS SubscriptionItemName, nullif(li.product_id, 0) AS ProductID, nullif(li.variation_id, 0)
         AS VariationID, li.sku AS ProductSKU,
       CASE WHEN coalesce(li.quantity, 0) = 0 THEN 1 ELSE li.quantity END AS Quantity,
       {_m('li.subtotal')} AS LineSubtotal, {_m('li.subtotal_tax')} AS LineSubtotalTax,
       {_m('li.total')} AS LineTotal, {_m('li.total_tax')} AS LineTotalTax,
       CASE WHEN trim(li.tax_class) = '' THEN NULL ELSE li.tax_class END AS TaxClass, li.taxes AS LineTaxData
FROM l
"""

REFRESH_ORDER_ITEMS_SQL = f"""
WITH {_latest('shop_orders', 'o')},
r AS (SELECT * FROM o WHERE {_ts('date_created')} >= TIMESTAMP '2024-12-02'
                        AND {_ts('date_created')} < TIMESTAMP '2025-01-01' AND {_ts('date_modified')} IS NOT NULL),
l AS (SELECT id, unnest(line_items) AS li FROM r)
SELECT li.id AS OrderItemID, id AS OrderID, 'line_item' AS OrderItemType,
       coalesce(trim(li.name, ' \t\n\r'), '') AS OrderItemName,
       nullif(li.product_id, 0) AS ProductID, nullif(li.variation_id, 0) AS VariationID, {_c('li.sku')} AS SKU,
       CASE WHEN coalesce(li.quantity, 0) = 0 THEN 1 ELSE li.quantity END AS Quantity,
       {_m('li.subtotal')} AS LineSubtotal, {_m('li.subtotal_tax')} AS LineSubtotalTax,
       {_m('li.total')} AS LineTotal, {_m('li.total_tax')} AS LineTotalTax, CAST(NULL AS VARCHAR) AS TaxClass
FROM l
"""

UPSERT_SUBSCRIPTIONS_SQL = f"""
WITH {_latest('shop_subscriptions', 's')},
x AS (SELECT id AS SubscriptionID, coalesce(status, 'unknown') AS Status, customer_id AS CustomerID,
             coalesce(TRY_CAST(trim(billing_interval) AS INTEGER), 0) AS BillingInterval,
             CASE WHEN trim(coalesce(billing_period, '')) = '' THEN 'month' ELSE billing_period END AS BillingPeriod,
             coalesce({_ts('date_created_gmt')}, {_ts('start_date_gmt')}, {_ts('date_created')}) AS StartDate,
             coalesce({_ts('next_payment_date_gmt')}, {_ts('next_payment_date')}) AS NextPaymentDate,
             {_ts('end_date_gmt')} AS EndDate FROM s)
SELECT * FROM x WHERE StartDate IS NOT NULL
"""

UPSERT_CUSTOMERS_BY_EMAIL_SQL = f"""
WITH {_latest('shop_customers', 'c')},
x AS (SELECT {_e('email')} AS Email, id AS CustomerID,
             coalesce(CASE WHEN trim(first_name) = '' THEN NULL ELSE first_name END,
                      CASE WHEN trim(billing.first_name) = '' THEN NULL ELSE billing.first_name END) AS FirstName,
             coalesce(CASE WHEN trim(last_name) = '' THEN NULL ELSE last_name END,
                      CASE WHEN trim(billing.last_name) = '' THEN NULL ELSE billing.last_name END) AS LastName,
             coalesce({_ts('date_created')}, {_ts('date_modified')}, {_ts('last_order_date')},
                      {_ts('date_last_active')}) AS DateRegistered, fetched_at FROM c)
SELECT Email, CustomerID, FirstName, LastName, DateRegistered FROM x
WHERE Email IS NOT NULL AND DateRegistered IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY Email ORDER BY fetched_at DESC, CustomerID DESC) = 1
"""

LOAD_STOCK_DAY_SQL = """
WITH d AS (SELECT * FROM stock_feed WHERE TRY_CAST(stock_date AS DATE) = DATE '2024-12-31' AND trim(Sku) <> ''
           QUALIFY row_number() OVER (PARTITION BY Warehouse, Sku ORDER BY fetched_at DESC) = 1),
names AS (SELECT * FROM (VALUES ('8719326399355', 'Citroen'), ('8719326399362', 'Bloem'),
                                ('8719326399379', 'Gember'), ('8719326399386', 'Kombucha'),
                                ('8719326399393', 'Waterkefir'), ('8719327215111', 'Starter Box'),
                                ('8719327215128', 'Frisdrank Mix'), ('8719327215135', 'Mix Originals'),
                                ('8719327215180', 'Probiotica')) AS t(barcode, name))
SELECT DATE '2024-12-31' AS StockDate, Warehouse, Sku AS ProductSKU, Description AS ProductName,
       names.name AS StandardisedProduct, ProductId AS ProductID,
       coalesce(Stock.StockAll, 0) AS StockAll, coalesce(Stock.StockAvailable, 0) AS StockAvailable,
       coalesce(Stock.StockReserved, 0) AS StockReserved, coalesce(Stock.StockInTransit, 0) AS StockInTransit,
       coalesce(Stock.StockBlocked, 0) AS StockBlocked, coalesce(Stock.StockQuarantaine, 0) AS StockQuarantaine,
       coalesce(Stock.StockPicking, 0) AS StockPicking, coalesce(Stock.StockOpen, 0) AS StockOpen,
       coalesce(Stock.StockInWarehouse, 0) AS StockInWarehouse,
       coalesce(Stock.StockInboundForecasted, 0) AS StockInboundForecasted,
       coalesce(Stock.StockInboundHistory, 0) AS StockInboundHistory,
       coalesce(Stock.StockWholeSaler, 0) AS StockWholeSaler
FROM d LEFT JOIN names ON names.barcode = d.Sku
"""

def _export_cell(col: str) -> str:
    """A CSV cell trimmed, with blank, NULL and None (any case) read as NULL."""
    return (f"CASE WHEN lower(trim({col}, ' \t\n\r')) IN ('', 'null', 'none') THEN NULL "
            f"ELSE trim({col}, ' \t\n\r') END")


LOAD_CUSTOMER_EXPORT_SQL = rf"""
WITH w AS (SELECT export_file, line_no, {_export_cell('CustomerID')} AS CustomerID, {_export_cell('Email')} AS Email,
                  {_export_cell('FirstName')} AS FirstName, {_export_cell('LastName')} AS LastName,
                  regexp_replace({_export_cell('Phone')}, '^00', '+') AS ph, {_export_cell('Company')} AS Company,
                  {_export_cell('DateRegistered')} AS d
           FROM customer_export),
r AS (SELECT export_file, line_no, nullif(TRY_CAST(CustomerID AS BIGINT), 0) AS CustomerID, lower(Email) AS Email,
             FirstName, LastName,
             CASE WHEN regexp_replace(ph, '[^0-9]', '', 'g') = '' THEN NULL
                  ELSE (CASE WHEN starts_with(ph, '+') THEN '+' ELSE '' END) || regexp_replace(ph, '[^0-9]', '', 'g')
             END AS Phone,
             Company,
             CASE WHEN regexp_matches(d, '^\d{{4}}-\d{{2}}-\d{{2}}[T ]\d{{2}}:\d{{2}}:\d{{2}}(\.\d+)?(Z|[+-]\d{{2}}:?\d{{2}})?$')
                  THEN try_strptime(substr(d, 1, 10) || ' ' || substr(d, 12, 8), '%Y-%m-%d %H:%M:%S')
                  WHEN regexp_matches(d, '^\d{{1,10}}$')
                  THEN TIMESTAMP '1970-01-01' + to_seconds(CAST(d AS BIGINT)) END AS DateRegistered
      FROM w)
SELECT * FROM r WHERE Email IS NOT NULL AND DateRegistered IS NOT NULL
"""

REFRESH_ORDERS_SQL = f"""
WITH {_latest('shop_orders', 'o')}
SELECT id AS OrderID, {_ts('date_created')} AS OrderDate, {_ts('date_modified')} AS OrderModified,
       coalesce({_c('status')}, 'unknown') AS OrderStatus, nullif(customer_id, 0) AS CustomerID,
       {_c('order_key')} AS OrderKey, {_c('number')} AS OrderNumber, coalesce({_c('currency')}, 'EUR') AS Currency,
       {_c('payment_method')} AS PaymentMethod, {_m('total')} AS OrderTotal, {_m('total_tax')} AS OrderTax,
       {_m('shipping_total')} AS OrderShipping, {_m('shipping_tax')} AS OrderShippingTax,
       {_ts('date_completed')} AS DateCompleted, {_ts('date_paid')} AS DatePaid,
       {_c('billing.first_name')} AS BillingFirstName, {_c('billing.last_name')} AS BillingLastName,
       {_c('billing.email')} AS BillingEmail, {_c('billing.phone')} AS BillingPhone,
       {_c('billing.company')} AS BillingCompany, {_c('billing.address_1')} AS BillingAddress1,
       {_c('billing.address_2')} AS BillingAddress2, {_c('billing.city')} AS BillingCity,
       {_c('billing.postcode')} AS BillingPostcode, {_c('billing.country')} AS BillingCountry,
       {_c('shipping.first_name')} AS ShippingFirstName, {_c('shipping.last_name')} AS ShippingLastName,
       {_c('shipping.company')} AS ShippingCompany, {_c('shipping.address_1')} AS ShippingAddress1,
       {_c('shipping.address_2')} AS ShippingAddress2, {_c('shipping.city')} AS ShippingCity,
       {_c('shipping.postcode')} AS ShippingPostcode, {_c('shipping.country')} AS ShippingCountry,
       {_c('created_via')} AS CreatedVia
FROM o
WHERE {_ts('date_created')} >= TIMESTAMP '2024-12-02' AND {_ts('date_created')} < TIMESTAMP '2025-01-01'
  AND {_ts('date_modified')} IS NOT NULL
"""

WAREHOUSE_UPDATE_ALL_SQL = f"""
SELECT 'Customers' AS table_name, (SELECT count(*) FROM ({REFRESH_CUSTOMERS_SQL})) AS rows
UNION ALL SELECT 'Products', (SELECT count(*) FROM ({REFRESH_PRODUCTS_SQL}))
UNION ALL SELECT 'Orders', (SELECT count(*) FROM ({REFRESH_ORDERS_SQL}))
UNION ALL SELECT 'OrderItems', (SELECT count(*) FROM ({REFRESH_ORDER_ITEMS_SQL}))
UNION ALL SELECT 'OrderShipping', (SELECT count(*) FROM ({REFRESH_ORDER_SHIPPING_SQL}))
UNION ALL SELECT 'Subscriptions', (SELECT count(*) FROM ({REFRESH_SUBSCRIPTIONS_SQL}))
UNION ALL SELECT 'SubscriptionItems', (SELECT count(*) FROM ({REFRESH_SUBSCRIPTION_ITEMS_SQL}))
UNION ALL SELECT 'SubscriptionShipping', (SELECT count(*) FROM ({REFRESH_SUBSCRIPTION_SHIPPING_SQL}))
UNION ALL SELECT 'Stock', (SELECT count(*) FROM ({LOAD_STOCK_DAY_SQL}))
"""

STOCK_DAILY_CHANGES_SQL = r"""
WITH d AS (SELECT Warehouse, Sku, TRY_CAST(stock_date AS DATE) AS StockDate,
                  coalesce(Stock.StockAll, 0) AS StockAll, coalesce(Stock.StockAvailable, 0) AS StockAvailable
           FROM stock_feed
           WHERE trim(Sku) <> '' AND regexp_matches(trim(stock_date), '^\d{4}-\d{2}-\d{2}$')
             AND TRY_CAST(stock_date AS DATE) IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY Warehouse, Sku, TRY_CAST(stock_date AS DATE)
                                      ORDER BY fetched_at DESC) = 1)
SELECT Warehouse, Sku, StockDate, StockAll, StockAvailable,
       lag(StockDate) OVER w AS PreviousDate, lag(StockAll) OVER w AS PreviousStockAll,
       StockAll - lag(StockAll) OVER w AS ChangeAll, StockAvailable - lag(StockAvailable) OVER w AS ChangeAvailable
FROM d WINDOW w AS (PARTITION BY Warehouse, Sku ORDER BY StockDate)
"""
