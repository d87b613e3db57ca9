"""Normalised warehouse tables from shop documents, CSV exports and stock feeds.

Each refresh returns ``(accepted, rejected)`` where rejected rows carry a
``reason``, so accepted plus rejected always equals the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions import (blank_to_null, clean_email, clean_phone, clean_text, is_blank, parse_day,
                                parse_iso_or_epoch, parse_shop_datetime, strip, to_id, to_int, to_money)
from shoplake.sources.tables import broadcast_if_small, latest_by, latest_where

# Barcode to standard product name for stock rows.
STOCK_NAMES = {
    "8719326399355": "Citroen", "8719326399362": "Bloem", "8719326399379": "Gember",
    "8719326399386": "Kombucha", "8719326399393": "Waterkefir", "8719327215111": "Starter Box",
    "8719327215128": "Frisdrank Mix", "8719327215135": "Mix Originals", "8719327215180": "Probiotica",
}
STOCK_COUNTERS = ["StockAll", "StockAvailable", "StockReserved", "StockInTransit", "StockBlocked",
                  "StockQuarantaine", "StockPicking", "StockOpen", "StockInWarehouse", "StockInboundForecasted",
                  "StockInboundHistory", "StockWholeSaler"]


def split_rejects(df: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    """Rows with a null ``reason`` are accepted; the others are kept with it."""
    tagged = df.withColumn("reason", reason)
    return tagged.filter(F.col("reason").isNull()).drop("reason"), tagged.filter(F.col("reason").isNotNull())


def refresh_customers(customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Customers table from current customer documents; customers before subscribers."""
    rows = customers.select(
        F.col("id").alias("CustomerID"), clean_email("email").alias("Email"),
        clean_text("first_name").alias("FirstName"), clean_text("last_name").alias("LastName"),
        clean_text("billing.phone").alias("Phone"), clean_text("billing.company").alias("Company"),
        parse_shop_datetime("date_created").alias("DateRegistered"), "role")
    reason = (F.when(~F.col("role").isin("customer", "subscriber"), "role")
               .when(F.col("Email").isNull(), "no_email").when(F.col("DateRegistered").isNull(), "no_date"))
    ok, bad = split_rejects(rows, reason)
    ok = latest_by(ok, "CustomerID", [F.when(F.col("role") == "customer", 0).otherwise(1)]).drop("role")
    return ok, bad


def refresh_products(products: DataFrame) -> tuple[DataFrame, DataFrame]:
    rows = products.select(
        F.col("id").alias("ProductID"), clean_text("name").alias("Name"),
        clean_text("status", default="publish").alias("Status"),
        F.lit(None).cast("bigint").alias("ProductTypeTaxonomyID"), clean_text("sku").alias("SKU"),
        to_money("regular_price").alias("RegularPrice"), to_money("sale_price").alias("SalePrice"),
        clean_text("tax_class").alias("TaxClass"), parse_shop_datetime("date_created").alias("CreatedDate"),
        parse_shop_datetime("date_modified").alias("ModifiedDate"), F.col("type").alias("ProductType"))
    return split_rejects(rows, F.when(F.col("Name").isNull(), "no_name"))


def lookback(col: Column, as_of: str, days: int) -> Column:
    end = F.lit(as_of).cast("timestamp_ntz")
    return (col >= F.timestamp_add("DAY", F.lit(-days), end)) & (col < end)


def recent_orders(orders: DataFrame, as_of: str, days: int = 30) -> tuple[DataFrame, DataFrame]:
    """Orders created in [as_of - days, as_of); those without a parsable
    created or modified date are rejected.

    ``orders`` are current document versions.
    """
    created, modified = parse_shop_datetime("date_created"), parse_shop_datetime("date_modified")
    cand = orders.filter(created.isNull() | lookback(created, as_of, days))
    return split_rejects(cand, F.when(created.isNull(), "bad_created").when(modified.isNull(), "bad_modified"))


_ADDRESS = [("FirstName", "first_name"), ("LastName", "last_name")]


def recent_order_candidates(docs: DataFrame, as_of: str, days: int = 30) -> DataFrame:
    """Current versions of orders that may fall in the window, from all landed versions."""
    created = parse_shop_datetime("date_created")
    return latest_where(docs, created.isNull() | lookback(created, as_of, days))


def order_month(orders: DataFrame) -> DataFrame:
    """The documents with ``OrderMonth``, the month that parts the three order tables; 1970-01-01 without a date."""
    month = F.trunc(parse_shop_datetime("date_created"), "month")
    return orders.withColumn("OrderMonth", F.coalesce(month, F.lit("1970-01-01").cast("date")))


def order_rows(orders: DataFrame, *more: Column | str) -> DataFrame:
    """The 34-column Orders layout, and ``more`` columns of the documents."""
    b, s = "billing", "shipping"
    t = clean_text
    return orders.select(
        F.col("id").alias("OrderID"), parse_shop_datetime("date_created").alias("OrderDate"),
        parse_shop_datetime("date_modified").alias("OrderModified"),
        t("status", default="unknown").alias("OrderStatus"), to_id("customer_id").alias("CustomerID"),
        t("order_key").alias("OrderKey"), t("number").alias("OrderNumber"),
        t("currency", default="EUR").alias("Currency"), t("payment_method").alias("PaymentMethod"),
        to_money("total").alias("OrderTotal"), to_money("total_tax").alias("OrderTax"),
        to_money("shipping_total").alias("OrderShipping"), to_money("shipping_tax").alias("OrderShippingTax"),
        parse_shop_datetime("date_completed").alias("DateCompleted"),
        parse_shop_datetime("date_paid").alias("DatePaid"),
        t(f"{b}.first_name").alias("BillingFirstName"), t(f"{b}.last_name").alias("BillingLastName"),
        t(f"{b}.email").alias("BillingEmail"), t(f"{b}.phone").alias("BillingPhone"),
        t(f"{b}.company").alias("BillingCompany"), t(f"{b}.address_1").alias("BillingAddress1"),
        t(f"{b}.address_2").alias("BillingAddress2"), t(f"{b}.city").alias("BillingCity"),
        t(f"{b}.postcode").alias("BillingPostcode"), t(f"{b}.country").alias("BillingCountry"),
        t(f"{s}.first_name").alias("ShippingFirstName"), t(f"{s}.last_name").alias("ShippingLastName"),
        t(f"{s}.company").alias("ShippingCompany"), t(f"{s}.address_1").alias("ShippingAddress1"),
        t(f"{s}.address_2").alias("ShippingAddress2"), t(f"{s}.city").alias("ShippingCity"),
        t(f"{s}.postcode").alias("ShippingPostcode"), t(f"{s}.country").alias("ShippingCountry"),
        t("created_via").alias("CreatedVia"), *more)


def order_item_rows(orders: DataFrame, *more: str) -> DataFrame:
    li = orders.select(F.col("id").alias("OrderID"), F.explode("line_items").alias("li"), *more)
    q = F.col("li.quantity")
    return li.select(
        F.col("li.id").alias("OrderItemID"), "OrderID", F.lit("line_item").alias("OrderItemType"),
        F.coalesce(strip("li.name"), F.lit("")).alias("OrderItemName"), to_id("li.product_id").alias("ProductID"),
        to_id("li.variation_id").alias("VariationID"), clean_text("li.sku").alias("SKU"),
        F.when(F.coalesce(q, F.lit(0)) == 0, F.lit(1)).otherwise(q).cast("int").alias("Quantity"),
        to_money("li.subtotal").alias("LineSubtotal"), to_money("li.subtotal_tax").alias("LineSubtotalTax"),
        to_money("li.total").alias("LineTotal"), to_money("li.total_tax").alias("LineTotalTax"),
        F.lit(None).cast("string").alias("TaxClass"), *more)


def order_shipping_rows(orders: DataFrame, *more: str) -> DataFrame:
    sl = orders.select(F.col("id").alias("OrderID"), F.explode("shipping_lines").alias("sl"), *more)
    return sl.select(
        F.col("sl.id").alias("ShippingItemID"), "OrderID",
        F.coalesce(clean_text("sl.method_title"), clean_text("sl.method_id"), F.lit("shipping"))
        .alias("ShippingMethod"),
        to_money("sl.total").alias("ShippingCost"), to_money("sl.total_tax").alias("ShippingTax"), *more)


def subscription_rows(subs: DataFrame) -> DataFrame:
    return subs.select(
        F.col("id").alias("SubscriptionID"), clean_text("status", default="unknown").alias("Status"),
        to_id("customer_id").alias("CustomerID"), clean_text("billing.email").alias("BillingEmail"),
        F.coalesce(to_int("billing_interval"), F.lit(0)).alias("BillingInterval"),
        clean_text("billing_period", default="month").alias("BillingPeriod"),
        F.coalesce(parse_shop_datetime("date_created_gmt"), parse_shop_datetime("start_date_gmt"))
        .alias("StartDate"),
        parse_shop_datetime("next_payment_date_gmt").alias("NextPaymentDate"),
        parse_shop_datetime("end_date_gmt").alias("EndDate"))


def subscription_item_rows(subs: DataFrame, *more: str) -> DataFrame:
    li = subs.select(F.col("id").alias("SubscriptionID"), F.explode("line_items").alias("li"), *more)
    q = F.col("li.quantity")
    return li.select(
        F.col("li.id").alias("SubscriptionItemID"), "SubscriptionID",
        F.lit("line_item").alias("SubscriptionItemType"), F.col("li.name").alias("SubscriptionItemName"),
        to_id("li.product_id").alias("ProductID"), to_id("li.variation_id").alias("VariationID"),
        F.col("li.sku").alias("ProductSKU"),
        F.when(F.coalesce(q, F.lit(0)) == 0, F.lit(1)).otherwise(q).cast("int").alias("Quantity"),
        to_money("li.subtotal").alias("LineSubtotal"), to_money("li.subtotal_tax").alias("LineSubtotalTax"),
        to_money("li.total").alias("LineTotal"), to_money("li.total_tax").alias("LineTotalTax"),
        blank_to_null("li.tax_class").alias("TaxClass"), F.col("li.taxes").alias("LineTaxData"), *more)


def subscription_shipping_rows(subs: DataFrame) -> DataFrame:
    sl = subs.select(F.col("id").alias("SubscriptionID"), F.explode("shipping_lines").alias("sl"))
    return sl.select(F.col("sl.id").alias("SubscriptionShippingID"), "SubscriptionID",
                     F.col("sl.method_title").alias("ShippingMethodName"),
                     to_money("sl.total").alias("ShippingCost"), to_money("sl.total_tax").alias("ShippingTax"))


def stock_names(spark: SparkSession, names: dict[str, str] = STOCK_NAMES) -> DataFrame:
    return spark.createDataFrame(list(names.items()), "ProductSKU string, StandardisedProduct string")


def _counters(prefix: str = "Stock.") -> list[Column]:
    return [F.coalesce(F.col(f"{prefix}{c}"), F.lit(0)).cast("int").alias(c) for c in STOCK_COUNTERS]


def current_stock(stock: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per (warehouse, SKU) the newest fetch; blank SKUs are rejected."""
    ok, bad = split_rejects(stock, F.when(is_blank(F.col("Sku")), "blank_sku"))
    return latest_by(ok, ["Warehouse", "Sku"], [F.col("fetched_at").desc()]), bad


def stock_rows(current: DataFrame, date: Column, names: DataFrame) -> DataFrame:
    """The Stock layout, with the standard product name, for the given date or dates."""
    out = current.select(date.alias("StockDate"), "Warehouse", F.col("Sku").alias("ProductSKU"),
                         F.col("Description").alias("ProductName"), F.col("ProductId").alias("ProductID"), *_counters())
    out = out.join(broadcast_if_small(names, 100_000), "ProductSKU", "left")
    return out.select("StockDate", "Warehouse", "ProductSKU", "ProductName", "StandardisedProduct", "ProductID", *STOCK_COUNTERS)


def stock_day(stock: DataFrame, day: str, names: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One day of stock in the Stock layout."""
    ok, bad = current_stock(stock.filter(parse_day("stock_date") == F.lit(day).cast("date")))
    return stock_rows(ok, F.lit(day).cast("date"), names), bad


def stock_by_day(stock: DataFrame, lo: str, hi: str, names: DataFrame) -> DataFrame:
    """The current snapshot in the Stock layout, stamped on every date from ``lo`` to ``hi`` inclusive."""
    snap, _ = current_stock(stock)
    lo_d, hi_d = F.lit(lo).cast("date"), F.lit(hi).cast("date")
    days = F.when(lo_d <= hi_d, F.sequence(lo_d, hi_d)).otherwise(F.array().cast("array<date>"))
    return stock_rows(snap, F.explode(days), names)


def latest_stock(stock: DataFrame) -> DataFrame:
    rows = stock.filter(~is_blank(F.col("Sku"))).withColumn("stock_date", parse_day("stock_date"))
    top = latest_by(rows, ["Warehouse", "Sku"], [F.col("stock_date").desc_nulls_last(), F.col("fetched_at").desc()])
    return top.select("Warehouse", "Sku", "stock_date",
                      *[F.coalesce(F.col(f"Stock.{c}"), F.lit(0)).alias(c)
                        for c in ("StockAll", "StockAvailable", "StockReserved")])


# Alias names a generic stock feed may use, in order of preference.
FEED_ALIASES = {
    "ProductSKU": ["sku", "Sku", "SKU", "product_sku"],
    "ProductName": ["product_name", "name", "Description"],
    "ProductID": ["product_id", "ProductId"],
    "StockAll": ["stock_quantity", "quantity", "StockAll", "stock"],
    "StockReserved": ["reserved_quantity", "reserved", "StockReserved"],
    "StockAvailable": ["available_quantity", "available", "StockAvailable"],
    "Location": ["location_code", "location"],
    "Warehouse": ["warehouse_code", "warehouse", "Warehouse"],
}


def normalize_stock_feed(feed: DataFrame, day: str) -> tuple[DataFrame, DataFrame]:
    """Resolve alias columns of a generic stock feed into the Stock layout.

    The first alias present and non-blank wins; available falls back to the
    stock quantity only when it is null (an available 0 stays 0).
    """
    def pick(target: str, kind: str) -> Column:
        names = [a for a in FEED_ALIASES[target] if a in feed.columns]
        if kind == "text":
            vals = [clean_text(F.col(a).cast("string")) for a in names]
        else:
            vals = [strip(F.col(a).cast("string")).try_cast("bigint") for a in names]
        return F.coalesce(*vals, F.lit(None).cast("string" if kind == "text" else "bigint"))

    stock_all = F.coalesce(pick("StockAll", "int"), F.lit(0))
    rows = feed.select(
        F.lit(day).cast("date").alias("StockDate"), pick("Warehouse", "text").alias("Warehouse"),
        pick("ProductSKU", "text").alias("ProductSKU"), pick("ProductName", "text").alias("ProductName"),
        pick("ProductID", "int").alias("ProductID"), stock_all.cast("int").alias("StockAll"),
        F.coalesce(pick("StockReserved", "int"), F.lit(0)).cast("int").alias("StockReserved"),
        F.coalesce(pick("StockAvailable", "int"), stock_all).cast("int").alias("StockAvailable"),
        pick("Location", "text").alias("Location"))
    return split_rejects(rows, F.when(F.col("ProductSKU").isNull(), "blank_sku"))


EXPORT_COLUMNS = ["CustomerID", "Email", "FirstName", "LastName", "Phone", "Company", "DateRegistered"]


def load_customer_export(export: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean CSV export rows; rows without email or a readable date are rejected."""
    def t(c: str) -> Column:
        return clean_text(c, null_words=True)

    rows = export.select(
        "export_file", "line_no", to_id(t("CustomerID")).alias("CustomerID"), F.lower(t("Email")).alias("Email"),
        t("FirstName").alias("FirstName"), t("LastName").alias("LastName"), clean_phone("Phone").alias("Phone"),
        t("Company").alias("Company"), parse_iso_or_epoch(t("DateRegistered")).alias("DateRegistered"))
    return split_rejects(rows, F.when(F.col("Email").isNull(), "no_email")
                         .when(F.col("DateRegistered").isNull(), "bad_date"))


def customer_updates_by_email(customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Incremental customer rows keyed by email; names fall back to billing."""
    def name(own: str, billing: str) -> Column:
        return F.coalesce(blank_to_null(own), blank_to_null(billing))

    date = F.coalesce(*[parse_shop_datetime(c) for c in
                        ("date_created", "date_modified", "last_order_date", "date_last_active")])
    rows = customers.select(
        clean_email("email").alias("Email"), F.col("id").alias("CustomerID"),
        name("first_name", "billing.first_name").alias("FirstName"),
        name("last_name", "billing.last_name").alias("LastName"), clean_text("billing.phone").alias("Phone"),
        clean_text("billing.company").alias("Company"), date.alias("DateRegistered"), "fetched_at")
    ok, bad = split_rejects(rows, F.when(F.col("Email").isNull(), "no_email")
                            .when(F.col("DateRegistered").isNull(), "no_date"))
    ok = latest_by(ok, "Email", [F.col("fetched_at").desc(), F.col("CustomerID").desc()]).drop("fetched_at")
    return ok, bad


def subscription_updates(subs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Incremental subscription rows with non-GMT fallback dates."""
    start = F.coalesce(*[parse_shop_datetime(c) for c in ("date_created_gmt", "start_date_gmt", "date_created")])
    rows = subs.select(
        F.col("id").alias("SubscriptionID"), F.coalesce("status", F.lit("unknown")).alias("Status"),
        F.col("customer_id").alias("CustomerID"), clean_text("billing.email").alias("BillingEmail"),
        F.coalesce(to_int("billing_interval"), F.lit(0)).alias("BillingInterval"),
        F.coalesce(blank_to_null("billing_period"), F.lit("month")).alias("BillingPeriod"),
        start.alias("StartDate"),
        F.coalesce(parse_shop_datetime("next_payment_date_gmt"), parse_shop_datetime("next_payment_date"))
        .alias("NextPaymentDate"),
        parse_shop_datetime("end_date_gmt").alias("EndDate"))
    return split_rejects(rows, F.when(F.col("StartDate").isNull(), "no_start"))


def customers_from_orders(orders: DataFrame) -> DataFrame:
    """Fallback customers: the oldest order of each normalised billing email.

    ``min`` over a struct aggregates partially before the shuffle, so an email
    with very many orders costs one row per task.
    """
    date = F.coalesce(parse_shop_datetime("date_created"), parse_shop_datetime("date_modified"))
    rows = orders.select(clean_email("billing.email").alias("Email"), date.alias("d"), F.col("id"),
                         to_id("customer_id").alias("CustomerID"), clean_text("billing.first_name").alias("fn"),
                         clean_text("billing.last_name").alias("ln")).filter(
        F.col("Email").isNotNull() & F.col("d").isNotNull())
    first = rows.groupBy("Email").agg(F.min(F.struct("d", "id", "CustomerID", "fn", "ln")).alias("o"))
    return first.select("Email", F.col("o.CustomerID").alias("CustomerID"), F.col("o.fn").alias("FirstName"),
                        F.col("o.ln").alias("LastName"), F.col("o.d").alias("DateRegistered"),
                        F.col("o.id").alias("OrderID"))


def order_update_rows(orders: DataFrame) -> DataFrame:
    """Orders rows as the incremental update writes them: status and email as given; with ``fetched_at``."""
    rows = order_rows(orders, F.coalesce("status", F.lit("unknown")).alias("_status"), F.col("billing.email").alias("_email"), "fetched_at")
    return rows.withColumns({"OrderStatus": F.col("_status"), "BillingEmail": F.col("_email")}).drop("_status", "_email")


def recent_order_updates(docs: DataFrame, as_of: str, days: int = 30) -> DataFrame:
    """Updates: created AND modified in [as_of - days, as_of); the latest fetch per id wins."""
    rows = order_update_rows(docs)
    rows = rows.filter(lookback(F.col("OrderDate"), as_of, days) & lookback(F.col("OrderModified"), as_of, days))
    return latest_by(rows, "OrderID", [F.col("fetched_at").desc()]).drop("fetched_at")


def subscription_item_updates(subs: DataFrame) -> DataFrame:
    """SubscriptionItems rows as the incremental refresh writes them.

    Product id 0 is kept, a missing quantity is 1 while 0 stays, a blank line
    total is null.
    """
    li = subs.select("id", F.explode("line_items").alias("li"))
    one = li.select("id", F.array("li").alias("line_items"), F.col("li.product_id").alias("_product"),
                    F.coalesce(F.col("li.quantity"), F.lit(1)).cast("int").alias("_quantity"), to_money("li.total", None).alias("_total"))
    rows = subscription_item_rows(one, "_product", "_quantity", "_total")
    return rows.withColumns({"ProductID": F.col("_product"), "Quantity": F.col("_quantity"), "LineTotal": F.col("_total")}) \
        .drop("_product", "_quantity", "_total")


def stock_daily_changes(stock: DataFrame) -> DataFrame:
    """Day-over-day stock per (warehouse, SKU): the day's newest fetch against the previous stocked day.

    Rows with a blank SKU or an unreadable date are left out; the first day of
    a pair has no previous values. Partitioned by (warehouse, SKU), so each
    window holds one SKU's history.
    """
    rows = (stock.filter(~is_blank(F.col("Sku"))).withColumn("StockDate", parse_day("stock_date"))
            .filter(F.col("StockDate").isNotNull()))
    day = latest_by(rows, ["Warehouse", "Sku", "StockDate"], [F.col("fetched_at").desc()])
    w = Window.partitionBy("Warehouse", "Sku").orderBy("StockDate")
    all_, avail = (F.coalesce(F.col(f"Stock.{c}"), F.lit(0)) for c in ("StockAll", "StockAvailable"))
    out = day.select("Warehouse", "Sku", "StockDate", all_.alias("StockAll"), avail.alias("StockAvailable"))
    return (out.withColumn("PreviousDate", F.lag("StockDate").over(w))
            .withColumn("PreviousStockAll", F.lag("StockAll").over(w))
            .withColumn("ChangeAll", F.col("StockAll") - F.col("PreviousStockAll"))
            .withColumn("ChangeAvailable", F.col("StockAvailable") - F.lag("StockAvailable").over(w)))
