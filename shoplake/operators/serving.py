"""Customer-service views: serving tables, searches, lookups and statistics.

All inputs are current document versions (see ``latest_documents``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import (clean_email, frequency_label, join_name, parse_shop_datetime, status_label,
                                strip, to_int, to_money)
from shoplake.functions import labels as L
from shoplake.functions.numbers import MONEY
from shoplake.sources.tables import top_k

SERVING_ROWS = 100_000
LINE_PAIRS = "array<struct<name:string,quantity:int>>"


def _lines(c: str = "line_items") -> Column:
    return F.transform(c, lambda x: F.struct(x["name"].alias("name"), x["quantity"].cast("int").alias("quantity")))


def serving_subscriptions(subs: DataFrame, rows: int = SERVING_ROWS) -> DataFrame:
    """Newest subscriptions with status and frequency labels; total hidden when paused."""
    interval = to_int("billing_interval")
    view = subs.select(
        "id", "status", status_label("status", L.SUBSCRIPTION_SERVING).alias("status_display"), "customer_id",
        F.col("billing.email").alias("billing_email"), F.col("billing.first_name").alias("billing_first_name"),
        F.col("billing.last_name").alias("billing_last_name"),
        parse_shop_datetime("date_created_gmt").alias("date_created"),
        parse_shop_datetime("next_payment_date_gmt").alias("next_payment_date"),
        F.when(F.col("status") != "paused", to_money("total", None)).alias("total"),
        "billing_period", interval.alias("billing_interval"),
        frequency_label(interval, F.col("billing_period")).alias("frequency"))
    return top_k(view, [F.col("date_created").desc_nulls_last(), F.col("id").desc()], rows,
                 order_cols=["date_created"])


def serving_orders(orders: DataFrame, rows: int = SERVING_ROWS) -> DataFrame:
    """Newest orders with labels, completed date when completed, all (name, quantity) lines."""
    view = orders.select(
        "id", "status", status_label("status", L.ORDER_SERVING).alias("status_display"), "customer_id",
        F.col("billing.email").alias("billing_email"), parse_shop_datetime("date_created").alias("created_date"),
        F.when(F.col("status") == "completed", parse_shop_datetime("date_completed")).alias("completed_date"),
        to_money("total", None).alias("total"), "payment_method_title", _lines().alias("line_items"))
    return top_k(view, [F.col("created_date").desc_nulls_last(), F.col("id").desc()], rows,
                 order_cols=["created_date"])


def serving_products(products: DataFrame) -> DataFrame:
    """All product documents, one row per id."""
    return products.select("id", "name", "sku", "status", "type", to_money("price", None).alias("price"),
                           "stock_status", F.transform("images", lambda i: i["src"]).alias("images"))


def product_listing(products: DataFrame) -> DataFrame:
    """Published subscription products with image URLs and stock status."""
    return (products.filter((F.col("status") == "publish") & (F.col("type") == "subscription"))
            .select("id", "name", "sku", to_money("price", None).alias("price"), "stock_status",
                    F.transform("images", lambda i: i["src"]).alias("images")))


def smallest_ids(df: DataFrame, n: int = 10) -> list[int]:
    return [r[0] for r in df.select("id").orderBy("id").limit(n).collect()]


def lookup_subscriptions(subs: DataFrame, ids: list[int]) -> DataFrame:
    return subs.filter(F.col("id").isin(ids)).select(
        "id", "status", status_label("status", L.SUBSCRIPTION_DETAIL).alias("status_display"),
        join_name("billing.first_name", "billing.last_name").alias("full_name"),
        parse_shop_datetime("start_date_gmt").cast("date").alias("start_date"),
        parse_shop_datetime("next_payment_date_gmt").cast("date").alias("next_payment_date"), "billing")


def lookup_orders(orders: DataFrame, ids: list[int]) -> DataFrame:
    return orders.filter(F.col("id").isin(ids)).select(
        "id", "status", status_label("status", L.ORDER_SERVICE).alias("status_display"),
        join_name("billing.first_name", "billing.last_name").alias("full_name"),
        parse_shop_datetime("date_created").cast("date").alias("created_date"), _lines().alias("lines"))


def last_order_dates(orders: DataFrame) -> DataFrame:
    """Per normalised billing email: latest order date and number of orders.

    A partial aggregate per email before the shuffle keeps a buyer with many
    orders to one row per task.
    """
    return (orders.select(clean_email("billing.email").alias("email"), "id",
                          parse_shop_datetime("date_created").alias("created"))
            .filter(F.col("email").isNotNull())
            .groupBy("email").agg(F.max("created").alias("last_order_date"),
                                  F.count_distinct("id").alias("order_count")))


def with_last_order_date(subs: DataFrame, orders: DataFrame) -> DataFrame:
    s = subs.select("id", clean_email("billing.email").alias("email"))
    return (s.join(last_order_dates(orders), "email", "left")
            .select("id", "email", "last_order_date", F.coalesce("order_count", F.lit(0)).alias("order_count")))


def search_by_email(subs: DataFrame, orders: DataFrame, q: str) -> DataFrame:
    """Billing email contains ``q`` literally, ignoring case (``%`` and ``_`` are plain)."""
    hit = subs if q == "" else subs.filter(
        F.coalesce(F.lower("billing.email").contains(F.lower(F.lit(q))), F.lit(False)))
    wanted = hit.select(clean_email("billing.email").alias("_e")).filter(F.col("_e").isNotNull()).distinct()
    matched = orders.join(wanted, clean_email("billing.email") == wanted["_e"], "left_semi")
    last = last_order_dates(matched).select("email", "last_order_date")
    return (hit.select("id", "status", F.col("billing.email").alias("billing_email"),
                       to_money("total", None).alias("total"), clean_email("billing.email").alias("_e"))
            .join(last, F.col("_e") == last["email"], "left")
            .select("id", "status", "billing_email", "total", "last_order_date"))


def search_by_name(subs: DataFrame, q: str) -> DataFrame:
    """Whole query in first or last name, or first word in first name and the rest in last name."""
    q = q.strip()
    words = q.split()
    first, last = F.lower("billing.first_name"), F.lower("billing.last_name")
    ql = q.lower()
    cond = first.contains(ql) | last.contains(ql)
    if len(words) > 1:
        cond = cond | (first.contains(words[0].lower()) & last.contains(" ".join(words[1:]).lower()))
    return subs.filter(F.coalesce(cond, F.lit(False))).select(
        "id", F.col("billing.first_name").alias("billing_first_name"),
        F.col("billing.last_name").alias("billing_last_name"), "status")


def search_orders_by_name(orders: DataFrame, q: str, k: int = 50) -> DataFrame:
    q = q.strip().lower()
    first, last = F.col("billing.first_name"), F.col("billing.last_name")
    full = F.lower(F.concat(first, F.lit(" "), last))
    cond = full.contains(q) | F.lower(first).contains(q) | F.lower(last).contains(q)
    hits = orders.filter(F.coalesce(cond, F.lit(False))).select(
        "id", join_name(first, last).alias("full_name"), parse_shop_datetime("date_created").alias("created_date"),
        "status", to_money("total", None).alias("total"))
    return top_k(hits, [F.col("created_date").desc_nulls_last(), F.col("id").desc()], k)


def search_products(products: DataFrame, q: str, k: int = 50) -> DataFrame:
    q = q.strip()
    if len(q) < 2:
        return products.limit(0).select("id", "name", "sku", to_money("price", None).alias("price"))
    ql = F.lower(F.lit(q))
    hit = products.filter(F.coalesce(F.lower("name").contains(ql), F.lit(False))
                          | F.coalesce(F.lower("sku").contains(ql), F.lit(False)))
    return hit.select("id", "name", "sku", to_money("price", None).alias("price")).orderBy("name", "id").limit(k)


def email_suggestions(subs: DataFrame, prefix: str, k: int = 10) -> DataFrame:
    p = prefix.strip().lower()
    emails = subs.select(clean_email("billing.email").alias("email")).filter(F.col("email").isNotNull())
    if len(p) < 2:
        return emails.limit(0)
    return emails.filter(F.col("email").startswith(p)).distinct().orderBy("email").limit(k)


def customer_id_by_email(subs: DataFrame, q: str) -> DataFrame:
    qn = q.strip().lower()
    cands = subs.filter(clean_email("billing.email") == F.lit(qn)).select("customer_id").filter(
        F.col("customer_id").isNotNull() & (F.col("customer_id") != 0))
    return cands.agg(F.min("customer_id").alias("customer_id"),
                     F.count_distinct("customer_id").alias("candidates")).select(
        F.lit(qn).alias("email"), "customer_id", "candidates")


def order_history(subs: DataFrame, orders: DataFrame, k: int = 50) -> DataFrame:
    """Newest ``k`` orders per subscription email (case-insensitive match).

    The rank filter is planned as a window group limit, so a buyer with many
    orders is cut to ``k`` rows per task before the shuffle.
    """
    emails = subs.select(clean_email("billing.email").alias("email")).filter(F.col("email").isNotNull()).distinct()
    o = orders.select(clean_email("billing.email").alias("email"), F.col("id").alias("order_id"),
                      parse_shop_datetime("date_created").alias("created_date"), "status",
                      to_money("total", None).alias("total")).filter(F.col("email").isNotNull())
    o = o.join(emails, "email", "left_semi")
    w = Window.partitionBy("email").orderBy(F.col("created_date").desc_nulls_last(), F.col("order_id").desc())
    ranked = o.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("email", "order_id", "rank", "created_date", "status", "total")


def order_overview(orders: DataFrame, subs: DataFrame, ids: list[int]) -> DataFrame:
    o = orders.filter(F.col("id").isin(ids)).select(
        F.col("id").alias("order_id"), "status", clean_email("billing.email").alias("billing_email"),
        to_money("total", None).alias("total"))
    s = (subs.select(clean_email("billing.email").alias("billing_email"), "id")
         .filter(F.col("billing_email").isNotNull())
         .join(o.select("billing_email").distinct(), "billing_email", "left_semi")
         .groupBy("billing_email").agg(F.array_sort(F.collect_set("id")).alias("subscription_ids")))
    return o.join(s, "billing_email", "left").select(
        "order_id", "status", "billing_email", "total",
        F.coalesce("subscription_ids", F.array().cast("array<bigint>")).alias("subscription_ids"),
        F.lit(None).cast(MONEY).alias("margin"))


def status_summary(subs: DataFrame) -> DataFrame:
    return subs.groupBy("status").agg(F.count(F.lit(1)).alias("count"),
                                      F.sum(to_money("total")).cast(MONEY).alias("total_value")).select(
        "status", status_label("status", L.SUBSCRIPTION_STATISTICS).alias("status_display"), "count",
        "total_value")


def shipping_sum(c: str = "shipping_lines") -> Column:
    return F.aggregate(F.coalesce(F.col(c), F.array()), F.lit(0).cast(MONEY),
                       lambda acc, x: (acc + to_money(x["total"])).cast(MONEY))


def subscription_totals(subs: DataFrame) -> DataFrame:
    active = F.col("status") == "active"
    money = to_money("total")
    zero = F.lit(0).cast(MONEY)

    def total(cond: Column, value: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, value)), zero).cast(MONEY)

    agg = subs.agg(F.count(F.lit(1)).alias("total_count"), F.count_if(active).alias("active_count"),
                   total(active, money).alias("active_value"), total(F.col("status") == "on-hold", money)
                   .alias("on_hold_value"), total(active, shipping_sum()).alias("active_shipping"))
    return agg.withColumn("value_plus_shipping", (F.col("active_value") + F.col("active_shipping")).cast(MONEY))


def monthly_order_stats(orders: DataFrame, as_of: str) -> DataFrame:
    start = F.trunc(F.lit(as_of).cast("date"), "month")
    created = parse_shop_datetime("date_created")
    month = orders.filter((created >= start.cast("timestamp_ntz"))
                          & (created < F.add_months(start, 1).cast("timestamp_ntz")))
    return month.agg(F.count(F.lit(1)).alias("count"),
                     F.coalesce(F.sum(to_money("total")), F.lit(0)).cast(MONEY).alias("revenue")).select(
        start.alias("month_start"), "count", "revenue")


def shipping_summary(subs: DataFrame) -> DataFrame:
    titles = F.transform(F.coalesce(F.col("shipping_lines"), F.array()), lambda x: F.when(
        F.coalesce(strip(x["method_title"]) != "", F.lit(False)), x["method_title"]).otherwise(F.lit("Onbekend")))
    return subs.select("id", shipping_sum().alias("shipping_total"), titles.alias("methods"))


def recent_activity(orders: DataFrame, subs: DataFrame, k: int = 5) -> DataFrame:
    w_o = Window.orderBy(F.col("created").desc_nulls_last(), F.col("id").desc())
    o = (orders.select("id", "status", parse_shop_datetime("date_created").alias("created"))
         .orderBy(F.col("created").desc_nulls_last(), F.col("id").desc()).limit(k)
         .select(F.lit("order").alias("kind"), "id", F.row_number().over(w_o).alias("rank"), "status"))
    w_s = Window.orderBy(F.col("id").desc())
    s = (subs.select("id", "status").orderBy(F.col("id").desc()).limit(k)
         .select(F.lit("subscription").alias("kind"), "id", F.row_number().over(w_s).alias("rank"), "status"))
    return o.unionByName(s)


def subscription_page(subs: DataFrame, page: int = 1, size: int = 20) -> DataFrame:
    """One page of subscriptions by id descending, with total rows and page count."""
    total = subs.count()
    if page < 1:
        return subs.limit(0).select("id", "status")
    head = subs.select("id", "status").orderBy(F.col("id").desc()).limit(page * size)
    w = Window.orderBy(F.col("id").desc())
    rows = head.withColumn("position", F.row_number().over(w).cast("bigint")).filter(
        F.col("position") > (page - 1) * size)
    return rows.select("id", "status", "position", F.lit(total).cast("bigint").alias("total_rows"),
                       F.lit(-(-total // size)).cast("bigint").alias("page_count"))


def reconcile_copies(full: DataFrame, serving: DataFrame, since: str | None = None) -> DataFrame:
    """Row count and earliest and latest creation date of two copies of the orders."""
    a = full.select(F.lit("full").alias("copy"), parse_shop_datetime("date_created").alias("created"))
    b = serving.select(F.lit("serving").alias("copy"), F.col("created_date").alias("created"))
    u = a.unionByName(b)
    if since is not None:
        u = u.filter(F.col("created") >= F.lit(since).cast("timestamp_ntz"))
    return u.groupBy("copy").agg(F.count(F.lit(1)).alias("rows"), F.min("created").alias("earliest"),
                                 F.max("created").alias("latest"))
