"""First load of the warehouse from the shop's CSV exports.

Each export has its own header names and rules for records that can't be loaded. Records
that can are brought into the form of shop documents, so that the tables come out as a
refresh writes them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions import is_blank, parse_iso_or_epoch, to_id, to_int
from shoplake.functions.dates import SHOP_DATETIME
from shoplake.operators import warehouse as wh
from shoplake.plans.warehouse import CUSTOMER_COLUMNS
from shoplake.session import discard, store
from shoplake.sources.landing import read_csv_export
from shoplake.sources.parts import Change, read_parts, replace_parts
from shoplake.sources.sinks import append_table, replace_table

NAME = ["first_name", "last_name", "company", "address_1", "address_2", "city", "postcode", "country"]
LINE = ["id", "name", "product_id", "variation_id", "sku", "quantity", "subtotal", "subtotal_tax", "total", "total_tax"]
SHIPPING = ["id", "method_id", "method_title", "total", "total_tax"]


def _date(c: str) -> Column:
    return parse_iso_or_epoch(c, SHOP_DATETIME)


def _document(rows: DataFrame, dates: tuple[str, ...] = ()) -> DataFrame:
    """Ids as numbers, and dates as the shop writes them."""
    iso = {d: F.replace(_date(d).cast("string"), F.lit(" "), F.lit("T")) for d in dates}
    return rows.withColumns({"id": to_id("id"), **iso})


def _nested(rows: DataFrame, parent: str, field: str, columns: list[str]) -> DataFrame:
    """One document per line: the parent's id and the line as the only one in ``field``."""
    typed = {"id": to_id("id"), "quantity": to_int("quantity")} if "quantity" in columns else {"id": to_id("id")}
    line = F.struct(*(typed.get(c, F.col(c)).alias(c) for c in columns))
    return rows.select(to_id(parent).alias("id"), F.array(line).alias(field))


def _orders(rows: DataFrame) -> DataFrame:
    def address(kind: str, more: tuple[str, ...] = ()) -> Column:
        return F.struct(*(F.col(f"{kind}_{c}").alias(c) for c in [*NAME, *more]))

    docs = _document(rows, ("date_created", "date_modified", "date_completed", "date_paid")) \
        .withColumns({"billing": address("billing", ("email", "phone")), "shipping": address("shipping")})
    return wh.order_rows(wh.order_month(docs), F.lit(None).cast("timestamp_ntz").alias("FetchedAt"), "OrderMonth")


def _subscriptions(rows: DataFrame) -> DataFrame:
    dates = ("date_created_gmt", "start_date_gmt", "next_payment_date_gmt", "end_date_gmt")
    return wh.subscription_rows(_document(rows, dates).withColumn("billing", F.struct(F.col("billing_email").alias("email"))))


def _without_id(*columns: str) -> Column:
    """The first of the ids that is missing or 0."""
    return F.coalesce(*(F.when(to_id(c).isNull(), f"no_{c}") for c in columns))


def _first(*reasons: tuple[Column, str]) -> Column:
    return F.coalesce(*(F.when(bad, reason) for bad, reason in reasons))


@dataclass(frozen=True)
class Export:
    """Columns that a CSV export must have, why a record can't be loaded (null if it can), and its row in the table."""

    columns: list[str]
    reason: Callable[[], Column]
    rows: Callable[[DataFrame], DataFrame]


EXPORTS = {
    "Products": Export(
        ["id", "name", "status", "type", "sku", "regular_price", "sale_price", "tax_class", "date_created", "date_modified"],
        lambda: F.coalesce(_without_id("id"), _first((is_blank("name"), "no_name"), (_date("date_created").isNull(), "bad_created"),
                                                     (_date("date_modified").isNull(), "bad_modified"))),
        lambda rows: wh.refresh_products(_document(rows, ("date_created", "date_modified")))[0]),
    "Orders": Export(
        ["id", "number", "order_key", "status", "currency", "customer_id", "date_created", "date_modified", "date_completed", "date_paid",
         "total", "total_tax", "shipping_total", "shipping_tax", "payment_method", "created_via", "billing_email", "billing_phone",
         *(f"{kind}_{c}" for kind in ("billing", "shipping") for c in NAME)],
        lambda: F.coalesce(_without_id("id"), _first((_date("date_created").isNull(), "bad_created"),
                                                     (_date("date_modified").isNull(), "bad_modified"))),
        _orders),
    "OrderItems": Export(
        ["order_id", *LINE],
        lambda: F.coalesce(_without_id("id", "order_id"), _first((is_blank("name"), "no_name"),
                                                                 (F.coalesce(to_int("quantity"), F.lit(0)) < 1, "no_quantity"))),
        lambda rows: wh.order_item_rows(_nested(rows, "order_id", "line_items", LINE))),
    "OrderShipping": Export(
        ["order_id", *SHIPPING],
        lambda: F.coalesce(_without_id("id", "order_id"), _first((is_blank("method_title"), "no_method"))),
        lambda rows: wh.order_shipping_rows(_nested(rows, "order_id", "shipping_lines", SHIPPING))),
    "Subscriptions": Export(
        ["id", "status", "customer_id", "billing_email", "billing_interval", "billing_period", "date_created_gmt", "start_date_gmt",
         "next_payment_date_gmt", "end_date_gmt"],
        lambda: F.coalesce(_without_id("id"), _first((F.coalesce(_date("date_created_gmt"), _date("start_date_gmt")).isNull(), "no_start"))),
        _subscriptions),
    "SubscriptionItems": Export(
        ["subscription_id", *LINE, "tax_class", "taxes"],
        lambda: _without_id("id", "subscription_id"),
        lambda rows: wh.subscription_item_rows(_nested(rows, "subscription_id", "line_items", [*LINE, "tax_class", "taxes"]))),
    "SubscriptionShipping": Export(
        ["subscription_id", *SHIPPING],
        lambda: _without_id("id", "subscription_id"),
        lambda rows: wh.subscription_shipping_rows(_nested(rows, "subscription_id", "shipping_lines", SHIPPING))),
}


def load_exports(spark: SparkSession, exports: str, target: str) -> DataFrame:
    """Load all eight tables from CSV files in ``exports/<table name>`` into ``target``, which holds no tables yet.

    A missing column stops the load before its table is written. Records that can't be
    loaded go to ``_quarantine/<table>`` with their file, number and reason. Lines of
    orders join the month of their order. Returns accepted and rejected records per table.
    """
    counts = []
    for table in ("Customers", *EXPORTS):
        columns = wh.EXPORT_COLUMNS if table == "Customers" else EXPORTS[table].columns
        records = read_csv_export(spark, f"{exports}/{table}", columns)
        if table == "Customers":
            ok, bad = wh.load_customer_export(records)
            tagged = store(ok.withColumn("reason", F.lit(None).cast("string")).unionByName(bad), table)
        else:
            tagged = store(records.withColumn("reason", EXPORTS[table].reason()), table)
        accepted, rejected = (row if row else 0 for row in tagged.agg(
            F.count_if(F.col("reason").isNull()), F.count_if(F.col("reason").isNotNull())).first())
        if rejected:
            append_table(tagged.filter("reason is not null").withColumn("quarantined_at", F.current_timestamp()), f"{target}/_quarantine/{table}")
        good = tagged.filter("reason is null")
        rows = good.select(*CUSTOMER_COLUMNS) if table == "Customers" else EXPORTS[table].rows(good)
        if table.startswith("Order"):
            if table != "Orders":
                rows = _with_month(rows, read_parts(spark, target, "Orders"))
            replace_parts(spark, target, {table: Change(rows, "OrderMonth")})
        else:
            replace_table(rows, f"{target}/{table}", keep_when_empty=False)
        discard(tagged)
        counts.append((table, accepted, rejected))
    return spark.createDataFrame(counts, "table_name string, accepted bigint, rejected bigint")


def _with_month(lines: DataFrame, orders: DataFrame | None) -> DataFrame:
    """Lines with the month of their order; lines of unknown orders come under 1970-01-01."""
    none = F.lit("1970-01-01").cast("date")
    if orders is None:
        return lines.withColumn("OrderMonth", none)
    months = orders.groupBy("OrderID").agg(F.min("OrderMonth").alias("OrderMonth"))
    return lines.join(months, "OrderID", "left").withColumn("OrderMonth", F.coalesce("OrderMonth", none))
