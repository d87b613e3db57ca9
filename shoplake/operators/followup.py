"""Orders that got stuck on their way to the CRM or out of the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions import clean_email, is_blank, ntz, parse_day, parse_shop_datetime, strip
from shoplake.operators.fulfilment import MONTA_META
from shoplake.operators.webhooks import decode

ORDER_ROUTES = ("crm/product-fields", "crm/product-tags")


def lost_events(orders: DataFrame, requests: DataFrame, routes: tuple[str, ...] = ORDER_ROUTES) -> DataFrame:
    """Each order with every route on which no readable request ever carried its id.

    ``orders`` are current orders. An id counts quoted or bare; signatures, delays and
    repeats don't matter.
    """
    order_id = F.regexp_extract(F.trim(F.col("payload")["id"]), r'^("?)(\d{1,19})\1$', 2).try_cast("bigint")
    arrived = decode(requests.filter(F.col("route").isin(*routes))).filter("valid") \
        .select("route", order_id.alias("order_id")).filter("order_id is not null").distinct()
    expected = orders.select(
        F.col("id").alias("order_id"), F.explode(F.array(*map(F.lit, routes))).alias("route"), "status",
        clean_email("billing.email").alias("email"), parse_shop_datetime("date_modified").alias("changed_at"))
    return expected.join(arrived, ["order_id", "route"], "left_anti")


def last_answers(answers: DataFrame) -> DataFrame:
    """Per order the distribution centre's answer to the last forwarding, as fetched last."""
    last = F.max_by(F.struct("fulfilment_id", "status", "shipment_date"), F.struct("forwarded_at", "fetched_at"))
    return answers.groupBy("order_id").agg(last.alias("a")).select(
        "order_id", "a.fulfilment_id", F.lower(strip("a.status")).alias("centre_status"),
        parse_day(F.substring_index("a.shipment_date", "T", 1)).alias("ship_date"), F.lit(True).alias("answered"))


def unshipped(orders: DataFrame, answers: DataFrame, as_of: str) -> DataFrame:
    """Open orders with the first problem that holds.

    lost: marked as forwarded, which keeps it from being sent again, but never answered;
    not_forwarded: being processed without an answer; refused: cancelled by the centre;
    late: not shipped, and without a shipping date from ``as_of`` on.
    """
    marked = F.exists("meta_data", lambda m: (m["key"] == MONTA_META) & ~is_blank(m["value"]))
    due = F.col("ship_date").isNull() | (F.col("ship_date") < ntz(as_of).cast("date"))
    problem = (F.when(F.col("answered").isNull() & marked, "lost")
                .when(F.col("answered").isNull() & (F.col("status") == "processing"), "not_forwarded")
                .when(F.col("centre_status") == "cancelled", "refused")
                .when(~F.col("centre_status").eqNullSafe("shipped") & due, "late"))
    still_open = orders.filter(F.col("status").isin("pending", "on-hold", "processing"))
    rows = still_open.select(F.col("id").alias("order_id"), "status", "meta_data", clean_email("billing.email").alias("email"))
    return rows.join(last_answers(answers), "order_id", "left").withColumn("problem", problem).filter("problem is not null") \
        .select("order_id", "problem", "fulfilment_id", "centre_status", "ship_date", "email")
