"""Forwarding orders to the distribution centre."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions import is_blank, parse_day, split_address

MONTA_META = "_monta_order_id"


def eligibility(orders: DataFrame, ship_date: str, as_of: str) -> DataFrame:
    """Eligible or the first failing reason: bad_date, past_date, status, already_forwarded."""
    day = parse_day(F.lit(ship_date))
    forwarded = F.coalesce(F.exists("meta_data", lambda m: (m["key"] == MONTA_META) & ~is_blank(m["value"])),
                           F.lit(False))
    reason = (F.when(day.isNull(), "bad_date")
               .when(day < F.lit(as_of).cast("timestamp_ntz").cast("date"), "past_date")
               .when(~F.coalesce(F.col("status").isin("pending", "on-hold"), F.lit(False)), "status")
               .when(forwarded, "already_forwarded"))
    return orders.select(F.col("id").alias("order_id"), reason.isNull().alias("eligible"), reason.alias("reason"))


def address_parts(orders: DataFrame, side: str = "shipping") -> DataFrame:
    parts = split_address(F.col(f"{side}.address_1"))
    return orders.select(F.col("id").alias("order_id"), parts.street.alias("street"),
                         parts.house_number.alias("house_number"), parts.addition.alias("addition"))


def outbound_orders(orders: DataFrame, ship_date: str, as_of: str) -> DataFrame:
    """Fulfilment orders for eligible orders: split addresses, B2B flag, ship time, SKU lines."""
    ok = eligibility(orders, ship_date, as_of).filter("eligible").select("order_id")
    o = orders.join(ok.withColumnRenamed("order_id", "id"), "id", "left_semi")

    def address(side: str):
        p = split_address(F.col(f"{side}.address_1"))
        addition = F.when(p.addition != "", p.addition).otherwise(F.coalesce(F.col(f"{side}.address_2"), F.lit("")))
        return p, addition

    ship, ship_add = address("shipping")
    bill, bill_add = address("billing")
    return o.select(
        F.col("id").alias("order_id"), ship.street.alias("street"), ship.house_number.alias("house_number"),
        ship_add.alias("addition"), (~is_blank(F.col("billing.company"))).alias("b2b"),
        F.lit(f"{ship_date}T22:00:00.000Z").alias("planned_shipment"),
        F.transform("line_items", lambda x: F.struct(x["sku"].alias("sku"), x["quantity"].cast("int")
                                                     .alias("quantity"))).alias("lines"),
        F.struct(bill.street.alias("street"), bill.house_number.alias("house_number"),
                 bill_add.alias("addition")).alias("invoice_address"))


def mark_forwarded(orders: DataFrame, acks: DataFrame) -> DataFrame:
    """Fulfilment id, status, time and ship date on the orders that were acknowledged.

    ``acks`` has order_id, fulfilment_id, fulfilment_status, forwarded_at and
    shipment_date; the latest acknowledgement per order wins and orders
    without one keep nulls.
    """
    last = acks.groupBy("order_id").agg(F.max_by(F.struct("fulfilment_id", "fulfilment_status", "forwarded_at",
                                                           "shipment_date"), "forwarded_at").alias("a"))
    return orders.select(F.col("id").alias("order_id"), "status").join(last, "order_id", "left").select(
        "order_id", "status", "a.fulfilment_id", "a.fulfilment_status", "a.forwarded_at", "a.shipment_date")
