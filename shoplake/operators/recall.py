"""Trace production batches to the customers who received them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions import clean_email, clean_text, parse_day, strip


def batch_recall(documents: DataFrame, orders: DataFrame, batches: list[str] | None = None) -> DataFrame:
    """One row per batch and order with a line of that batch in any version of the order's batch document.

    ``documents`` are all landed versions, so that a correction hides nobody; ``units`` is
    the greatest sum of a version. ``orders`` are current orders, which tell email and phone.
    ``batches`` are the titles to recall; all if not given. Lines without a title are left out.
    """
    lines = F.transform("BatchLines", lambda li: F.struct(
        strip(li["BatchContent"]["Title"]).alias("batch"), F.nullif(strip(li["Sku"]), F.lit("")).alias("sku"),
        F.coalesce(li["Quantity"], F.lit(0)).alias("quantity"), parse_day(li["BatchContent"]["ExpiryDate"]).alias("expiry")))
    each = documents.select("order_id", lines.alias("lines")).select("*", F.explode(F.array_distinct("lines.batch")).alias("batch"))
    each = each.filter(F.col("batch").isin(batches) if batches is not None else F.col("batch") != "")
    own = F.filter("lines", lambda li: li["batch"] == F.col("batch"))
    found = each.select("order_id", "batch", own.alias("own")).groupBy("batch", "order_id").agg(
        F.collect_set("own.sku").alias("skus"),
        F.max(F.aggregate("own", F.lit(0).cast("bigint"), lambda a, li: a + li["quantity"])).alias("units"),
        F.min(F.array_min("own.expiry")).alias("expiry_date"))
    contacts = orders.select(F.col("id").alias("order_id"), clean_email("billing.email").alias("email"), clean_text("billing.phone").alias("phone"))
    skus = F.array_sort(F.array_distinct(F.array_compact(F.flatten("skus"))))
    return found.join(contacts, "order_id", "left").select("batch", "order_id", skus.alias("skus"), "units", "expiry_date", "email", "phone")
