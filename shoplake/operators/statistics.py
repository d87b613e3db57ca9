"""Dated snapshot of subscription KPIs for the notes service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions import to_int, to_money

# Weeks per billing period, to express every interval as a weekly frequency.
WEEKS_PER_PERIOD = {"day": 1 / 7, "week": 1.0, "month": 52 / 12, "year": 52.0}
KPIS = ["total_subscription_products", "avg_subscription_quantity", "product_total", "avg_subscription_value",
        "avg_product_value", "avg_shipping_paid_per_product", "avg_week_frequency"]


def _zero(c: Column) -> Column:
    d = c.cast("double")
    return F.coalesce(F.nanvl(d, F.lit(0.0)), F.lit(0.0))


def kpi_snapshot(subs: DataFrame, as_of: str) -> DataFrame:
    """Seven KPIs over active subscriptions, stamped with ``as_of``; missing is 0."""
    active = subs.filter(F.col("status") == "active")
    qty = F.aggregate(F.coalesce("line_items", F.array()), F.lit(0).cast("bigint"),
                      lambda a, x: a + F.coalesce(x["quantity"], F.lit(0)).cast("bigint"))
    lines_total = F.aggregate(F.coalesce("line_items", F.array()), F.lit(0).cast("decimal(18,2)"),
                              lambda a, x: (a + to_money(x["total"])).cast("decimal(18,2)"))
    weeks = F.lit(None).cast("double")
    for period, factor in WEEKS_PER_PERIOD.items():
        weeks = F.when(F.col("billing_period") == period, F.lit(factor)).otherwise(weeks)
    per = active.select(qty.alias("q"), lines_total.alias("t"), to_money("total").alias("value"),
                        to_money("shipping_total").alias("ship"), (to_int("billing_interval") * weeks).alias("w"))
    agg = per.agg(F.sum("q").alias("products"), F.avg("q").alias("avg_q"), F.sum("t").alias("ptotal"),
                  F.avg("value").alias("avg_value"), F.sum("ship").alias("ship"), F.avg("w").alias("avg_w"))
    return agg.select(
        F.lit(as_of).cast("date").alias("snapshot_date"),
        _zero(F.col("products")).alias("total_subscription_products"),
        _zero(F.col("avg_q")).alias("avg_subscription_quantity"), _zero(F.col("ptotal")).alias("product_total"),
        _zero(F.col("avg_value")).alias("avg_subscription_value"),
        _zero(F.try_divide(F.col("ptotal"), F.col("products"))).alias("avg_product_value"),
        _zero(F.try_divide(F.col("ship"), F.col("products"))).alias("avg_shipping_paid_per_product"),
        _zero(F.col("avg_w")).alias("avg_week_frequency"))
