"""Figures for the books: costs, margins and VAT. All take current order documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions import parse_shop_datetime, to_money
from shoplake.functions.numbers import MONEY
from shoplake.operators.invoicing import completed, contained_vat, vat_rate


def current_costs(costs: DataFrame) -> DataFrame:
    """(order_id, cost) from the newest row of each order; null if that one holds no number."""
    newest = costs.groupBy("order_id").agg(F.max_by("cost", "updated_at").alias("cost"))
    return newest.withColumn("cost", to_money("cost", None))


def margins(orders: DataFrame, costs: DataFrame) -> DataFrame:
    """Orders with ``cost`` (null until costed), ``revenue`` (total without tax) and ``margin``."""
    revenue = (to_money("total") - to_money("total_tax")).cast(MONEY)
    known = orders.withColumn("revenue", revenue).join(current_costs(costs).withColumnRenamed("order_id", "id"), "id", "left")
    return known.withColumn("margin", (F.col("revenue") - F.col("cost")).cast(MONEY))


def share_of(part: str, whole: str):
    """Per cent, null when the whole is 0."""
    return F.try_divide(F.col(part).cast("double") * 100, F.col(whole).cast("double"))


def order_margins(orders: DataFrame, costs: DataFrame) -> DataFrame:
    """Cost, revenue, margin and margin percentage of every order."""
    return margins(orders, costs).select(F.col("id").alias("order_id"), "cost", "revenue", "margin", share_of("margin", "revenue").alias("margin_pct"))


def margin_report(orders: DataFrame, costs: DataFrame) -> DataFrame:
    """Completed orders, revenue, cost and margin per month and sales channel; sums are over costed orders."""
    costed = F.col("cost").isNotNull()

    def total(c: str):
        return F.coalesce(F.sum(F.when(costed, F.col(c))), F.lit(0)).cast(MONEY).alias(c)

    report = margins(completed(orders), costs).groupBy(
        F.trunc(parse_shop_datetime("date_created"), "month").alias("month"), F.coalesce("created_via", F.lit("")).alias("channel")).agg(
        F.count("*").alias("orders"), F.count_if(~costed).alias("uncosted"), total("revenue"), total("cost"), total("margin"))
    return report.withColumn("margin_pct", share_of("margin", "revenue"))


def vat_return(orders: DataFrame) -> DataFrame:
    """Turnover and VAT of completed orders per quarter and billing country.

    VAT is rounded per order, as on its invoice, and then summed.
    """
    rate, gross = vat_rate(F.col("billing.country")), to_money("total")
    rows = completed(orders).select(F.trunc(parse_shop_datetime("date_created"), "quarter").alias("quarter"),
                                    F.coalesce("billing.country", F.lit("")).alias("country"), rate.alias("vat_rate"),
                                    gross.alias("gross"), contained_vat(gross, rate).alias("vat"))
    sums = rows.groupBy("quarter", "country", "vat_rate").agg(
        F.count("*").alias("orders"), F.sum("gross").cast(MONEY).alias("gross"), F.sum("vat").cast(MONEY).alias("vat"))
    return sums.withColumn("net", (F.col("gross") - F.col("vat")).cast(MONEY))
