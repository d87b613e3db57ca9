"""What sells: products bought together, and the units to expect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions import ntz, parse_shop_datetime, strip

WINDOWS = (26, 4, 8, 13, 52)
EVERY = 0


def bought_together(orders: DataFrame) -> DataFrame:
    """Pairs of products in the same baskets, in both directions, with confidence and lift.

    ``orders`` are current orders; the paid ones count. Equal baskets are counted before
    their pairs are made, so the work grows with the variety of baskets.
    """
    lines = F.filter("line_items", lambda li: (li["product_id"] > 0) & (li["quantity"] > 0))
    basket = F.array_sort(F.array_distinct(F.transform(lines, lambda li: li["product_id"])))
    baskets = orders.filter(F.col("status").isin("completed", "processing")).select(basket.alias("basket")) \
        .filter(F.size("basket") > 0).groupBy("basket").agg(F.count("*").alias("n"))
    # EVERY stands for a product that all baskets hold: its pairs count the baskets of one product, and all.
    offers = baskets.select(F.concat(F.array(F.lit(EVERY).cast("bigint")), "basket").alias("basket"), "n") \
        .select("basket", "n", F.explode("basket").alias("product_id")) \
        .select("product_id", "n", F.explode("basket").alias("offer_id"))
    pairs = offers.filter((F.col("product_id") != F.col("offer_id")) | (F.col("product_id") == EVERY)) \
        .groupBy("product_id", "offer_id").agg(F.sum("n").alias("orders")).checkpoint(eager=True)
    single = pairs.filter(F.col("product_id") == EVERY)
    total = single.filter(F.col("offer_id") == EVERY).first()
    holding = single.select(F.col("offer_id").alias("product_id"), F.col("orders").cast("double").alias("own"))
    both = pairs.filter((F.col("product_id") != EVERY) & (F.col("offer_id") != EVERY)).join(holding, "product_id") \
        .join(holding.toDF("offer_id", "other"), "offer_id")
    lift = F.col("orders") * F.lit(float(total["orders"] if total else 0)) / (F.col("own") * F.col("other"))
    return both.select("product_id", "offer_id", "orders", (F.col("orders") / F.col("own")).alias("confidence"), lift.alias("lift"))


def weekly_units(orders: DataFrame) -> DataFrame:
    """(sku, week, units) of current orders that were not called off; a week is named by its Monday."""
    off = F.coalesce(F.col("status").isin("pending", "cancelled", "refunded", "failed"), F.lit(False))
    lines = orders.filter(~off).select(F.trunc(parse_shop_datetime("date_created"), "week").alias("week"), F.explode("line_items").alias("li")) \
        .select(F.lower(strip("li.sku")).alias("sku"), "week", F.coalesce("li.quantity", F.lit(0)).alias("quantity"))
    return lines.filter("sku <> '' and week is not null").groupBy("sku", "week").agg(F.sum("quantity").alias("units"))


def demand_forecast(orders: DataFrame, split: str, weeks: int = 4, trials: int = 6, windows: tuple[int, ...] = WINDOWS) -> DataFrame:
    """Units of every product in each of the ``weeks`` weeks from the Monday ``split`` on, and what was ordered.

    The forecast is the mean of a product's last weeks. How many weeks count is learned:
    of ``windows``, the one is taken that would have had the least squared error in the
    ``trials`` blocks of weeks before ``split``. Nothing ordered from ``split`` on counts.
    """
    units = weekly_units(orders).checkpoint(eager=True)
    day = ntz(split).cast("date")

    def between(lo: int, hi: int):
        """Units from ``lo`` to before ``hi`` weeks after the split."""
        inside = (F.col("week") >= F.date_add(day, 7 * lo)) & (F.col("week") < F.date_add(day, 7 * hi))
        return F.coalesce(F.sum(F.when(inside, F.col("units"))), F.lit(0))

    def level(window: int, at: int = 0):
        return F.greatest(between(at - window, at) / F.lit(float(window)), F.lit(0.0))

    past = units.filter(F.col("week") < day)
    blocks = [-weeks * n for n in range(1, trials + 1)]
    tried = past.groupBy("sku").agg(*(level(w, at).alias(f"level_{w}_{-at}") for w in windows for at in blocks),
                                    *(between(at, at + weeks).alias(f"sold_{-at}") for at in blocks))
    # The squared error of a constant over a block, but for a part that is the same for all windows.
    errors = tried.agg(*(F.sum(sum(weeks * F.col(f"level_{w}_{-at}") ** 2 - 2 * F.col(f"level_{w}_{-at}") * F.col(f"sold_{-at}")
                                   for at in blocks)).alias(str(w)) for w in windows)).first()
    best = min(windows, key=lambda w: errors[str(w)] or 0.0)
    coming = F.explode(F.sequence(day, F.date_add(day, 7 * (weeks - 1)), F.expr("interval 7 days"))).alias("week")
    expected = past.groupBy("sku").agg(level(best).alias("forecast")).select("sku", coming, "forecast")
    return expected.join(units, ["sku", "week"], "left").select("sku", "week", "forecast", F.coalesce("units", F.lit(0)).alias("actual"))
