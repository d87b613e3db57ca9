"""Jobs about what sells: offers that fit a basket, and the units to prepare."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import demand
from shoplake.plans.sql_parts import latest as _latest
from shoplake.sources.tables import read_documents


def bought_together(spark: SparkSession, base: str) -> DataFrame:
    """How often each product is bought with each other one, to choose order bumps and upsells."""
    return demand.bought_together(read_documents(spark, base, "shop_orders"))


def demand_forecast(spark: SparkSession, base: str, split: str = "2024-11-25 00:00:00") -> DataFrame:
    """Units of every product expected in the four weeks from ``split`` on, so that fermentation starts in time."""
    return demand.demand_forecast(read_documents(spark, base, "shop_orders"), split)


# Reference SQL (DuckDB) over the landed tables.
BOUGHT_TOGETHER_SQL = f"""
WITH {_latest('shop_orders', 'o')},
b AS (SELECT DISTINCT id, x.product_id AS p FROM (SELECT id, unnest(line_items) AS x FROM o WHERE status IN ('completed', 'processing'))
      WHERE x.product_id > 0 AND x.quantity > 0),
n AS (SELECT p, count(*) AS own FROM b GROUP BY p),
pairs AS (SELECT a.p AS product_id, c.p AS offer_id, count(*) AS orders FROM b a JOIN b c ON a.id = c.id AND a.p <> c.p GROUP BY ALL)
SELECT product_id, offer_id, orders, orders / n.own AS confidence,
       orders / n.own / (m.own / (SELECT count(DISTINCT id) FROM b)) AS lift
FROM pairs JOIN n ON n.p = product_id JOIN n m ON m.p = offer_id
"""
