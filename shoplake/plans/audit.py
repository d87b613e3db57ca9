"""Price audit jobs over landed subscription documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import audit
from shoplake.session import scratch_path, store
from shoplake.sources.sinks import write_report
from shoplake.sources.tables import read_documents


def price_deviations(spark: SparkSession, base: str, target: str = audit.TARGET_PRICE) -> DataFrame:
    """Lines of active subscriptions whose unit price differs from ``target``."""
    return audit.price_deviations(read_documents(spark, base, "shop_subscriptions"), target)


def total_mismatches(spark: SparkSession, base: str) -> DataFrame:
    """Active subscriptions whose total is not lines plus shipping."""
    return audit.total_mismatches(read_documents(spark, base, "shop_subscriptions"))


def subscription_price_audit(spark: SparkSession, base: str, target: str = audit.TARGET_PRICE,
                             exempt: list[int] | None = None, out: str | None = None) -> DataFrame:
    """Write the price audit as a CSV report and return its rows."""
    subs = read_documents(spark, base, "shop_subscriptions")
    ex = None
    if exempt:
        ex = spark.createDataFrame([(int(i),) for i in exempt], "subscription_id bigint")
    report = store(audit.price_audit(subs, target, ex), "price_audit")
    write_report(report, out or scratch_path(spark, "price_audit_report"))
    return report


# Reference SQL (DuckDB) for the two audits, over the landed tables.
LATEST_SUBSCRIPTIONS_SQL = """
latest AS (SELECT * FROM shop_subscriptions
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1)"""

PRICE_DEVIATIONS_SQL = f"""
WITH {LATEST_SUBSCRIPTIONS_SQL},
lines AS (SELECT id, billing, unnest(line_items) AS li FROM latest WHERE status = 'active')
SELECT id AS subscription_id, li.id AS line_id,
       coalesce(billing.first_name, '') || ' ' || coalesce(billing.last_name, '') AS customer_name,
       li.name AS product, CAST(CAST(li.price AS VARCHAR) AS DECIMAL(18,2)) AS price
FROM lines
WHERE li.price IS NULL OR CAST(CAST(li.price AS VARCHAR) AS DECIMAL(18,2)) <> 29.99
"""

TOTAL_MISMATCHES_SQL = f"""
WITH {LATEST_SUBSCRIPTIONS_SQL},
sums AS (SELECT id, billing, total, shipping_total,
                (SELECT coalesce(sum(coalesce(TRY_CAST(trim(x.subtotal) AS DECIMAL(18,2)), 0)), 0)
                 FROM unnest(line_items) AS t(x)) AS lines
         FROM latest WHERE status = 'active')
SELECT id AS subscription_id,
       coalesce(billing.first_name, '') || ' ' || coalesce(billing.last_name, '') AS customer_name,
       'Totaal' AS product, coalesce(TRY_CAST(trim(total) AS DECIMAL(18,2)), 0) AS price,
       CAST(lines + coalesce(TRY_CAST(trim(shipping_total) AS DECIMAL(18,2)), 0) AS DECIMAL(18,2)) AS expected
FROM sums
WHERE coalesce(TRY_CAST(trim(total) AS DECIMAL(18,2)), 0)
      <> lines + coalesce(TRY_CAST(trim(shipping_total) AS DECIMAL(18,2)), 0)
"""

SUBSCRIPTION_PRICE_AUDIT_SQL = f"""
SELECT subscription_id, customer_name, product, price, 'price' AS kind FROM ({PRICE_DEVIATIONS_SQL})
UNION ALL
SELECT subscription_id, customer_name, product, price, 'total' AS kind FROM ({TOTAL_MISMATCHES_SQL})
"""
