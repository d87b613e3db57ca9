"""Jobs for finance and product safety: margins, VAT and batch recalls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import bookkeeping, recall
from shoplake.plans.sql_parts import clean as _clean, email as _email, latest as _latest, money as _money, ts as _ts
from shoplake.sources.tables import read_documents, read_table


def order_margins(spark: SparkSession, base: str) -> DataFrame:
    """Cost, revenue, margin and margin percentage of every order, for its detail view."""
    return bookkeeping.order_margins(read_documents(spark, base, "shop_orders"), read_table(spark, base, "order_costs"))


def margin_report(spark: SparkSession, base: str) -> DataFrame:
    """What each month's completed orders earned after costs, per sales channel."""
    return bookkeeping.margin_report(read_documents(spark, base, "shop_orders"), read_table(spark, base, "order_costs"))


def vat_return(spark: SparkSession, base: str) -> DataFrame:
    """Quarterly turnover and VAT per billing country."""
    return bookkeeping.vat_return(read_documents(spark, base, "shop_orders"))


def batch_recall(spark: SparkSession, base: str, batches: list[str] | None = None) -> DataFrame:
    """Everyone who received the given production batches, or any."""
    return recall.batch_recall(read_table(spark, base, "fulfilment_batches"), read_documents(spark, base, "shop_orders"), batches)


# Reference SQL (DuckDB) over the landed tables.
_COSTED = f"""{_latest('shop_orders', 'o')},
c AS (SELECT order_id, arg_max(coalesce(cost, ''), updated_at) AS cost FROM order_costs GROUP BY order_id),
m AS (SELECT o.*, {_money('o.total')} - {_money('o.total_tax')} AS revenue, TRY_CAST(trim(c.cost) AS DECIMAL(18,2)) AS spent
      FROM o LEFT JOIN c ON c.order_id = o.id)"""

ORDER_MARGINS_SQL = f"""
WITH {_COSTED}
SELECT id AS order_id, spent, revenue, revenue - spent, (revenue - spent)::DOUBLE * 100 / nullif(revenue, 0)::DOUBLE FROM m
"""

MARGIN_REPORT_SQL = f"""
WITH {_COSTED},
g AS (SELECT date_trunc('month', {_ts('date_created')})::DATE AS month, coalesce(created_via, '') AS channel, count(*) AS orders,
             count(*) FILTER (WHERE spent IS NULL) AS uncosted, coalesce(sum(revenue) FILTER (WHERE spent IS NOT NULL), 0) AS revenue,
             coalesce(sum(spent), 0) AS cost FROM m WHERE status = 'completed' GROUP BY 1, 2)
SELECT *, revenue - cost, (revenue - cost)::DOUBLE * 100 / nullif(revenue, 0)::DOUBLE FROM g
"""

VAT_RETURN_SQL = f"""
WITH {_latest('shop_orders', 'o')},
r AS (SELECT date_trunc('quarter', {_ts('date_created')})::DATE AS quarter, coalesce(billing.country, '') AS country, {_money('total')} AS gross,
             (CASE billing.country WHEN 'NL' THEN 0.09 WHEN 'BE' THEN 0.06 ELSE 0 END)::DECIMAL(4,2) AS rate FROM o WHERE status = 'completed'),
v AS (SELECT *, CASE rate WHEN 0 THEN 0 ELSE (gross * 100 * rate * 100 * 2 + sign(gross) * (100 + rate * 100))::BIGINT // (2 * (100 + rate * 100))::BIGINT END
             / 100 AS vat FROM r)
SELECT quarter, country, rate, count(*), sum(gross), sum(vat), sum(gross) - sum(vat) FROM v GROUP BY quarter, country, rate
"""

BATCH_RECALL_SQL = f"""
WITH {_latest('shop_orders', 'o')},
d AS (SELECT row_number() OVER () AS doc, order_id, BatchLines FROM fulfilment_batches),
l AS (SELECT doc, order_id, unnest(BatchLines) AS li FROM d),
t AS (SELECT doc, order_id, trim(li.BatchContent.Title) AS batch, {_clean('li.Sku')} AS sku, coalesce(li.Quantity, 0) AS q,
             CASE WHEN regexp_matches(trim(li.BatchContent.ExpiryDate), '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN TRY_CAST(trim(li.BatchContent.ExpiryDate) AS DATE) END AS x FROM l),
u AS (SELECT batch, order_id, sum(q) AS units FROM t WHERE batch <> '' GROUP BY batch, order_id, doc),
g AS (SELECT batch, order_id, coalesce(list_sort(list(DISTINCT sku) FILTER (WHERE sku IS NOT NULL)), []) AS skus, min(x) AS expiry FROM t GROUP BY ALL)
SELECT batch, order_id, skus, max(units), expiry, {_email('o.billing.email')}, {_clean('o.billing.phone')}
FROM u JOIN g USING (batch, order_id) LEFT JOIN o ON o.id = order_id GROUP BY ALL
"""
