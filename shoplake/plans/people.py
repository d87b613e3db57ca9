"""Jobs about the people behind accounts and orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import people
from shoplake.plans.sql_parts import email as _email, latest as _latest, money as _money
from shoplake.sources.tables import read_documents, read_table


def customer_identities(spark: SparkSession, base: str) -> DataFrame:
    """Which accounts, guest orders and emails belong to one person, with orders and revenue."""
    seen = people.sightings(*(read_table(spark, base, name) for name in ("shop_customers", "shop_orders", "shop_subscriptions")))
    return people.identities(seen, read_documents(spark, base, "shop_orders"))


# Reference SQL (DuckDB) over the landed tables; the chain of links is followed by recursion.
CUSTOMER_IDENTITIES_SQL = f"""
WITH RECURSIVE {_latest('shop_orders', 'o')},
seen AS (SELECT DISTINCT nullif(id, 0) AS c, {_email('email')} AS e FROM shop_customers
         UNION SELECT nullif(customer_id, 0), {_email('billing.email')} FROM shop_orders
         UNION SELECT nullif(customer_id, 0), {_email('billing.email')} FROM shop_subscriptions),
s AS (SELECT * FROM seen WHERE e IS NOT NULL),
reach(a, b) AS (SELECT e, e FROM s UNION SELECT r.a, y.e FROM reach r JOIN s x ON x.e = r.b JOIN s y ON y.c = x.c),
p AS (SELECT a AS email, min(b) AS person FROM reach GROUP BY a),
ids AS (SELECT DISTINCT c, person FROM s JOIN p ON p.email = s.e WHERE c IS NOT NULL),
n AS (SELECT person, count(*) AS accounts FROM ids GROUP BY person),
b AS (SELECT coalesce(p.person, CASE WHEN {_email('o.billing.email')} IS NULL THEN ids.person END) AS person, {_money('o.total')} AS total
      FROM o LEFT JOIN p ON p.email = {_email('o.billing.email')} LEFT JOIN ids ON ids.c = o.customer_id),
t AS (SELECT person, count(*) AS orders, sum(total) AS revenue FROM b GROUP BY person)
SELECT email, p.person, coalesce(accounts, 0), coalesce(orders, 0), coalesce(revenue, 0)
FROM p LEFT JOIN n USING (person) LEFT JOIN t USING (person)
"""
