"""Jobs that find stuck orders, so that somebody or something can chase them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import followup
from shoplake.plans.sql_parts import email as _email, latest as _latest, ts as _ts
from shoplake.session import scratch_path
from shoplake.sources.sinks import read_written, to_outbox, write_outbox
from shoplake.sources.tables import read_documents, read_table

AS_OF = "2025-01-01 00:00:00"


def lost_order_events(spark: SparkSession, base: str, outbox: str | None = None) -> DataFrame:
    """Orders that never reached the CRM on a route, each queued once for replay."""
    outbox = outbox or scratch_path(spark, "outbox")
    lost = followup.lost_events(read_documents(spark, base, "shop_orders"), read_table(spark, base, "webhook_requests")).checkpoint(eager=True)
    queued = read_written(spark, f"{outbox}/channel=replay")
    events = to_outbox(lost, "replay", F.col("order_id"), F.col("route"), lost.columns)
    if queued is not None:
        events = events.join(queued.select("key", "action"), ["key", "action"], "left_anti")
    write_outbox(events, outbox)
    return lost


def unshipped_orders(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Open orders that the distribution centre never received, refused or is late with."""
    return followup.unshipped(read_documents(spark, base, "shop_orders"), read_table(spark, base, "fulfilment_acks"), as_of)


# Reference SQL (DuckDB) over the landed tables. Order webhooks are JSON.
LOST_ORDER_EVENTS_SQL = f"""
WITH {_latest('shop_orders', 'o')},
e AS (SELECT route, decode(body) AS doc FROM webhook_requests
      WHERE lower(trim(split_part(content_type, ';', 1))) = 'application/json' AND octet_length(body) > 0
        AND try(json_valid(decode(body))) AND json_type(decode(body)) = 'OBJECT'),
arrived AS (SELECT DISTINCT route, TRY_CAST(json_extract_string(doc, '$.id') AS BIGINT) AS id FROM e)
SELECT o.id AS order_id, r.route, o.status, {_email('o.billing.email')} AS email, {_ts('o.date_modified')} AS changed_at
FROM o, (VALUES ('crm/product-fields'), ('crm/product-tags')) r(route)
WHERE NOT EXISTS (SELECT 1 FROM arrived a WHERE a.id = o.id AND a.route = r.route)
"""

UNSHIPPED_ORDERS_SQL = f"""
WITH {_latest('shop_orders', 'o')},
a AS (SELECT order_id, fulfilment_id, lower(trim(status)) AS centre_status, true AS answered,
             CASE WHEN regexp_matches(split_part(shipment_date, 'T', 1), '^\\d{{4}}-\\d{{2}}-\\d{{2}}$')
                  THEN TRY_CAST(split_part(shipment_date, 'T', 1) AS DATE) END AS ship_date
      FROM fulfilment_acks
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY forwarded_at DESC NULLS LAST, fetched_at DESC NULLS LAST) = 1),
p AS (SELECT o.id AS order_id,
        CASE WHEN answered IS NULL AND list_bool_or([m.key = '_monta_order_id' AND trim(coalesce(m.value, '')) <> '' FOR m IN o.meta_data]) THEN 'lost'
             WHEN answered IS NULL AND o.status = 'processing' THEN 'not_forwarded'
             WHEN centre_status = 'cancelled' THEN 'refused'
             WHEN centre_status IS DISTINCT FROM 'shipped' AND (ship_date IS NULL OR ship_date < DATE '2025-01-01') THEN 'late' END AS problem,
        fulfilment_id, centre_status, ship_date, {_email('o.billing.email')} AS email
      FROM o LEFT JOIN a ON a.order_id = o.id WHERE o.status IN ('pending', 'on-hold', 'processing'))
SELECT * FROM p WHERE problem IS NOT NULL
"""
