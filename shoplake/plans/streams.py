"""Streaming webhook jobs run to completion over the landed requests.

Each call starts the stream with an ``availableNow`` trigger, so it processes
everything landed so far and stops; run again, it continues from its
checkpoint. Without explicit folders, state and output go to a fresh folder
under the session's checkpoint root.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import catalogue as cat
from shoplake.operators.contacts import apply_fields, field_actions, stored_fields
from shoplake.operators.webhooks import LAST_ORDERED_FIELD
from shoplake.plans.crm import (COMPLIMENTARY_ORDERS_SQL, LAST_ORDERED_ITEM_SQL, PAYMENT_DATE_SHIFT_SQL, PRODUCT_FIELD_DELTAS_SQL,
                                SUBSCRIPTION_COUNTER_SQL, WEBHOOK_FACTS_SQL, last_ordered_item)
from shoplake.session import scratch_path
from shoplake.sources.sinks import to_outbox
from shoplake.sources.tables import read_documents, read_table, table_path
from shoplake.streaming import webhooks as st


def _paths(spark: SparkSession, work: str | None, name: str) -> str:
    return work or scratch_path(spark, name)


def contact_product_totals(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Running CRM product counters per (contact, field) from the order webhook stream."""
    work = _paths(spark, work, "product-totals")
    classified = cat.classify(cat.catalogue_skus(read_table(spark, base, "shop_products")))
    return st.run_product_totals(spark, table_path(base, "webhook_requests"), read_table(spark, base, "crm_contacts"),
                                 classified, f"{work}/totals", f"{work}/outbox", f"{work}/_checkpoint")


def subscription_counter(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Subscription counter (field 21) per contact, floored at 0, from the subscription webhook stream."""
    work = _paths(spark, work, "counter")
    return st.run_counter(spark, table_path(base, "webhook_requests"), read_table(spark, base, "crm_contacts"),
                          f"{work}/counter", f"{work}/outbox", f"{work}/_checkpoint")


def webhook_delivery_log(spark: SparkSession, base: str, work: str | None = None, verify: bool = False) -> DataFrame:
    """One log row per webhook request with its outcome, appended to a date-partitioned log."""
    work = _paths(spark, work, "delivery-log")
    return st.run_delivery_log(spark, table_path(base, "webhook_requests"), read_table(spark, base, "crm_contacts"),
                               read_table(spark, base, "shop_products"), f"{work}/log", f"{work}/_checkpoint", verify)


def webhook_outbox(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Every outbound CRM, shop and audience action of the webhook stream, as outbox rows."""
    work = _paths(spark, work, "webhook-outbox")
    products = read_table(spark, base, "shop_products")
    classified = cat.classify(cat.catalogue_skus(products))
    return st.run_outbox(spark, table_path(base, "webhook_requests"), read_table(spark, base, "crm_contacts"),
                         classified, read_documents(spark, base, "shop_customers"), products,
                         f"{work}/outbox", f"{work}/_checkpoint")


def contact_state_after_outbox(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """CRM field values of every contact once all queued actions are applied, to reconcile with the CRM's own export."""
    work = _paths(spark, work, "contact-state")
    contact_product_totals(spark, base, f"{work}/products")
    subscription_counter(spark, base, f"{work}/counter")
    last = last_ordered_item(spark, base).withColumn("field", F.lit(LAST_ORDERED_FIELD))
    queue = to_outbox(last, "crm", F.concat_ws(":", "contact_id", "field"), "set_field", ["contact_id", "field", "value"])
    queue.write.mode("overwrite").partitionBy("channel").parquet(f"{work}/last/outbox/batch=0")
    queued = [spark.read.schema("channel string, key string, action string, payload string, batch int").parquet(f"{work}/{part}/outbox")
              for part in ("products", "counter", "last")]
    actions = field_actions(reduce(DataFrame.unionByName, queued))
    return apply_fields(stored_fields(read_table(spark, base, "crm_contacts")), actions)


# Reference SQL (DuckDB): the final state of the streams over all landed requests.
# The stream of the counter ends where the batch form does.
STREAM_SUBSCRIPTION_COUNTER_SQL = SUBSCRIPTION_COUNTER_SQL

CONTACT_PRODUCT_TOTALS_SQL = f"""
WITH d AS ({PRODUCT_FIELD_DELTAS_SQL}),
sums AS (SELECT contact_id, field, sum(delta) AS added FROM d GROUP BY contact_id, field),
stored AS (SELECT contact_id, f.field AS field, first(f.value) AS raw
           FROM (SELECT contact_id, unnest(fields) AS f FROM crm_contacts) GROUP BY contact_id, f.field),
j AS (SELECT s.contact_id, s.field, s.added, st.raw,
             CASE WHEN st.raw IS NOT NULL AND regexp_matches(trim(st.raw), '^[0-9]+$')
                  THEN CAST(trim(st.raw) AS BIGINT) ELSE 0 END AS start
      FROM sums s LEFT JOIN stored st ON st.contact_id = s.contact_id AND st.field = s.field)
SELECT contact_id, field, CAST(start + added AS BIGINT) AS value, start + added <> start AS changed,
       raw IS NULL AS created
FROM j
"""

CONTACT_STATE_SQL = f"""
WITH stored AS (SELECT contact_id, f.field AS field, last(f.value ORDER BY i) AS stored
                FROM (SELECT contact_id, unnest(fields) AS f, generate_subscripts(fields, 1) AS i FROM crm_contacts) GROUP BY ALL),
t AS ({CONTACT_PRODUCT_TOTALS_SQL}), c AS ({STREAM_SUBSCRIPTION_COUNTER_SQL}), l AS ({LAST_ORDERED_ITEM_SQL}),
sent AS (SELECT contact_id, field, CAST(value AS VARCHAR) AS value FROM t WHERE changed OR created
         UNION ALL SELECT contact_id, 21, CAST(value AS VARCHAR) FROM c WHERE steps > 0
         UNION ALL SELECT contact_id, 13, value FROM l)
SELECT coalesce(s.contact_id, a.contact_id) AS contact_id, coalesce(s.field, a.field) AS field, s.stored,
       CASE WHEN a.contact_id IS NOT NULL THEN a.value ELSE s.stored END AS value
FROM stored s FULL JOIN sent a ON a.contact_id = s.contact_id AND a.field = s.field
"""

# One log row per request: invalid (400) when the body does not decode, else 200
# with success or error from the route's handler.
WEBHOOK_DELIVERY_LOG_SQL = f"""
WITH r AS (SELECT *, lower(trim(split_part(content_type, ';', 1))) AS ct FROM webhook_requests),
v AS (SELECT *, CASE WHEN octet_length(body) = 0 OR body IS NULL THEN false
                     WHEN ct = 'application/json' THEN
                       CASE WHEN coalesce(try(json_valid(decode(body))), false)
                            THEN json_type(decode(body)) = 'OBJECT' ELSE false END
                     WHEN ct = 'application/x-www-form-urlencoded' THEN
                       try(decode(body)) IS NOT NULL
                       AND NOT regexp_matches(decode(body), '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)')
                     ELSE false END AS valid
      FROM r),
idx AS (SELECT lower(trim(email)) AS email, min(contact_id) AS contact_id FROM crm_contacts
        WHERE trim(email) <> '' GROUP BY 1),
j AS (SELECT v.*, CASE WHEN v.valid AND v.ct = 'application/json' THEN decode(v.body) END AS doc FROM v),
e AS (SELECT j.*, nullif(lower(trim(json_extract_string(doc, '$.billing.email'))), '') AS email FROM j),
free AS ({COMPLIMENTARY_ORDERS_SQL}),
shift AS (SELECT request_id, action FROM ({PAYMENT_DATE_SHIFT_SQL})),
facts AS ({WEBHOOK_FACTS_SQL}),
s AS (SELECT e.request_id, e.route, e.source, e.received_at, e.valid,
        CASE WHEN e.route IN ('crm/product-fields', 'crm/product-tags', 'crm/subscription-up',
                              'crm/subscription-down', 'crm/subscriber-tag')
               THEN e.email IS NULL OR idx.contact_id IS NULL
             WHEN e.route = 'crm/free-product' THEN free.request_id IS NULL
             WHEN e.route = 'shop/payment-date-shift' THEN coalesce(shift.action = 'error', true)
             WHEN e.route = 'ads/audience' THEN trim(coalesce(json_extract_string(e.doc, '$.billing.email'), '')) = ''
             ELSE false END AS failed
      FROM e LEFT JOIN idx ON idx.email = e.email LEFT JOIN free ON free.request_id = e.request_id
      LEFT JOIN shift ON shift.request_id = e.request_id)
SELECT s.request_id, s.route, s.source, s.received_at AS processed_at,
       CASE WHEN NOT s.valid THEN 400 ELSE 200 END AS status_code,
       CASE WHEN NOT s.valid THEN 'invalid' WHEN s.failed THEN 'error' ELSE 'success' END AS status,
       facts.kind, facts.billing_email, facts.order_id, facts.subscription_id
FROM s LEFT JOIN facts ON facts.request_id = s.request_id
"""
