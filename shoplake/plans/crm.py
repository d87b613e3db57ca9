"""Catalogue, CRM and webhook jobs over landed webhook requests (batch replay)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import catalogue as cat
from shoplake.operators import webhooks as wh
from shoplake.session import scratch_path, store
from shoplake.sources.sinks import to_outbox, write_outbox
from shoplake.sources.tables import read_documents, read_table


def _catalogue(spark: SparkSession, base: str) -> DataFrame:
    return cat.build_catalogue(read_table(spark, base, "shop_products"))


def classified_catalogue(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue SKUs with category, family, CRM field and discount flag."""
    return cat.classify(cat.catalogue_skus(read_table(spark, base, "shop_products")))


def build_catalogue(spark: SparkSession, base: str) -> DataFrame:
    """SKU to product id from the product documents."""
    return _catalogue(spark, base)


def classify_products(spark: SparkSession, base: str) -> DataFrame:
    """Category, family, CRM field and discount flag per catalogue SKU."""
    return classified_catalogue(spark, base)


def base_product(spark: SparkSession, base: str) -> DataFrame:
    """Base product name per catalogue SKU."""
    return cat.base_products(cat.catalogue_skus(read_table(spark, base, "shop_products")))


def _requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "webhook_requests")


def _contacts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "crm_contacts")


def decode_webhooks(spark: SparkSession, base: str) -> DataFrame:
    """Decoded payload map per request, with validity and reason."""
    return wh.decode(_requests(spark, base)).select("request_id", "route", "valid", "reason", "payload")


def verify_signatures(spark: SparkSession, base: str, secret: str = wh.SECRET) -> DataFrame:
    """Whether each request carries the right HMAC signature."""
    return wh.signatures(_requests(spark, base), secret)


def webhook_facts(spark: SparkSession, base: str) -> DataFrame:
    """Log facts of each valid JSON webhook."""
    return wh.facts(_requests(spark, base))


def resolve_contacts(spark: SparkSession, base: str) -> DataFrame:
    """CRM contact of each CRM-bound webhook, or why there is none."""
    return wh.resolve_contacts(_requests(spark, base), _contacts(spark, base))


def product_field_deltas(spark: SparkSession, base: str) -> DataFrame:
    """CRM counter increments per order-webhook line."""
    return wh.product_field_deltas(_requests(spark, base), _contacts(spark, base),
                                   classified_catalogue(spark, base))


def last_ordered_item(spark: SparkSession, base: str) -> DataFrame:
    """CRM field 13 per contact from its latest classified order webhook."""
    return wh.last_ordered(_requests(spark, base), _contacts(spark, base), classified_catalogue(spark, base))


def basket_tags(spark: SparkSession, base: str) -> DataFrame:
    """CRM tags per order webhook from the categories in the basket."""
    return wh.basket_tags(_requests(spark, base), _contacts(spark, base), classified_catalogue(spark, base))


def subscriber_tags(spark: SparkSession, base: str) -> DataFrame:
    """Contacts that receive the subscriber tag."""
    return wh.subscriber_tags(_requests(spark, base), _contacts(spark, base))


def subscription_counter_batch(spark: SparkSession, base: str) -> DataFrame:
    """Floored subscription counter per contact, computed in one batch pass."""
    return wh.floored_counter(wh.counter_steps(_requests(spark, base), _contacts(spark, base)),
                              _contacts(spark, base))


def _queued(rows: DataFrame, channel: str, action: str, outbox: str | None) -> DataFrame:
    """Queue each row for its channel, keyed by its first column, and return the rows."""
    rows = store(rows, action)
    write_outbox(to_outbox(rows, channel, F.col(rows.columns[0]), action, rows.columns),
                 outbox or scratch_path(rows.sparkSession, "outbox"))
    return rows


def payment_date_shift(spark: SparkSession, base: str, outbox: str | None = None) -> DataFrame:
    """Next payment date 7 days earlier for iDEAL and Bancontact subscriptions, queued for the shop."""
    return _queued(wh.payment_date_shift(_requests(spark, base)), "shop", "shift_payment_date", outbox)


def audience_hashes(spark: SparkSession, base: str, outbox: str | None = None) -> DataFrame:
    """Hashed audience records from customer webhooks, queued for the advertising audience."""
    return _queued(wh.audience_hashes(_requests(spark, base)), "ads", "add_to_audience", outbox)


def complimentary_orders(spark: SparkSession, base: str, outbox: str | None = None) -> DataFrame:
    """Free one-item orders requested by CRM contact events, queued for the shop."""
    orders = wh.complimentary_orders(_requests(spark, base), read_documents(spark, base, "shop_customers"),
                                     read_table(spark, base, "shop_products"))
    return _queued(orders, "shop", "create_order", outbox)


def webhook_dedupe_redeliveries(spark: SparkSession, base: str) -> DataFrame:
    """First request of every delivery id, with the number of copies."""
    return wh.dedupe_redeliveries(_requests(spark, base))




# Reference SQL (DuckDB) for the jobs above, over the landed tables.
BUILD_CATALOGUE_SQL = """
WITH p AS (SELECT trim(sku) AS sku, id FROM shop_products WHERE sku IS NOT NULL AND trim(sku) <> ''),
g AS (SELECT sku, max(id) AS product_id, min(id) AS first_id FROM p GROUP BY sku)
SELECT sku, product_id, CAST(row_number() OVER (ORDER BY first_id) - 1 AS INTEGER) AS position FROM g
"""

WEBHOOK_DEDUPE_REDELIVERIES_SQL = """
SELECT delivery_id, arg_min(request_id, (received_at, request_id)) AS request_id, min(received_at) AS received_at,
       arg_min(route, (received_at, request_id)) AS route, count(*) AS copies
FROM webhook_requests GROUP BY delivery_id
"""

CLASSIFY_PRODUCTS_SQL = """
WITH p AS (SELECT trim(sku) AS sku, id FROM shop_products WHERE sku IS NOT NULL AND trim(sku) <> ''),
c AS (SELECT sku, max(id) AS product_id FROM p GROUP BY sku),
f AS (SELECT sku, product_id,
        CASE WHEN contains(sku, 'CHAL') THEN 'Challenge'
             WHEN regexp_matches(sku, 'P28|P56|K4|K8|W4|W8|M4|M8|P-|K-|W-|M-') THEN 'Originals'
             WHEN regexp_matches(sku, 'F12|B12|C12|G12|F-|B-|C-|G-') THEN 'Frisdrank'
             WHEN regexp_matches(sku, 'Starter|S-') THEN 'Starter' END AS category,
        CASE WHEN regexp_matches(sku, 'K4|K8|K-') THEN 'K4' WHEN regexp_matches(sku, 'W4|W8|W-') THEN 'W4'
             WHEN regexp_matches(sku, 'M4|M8|M-|MP-XL') THEN 'M4' WHEN regexp_matches(sku, 'P28|P56|P-|X2|C2') THEN 'P28'
             WHEN regexp_matches(sku, 'Starter|S-|S-XL|S-ACTIE_X') THEN 'S'
             WHEN regexp_matches(sku, 'F12|F-|F-X2|F-XL') THEN 'F12' WHEN regexp_matches(sku, 'B12|B-') THEN 'B12'
             WHEN regexp_matches(sku, 'C12|C-') THEN 'C12' WHEN regexp_matches(sku, 'G12|G-') THEN 'G12' END AS family,
        regexp_matches(sku, 'ACTIE|X2|XL|korting|-A|-B|K8|M8|W8|56|halfjaar|jaar') AS discount
      FROM c)
SELECT sku, product_id, category, family,
       CASE family WHEN 'K4' THEN 8 WHEN 'W4' THEN 9 WHEN 'M4' THEN 10 WHEN 'P28' THEN 18 WHEN 'S' THEN 19
         WHEN 'F12' THEN 17 WHEN 'B12' THEN 14 WHEN 'C12' THEN 15 WHEN 'G12' THEN 20 END AS field, discount
FROM f
"""

BASE_PRODUCT_SQL = """
WITH c AS (SELECT DISTINCT trim(sku) AS sku FROM shop_products WHERE sku IS NOT NULL AND trim(sku) <> ''),
u AS (SELECT sku, upper(sku) AS s FROM c)
SELECT sku, CASE WHEN regexp_matches(s, 'Starter|S-|S-XL|S-ACTIE_X') THEN 'Starter'
                 WHEN regexp_matches(s, 'P28|P56|P-|X2|C2') THEN 'Probiotica'
                 WHEN regexp_matches(s, 'W4|W8|W-') THEN 'Waterkefir'
                 WHEN regexp_matches(s, 'K4|K8|K-') THEN 'Kombucha'
                 WHEN regexp_matches(s, 'M4|M8|M-|MP-XL') THEN 'Mix Originals'
                 WHEN regexp_matches(s, 'G12|G-') THEN 'Gember' WHEN regexp_matches(s, 'C12|C-') THEN 'Citroen'
                 WHEN regexp_matches(s, 'B12|B-') THEN 'Bloem' WHEN regexp_matches(s, 'F12|F-|F-X2|F-XL') THEN 'Frisdrank Mix'
                 ELSE 'unknown' END AS base_product
FROM u
"""

# Valid JSON object bodies of the CRM routes, with the normalised billing email.
_CRM_EVENTS_SQL = """
events AS (SELECT request_id, route, received_at, decode(body) AS doc,
                  nullif(lower(trim(json_extract_string(decode(body), '$.billing.email'))), '') AS email
           FROM webhook_requests
           WHERE lower(trim(split_part(content_type, ';', 1))) = 'application/json' AND octet_length(body) > 0
             AND try(json_valid(decode(body))) AND json_type(decode(body)) = 'OBJECT'),
idx AS (SELECT lower(trim(email)) AS email, min(contact_id) AS contact_id FROM crm_contacts
        WHERE trim(email) <> '' GROUP BY 1)"""

RESOLVE_CONTACTS_SQL = f"""
WITH {_CRM_EVENTS_SQL}
SELECT e.request_id, e.email, idx.contact_id,
       CASE WHEN e.email IS NULL THEN 'no_email' WHEN idx.contact_id IS NULL THEN 'no_contact' ELSE 'ok' END AS outcome
FROM events e LEFT JOIN idx ON idx.email = e.email
WHERE e.route IN ('crm/product-fields', 'crm/product-tags', 'crm/subscription-up', 'crm/subscription-down',
                  'crm/subscriber-tag')
"""

SUBSCRIBER_TAGS_SQL = f"""
WITH {_CRM_EVENTS_SQL}
SELECT DISTINCT idx.contact_id, 115 AS tag, list_contains(c.tags, 115) AS already
FROM events e JOIN idx ON idx.email = e.email JOIN crm_contacts c ON c.contact_id = idx.contact_id
WHERE e.route = 'crm/subscriber-tag' AND json_extract_string(e.doc, '$.status') IN ('active', 'processing')
"""

AUDIENCE_HASHES_SQL = """
WITH e AS (SELECT request_id, decode(body) AS doc FROM webhook_requests
           WHERE route = 'ads/audience' AND lower(trim(split_part(content_type, ';', 1))) = 'application/json'
             AND octet_length(body) > 0 AND try(json_valid(decode(body))) AND json_type(decode(body)) = 'OBJECT')
SELECT request_id,
       sha256(lower(trim(coalesce(json_extract_string(doc, '$.billing.email'), '')))) AS email,
       sha256(lower(trim(coalesce(json_extract_string(doc, '$.billing.phone'), '')))) AS phone,
       sha256(lower(trim(coalesce(json_extract_string(doc, '$.billing.first_name'), '')))) AS fn,
       sha256(lower(trim(coalesce(json_extract_string(doc, '$.billing.last_name'), '')))) AS ln,
       sha256(lower(trim(coalesce(json_extract_string(doc, '$.billing.city'), '')))) AS ct,
       sha256(lower(trim(coalesce(json_extract_string(doc, '$.billing.state'), '')))) AS st,
       sha256(lower(trim(coalesce(json_extract_string(doc, '$.billing.postcode'), '')))) AS zip,
       sha256(lower(trim(coalesce(json_extract_string(doc, '$.billing.country'), '')))) AS country
FROM e WHERE trim(coalesce(json_extract_string(doc, '$.billing.email'), '')) <> ''
"""

PAYMENT_DATE_SHIFT_SQL = r"""
WITH e AS (SELECT request_id, decode(body) AS doc FROM webhook_requests
           WHERE route = 'shop/payment-date-shift' AND lower(trim(split_part(content_type, ';', 1))) = 'application/json'
             AND octet_length(body) > 0 AND try(json_valid(decode(body))) AND json_type(decode(body)) = 'OBJECT'),
x AS (SELECT request_id, TRY_CAST(trim(json_extract_string(doc, '$.id')) AS BIGINT) AS subscription_id,
             json_extract_string(doc, '$.payment_method_title') AS method,
             CASE WHEN regexp_matches(trim(json_extract_string(doc, '$.next_payment_date_gmt')),
                                      '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:?\d{2})?$')
                  THEN try_strptime(substr(trim(json_extract_string(doc, '$.next_payment_date_gmt')), 1, 19),
                                    '%Y-%m-%dT%H:%M:%S') END AS nxt
      FROM e)
SELECT request_id, subscription_id, method,
       CASE WHEN coalesce(method IN ('iDEAL', 'Bancontact'), false) = false THEN 'none'
            WHEN subscription_id IS NULL OR nxt IS NULL THEN 'error' ELSE 'shift' END AS action,
       CASE WHEN coalesce(method IN ('iDEAL', 'Bancontact'), false) AND subscription_id IS NOT NULL
                 AND nxt IS NOT NULL THEN nxt - INTERVAL 7 DAY END AS new_next_payment
FROM x
"""

PRODUCT_FIELD_DELTAS_SQL = f"""
WITH {_CRM_EVENTS_SQL},
cls AS ({CLASSIFY_PRODUCTS_SQL}),
ev AS (SELECT e.request_id, idx.contact_id, e.doc FROM events e JOIN idx ON idx.email = e.email
       WHERE e.route = 'crm/product-fields'),
pos AS (SELECT request_id, contact_id, doc,
               unnest(range(CAST(coalesce(json_array_length(doc, '$.line_items'), 0) AS BIGINT))) AS line_pos FROM ev),
li AS (SELECT request_id, contact_id, CAST(line_pos AS INTEGER) AS line_pos,
              json_extract(doc, '$.line_items[' || line_pos || ']') AS li FROM pos),
l AS (SELECT li.request_id, li.contact_id, li.line_pos, cls.family, cls.field, coalesce(cls.discount, false) AS discount,
             CASE WHEN cls.family IS NOT NULL
                  THEN TRY_CAST(trim(json_extract_string(li.li, '$.quantity')) AS BIGINT) ELSE 0 END AS units,
             coalesce(list_contains(json_extract_string(li.li, '$.meta_data[*].key'), '_bump_purchase'), false) AS bump,
             coalesce(list_contains(json_extract_string(li.li, '$.meta_data[*].key'), '_fkcart_upsell'), false) AS upsell
      FROM li LEFT JOIN cls
        ON cls.product_id = TRY_CAST(trim(json_extract_string(li.li, '$.product_id')) AS BIGINT))
SELECT request_id, line_pos, contact_id, field, units AS delta FROM l WHERE family IS NOT NULL
UNION ALL SELECT request_id, line_pos, contact_id, 11, units FROM l WHERE discount
UNION ALL SELECT request_id, line_pos, contact_id, 12, units FROM l WHERE bump
UNION ALL SELECT request_id, line_pos, contact_id, 22, units FROM l WHERE upsell
"""

# Per event with classified lines: P_<family> per line in order; the latest event per contact wins.
LAST_ORDERED_ITEM_SQL = f"""
WITH {_CRM_EVENTS_SQL},
cls AS ({CLASSIFY_PRODUCTS_SQL}),
ev AS (SELECT e.request_id, e.received_at, idx.contact_id, e.doc FROM events e JOIN idx ON idx.email = e.email
       WHERE e.route = 'crm/product-fields'),
pos AS (SELECT request_id, received_at, contact_id, doc,
               unnest(range(CAST(coalesce(json_array_length(doc, '$.line_items'), 0) AS BIGINT))) AS line_pos FROM ev),
l AS (SELECT p.request_id, p.received_at, p.contact_id, p.line_pos, cls.family
      FROM pos p JOIN cls ON cls.product_id = TRY_CAST(trim(json_extract_string(
          json_extract(p.doc, '$.line_items[' || p.line_pos || ']'), '$.product_id')) AS BIGINT)
      WHERE cls.family IS NOT NULL),
per AS (SELECT request_id, received_at, contact_id, string_agg('P_' || family, ',' ORDER BY line_pos) AS value
        FROM l GROUP BY request_id, received_at, contact_id)
SELECT contact_id, arg_max(value, (received_at, request_id)) AS value,
       arg_max(request_id, (received_at, request_id)) AS request_id
FROM per GROUP BY contact_id
"""

BASKET_TAGS_SQL = f"""
WITH {_CRM_EVENTS_SQL},
cls AS ({CLASSIFY_PRODUCTS_SQL}),
ev AS (SELECT e.request_id, idx.contact_id, e.doc FROM events e JOIN idx ON idx.email = e.email
       WHERE e.route = 'crm/product-tags'),
pos AS (SELECT request_id, doc,
               unnest(range(CAST(coalesce(json_array_length(doc, '$.line_items'), 0) AS BIGINT))) AS line_pos FROM ev),
cats AS (SELECT p.request_id, list_distinct(list(cls.category)) AS c
         FROM pos p JOIN cls ON cls.product_id = TRY_CAST(trim(json_extract_string(
             json_extract(p.doc, '$.line_items[' || p.line_pos || ']'), '$.product_id')) AS BIGINT)
         WHERE cls.category IS NOT NULL GROUP BY p.request_id),
lab AS (SELECT ev.request_id, ev.contact_id, coalesce(cats.c, []) AS c FROM ev LEFT JOIN cats USING (request_id)),
tag AS (SELECT request_id, contact_id,
          CASE WHEN list_contains(c, 'Challenge')
                 THEN [CASE x WHEN 'Frisdrank' THEN 'a14_extra_frisdrank' ELSE x END
                       FOR x IN c IF x NOT IN ('Originals', 'Starter')]
               WHEN list_contains(c, 'Originals')
                 THEN [CASE x WHEN 'Starter' THEN 'a14_extra_starter' WHEN 'Frisdrank' THEN 'a14_extra_frisdrank'
                       ELSE x END FOR x IN c]
               WHEN list_contains(c, 'Starter') AND list_contains(c, 'Frisdrank')
                 THEN [CASE x WHEN 'Frisdrank' THEN 'a3_extra_frisdrank' ELSE x END FOR x IN c]
               ELSE c END AS labels FROM lab)
SELECT request_id, contact_id,
       list_sort(list_distinct([CASE x WHEN 'Challenge' THEN 101 WHEN 'Originals' THEN 102 WHEN 'Frisdrank' THEN 112
                                  WHEN 'Starter' THEN 114 WHEN 'a14_extra_starter' THEN 136
                                  WHEN 'a14_extra_frisdrank' THEN 137 WHEN 'a3_extra_frisdrank' THEN 138 END
                                FOR x IN labels])) AS tags
FROM tag
"""

# Floored counter: with running sum S of the +1/-1 steps in event order and start x0,
# the value after the last step is S - least(-x0, min running S).
SUBSCRIPTION_COUNTER_SQL = f"""
WITH {_CRM_EVENTS_SQL},
ev AS (SELECT e.request_id, e.received_at, idx.contact_id,
              CASE WHEN e.route = 'crm/subscription-up'
                        AND json_extract_string(e.doc, '$.status') IN ('active', 'processing', 'on-hold') THEN 1
                   WHEN e.route = 'crm/subscription-down'
                        AND json_extract_string(e.doc, '$.status') IN ('expired', 'cancelled', 'pending-cancel') THEN -1
                   ELSE 0 END AS step
       FROM events e JOIN idx ON idx.email = e.email
       WHERE e.route IN ('crm/subscription-up', 'crm/subscription-down')),
run AS (SELECT *, sum(step) OVER (PARTITION BY contact_id ORDER BY received_at, request_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s FROM ev),
start AS (SELECT contact_id,
                 coalesce(TRY_CAST(CASE WHEN regexp_matches(trim(list_filter(fields, lambda f: f.field = 21)[1].value),
                                                            '^[0-9]+$')
                                        THEN trim(list_filter(fields, lambda f: f.field = 21)[1].value) END
                                   AS BIGINT), 0) AS x0
          FROM crm_contacts)
SELECT r.contact_id, CAST(sum(step) - least(-coalesce(any_value(st.x0), 0), min(s)) AS BIGINT) AS value,
       count(*) FILTER (WHERE step <> 0) AS steps
FROM run r LEFT JOIN start st ON st.contact_id = r.contact_id GROUP BY r.contact_id
"""

WEBHOOK_FACTS_SQL = """
WITH e AS (SELECT request_id, decode(body) AS doc FROM webhook_requests
           WHERE lower(trim(split_part(content_type, ';', 1))) = 'application/json' AND octet_length(body) > 0
             AND try(json_valid(decode(body))) AND json_type(decode(body)) = 'OBJECT'),
k AS (SELECT request_id, doc,
        (coalesce(json_array_length(doc, '$.line_items'), 0) > 0
         OR coalesce(json_extract_string(doc, '$.total'), '') <> ''
         OR coalesce(json_extract_string(doc, '$.currency'), '') <> '') AS is_doc,
        (coalesce(json_extract_string(doc, '$.billing_period'), '') <> ''
         OR coalesce(json_extract_string(doc, '$.next_payment_date'), '') <> '') AS is_sub,
        TRY_CAST(trim(json_extract_string(doc, '$.id')) AS BIGINT) AS pid FROM e),
f AS (SELECT *, CASE WHEN is_doc AND is_sub THEN 'subscription' WHEN is_doc THEN 'order' ELSE 'customer' END AS kind
      FROM k)
SELECT request_id, kind, CASE WHEN kind = 'order' THEN pid END AS order_id,
       CASE WHEN kind = 'subscription' THEN pid END AS subscription_id,
       CASE WHEN kind = 'customer' THEN pid END AS customer_id,
       json_extract_string(doc, '$.billing.email') AS billing_email,
       json_extract_string(doc, '$.billing.first_name') AS billing_first_name,
       json_extract_string(doc, '$.billing.last_name') AS billing_last_name,
       list_filter([TRY_CAST(trim(x) AS BIGINT) FOR x IN
                    coalesce(json_extract_string(doc, '$.line_items[*].product_id'), [])], lambda v: v IS NOT NULL)
         AS product_ids,
       list_filter(coalesce(json_extract_string(doc, '$.line_items[*].name'), []), lambda v: v IS NOT NULL AND v <> '')
         AS product_names,
       TRY_CAST(trim(json_extract_string(doc, '$.total')) AS DECIMAL(18,2)) AS order_total,
       json_extract_string(doc, '$.currency') AS currency,
       coalesce(CASE WHEN trim(json_extract_string(doc, '$.payment_method_title')) = '' THEN NULL
                     ELSE json_extract_string(doc, '$.payment_method_title') END,
                json_extract_string(doc, '$.payment_method')) AS payment_method
FROM f
"""

# Form fields decoded with + as space; the last of a repeated key wins.
COMPLIMENTARY_ORDERS_SQL = """
WITH f AS (SELECT request_id, generate_subscripts(string_split(decode(body), '&'), 1) AS i,
                  unnest(string_split(decode(body), '&')) AS pair
           FROM webhook_requests
           WHERE route = 'crm/free-product' AND octet_length(body) > 0
             AND lower(trim(split_part(content_type, ';', 1))) = 'application/x-www-form-urlencoded'),
kv AS (SELECT request_id, i,
              regexp_replace(url_decode(replace(split_part(pair, '=', 1), '+', ' ')),
                             '^([^\\[\\]]+)\\[([^\\[\\]]*)\\]$', '\\1.\\2') AS k,
              CASE WHEN contains(pair, '=') THEN url_decode(replace(substr(pair, strpos(pair, '=') + 1), '+', ' '))
                   ELSE '' END AS v
       FROM f WHERE pair <> ''),
last AS (SELECT request_id, k, arg_max(v, i) AS v FROM kv GROUP BY request_id, k),
ev AS (SELECT request_id, trim(max(v) FILTER (WHERE k = 'contact.email')) AS email,
              max(v) FILTER (WHERE k = 'contact.first_name') AS first_name,
              coalesce(TRY_CAST(trim(max(v) FILTER (WHERE k = 'product_id')) AS BIGINT), 107586) AS product_id
       FROM last GROUP BY request_id),
cust AS (SELECT lower(trim(email)) AS e, min(id) AS customer_id
         FROM (SELECT * FROM shop_customers
               QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1)
         WHERE trim(email) <> '' GROUP BY 1)
SELECT ev.request_id, ev.email, ev.first_name, coalesce(cust.customer_id, 0) AS customer_id, ev.product_id,
       1 AS quantity, 'completed' AS status, true AS paid
FROM ev LEFT JOIN cust ON cust.e = lower(ev.email)
WHERE coalesce(ev.email, '') <> '' AND ev.product_id IN (SELECT id FROM shop_products)
"""


def _hmac_sql(secret: str, message: str) -> str:
    """DuckDB: base64 HMAC-SHA256 built from SHA-256 with the inner and outer key pads (RFC 2104)."""
    key = secret.encode("utf-8").ljust(64, b"\0")
    inner = bytes(b ^ 0x36 for b in key).hex()
    outer = bytes(b ^ 0x5C for b in key).hex()
    return (f"to_base64(unhex(sha256(unhex('{outer}') || "
            f"unhex(sha256(unhex('{inner}') || {message})))))")


VERIFY_SIGNATURES_SQL = f"""
SELECT request_id, coalesce(signature = {_hmac_sql(wh.SECRET, 'body')}, false) AS signature_ok
FROM webhook_requests
"""
