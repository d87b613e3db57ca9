"""Customer-service actions: subscription edits, fulfilment hand-off, KPIs.

Outbound effects (shop updates, fulfilment orders, notes) are written as outbox
rows; a sender outside Spark delivers them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import edits as ed
from shoplake.operators import fulfilment as ff
from shoplake.operators.statistics import KPIS, kpi_snapshot as kpis
from shoplake.plans.sql_parts import latest as _latest, money as _m, ts as _ts
from shoplake.session import scratch_path
from shoplake.sources.sinks import append_new, read_written, to_outbox, write_outbox
from shoplake.sources.tables import read_documents, read_table

AS_OF = "2025-01-01"


def _edits(spark, base):
    return read_table(spark, base, "subscription_edits")


def _subs(spark, base):
    return read_documents(spark, base, "shop_subscriptions")


def apply_subscription_changes(spark: SparkSession, base: str, outbox: str | None = None) -> DataFrame:
    """Apply change requests in order; accepted changes go to the shop outbox, each once however often this runs."""
    edits, subs = _edits(spark, base), _subs(spark, base)
    result = ed.apply_changes(edits, subs)
    outbox = outbox or scratch_path(spark, "outbox")
    updates = ed.shop_updates(result, edits, subs)
    queued = read_written(spark, f"{outbox}/channel=shop")
    if queued is not None:
        sent = queued.filter("action = 'update_subscription'").select(F.get_json_object("payload", "$.request_id").cast("bigint").alias("request_id"))
        updates = updates.join(sent, "request_id", "left_anti")
    out = to_outbox(updates, "shop", F.col("subscription_id"), "update_subscription",
                    ["request_id", "status", "interval", "period", "next_payment", "end_date", "line_items", "shipping_line",
                     "billing_address", "shipping_address"])
    write_outbox(out.checkpoint(eager=True), outbox)
    return result


def diff_subscription_lines(spark: SparkSession, base: str) -> DataFrame:
    """Keep, drop and add line changes for requested product lists."""
    return ed.diff_lines(_edits(spark, base), _subs(spark, base))


def resolve_shipping_line(spark: SparkSession, base: str) -> DataFrame:
    """Shipping line to send with a subscription update: requested, existing or free flat rate."""
    return ed.resolve_shipping(_edits(spark, base), _subs(spark, base))


def validate_addresses(spark: SparkSession, base: str) -> DataFrame:
    """Missing required fields of requested address changes."""
    return ed.validate_addresses(_edits(spark, base)).drop("address")


def fulfilment_eligibility(spark: SparkSession, base: str, ship_date: str | None = None,
                           as_of: str = AS_OF) -> DataFrame:
    """Whether each order may be forwarded to the distribution centre, with the first failing reason."""
    return ff.eligibility(read_documents(spark, base, "shop_orders"), ship_date or as_of[:10], as_of)


def split_addresses(spark: SparkSession, base: str) -> DataFrame:
    """Street, house number and addition of every order's shipping address."""
    return ff.address_parts(read_documents(spark, base, "shop_orders"))


def fulfilment_orders(spark: SparkSession, base: str, ship_date: str | None = None, as_of: str = AS_OF,
                      outbox: str | None = None, forwarded: str | None = None) -> DataFrame:
    """Send eligible orders once: those in the outbox or recorded as forwarded are skipped.

    The record follows the outbox, so a stop between the two writes sends nothing twice.
    """
    out = ff.outbound_orders(read_documents(spark, base, "shop_orders"), ship_date or as_of[:10], as_of)
    forwarded, outbox = forwarded or scratch_path(spark, "forwarded"), outbox or scratch_path(spark, "outbox")
    queue = f"{outbox}/channel=fulfilment"
    order_id = F.col("key").cast("bigint").alias("order_id")
    for path, column in ((forwarded, F.col("order_id")), (queue, order_id)):
        sent = read_written(spark, path)
        if sent is not None:
            out = out.join(sent.select(column), "order_id", "left_anti")
    out = out.checkpoint(eager=True)
    write_outbox(to_outbox(out, "fulfilment", F.col("order_id"), "create_order",
                           ["order_id", "street", "house_number", "addition", "b2b", "planned_shipment", "lines",
                            "invoice_address"]), outbox)
    sent = read_written(spark, queue)
    if sent is not None:
        append_new(sent.select(order_id, F.current_timestamp().alias("forwarded_at")), forwarded, ["order_id"])
    return out.drop("invoice_address")


def kpi_snapshot(spark: SparkSession, base: str, as_of: str = AS_OF, outbox: str | None = None) -> DataFrame:
    """Seven subscription KPIs for the day, also queued for the notes service."""
    snap = kpis(_subs(spark, base), as_of).checkpoint(eager=True)
    write_outbox(to_outbox(snap, "notes", F.col("snapshot_date"), "add_page", ["snapshot_date", *KPIS]),
                 outbox or scratch_path(spark, "outbox"))
    return snap


# Reference SQL (DuckDB) for the jobs above, over the landed tables.
FULFILMENT_ELIGIBILITY_SQL = f"""
WITH {_latest('shop_orders', 'o')}
SELECT id AS order_id,
       coalesce(status IN ('pending', 'on-hold'), false) AND NOT coalesce(list_bool_or(
         [m.key = '_monta_order_id' AND trim(coalesce(m.value, '')) <> '' FOR m IN meta_data]), false) AS eligible,
       CASE WHEN coalesce(status NOT IN ('pending', 'on-hold'), true) THEN 'status'
            WHEN coalesce(list_bool_or([m.key = '_monta_order_id' AND trim(coalesce(m.value, '')) <> ''
                                        FOR m IN meta_data]), false) THEN 'already_forwarded' END AS reason
FROM o
"""

VALIDATE_ADDRESSES_SQL = """
SELECT request_id, CASE WHEN action = 'billing_address' THEN 'billing' ELSE 'shipping' END AS kind,
       list_filter([CASE WHEN trim(coalesce(address.first_name, '')) = '' THEN 'first_name' END,
                    CASE WHEN trim(coalesce(address.last_name, '')) = '' THEN 'last_name' END,
                    CASE WHEN trim(coalesce(address.address_1, '')) = '' THEN 'address_1' END,
                    CASE WHEN trim(coalesce(address.city, '')) = '' THEN 'city' END,
                    CASE WHEN trim(coalesce(address.postcode, '')) = '' THEN 'postcode' END,
                    CASE WHEN trim(coalesce(address.country, '')) = '' THEN 'country' END,
                    CASE WHEN action = 'billing_address' AND trim(coalesce(address.email, '')) = '' THEN 'email' END],
                   lambda x: x IS NOT NULL) AS missing,
       len(list_filter([CASE WHEN trim(coalesce(address.first_name, '')) = '' THEN 1 END,
                        CASE WHEN trim(coalesce(address.last_name, '')) = '' THEN 1 END,
                        CASE WHEN trim(coalesce(address.address_1, '')) = '' THEN 1 END,
                        CASE WHEN trim(coalesce(address.city, '')) = '' THEN 1 END,
                        CASE WHEN trim(coalesce(address.postcode, '')) = '' THEN 1 END,
                        CASE WHEN trim(coalesce(address.country, '')) = '' THEN 1 END,
                        CASE WHEN action = 'billing_address' AND trim(coalesce(address.email, '')) = '' THEN 1 END],
                       lambda x: x IS NOT NULL)) = 0 AS valid
FROM subscription_edits WHERE action IN ('shipping_address', 'billing_address')
"""

RESOLVE_SHIPPING_LINE_SQL = f"""
WITH {_latest('shop_subscriptions', 's')}
SELECT e.request_id, s.shipping_lines[1].id AS line_id,
       CASE WHEN trim(coalesce(e.shipping.method_id, '')) <> '' THEN e.shipping.method_id
            WHEN len(s.shipping_lines) > 0 THEN s.shipping_lines[1].method_id ELSE 'flat_rate' END AS method_id,
       CASE WHEN trim(coalesce(e.shipping.method_id, '')) <> '' THEN e.shipping.method_title
            WHEN len(s.shipping_lines) > 0 THEN s.shipping_lines[1].method_title ELSE '' END AS method_title,
       CASE WHEN trim(coalesce(e.shipping.method_id, '')) <> '' THEN {_m('e.shipping.total')}
            WHEN len(s.shipping_lines) > 0 THEN {_m('s.shipping_lines[1].total')} ELSE 0.00 END AS total
FROM subscription_edits e JOIN s ON s.id = e.subscription_id WHERE e.action = 'shipping'
"""

# Requests apply in order per subscription: each column takes the last value an
# accepted request set, else the stored value.
APPLY_SUBSCRIPTION_CHANGES_SQL = rf"""
WITH {_latest('shop_subscriptions', 's')},
st AS (SELECT id, status AS s0, TRY_CAST(trim(billing_interval) AS INTEGER) AS i0, billing_period AS p0,
              {_ts('next_payment_date_gmt')} AS n0, {_ts('end_date_gmt')} AS e0 FROM s),
e AS (SELECT e.*, st.*, st.id IS NOT NULL AS known,
             CASE WHEN regexp_matches(trim(new_date), '^\d{{4}}-\d{{2}}-\d{{2}}$')
                  THEN try_strptime(trim(new_date), '%Y-%m-%d')
                  WHEN regexp_matches(trim(new_date), '^\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}$')
                  THEN try_strptime(trim(new_date), '%Y-%m-%d %H:%M') END AS d
      FROM subscription_edits e LEFT JOIN st ON st.id = e.subscription_id),
a AS (SELECT *, known AND (action NOT IN ('next_payment', 'end_date') OR d IS NOT NULL) AS accepted FROM e),
x AS (SELECT *,
        CASE WHEN accepted AND action = 'status' THEN {{'v': new_status}} END AS st_set,
        CASE WHEN accepted AND action = 'interval'
             THEN {{'i': billing_interval, 'p': coalesce(billing_period, 'week')}} END AS iv_set,
        CASE WHEN accepted AND action = 'next_payment' THEN {{'v': d}} END AS np_set,
        CASE WHEN accepted AND action = 'end_date' THEN {{'v': d}} END AS ed_set FROM a),
w AS (SELECT *,
        last_value(st_set IGNORE NULLS) OVER u AS st_now, last_value(st_set IGNORE NULLS) OVER b AS st_before,
        last_value(iv_set IGNORE NULLS) OVER u AS iv_now, last_value(iv_set IGNORE NULLS) OVER b AS iv_before,
        last_value(np_set IGNORE NULLS) OVER u AS np_now, last_value(ed_set IGNORE NULLS) OVER u AS ed_now
      FROM x
      WINDOW u AS (PARTITION BY subscription_id ORDER BY requested_at, request_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             b AS (PARTITION BY subscription_id ORDER BY requested_at, request_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT request_id, subscription_id, accepted,
       CASE WHEN st_before IS NULL THEN s0 ELSE st_before.v END AS previous_status,
       CASE WHEN st_now IS NULL THEN s0 ELSE st_now.v END AS status,
       CASE WHEN iv_before IS NULL THEN i0 ELSE iv_before.i END AS previous_interval,
       CASE WHEN iv_now IS NULL THEN i0 ELSE iv_now.i END AS interval,
       CASE WHEN iv_now IS NULL THEN p0 ELSE iv_now.p END AS period,
       CASE WHEN np_now IS NULL THEN n0 ELSE np_now.v END AS next_payment,
       CASE WHEN ed_now IS NULL THEN e0 ELSE ed_now.v END AS end_date
FROM w
"""


def _split_sql(expr: str) -> str:
    """DuckDB: (street, house_number, addition) of an address line, as a struct."""
    t = f"list_filter(string_split_regex(trim(replace(coalesce({expr}, ''), ',', '')), '\\s+'), lambda x: x <> '')"
    num = "regexp_matches(replace({0}, '-', ''), '^[0-9]+$')"
    last, second = f"{t}[-1]", f"{t}[-2]"
    return f"""CASE WHEN len({t}) <= 1 THEN {{'street': trim(replace(coalesce({expr}, ''), ',', '')),
                                             'house_number': '', 'addition': ''}}
         WHEN {num.format(last)} THEN {{'street': array_to_string({t}[1:-2], ' '), 'house_number': {last},
                                        'addition': ''}}
         WHEN {num.format(second)} THEN {{'street': array_to_string({t}[1:-3], ' '), 'house_number': {second},
                                          'addition': {last}}}
         ELSE {{'street': array_to_string({t}[1:-2], ' '), 'house_number': {last}, 'addition': ''}} END"""


SPLIT_ADDRESSES_SQL = f"""
WITH {_latest('shop_orders', 'o')}, p AS (SELECT id, {_split_sql('shipping.address_1')} AS a FROM o)
SELECT id AS order_id, a.street, a.house_number, a.addition FROM p
"""

FULFILMENT_ORDERS_SQL = f"""
WITH {_latest('shop_orders', 'o')},
ok AS (SELECT o.* FROM o JOIN ({FULFILMENT_ELIGIBILITY_SQL}) e ON e.order_id = o.id WHERE e.eligible),
p AS (SELECT id, {_split_sql('shipping.address_1')} AS a, shipping.address_2 AS a2, billing.company AS company,
             line_items FROM ok)
SELECT id AS order_id, a.street, a.house_number,
       CASE WHEN a.addition <> '' THEN a.addition ELSE coalesce(a2, '') END AS addition,
       trim(coalesce(company, '')) <> '' AS b2b, '2025-01-01T22:00:00.000Z' AS planned_shipment,
       [{{'sku': x.sku, 'quantity': x.quantity}} FOR x IN line_items] AS lines
FROM p
"""

DIFF_SUBSCRIPTION_LINES_SQL = f"""
WITH {_latest('shop_subscriptions', 's')},
req AS (SELECT e.request_id, e.subscription_id, e.lines FROM subscription_edits e JOIN s ON s.id = e.subscription_id
        WHERE e.action = 'products' AND len(e.lines) > 0),
w AS (SELECT request_id, x.product_id, arg_min(x.quantity, pos) AS quantity,
             arg_min(TRY_CAST(trim(x.price) AS DECIMAL(18,6)), pos) AS req_price
      FROM (SELECT request_id, generate_subscripts(lines, 1) AS pos, unnest(lines) AS x FROM req)
      GROUP BY request_id, x.product_id),
c AS (SELECT req.request_id, x.product_id, arg_min(x.id, pos) AS line_id,
             arg_min(CAST(CAST(x.price AS VARCHAR) AS DECIMAL(18,6)), pos) AS cur_price
      FROM req JOIN (SELECT id, generate_subscripts(line_items, 1) AS pos, unnest(line_items) AS x FROM s) l
        ON l.id = req.subscription_id
      GROUP BY req.request_id, x.product_id)
SELECT coalesce(w.request_id, c.request_id) AS request_id, coalesce(w.product_id, c.product_id) AS product_id,
       CASE WHEN c.product_id IS NULL THEN 'add' WHEN w.product_id IS NULL THEN 'drop' ELSE 'keep' END AS change,
       c.line_id, CASE WHEN w.product_id IS NULL THEN 0 ELSE w.quantity END AS quantity,
       CASE WHEN w.product_id IS NULL THEN 0.00
            ELSE CAST(coalesce(w.req_price, c.cur_price, 0) * w.quantity AS DECIMAL(18,2)) END AS total
FROM w FULL OUTER JOIN c ON c.request_id = w.request_id AND c.product_id = w.product_id
"""
