"""Stuck orders, product pairs and forecasts, on small made-up rows with their expected results."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest

from shoplake.operators import demand, followup
from shoplake.plans import demand as demand_jobs, followup as followup_jobs
from shoplake.session import scratch_path

REQUEST = "route string, content_type string, body binary"
FIELDS, TAGS = followup.ORDER_ROUTES


def test_lost_events(spark):
    orders = spark.createDataFrame(
        [(1, "completed", (" A@x.nl ",), "2024-05-01T10:00:00+02:00"), (2, "failed", (" ",), "yesterday"), (3, None, None, None), (4, "completed", ("b@x.nl",), None)],
        "id long, status string, billing struct<email:string>, date_modified string")
    requests = spark.createDataFrame([
        (FIELDS, "application/json", b'{"id": 1}'), (FIELDS, "application/json", b'{"id": 1}'), (TAGS, "application/json; charset=utf-8", b'{"id": "2"}'),
        (FIELDS, "application/x-www-form-urlencoded", b"id=3"), (TAGS, "application/json", b'{"id": 4'), (FIELDS, "text/plain", b'{"id": 4}'),
        ("ads/audience", "application/json", b'{"id": 4}'), (TAGS, "application/json", b'{"id": "4x"}'), (TAGS, "application/json", b""), (None, None, None)], REQUEST)
    got = {(r.order_id, r.route): (r.status, r.email, r.changed_at) for r in followup.lost_events(orders, requests).collect()}
    assert got == {(1, TAGS): ("completed", "a@x.nl", datetime(2024, 5, 1, 10)), (2, FIELDS): ("failed", None, None), (3, TAGS): (None, None, None),
                   (4, FIELDS): ("completed", "b@x.nl", None), (4, TAGS): ("completed", "b@x.nl", None)}


def test_lost_events_are_queued_once(spark, small):
    outbox = scratch_path(spark, "replays")
    lost = followup_jobs.lost_order_events(spark, small, outbox).count()
    assert followup_jobs.lost_order_events(spark, small, outbox).count() == lost > 0
    queue = spark.read.parquet(outbox)
    assert queue.count() == queue.select("key", "action").distinct().count() == lost


def test_unshipped_orders(spark):
    mark = [("_monta_order_id", "7")]
    orders = spark.createDataFrame(
        [(1, "on-hold", mark), (2, "processing", [("_monta_order_id", " ")]), (3, "processing", mark), (4, "processing", None), (5, "pending", []),
         (6, "processing", []), (7, "completed", mark), (8, "processing", [])],
        "id long, status string, meta_data array<struct<key:string,value:string>>").selectExpr("*", "named_struct('email', ' A@x.nl') as billing")
    old, new = datetime(2024, 12, 1), datetime(2024, 12, 5)
    answers = spark.createDataFrame(
        [(3, "m3", "Shipped", old, "2024-12-02", new), (3, "m3b", " Cancelled ", new, None, old),
         (4, "m4", None, old, "2024-12-31T22:00:00Z", old), (5, "m5", "received", old, "2025-01-01", old), (6, "m6", "shipped", old, None, old),
         (8, "m8", "received", old, "2025-02-01", old), (8, "m8", "received", old, "soon", new), (99, "m9", "received", old, None, old)],
        "order_id long, fulfilment_id string, status string, forwarded_at timestamp, shipment_date string, fetched_at timestamp")
    got = {r.order_id: tuple(r)[1:] for r in followup.unshipped(orders, answers, "2025-01-01 00:00:00").collect()}
    assert got == {1: ("lost", None, None, None, "a@x.nl"), 2: ("not_forwarded", None, None, None, "a@x.nl"), 3: ("refused", "m3b", "cancelled", None, "a@x.nl"),
                   4: ("late", "m4", None, date(2024, 12, 31), "a@x.nl"), 8: ("late", "m8", "received", None, "a@x.nl")}


LINES = "id long, status string, date_created string, line_items array<struct<product_id:long,sku:string,quantity:int>>"


def test_products_bought_together(spark):
    baskets = [[(1, 1), (2, 1), (2, 3)], [(2, 1), (1, 1)], [(1, 1), (5, 0), (0, 1), (None, 1)], [(3, 1)], [], None]
    rows = [(i, "completed", "", [(p, "", n) for p, n in b] if b is not None else None) for i, b in enumerate(baskets)]
    orders = spark.createDataFrame([*rows, (9, "failed", "", [(1, "", 1), (3, "", 1)])], LINES)
    got = {(r.product_id, r.offer_id): (r.orders, round(r.confidence, 3), round(r.lift, 3)) for r in demand.bought_together(orders).collect()}
    assert got == {(1, 2): (2, 0.667, 1.333), (2, 1): (2, 1.0, 1.333)}
    assert demand.bought_together(orders.limit(0)).count() == 0


def test_forecast_follows_what_sold_lately_and_never_looks_ahead(spark):
    monday = date(2024, 11, 25)
    # Made-up sales: ten a week for long, then thirty.
    rows = [(w, "completed", f"{monday - timedelta(weeks=w)}T12:00:00", [(1, " Tea ", 30 if w <= 28 else 10), (1, " ", 5)]) for w in range(1, 60)]
    later = [(100, "completed", "2024-12-02T00:00:00", [(1, "TEA", 500), (1, "new", 1)]), (101, "failed", "2024-11-25T00:00:00", [(1, "tea", 9)]),
             (102, "completed", "soon", [(1, "tea", 9)]), (103, None, "2024-10-01T00:00:00Z", [(1, "rare", None)])]
    got = {(r.sku, r.week): (r.forecast, r.actual) for r in demand.demand_forecast(spark.createDataFrame(rows + later, LINES), f"{monday} 00:00:00").collect()}
    weeks = [monday + timedelta(weeks=w) for w in range(4)]
    assert got == {("tea", w): (30.0, 500 if w == weeks[1] else 0) for w in weeks} | {("rare", w): (0.0, 0) for w in weeks}
    assert demand.demand_forecast(spark.createDataFrame([], LINES), f"{monday} 00:00:00").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecast_is_no_worse_than_half_a_year_s_mean(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    rows = demand_jobs.demand_forecast(spark, base).toPandas()
    units = demand.weekly_units(demand_jobs.read_documents(spark, base, "shop_orders")).toPandas()
    half = units[(units.week >= date(2024, 5, 27)) & (units.week < date(2024, 11, 25))].groupby("sku").units.sum() / 26
    plain = rows.sku.map(half).fillna(0.0)
    error, bound = (np.sqrt(((guess - rows.actual) ** 2).mean()) for guess in (rows.forecast, plain))
    assert error <= 1.05 * bound + 0.1
