"""Subscription edits, fulfilment and the CSV export against plain-Python rules."""

import datetime as dt
import os
import re

import pytest

from shoplake.plans import service, warehouse
from tests import brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def shop_ts(v):
    v = (v or "").strip()
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:?\d{2})?", v):
        return None
    try:
        return dt.datetime.strptime(v[:19], "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None


def request_ts(v):
    v = (v or "").strip()
    for fmt, pat in (("%Y-%m-%d", r"\d{4}-\d{2}-\d{2}"), ("%Y-%m-%d %H:%M", r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}")):
        if re.fullmatch(pat, v):
            try:
                return dt.datetime.strptime(v, fmt)
            except ValueError:
                return None
    return None


def to_int(v):
    try:
        return int((v or "").strip())
    except ValueError:
        return None


def test_split_addresses(spark, tmp_folder):
    # Made-up orders; the second version of order 1 counts.
    spark.sql("""SELECT * FROM VALUES
        (1L, TIMESTAMP_NTZ'2024-01-01', named_struct('address_1', 'Oude Weg 1')),
        (1L, TIMESTAMP_NTZ'2024-01-02', named_struct('address_1', 'Lange Laan 12-3')),
        (2L, TIMESTAMP_NTZ'2024-01-01', named_struct('address_1', 'Laan, 12 B')),
        (3L, TIMESTAMP_NTZ'2024-01-01', null) AS t(id, fetched_at, shipping)""").write.parquet(tmp_folder + "/shop_orders.parquet")
    got = {r.order_id: (r.street, r.house_number, r.addition) for r in service.split_addresses(spark, tmp_folder).collect()}
    assert got == {1: ("Lange Laan", "12-3", ""), 2: ("Laan", "12", "B"), 3: ("", "", "")}


def test_fulfilment_orders_sent_once(spark, data_dir, tmp_folder):
    folder = os.path.join(data_dir, "sf0.01")
    first = service.fulfilment_orders(spark, folder, outbox=tmp_folder + "/o", forwarded=tmp_folder + "/f")
    again = service.fulfilment_orders(spark, folder, outbox=tmp_folder + "/o", forwarded=tmp_folder + "/f")
    assert first.count() > 0 and again.count() == 0


def test_customer_export(spark, folder, tmp_folder):
    def clean(v):
        v = (v or "").strip()
        return None if v == "" or v.lower() in ("null", "none") else v

    def when(v):
        v = clean(v)
        if v is None:
            return None
        if re.fullmatch(r"\d{1,10}", v):
            return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(v))
        if re.fullmatch(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?", v):
            try:
                return dt.datetime.strptime(v[:10] + " " + v[11:19], "%Y-%m-%d %H:%M:%S")
            except ValueError:
                return None
        return None

    def phone(v):
        v = clean(v)
        if v is None:
            return None
        if v.startswith("00"):
            v = "+" + v[2:]
        digits = re.sub(r"[^0-9]", "", v)
        return (("+" if v.startswith("+") else "") + digits) if digits else None

    want = {}
    for r in brute.rows(folder, "customer_export"):
        email = clean(r["Email"])
        date = when(r["DateRegistered"])
        if email is None or date is None:
            continue
        cid = clean(r["CustomerID"])
        cid = int(cid) if cid and re.fullmatch(r"-?\d+", cid) and int(cid) != 0 else None
        want[(r["export_file"], r["line_no"])] = (cid, email.lower(), phone(r["Phone"]), date)
    got = {(r.export_file, r.line_no): (r.CustomerID, r.Email, r.Phone, r.DateRegistered)
           for r in warehouse.load_customer_export(spark, folder, target=tmp_folder).collect()}
    assert got == want


def test_stock_daily_changes(spark, folder):
    from shoplake.plans import warehouse as wplan
    per_day = {}
    for r in brute.rows(folder, "stock_feed"):
        sku = r["Sku"]
        if not (sku or "").strip():
            continue
        try:
            d = dt.date.fromisoformat((r["stock_date"] or "").strip())
        except ValueError:
            continue
        k = (r["Warehouse"], sku, d)
        if k not in per_day or r["fetched_at"] > per_day[k]["fetched_at"]:
            per_day[k] = r
    want = {}
    by_pair = {}
    for (wh_, sku, d), r in per_day.items():
        by_pair.setdefault((wh_, sku), []).append((d, r))
    for pair, days in by_pair.items():
        prev = None
        for d, r in sorted(days, key=lambda x: x[0]):
            s = r["Stock"] or {}
            cur = (s.get("StockAll") or 0, s.get("StockAvailable") or 0)
            want[(*pair, d)] = (cur[0], None if prev is None else cur[0] - prev[0],
                                None if prev is None else cur[1] - prev[1])
            prev = cur
    got = {(r.Warehouse, r.Sku, r.StockDate): (r.StockAll, r.ChangeAll, r.ChangeAvailable)
           for r in wplan.stock_daily_changes(spark, folder).collect()}
    assert got == want


def test_status_before_a_change_to_null(spark):
    # Made-up subscription and requests: the second request follows one that cleared the status.
    from shoplake.operators.edits import apply_changes
    subs = spark.createDataFrame([(1, "active", "1", "month", "", "")],
                                 "id long, status string, billing_interval string, billing_period string, "
                                 "next_payment_date_gmt string, end_date_gmt string")
    edits = spark.createDataFrame([(1, 1, "status", None), (2, 1, "status", "paused")],
                                  "request_id long, subscription_id long, action string, new_status string") \
        .selectExpr("*", "request_id AS requested_at", "1 AS billing_interval", "'week' AS billing_period", "'' AS new_date")
    got = {r.request_id: r.previous_status for r in apply_changes(edits, subs).collect()}
    assert got == {1: "active", 2: None}
