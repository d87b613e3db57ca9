"""Webhook handlers against plain-Python folds over the same requests."""

import base64
import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from shoplake.operators.webhooks import _units, decode
from shoplake.plans import crm
from tests import brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    import os
    return os.path.join(data_dir, request.param)


def test_product_field_deltas(spark, folder):
    cat = brute.catalogue(folder)
    want = set()
    for r, doc, cid in brute.events(folder, ["crm/product-fields"]):
        for pos, li in enumerate(doc.get("line_items") or []):
            c = cat.get(brute.to_int(li.get("product_id")))
            units = brute.to_int(li.get("quantity")) if c and c["family"] else 0
            keys = {m.get("key") for m in (li.get("meta_data") or [])}
            if c and c["family"]:
                want.add((r["request_id"], pos, cid, c["field"], units))
            if c and c["discount"]:
                want.add((r["request_id"], pos, cid, 11, units))
            if "_bump_purchase" in keys:
                want.add((r["request_id"], pos, cid, 12, units))
            if "_fkcart_upsell" in keys:
                want.add((r["request_id"], pos, cid, 22, units))
    got = {tuple(x) for x in crm.product_field_deltas(spark, folder).collect()}
    assert got == want


def test_last_ordered_item(spark, folder):
    cat = brute.catalogue(folder)
    want = {}
    for r, doc, cid in brute.events(folder, ["crm/product-fields"]):
        fams = [cat[p]["family"] for p in (brute.to_int(li.get("product_id")) for li in doc.get("line_items") or [])
                if p in cat and cat[p]["family"]]
        if fams:
            want[cid] = (",".join(f"P_{f}" for f in fams), r["request_id"])
    got = {r.contact_id: (r.value, r.request_id) for r in crm.last_ordered_item(spark, folder).collect()}
    assert got == want


def combine(cats):
    if "Challenge" in cats:
        return {("a14_extra_frisdrank" if c == "Frisdrank" else c) for c in cats if c not in ("Originals", "Starter")}
    if "Originals" in cats:
        return {{"Starter": "a14_extra_starter", "Frisdrank": "a14_extra_frisdrank"}.get(c, c) for c in cats}
    if "Starter" in cats and "Frisdrank" in cats:
        return {("a3_extra_frisdrank" if c == "Frisdrank" else c) for c in cats}
    return set(cats)


TAGS = {"Challenge": 101, "Originals": 102, "Frisdrank": 112, "Starter": 114, "a14_extra_starter": 136,
        "a14_extra_frisdrank": 137, "a3_extra_frisdrank": 138}


def test_basket_tags(spark, folder):
    cat = brute.catalogue(folder)
    want = {}
    for r, doc, cid in brute.events(folder, ["crm/product-tags"]):
        cats = {cat[p]["category"] for p in (brute.to_int(li.get("product_id")) for li in doc.get("line_items") or [])
                if p in cat and cat[p]["category"]}
        want[r["request_id"]] = (cid, sorted(TAGS[c] for c in combine(cats)))
    got = {r.request_id: (r.contact_id, list(r.tags)) for r in crm.basket_tags(spark, folder).collect()}
    assert got == want


def test_subscriber_tags(spark, folder):
    stored = {c["contact_id"]: 115 in (c["tags"] or []) for c in brute.rows(folder, "crm_contacts")}
    want = {cid: stored.get(cid, False) for r, doc, cid in brute.events(folder, ["crm/subscriber-tag"])
            if doc.get("status") in ("active", "processing")}
    got = {r.contact_id: r.already for r in crm.subscriber_tags(spark, folder).collect()}
    assert got == want


def counter_fold(folder):
    start = {}
    for c in brute.rows(folder, "crm_contacts"):
        v = [f["value"] for f in c["fields"] or [] if f["field"] == 21]
        s = (v[0] or "").strip() if v else ""
        start[c["contact_id"]] = int(s) if s.isdigit() else 0
    state = {}
    for r, doc, cid in brute.events(folder, ["crm/subscription-up", "crm/subscription-down"]):
        value, steps = state.get(cid, (start.get(cid, 0), 0))
        st = doc.get("status")
        if r["route"] == "crm/subscription-up" and st in ("active", "processing", "on-hold"):
            value, steps = value + 1, steps + 1
        elif r["route"] == "crm/subscription-down" and st in ("expired", "cancelled", "pending-cancel"):
            value, steps = max(0, value - 1), steps + 1
        state[cid] = (value, steps)
    return state


def test_counter_batch_form(spark, folder):
    got = {r.contact_id: (r.value, r.steps) for r in crm.subscription_counter_batch(spark, folder).collect()}
    assert got == counter_fold(folder)


def test_verify_signatures(spark, folder):
    # The sample deliveries are signed with a made-up demo secret, not a real credential.
    want = {}
    for r in brute.rows(folder, "webhook_requests"):
        mac = hmac.new(b"demo-webhook-secret-2024", bytes(r["body"]), hashlib.sha256).digest()
        want[r["request_id"]] = r["signature"] == base64.b64encode(mac).decode()
    got = {r.request_id: r.signature_ok for r in crm.verify_signatures(spark, folder).collect()}
    assert got == want


def test_decode_webhooks(spark, folder):
    got = {r.request_id: r for r in crm.decode_webhooks(spark, folder).collect()}
    for r in brute.rows(folder, "webhook_requests"):
        d = brute.decode(r)
        g = got[r["request_id"]]
        assert g.valid == (d is not None), r["request_id"]
        if d is None:
            continue
        kind, doc = d
        assert set(g.payload) == set(doc)
        for k, v in doc.items():
            if isinstance(v, str):
                assert g.payload[k] == v


def test_audience_hashes(spark, folder):
    def h(v):
        return hashlib.sha256((v or "").strip().lower().encode()).hexdigest()

    want = {}
    for r in brute.rows(folder, "webhook_requests"):
        if r["route"] != "ads/audience":
            continue
        d = brute.decode(r)
        if d is None or d[0] != "json":
            continue
        b = d[1].get("billing") or {}
        if not (b.get("email") or "").strip():
            continue
        want[r["request_id"]] = tuple(h(b.get(k)) for k in ("email", "phone", "first_name", "last_name", "city",
                                                            "state", "postcode", "country"))
    got = {r.request_id: tuple(r[1:]) for r in crm.audience_hashes(spark, folder).collect()}
    assert got == want


def test_resolve_contacts(spark, folder):
    idx = brute.contact_index(folder)
    routes = ["crm/product-fields", "crm/product-tags", "crm/subscription-up", "crm/subscription-down",
              "crm/subscriber-tag"]
    want = {}
    for r in brute.rows(folder, "webhook_requests"):
        d = brute.decode(r)
        if r["route"] not in routes or d is None or d[0] != "json":
            continue
        e = ((d[1].get("billing") or {}).get("email") or "").strip().lower() or None
        cid = idx.get(e) if e else None
        want[r["request_id"]] = (e, cid, "no_email" if e is None else ("ok" if cid is not None else "no_contact"))
    got = {r.request_id: (r.email, r.contact_id, r.outcome) for r in crm.resolve_contacts(spark, folder).collect()}
    assert got == want


def test_payment_date_shift(spark, folder):
    import datetime as dt
    import re
    want = {}
    for r in brute.rows(folder, "webhook_requests"):
        d = brute.decode(r)
        if r["route"] != "shop/payment-date-shift" or d is None or d[0] != "json":
            continue
        doc = d[1]
        method = doc.get("payment_method_title")
        sid = brute.to_int(doc.get("id")) if doc.get("id") is not None else None
        raw = (doc.get("next_payment_date_gmt") or "").strip()
        when = None
        if re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:?\d{2})?", raw):
            try:
                when = dt.datetime.strptime(raw[:19], "%Y-%m-%dT%H:%M:%S")
            except ValueError:
                when = None
        if method not in ("iDEAL", "Bancontact"):
            want[r["request_id"]] = (sid, method, "none", None)
        elif sid is None or when is None:
            want[r["request_id"]] = (sid, method, "error", None)
        else:
            want[r["request_id"]] = (sid, method, "shift", when - dt.timedelta(days=7))
    got = {r.request_id: (r.subscription_id, r.method, r.action, r.new_next_payment)
           for r in crm.payment_date_shift(spark, folder).collect()}
    assert got == want


def test_webhook_facts(spark, folder):
    want = {}
    for r in brute.rows(folder, "webhook_requests"):
        d = brute.decode(r)
        if d is None or d[0] != "json":
            continue
        doc = d[1]

        def filled(v):
            return v is not None and v != "" and v != []

        is_doc = filled(doc.get("line_items")) or filled(doc.get("total")) or filled(doc.get("currency"))
        is_sub = filled(doc.get("billing_period")) or filled(doc.get("next_payment_date"))
        kind = "subscription" if is_doc and is_sub else ("order" if is_doc else "customer")
        pid = brute.to_int(doc.get("id")) if doc.get("id") is not None else None
        lines = doc.get("line_items") or []
        want[r["request_id"]] = (kind, pid, (doc.get("billing") or {}).get("email"),
                                 [brute.to_int(x.get("product_id")) for x in lines
                                  if brute.to_int(x.get("product_id")) is not None],
                                 doc.get("payment_method_title") or doc.get("payment_method"))
    got = {}
    for r in crm.webhook_facts(spark, folder).collect():
        pid = r.order_id if r.kind == "order" else (r.subscription_id if r.kind == "subscription" else r.customer_id)
        got[r.request_id] = (r.kind, pid, r.billing_email, list(r.product_ids), r.payment_method)
    assert got == want


def test_only_one_whole_json_object_is_valid(spark):
    # Made-up request bodies.
    bodies = ['{"a":"1"}', ' {"a":1} ', '{"a":"1"} junk', '{"a":1}{"b":2}', '{"a":1},{"b":2}', "{'a':1}", "[]", "{}"]
    raw = spark.createDataFrame([(i, "application/json", bytearray(b.encode())) for i, b in enumerate(bodies)],
                                "request_id long, content_type string, body binary")
    assert [r.valid for r in decode(raw).orderBy("request_id").collect()] == [True, True] + [False] * 5 + [True]


def test_extreme_quantities_do_not_stop_the_job(spark):
    rows = spark.createDataFrame([("2",), ("3.0",), ("NaN",), ("1e30",), (None,)], "q string")
    assert [r[0] for r in rows.select(_units(F.col("q"))).collect()] == [2, 3, None, None, None]


def test_outbound_rows_are_queued(spark, folder, tmp_folder):
    for i, job in enumerate((crm.payment_date_shift, crm.audience_hashes, crm.complimentary_orders)):
        rows = job(spark, folder, outbox=f"{tmp_folder}/{i}")
        assert rows.count() and spark.read.parquet(f"{tmp_folder}/{i}").count() == rows.count()
