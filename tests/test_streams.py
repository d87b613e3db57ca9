"""Streaming jobs: equal to the batch rules, and a restart from checkpoint changes nothing."""

import os
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shoplake.operators import catalogue as cat
from shoplake.operators.contacts import apply_fields, field_actions, stored_fields
from shoplake.plans import streams
from shoplake.sources.tables import read_table
from shoplake.streaming import webhooks as st
from tests import brute
from tests.test_webhooks import counter_fold


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_counter_stream_equals_fold(spark, folder, tmp_folder):
    got = {r.contact_id: (r.value, r.steps) for r in streams.subscription_counter(spark, folder, tmp_folder).collect()}
    assert got == counter_fold(folder)


def test_counter_restart_equals_single_run(spark, data_dir, tmp_folder):
    folder = os.path.join(data_dir, "sf0.01")
    contacts = read_table(spark, folder, "crm_contacts")
    req = read_table(spark, folder, "webhook_requests")
    landing = f"{tmp_folder}/landing"
    req.filter(F.col("received_at") <= F.lit("2024-01-01").cast("timestamp_ntz")).coalesce(1) \
        .write.parquet(landing)
    work = f"{tmp_folder}/work"
    st.run_counter(spark, landing, contacts, f"{work}/t", f"{work}/o", f"{work}/c")
    # A restart after more requests landed continues from the checkpoint.
    req.filter(F.col("received_at") > F.lit("2024-01-01").cast("timestamp_ntz")).coalesce(1) \
        .write.mode("append").parquet(landing)
    again = st.run_counter(spark, landing, contacts, f"{work}/t", f"{work}/o", f"{work}/c")
    got = {r.contact_id: (r.value, r.steps) for r in again.collect()}
    assert got == counter_fold(folder)


def test_product_totals_equal_batch_sums(spark, data_dir, tmp_folder):
    folder = os.path.join(data_dir, "sf0.01")
    catalog = brute.catalogue(folder)
    stored = {}
    for c in brute.rows(folder, "crm_contacts"):
        for f in c["fields"] or []:
            stored.setdefault((c["contact_id"], f["field"]), f["value"])
    sums = {}
    for r, doc, cid in brute.events(folder, ["crm/product-fields"]):
        for li in doc.get("line_items") or []:
            c = catalog.get(brute.to_int(li.get("product_id")))
            units = brute.to_int(li.get("quantity")) if c and c["family"] else 0
            keys = {m.get("key") for m in (li.get("meta_data") or [])}
            fields = ([c["field"]] if c and c["family"] else []) + ([11] if c and c["discount"] else []) \
                + ([12] if "_bump_purchase" in keys else []) + ([22] if "_fkcart_upsell" in keys else [])
            for f in fields:
                sums[(cid, f)] = sums.get((cid, f), 0) + units
    want = {}
    for k, added in sums.items():
        raw = stored.get(k)
        s = (raw or "").strip() if raw is not None else ""
        start = int(s) if s.isdigit() else 0
        want[k] = (start + added, start + added != start, raw is None and k not in stored)
    got = {(r.contact_id, r.field): (r.value, r.changed, r.created)
           for r in streams.contact_product_totals(spark, folder, tmp_folder).collect()}
    assert got == want


def test_delivery_log_once_per_request(spark, data_dir, tmp_folder):
    folder = os.path.join(data_dir, "odd")
    log = streams.webhook_delivery_log(spark, folder, tmp_folder)
    again = streams.webhook_delivery_log(spark, folder, tmp_folder)
    n = read_table(spark, folder, "webhook_requests").count()
    assert log.count() == n and again.count() == n
    assert again.select("request_id").distinct().count() == n
    bad = {r.request_id for r in again.filter("status = 'invalid'").collect()}
    want_bad = {r["request_id"] for r in brute.rows(folder, "webhook_requests") if brute.decode(r) is None}
    assert bad == want_bad
    assert again.filter("status = 'invalid' AND status_code <> 400").count() == 0


def test_outbox_covers_every_route(spark, data_dir, tmp_folder):
    folder = os.path.join(data_dir, "sf0.01")
    out = streams.webhook_outbox(spark, folder, tmp_folder)
    channels = {r.channel for r in out.select("channel").distinct().collect()}
    assert channels == {"crm", "shop", "ads"}
    products = read_table(spark, folder, "shop_products")
    assert cat.build_catalogue(products).count() > 0


def test_delivery_log_with_signature_check(spark, data_dir):
    import base64
    import hashlib
    import hmac
    folder = os.path.join(data_dir, "odd")
    log = st.delivery_log(read_table(spark, folder, "webhook_requests"), read_table(spark, folder, "crm_contacts"),
                          read_table(spark, folder, "shop_products"), verify=True)
    got = {r.request_id: (r.status, r.status_code) for r in log.collect()}
    for r in brute.rows(folder, "webhook_requests"):
        # Made-up demo secret the sample deliveries are signed with, not a real credential.
        mac = base64.b64encode(hmac.new(b"demo-webhook-secret-2024", bytes(r["body"]), hashlib.sha256).digest())
        status, code = got[r["request_id"]]
        if brute.decode(r) is None:
            assert (status, code) == ("invalid", 400)
        elif r["signature"] != mac.decode():
            assert (status, code) == ("unauthorized", 401)
        else:
            assert code == 200 and status in ("success", "error")


def test_stream_drops_redeliveries(spark, data_dir, tmp_folder):
    folder = os.path.join(data_dir, "odd")
    stream = st.read_requests(spark, os.path.join(folder, "webhook_requests.parquet"), dedupe_within="30 days")
    q = (stream.writeStream.format("parquet").option("path", f"{tmp_folder}/out")
         .option("checkpointLocation", f"{tmp_folder}/cp").trigger(availableNow=True).start())
    q.awaitTermination()
    out = spark.read.parquet(f"{tmp_folder}/out")
    assert out.count() == out.select("delivery_id").distinct().count()
    assert out.select("delivery_id").distinct().count() == \
        read_table(spark, folder, "webhook_requests").select("delivery_id").distinct().count()


def test_requests_from_a_folder_of_parts(spark, data_dir, tmp_folder):
    folder = os.path.join(data_dir, "sf0.001")
    landing = f"{tmp_folder}/webhook_requests.parquet"
    read_table(spark, folder, "webhook_requests").repartition(3).write.parquet(landing)
    q = (st.read_requests(spark, landing).writeStream.format("parquet").option("path", f"{tmp_folder}/out")
         .option("checkpointLocation", f"{tmp_folder}/cp").trigger(availableNow=True).start())
    q.awaitTermination()
    assert spark.read.parquet(f"{tmp_folder}/out").count() == read_table(spark, folder, "webhook_requests").count()


def test_outbox_actions_match_handlers(spark, data_dir, tmp_folder):
    from shoplake.plans import crm
    folder = os.path.join(data_dir, "odd")
    out = streams.webhook_outbox(spark, folder, tmp_folder)
    counts = {(r.channel, r.action): r["count"] for r in out.groupBy("channel", "action").count().collect()}
    assert counts.get(("shop", "create_order"), 0) == crm.complimentary_orders(spark, folder).count()
    assert counts.get(("ads", "add_to_audience"), 0) == crm.audience_hashes(spark, folder).count()
    shifts = crm.payment_date_shift(spark, folder).filter("action = 'shift'").count()
    assert counts.get(("shop", "update_next_payment"), 0) == shifts
    assert counts.get(("crm", "add_to_field"), 0) == crm.product_field_deltas(spark, folder).count()
    assert counts.get(("crm", "add_tags"), 0) == crm.basket_tags(spark, folder).count()


def orders_of(spark, rows):
    """Made-up order webhooks: (request, email, quantity), a minute apart."""
    body = '{{"id": {}, "total": "1", "billing": {{"email": "{}"}}, "line_items": [{{"product_id": 5, "quantity": {}}}]}}'
    data = [(n, n, datetime(2024, 1, 1, 0, n), "crm/product-fields", "shop", "order", "application/json", "", body.format(n, email, units).encode())
            for n, email, units in rows]
    return spark.createDataFrame(data, st.REQUEST_SCHEMA)


def test_totals_when_the_crm_applied_updates_of_a_stopped_batch(spark, tmp_folder, monkeypatch):
    classified = spark.createDataFrame([(5, "Originals", "K4", 8, False)], "product_id long, category string, family string, field int, discount boolean")
    kind = "contact_id long, email string, fields array<struct<field:int,value:string>>, tags array<long>"

    def crm(value):
        return spark.createDataFrame([(1, "a@x.example", [(8, value)], [])], kind)

    def run(contacts):
        return [(r.contact_id, r.field, r.value, r.changed) for r in st.run_product_totals(
            spark, f"{tmp_folder}/in", contacts, classified, f"{tmp_folder}/t", f"{tmp_folder}/o", f"{tmp_folder}/c").collect()]

    orders_of(spark, [(1, "a@x.example", 2), (2, "A@x.example ", 3)]).write.parquet(f"{tmp_folder}/in")
    write = st._write_batch

    def stop(*args):
        write(*args)
        raise RuntimeError("stopped after the updates were queued")

    monkeypatch.setattr(st, "_write_batch", stop)
    with pytest.raises(Exception):
        run(crm("10"))
    monkeypatch.undo()
    assert run(crm("15")) == [(1, 8, 15, True)]
    orders_of(spark, [(3, "a@x.example", 4)]).write.mode("append").parquet(f"{tmp_folder}/in")
    assert run(crm("15")) == [(1, 8, 19, True)]


def test_counter_over_many_micro_batches_equals_one_fold(spark, tmp_folder, monkeypatch):
    monkeypatch.setattr(st, "WHOLE_EVERY", 3)
    rng, value, steps = random.Random(4), {1: 2, 2: 0}, {1: 0, 2: 0}
    contacts = spark.createDataFrame([(1, "a@x.example", [(21, "2")], []), (2, "b@x.example", [], [])],
                                     "contact_id long, email string, fields array<struct<field:int,value:string>>, tags array<long>")
    body = '{{"id": 1, "status": "{}", "billing": {{"email": "{}"}}}}'
    for batch in range(8):
        rows = []
        for n in range(12):
            who, up = rng.choice([1, 1, 1, 2]) if batch != 3 else 1, rng.random() < 0.45
            value[who], steps[who] = max(0, value[who] + (1 if up else -1)), steps[who] + 1
            text = body.format("active" if up else "cancelled", "ab"[who - 1] + "@x.example").encode()
            rows.append((batch * 12 + n, n, datetime(2024, 1, 1 + batch, n // 5, n), "crm/subscription-" + ("up" if up else "down"), "shop", "",
                         "application/json", "", text))
        spark.createDataFrame(rows, st.REQUEST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_folder}/in")
        got = st.run_counter(spark, f"{tmp_folder}/in", contacts, f"{tmp_folder}/t", f"{tmp_folder}/o", f"{tmp_folder}/c")
        assert {r.contact_id: (r.value, r.steps) for r in got.collect()} == {k: (value[k], steps[k]) for k in value if steps[k]}


def test_applied_actions_give_the_same_state_again(spark):
    kind = "contact_id long, fields array<struct<field:int,value:string>>"
    contacts = spark.createDataFrame([(1, [(8, " 10 "), (9, None), (8, "abc")]), (2, []), (3, None)], kind)
    rows = [("crm", "update_field", 1, 8, "12"), ("crm", "update_field", 0, 8, "11"), ("crm", "create_field", 0, 21, "3"), ("crm", "add_tag", 0, 9, "x")]
    outbox = spark.createDataFrame([(c, a, b, f'{{"contact_id": 1, "field": {f}, "value": "{v}"}}') for c, a, b, f, v in rows],
                                   "channel string, action string, batch int, payload string")
    once = apply_fields(stored_fields(contacts), field_actions(outbox))
    assert sorted((r.field, r.stored, r.value) for r in once.collect()) == [(8, "abc", "12"), (9, None, None), (21, None, "3")]
    again = apply_fields(once.select("contact_id", "field", F.col("value").alias("stored")), field_actions(outbox))
    assert {(r.field, r.value) for r in again.collect()} == {(8, "12"), (9, None), (21, "3")}
