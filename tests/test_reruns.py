"""What jobs write beside their result, and that a second run repeats nothing."""

import json
import os

import pytest
from pyspark.sql import functions as F

from shoplake.plans import monitoring, service, serving, streams
from shoplake.sources.sinks import read_current, write_report
from shoplake.sources.tables import read_table


@pytest.mark.parametrize("job, more", [
    (monitoring.reconcile_webhooks, "monitored_at"), (monitoring.derive_alerts, "resolved"), (monitoring.health_digest, None)])
def test_monitoring_log_holds_each_row_once(spark, small, tmp_folder, job, more):
    log = f"{tmp_folder}/log"
    rows = job(spark, small, log=log)
    job(spark, small, log=log)
    written = spark.read.parquet(log)
    assert set(written.columns) == {*rows.columns} | ({more} if more else set())
    assert sorted(map(str, written.select(*rows.columns).collect())) == sorted(map(str, rows.collect()))


def test_serving_tables_stay_when_the_source_is_empty(spark, small, tmp_folder):
    empty = f"{tmp_folder}/empty"
    for name in ("shop_orders", "shop_subscriptions"):
        read_table(spark, small, name).limit(0).write.parquet(f"{empty}/{name}.parquet")
    for name, job in (("orders", serving.serving_orders), ("subscriptions", serving.serving_subscriptions)):
        n = job(spark, small, target=tmp_folder).count()
        assert n > 0 and job(spark, empty, target=tmp_folder).count() == n
        assert read_current(spark, f"{tmp_folder}/{name}").count() == n


def test_kept_serving_table_gets_new_columns(spark, tmp_folder):
    serving._serve(spark.createDataFrame([(1,)], "id int"), tmp_folder, "t")
    live = serving._serve(spark.createDataFrame([], "id int, label string"), tmp_folder, "t")
    assert [tuple(r) for r in live.collect()] == [(1, None)]
    assert read_current(spark, f"{tmp_folder}/t").columns == ["id", "label"]


def test_product_totals_survive_applied_updates(spark, small, tmp_folder):
    """The CRM applies the queued values, and a restart without new requests changes no total."""
    tables = f"{tmp_folder}/tables"
    os.makedirs(tables)
    for name in ("shop_products", "webhook_requests"):
        os.symlink(os.path.join(small, f"{name}.parquet"), f"{tables}/{name}.parquet")
    contacts = read_table(spark, small, "crm_contacts")
    contacts.write.parquet(f"{tables}/crm_contacts.parquet")
    before = {(r.contact_id, r.field): r.value for r in
              streams.contact_product_totals(spark, tables, f"{tmp_folder}/work").collect()}
    assert before
    kind = contacts.schema["fields"].dataType.simpleString()
    applied = spark.createDataFrame([(c, [(f, str(v)) for (k, f), v in before.items() if k == c])
                                     for c in {k for k, _ in before}], "contact_id bigint, now array<struct<field:int,value:string>>")
    contacts.join(applied, "contact_id", "left").withColumn("fields", F.coalesce(F.col("now").cast(kind), "fields")) \
        .select(*contacts.columns).write.mode("overwrite").parquet(f"{tables}/crm_contacts.parquet")
    again = {(r.contact_id, r.field): r.value for r in
             streams.contact_product_totals(spark, tables, f"{tmp_folder}/work").collect()}
    assert again == before


def test_signature_check_runs_on_a_stream(spark, small, tmp_folder):
    log = streams.webhook_delivery_log(spark, small, tmp_folder, verify=True)
    assert log.count() == read_table(spark, small, "webhook_requests").count()


def test_report_keeps_line_breaks_and_quotes(spark, tmp_folder):
    rows = [(1, 'A "quoted"\nname'), (2, "plain")]
    write_report(spark.createDataFrame(rows, "id int, name string"), f"{tmp_folder}/report")
    read = spark.read.option("header", True).option("multiLine", True).option("escape", '"') \
        .schema("id int, name string").csv(f"{tmp_folder}/report")
    assert sorted(tuple(r) for r in read.collect()) == rows


def test_orders_are_sent_once_when_the_record_was_not_written(spark, small, tmp_folder):
    outbox = f"{tmp_folder}/outbox"
    sent = {r.order_id for r in service.fulfilment_orders(spark, small, outbox=outbox).collect()}
    assert sent
    assert service.fulfilment_orders(spark, small, outbox=outbox, forwarded=f"{tmp_folder}/record").isEmpty()
    assert {r.order_id for r in spark.read.parquet(f"{tmp_folder}/record").collect()} == sent


def test_edits_are_sent_once_and_with_their_data(spark, small, tmp_folder):
    for _ in range(2):
        result = service.apply_subscription_changes(spark, small, outbox=tmp_folder)
    sent = {r.id: json.loads(r.payload) for r in spark.read.parquet(tmp_folder).selectExpr(
        "cast(get_json_object(payload, '$.request_id') as bigint) id", "payload").collect()}
    assert spark.read.parquet(tmp_folder).count() == len(sent)
    edits = {r.request_id: r for r in read_table(spark, small, "subscription_edits").collect()}
    accepted = {r.request_id for r in result.filter("accepted").collect()}
    invalid = {r.request_id for r in service.validate_addresses(spark, small).filter("not valid").collect()}
    assert sent.keys() == accepted - invalid
    field = {"products": "line_items", "shipping": "shipping_line", "shipping_address": "shipping_address", "billing_address": "billing_address"}
    for request, payload in sent.items():
        edit = edits[request]
        wanted = {field[edit.action]} if edit.action in field and (edit.action != "products" or edit.lines) else set()
        assert payload.keys() & set(field.values()) == wanted
        if wanted & {"shipping_address", "billing_address"}:
            assert payload[edit.action]["city"] == edit.address.city
