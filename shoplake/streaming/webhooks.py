"""The webhook processor as Structured Streaming queries.

Requests land as Parquet files in a folder; each query reads them with
``readStream``, joins the static CRM contacts and catalogue, and writes through
a checkpoint, so a restart resumes after the last committed micro-batch and no
request is counted twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions import clean_email, digits_or_zero, parse_shop_datetime, strip, to_long
from shoplake.operators import webhooks as wh
from shoplake.sources.sinks import path_exists, to_outbox
from shoplake.sources.tables import latest_by

REQUEST_SCHEMA = ("request_id bigint, delivery_id bigint, received_at timestamp_ntz, route string, source string, "
                  "topic string, content_type string, signature string, body binary")


def read_requests(spark: SparkSession, path: str, max_files: int = 1000,
                  dedupe_within: str | None = None) -> DataFrame:
    """Stream of landed webhook requests: a folder of Parquet files.

    A path that names one file inside a folder reads that folder filtered to
    the file's name. With ``dedupe_within`` (for example ``"7 days"``) a
    redelivered request is dropped when its delivery id was seen within that
    time, keeping the state bounded by the watermark.
    """
    reader = spark.readStream.schema(REQUEST_SCHEMA).option("maxFilesPerTrigger", max_files)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        folder, _, name = path.rstrip("/").rpartition("/")
        reader = reader.option("pathGlobFilter", name)
        path = folder
    stream = reader.parquet(path)
    if dedupe_within:
        stream = (stream.withColumn("_event_time", F.col("received_at").cast("timestamp"))
                  .withWatermark("_event_time", dedupe_within)
                  .dropDuplicatesWithinWatermark(["delivery_id"]).drop("_event_time"))
    return stream


def _run(query_builder, checkpoint: str, trigger_once: bool = True):
    q = query_builder.option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if trigger_once else q.trigger(processingTime="30 seconds")
    handle = q.start()
    if trigger_once:
        handle.awaitTermination()
    return handle


# --- running product counters ------------------------------------------------

def static_side(contacts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(contacts, contact index) materialised once for a stream run.

    A stream-static join re-evaluates its static side in every micro-batch;
    checkpointing it once keeps that to a read of a small written table.
    """
    kept = contacts.select("contact_id", "email", "fields", "tags").checkpoint(eager=True)
    return kept, wh.contact_index(kept).checkpoint(eager=True)


def stored_values(contacts: DataFrame) -> DataFrame:
    """(contact_id, field, raw): the counters that the CRM holds."""
    stored = contacts.select("contact_id", F.explode("fields").alias("f")).select(
        "contact_id", F.col("f.field").alias("field"), F.col("f.value").alias("raw"))
    return stored.groupBy("contact_id", "field").agg(F.first("raw").alias("raw"))


def run_product_totals(spark: SparkSession, requests_path: str, contacts: DataFrame, classified: DataFrame,
                       table: str, outbox: str, checkpoint: str) -> DataFrame:
    """Keep the running totals and the CRM outbox current; returns (contact_id, field, value, changed, created).

    Each micro-batch adds its deltas to the totals of the batches before it and queues the
    new values as CRM field updates or creates. What the CRM held when a total was first
    touched is written down before anything is queued. A batch repeated after a stop starts
    from there, also if the CRM has applied its updates by then, and writes the same rows.
    """
    keys = ["contact_id", "field"]
    contacts, index = static_side(contacts)
    classified = classified.checkpoint(eager=True)
    stored = stored_values(contacts).checkpoint(eager=True)
    zero = F.lit(0).cast("bigint")

    def merge(batch: DataFrame, batch_id: int) -> None:
        events = wh.contact_events(batch, contacts, [wh.PRODUCT_FIELDS], index)
        added = wh.field_deltas(events, classified).groupBy(*keys).agg(F.sum("delta").alias("added")).checkpoint(eager=True)
        held = held_before(spark, table, batch_id, keys)
        new = added.select(*keys) if held is None else added.join(held, keys, "left_anti").select(*keys)
        raw = F.col("raw")
        first = new.join(stored, keys, "left").select(
            *keys, F.when(raw.isNull(), zero).otherwise(digits_or_zero(raw)).alias("start"), raw.isNull().alias("created"))
        known = _write_once(first, f"{table}-start/batch={batch_id}").withColumn("value", F.col("start"))
        known = known if held is None else known.unionByName(held.join(added, keys, "left_semi"))
        rows = added.join(known, keys).withColumn("value", (F.col("value") + F.col("added")).cast("bigint")).drop("added")
        rows = write_held(rows, held, table, batch_id, keys)
        changed = F.col("value") != F.col("start")
        out = to_outbox(rows.filter(changed | F.col("created")), "crm", F.concat_ws(":", *keys),
                        F.when(F.col("created"), "create_field").otherwise("update_field"), [*keys, "value"])
        _write_batch(out, outbox, batch_id)

    _run(read_requests(spark, requests_path).writeStream.foreachBatch(merge), checkpoint)
    return held_now(spark, table, keys).select(*keys, "value", (F.col("value") != F.col("start")).alias("changed"), "created")


def _write_batch(rows: DataFrame, outbox: str, batch_id: int) -> None:
    """Write one micro-batch's outbox rows to its own folder.

    A batch replayed after a failure overwrites its folder, so every action is
    queued exactly once.
    """
    rows.write.mode("overwrite").partitionBy("channel").parquet(f"{outbox}/batch={batch_id}")


def _write_once(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows, unless an earlier attempt finished writing there; returns what is there."""
    if not path_exists(rows.sparkSession, f"{path}/_SUCCESS"):
        rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


# --- values kept across micro-batches ------------------------------------------

# Every so many micro-batches all values are written, so that reading goes no further back.
WHOLE_EVERY = 20


def held_before(spark: SparkSession, table: str, batch_id: int, keys: list[str]) -> DataFrame | None:
    """Value per key as the micro-batches before this one left it; None before the first."""
    if batch_id == 0:
        return None
    whole = (batch_id - 1) // WHOLE_EVERY * WHOLE_EVERY
    changes = spark.read.parquet(table).filter((F.col("batch") >= whole) & (F.col("batch") < batch_id))
    return latest_by(changes, keys, [F.col("batch").desc()]).drop("batch")


def held_now(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    last = spark.read.parquet(table).agg(F.max("batch")).first()[0]
    return held_before(spark, table, last + 1, keys)


def write_held(rows: DataFrame, held: DataFrame | None, table: str, batch_id: int, keys: list[str]) -> DataFrame:
    """Write a micro-batch's new values to a folder of its own, which a repeated batch overwrites; returns them."""
    rows = rows.checkpoint(eager=True)
    whole = batch_id % WHOLE_EVERY == 0 and held is not None
    all_rows = rows.unionByName(held.join(rows, keys, "left_anti")) if whole else rows
    all_rows.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")
    return rows


# --- floored subscription counter --------------------------------------------

def run_counter(spark: SparkSession, requests_path: str, contacts: DataFrame, table: str, outbox: str,
                checkpoint: str) -> DataFrame:
    """Keep the subscription counter of every contact and the CRM outbox current; returns (contact_id, value, steps).

    One value per contact is kept across micro-batches. The steps of a batch are summed up per
    contact before they meet it, in (received_at, request_id) order, so no task holds all
    events of a contact. Batches count in order of arrival.
    """
    keys = ["contact_id"]
    contacts, index = static_side(contacts)
    stored = wh.stored_field(contacts, wh.COUNTER_FIELD).select("contact_id", "start").checkpoint(eager=True)

    def merge(batch: DataFrame, batch_id: int) -> None:
        sums = wh.counter_sums(wh.counter_steps(batch, contacts, index)).join(stored, keys, "left")
        held = held_before(spark, table, batch_id, keys)
        earlier = sums.limit(0).select(*keys, F.lit(0).cast("bigint").alias("value"), F.lit(0).cast("bigint").alias("past")) \
            if held is None else held.withColumnRenamed("steps", "past")
        rows = sums.join(earlier, keys, "left").select(
            *keys, wh.floored(F.coalesce("value", "start", F.lit(0))).alias("value"),
            (F.col("steps") + F.coalesce("past", F.lit(0))).cast("bigint").alias("steps"))
        rows = write_held(rows, held, table, batch_id, keys)
        field = F.lit(wh.COUNTER_FIELD)
        out = to_outbox(rows.filter("steps > 0").withColumn("field", field), "crm", F.concat_ws(":", "contact_id", field), "set_field",
                        ["contact_id", "field", "value"])
        _write_batch(out, outbox, batch_id)

    _run(read_requests(spark, requests_path).writeStream.foreachBatch(merge), checkpoint)
    return held_now(spark, table, keys)


# --- delivery log ------------------------------------------------------------

def delivery_log(requests: DataFrame, contacts: DataFrame, products: DataFrame, verify: bool = False,
                 secret: str = wh.SECRET, index: DataFrame | None = None) -> DataFrame:
    """One log row per request: route, outcome status and code, and its facts.

    Works on a static or a streaming DataFrame of requests.
    """
    signed = wh.signature_ok(secret) if verify else F.lit(True)
    d = wh.decode(requests.withColumn("_signed", signed))
    p = F.col("payload")
    billing = F.from_json(p["billing"], wh.BILLING)
    d = d.withColumn("_billing", billing).withColumn("email", clean_email(F.col("_billing.email")))
    idx = index if index is not None else wh.contact_index(contacts)
    d = d.join(idx, "email", "left")
    known = products.select(F.col("id").alias("_pid"), F.lit(True).alias("_known")).distinct()
    free_pid = F.coalesce(to_long(p["product_id"]), F.lit(wh.DEFAULT_FREE_PRODUCT).cast("bigint"))
    d = d.withColumn("_free_pid", free_pid).join(known, F.col("_free_pid") == F.col("_pid"), "left")
    route = F.col("route")
    shift = F.coalesce(p["payment_method_title"].isin(wh.IDEAL_METHODS), F.lit(False))
    failed = (F.when(route.isin(wh.CONTACT_ROUTES), F.col("email").isNull() | F.col("contact_id").isNull())
               .when(route == wh.FREE_PRODUCT, (F.coalesce(strip(p["contact.email"]), F.lit("")) == "")
                     | F.col("_known").isNull())
               .when(route == wh.PAYMENT_SHIFT, shift & (to_long(p["id"]).isNull()
                                                          | parse_shop_datetime(p["next_payment_date_gmt"]).isNull()))
               .when(route == wh.AUDIENCE, F.coalesce(F.trim("_billing.email") == "", F.lit(True)))
               .otherwise(F.lit(False)))
    bad_sig = ~F.col("_signed")
    status = (F.when(~F.col("valid"), "invalid").when(bad_sig, "unauthorized")
               .when(failed, "error").otherwise("success"))
    code = F.when(~F.col("valid"), 400).when(bad_sig, 401).otherwise(200)
    facts = _facts(d)
    return d.select("request_id", "route", "source", F.col("received_at").alias("processed_at"),
                    code.cast("int").alias("status_code"), status.alias("status"), *facts)


def _facts(d: DataFrame) -> list[Column]:
    p = F.col("payload")
    lines = F.from_json(p["line_items"], wh.LINES)

    def filled(c: Column) -> Column:
        return c.isNotNull() & (c != "")

    is_json = F.col("valid") & F.col("is_json")
    is_doc = (F.coalesce(F.size(lines), F.lit(0)) > 0) | filled(p["total"]) | filled(p["currency"])
    is_sub = filled(p["billing_period"]) | filled(p["next_payment_date"])
    kind = (F.when(~is_json, F.lit(None)).when(is_doc & is_sub, "subscription").when(is_doc, "order")
             .otherwise("customer"))
    pid = to_long(p["id"])
    return [kind.alias("kind"), F.when(is_json, F.col("_billing.email")).alias("billing_email"),
            F.when(kind == "order", pid).alias("order_id"), F.when(kind == "subscription", pid).alias("subscription_id")]


def run_delivery_log(spark: SparkSession, requests_path: str, contacts: DataFrame, products: DataFrame,
                     table: str, checkpoint: str, verify: bool = False) -> DataFrame:
    """Append log rows to a table partitioned by log date (exactly once)."""
    contacts, index = static_side(contacts)
    products = products.select("id").checkpoint(eager=True)
    log = delivery_log(read_requests(spark, requests_path), contacts, products, verify, index=index)
    # A few tasks per date, so that a long replay does not write a file per date and task.
    log = log.withColumn("log_date", F.to_date("processed_at")).repartition(F.col("log_date"), F.pmod(F.xxhash64("request_id"), F.lit(4)))
    _run(log.writeStream.outputMode("append").format("parquet").option("path", table).partitionBy("log_date"),
         checkpoint)
    return spark.read.parquet(table).drop("log_date")


# --- the whole job as an outbox stream ----------------------------------------

def outbox_rows(requests: DataFrame, contacts: DataFrame, classified: DataFrame, customers: DataFrame,
                products: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """Every outbound action of every route as (channel, key, action, payload, request_id)."""
    fields_ev = wh.contact_events(requests, contacts, [wh.PRODUCT_FIELDS], index)
    deltas = wh.field_deltas(fields_ev, classified)
    a = to_outbox(deltas.withColumn("k", F.concat_ws(":", "contact_id", "field")), "crm", F.col("k"),
                  "add_to_field", ["request_id", "contact_id", "field", "delta"])
    lines = wh.line_classes(fields_ev, classified).filter(F.col("family").isNotNull())
    last = lines.groupBy("request_id", "contact_id").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("line_pos", "family"))), lambda x: F.concat(F.lit("P_"), x["family"])),
        ",").alias("value"))
    b = to_outbox(last, "crm", F.concat_ws(":", "contact_id", F.lit(wh.LAST_ORDERED_FIELD)), "set_field",
                  ["request_id", "contact_id", "value"])
    tags_ev = wh.basket_tags(requests, contacts, classified, index)
    c = to_outbox(tags_ev, "crm", F.col("contact_id"), "add_tags", ["request_id", "contact_id", "tags"])
    steps = wh.counter_steps(requests, contacts, index).filter(F.col("step") != 0)
    d = to_outbox(steps, "crm", F.concat_ws(":", "contact_id", F.lit(wh.COUNTER_FIELD)), "counter_step",
                  ["request_id", "contact_id", "step"])
    sub_ev = wh.contact_events(requests, contacts, [wh.SUBSCRIBER_TAG], index).filter(
        F.col("payload")["status"].isin("active", "processing"))
    e = to_outbox(sub_ev.withColumn("tag", F.lit(wh.SUBSCRIBER_TAG_ID)), "crm", F.col("contact_id"), "add_tag",
                  ["request_id", "contact_id", "tag"])
    free = wh.complimentary_orders(requests, customers, products)
    f = to_outbox(free, "shop", F.col("request_id"), "create_order",
                  ["request_id", "email", "first_name", "customer_id", "product_id", "quantity", "status", "paid"])
    shift = wh.payment_date_shift(requests).filter(F.col("action") == "shift")
    g = to_outbox(shift, "shop", F.col("subscription_id"), "update_next_payment",
                  ["request_id", "subscription_id", "new_next_payment"])
    aud = wh.audience_hashes(requests)
    h = to_outbox(aud, "ads", F.col("request_id"), "add_to_audience",
                  ["request_id", "email", "phone", "fn", "ln", "ct", "st", "zip", "country"])
    out = a
    for x in (b, c, d, e, f, g, h):
        out = out.unionByName(x)
    return out


def run_outbox(spark: SparkSession, requests_path: str, contacts: DataFrame, classified: DataFrame,
               customers: DataFrame, products: DataFrame, outbox: str, checkpoint: str) -> DataFrame:
    """Route every micro-batch of requests to its handlers and queue the actions."""
    contacts, index = static_side(contacts)
    classified = classified.checkpoint(eager=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(outbox_rows(wh.decode(batch).checkpoint(eager=True), contacts, classified, customers, products, index), outbox, batch_id)

    _run(read_requests(spark, requests_path).writeStream.foreachBatch(handle), checkpoint)
    return spark.read.parquet(outbox)
