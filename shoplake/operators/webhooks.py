"""Webhook deliveries: decoding, signatures, facts and the per-route handlers.

Every handler is a DataFrame function, so the same code serves a batch replay
over landed requests and a Structured Streaming job (see ``shoplake.streaming``).
"""

from __future__ import annotations

import base64
import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from shoplake.functions import (blank_to_null, clean_email, digits_or_zero, parse_shop_datetime, strip, to_long,
                                to_money)
from shoplake.sources.tables import broadcast_if_small

JSON = "application/json"
FORM = "application/x-www-form-urlencoded"
# Default shared secret of the sample deliveries (a demo value); pass the real one.
SECRET = "demo-webhook-secret-2024"

PRODUCT_FIELDS = "crm/product-fields"
PRODUCT_TAGS = "crm/product-tags"
SUBSCRIPTION_UP = "crm/subscription-up"
SUBSCRIPTION_DOWN = "crm/subscription-down"
SUBSCRIBER_TAG = "crm/subscriber-tag"
FREE_PRODUCT = "crm/free-product"
PAYMENT_SHIFT = "shop/payment-date-shift"
AUDIENCE = "ads/audience"
CONTACT_ROUTES = [PRODUCT_FIELDS, PRODUCT_TAGS, SUBSCRIPTION_UP, SUBSCRIPTION_DOWN, SUBSCRIBER_TAG]

_S = StringType()
BILLING = StructType([StructField(n, _S) for n in (
    "first_name", "last_name", "company", "address_1", "address_2", "city", "state", "postcode", "country",
    "email", "phone")])
LINE = StructType([StructField(n, _S) for n in ("id", "product_id", "sku", "name", "quantity", "total")]
                  + [StructField("meta_data", ArrayType(StructType([StructField("key", _S),
                                                                   StructField("value", _S)])))])
LINES = ArrayType(LINE)
PAYLOAD = MapType(_S, _S)


def content_type(c: Column) -> Column:
    """Media type without parameters, lower-cased."""
    return F.lower(F.trim(F.substring_index(c, ";", 1)))


def _form_map(text: Column) -> Column:
    """URL-encoded form to a map; ``outer[inner]`` keys become ``outer.inner``.

    Repeated keys keep the last value. Null when an escape does not decode.
    """
    pairs = F.filter(F.split(text, "&"), lambda p: p != "")
    entries = F.transform(pairs, lambda p: F.struct(
        F.regexp_replace(F.try_url_decode(F.substring_index(p, "=", 1)),
                         r"^([^\[\]]+)\[([^\[\]]*)\]$", "$1.$2").alias("key"),
        F.when(F.instr(p, "=") > 0, F.try_url_decode(F.regexp_replace(p, "^[^=]*=", "")))
         .otherwise(F.lit("")).alias("value")))
    last = F.filter(entries, lambda e, i: ~F.exists(F.slice(entries, i + 2, 1 << 30),
                                                     lambda x: x["key"] == e["key"]))
    bad = F.exists(entries, lambda e: e["key"].isNull() | e["value"].isNull())
    return F.when(~bad, F.map_from_entries(last))


def _json_object(text: Column) -> Column:
    """The text as a map if it is exactly one JSON object, else null.

    Inside brackets, anything after the object breaks the array or adds to it.
    """
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), ArrayType(PAYLOAD), {"allowSingleQuotes": "false"})
    return F.transform(F.array(parsed), lambda found: F.when(F.size(found) == 1, found[0]))[0]


def computed_once(value: Column) -> Column:
    """The value as a generator's only row: Spark copies no generator into filters and later columns."""
    return F.explode(F.array(value))


def decode(raw: DataFrame) -> DataFrame:
    """Decode each request body by content type into a payload map.

    JSON objects give their top-level keys with values as JSON text; forms give
    their decoded fields. Adds ``valid``, ``reason`` (empty, content_type or
    parse) and ``payload``; keeps the other request columns. Decoded requests come back as they are.
    """
    if "payload" in raw.columns:
        return raw
    ct = content_type(F.col("content_type"))
    text = F.col("body").cast("string")
    utf8 = F.is_valid_utf8(text)
    parsed = (F.when(~utf8, F.lit(None).cast(PAYLOAD))
               .when(ct == JSON, _json_object(text))
               .when(ct == FORM, _form_map(text)))
    empty = F.coalesce(F.octet_length("body") == 0, F.lit(True))
    reason = (F.when(empty, "empty").when(~ct.isin(JSON, FORM), "content_type")
               .when(F.col("_payload").isNull(), "parse"))
    return (raw.select("*", computed_once(parsed).alias("_payload"))
            .withColumn("reason", reason)
            .withColumn("valid", F.col("reason").isNull())
            .withColumn("payload", F.when(F.col("valid"), F.col("_payload")))
            .withColumn("is_json", ct == JSON)
            .drop("_payload"))


def json_events(raw: DataFrame, routes: list[str] | None = None) -> DataFrame:
    """Valid JSON requests with the fields the handlers read, parsed once."""
    ev = raw if routes is None else raw.filter(F.col("route").isin(routes))
    ev = decode(ev).filter("valid AND is_json")
    p = F.col("payload")
    return ev.select(
        "request_id", "delivery_id", "received_at", "route", "source", "payload",
        computed_once(F.from_json(p["billing"], BILLING)).alias("billing"),
        F.from_json(p["line_items"], LINES).alias("line_items"))


def billing_email(ev: DataFrame) -> Column:
    return clean_email(F.col("billing.email"))


def signature_ok(secret: str = SECRET) -> Column:
    """Whether the header equals base64 HMAC-SHA256 of the raw body.

    HMAC is not a Spark SQL function, so this is an Arrow-batched pandas UDF
    running the standard library per batch.
    """
    key = secret.encode("utf-8")

    @F.pandas_udf("string")
    def expected(body: pd.Series) -> pd.Series:
        return body.map(lambda b: None if b is None else
                        base64.b64encode(hmac.new(key, bytes(b), hashlib.sha256).digest()).decode("ascii"))

    return F.coalesce(F.col("signature") == expected(F.col("body")), F.lit(False))


def signatures(raw: DataFrame, secret: str = SECRET) -> DataFrame:
    return raw.select("request_id", signature_ok(secret).alias("signature_ok"))


def facts(raw: DataFrame) -> DataFrame:
    """Log facts of each valid JSON request: kind, ids, billing, products, total."""
    ev = json_events(raw)
    p = F.col("payload")

    def filled(c: Column) -> Column:
        return c.isNotNull() & (c != "")

    is_doc = (F.coalesce(F.size("line_items"), F.lit(0)) > 0) | filled(p["total"]) | filled(p["currency"])
    is_sub = filled(p["billing_period"]) | filled(p["next_payment_date"])
    pid = to_long(p["id"])
    kind = F.when(is_doc & is_sub, "subscription").when(is_doc, "order").otherwise("customer")
    lines = F.coalesce(F.col("line_items"), F.array().cast(LINES))
    return ev.select(
        "request_id", kind.alias("kind"),
        F.when(kind == "order", pid).alias("order_id"),
        F.when(kind == "subscription", pid).alias("subscription_id"),
        F.when(kind == "customer", pid).alias("customer_id"),
        F.col("billing.email").alias("billing_email"), F.col("billing.first_name").alias("billing_first_name"),
        F.col("billing.last_name").alias("billing_last_name"),
        F.filter(F.transform(lines, lambda x: to_long(x["product_id"])), lambda v: v.isNotNull()).alias("product_ids"),
        F.filter(F.transform(lines, lambda x: x["name"]), lambda v: v.isNotNull() & (v != "")).alias("product_names"),
        to_money(p["total"], None).alias("order_total"), p["currency"].alias("currency"),
        F.coalesce(blank_to_null(p["payment_method_title"]), p["payment_method"]).alias("payment_method"))


def contact_index(contacts: DataFrame) -> DataFrame:
    """One contact per normalised email: the smallest contact id."""
    return (contacts.select(clean_email("email").alias("email"), "contact_id")
            .filter(F.col("email").isNotNull())
            .groupBy("email").agg(F.min("contact_id").alias("contact_id")))


def resolve(ev: DataFrame, contacts: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """Attach ``email``, ``contact_id`` and ``outcome`` (ok, no_email, no_contact).

    Events are joined on the normalised email, which can be skewed (one buyer
    sends many events); the contact side is one row per email and AQE splits a
    skewed partition.
    """
    idx = index if index is not None else contact_index(contacts)
    withmail = ev.withColumn("email", billing_email(ev))
    out = withmail.join(idx, "email", "left")
    outcome = (F.when(F.col("email").isNull(), "no_email").when(F.col("contact_id").isNull(), "no_contact")
                .otherwise("ok"))
    return out.withColumn("outcome", outcome)


def resolve_contacts(raw: DataFrame, contacts: DataFrame) -> DataFrame:
    ev = json_events(raw, CONTACT_ROUTES)
    return resolve(ev, contacts).select("request_id", "email", "contact_id", "outcome")


def _units(q: Column) -> Column:
    s = strip(q)
    return F.coalesce(s.try_cast("bigint"), s.try_cast("double").try_cast("bigint"))


def line_classes(ev: DataFrame, classified: DataFrame) -> DataFrame:
    """One row per line of each event with its catalogue class (null if unknown)."""
    lines = ev.select("request_id", "received_at", "contact_id",
                      F.posexplode("line_items").alias("line_pos", "li"))
    lines = lines.withColumn("product_id", to_long("li.product_id"))
    cls = broadcast_if_small(classified.select("product_id", "category", "family", "field", "discount"))
    return lines.join(cls, "product_id", "left")


def field_deltas(ev: DataFrame, classified: DataFrame) -> DataFrame:
    """CRM counter increments per line: family field, discount 11, bump 12, upsell 22."""
    lines = line_classes(ev, classified)
    units = F.when(F.col("family").isNotNull(), _units(F.col("li.quantity"))).otherwise(F.lit(0).cast("bigint"))
    meta = F.col("li.meta_data")

    def has(key: str) -> Column:
        return F.coalesce(F.exists(meta, lambda m: m["key"] == key), F.lit(False))

    fields = F.array_compact(F.array(
        F.when(F.col("family").isNotNull(), F.col("field")),
        F.when(F.coalesce(F.col("discount"), F.lit(False)), F.lit(11)),
        F.when(has("_bump_purchase"), F.lit(12)),
        F.when(has("_fkcart_upsell"), F.lit(22))))
    return (lines.withColumn("units", units)
            .select("request_id", "received_at", F.col("line_pos").cast("int").alias("line_pos"), "contact_id",
                    F.explode(fields).alias("field"), F.col("units").alias("delta")))


def contact_events(raw: DataFrame, contacts: DataFrame, routes: list[str],
                   index: DataFrame | None = None) -> DataFrame:
    """Valid JSON events of ``routes`` that resolve to a contact (the others are errors)."""
    return resolve(json_events(raw, routes), contacts, index).filter(F.col("outcome") == "ok")


def product_field_deltas(raw: DataFrame, contacts: DataFrame, classified: DataFrame) -> DataFrame:
    ev = contact_events(raw, contacts, [PRODUCT_FIELDS])
    return field_deltas(ev, classified).select("request_id", "line_pos", "contact_id", "field", "delta")


LAST_ORDERED_FIELD = 13


def last_ordered(raw: DataFrame, contacts: DataFrame, classified: DataFrame) -> DataFrame:
    """CRM field 13 per contact: ``P_<family>`` of each classified line of its
    latest order event that has any, in line order with repeats.
    """
    ev = contact_events(raw, contacts, [PRODUCT_FIELDS])
    lines = line_classes(ev, classified).filter(F.col("family").isNotNull())
    per_event = lines.groupBy("request_id", "received_at", "contact_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_pos", "family"))),
                                 lambda x: F.concat(F.lit("P_"), x["family"])), ",").alias("value"))
    latest = per_event.groupBy("contact_id").agg(
        F.max_by(F.struct("value", "request_id"), F.struct("received_at", "request_id")).alias("v"))
    return latest.select("contact_id", "v.value", "v.request_id")


# Tag id of each category or combination label.
TAG_IDS = {"Challenge": 101, "Originals": 102, "Frisdrank": 112, "Starter": 114,
           "a14_extra_starter": 136, "a14_extra_frisdrank": 137, "a3_extra_frisdrank": 138}


def combine_categories(cats: Column) -> Column:
    """Apply the basket rules to a set of categories, giving tag labels."""
    def has(c: str) -> Column:
        return F.array_contains(cats, c)

    def rename(arr: Column, old: str, new: str) -> Column:
        return F.transform(arr, lambda x: F.when(x == old, F.lit(new)).otherwise(x))

    challenge = rename(F.filter(cats, lambda x: ~x.isin("Originals", "Starter")), "Frisdrank", "a14_extra_frisdrank")
    originals = rename(rename(cats, "Starter", "a14_extra_starter"), "Frisdrank", "a14_extra_frisdrank")
    starter = rename(cats, "Frisdrank", "a3_extra_frisdrank")
    return (F.when(has("Challenge"), challenge).when(has("Originals"), originals)
             .when(has("Starter") & has("Frisdrank"), starter).otherwise(cats))


def basket_tags(raw: DataFrame, contacts: DataFrame, classified: DataFrame,
                index: DataFrame | None = None) -> DataFrame:
    """Sorted tag ids per order event from the set of categories in its basket."""
    ev = contact_events(raw, contacts, [PRODUCT_TAGS], index)
    lines = line_classes(ev, classified)
    cats = lines.groupBy("request_id").agg(
        F.array_distinct(F.collect_list("category")).alias("cats"))
    tags = F.create_map(*[x for k, v in TAG_IDS.items() for x in (F.lit(k), F.lit(v))])
    labels = combine_categories(F.coalesce(F.col("cats"), F.array().cast("array<string>")))
    return (ev.select("request_id", "contact_id").join(cats, "request_id", "left")
            .select("request_id", "contact_id",
                    F.array_sort(F.array_distinct(F.filter(F.transform(labels, lambda x: F.try_element_at(tags, x)),
                                                           lambda t: t.isNotNull()))).cast("array<int>").alias("tags")))


SUBSCRIBER_TAG_ID = 115


def subscriber_tags(raw: DataFrame, contacts: DataFrame) -> DataFrame:
    """Contacts that get tag 115 from a subscription event with status active or processing."""
    ev = contact_events(raw, contacts, [SUBSCRIBER_TAG])
    hit = ev.filter(F.col("payload")["status"].isin("active", "processing")).select("contact_id").distinct()
    stored = contacts.select("contact_id", F.array_contains("tags", F.lit(SUBSCRIBER_TAG_ID)).alias("already"))
    return hit.join(stored, "contact_id", "left").select(
        "contact_id", F.lit(SUBSCRIBER_TAG_ID).alias("tag"), F.coalesce("already", F.lit(False)).alias("already"))


UP_STATUSES = ["active", "processing", "on-hold"]
DOWN_STATUSES = ["expired", "cancelled", "pending-cancel"]
COUNTER_FIELD = 21


def counter_steps(raw: DataFrame, contacts: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """+1 / -1 / 0 step of each subscription up or down event, with its contact."""
    ev = contact_events(raw, contacts, [SUBSCRIPTION_UP, SUBSCRIPTION_DOWN], index)
    status = F.col("payload")["status"]
    step = (F.when((F.col("route") == SUBSCRIPTION_UP) & status.isin(UP_STATUSES), 1)
             .when((F.col("route") == SUBSCRIPTION_DOWN) & status.isin(DOWN_STATUSES), -1).otherwise(0))
    return ev.select("request_id", "received_at", "contact_id", step.cast("int").alias("step"))


def stored_field(contacts: DataFrame, field: int) -> DataFrame:
    """(contact_id, start, present): a stored counter read as digits, else 0."""
    entry = F.filter("fields", lambda f: f["field"] == field)
    return contacts.select("contact_id", digits_or_zero(F.try_element_at(entry, F.lit(1))["value"]).alias("start"),
                           (F.size(entry) > 0).alias("present"))


def counter_sums(steps: DataFrame) -> DataFrame:
    """(contact_id, total, low, steps): all that the steps of a contact do to its counter.

    ``low`` is the lowest running sum in event order. It is found in two levels so that
    one contact with a large share of the events is split: each (contact, hour) segment
    is ordered on its own and summarised by its sum and its lowest running sum, then the
    few segments of a contact are combined in order.
    """
    # Hour of the wall-clock time as sortable text: no time zone is involved.
    seg = steps.withColumn("_seg", F.date_format("received_at", "yyyy-MM-dd HH"))
    w1 = Window.partitionBy("contact_id", "_seg").orderBy("received_at", "request_id")
    seg = seg.withColumn("_p", F.sum("step").over(w1.rowsBetween(Window.unboundedPreceding, 0)))
    segs = seg.groupBy("contact_id", "_seg").agg(F.sum("step").alias("a"), F.min("_p").alias("m"),
                                                 F.count_if(F.col("step") != 0).alias("n"))
    w2 = Window.partitionBy("contact_id").orderBy("_seg")
    segs = segs.withColumn("_before", F.coalesce(F.sum("a").over(w2.rowsBetween(Window.unboundedPreceding, -1)),
                                                 F.lit(0)))
    return segs.groupBy("contact_id").agg(F.sum("a").alias("total"), F.min(F.col("_before") + F.col("m")).alias("low"),
                                          F.sum("n").alias("steps"))


def floored(start: Column) -> Column:
    """Counter after the steps of ``counter_sums``, each floored at 0."""
    return (F.col("total") - F.least(-start, F.col("low"))).cast("bigint")


def floored_counter(steps: DataFrame, contacts: DataFrame) -> DataFrame:
    """Batch form of the floored counter: value after all steps in event order."""
    start = stored_field(contacts, COUNTER_FIELD).select("contact_id", "start")
    sums = counter_sums(steps).join(start, "contact_id", "left")
    return sums.select("contact_id", floored(F.coalesce("start", F.lit(0))).alias("value"), F.col("steps").cast("bigint").alias("steps"))


IDEAL_METHODS = ["iDEAL", "Bancontact"]


def payment_date_shift(raw: DataFrame, methods: list[str] = IDEAL_METHODS, days: int = 7) -> DataFrame:
    """Next payment ``days`` earlier for subscriptions paid by the given methods."""
    ev = json_events(raw, [PAYMENT_SHIFT])
    p = F.col("payload")
    method = p["payment_method_title"]
    sid = to_long(p["id"])
    nxt = parse_shop_datetime(p["next_payment_date_gmt"])
    qualifies = F.coalesce(method.isin(methods), F.lit(False))
    action = (F.when(~qualifies, "none").when(sid.isNull() | nxt.isNull(), "error").otherwise("shift"))
    return ev.select("request_id", sid.alias("subscription_id"), method.alias("method"), action.alias("action"),
                     F.when(action == "shift", F.timestamp_add("DAY", F.lit(-days), nxt)).alias("new_next_payment"))


def _sha(c: Column) -> Column:
    return F.sha2(F.lower(F.trim(F.coalesce(c, F.lit("")))), 256)


def audience_hashes(raw: DataFrame) -> DataFrame:
    """SHA-256 of normalised billing identity fields for the advertising audience."""
    ev = json_events(raw, [AUDIENCE])
    ok = F.coalesce(F.trim("billing.email") != "", F.lit(False))

    def b(name: str) -> Column:
        return F.col(f"billing.{name}")

    return ev.filter(ok).select(
        "request_id", _sha(b("email")).alias("email"), _sha(b("phone")).alias("phone"),
        _sha(b("first_name")).alias("fn"), _sha(b("last_name")).alias("ln"), _sha(b("city")).alias("ct"),
        _sha(b("state")).alias("st"), _sha(b("postcode")).alias("zip"), _sha(b("country")).alias("country"))


DEFAULT_FREE_PRODUCT = 107586


def form_events(raw: DataFrame, routes: list[str]) -> DataFrame:
    ev = decode(raw.filter(F.col("route").isin(routes))).filter("valid")
    return ev.select("request_id", "received_at", "route", "payload")


def complimentary_orders(raw: DataFrame, customers: DataFrame, products: DataFrame,
                         default_product: int = DEFAULT_FREE_PRODUCT) -> DataFrame:
    """A free, paid, completed one-item order per contact event with an email and a known product."""
    ev = form_events(raw, [FREE_PRODUCT])
    p = F.col("payload")
    email = strip(p["contact.email"])
    pid = F.coalesce(to_long(p["product_id"]), F.lit(default_product).cast("bigint"))
    ev = ev.select("request_id", email.alias("email"), p["contact.first_name"].alias("first_name"),
                   pid.alias("product_id")).filter(F.col("email").isNotNull() & (F.col("email") != ""))
    known = products.select(F.col("id").alias("product_id")).distinct()
    cust = (customers.select(clean_email("email").alias("_e"), F.col("id"))
            .filter(F.col("_e").isNotNull()).groupBy("_e").agg(F.min("id").alias("customer_id")))
    return (ev.join(known, "product_id", "left_semi")
            .join(cust, F.lower(ev["email"]) == cust["_e"], "left")
            .select("request_id", "email", "first_name",
                    F.coalesce("customer_id", F.lit(0).cast("bigint")).alias("customer_id"), "product_id",
                    F.lit(1).alias("quantity"), F.lit("completed").alias("status"), F.lit(True).alias("paid")))


def dedupe_redeliveries(raw: DataFrame) -> DataFrame:
    """One request per delivery id: the first received, with the number of copies."""
    first = F.min(F.struct("received_at", "request_id", "route"))
    return raw.groupBy("delivery_id").agg(first.alias("f"), F.count(F.lit(1)).alias("copies")).select(
        "delivery_id", "f.request_id", "f.received_at", "f.route", "copies")
