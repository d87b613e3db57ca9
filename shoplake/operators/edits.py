"""Customer-service change requests applied to subscriptions.

Requests for one subscription apply in (requested_at, request_id) order, each
to the state the previous one left. The fold is expressed with window
functions: a column's value after a request is the last value any accepted
request set, else the stored value, so no per-subscription state is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import is_blank, parse_request_date, parse_shop_datetime, to_int, to_money, to_unit_price
from shoplake.functions.numbers import MONEY

DATE_ACTIONS = ["next_payment", "end_date"]


def subscription_state(subs: DataFrame) -> DataFrame:
    """Stored status, interval, period and dates of each subscription."""
    return subs.select(F.col("id").alias("subscription_id"), F.col("status").alias("s0"),
                       to_int("billing_interval").alias("i0"), F.col("billing_period").alias("p0"),
                       parse_shop_datetime("next_payment_date_gmt").alias("n0"),
                       parse_shop_datetime("end_date_gmt").alias("e0"), F.lit(True).alias("_known"))


def apply_changes(edits: DataFrame, subs: DataFrame) -> DataFrame:
    """Per request: accepted, and status, interval, period and dates before and after."""
    e = edits.join(subscription_state(subs), "subscription_id", "left")
    date = parse_request_date("new_date")
    known = F.coalesce(F.col("_known"), F.lit(False))
    accepted = known & (~F.col("action").isin(DATE_ACTIONS) | date.isNotNull())
    e = e.withColumn("accepted", accepted).withColumn("_date", date)

    def set_when(action: str, value: Column) -> Column:
        return F.when(F.col("accepted") & (F.col("action") == action), F.struct(value.alias("v")))

    e = (e.withColumn("_st", set_when("status", F.col("new_status")))
          .withColumn("_iv", F.when(F.col("accepted") & (F.col("action") == "interval"),
                                     F.struct(F.col("billing_interval").alias("i"),
                                              F.coalesce("billing_period", F.lit("week")).alias("p"))))
          .withColumn("_np", set_when("next_payment", F.col("_date")))
          .withColumn("_ed", set_when("end_date", F.col("_date"))))
    w = Window.partitionBy("subscription_id").orderBy("requested_at", "request_id")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    before = w.rowsBetween(Window.unboundedPreceding, -1)

    def last(c: str, frame) -> Column:
        return F.last(c, ignorenulls=True).over(frame)

    return e.select(
        "request_id", "subscription_id", "accepted",
        F.when(last("_st", before).isNotNull(), last("_st", before)["v"]).otherwise(F.col("s0")).alias("previous_status"),
        F.when(last("_st", upto).isNotNull(), last("_st", upto)["v"]).otherwise(F.col("s0")).alias("status"),
        F.when(last("_iv", before).isNotNull(), last("_iv", before)["i"]).otherwise(F.col("i0"))
        .alias("previous_interval"),
        F.when(last("_iv", upto).isNotNull(), last("_iv", upto)["i"]).otherwise(F.col("i0")).alias("interval"),
        F.when(last("_iv", upto).isNotNull(), last("_iv", upto)["p"]).otherwise(F.col("p0")).alias("period"),
        F.when(last("_np", upto).isNotNull(), last("_np", upto)["v"]).otherwise(F.col("n0")).alias("next_payment"),
        F.when(last("_ed", upto).isNotNull(), last("_ed", upto)["v"]).otherwise(F.col("e0")).alias("end_date"))


def _known_requests(edits: DataFrame, subs: DataFrame, action: str) -> DataFrame:
    return edits.filter(F.col("action") == action).join(
        subs.select(F.col("id").alias("subscription_id")), "subscription_id", "left_semi")


def diff_lines(edits: DataFrame, subs: DataFrame) -> DataFrame:
    """Requested product list to keep, drop and add line changes."""
    req = _known_requests(edits, subs, "products").filter(F.size("lines") > 0)
    wanted = req.select("request_id", "subscription_id", F.posexplode("lines").alias("pos", "l")).select(
        "request_id", "subscription_id", "pos", F.col("l.product_id").alias("product_id"),
        F.col("l.quantity").alias("quantity"), to_unit_price("l.price").alias("req_price"))
    wanted = wanted.groupBy("request_id", "product_id").agg(
        F.min_by(F.struct("quantity", "req_price"), "pos").alias("w"))
    current = subs.select(F.col("id").alias("subscription_id"), F.posexplode("line_items").alias("pos", "li")).select(
        "subscription_id", "pos", F.col("li.product_id").alias("product_id"), F.col("li.id").alias("line_id"),
        to_unit_price(F.col("li.price")).alias("cur_price"))
    current = current.groupBy("subscription_id", "product_id").agg(
        F.min_by(F.struct("line_id", "cur_price"), "pos").alias("c"))
    cur_per_req = req.select("request_id", "subscription_id").join(current, "subscription_id")
    j = cur_per_req.join(wanted, ["request_id", "product_id"], "full_outer")
    change = F.when(F.col("c").isNull(), "add").when(F.col("w").isNull(), "drop").otherwise("keep")
    price = F.coalesce(F.col("w.req_price"), F.col("c.cur_price"), F.lit(0))
    qty = F.when(change == "drop", F.lit(0)).otherwise(F.col("w.quantity"))
    total = F.when(change == "drop", F.lit(0).cast(MONEY)).otherwise((price * qty).cast(MONEY))
    return j.select("request_id", "product_id", change.alias("change"), F.col("c.line_id").alias("line_id"),
                    qty.cast("int").alias("quantity"), total.alias("total"))


def resolve_shipping(edits: DataFrame, subs: DataFrame) -> DataFrame:
    """Requested shipping method, else the first existing line, else free flat rate."""
    req = _known_requests(edits, subs, "shipping")
    first = subs.select(F.col("id").alias("subscription_id"),
                        F.try_element_at("shipping_lines", F.lit(1)).alias("cur"))
    j = req.join(first, "subscription_id", "left")
    asked = ~is_blank(F.col("shipping.method_id"))
    has_cur = F.col("cur").isNotNull()
    return j.select(
        "request_id", F.col("cur.id").alias("line_id"),
        F.when(asked, F.col("shipping.method_id")).when(has_cur, F.col("cur.method_id"))
        .otherwise(F.lit("flat_rate")).alias("method_id"),
        F.when(asked, F.col("shipping.method_title")).when(has_cur, F.col("cur.method_title"))
        .otherwise(F.lit("")).alias("method_title"),
        F.when(asked, to_money("shipping.total")).when(has_cur, to_money("cur.total"))
        .otherwise(F.lit(0).cast(MONEY)).alias("total"))


REQUIRED_ADDRESS = ["first_name", "last_name", "address_1", "city", "postcode", "country"]
OPTIONAL_ADDRESS = ["company", "address_2", "state", "phone"]


def validate_addresses(edits: DataFrame) -> DataFrame:
    """Missing required fields of requested address changes; optional nulls become ''."""
    req = edits.filter(F.col("action").isin("shipping_address", "billing_address"))
    kind = F.when(F.col("action") == "billing_address", "billing").otherwise("shipping")
    checks = [F.when(is_blank(F.col(f"address.{f}")), F.lit(f)) for f in REQUIRED_ADDRESS]
    checks.append(F.when((kind == "billing") & is_blank(F.col("address.email")), F.lit("email")))
    missing = F.array_compact(F.array(*checks))
    cleaned = F.col("address").withField("company", F.coalesce("address.company", F.lit("")))
    for f in OPTIONAL_ADDRESS[1:]:
        cleaned = cleaned.withField(f, F.coalesce(F.col(f"address.{f}"), F.lit("")))
    return req.select("request_id", kind.alias("kind"), missing.alias("missing"),
                      (F.size(missing) == 0).alias("valid"), cleaned.alias("address"))


def shop_updates(applied: DataFrame, edits: DataFrame, subs: DataFrame) -> DataFrame:
    """What to send to the shop for each accepted request of ``apply_changes``.

    Product edits carry their line changes, shipping edits the shipping line, and address
    edits the address as ``billing`` or ``shipping``. An address that lacks required fields
    is not sent.
    """
    lines = diff_lines(edits, subs).groupBy("request_id").agg(
        F.sort_array(F.collect_list(F.struct("product_id", "change", "line_id", "quantity", "total"))).alias("line_items"))
    shipping = resolve_shipping(edits, subs).select("request_id", F.struct("line_id", "method_id", "method_title", "total").alias("shipping_line"))
    address = validate_addresses(edits)
    for kind in ("billing", "shipping"):
        address = address.withColumn(f"{kind}_address", F.when(F.col("kind") == kind, F.col("address")))
    address = address.select("request_id", "valid", "billing_address", "shipping_address")
    joined = applied.filter("accepted").join(lines, "request_id", "left").join(shipping, "request_id", "left").join(address, "request_id", "left")
    return joined.filter(F.coalesce("valid", F.lit(True)))
