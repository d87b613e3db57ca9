"""People, subscriptions, recalls and books, on small made-up rows with their expected results."""

import random
from datetime import date, datetime
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from shoplake.operators import bookkeeping, churn, graph, people, recall

ORDER = ("id long, customer_id long, status string, date_created string, total string, total_tax string, created_via string, "
         "billing struct<email:string,phone:string,country:string>")


def orders(spark, *rows):
    """Made-up orders: (id, customer, email, total, then other fields by name)."""
    return spark.createDataFrame([
        (i, c, x.get("status", "completed"), x.get("created", "2024-02-01T00:00:00"), total, x.get("tax", "0"), x.get("via", "checkout"),
         (email, x.get("phone"), x.get("country", "NL"))) for i, c, email, total, x in rows], ORDER)


def test_components_equal_union_find(spark):
    rng = random.Random(3)
    # A long chain, a node with very many links, and random links.
    links = [(i, i + 1) for i in range(150)] + [(1000, 1001 + i) for i in range(400)] + [(5, 5)]
    links += [(2000 + rng.randrange(300), 2000 + rng.randrange(300)) for _ in range(220)]
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    got = {r.node: r.component for r in graph.components(spark.createDataFrame(links, "a long, b long")).collect()}
    alone = {x for x in root if find(x) == x and x not in {find(y) for y in root if y != x}}
    assert got == {x: find(x) for x in root if x not in alone}


def test_identities_follow_chains(spark):
    seen = spark.createDataFrame([("c@x.example", 1), ("b@x.example", 1), ("b@x.example", 2), ("a@x.example", 2), ("z@x.example", None),
                                  ("y@x.example", None), ("y@x.example", 9)], "email string, customer long")
    bought = orders(spark, (1, 0, " C@x.example", "10.00", {}), (2, 2, "", "5.50", {}), (3, 9, "z@x.example", "n/a", {}), (4, 0, None, "7", {}))
    got = {r.email: tuple(r)[1:] for r in people.identities(seen, bought).collect()}
    one = ("a@x.example", 2, 2, D("15.50"))
    assert got == {"a@x.example": one, "b@x.example": one, "c@x.example": one, "z@x.example": ("z@x.example", 0, 1, D(0)),
                   "y@x.example": ("y@x.example", 1, 0, D(0))}


SUBSCRIPTION = ("id long, status string, date_created_gmt string, start_date_gmt string, end_date_gmt string, date_modified string, "
                "next_payment_date_gmt string, next_payment_date string, billing_interval string, billing_period string, total string, "
                "line_items array<struct<sku:string,quantity:int>>")


def subscriptions(spark, *rows):
    """Made-up subscriptions, given by the fields that matter."""
    names = [part.split()[0] for part in SUBSCRIPTION.split(", ")]
    return spark.createDataFrame([tuple({"id": i, "status": "active", **row}.get(name) for name in names) for i, row in enumerate(rows)], SUBSCRIPTION)


def test_churn_scores_use_what_the_start_knew(spark):
    rng = random.Random(6)
    rows = []
    for i in range(600):
        period, split = rng.choice(["week", "month"]), i >= 400
        ended = rng.random() < (0.9 if period == "week" else 0.1)
        rows.append((i, i, f"2024-0{8 if split else 2}-01T00:00:00", None, "1", period, "10", "5", "ideal", ("NL",),
                     [(1, 2)], [("flat",)], "cancelled" if ended else "active"))
    kind = ("id long, customer_id long, date_created_gmt string, start_date_gmt string, billing_interval string, billing_period string, total string, "
            "shipping_total string, payment_method string, billing struct<country:string>, line_items array<struct<product_id:long,quantity:int>>, "
            "shipping_lines array<struct<method_id:string>>, status string")
    subs, bought = spark.createDataFrame(rows, kind), orders(spark, (1, 401, None, "5", {"created": "2024-09-01T00:00:00"}))

    def scores(docs):
        found = churn.churn_scores(churn.known_at_start(docs, bought), "2024-07-01 00:00:00").collect()
        return {r.subscription_id: round(r.churn_probability, 9) for r in found}

    got = scores(subs)
    assert len(got) == 200 and all((got[i] > 0.5) == (rows[i][5] == "week") for i in got)
    later = subs.withColumn("status", F.when(F.col("id") >= 400, "expired").otherwise(F.col("status")))
    assert scores(later) == got
    none = churn.churn_scores(churn.known_at_start(subs.filter("id >= 400"), bought), "2024-07-01 00:00:00")
    assert {r.churn_probability for r in none.collect()} == {None}


def test_recall_finds_batches_of_replaced_documents(spark):
    kind = "order_id long, BatchLines array<struct<Sku:string,Quantity:int,BatchContent:struct<Title:string,ExpiryDate:string>>>"
    documents = spark.createDataFrame([
        (1, [("K4", 2, ("L1 ", "2024-05-01")), (" K4", 3, ("L1", "soon")), ("W8", None, (" ", None))]), (1, [("W8", 1, ("L2", None))]),
        (1, [("B1", 4, ("L1", "2024-04-01"))]), (7, [("", 1, ("L1", None))]), (8, None)], kind)
    found = recall.batch_recall(documents, orders(spark, (1, 0, " A@x.example", "1", {"phone": " 06 1"})))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("L1", 1, ["B1", "K4"], 5, date(2024, 4, 1), "a@x.example", "06 1"), ("L1", 7, [], 1, None, None, None),
        ("L2", 1, ["W8"], 1, None, "a@x.example", "06 1")]
    assert recall.batch_recall(documents, orders(spark, (1, 0, "", "1", {})), ["L2"]).count() == 1


def test_margins_use_the_newest_cost(spark):
    costs = spark.createDataFrame([(1, "60.00", 1), (1, " 50.00 ", 2), (1, " 50.00 ", 2), (2, "5.00", 1), (3, "9.00", 1), (3, "n/a", 2), (99, "1", 1)],
                                  "order_id long, cost string, updated_at int")
    docs = orders(spark, (1, 0, "", "109.00", {"tax": "9.00"}), (2, 0, "", "0.00", {}), (3, 0, "", "50.00", {"via": None}), (4, 0, "", "1", {"status": "pending"}))
    got = {r.order_id: (r.cost, r.margin, r.margin_pct) for r in bookkeeping.order_margins(docs, costs).collect()}
    assert got == {1: (D(50), D(50), 50.0), 2: (D(5), D(-5), None), 3: (None, None, None), 4: (None, None, None)}
    report = {r.channel: tuple(r)[2:] for r in bookkeeping.margin_report(docs, costs).collect()}
    assert report == {"checkout": (2, 0, D(100), D(55), D(45), 45.0), "": (1, 1, D(0), D(0), D(0), None)}


def test_vat_is_rounded_per_order(spark):
    docs = orders(spark, (1, 0, "", "10.00", {}), (2, 0, "", "10.00", {}), (3, 0, "", "x", {"created": "soon", "country": None}))
    got = {tuple(r) for r in bookkeeping.vat_return(docs).collect()}
    assert got == {(date(2024, 1, 1), "NL", D("0.09"), 2, D(20), D("1.66"), D("18.34")), (None, "", D(0), 1, D(0), D(0), D(0))}
