"""Who is who: accounts, guest orders and email addresses of one person."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions import clean_email, to_money
from shoplake.operators.graph import components
from shoplake.session import store


def sightings(customers: DataFrame, orders: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Every (customer, email) that any landed version of a document names together, each once."""
    pairs = [customers.select(F.col("id").alias("customer"), clean_email("email").alias("email")),
             *(docs.select(F.col("customer_id").alias("customer"), clean_email("billing.email").alias("email"))
               for docs in (orders, subscriptions))]
    known = reduce(DataFrame.union, pairs).filter("email is not null")
    return known.select("email", F.when(F.col("customer") != 0, F.col("customer")).alias("customer")).distinct()


def identities(seen: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per email: its person, and the person's accounts, orders and revenue.

    ``seen`` are sightings. Emails and customer ids connected through any chain of them are
    one person, named by the smallest email. ``orders`` are current orders; an order belongs
    to the person of its email, else of its customer id. Orders are counted per email and id
    before they are joined, so a buyer with very many orders costs one row.
    """
    seen = store(seen, "sightings")
    # Ids and emails are nodes of one graph; no email starts with '#'.
    account = F.concat(F.lit("#"), F.col("customer").cast("string"))
    groups = components(seen.filter("customer is not null").select(F.concat(F.lit("@"), "email").alias("a"), account.alias("b")))
    groups = store(groups, "people")
    is_email = F.col("node").startswith("@")
    email = F.when(is_email, F.substring("node", 2, 1 << 30))
    named = groups.groupBy("component").agg(F.min(email).alias("person"), F.count_if(~is_email).alias("accounts"))
    members = groups.join(named, "component").select("node", "person", "accounts")
    guests = seen.groupBy("email").agg(F.max("customer").alias("customer")).filter("customer is null")
    members = store(members.union(guests.select(F.concat(F.lit("@"), "email"), "email", F.lit(0).cast("bigint"))), "members")

    node = F.coalesce(F.concat(F.lit("@"), clean_email("billing.email")), F.concat(F.lit("#"), F.col("customer_id").cast("string")))
    bought = orders.groupBy(node.alias("node")).agg(F.count("*").alias("orders"), F.sum(to_money("total")).alias("revenue"))
    spent = bought.join(members, "node").groupBy("person").agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    return members.filter(is_email).join(spent, "person", "left").select(
        email.alias("email"), "person", "accounts", F.coalesce("orders", F.lit(0).cast("bigint")).alias("orders"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(18,2)").alias("revenue"))
