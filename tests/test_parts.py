"""Merges that rewrite only the parts they change, and survive a stop at any point."""

import os
from datetime import date, timedelta

import pytest

from shoplake.plans import warehouse
from shoplake.sources.sinks import read_current
from shoplake.sources.tables import read_table

ROWS = "id int, v string, day date"


def files(root, table, by):
    return {name: sorted(f for f in os.listdir(f"{root}/{table}/{name}") if f.endswith(".parquet"))
            for name in os.listdir(f"{root}/{table}") if name.startswith(by)}


def test_update_all_after_a_run_that_skipped_a_table(spark, small, tmp_folder):
    source = read_table(spark, small, "shop_products").filter("name <> ''")
    others = {name for name, _ in warehouse.STEPS} - {"Products", "Customers"}
    read_table(spark, small, "shop_customers").write.parquet(f"{tmp_folder}/in/shop_customers.parquet")
    counts = []
    for n, skip in ((5, others | {"Customers"}), (6, others)):
        source.orderBy("id").limit(n).write.mode("overwrite").parquet(f"{tmp_folder}/in/shop_products.parquet")
        done = warehouse.warehouse_update_all(spark, f"{tmp_folder}/in", skip=skip, target=f"{tmp_folder}/out")
        counts.append({r.table_name: r.rows for r in done.collect()}["Products"])
    assert counts[1] == counts[0] + 1


def test_incremental_customers_and_exports_reach_the_customers_table(spark, small, tmp_folder):
    full = warehouse.refresh_customers(spark, small, tmp_folder)
    columns, emails = full.columns, {r.Email for r in full.collect()}
    merged = warehouse.upsert_customers_by_email(spark, small, tmp_folder)
    table = read_current(spark, f"{tmp_folder}/Customers")
    assert table.columns == columns and {r.Email for r in table.collect()} == emails | {r.Email for r in merged.collect()}
    n = table.count()
    added = warehouse.load_customer_export(spark, small, tmp_folder).count()
    assert added and read_current(spark, f"{tmp_folder}/Customers").count() == n + added


def test_incremental_subscriptions_keep_all_columns(spark, small, tmp_folder):
    columns = warehouse.refresh_subscriptions(spark, small, tmp_folder).columns
    warehouse.upsert_subscriptions(spark, small, tmp_folder)
    table = read_current(spark, f"{tmp_folder}/Subscriptions")
    assert table.columns == columns and table.filter("BillingEmail is not null").count() > 0
