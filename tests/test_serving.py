"""Paging and search edge cases of the customer-service views."""

import os

from shoplake.plans import serving
from shoplake.sources.tables import read_documents, read_table


def test_pages(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    total = read_documents(spark, folder, "shop_subscriptions").count()
    second = serving.subscription_page(spark, folder, page=2).collect()
    assert [r.position for r in second] == list(range(21, 21 + len(second)))
    assert all(r.total_rows == total and r.page_count == -(-total // 20) for r in second)
    assert serving.subscription_page(spark, folder, page=total).count() == 0


def test_search_edges(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    subs = read_documents(spark, folder, "shop_subscriptions").count()
    assert serving.search_subscriptions_by_email(spark, folder, q="").count() == subs
    assert serving.search_products(spark, folder, q=" m ").count() == 0
    assert serving.email_suggestions(spark, folder, prefix="a").count() == 0
    # % and _ are ordinary characters, not wildcards.
    assert serving.search_subscriptions_by_email(spark, folder, q="%").count() == 0
    products = read_table(spark, folder, "shop_products")
    assert serving.search_products(spark, folder, q="MIX").count() == min(50, products.filter(
        "lower(name) LIKE '%mix%' OR lower(sku) LIKE '%mix%'").count())
