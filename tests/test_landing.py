"""Landed API pages and CSV exports read with declared schemas."""

import json

import pytest
from pyspark.sql.types import StringType, StructField, StructType

from shoplake.operators.warehouse import EXPORT_COLUMNS, load_customer_export
from shoplake.sources.landing import MissingColumnsError, read_csv_export, read_json_pages


def test_json_pages(spark, tmp_folder):
    # Made-up pages for the test: one JSON array per file, numbers quoted and bare.
    pages = [[{"id": 1, "status": "completed", "total": "10.00"}, {"id": "2", "status": "pending", "total": 5}],
             [{"id": 3, "status": None}]]
    for i, page in enumerate(pages):
        with open(f"{tmp_folder}/page-{i}.json", "w") as f:
            json.dump(page, f)
    schema = StructType([StructField("id", StringType()), StructField("status", StringType()),
                         StructField("total", StringType())])
    rows = sorted((r.id, r.status, r.total) for r in read_json_pages(spark, tmp_folder, schema).collect())
    assert rows == [("1", "completed", "10.00"), ("2", "pending", "5"), ("3", None, None)]


def test_csv_export(spark, tmp_folder):
    # Made-up export rows for the test, with a quoted multi-line cell and an extra column.
    text = ('CustomerID,Email,FirstName,LastName,Phone,Company,DateRegistered,Extra\n'
            '12, A@B.NL ,Anna,"de Vries\nJr",0031 6-12,NULL,2024-01-02 03:04:05,x\n'
            '0,,Bob,Bakker,,,1678442505,y\n')
    with open(f"{tmp_folder}/export.csv", "w") as f:
        f.write(text)
    df = read_csv_export(spark, tmp_folder, EXPORT_COLUMNS)
    assert df.columns == [*EXPORT_COLUMNS, "export_file", "line_no"]
    ok, bad = load_customer_export(df)
    got = [(r.CustomerID, r.Email, r.LastName, r.Phone, r.Company) for r in ok.collect()]
    assert got == [(12, "a@b.nl", "de Vries\nJr", "+31612", None)]
    assert [(r.reason, r.line_no) for r in bad.collect()] == [("no_email", 2)]


def test_csv_export_missing_header(spark, tmp_folder):
    with open(f"{tmp_folder}/export.csv", "w") as f:
        f.write("CustomerID,Email\n1,a@b.nl\n")
    with pytest.raises(MissingColumnsError):
        read_csv_export(spark, tmp_folder, EXPORT_COLUMNS)


def test_stock_feed_list_and_envelope(spark, tmp_folder):
    from shoplake.operators.warehouse import normalize_stock_feed
    from shoplake.sources.landing import read_stock_feed
    # Made-up feed files for the test: a bare list and a {"data": [...]} envelope.
    with open(f"{tmp_folder}/a.json", "w") as f:
        json.dump([{"sku": "8719326399355", "stock_quantity": "10", "available": "0"}], f)
    with open(f"{tmp_folder}/b.json", "w") as f:
        json.dump({"data": [{"product_sku": "X1", "quantity": 4}, {"sku": " ", "quantity": 1}]}, f)
    schema = StructType([StructField(n, StringType()) for n in
                         ("sku", "product_sku", "stock_quantity", "quantity", "available")])
    feed = read_stock_feed(spark, tmp_folder, schema)
    ok, bad = normalize_stock_feed(feed, "2024-12-31")
    got = sorted((r.ProductSKU, r.StockAll, r.StockAvailable) for r in ok.collect())
    assert got == [("8719326399355", 10, 0), ("X1", 4, 4)]
    assert bad.count() == 1


def test_health_series(spark):
    import datetime as dt

    from shoplake.operators.monitoring import health_series
    t = dt.datetime(2024, 1, 1)
    samples = spark.createDataFrame(
        [(1, t, "vm", "h1", 95.0, 10.0, None, 5), (2, t + dt.timedelta(hours=1), "vm", "h1", 80.0, 10.0, None, 5),
         (3, t, "app", "a1", None, None, None, 9)],
        "sample_id long, sampled_at timestamp_ntz, monitor_type string, hostname string, cpu_pct double, "
        "mem_pct double, http_status int, response_ms int")
    got = [(r.sample_id, r.status) for r in health_series(samples, "h1").collect()]
    assert got == [(2, "warning"), (1, "critical")]
