"""CSV exports: places of records, the first load of all tables, and the order sync that follows."""

import os
from datetime import datetime

import pytest

from shoplake.plans import exports, merges
from shoplake.sources.landing import MissingColumnsError, read_csv_export
from shoplake.sources.sinks import read_current
from shoplake.sources.tables import read_table


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as out:
        out.write(text)


def test_records_are_numbered_per_file(spark, tmp_folder):
    write(tmp_folder, "a.csv", 'x,Name,id\n1,"two\nlines, ""quoted""",7\n2,plain,8\n3,"",\n')
    write(tmp_folder, "b.csv", "x,Name,id\n1,other,9\n")
    got = {(os.path.basename(r.export_file), r.line_no): (r.id, r.Name) for r in read_csv_export(spark, tmp_folder, ["id", "Name"]).collect()}
    assert {k: v for k, v in got.items() if k != ("a.csv", 3)} == {("a.csv", 1): ("7", 'two\nlines, "quoted"'), ("a.csv", 2): ("8", "plain"), ("b.csv", 1): ("9", "other")}
    assert got[("a.csv", 3)][0] is None and not got[("a.csv", 3)][1]


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """Made-up exports with one good record per table and several bad ones."""
    source, target = (str(tmp_path_factory.mktemp(name)) for name in ("exports", "warehouse"))
    day, line = "2024-02-03T04:05:06+02:00", "7.50,0.50,7.50,0.50"
    write(f"{source}/Customers", "c.csv", f"CustomerID,Email,FirstName,LastName,Phone,Company,DateRegistered\n1,A@x.example,A,B,0031 6-1,NULL,{day}\n2,,,,,,{day}\n")
    write(f"{source}/Products", "p.csv", "id,name,status,type,sku,regular_price,sale_price,tax_class,date_created,date_modified\n"
          f'5,"Kefir\n4 pack",publish,simple,K4,7.50,,,{day},1706933106\n0,x,,,,,,,{day},{day}\n6, ,,,,,,,{day},{day}\n7,x,,,,,,,soon,{day}\n')
    columns = exports.EXPORTS["Orders"].columns
    order = {"id": "10", "status": "completed", "date_created": day, "date_modified": day, "total": "9", "billing_email": "a@x.example", "billing_city": "Den, Haag"}
    rows = [order, {**order, "id": ""}, {**order, "date_modified": "n/a"}]
    write(f"{source}/Orders", "o.csv", "\n".join([",".join(columns), *(",".join(f'"{r.get(c, "")}"' for c in columns) for r in rows)]) + "\n")
    for parent, table in (("order_id", "OrderItems"), ("subscription_id", "SubscriptionItems")):
        write(f"{source}/{table}", "i.csv", f"{parent},id,name,product_id,variation_id,sku,quantity,subtotal,subtotal_tax,total,total_tax,tax_class,taxes\n"
              f"10,100,Kefir,5,0,K4,2,{line},,\n10,101,Kefir,5,0,K4,0,{line},,\n10,102,,5,0,K4,1,{line},,\n0,103,Kefir,5,0,K4,1,{line},,\n")
    for parent, table in (("order_id", "OrderShipping"), ("subscription_id", "SubscriptionShipping")):
        write(f"{source}/{table}", "s.csv", f"{parent},id,method_id,method_title,total,total_tax\n10,200,flat,Post,4.95,0\n10,201,flat,,4.95,0\n")
    write(f"{source}/Subscriptions", "s.csv", ",".join(exports.EXPORTS["Subscriptions"].columns) + f"\n10,active,1,a@x.example,1,week,,{day},,\n11,active,1,,1,week,,,{day},\n")
    counts = {r.table_name: (r.accepted, r.rejected) for r in exports.load_exports(spark, source, target).collect()}
    return source, target, counts


def test_first_load_counts(loaded):
    assert loaded[2] == {"Customers": (1, 1), "Products": (1, 3), "Orders": (1, 2), "OrderItems": (1, 3), "OrderShipping": (1, 1), "Subscriptions": (1, 1),
                         "SubscriptionItems": (3, 1), "SubscriptionShipping": (2, 0)}


def test_missing_column_stops_the_load(spark, loaded, tmp_folder):
    write(f"{tmp_folder}/Customers", "c.csv", "CustomerID,Email\n1,a@x.example\n")
    with pytest.raises(MissingColumnsError):
        exports.load_exports(spark, tmp_folder, f"{tmp_folder}/out")
    assert not os.path.exists(f"{tmp_folder}/out")
