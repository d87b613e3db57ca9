"""The written price audit report equals the two audits it combines."""

import os

from shoplake.plans import audit


def test_report_round_trip(spark, data_dir, tmp_folder):
    folder = os.path.join(data_dir, "odd")
    report = audit.subscription_price_audit(spark, folder, out=f"{tmp_folder}/report")
    want = sorted([(r.subscription_id, r.customer_name, r.product, r.price, "price")
                   for r in audit.price_deviations(spark, folder).collect()]
                  + [(r.subscription_id, r.customer_name, r.product, r.price, "total")
                     for r in audit.total_mismatches(spark, folder).collect()], key=repr)
    assert sorted(map(tuple, report.collect()), key=repr) == want


def test_exempt_ids_are_left_out(spark, data_dir, tmp_folder):
    folder = os.path.join(data_dir, "odd")
    full = audit.subscription_price_audit(spark, folder, out=f"{tmp_folder}/a")
    some = [r.subscription_id for r in full.select("subscription_id").distinct().limit(3).collect()]
    rest = audit.subscription_price_audit(spark, folder, exempt=some, out=f"{tmp_folder}/b")
    assert rest.filter(rest.subscription_id.isin(some)).count() == 0
    assert rest.count() == full.filter(~full.subscription_id.isin(some)).count()
