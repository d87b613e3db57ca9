"""Table maintenance: snapshot swaps, upserts, child replacement and resumable runs."""

import os

import pytest
from pyspark.sql import functions as F

from shoplake.plans import merges, warehouse, wide
from shoplake.sources import sinks
from shoplake.sources.tables import latest_documents, read_table


def test_replace_table_keeps_old_when_empty(spark, tmp_folder):
    t = f"{tmp_folder}/t"
    sinks.replace_table(spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string"), t)
    kept = sinks.replace_table(spark.createDataFrame([], "id int, v string"), t)
    assert sorted(r.id for r in kept.collect()) == [1, 2]
    assert sinks.read_current(spark, t).count() == 2
    sinks.replace_table(spark.createDataFrame([(3, "c")], "id int, v string"), t)
    assert [r.id for r in sinks.read_current(spark, t).collect()] == [3]


def test_upsert_is_idempotent_and_last_wins(spark):
    target = spark.createDataFrame([(1, "old"), (2, "keep")], "id int, v string")
    updates = spark.createDataFrame([(1, "first", 1), (1, "second", 2), (3, "new", 1)], "id int, v string, t int")
    once = sinks.upsert(target, updates, ["id"], [F.col("t").desc()])
    twice = sinks.upsert(once, updates, ["id"], [F.col("t").desc()])
    assert sorted(map(tuple, once.collect())) == [(1, "second"), (2, "keep"), (3, "new")]
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_replace_children_drops_lines_of_emptied_parents(spark):
    target = spark.createDataFrame([(10, 1), (11, 1), (20, 2), (30, 3)], "line int, parent int")
    rows = spark.createDataFrame([(12, 1)], "line int, parent int")
    parents = spark.createDataFrame([(1,), (2,)], "parent int")
    got = sorted(map(tuple, sinks.replace_children(target, rows, parents, "parent").collect()))
    assert got == [(12, 1), (30, 3)]


def test_replace_range(spark):
    target = spark.createDataFrame([("2024-01-01", 1), ("2024-01-02", 2), ("2024-01-03", 3)], "d string, v int")
    target = target.withColumn("d", F.col("d").cast("date"))
    rows = spark.createDataFrame([("2024-01-02", 9)], "d string, v int").withColumn("d", F.col("d").cast("date"))
    got = sorted((str(r.d), r.v) for r in sinks.replace_range(target, rows, "d", "2024-01-02", "2024-01-03").collect())
    assert got == [("2024-01-01", 1), ("2024-01-02", 9)]
    empty = rows.limit(0)
    assert sinks.replace_range(target, empty, "d", "2024-01-01", "2024-01-03").count() == 3


def test_remerge_counts_and_rerun(spark, data_dir, tmp_folder):
    folder = os.path.join(data_dir, "sf0.01")
    docs = latest_documents(read_table(spark, folder, "shop_orders"))
    table = f"{tmp_folder}/wide"
    first = wide.merge_into(spark, table, merges.wd.wide_orders(docs), "order_id").first()
    again = wide.merge_into(spark, table, merges.wd.wide_orders(docs), "order_id").first()
    assert first.inserted == first.processed and again.updated == again.processed and again.inserted == 0
    assert sinks.read_current(spark, table).count() == docs.count()


def test_update_all_resumes(spark, data_dir, tmp_folder):
    folder = os.path.join(data_dir, "sf0.001")
    first = {r.table_name: r.rows for r in warehouse.warehouse_update_all(
        spark, folder, skip={"Stock"}, target=tmp_folder, run_id="r1").collect()}
    again = {r.table_name: r.rows for r in warehouse.warehouse_update_all(
        spark, folder, skip={"Stock"}, target=tmp_folder, run_id="r1").collect()}
    assert first == again and "Stock" not in first and len(first) == 8
    runs = spark.read.parquet(f"{tmp_folder}/_runs")
    assert runs.count() == 8


def test_update_all_refreshes_again_after_a_finished_run(spark, data_dir, tmp_folder):
    skip = {name for name, _ in warehouse.STEPS} - {"Products"}
    source = read_table(spark, os.path.join(data_dir, "sf0.001"), "shop_products").filter("name <> ''")
    counts = []
    for n in (5, 6):
        source.orderBy("id").limit(n).write.mode("overwrite").parquet(f"{tmp_folder}/in/shop_products.parquet")
        counts.append(warehouse.warehouse_update_all(spark, f"{tmp_folder}/in", skip=skip, target=f"{tmp_folder}/out").first().rows)
    assert counts[1] > counts[0]


def test_old_table_stays_readable_until_the_swap(spark, tmp_folder, monkeypatch):
    sinks.replace_table(spark.range(3), tmp_folder)

    def stop(*_):
        raise RuntimeError("stopped before the swap")

    monkeypatch.setattr(sinks, "_write_text", stop)
    with pytest.raises(RuntimeError):
        sinks.replace_table(spark.range(5), tmp_folder)
    monkeypatch.undo()
    assert sinks.read_current(spark, tmp_folder).count() == 3
    sinks.replace_table(spark.range(5), tmp_folder)
    assert sinks.read_current(spark, tmp_folder).count() == 5
