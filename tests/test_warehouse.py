"""The batch warehouse: end to end against reference SQL, rerun without change, resume after a stop."""

from __future__ import annotations

import pytest
from warehouse_rows import assert_same

from dimflow.plans import history as hist
from dimflow.plans import sales_jobs as sj
from dimflow.plans.warehouse import STEPS, WarehouseLayout, delivered_feeds, feed_tables, run_step, run_warehouse
from dimflow.sources import fs
from dimflow.sources.tables import read_table, snapshots


def test_warehouse_run_rerun_and_restart(spark, sf0001):
    feeds = feed_tables(spark, sf0001)
    root = fs.new_run_dir(spark, "wh_test")
    layout = run_warehouse(spark, feeds, root)
    assert_same(read_table(spark, layout.fact), sj.FACT_PROPERTY_SALES_SQL, sf0001)
    assert_same(read_table(spark, layout.dim_broker), hist.DIM_BROKER_HISTORY_SQL, sf0001)
    assert_same(read_table(spark, layout.dim_property), hist.DIM_PROPERTY_HISTORY_SQL, sf0001)
    curated = read_table(spark, layout.curated_transactions)
    assert curated.select("updated_date").distinct().count() == 1
    before = {p: len(snapshots(spark, p)) for p in (layout.dim_broker, layout.dim_property, layout.fact)}
    run_warehouse(spark, feeds, root)
    after = {p: len(snapshots(spark, p)) for p in (layout.dim_broker, layout.dim_property, layout.fact)}
    assert before == after

    stopped = fs.new_run_dir(spark, "wh_stop")
    part = WarehouseLayout(stopped)
    for b in (1, 2):
        for step in STEPS:
            run_step(spark, feeds, part, b, step)
    for step in STEPS[:4]:
        run_step(spark, feeds, part, 3, step)
    resumed = run_warehouse(spark, feeds, stopped)
    assert_same(read_table(spark, resumed.dim_broker), hist.DIM_BROKER_HISTORY_SQL, sf0001)
    assert_same(read_table(spark, resumed.dim_property), hist.DIM_PROPERTY_HISTORY_SQL, sf0001)
    assert len(snapshots(spark, resumed.dim_broker)) == 6


def test_fact_step_fails_without_dimensions(spark, sf0001):
    feeds = feed_tables(spark, sf0001)
    layout = WarehouseLayout(fs.new_run_dir(spark, "wh_nodim"))
    for step in ("curate_transactions",):
        run_step(spark, feeds, layout, 1, step)
    try:
        run_step(spark, feeds, layout, 1, "fact")
    except Exception as e:
        assert "dim_property" in str(e)
    else:
        raise AssertionError("the fact was built without dimensions")


def _deliver(spark, root, batch, brokers, listings, sales):
    for feed, text in (("broker_feed", brokers), ("listing_feed", listings), ("transaction_feed", sales)):
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(f"{root}/{feed}/{batch}")


def test_two_batches_from_files_and_a_broken_third(spark):
    # made-up deliveries; the second has its columns in another order
    root, out = fs.new_run_dir(spark, "deliveries"), fs.new_run_dir(spark, "from_files")
    _deliver(spark, root, 1, "broker_id,broker_name,company_name\nB1,Ann,Acme", '[{"propertyId": "P1", "brokerId": "B1", "price": 5.00}]',
             "Transaction_ID,Property_ID,SalePrice,SaleDate,TaxAmount\nT1,P1,100,01/01/2024,5")
    _deliver(spark, root, 2, "company_name,broker_id,broker_name\nZed,B1,Ann", "[]", "TaxAmount,Transaction_ID,Property_ID,SalePrice,SaleDate\n5,T2,P1,100,01/02/2024")
    layout = run_warehouse(spark, delivered_feeds(spark, root), out, batches=(1, 2))
    versions = read_table(spark, layout.dim_broker).select("broker_id", "company_name", "is_current").collect()
    assert sorted(map(tuple, versions)) == [("B1", "Acme", "N"), ("B1", "Zed", "Y")]
    assert [r["price"] for r in read_table(spark, layout.dim_property).collect()] == ["5.00"]
    _deliver(spark, root, 3, "broker_id\nB2", '[{"propertyId": "P2"', "Transaction_ID\nT3")
    with pytest.raises(Exception, match="not one JSON array"):
        run_warehouse(spark, delivered_feeds(spark, root), out, batches=(1, 2, 3))
    assert [r["property_id"] for r in read_table(spark, layout.curated_properties, "b1").collect()] == ["P1"]
    assert read_table(spark, layout.dim_property).count() == 1


def test_later_batches_and_changed_input_are_noticed(spark):
    source = fs.new_run_dir(spark, "brokers_only")
    path = f"{source}/broker_feed.parquet"
    rows = [(1, b, b, "B1", "Ann", f"company {b}") for b in (1, 2, 13)]
    schema = "file_id bigint, batch_no int, line_no int, broker_id string, broker_name string, company_name string"
    spark.createDataFrame(rows, schema).write.parquet(path)
    found = hist.dimension_after(spark, source, "broker")
    assert found.count() == 3 and str(found.agg({"start_date": "max"}).first()[0]) == "2025-01-01"
    assert hist.dimension_after(spark, source, "broker", 2).count() == 2
    spark.createDataFrame([(2, 14, 1, "B2", "Bo", "Acme")], schema).write.mode("append").parquet(path)
    assert hist.dimension_after(spark, source, "broker").count() == 4
