"""Physical plans: built-in expressions only, filters and projections reach the scan, hot keys pre-reduced."""

from __future__ import annotations

from dimflow.operators.scd2 import current_rows
from dimflow.plans import property_sales as ps
from dimflow.plans import reports as rp
from dimflow.plans import sales_jobs as sj
from dimflow.plans.history import curated, dimension_after
from dimflow.streaming.ingest import new_records


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_any_report(spark, sf0001):
    for job in (rp.sales_by_city_month, rp.feed_quality_report, rp.city_inventory_snapshot, sj.typed_transactions,
                sj.point_in_time_sales, rp.change_counts_per_batch):
        p = plan(job(spark, sf0001))
        assert "EvalPython" not in p and "PythonUDF" not in p and "ArrowEvalPython" not in p


def test_current_filter_and_pruning_reach_parquet(spark, sf0001):
    df = current_rows(dimension_after(spark, sf0001, "property", 6)).select("property_id", "city")
    p = plan(df)
    assert "PushedFilters: [IsNotNull(is_current), EqualTo(is_current,Y)]" in p
    assert "ReadSchema: struct<property_id:string,city:string,is_current:string>" in p


def test_batch_filter_pushed_and_dedup_reduces_before_shuffle(spark, sf0001):
    p = plan(curated(spark, sf0001, ps.TRANSACTION_FEED, 3))
    assert "EqualTo(batch_no,3)" in p
    assert "WindowGroupLimit" in p and "Partial" in p
    assert "file_id" not in p.split("ReadSchema:")[1].split("\n")[0]


def test_aggregations_are_partial_before_exchange(spark, sf0001):
    p = plan(rp.sales_by_city_month(spark, sf0001))
    assert p.count("HashAggregate") >= 2


def unsorted_before_shuffle(p: str) -> bool:
    """Whether every scan of a plan reaches a shuffle, or the end, without being sorted."""
    steps = [line.strip(" :+-*()0123456789") for line in p.split("\n")]
    for at in (i for i, step in enumerate(steps) if step.startswith("FileScan")):
        above = next((i for i in range(at, -1, -1) if steps[i].startswith("Exchange")), 0)
        if any(step.startswith("Sort") for step in steps[above:at]):
            return False
    return True


def test_key_quality_sorts_no_records_before_they_are_dealt_out(spark, sf0001):
    feed = ps.read_feed(spark, sf0001, ps.TRANSACTION_FEED)
    assert unsorted_before_shuffle(plan(rp.key_quality(feed, "transaction", "Transaction_ID")))


def test_new_records_are_sorted_only_after_they_are_dealt_out(spark, sf0001):
    feed = ps.read_feed(spark, sf0001, ps.TRANSACTION_FEED)
    assert unsorted_before_shuffle(plan(new_records(feed, feed.limit(0), ["file_id", "line_no"])))
