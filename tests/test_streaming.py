"""Streaming jobs over files delivered in waves, with a stop and restart between waves and a file sent twice."""

from __future__ import annotations

from pyspark.sql import functions as F

from warehouse_rows import assert_same
from dimflow.plans import history as hist
from dimflow.plans import property_sales as ps
from dimflow.plans import sales_jobs as sj
from dimflow.sources import fs
from dimflow.sources.tables import read_table
from dimflow.streaming.dimensions import maintain_dimension_stream
from dimflow.streaming.ingest import ingest_once, ingested
from dimflow.streaming.upserts import latest_sales_table, upsert_sales_stream


def waves(feed, landing, n=2):
    ids = [r[0] for r in feed.groupBy("file_id").agg(F.min("delivered_at").alias("t")).orderBy("t").collect()]
    size = max(1, -(-len(ids) // n))
    chunks = [ids[i:i + size] for i in range(0, len(ids), size)]
    for k, chunk in enumerate(chunks):
        feed.where(F.col("file_id").isin(chunk)).write.parquet(f"{landing}/w{k}")
        if k == len(chunks) - 1:
            feed.where(F.col("file_id") == ids[0]).write.parquet(f"{landing}/w{k}-again")
        yield k == len(chunks) - 1


def test_ingest_each_record_once(spark, sf0001):
    feed = ps.read_feed(spark, sf0001, ps.TRANSACTION_FEED)
    root = fs.new_run_dir(spark, "t_ingest")
    for _ in waves(feed, f"{root}/in"):
        ingest_once(spark, f"{root}/in/*", feed.schema, f"{root}/raw", f"{root}/cp", files_per_trigger=1)
    assert_same(ingested(spark, f"{root}/raw", feed.schema), "SELECT DISTINCT * FROM transaction_feed", sf0001)


def test_stream_sales_upsert(spark, sf0001):
    feed = ps.read_feed(spark, sf0001, ps.TRANSACTION_FEED)
    root = fs.new_run_dir(spark, "t_sales")
    for _ in waves(feed, f"{root}/in"):
        upsert_sales_stream(spark, f"{root}/in/*", feed.schema, f"{root}/t", f"{root}/cp")
    assert_same(latest_sales_table(spark, f"{root}/t"), sj.SALES_LATEST_SQL, sf0001)


def test_stream_dimensions(spark, sf0001):
    for dimension, sql in (("broker", hist.DIM_BROKER_HISTORY_SQL), ("property", hist.DIM_PROPERTY_HISTORY_SQL)):
        feed_name, spec = ps.DIMENSIONS[dimension]
        feed = ps.read_feed(spark, sf0001, feed_name)
        root = fs.new_run_dir(spark, f"t_dim_{dimension}")
        for last in waves(feed, f"{root}/in", n=3):
            maintain_dimension_stream(spark, f"{root}/in/*", feed.schema, f"{root}/stage", f"{root}/dim", f"{root}/cp",
                                      ps.CURATION[feed_name], spec, end_of_input=last)
        assert_same(read_table(spark, f"{root}/dim"), sql, sf0001)
