"""Erasing the names of brokers who ask for it.

A stored table keeps its earlier states, so names can't be erased in place. The
history goes to a new table without them, together with the list of erased brokers,
and later loads go there and leave those names out. The old table, and curated tables
that hold such names, are then for their owner to delete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.functions.columns import CURRENT
from dimflow.plans import property_sales as ps
from dimflow.plans.history import apply_batch, batch_tag, curated, dimension_after
from dimflow.sources import fs
from dimflow.sources.tables import committed_tags, read_table, read_table_if_exists, write_table, write_versions


def without_names(rows: DataFrame, erased: DataFrame) -> DataFrame:
    """``rows`` with ``broker_name`` NULL for the brokers in ``erased``."""
    marked = rows.join(erased.select("broker_id", F.lit(True).alias("is_erased")), "broker_id", "left")
    return marked.withColumn("broker_name", F.when(F.col("is_erased").isNull(), F.col("broker_name"))).select(rows.columns)


def erase_names(spark: SparkSession, dim: DataFrame, brokers: DataFrame, path: str, tag: str) -> str:
    """Store a broker history at ``path`` without the names of some brokers, whose ids stay listed in ``<path>_erased``.

    Given the table itself, with more brokers or the same, it adds a state without
    their names; brokers that are listed already change nothing.
    """
    listed = read_table_if_exists(spark, f"{path}_erased")
    asked = brokers.select("broker_id").distinct()
    new = asked if listed is None else asked.join(listed, "broker_id", "left_anti")
    if listed is None or not new.isEmpty():
        write_table(new if listed is None else listed.unionByName(new), f"{path}_erased")
        write_versions(without_names(dim, read_table(spark, f"{path}_erased")), path, F.col("is_current") != CURRENT, tag)
    return path


def load_batch(spark: SparkSession, path: str, rows: DataFrame, batch: int) -> None:
    """Apply a curated batch of brokers, leaving out the names of those erased."""
    if batch_tag(batch) not in committed_tags(spark, path):
        apply_batch(spark, path, without_names(rows, read_table(spark, f"{path}_erased")), ps.DIM_BROKER, ps.load_day(batch), batch_tag(batch))


def brokers_after_erasure(spark: SparkSession, source_dir: str, asked: int = 3) -> DataFrame:
    """The broker history after all batches, where all brokers of one delivery had their names erased right after it."""
    path = fs.new_run_dir(spark, "dim_broker_erased")
    requests = curated(spark, source_dir, ps.BROKER_FEED, asked)
    erase_names(spark, dimension_after(spark, source_dir, "broker", asked), requests, path, batch_tag(asked))
    for batch in ps.feed_batches(ps.read_feed(spark, source_dir, ps.BROKER_FEED)):
        if batch > asked:
            load_batch(spark, path, curated(spark, source_dir, ps.BROKER_FEED, batch), batch)
    return read_table(spark, path)
