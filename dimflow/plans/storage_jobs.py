"""Storing and reading back warehouse tables: plain Parquet, overwrites, keyed inserts and upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimflow.operators.merge import upsert
from dimflow.plans import property_sales as ps
from dimflow.plans.dimension_jobs import initial_property_versions
from dimflow.plans.history import curated
from dimflow.plans.sales_jobs import CURATED_TRANSACTIONS_ALL_BATCHES_SQL
from dimflow.sources import fs
from dimflow.sources.files import read_parquet, write_parquet
from dimflow.sources.tables import read_table, write_table


def curated_brokers_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated brokers of batch 1 written as Parquet to a fresh folder and read back by path."""
    path = fs.new_run_dir(spark, "broker_master_parquet")
    write_parquet(curated(spark, source_dir, ps.BROKER_FEED, 1), path)
    return read_parquet(spark, path)


def curated_brokers_overwritten(spark: SparkSession, source_dir: str) -> DataFrame:
    """The curated broker table after writing batch 1 and then overwriting it with batch 2."""
    path = fs.new_run_dir(spark, "broker_master")
    for b in (1, 2):
        write_table(curated(spark, source_dir, ps.BROKER_FEED, b), path, f"b{b}")
    return read_table(spark, path)


def keyed_insert_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """The initial property versions stored as a keyed table, inserted twice, and read back."""
    path = fs.new_run_dir(spark, "dim_property_insert")
    rows = initial_property_versions(spark, source_dir)
    write_table(rows, path, "b1")
    write_table(read_table(spark, path), path, "b1")
    return read_table(spark, path)


def upsert_into(spark: SparkSession, path: str, batch: DataFrame, key: list[str], order_col: str, tiebreak=(), tag=None) -> str:
    """Merge ``batch`` into the keyed table at ``path`` and commit the result as its next snapshot."""
    merged = upsert(read_table(spark, path), batch, key, order_col, tiebreak)
    return write_table(merged, path, tag)


def keyed_sales_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated sales of batch 1 stored by transaction id, then batch 2 upserted into them."""
    path = fs.new_run_dir(spark, "sales_keyed")
    write_table(curated(spark, source_dir, ps.TRANSACTION_FEED, 1), path, "b1")
    upsert_into(spark, path, curated(spark, source_dir, ps.TRANSACTION_FEED, 2), ["transaction_id"], "updated_date",
                ps.TRANSACTIONS.order_by, "b2")
    return read_table(spark, path)


# Reference SQL (DuckDB): batch-2 sales replace batch-1 sales with the same id.
KEYED_SALES_UPSERT_SQL = (
    "WITH t AS (SELECT *, make_timestamp(2024, b, 1, 0, 0, 0) AS updated_date "
    f"FROM ({CURATED_TRANSACTIONS_ALL_BATCHES_SQL}) WHERE b IN (1, 2)) "
    "SELECT transaction_id, property_id, sale_price, sale_date, tax_amount, updated_date FROM ("
    "SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY b DESC) AS rk FROM t) WHERE rk = 1"
)
