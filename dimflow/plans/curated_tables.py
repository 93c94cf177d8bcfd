"""Curated tables of the property-sales warehouse and the curation steps shown on the raw feeds.

Each job takes the session and the folder holding the raw tables. Curated
tables are stored as versioned tables, so an overwrite that fails leaves the
previous batch readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.operators.curate import dedup, rename, require_keys, stamp, trim_columns
from dimflow.operators.scd2 import match_current
from dimflow.plans import property_sales as ps
from dimflow.plans.history import CURATED_PROPERTIES_ALL_BATCHES_SQL, curated, dimension_after, property_history_cte
from dimflow.sources import fs
from dimflow.sources.tables import read_table, write_table


def store_curated(spark: SparkSession, source_dir: str, feed_name: str, batch: int) -> DataFrame:
    """Curate one batch, overwrite the curated table with it and read the table back."""
    path = fs.new_run_dir(spark, f"curated_{feed_name}")
    write_table(curated(spark, source_dir, feed_name, batch), path, f"b{batch}")
    return read_table(spark, path)


def curate_brokers(spark: SparkSession, source_dir: str, batch: int = 1) -> DataFrame:
    """Brokers of one delivery: trimmed, NULL ids dropped, one row per id, stamped ``created_at``."""
    return store_curated(spark, source_dir, ps.BROKER_FEED, batch)


def curate_properties(spark: SparkSession, source_dir: str, batch: int = 1) -> DataFrame:
    """Listings of one delivery: renamed, NULL ids dropped, one row per id, stamped ``updated_date``."""
    return store_curated(spark, source_dir, ps.LISTING_FEED, batch)


def curate_transactions(spark: SparkSession, source_dir: str, batch: int = 1) -> DataFrame:
    """Sales of one delivery: renamed, NULL ids dropped, one row per id, stamped ``updated_date``."""
    return store_curated(spark, source_dir, ps.TRANSACTION_FEED, batch)


def rename_transaction_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw sale row under warehouse column names; values untouched."""
    return rename(ps.read_feed(spark, source_dir, ps.TRANSACTION_FEED), ps.TRANSACTIONS.renames)


def trim_broker_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw broker row with spaces stripped from id, name and company."""
    return trim_columns(ps.read_feed(spark, source_dir, ps.BROKER_FEED), ps.BROKERS.trimmed)


def sales_with_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw sale rows whose ``Transaction_ID`` is not NULL (blank or padded ids kept)."""
    return require_keys(ps.read_feed(spark, source_dir, ps.TRANSACTION_FEED), ["Transaction_ID"])


LISTING_SURVIVOR_ORDER = ("type", "price", "bedrooms", "brokerId", "city", "listingDate", "remarks", "file_id", "line_no")


def listings_one_per_batch_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """One raw listing row per (batch, propertyId), NULL ids included as a key of their own."""
    feed = ps.read_feed(spark, source_dir, ps.LISTING_FEED)
    order = [F.col(c).asc_nulls_last() for c in LISTING_SURVIVOR_ORDER]
    return dedup(feed, ["batch_no", "propertyId"], order)


def stamped_listings(spark: SparkSession, source_dir: str, batch: int = 3) -> DataFrame:
    """Raw listing rows of one batch with that batch's load time as ``updated_date``."""
    feed = ps.batch_rows(ps.read_feed(spark, source_dir, ps.LISTING_FEED), batch)
    return stamp(feed, "updated_date", ps.load_clock(batch))


def listings_beside_stored(spark: SparkSession, source_dir: str, batch: int = 2) -> DataFrame:
    """Curated listings of ``batch`` beside the stored current values (``old_*``) after the batch before."""
    new = curated(spark, source_dir, ps.LISTING_FEED, batch)
    dim = dimension_after(spark, source_dir, "property", batch - 1)
    spec = ps.DIM_PROPERTY
    pairs = match_current(new, dim, spec)
    new_cols = ("property_id", "broker_id", "property_type", "bedrooms", "city", "price", "listing_date")
    old_cols = ("property_id", "broker_id", "property_type", "bedrooms", "city", "price")
    return pairs.select(*new_cols, *[f"old_{c}" for c in old_cols])


def _curate_sql(feed: str, select: str, key: str, order: str, audit: str, batch: int) -> str:
    return (
        f"WITH t AS (SELECT {select} FROM {feed} WHERE batch_no = {batch}) "
        f"SELECT * EXCLUDE (rn), TIMESTAMP '2024-{batch:02d}-01 00:00:00' AS {audit} FROM ("
        f"SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS rn FROM t WHERE {key} IS NOT NULL"
        f") WHERE rn = 1"
    )


CURATED_BROKERS_SQL = _curate_sql(
    "broker_feed",
    "trim(broker_id, ' ') AS broker_id, trim(broker_name, ' ') AS broker_name, trim(company_name, ' ') AS company_name",
    "broker_id",
    "broker_name ASC NULLS LAST, company_name ASC NULLS LAST",
    "created_at",
    1,
)

CURATED_PROPERTIES_SQL = _curate_sql(
    "listing_feed",
    "propertyId AS property_id, type AS property_type, price, bedrooms, brokerId AS broker_id, city, "
    "listingDate AS listing_date, remarks",
    "property_id",
    "broker_id ASC NULLS LAST, property_type ASC NULLS LAST, bedrooms ASC NULLS LAST, city ASC NULLS LAST, "
    "price ASC NULLS LAST, listing_date ASC NULLS LAST, remarks ASC NULLS LAST",
    "updated_date",
    1,
)

CURATED_TRANSACTIONS_SQL = _curate_sql(
    "transaction_feed",
    "Transaction_ID AS transaction_id, Property_ID AS property_id, SalePrice AS sale_price, SaleDate AS sale_date, "
    "TaxAmount AS tax_amount",
    "transaction_id",
    "property_id ASC NULLS LAST, sale_price ASC NULLS LAST, sale_date ASC NULLS LAST, tax_amount ASC NULLS LAST",
    "updated_date",
    1,
)

RENAMED_TRANSACTIONS_SQL = (
    "SELECT file_id, batch_no, delivered_at, line_no, Transaction_ID AS transaction_id, Property_ID AS property_id, "
    "SalePrice AS sale_price, SaleDate AS sale_date, TaxAmount AS tax_amount FROM transaction_feed"
)

TRIMMED_BROKERS_SQL = (
    "SELECT file_id, batch_no, delivered_at, line_no, trim(broker_id, ' ') AS broker_id, "
    "trim(broker_name, ' ') AS broker_name, trim(company_name, ' ') AS company_name FROM broker_feed"
)

SALES_WITH_KEYS_SQL = "SELECT * FROM transaction_feed WHERE Transaction_ID IS NOT NULL"

LISTINGS_ONE_PER_BATCH_KEY_SQL = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY batch_no, propertyId ORDER BY "
    + ", ".join(f"{c} ASC NULLS LAST" for c in LISTING_SURVIVOR_ORDER)
    + ") AS rn FROM listing_feed) WHERE rn = 1"
)

STAMPED_LISTINGS_SQL = "SELECT *, TIMESTAMP '2024-03-01 00:00:00' AS updated_date FROM listing_feed WHERE batch_no = 3"

LISTINGS_BESIDE_STORED_SQL = (
    f"WITH RECURSIVE {property_history_cte('h1', last=1)}, "
    f"n AS (SELECT * FROM ({CURATED_PROPERTIES_ALL_BATCHES_SQL}) WHERE b = 2), "
    "o AS (SELECT * FROM h1 WHERE is_current = 'Y') "
    "SELECT n.property_id, n.broker_id, n.property_type, n.bedrooms, n.city, n.price, n.listing_date, "
    "o.property_id AS old_property_id, o.broker_id AS old_broker_id, o.property_type AS old_property_type, "
    "o.bedrooms AS old_bedrooms, o.city AS old_city, o.price AS old_price FROM n LEFT JOIN o "
    "ON n.property_id = o.property_id"
)

CURATED_BROKERS_B2_SQL = _curate_sql(
    "broker_feed",
    "trim(broker_id, ' ') AS broker_id, trim(broker_name, ' ') AS broker_name, trim(company_name, ' ') AS company_name",
    "broker_id",
    "broker_name ASC NULLS LAST, company_name ASC NULLS LAST",
    "created_at",
    2,
)
