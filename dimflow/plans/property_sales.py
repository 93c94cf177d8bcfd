"""The property-sales warehouse: feeds, load clock and the specs of its tables.

Three raw feeds arrive in monthly load batches: broker lists (CSV), property
listings (JSON arrays) and sale transactions (CSV). Each feed row carries its
lineage (``file_id``, ``batch_no``, ``delivered_at``, ``line_no``) beside the
fields exactly as delivered. Batch ``b`` is loaded on the first day of the
``b``-th month from January 2024; its clock ``T_b`` is midnight UTC of that day and its as-of date
``D_b`` that day.
"""

from __future__ import annotations

from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.operators.curate import CurationSpec, curate
from dimflow.operators.scd2 import Scd2Spec

BROKER_FEED = "broker_feed"
LISTING_FEED = "listing_feed"
TRANSACTION_FEED = "transaction_feed"
LANDING_FILES = "landing_files"
DELIVERY_LOG = "delivery_log"

LINEAGE = ("file_id", "batch_no", "delivered_at", "line_no")
LOAD_YEAR = 2024

# Source field names of each feed, in delivery order.
BROKER_FIELDS = ("broker_id", "broker_name", "company_name")
LISTING_FIELDS = ("propertyId", "type", "price", "bedrooms", "brokerId", "city", "listingDate", "remarks")
TRANSACTION_FIELDS = ("Transaction_ID", "Property_ID", "SalePrice", "SaleDate", "TaxAmount")

# Natural key of each raw feed, by source name.
FEED_KEYS = {BROKER_FEED: "broker_id", LISTING_FEED: "propertyId", TRANSACTION_FEED: "Transaction_ID"}

BROKERS = CurationSpec(
    columns=("broker_id", "broker_name", "company_name"),
    keys=("broker_id",),
    order_by=("broker_name", "company_name"),
    trimmed=("broker_id", "broker_name", "company_name"),
    audit_column="created_at",
)

PROPERTIES = CurationSpec(
    columns=("property_id", "property_type", "price", "bedrooms", "broker_id", "city", "listing_date", "remarks"),
    keys=("property_id",),
    order_by=("broker_id", "property_type", "bedrooms", "city", "price", "listing_date", "remarks"),
    renames={"propertyId": "property_id", "brokerId": "broker_id", "type": "property_type", "listingDate": "listing_date"},
    audit_column="updated_date",
)

TRANSACTIONS = CurationSpec(
    columns=("transaction_id", "property_id", "sale_price", "sale_date", "tax_amount"),
    keys=("transaction_id",),
    order_by=("property_id", "sale_price", "sale_date", "tax_amount"),
    renames={
        "Transaction_ID": "transaction_id",
        "Property_ID": "property_id",
        "SalePrice": "sale_price",
        "SaleDate": "sale_date",
        "TaxAmount": "tax_amount",
    },
    audit_column="updated_date",
)

DIM_BROKER = Scd2Spec(
    natural_keys=("broker_id",),
    tracked=("broker_name", "company_name"),
    surrogate_key="broker_key",
)

DIM_PROPERTY = Scd2Spec(
    natural_keys=("property_id",),
    tracked=("broker_id", "property_type", "bedrooms", "city", "price"),
    carried=("listing_date",),
    surrogate_key="property_key",
)


def load_clock(batch: int) -> datetime:
    """T_b: midnight UTC of the load day."""
    return datetime.combine(load_day(batch), time(), timezone.utc)


def load_day(batch: int) -> date:
    """D_b: the as-of date of load batch ``batch``; batch 13 is the first of the next year."""
    return date(LOAD_YEAR + (batch - 1) // 12, (batch - 1) % 12 + 1, 1)


def read_feed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A raw table of the source folder, ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def feed_batches(*feeds: DataFrame) -> list[int]:
    """The load batches that any of the feeds holds, in order."""
    found = {r[0] for feed in feeds for r in feed.select("batch_no").distinct().collect()}
    return sorted(found - {None})


def later_batches(feed: DataFrame) -> list[int]:
    """The load batches after the full load of batch 1."""
    return [b for b in feed_batches(feed) if b > 1]


def batch_rows(feed: DataFrame, batch: int) -> DataFrame:
    """The rows of one load batch (the filter reaches the Parquet scan)."""
    return feed.where(F.col("batch_no") == F.lit(batch))


def curate_batch(feed: DataFrame, spec: CurationSpec, batch: int) -> DataFrame:
    """Curate load batch ``batch`` of a feed with the batch's clock."""
    return curate(batch_rows(feed, batch), spec, load_clock(batch))


CURATION = {BROKER_FEED: BROKERS, LISTING_FEED: PROPERTIES, TRANSACTION_FEED: TRANSACTIONS}
DIMENSIONS = {"broker": (BROKER_FEED, DIM_BROKER), "property": (LISTING_FEED, DIM_PROPERTY)}
