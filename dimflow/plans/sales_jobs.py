"""The sales fact and the sale and listing views built on the dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.functions.columns import day_month_year, digits_to_long, five_percent_floor, money_amount, small_int
from dimflow.operators.curate import dedup, rename, require_keys
from dimflow.operators.facts import FACT_COLUMNS, build_sales_fact, chain_current_keys, point_in_time_fact
from dimflow.operators.merge import latest_per_key
from dimflow.operators.scd2 import current_rows
from dimflow.plans import property_sales as ps
from dimflow.plans.history import (
    broker_history_cte,
    curated,
    dimension_after,
    dimensions_after,
    property_history_cte,
    stored_once,
)
from dimflow.sources import fs
from dimflow.sources.tables import append_part, committed_parts, read_table, read_table_if_exists, write_table


def batch_clock(batch: Column) -> Column:
    """T_b for a batch-number column: midnight UTC of the batch's load day."""
    months = batch.cast("int") - 1
    year = F.lit(ps.LOAD_YEAR) + F.floor(months / 12).cast("int")
    return F.make_timestamp(year, months % 12 + 1, F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def fact_rows_for_batch(spark: SparkSession, source_dir: str, batch: int) -> DataFrame:
    """Fact rows of curated batch ``batch`` against the dimensions as they stood right after it."""
    return build_sales_fact(
        curated(spark, source_dir, ps.TRANSACTION_FEED, batch),
        *dimensions_after(spark, source_dir, batch),
    )


def fact_property_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact of batch 1: curated sales with their current property and broker ids, stored and read back."""
    tx_path = fs.new_run_dir(spark, "curated_transactions")
    write_table(curated(spark, source_dir, ps.TRANSACTION_FEED, 1), tx_path, "b1")
    fact = build_sales_fact(
        read_table(spark, tx_path),
        *dimensions_after(spark, source_dir, 1),
    )
    path = fs.new_run_dir(spark, "fact_property_sales")
    write_table(fact, path, "b1")
    return read_table(spark, path)


def load_fact_once(spark: SparkSession, fact: DataFrame, path: str, tag: str) -> bool:
    """Store ``fact`` at ``path`` unless a fact is already stored there; True when it was written.

    Existence is checked before anything is built or written, and only true
    absence leads to a write: a folder that exists but holds no committed
    snapshot raises instead of being replaced.
    """
    if read_table_if_exists(spark, path) is not None:
        return False
    write_table(fact, path, tag)
    return True


def fact_write_once(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the write-once fact load after each batch; only the first run writes."""
    path = fs.new_run_dir(spark, "fact_write_once")
    for b in ps.feed_batches(ps.read_feed(spark, source_dir, ps.TRANSACTION_FEED)):
        if read_table_if_exists(spark, path) is None:
            load_fact_once(spark, fact_rows_for_batch(spark, source_dir, b), path, f"b{b}")
    return read_table(spark, path)


def current_keys_of_sales(spark: SparkSession, source_dir: str, batch: int = 6) -> DataFrame:
    """Curated sales of ``batch`` with ids and surrogate keys of the current property and its current broker."""
    return chain_current_keys(
        curated(spark, source_dir, ps.TRANSACTION_FEED, batch),
        *dimensions_after(spark, source_dir, batch),
    )


SALE_COLUMNS = ("transaction_id", "property_id", "sale_price", "sale_date", "tax_amount", "updated_date")


def latest_sales(feed: DataFrame) -> DataFrame:
    """Latest delivered version of every sale: highest batch, then the curation survivor order.

    Equal to upserting the curated batches in batch order, computed in one
    shuffle on ``transaction_id``.
    """
    spec = ps.TRANSACTIONS
    rows = require_keys(rename(feed, spec.renames), spec.keys)
    order = [F.col("batch_no").desc()] + [F.col(c).asc_nulls_last() for c in spec.order_by]
    best = dedup(rows, spec.keys, order)
    return best.select(*spec.columns, batch_clock(F.col("batch_no")).alias("updated_date"))


def sales_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_sales(ps.read_feed(spark, source_dir, ps.TRANSACTION_FEED))


def maintain_fact(spark: SparkSession, source_dir: str, path: str) -> str:
    """Append each batch's fact rows to the stored fact as a part of their own; :func:`read_fact` gives the upserted state.

    A part is committed once, so a restart goes on with the first missing batch
    and no batch is written twice. Earlier parts are neither read nor rewritten.
    """
    done = committed_parts(spark, path)
    for b in ps.feed_batches(ps.read_feed(spark, source_dir, ps.TRANSACTION_FEED)):
        if b not in done:
            append_part(fact_rows_for_batch(spark, source_dir, b).select(*FACT_COLUMNS), path, b)
    return path


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """One row for each sale in an appended fact: the latest loaded, of equal load times that of the later batch.

    A batch holds a sale once, so no other column is needed to choose, or read if the caller doesn't want it.
    """
    rows = spark.read.parquet(*committed_parts(spark, path).values())
    batch = F.regexp_extract("_metadata.file_path", r".*/mb([0-9]+)-", 1).cast("long")
    return latest_per_key(rows.withColumn("_earlier", -batch), ["transaction_id"], "updated_date", ["_earlier"]).drop("_earlier")


def incremental_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact after the last batch, each batch appended as it was loaded."""
    path = stored_once(
        spark, source_dir, (ps.BROKER_FEED, ps.LISTING_FEED, ps.TRANSACTION_FEED), "incremental_fact",
        lambda: maintain_fact(spark, source_dir, fs.new_run_dir(spark, "fact_incremental")),
    )
    return read_fact(spark, path)


def typed_transactions_of(sales: DataFrame) -> DataFrame:
    """Sales with numeric price and tax, calendar sale day and the five-percent check."""
    price = digits_to_long("sale_price")
    tax = money_amount("tax_amount")
    typed = sales.select(
        "transaction_id",
        "property_id",
        price.alias("sale_price_value"),
        tax.alias("tax_value"),
        day_month_year("sale_date", "/").alias("sale_day"),
    )
    return typed.withColumn(
        "tax_is_5pct", F.col("tax_value") == five_percent_floor(F.col("sale_price_value")).cast("decimal(20,2)")
    )


def typed_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return typed_transactions_of(sales_latest(spark, source_dir))


def typed_listings_of(listings: DataFrame) -> DataFrame:
    return listings.select(
        "property_id",
        "property_type",
        "city",
        "broker_id",
        digits_to_long("price").alias("price_value"),
        small_int("bedrooms").alias("bedrooms_value"),
        day_month_year("listing_date", "-").alias("listing_day"),
    )


def typed_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current listings with numeric price and bedrooms and a calendar listing day."""
    return typed_listings_of(current_rows(dimension_after(spark, source_dir, "property", 6)))


def point_in_time_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest sales with the surrogate keys of the property and broker versions valid on the sale day."""
    sales = sales_latest(spark, source_dir).withColumn("sale_day", day_month_year("sale_date", "/"))
    return point_in_time_fact(
        sales,
        *dimensions_after(spark, source_dir, 6),
    )


# Reference SQL (DuckDB).
CURATED_TRANSACTIONS_ALL_BATCHES_SQL = (
    "SELECT b, transaction_id, property_id, sale_price, sale_date, tax_amount FROM ("
    "SELECT batch_no AS b, Transaction_ID AS transaction_id, Property_ID AS property_id, SalePrice AS sale_price, "
    "SaleDate AS sale_date, TaxAmount AS tax_amount, row_number() OVER (PARTITION BY batch_no, Transaction_ID ORDER BY "
    "Property_ID ASC NULLS LAST, SalePrice ASC NULLS LAST, SaleDate ASC NULLS LAST, TaxAmount ASC NULLS LAST) AS rn "
    "FROM transaction_feed WHERE Transaction_ID IS NOT NULL) WHERE rn = 1"
)

SALES_LATEST_SQL = (
    "SELECT transaction_id, property_id, sale_price, sale_date, tax_amount, "
    "make_timestamp(2024, b, 1, 0, 0, 0) AS updated_date FROM ("
    "SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY b DESC) AS rk "
    f"FROM ({CURATED_TRANSACTIONS_ALL_BATCHES_SQL})) WHERE rk = 1"
)


def strict_dmy_sql(col: str, sep: str) -> str:
    shape = f"^[0-9]{{2}}{sep}[0-9]{{2}}{sep}[0-9]{{4}}$"
    return (
        f"CASE WHEN regexp_full_match({col}, '{shape[1:-1]}') "
        f"THEN try_strptime({col}, '%d{sep}%m{sep}%Y')::DATE END"
    )


def digits_sql(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(replace({col}, ',', ''), '[0-9]{{1,18}}') "
        f"THEN replace({col}, ',', '')::BIGINT END"
    )


def typed_sales_sql(source: str, also: str = "") -> str:
    """Typed view of the sales of ``source``, behind further columns of it."""
    return (
        f"SELECT *, tax_value = ((sale_price_value::HUGEINT * 5) // 100)::DECIMAL(20,2) AS tax_is_5pct FROM (SELECT {also} "
        f"transaction_id, property_id, {digits_sql('sale_price')} AS sale_price_value, "
        "CASE WHEN regexp_full_match(tax_amount, '[0-9]{1,18}(\\.[0-9]{1,2})?') THEN tax_amount::DECIMAL(20,2) END "
        f"AS tax_value, {strict_dmy_sql('sale_date', '/')} AS sale_day FROM {source})"
    )


TYPED_TRANSACTIONS_SQL = typed_sales_sql(f"({SALES_LATEST_SQL})")


def typed_listings_sql(source: str) -> str:
    """Typed view of the rows of ``source`` (a table or CTE of property versions)."""
    return (
        "SELECT property_id, property_type, city, broker_id, " + digits_sql("price") + " AS price_value, "
        "CASE WHEN regexp_full_match(trim(bedrooms, ' '), '[0-9]{1,3}') THEN trim(bedrooms, ' ')::INTEGER END "
        "AS bedrooms_value, " + strict_dmy_sql("listing_date", "-") + f" AS listing_day FROM {source}"
    )


TYPED_LISTINGS_SQL = (
    f"WITH RECURSIVE {property_history_cte()} "
    + typed_listings_sql("(SELECT * FROM dim_property_history WHERE is_current = 'Y')")
)


def fact_sql(batch_cte: str) -> str:
    """Fact rows of the curated sales in CTE ``t`` against current rows of CTEs ``p`` and ``br``."""
    return (
        "SELECT t.transaction_id, p.property_id, br.broker_id, t.sale_date, t.sale_price, t.tax_amount, "
        f"t.updated_date FROM {batch_cte} t "
        "LEFT JOIN (SELECT * FROM p WHERE is_current = 'Y') p ON t.property_id = p.property_id "
        "LEFT JOIN (SELECT * FROM br WHERE is_current = 'Y') br ON p.broker_id = br.broker_id"
    )


FACT_PROPERTY_SALES_SQL = (
    f"WITH RECURSIVE {property_history_cte('p', last=1)}, {broker_history_cte('br', last=1)}, "
    "t1 AS (SELECT transaction_id, property_id, sale_price, sale_date, tax_amount, "
    "TIMESTAMP '2024-01-01 00:00:00' AS updated_date "
    f"FROM ({CURATED_TRANSACTIONS_ALL_BATCHES_SQL}) WHERE b = 1) " + fact_sql("t1")
)

CURRENT_KEYS_OF_SALES_SQL = (
    f"WITH RECURSIVE {property_history_cte('p')}, {broker_history_cte('br')}, "
    f"t AS (SELECT * FROM ({CURATED_TRANSACTIONS_ALL_BATCHES_SQL}) WHERE b = 6) "
    "SELECT t.transaction_id, p.property_id, p.property_key, br.broker_id, br.broker_key FROM t "
    "LEFT JOIN (SELECT * FROM p WHERE is_current = 'Y') p ON t.property_id = p.property_id "
    "LEFT JOIN (SELECT * FROM br WHERE is_current = 'Y') br ON p.broker_id = br.broker_id"
)

POINT_IN_TIME_SALES_SQL = (
    f"WITH RECURSIVE {property_history_cte('p')}, {broker_history_cte('br')}, "
    f"s AS (SELECT *, {strict_dmy_sql('sale_date', '/')} AS sale_day FROM ({SALES_LATEST_SQL})) "
    "SELECT s.transaction_id, s.sale_day, p.property_key, br.broker_key, s.sale_price, s.tax_amount FROM s "
    "LEFT JOIN p ON s.property_id = p.property_id AND p.start_date <= s.sale_day AND s.sale_day < p.end_date "
    "LEFT JOIN br ON p.broker_id = br.broker_id AND br.start_date <= s.sale_day AND s.sale_day < br.end_date"
)


def incremental_fact_sql(batches=range(1, 7)) -> str:
    """The maintained fact after the sales of some batches."""
    ctes = []
    for b in range(1, 7):
        ctes.append(property_history_cte(f"p{b}", last=b))
        ctes.append(broker_history_cte(f"br{b}", last=b))
    parts = []
    for b in batches:
        parts.append(
            f"SELECT {b} AS b, t.transaction_id, p.property_id, br.broker_id, t.sale_date, t.sale_price, t.tax_amount, "
            f"make_timestamp(2024, {b}, 1, 0, 0, 0) AS updated_date "
            f"FROM (SELECT * FROM ({CURATED_TRANSACTIONS_ALL_BATCHES_SQL}) WHERE b = {b}) t "
            f"LEFT JOIN (SELECT * FROM p{b} WHERE is_current = 'Y') p ON t.property_id = p.property_id "
            f"LEFT JOIN (SELECT * FROM br{b} WHERE is_current = 'Y') br ON p.broker_id = br.broker_id"
        )
    return (
        "WITH RECURSIVE " + ", ".join(ctes) + ", f AS (" + " UNION ALL ".join(parts) + ") "
        "SELECT transaction_id, property_id, broker_id, sale_date, sale_price, tax_amount, updated_date FROM ("
        "SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY b DESC) AS rk FROM f) WHERE rk = 1"
    )


INCREMENTAL_FACT_SQL = incremental_fact_sql()
