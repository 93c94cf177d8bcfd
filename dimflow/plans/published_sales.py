"""Typed sales published as month partitions, of which a batch rewrites only those that it alters.

Each load batch adds a part that holds the altered months as a whole, and a log of how
they differ. A month is read from the latest part that has it. The log of a batch is
written last, and a part without one is not read, so a stop leaves the state before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimflow.plans import property_sales as ps
from dimflow.plans.deliveries import curated_deliveries
from dimflow.plans.sales_jobs import CURATED_TRANSACTIONS_ALL_BATCHES_SQL, typed_sales_sql, typed_transactions_of
from dimflow.sources import fs
from dimflow.sources.tables import append_part, committed_parts, stored

LOG = "batch_no int, sale_month date, added bigint, removed bigint, changed bigint, sales bigint"
#: Sales of a month that share a file, about.
SALES_A_FILE = 1_000_000
# Rows that meet when a month is written anew: of a sale only the last kind counts, and a replaced one is dropped.
STORED, REPLACED, INCOMING = 0, 1, 2


def by_month(sales: DataFrame) -> DataFrame:
    """Typed sales with the first day of their month."""
    return typed_transactions_of(sales).withColumn("sale_month", F.trunc("sale_day", "month"))


def refresh_log(spark: SparkSession, root: str) -> DataFrame:
    """How each batch altered each month."""
    parts = committed_parts(spark, f"{root}/log").values()
    return spark.read.schema(LOG).parquet(*parts) if parts else spark.createDataFrame([], LOG)


def published_sales(spark: SparkSession, root: str, like: DataFrame) -> DataFrame:
    """The published state, with the columns of ``like``."""
    newest = refresh_log(spark, root).groupBy("sale_month").agg(F.max("batch_no").alias("batch_no")).collect()
    parts = committed_parts(spark, f"{root}/sales")
    found = [like.limit(0)]
    for batch in sorted({r["batch_no"] for r in newest}):
        months = in_months([r["sale_month"] for r in newest if r["batch_no"] == batch])
        found.append(spark.read.schema(like.schema).parquet(parts[batch]).where(months).select(like.columns))
    return reduce(DataFrame.unionByName, found)


def in_months(months: list):
    """Whether ``sale_month`` is one of some months; None stands for sales without a day."""
    dated = F.col("sale_month").isin([m for m in months if m])
    return F.coalesce(dated, F.lit(None in months))


def publish_batch(spark: SparkSession, root: str, batch: int, incoming: DataFrame) -> None:
    """Bring the published sales up to date with one batch, given as typed sales by month, one row for each sale."""
    if batch in committed_parts(spark, f"{root}/log"):
        return
    before = published_sales(spark, root, incoming)
    values = [c for c in incoming.columns if c != "transaction_id"]
    # stored, as the curated sales and what they replace are needed several times
    pairs = stored(incoming.select("transaction_id", F.struct(*values).alias("new")).join(
        before.select("transaction_id", F.struct(*values).alias("old")), "transaction_id", "left"), "published_pairs")
    # a sale that stays in its month alters it once, one that moves alters both
    moved = ~F.col("old.sale_month").eqNullSafe(F.col("new.sale_month"))
    arrives = F.struct(F.col("new.sale_month").alias("sale_month"), F.lit("added").alias("how"))
    leaves = F.struct(F.col("old.sale_month").alias("sale_month"), F.lit("removed").alias("how"))
    stays = F.struct(F.col("new.sale_month").alias("sale_month"), F.lit("changed").alias("how"))
    effects = F.when(F.col("old").isNull(), F.array(arrives)).when(moved, F.array(arrives, leaves)).otherwise(F.array(stays))
    altered = pairs.where(~F.col("new").eqNullSafe(F.col("old"))).select(F.inline(effects)).groupBy("sale_month").agg(
        *[F.count(F.when(F.col("how") == how, 1)).alias(how) for how in ("added", "removed", "changed")]
    ).checkpoint()
    months = in_months([r["sale_month"] for r in altered.select("sale_month").collect()])

    # Replaced sales are found within their month: one shuffle drops them and gives each month few files.
    rows = before.where(months).select(*incoming.columns, F.lit(STORED).alias("_kind"))
    rows = rows.unionByName(pairs.where("old IS NOT NULL").select("transaction_id", "old.*", F.lit(REPLACED).alias("_kind")).where(months))
    rows = rows.unionByName(pairs.select("transaction_id", "new.*", F.lit(INCOMING).alias("_kind")).where(months))
    largest = refresh_log(spark, root).agg(F.max("sales")).first()[0] or pairs.count()
    share = F.pmod(F.xxhash64("transaction_id"), F.lit(1 + largest // SALES_A_FILE))
    same_sale = Window.partitionBy("sale_month", "_share", "transaction_id")
    state = rows.withColumn("_share", share).repartition("sale_month", "_share").withColumn("_newest", F.max("_kind").over(same_sale))
    state = state.where((F.col("_kind") == F.col("_newest")) & (F.col("_kind") != REPLACED)).select(incoming.columns)
    append_part(state, f"{root}/sales", batch, partition_by="sale_month")
    part = spark.read.schema(incoming.schema).parquet(committed_parts(spark, f"{root}/sales")[batch])
    sizes = part.groupBy(F.col("sale_month").alias("month")).agg(F.count(F.lit(1)).alias("sales"))
    log = altered.join(sizes, F.col("sale_month").eqNullSafe(F.col("month")), "left").select(
        F.lit(batch).cast("int").alias("batch_no"), "sale_month", "added", "removed", "changed", F.coalesce("sales", F.lit(0)).alias("sales"))
    append_part(log.coalesce(1), f"{root}/log", batch)


def publish_all(spark: SparkSession, source_dir: str, root: str) -> str:
    """Publish every batch of the sales feed that isn't published yet, in order."""
    feed = ps.read_feed(spark, source_dir, ps.TRANSACTION_FEED)
    for batch in ps.feed_batches(feed):
        publish_batch(spark, root, batch, by_month(curated_deliveries(ps.batch_rows(feed, batch), ps.TRANSACTIONS)))
    return root


def sales_refresh_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each batch altered each month of the published sales."""
    return refresh_log(spark, publish_all(spark, source_dir, fs.new_run_dir(spark, "published_sales")))


# Reference SQL (DuckDB): the typed sales after every batch, each state compared with the one before.
SALES_REFRESH_LOG_SQL = (
    f"WITH c AS ({CURATED_TRANSACTIONS_ALL_BATCHES_SQL}), "
    "s AS (SELECT k, c.* FROM range(1, 7) r(k), c WHERE c.b <= k "
    "QUALIFY row_number() OVER (PARTITION BY k, transaction_id ORDER BY c.b DESC) = 1), "
    f"t AS (SELECT *, date_trunc('month', sale_day)::DATE AS m FROM ({typed_sales_sql('s', 'k,')})), "
    "both_states AS (SELECT coalesce(n.k, o.k + 1) AS k, n.transaction_id AS ni, o.transaction_id AS oi, n.m AS nm, o.m AS om, "
    "n.transaction_id IS NOT NULL AND o.transaction_id IS NOT NULL AND (n.property_id IS DISTINCT FROM o.property_id "
    "OR n.sale_price_value IS DISTINCT FROM o.sale_price_value OR n.tax_value IS DISTINCT FROM o.tax_value "
    "OR n.sale_day IS DISTINCT FROM o.sale_day) AS differs "
    "FROM t n FULL JOIN (SELECT * FROM t WHERE k < 6) o ON n.transaction_id = o.transaction_id AND n.k = o.k + 1), "
    "effects AS (SELECT k, nm AS m, 1 AS added, 0 AS removed, 0 AS changed FROM both_states WHERE oi IS NULL OR nm IS DISTINCT FROM om "
    "UNION ALL SELECT k, om, 0, 1, 0 FROM both_states WHERE oi IS NOT NULL AND nm IS DISTINCT FROM om "
    "UNION ALL SELECT k, nm, 0, 0, 1 FROM both_states WHERE differs AND nm IS NOT DISTINCT FROM om), "
    "sizes AS (SELECT k, m, count(*) AS n FROM t GROUP BY k, m) "
    "SELECT e.k::INTEGER AS batch_no, e.m AS sale_month, sum(added)::BIGINT AS added, sum(removed)::BIGINT AS removed, "
    "sum(changed)::BIGINT AS changed, coalesce(any_value(z.n), 0) AS sales "
    "FROM effects e LEFT JOIN sizes z ON e.k = z.k AND e.m IS NOT DISTINCT FROM z.m GROUP BY e.k, e.m"
)
