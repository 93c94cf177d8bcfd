"""A sales fact whose stored rows follow the dimensions: sales get their property's new broker, and ids that came late.

Each load batch appends the sales that it brings or that a change of the dimensions
concerns, as they read then. Sales that nothing happened to are not written again.
The newest row of a sale is its state, and a log lists every sale that moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.operators.facts import holders
from dimflow.operators.joins import lookup_join
from dimflow.operators.merge import latest_per_key
from dimflow.plans import property_sales as ps
from dimflow.plans.history import broker_history_cte, curated, dimensions_after, property_history_cte
from dimflow.plans.sales_jobs import CURATED_TRANSACTIONS_ALL_BATCHES_SQL
from dimflow.sources import fs
from dimflow.sources.tables import append_part, committed_parts, read_parts

STATE = ("transaction_id string, sold_property string, property_id string, broker_id string, sale_date string, "
         "sale_price string, tax_amount string, updated_date timestamp, batch_no int")
MOVES = ("batch_no int, transaction_id string, old_property_id string, new_property_id string, "
         "old_broker_id string, new_broker_id string")


def followed_sales(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """The stored sales, optionally as they were before a batch."""
    return latest_per_key(read_parts(spark, f"{root}/sales", STATE, before), ["transaction_id"], "batch_no")


def follow_batch(spark: SparkSession, root: str, batch: int, incoming: DataFrame, now: DataFrame, then: DataFrame | None) -> None:
    """Add one batch of curated sales, with the :func:`holders` after it and after the one before."""
    if batch in committed_parts(spark, f"{root}/moves"):
        return
    before = followed_sales(spark, root, batch)
    sent = incoming.withColumnRenamed("property_id", "sold_property")
    touched = sent
    if then is not None:
        altered = now.join(then, now["listed"].eqNullSafe(then["listed"]) & now["broker_id"].eqNullSafe(then["broker_id"]), "left_anti")
        followed = before.join(altered.select(F.col("listed").alias("sold_property")), "sold_property", "left_semi")
        touched = followed.select(sent.columns).join(sent.select("transaction_id"), "transaction_id", "left_anti").unionByName(sent)
    state = lookup_join(touched, now, "sold_property", "listed").withColumnRenamed("listed", "property_id")
    columns = [c.split()[0] for c in STATE.split(", ")]
    append_part(state.withColumn("batch_no", F.lit(batch)).select(columns), f"{root}/sales", batch)

    ids = ("property_id", "broker_id")
    new = spark.read.schema(STATE).parquet(committed_parts(spark, f"{root}/sales")[batch]).select("transaction_id", *[F.col(c).alias(f"new_{c}") for c in ids])
    old = before.select("transaction_id", *[F.col(c).alias(f"old_{c}") for c in ids])
    same = F.lit(True)
    for c in ids:
        same = same & F.col(f"new_{c}").eqNullSafe(F.col(f"old_{c}"))
    moved = new.join(old, "transaction_id").where(~same).withColumn("batch_no", F.lit(batch))
    append_part(moved.select([c.split()[0] for c in MOVES.split(", ")]), f"{root}/moves", batch)


def follow_all(spark: SparkSession, source_dir: str, root: str) -> str:
    """Take every batch of the sales feed that isn't in the stored fact yet, in order."""
    then = None
    for batch in ps.feed_batches(ps.read_feed(spark, source_dir, ps.TRANSACTION_FEED)):
        now = holders(*dimensions_after(spark, source_dir, batch))
        follow_batch(spark, root, batch, curated(spark, source_dir, ps.TRANSACTION_FEED, batch), now, then)
        then = now
    return root


def moved_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stored sale that got another property or broker, by the batch that moved it."""
    return read_parts(spark, f"{follow_all(spark, source_dir, fs.new_run_dir(spark, 'followed_sales'))}/moves", MOVES)


def _moved_sales_sql() -> str:
    ctes = [f"c AS ({CURATED_TRANSACTIONS_ALL_BATCHES_SQL})"]
    for b in range(1, 7):
        ctes += [property_history_cte(f"p{b}", last=b), broker_history_cte(f"br{b}", last=b)]
        ctes.append(
            f"f{b} AS (SELECT s.transaction_id, p.property_id, br.broker_id FROM (SELECT * FROM c WHERE b <= {b} "
            "QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY b DESC) = 1) s "
            f"LEFT JOIN (SELECT * FROM p{b} WHERE is_current = 'Y') p ON s.property_id = p.property_id "
            f"LEFT JOIN (SELECT * FROM br{b} WHERE is_current = 'Y') br ON p.broker_id = br.broker_id)")
    moves = [
        f"SELECT {b} AS batch_no, n.transaction_id, o.property_id, n.property_id, o.broker_id, n.broker_id FROM f{b} n "
        f"JOIN f{b - 1} o ON n.transaction_id = o.transaction_id "
        "WHERE n.property_id IS DISTINCT FROM o.property_id OR n.broker_id IS DISTINCT FROM o.broker_id"
        for b in range(2, 7)
    ]
    return f"WITH RECURSIVE {', '.join(ctes)} " + " UNION ALL ".join(moves)


# Reference SQL (DuckDB): the whole fact after each batch, compared with the one before.
MOVED_SALES_SQL = _moved_sales_sql()
