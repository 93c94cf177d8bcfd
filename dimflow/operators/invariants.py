"""The rules that every stored history keeps, and what breaks them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimflow.functions.columns import OPEN_END


def invariant_violations(dim: DataFrame, label: str, natural_key: str, surrogate_key: str) -> DataFrame:
    """Broken SCD2 invariants of one dimension, one row per violation."""
    nk, sk = F.col(natural_key), F.col(surrogate_key)
    dup = dim.groupBy(sk.alias("surrogate_key")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(
        F.lit("duplicate_key").alias("violation"), F.lit(None).cast("string").alias("natural_id"), "surrogate_key"
    )
    cur = dim.groupBy(nk.alias("natural_id")).agg(F.count(F.when(F.col("is_current") == "Y", 1)).alias("_c")).where(
        "_c <> 1"
    ).select(F.lit("current_count").alias("violation"), "natural_id", F.lit(None).cast("bigint").alias("surrogate_key"))
    w = Window.partitionBy(natural_key).orderBy("start_date", surrogate_key)
    open_end = F.lit(OPEN_END).cast("date")
    nxt = F.lead("start_date").over(w)
    steps = dim.select(nk.alias("natural_id"), "end_date", nxt.alias("_next"))
    broken = ~F.col("end_date").eqNullSafe(F.coalesce("_next", open_end)) | (F.col("end_date") == open_end) & F.col("_next").isNotNull()
    chain = steps.where(broken).select("natural_id").distinct().select(
        F.lit("chain").alias("violation"), "natural_id", F.lit(None).cast("bigint").alias("surrogate_key")
    )
    expected = F.when(F.col("end_date").eqNullSafe(open_end), F.lit("Y")).otherwise(F.lit("N"))
    flag = dim.where(~F.col("is_current").eqNullSafe(expected)).select(F.lit("bad_flag").alias("violation"), nk.alias("natural_id"), sk.cast("bigint").alias("surrogate_key"))
    out = dup.unionByName(cur).unionByName(chain).unionByName(flag)
    return out.select(F.lit(label).alias("dimension"), "violation", "natural_id", F.col("surrogate_key").cast("bigint"))


class InvariantViolation(Exception):
    """A stored dimension breaks a rule of its history."""


def dimension_violations(dim_property: DataFrame, dim_broker: DataFrame) -> DataFrame:
    """The violations of both dimensions."""
    return invariant_violations(dim_broker, "broker", "broker_id", "broker_key").unionByName(
        invariant_violations(dim_property, "property", "property_id", "property_key"))
