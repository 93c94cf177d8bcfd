"""Natural and surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(*keys).distinct()


def high_water_mark(dim: DataFrame | None, key_col: str, spark=None) -> DataFrame:
    """One row, ``max_key``: the highest surrogate key over all versions, 0 when empty or absent."""
    if dim is None:
        return spark.range(1).select(F.lit(0).cast("bigint").alias("max_key"))
    return dim.agg(F.coalesce(F.max(key_col), F.lit(0)).cast("bigint").alias("max_key"))


def max_key_value(dim: DataFrame | None, key_col: str) -> int:
    """The high-water mark as a Python int (a single aggregated value)."""
    if dim is None:
        return 0
    return int(high_water_mark(dim, key_col).first()[0])


def assign_keys(df: DataFrame, key_col: str, order_by: Sequence[str], start_after: int = 0) -> DataFrame:
    """Give every row ``start_after + its rank by order_by`` (1-based, ascending, NULLs last).

    Keys are reproducible because they depend on the order alone, not on file
    order or cluster size, as long as ``order_by`` identifies rows uniquely.
    Rows are range-partitioned and sorted by the order, each row takes its
    position inside its partition, the rows are checkpointed to the shared
    checkpoint folder (so range sampling and positions are fixed even if
    executors are lost), and a per-partition count gives each partition its
    offset. Only one count per partition reaches the driver.
    """
    spark = df.sparkSession
    order = [F.col(c).asc_nulls_last() for c in order_by]
    positioned = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_kp", F.spark_partition_id())
        .withColumn("_kpos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33))
    ).checkpoint(eager=True)
    counts = sorted((r["_kp"], r["n"]) for r in positioned.groupBy("_kp").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, running = [], 0
    for part, n in counts:
        offsets.append((part, running))
        running += n
    schema = StructType([StructField("_kp", LongType()), StructField("_kbase", LongType())])
    offsets_df = spark.createDataFrame([(int(p), int(b)) for p, b in offsets], schema)
    keyed = positioned.join(F.broadcast(offsets_df), positioned["_kp"].cast("bigint") == offsets_df["_kp"], "inner")
    key = F.lit(int(start_after)).cast("bigint") + F.col("_kbase") + positioned["_kpos"] + F.lit(1)
    return keyed.select(key.alias(key_col), *[positioned[c] for c in df.columns])
