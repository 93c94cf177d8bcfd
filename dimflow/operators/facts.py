"""Fact assembly: look transactions up in the current (or then-valid) dimension versions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.operators.joins import lookup_join
from dimflow.operators.scd2 import current_rows


def lookup_current(df: DataFrame, dim: DataFrame, on: tuple[str, str], columns: Mapping[str, str]) -> DataFrame:
    """Left-join ``df`` to the current versions of ``dim``.

    ``on`` pairs a column (or expression) of ``df`` with the natural key of
    ``dim``; ``columns`` maps output names to dimension columns. The current-row
    filter is applied to the dimension before the join, so it reaches the
    Parquet scan. No row of ``df`` is dropped; unmatched rows get NULLs.
    """
    left_key, dim_key = on
    names = dict(columns)
    tmp_key = f"_lk_{dim_key}"
    cur = current_rows(dim).select(F.col(dim_key).alias(tmp_key), *[F.col(v).alias(k) for k, v in names.items()])
    return lookup_join(df, cur, left_key, tmp_key).drop(tmp_key)


def holders(dim_property: DataFrame, dim_broker: DataFrame) -> DataFrame:
    """Each current property (as ``listed``) with the id of its current broker, if that broker is known."""
    listed = current_rows(dim_property).select(F.col("property_id").alias("listed"), F.col("broker_id").alias("listing_broker"))
    return lookup_current(listed, dim_broker, ("listing_broker", "broker_id"), {"broker_id": "broker_id"}).select("listed", "broker_id")


FACT_COLUMNS = ("transaction_id", "property_id", "broker_id", "sale_date", "sale_price", "tax_amount", "updated_date")


def build_sales_fact(tx: DataFrame, dim_property: DataFrame, dim_broker: DataFrame) -> DataFrame:
    """One row per curated sale with its current property's id and that property's current broker's id.

    Ids come from the dimension side: an unknown property gives NULL for both,
    an unknown broker NULL for the broker. Natural ids are stored, not
    surrogate keys; measures and ``updated_date`` pass through. Properties find their
    broker first, so that the sales, which are many more, are joined only once.
    """
    sales = tx.withColumnRenamed("property_id", "_sale_property_id")
    held = holders(dim_property, dim_broker).withColumnRenamed("listed", "property_id")
    return lookup_join(sales, held, "_sale_property_id", "property_id").select(*FACT_COLUMNS)


def chain_current_keys(tx: DataFrame, dim_property: DataFrame, dim_broker: DataFrame) -> DataFrame:
    """Each sale with the id and surrogate key of its current property and of that property's current broker."""
    with_property = lookup_current(
        tx.select("transaction_id", F.col("property_id").alias("_sale_property_id")),
        dim_property,
        ("_sale_property_id", "property_id"),
        {"property_id": "property_id", "property_key": "property_key", "_property_broker": "broker_id"},
    )
    with_broker = lookup_current(
        with_property, dim_broker, ("_property_broker", "broker_id"), {"broker_id": "broker_id", "broker_key": "broker_key"}
    )
    return with_broker.select("transaction_id", "property_id", "property_key", "broker_id", "broker_key")


def valid_on(
    df: DataFrame, dim: DataFrame, left_key: str, dim_key: str, day: str, columns: Mapping[str, str]
) -> DataFrame:
    """Left-join ``df`` to the version of ``dim`` valid on ``df[day]`` (start_date <= day < end_date).

    An equi-join on the natural key with the validity range as an extra join
    condition; versions never overlap, so at most one matches.
    """
    tmp_key, tmp_start, tmp_end = f"_v_{dim_key}", "_v_start", "_v_end"
    versions = dim.select(
        F.col(dim_key).alias(tmp_key),
        F.col("start_date").alias(tmp_start),
        F.col("end_date").alias(tmp_end),
        *[F.col(v).alias(k) for k, v in columns.items()],
    )
    in_range = (F.col(tmp_start) <= F.col(day)) & (F.col(day) < F.col(tmp_end))
    joined = lookup_join(df, versions, left_key, tmp_key, in_range)
    return joined.drop(tmp_key, tmp_start, tmp_end)


def point_in_time_fact(sales: DataFrame, dim_property: DataFrame, dim_broker: DataFrame) -> DataFrame:
    """Sales with the surrogate keys of the property and broker versions valid on the sale day.

    ``sales`` needs ``transaction_id, property_id, sale_day, sale_price, tax_amount``.
    """
    with_property = valid_on(
        sales, dim_property, "property_id", "property_id", "sale_day",
        {"property_key": "property_key", "_version_broker": "broker_id"},
    )
    with_broker = valid_on(with_property, dim_broker, "_version_broker", "broker_id", "sale_day", {"broker_key": "broker_key"})
    return with_broker.select("transaction_id", "sale_day", "property_key", "broker_key", "sale_price", "tax_amount")
