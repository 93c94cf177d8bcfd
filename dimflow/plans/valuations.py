"""Prices compared: a monthly index of sold properties, and what listings are worth beside their like."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.functions.columns import spaces_trimmed
from dimflow.operators.curate import dedup
from dimflow.operators.keys import assign_keys
from dimflow.plans.sales_jobs import TYPED_LISTINGS_SQL, TYPED_TRANSACTIONS_SQL, typed_listings, typed_transactions

BASE_MONTH = date(2023, 1, 1)


def month_effects(cells: list[tuple[date, date, float]], sums: dict[date, float], base: date) -> dict[date, float]:
    """Effects of the months linked to ``base``, relative to it, from the normal equations.

    ``cells`` are the non-zero entries of their symmetric matrix and ``sums`` the
    right-hand side.
    """
    linked, waiting = {base}, [base]
    beside: dict[date, set[date]] = {}
    for a, b, _ in cells:
        beside.setdefault(a, set()).add(b)
    while waiting:
        new = beside.get(waiting.pop(), set()) - linked
        linked |= new
        waiting += new
    free = {month: i for i, month in enumerate(sorted(linked - {base}))}
    matrix, right = np.zeros((len(free), len(free))), np.zeros(len(free))
    for a, b, value in cells:
        if a in free and b in free:
            matrix[free[a], free[b]] += value
    for month, i in free.items():
        right[i] = sums.get(month, 0.0)
    return {base: 0.0} | dict(zip(free, np.linalg.solve(matrix, right).tolist() if free else []))


def price_index(sales: DataFrame, base: date = BASE_MONTH) -> DataFrame:
    """``sale_month``, ``sales`` and ``price_index`` (100 in the base month) of typed sales.

    The logarithm of each price is an effect of its property plus one of its month,
    by least squares. Property effects drop out of the equations, which leaves one
    for each month: sums over the properties, of which each adds the months it was
    sold in. Only that month-by-month system reaches the driver.
    """
    rows = sales.where(F.col("property_id").isNotNull() & F.col("sale_day").isNotNull() & (F.col("sale_price_value") > 0))
    cells = rows.groupBy("property_id", F.trunc("sale_day", "month").alias("sale_month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.log("sale_price_value")).alias("total")).checkpoint()
    counts = cells.groupBy("sale_month").agg(F.sum("n").alias("sales"))

    months = cells.groupBy("property_id").agg(
        F.collect_list(F.struct("sale_month", "n", "total")).alias("a"), F.sum("n").alias("all"), (F.sum("total") / F.sum("n")).alias("mean")
    ).where(F.size("a") > 1)
    one = months.select("all", "mean", F.col("a").alias("b"), F.inline("a"))
    sums = one.groupBy("sale_month").agg(F.sum(F.col("total") - F.col("n") * F.col("mean")).alias("right"))
    both = one.select(F.col("sale_month").alias("month"), F.col("n").alias("m"), "all", F.inline("b"))
    own = F.when(F.col("month") == F.col("sale_month"), F.col("m")).otherwise(0)
    matrix = both.groupBy("month", "sale_month").agg(F.sum(own - F.col("m") * F.col("n") / F.col("all")).alias("value"))

    sold = {r["sale_month"]: r["sales"] for r in counts.collect()}
    effects = month_effects([tuple(r) for r in matrix.collect()], {r["sale_month"]: r["right"] for r in sums.collect()}, base) if base in sold else {}
    index = [(month, n, 100 * math.exp(effects[month]) if month in effects else None) for month, n in sorted(sold.items())]
    return sales.sparkSession.createDataFrame(index, "sale_month date, sales bigint, price_index double")


def property_price_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly price index of sold properties, each compared only with itself."""
    return price_index(typed_transactions(spark, source_dir))


KIND = ("kind_city", "kind_type", "kind_bedrooms")


def valued_listings(listings: DataFrame, sales: DataFrame) -> DataFrame:
    """Each listing beside the median of the last sale prices of other properties of its kind.

    Prices are ranked within their kind by one distributed sort, so a kind may hold
    most of all listings. Leaving a property's own price out moves the middle of its
    kind by at most one place; so the few prices around the middle do for all of them.
    """
    dated = sales.where(F.col("sale_day").isNotNull() & F.col("sale_price_value").isNotNull() & F.col("property_id").isNotNull())
    last = dedup(dated, ["property_id"], [F.desc("sale_day"), F.desc("transaction_id")]).select("property_id", F.col("sale_price_value").alias("sold_for"))
    kind = [F.lower(spaces_trimmed("city")), F.lower(spaces_trimmed("property_type")), F.col("bedrooms_value")]
    rows = listings.select("property_id", "price_value", *[k.alias(name) for k, name in zip(kind, KIND)]).join(last, "property_id", "left")
    known = F.lit(True)
    for name in KIND:
        known = known & F.col(name).isNotNull()

    ranked = assign_keys(rows.where(known & F.col("sold_for").isNotNull()).select(*KIND, "sold_for", "property_id"), "place",
                         [*KIND, "sold_for", "property_id"]).checkpoint()
    kinds = ranked.groupBy(*KIND).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("count"))
    place = F.col("place") - F.col("first")  # from 0
    middle = ranked.join(kinds, list(KIND)).where(F.abs(2 * place - F.col("count") + 1) <= 3)
    middle = middle.groupBy(*KIND).agg(F.map_from_entries(F.collect_list(F.struct(place.alias("place"), "sold_for"))).alias("middle"))
    kinds = kinds.join(middle, list(KIND))

    beside = rows.join(ranked.select("property_id", "place"), "property_id", "left").join(kinds, list(KIND), "left")
    others = F.coalesce(F.col("count"), F.lit(0)) - F.when(F.col("place").isNotNull(), 1).otherwise(0)

    def price(at):
        """The price at a place among the others."""
        return F.try_element_at("middle", at + F.when(F.coalesce(place <= at, F.lit(False)), 1).otherwise(0))

    low, high = F.floor((others - 1) / 2), F.floor(others / 2)
    median = F.when(others > 0, (price(low) + price(high)) / 2)
    found = beside.select("property_id", "price_value", others.cast("bigint").alias("comparables"), median.alias("median_price"))
    return found.withColumn("price_ratio", F.when(F.col("median_price") != 0, F.col("price_value") / F.col("median_price")))


def listing_valuation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every current listing beside the last sale prices of comparable properties."""
    return valued_listings(typed_listings(spark, source_dir), typed_transactions(spark, source_dir))


# Reference SQL (DuckDB): each listing joined with all others of its kind.
LISTING_VALUATION_SQL = (
    f"WITH l AS (SELECT *, lower(trim(city, ' ')) AS c, lower(trim(property_type, ' ')) AS t FROM ({TYPED_LISTINGS_SQL})), "
    f"s AS (SELECT * FROM ({TYPED_TRANSACTIONS_SQL}) WHERE sale_day IS NOT NULL AND sale_price_value IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY sale_day DESC, transaction_id DESC) = 1), "
    "k AS (SELECT l.*, s.sale_price_value AS sold_for FROM l JOIN s ON l.property_id = s.property_id), "
    "m AS (SELECT l.property_id, l.price_value, count(k.property_id) AS comparables, median(k.sold_for)::DOUBLE AS median_price FROM l LEFT JOIN k "
    "ON l.c = k.c AND l.t = k.t AND l.bedrooms_value = k.bedrooms_value AND l.property_id <> k.property_id GROUP BY l.property_id, l.price_value) "
    "SELECT *, CASE WHEN median_price <> 0 THEN price_value / median_price END AS price_ratio FROM m"
)
