"""Reports over the warehouse: sales, listings, brokers and the health of the dimensions.

All are grouped aggregations, joins and windows partitioned by an entity, so
map-side partial aggregation absorbs hot keys (the busiest property or broker)
before any shuffle. Top-k reports with ties find their cut-off with a
distributed top-k and then filter, instead of ranking every group in one
partition.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimflow.functions.columns import ascending_nulls_last, day_month_year, digits_to_long, five_percent_floor, money_amount
from dimflow.operators.curate import dedup, rename, require_keys
from dimflow.operators.invariants import dimension_violations
from dimflow.operators.joins import lookup_join
from dimflow.operators.scd2 import change_flags, current_rows, match_current
from dimflow.plans import property_sales as ps
from dimflow.plans.history import (
    CURATED_BROKERS_ALL_BATCHES_SQL,
    CURATED_PROPERTIES_ALL_BATCHES_SQL,
    broker_history_cte,
    curated,
    dimension_after,
    dimensions_after,
    property_history_cte,
)
from dimflow.plans.sales_jobs import (
    CURATED_TRANSACTIONS_ALL_BATCHES_SQL,
    INCREMENTAL_FACT_SQL,
    SALES_LATEST_SQL,
    TYPED_TRANSACTIONS_SQL,
    batch_clock,
    digits_sql,
    incremental_fact,
    sales_latest,
    strict_dmy_sql,
    typed_listings,
    typed_listings_sql,
    typed_transactions,
)
from dimflow.sources.tables import stored


def top_with_ties(df: DataFrame, measure: str, k: int) -> DataFrame:
    """Rows whose ``rank = 1 + number of rows with a strictly larger measure`` is at most ``k``.

    The k-th largest value is found with a distributed top-k (partial
    per-partition limits), so no window ever holds all groups; the rank is then
    computed over the few distinct measure values that pass the cut-off. The rows
    are stored for this, as they are read twice and may take long to compute.
    """
    df = stored(df, "ranked_groups")
    cut = df.orderBy(F.col(measure).desc_nulls_last()).limit(k).agg(F.min(measure).alias("cut")).first()["cut"]
    if cut is None:
        return df.limit(0).withColumn("rank", F.lit(None).cast("int"))
    kept = df.where(F.col(measure) >= F.lit(cut))
    levels = kept.groupBy(measure).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(F.col(measure).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = levels.select(measure, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias("rank"))
    return kept.join(F.broadcast(ranks), measure)


def _current(spark: SparkSession, source_dir: str, dimension: str, batch: int = 6) -> DataFrame:
    return current_rows(dimension_after(spark, source_dir, dimension, batch))


def sales_by_city_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales count and value per city of the current property and per sale month."""
    t = typed_transactions(spark, source_dir)
    p = _current(spark, source_dir, "property").select(F.col("property_id").alias("_pid"), "city")
    per_property = t.groupBy("property_id", F.trunc("sale_day", "month").cast("date").alias("sale_month")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.count("sale_price_value").alias("priced_sales"),
        F.sum("sale_price_value").alias("total_value"),
    )
    joined = lookup_join(per_property, p, "property_id", "_pid")
    return joined.groupBy("city", "sale_month").agg(*[F.sum(c).alias(c) for c in ("sales", "priced_sales", "total_value")])


def broker_sales_leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top ten brokers by total sale value in the incrementally maintained fact, ties kept."""
    f = incremental_fact(spark, source_dir).where(F.col("broker_id").isNotNull())
    per_broker = f.groupBy("broker_id").agg(
        F.count(F.lit(1)).alias("sales"),
        F.coalesce(F.sum(digits_to_long("sale_price")), F.lit(0)).cast("bigint").alias("total_value"),
    )
    top = top_with_ties(per_broker, "total_value", 10)
    b = _current(spark, source_dir, "broker").select(F.col("broker_id").alias("_bid"), "broker_name", "company_name")
    named = top.join(b, top["broker_id"] == b["_bid"], "left")
    return named.select("rank", "broker_id", "broker_name", "company_name", "sales", "total_value")


def top_selling_properties(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty properties with the most sales (ids as delivered), ties kept, and whether each is listed."""
    s = sales_latest(spark, source_dir).where(F.col("property_id").isNotNull())
    per_property = s.groupBy("property_id").agg(F.count(F.lit(1)).alias("sales"))
    top = top_with_ties(per_property, "sales", 20)
    listed = dimension_after(spark, source_dir, "property", 6).select(F.col("property_id").alias("_lid")).distinct()
    out = top.join(listed, top["property_id"] == listed["_lid"], "left")
    return out.select("rank", "property_id", "sales", F.col("_lid").isNotNull().alias("listed"))


def price_history_of(dim: DataFrame) -> DataFrame:
    w = Window.partitionBy("property_id").orderBy("start_date", "property_key")
    priced = dim.select("property_key", "property_id", "start_date", "end_date", "broker_id",
                        digits_to_long("price").alias("price_value"))
    return priced.select(
        "property_key",
        "property_id",
        F.row_number().over(w).cast("int").alias("version_no"),
        "start_date",
        "end_date",
        "price_value",
        F.lag("price_value").over(w).alias("previous_price_value"),
        "broker_id",
    ).withColumn("price_change", F.col("price_value") - F.col("previous_price_value"))


def property_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every property version with its parsed price and the change from the version before."""
    h = price_history_of(dimension_after(spark, source_dir, "property", 6))
    return h.select("property_key", "property_id", "version_no", "start_date", "end_date", "price_value",
                    "previous_price_value", "price_change")


def broker_company_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per broker: versions held and how often the company changed between consecutive versions."""
    dim = dimension_after(spark, source_dir, "broker", 6)
    w = Window.partitionBy("broker_id").orderBy("start_date", "broker_key")
    steps = dim.select(
        "broker_id",
        "is_current",
        "company_name",
        F.lag("company_name").over(w).alias("_prev"),
        F.row_number().over(w).alias("_n"),
    )
    moved = (F.col("_n") > 1) & ~F.col("company_name").eqNullSafe(F.col("_prev"))
    return steps.groupBy("broker_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count(F.when(moved, 1)).alias("company_moves"),
        F.max(F.when(F.col("is_current") == "Y", F.col("company_name"))).alias("current_company"),
    )


def current_broker_portfolio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current listings per current broker and property type."""
    p = _current(spark, source_dir, "property").select("broker_id", "property_type")
    b = _current(spark, source_dir, "broker").select(F.col("broker_id").alias("_bid"), "company_name")
    counts = p.groupBy("broker_id", "property_type").agg(F.count(F.lit(1)).alias("listings"))
    joined = counts.join(b, counts["broker_id"] == b["_bid"], "inner")
    return joined.select("broker_id", "company_name", "property_type", "listings")


def orphan_counts(tx: DataFrame, dim_property: DataFrame, dim_broker: DataFrame) -> DataFrame:
    p = current_rows(dim_property).select(F.col("property_id").alias("_pid"), F.col("broker_id").alias("_pbroker"))
    b = current_rows(dim_broker).select(F.col("broker_id").alias("_bid"))
    per_property = tx.groupBy("property_id").agg(F.count(F.lit(1)).alias("_n"))
    j = lookup_join(lookup_join(per_property, p, "property_id", "_pid"), b, "_pbroker", "_bid")

    def sales_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("_n"))), F.lit(0))

    return j.agg(
        sales_where(F.lit(True)).alias("sales"),
        sales_where(F.col("_pid").isNull()).alias("unknown_property"),
        sales_where(F.col("_pid").isNotNull() & F.col("_bid").isNull()).alias("unknown_broker"),
        sales_where(F.col("_bid").isNotNull()).alias("matched"),
    )


def orphan_sales_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per batch: curated sales missing their property, or their property's broker, in the current dimensions."""
    parts = []
    for b in ps.feed_batches(ps.read_feed(spark, source_dir, ps.TRANSACTION_FEED)):
        counts = orphan_counts(
            curated(spark, source_dir, ps.TRANSACTION_FEED, b),
            *dimensions_after(spark, source_dir, b),
        )
        parts.append(counts.select(F.lit(b).cast("int").alias("batch_no"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_quality(feed: DataFrame, feed_label: str, key: str) -> DataFrame:
    """Per batch: rows, distinct records and NULL, blank, padded, distinct and duplicated keys."""
    rows = feed.select("batch_no", "file_id", "line_no", F.col(key).alias("_key"))
    row_counts = rows.groupBy("batch_no").agg(F.count(F.lit(1)).alias("row_count"))
    # records are dealt out first, so that a task sorts its share of them and not all that it has read
    records = rows.repartition("file_id", "line_no").dropDuplicates(["file_id", "line_no"])
    per_key = records.groupBy("batch_no", "_key").agg(F.count(F.lit(1)).alias("_n"))
    k = F.col("_key")
    blank = k.isNotNull() & (F.regexp_replace(k, " ", "") == "")
    padded = k.isNotNull() & ~blank & k.rlike(r"^[ \t]|[ \t]\z")
    stats = per_key.groupBy("batch_no").agg(
        F.sum("_n").alias("records"),
        F.coalesce(F.sum(F.when(k.isNull(), F.col("_n"))), F.lit(0)).alias("null_keys"),
        F.coalesce(F.sum(F.when(blank, F.col("_n"))), F.lit(0)).alias("blank_keys"),
        F.coalesce(F.sum(F.when(padded, F.col("_n"))), F.lit(0)).alias("padded_keys"),
        F.count(k).alias("distinct_keys"),
        F.count(F.when(k.isNotNull() & (F.col("_n") >= 2), 1)).alias("duplicate_keys"),
    )
    out = row_counts.join(stats, "batch_no")
    return out.select(
        F.lit(feed_label).alias("feed"),
        F.col("batch_no").cast("int"),
        *[F.col(c).cast("bigint") for c in ("row_count", "records", "null_keys", "blank_keys", "padded_keys",
                                             "distinct_keys", "duplicate_keys")],
    )


def feed_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed and batch: repeated rows and NULL, blank, padded and duplicated keys in the raw deliveries."""
    out = None
    for name, label in ((ps.BROKER_FEED, "broker"), (ps.LISTING_FEED, "listing"), (ps.TRANSACTION_FEED, "transaction")):
        q = key_quality(ps.read_feed(spark, source_dir, name), label, ps.FEED_KEYS[name])
        out = q if out is None else out.unionByName(q)
    return out


def change_counts_per_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per dimension and incremental batch: new, changed and unchanged entities."""
    out = None
    for dimension, (feed_name, spec) in ps.DIMENSIONS.items():
        for b in ps.later_batches(ps.read_feed(spark, source_dir, feed_name)):
            pairs = match_current(curated(spark, source_dir, feed_name, b),
                                  dimension_after(spark, source_dir, dimension, b - 1), spec)
            flags = change_flags(spec)
            counts = pairs.agg(
                F.count(F.when(flags["is_new"], 1)).alias("new_entities"),
                F.count(F.when(~flags["is_new"] & flags["changed"], 1)).alias("changed_entities"),
                F.count(F.when(~flags["changed"], 1)).alias("unchanged"),
            ).select(F.lit(dimension).alias("dimension"), F.lit(b).cast("int").alias("batch_no"), "*")
            out = counts if out is None else out.unionByName(counts)
    return out


def dim_invariant_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every broken invariant of both stored dimensions; none if all is well."""
    return dimension_violations(*dimensions_after(spark, source_dir, 6))


def listing_to_sale_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar days from listing to sale for every dated sale of a currently listed property."""
    t = typed_transactions(spark, source_dir)
    lst = typed_listings(spark, source_dir).select(F.col("property_id").alias("_lid"), "listing_day")
    j = t.join(lst, F.col("property_id") == F.col("_lid")).where(
        F.col("sale_day").isNotNull() & F.col("listing_day").isNotNull()
    )
    return j.select("transaction_id", "property_id", "listing_day", "sale_day",
                    F.datediff("sale_day", "listing_day").cast("int").alias("days"))


def sale_vs_listing_price_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per city: how far sale prices sit from the current asking prices."""
    t = typed_transactions(spark, source_dir).select("property_id", "sale_price_value")
    lst = typed_listings(spark, source_dir).select(F.col("property_id").alias("_lid"), "city", "price_value")
    j = t.join(lst, F.col("property_id") == F.col("_lid")).where(
        F.col("sale_price_value").isNotNull() & F.col("price_value").isNotNull() & (F.col("price_value") > 0)
    )
    gap = (F.col("sale_price_value") - F.col("price_value")).cast("double") / F.col("price_value").cast("double")
    return j.groupBy("city").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(gap).alias("mean_gap"),
        F.sum("sale_price_value").alias("sum_sale"),
        F.sum("price_value").alias("sum_list"),
    )


def tax_rate_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales whose tax is missing, unreadable or not five percent of the price."""
    s = sales_latest(spark, source_dir)
    price = digits_to_long("sale_price")
    tax = money_amount("tax_amount")
    t = s.select("transaction_id", "tax_amount", price.alias("sale_price_value"), tax.alias("tax_value"))
    t = t.withColumn("expected_tax", five_percent_floor(F.col("sale_price_value")))
    problem = (
        F.when(F.col("tax_value").isNull() & F.col("tax_amount").isNull(), F.lit("missing"))
        .when(F.col("tax_value").isNull(), F.lit("unreadable"))
        .when(F.col("tax_value") != F.col("expected_tax").cast("decimal(20,2)"), F.lit("wrong_rate"))
    )
    out = t.where(F.col("sale_price_value").isNotNull()).withColumn("problem", problem).where(F.col("problem").isNotNull())
    return out.select("transaction_id", "sale_price_value", "tax_amount", "expected_tax", "problem")


def late_sales_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per incremental batch: sales dated before the previous load day, and undated sales."""
    feed = ps.read_feed(spark, source_dir, ps.TRANSACTION_FEED)
    batches = ps.later_batches(feed)
    spec = ps.TRANSACTIONS
    rows = require_keys(rename(feed, spec.renames), spec.keys).where(F.col("batch_no").isin(batches))
    sales = dedup(rows, ["batch_no", *spec.keys], ascending_nulls_last(spec.order_by))
    dated = sales.select(F.col("batch_no").cast("int").alias("batch_no"), day_month_year("sale_date", "/").alias("d"))
    previous_load = F.add_months(batch_clock(F.col("batch_no")).cast("date"), -1)
    return dated.groupBy("batch_no").agg(
        F.count("d").alias("dated"),
        F.count(F.when(F.col("d") < previous_load, 1)).alias("late"),
        F.min("d").alias("oldest_sale_day"),
        F.count(F.when(F.col("d").isNull(), 1)).alias("undated"),
    )


def as_of(dim: DataFrame, day: date) -> DataFrame:
    """The versions valid on ``day``: start_date <= day < end_date."""
    d = F.lit(day).cast("date")
    return dim.where((F.col("start_date") <= d) & (d < F.col("end_date")))


def dim_as_of_snapshot(spark: SparkSession, source_dir: str, day: date = date(2024, 3, 15)) -> DataFrame:
    """The property dimension as it stood on ``day``, one version per property."""
    return as_of(dimension_after(spark, source_dir, "property", 6), day)


def current_listing_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current listings with their current broker's name and company."""
    p = _current(spark, source_dir, "property")
    b = _current(spark, source_dir, "broker").select(F.col("broker_id").alias("_bid"), "broker_name", "company_name")
    j = lookup_join(p, b, "broker_id", "_bid")
    return j.select("property_id", "property_type", "city", "price", "broker_id",
                    F.col("_bid").isNotNull().alias("broker_known"), "broker_name", "company_name")


def company_broker_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current brokers per brokerage, company names grouped case-insensitively."""
    b = _current(spark, source_dir, "broker")
    return b.groupBy(F.lower("company_name").alias("company_key")).agg(
        F.count(F.lit(1)).alias("brokers"), F.countDistinct("company_name").alias("spellings")
    )


def city_inventory_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current listings per city and type with exact price statistics (exact interpolated median)."""
    group = ["city", "property_type"]
    per_price = typed_listings(spark, source_dir).groupBy(*group, "price_value").agg(F.count(F.lit(1)).alias("_n"))
    # a running count over the distinct prices finds the one or two in the middle
    priced = F.when(F.col("price_value").isNotNull(), F.col("_n")).otherwise(0)
    up_to = Window.partitionBy(*group).orderBy(F.col("price_value").asc_nulls_last())
    placed = per_price.withColumns({"_to": F.sum(priced).over(up_to), "_all": F.sum(priced).over(Window.partitionBy(*group))})
    before = F.col("_to") - priced
    low, high = F.floor((F.col("_all") + 1) / 2), F.floor(F.col("_all") / 2) + 1

    def price_at(place: Column) -> Column:
        return F.max(F.when((before < place) & (place <= F.col("_to")), F.col("price_value"))).cast("double")

    return placed.groupBy(*group).agg(
        F.sum("_n").alias("listings"),
        F.sum(priced).alias("priced"),
        F.min("price_value").alias("min_price"),
        F.max("price_value").alias("max_price"),
        ((price_at(low) + price_at(high)) / 2).alias("median_price"),
    )


def _sales_by_current_city(spark: SparkSession, source_dir: str, sales: DataFrame) -> DataFrame:
    p = _current(spark, source_dir, "property").select(F.col("property_id").alias("_pid"), "city")
    return lookup_join(sales, p, "property_id", "_pid")


def approx_distinct_properties_sold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per city of the current listing: exact sales and an estimate (HyperLogLog++, 1% rsd) of distinct properties."""
    j = _sales_by_current_city(spark, source_dir, sales_latest(spark, source_dir))
    return j.groupBy("city").agg(
        F.count(F.lit(1)).alias("sales"),
        F.approx_count_distinct("property_id", rsd=0.01).cast("double").alias("distinct_properties_est"),
    )


def approx_sale_price_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per city: approximate median and 90th percentile of sale prices (rank error well under 1%)."""
    t = typed_transactions(spark, source_dir).where(F.col("sale_price_value").isNotNull())
    j = _sales_by_current_city(spark, source_dir, t)
    q = F.percentile_approx("sale_price_value", [0.5, 0.9], 10000)
    return j.groupBy("city").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "city", "n", F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p90")
    )


def price_change_direction_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per load day after the first: new property versions that raised, cut or kept the price."""
    h = price_history_of(dimension_after(spark, source_dir, "property", 6))
    h = h.where((F.col("version_no") > 1) & (F.col("start_date") > F.lit(ps.load_day(1)).cast("date")))
    ch = F.col("price_change")
    return h.groupBy("start_date").agg(
        F.count(F.when(ch > 0, 1)).alias("raised"),
        F.count(F.when(ch < 0, 1)).alias("cut"),
        F.count(F.when(ch == 0, 1)).alias("same"),
        F.count(F.when(ch.isNull(), 1)).alias("unknown"),
    )


def broker_reassignments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Properties whose current broker differs (NULL-safe) from the broker of their first version."""
    h = price_history_of(dimension_after(spark, source_dir, "property", 6))
    dim = dimension_after(spark, source_dir, "property", 6)
    per = h.groupBy("property_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.max(F.when(F.col("version_no") == 1, F.struct(F.col("broker_id").alias("b")))).alias("_first"),
    )
    cur = current_rows(dim).select(F.col("property_id").alias("_cid"), F.col("broker_id").alias("current_broker_id"))
    j = per.join(cur, per["property_id"] == cur["_cid"], "inner").withColumn("first_broker_id", F.col("_first.b"))
    return j.where(~F.col("first_broker_id").eqNullSafe(F.col("current_broker_id"))).select(
        "property_id", "first_broker_id", "current_broker_id", "versions"
    )


# Reference SQL (DuckDB).
_WAREHOUSE = (
    f"WITH RECURSIVE {property_history_cte('p')}, {broker_history_cte('br')}, "
    "pc AS (SELECT * FROM p WHERE is_current = 'Y'), bc AS (SELECT * FROM br WHERE is_current = 'Y'), "
    f"sl AS ({SALES_LATEST_SQL}), tt AS ({TYPED_TRANSACTIONS_SQL}), tl AS ({typed_listings_sql('pc')}), "
    "pph AS (SELECT property_key, property_id, broker_id, row_number() OVER w::INTEGER AS version_no, start_date, "
    "end_date, pv AS price_value, lag(pv) OVER w AS previous_price_value, pv - lag(pv) OVER w AS price_change "
    f"FROM (SELECT *, {digits_sql('price')} AS pv FROM p) WINDOW w AS (PARTITION BY property_id ORDER BY start_date, "
    "property_key)) "
)

SALES_BY_CITY_MONTH_SQL = _WAREHOUSE + (
    "SELECT pc.city, date_trunc('month', tt.sale_day)::DATE AS sale_month, count(*) AS sales, "
    "count(tt.sale_price_value) AS priced_sales, sum(tt.sale_price_value)::BIGINT AS total_value "
    "FROM tt LEFT JOIN pc ON tt.property_id = pc.property_id GROUP BY ALL"
)

BROKER_SALES_LEADERBOARD_SQL = _WAREHOUSE + (
    f", f AS ({INCREMENTAL_FACT_SQL}), per AS (SELECT broker_id, count(*) AS sales, "
    f"coalesce(sum({digits_sql('sale_price')}), 0)::BIGINT AS total_value FROM f WHERE broker_id IS NOT NULL "
    "GROUP BY 1), r AS (SELECT *, (rank() OVER (ORDER BY total_value DESC))::INTEGER AS rank FROM per) "
    "SELECT r.rank, r.broker_id, bc.broker_name, bc.company_name, r.sales, r.total_value FROM r "
    "LEFT JOIN bc ON r.broker_id = bc.broker_id WHERE r.rank <= 10"
)

TOP_SELLING_PROPERTIES_SQL = _WAREHOUSE + (
    ", per AS (SELECT property_id, count(*) AS sales FROM sl WHERE property_id IS NOT NULL GROUP BY 1), "
    "r AS (SELECT *, (rank() OVER (ORDER BY sales DESC))::INTEGER AS rank FROM per) "
    "SELECT rank, property_id, sales, property_id IN (SELECT property_id FROM p) AS listed FROM r WHERE rank <= 20"
)

PROPERTY_PRICE_HISTORY_SQL = _WAREHOUSE + (
    "SELECT property_key, property_id, version_no, start_date, end_date, price_value, previous_price_value, "
    "price_change FROM pph"
)

BROKER_COMPANY_MOVES_SQL = _WAREHOUSE + (
    "SELECT broker_id, count(*) AS versions, "
    "count(*) FILTER (WHERE n > 1 AND company_name IS DISTINCT FROM prev) AS company_moves, "
    "max(company_name) FILTER (WHERE is_current = 'Y') AS current_company FROM ("
    "SELECT *, lag(company_name) OVER w AS prev, row_number() OVER w AS n FROM br "
    "WINDOW w AS (PARTITION BY broker_id ORDER BY start_date, broker_key)) GROUP BY 1"
)

CURRENT_BROKER_PORTFOLIO_SQL = _WAREHOUSE + (
    "SELECT pc.broker_id, bc.company_name, pc.property_type, count(*) AS listings "
    "FROM pc JOIN bc ON pc.broker_id = bc.broker_id GROUP BY ALL"
)


#: The load batches that the reference SQL is written out for.
_BATCHES = range(1, 7)


def _per_batch_dims(batches) -> str:
    return ", ".join(
        f"{property_history_cte(f'p{b}', last=b)}, {broker_history_cte(f'br{b}', last=b)}" for b in batches
    )


ORPHAN_SALES_REPORT_SQL = (
    "WITH RECURSIVE " + _per_batch_dims(_BATCHES) + ", "
    + f"tx AS ({CURATED_TRANSACTIONS_ALL_BATCHES_SQL}), j AS ("
    + " UNION ALL ".join(
        f"SELECT {b} AS batch_no, pc.property_id AS pid, bc.broker_id AS bid FROM (SELECT * FROM tx WHERE b = {b}) t "
        f"LEFT JOIN (SELECT * FROM p{b} WHERE is_current = 'Y') pc ON t.property_id = pc.property_id "
        f"LEFT JOIN (SELECT * FROM br{b} WHERE is_current = 'Y') bc ON pc.broker_id = bc.broker_id"
        for b in _BATCHES
    )
    + ") SELECT batch_no::INTEGER AS batch_no, count(*) AS sales, count(*) FILTER (WHERE pid IS NULL) "
    "AS unknown_property, count(*) FILTER (WHERE pid IS NOT NULL AND bid IS NULL) AS unknown_broker, "
    "count(*) FILTER (WHERE bid IS NOT NULL) AS matched FROM j GROUP BY 1"
)


def _key_quality_sql(feed: str, label: str, key: str) -> str:
    return (
        f"SELECT '{label}' AS feed, kc.batch_no::INTEGER AS batch_no, rc.row_count, sum(n)::BIGINT AS records, "
        "coalesce(sum(n) FILTER (WHERE k IS NULL), 0)::BIGINT AS null_keys, "
        "coalesce(sum(n) FILTER (WHERE k IS NOT NULL AND replace(k, ' ', '') = ''), 0)::BIGINT AS blank_keys, "
        "coalesce(sum(n) FILTER (WHERE k IS NOT NULL AND replace(k, ' ', '') <> '' "
        "AND regexp_matches(k, '^[ \t]|[ \t]$')), 0)::BIGINT AS padded_keys, count(k) AS distinct_keys, "
        "count(k) FILTER (WHERE n >= 2) AS duplicate_keys FROM ("
        f"SELECT batch_no, k, count(*) AS n FROM (SELECT DISTINCT file_id, line_no, batch_no, {key} AS k FROM {feed}) "
        f"GROUP BY ALL) kc JOIN (SELECT batch_no, count(*) AS row_count FROM {feed} GROUP BY 1) rc "
        "ON kc.batch_no = rc.batch_no GROUP BY kc.batch_no, rc.row_count"
    )


FEED_QUALITY_REPORT_SQL = " UNION ALL ".join(
    _key_quality_sql(feed, label, ps.FEED_KEYS[feed])
    for feed, label in ((ps.BROKER_FEED, "broker"), (ps.LISTING_FEED, "listing"), (ps.TRANSACTION_FEED, "transaction"))
)


def _change_counts_sql() -> str:
    parts = []
    for dimension, curated_sql, spec, hist in (
        ("broker", CURATED_BROKERS_ALL_BATCHES_SQL, ps.DIM_BROKER, "br"),
        ("property", CURATED_PROPERTIES_ALL_BATCHES_SQL, ps.DIM_PROPERTY, "p"),
    ):
        nk = spec.natural_keys[0]
        diff = " OR ".join(f"coalesce(n.{c} <> o.{c}, false)" for c in spec.tracked)
        for b in _BATCHES[1:]:
            parts.append(
                f"SELECT '{dimension}' AS dimension, {b} AS batch_no, "
                f"count(*) FILTER (WHERE o.{nk} IS NULL) AS new_entities, "
                f"count(*) FILTER (WHERE o.{nk} IS NOT NULL AND ({diff})) AS changed_entities, "
                f"count(*) FILTER (WHERE o.{nk} IS NOT NULL AND NOT ({diff})) AS unchanged "
                f"FROM (SELECT * FROM ({curated_sql}) WHERE b = {b}) n "
                f"LEFT JOIN (SELECT * FROM {hist}{b - 1} WHERE is_current = 'Y') o ON n.{nk} = o.{nk}"
            )
    return "WITH RECURSIVE " + _per_batch_dims(_BATCHES[:-1]) + " " + " UNION ALL ".join(parts)


CHANGE_COUNTS_PER_BATCH_SQL = _change_counts_sql()


def _violations_sql(dim: str, label: str, nk: str, sk: str) -> str:
    return (
        f"SELECT '{label}' AS dimension, 'duplicate_key' AS violation, NULL::VARCHAR AS natural_id, {sk} AS surrogate_key "
        f"FROM {dim} GROUP BY {sk} HAVING count(*) > 1 UNION ALL "
        f"SELECT '{label}', 'current_count', {nk}, NULL::BIGINT FROM {dim} GROUP BY {nk} "
        "HAVING count(*) FILTER (WHERE is_current = 'Y') <> 1 UNION ALL "
        f"SELECT DISTINCT '{label}', 'chain', {nk}, NULL::BIGINT FROM (SELECT *, lead(start_date) OVER "
        f"(PARTITION BY {nk} ORDER BY start_date, {sk}) AS nxt FROM {dim}) WHERE (nxt IS NOT NULL AND end_date <> nxt) "
        "OR (nxt IS NULL AND end_date <> DATE '9999-12-31') UNION ALL "
        f"SELECT '{label}', 'bad_flag', {nk}, {sk} FROM {dim} WHERE (is_current = 'Y' AND end_date <> DATE '9999-12-31') "
        "OR (is_current = 'N' AND end_date = DATE '9999-12-31')"
    )


DIM_INVARIANT_VIOLATIONS_SQL = _WAREHOUSE + (
    _violations_sql("br", "broker", "broker_id", "broker_key") + " UNION ALL "
    + _violations_sql("p", "property", "property_id", "property_key")
)

LISTING_TO_SALE_DAYS_SQL = _WAREHOUSE + (
    "SELECT tt.transaction_id, tt.property_id, tl.listing_day, tt.sale_day, "
    "date_diff('day', tl.listing_day, tt.sale_day)::INTEGER AS days FROM tt JOIN tl ON tt.property_id = tl.property_id "
    "WHERE tt.sale_day IS NOT NULL AND tl.listing_day IS NOT NULL"
)

SALE_VS_LISTING_PRICE_GAP_SQL = _WAREHOUSE + (
    "SELECT tl.city, count(*) AS pairs, avg((tt.sale_price_value - tl.price_value)::DOUBLE / tl.price_value) "
    "AS mean_gap, sum(tt.sale_price_value)::BIGINT AS sum_sale, sum(tl.price_value)::BIGINT AS sum_list "
    "FROM tt JOIN tl ON tt.property_id = tl.property_id WHERE tt.sale_price_value IS NOT NULL "
    "AND tl.price_value IS NOT NULL AND tl.price_value > 0 GROUP BY 1"
)

TAX_RATE_ANOMALIES_SQL = _WAREHOUSE + (
    "SELECT transaction_id, spv AS sale_price_value, tax_amount, ((spv::HUGEINT * 5) // 100)::BIGINT AS expected_tax, "
    "CASE WHEN tv IS NULL AND tax_amount IS NULL THEN 'missing' WHEN tv IS NULL THEN 'unreadable' "
    "ELSE 'wrong_rate' END AS problem FROM ("
    f"SELECT sl.*, {digits_sql('sale_price')} AS spv, CASE WHEN regexp_full_match(tax_amount, "
    "'[0-9]{1,18}(\\.[0-9]{1,2})?') THEN tax_amount::DECIMAL(20,2) END AS tv FROM sl) "
    "WHERE spv IS NOT NULL AND (tv IS NULL OR tv <> ((spv::HUGEINT * 5) // 100)::DECIMAL(20,2))"
)

LATE_SALES_REPORT_SQL = (
    f"SELECT b::INTEGER AS batch_no, count(d) AS dated, count(*) FILTER (WHERE d < make_date(2024, b - 1, 1)) AS late, "
    "min(d) AS oldest_sale_day, count(*) FILTER (WHERE d IS NULL) AS undated FROM ("
    f"SELECT b, {strict_dmy_sql('sale_date', '/')} AS d FROM ({CURATED_TRANSACTIONS_ALL_BATCHES_SQL}) WHERE b >= 2) "
    "GROUP BY b"
)

DIM_AS_OF_SNAPSHOT_SQL = _WAREHOUSE + (
    "SELECT * FROM p WHERE start_date <= DATE '2024-03-15' AND DATE '2024-03-15' < end_date"
)

CURRENT_LISTING_ENRICHED_SQL = _WAREHOUSE + (
    "SELECT pc.property_id, pc.property_type, pc.city, pc.price, pc.broker_id, bc.broker_id IS NOT NULL AS broker_known, "
    "bc.broker_name, bc.company_name FROM pc LEFT JOIN bc ON pc.broker_id = bc.broker_id"
)

COMPANY_BROKER_COUNTS_SQL = _WAREHOUSE + (
    "SELECT lower(company_name) AS company_key, count(*) AS brokers, count(DISTINCT company_name) AS spellings "
    "FROM bc GROUP BY 1"
)

CITY_INVENTORY_SNAPSHOT_SQL = _WAREHOUSE + (
    "SELECT city, property_type, count(*) AS listings, count(price_value) AS priced, min(price_value) AS min_price, "
    "max(price_value) AS max_price, quantile_cont(price_value, 0.5) AS median_price FROM tl GROUP BY ALL"
)

PRICE_CHANGE_DIRECTION_COUNTS_SQL = _WAREHOUSE + (
    "SELECT start_date, count(*) FILTER (WHERE price_change > 0) AS raised, count(*) FILTER (WHERE price_change < 0) "
    "AS cut, count(*) FILTER (WHERE price_change = 0) AS same, count(*) FILTER (WHERE price_change IS NULL) AS unknown "
    "FROM pph WHERE version_no > 1 AND start_date > DATE '2024-01-01' GROUP BY 1"
)

BROKER_REASSIGNMENTS_SQL = _WAREHOUSE + (
    "SELECT f.property_id, f.broker_id AS first_broker_id, c.broker_id AS current_broker_id, v.versions "
    "FROM (SELECT * FROM pph WHERE version_no = 1) f JOIN pc c ON f.property_id = c.property_id "
    "JOIN (SELECT property_id, count(*) AS versions FROM p GROUP BY 1) v ON f.property_id = v.property_id "
    "WHERE f.broker_id IS DISTINCT FROM c.broker_id"
)


def broker_dim_as_of_snapshot(spark: SparkSession, source_dir: str, day: date = date(2024, 3, 15)) -> DataFrame:
    """The broker dimension as it stood on ``day``, one version per broker."""
    return as_of(dimension_after(spark, source_dir, "broker", 6), day)


def sales_by_company_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales count and value per brokerage (current broker's company, case-insensitive) and sale month.

    Reads the incrementally maintained fact; sales without a current broker,
    or whose broker has no company, form the NULL company group.
    """
    f = incremental_fact(spark, source_dir)
    b = _current(spark, source_dir, "broker").select(F.col("broker_id").alias("_bid"), "company_name")
    j = lookup_join(f, b, "broker_id", "_bid")
    month = F.trunc(day_month_year("sale_date", "/"), "month").cast("date")
    return j.groupBy(F.lower("company_name").alias("company_key"), month.alias("sale_month")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum(digits_to_long("sale_price")).alias("total_value"),
    )


def dimension_version_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per dimension and load day: versions opened that day and versions closed that day."""
    out = None
    for dimension in ("broker", "property"):
        dim = dimension_after(spark, source_dir, dimension, 6)
        opened = dim.groupBy(F.col("start_date").alias("day")).agg(F.count(F.lit(1)).alias("opened"))
        closed = dim.where(F.col("is_current") == "N").groupBy(F.col("end_date").alias("day")).agg(
            F.count(F.lit(1)).alias("closed")
        )
        counts = opened.join(closed, "day", "full").select(
            F.lit(dimension).alias("dimension"), "day",
            F.coalesce("opened", F.lit(0)).alias("opened"), F.coalesce("closed", F.lit(0)).alias("closed"),
        )
        out = counts if out is None else out.unionByName(counts)
    return out


BROKER_DIM_AS_OF_SNAPSHOT_SQL = _WAREHOUSE + (
    "SELECT * FROM br WHERE start_date <= DATE '2024-03-15' AND DATE '2024-03-15' < end_date"
)

SALES_BY_COMPANY_MONTH_SQL = _WAREHOUSE + (
    f", f AS ({INCREMENTAL_FACT_SQL}) SELECT lower(bc.company_name) AS company_key, "
    f"date_trunc('month', {strict_dmy_sql('f.sale_date', '/')})::DATE AS sale_month, count(*) AS sales, "
    f"sum({digits_sql('f.sale_price')})::BIGINT AS total_value FROM f LEFT JOIN bc ON f.broker_id = bc.broker_id "
    "GROUP BY ALL"
)

DIMENSION_VERSION_COUNTS_SQL = _WAREHOUSE + " UNION ALL ".join(
    f"SELECT '{label}' AS dimension, day, coalesce(o.n, 0) AS opened, coalesce(c.n, 0) AS closed FROM "
    f"(SELECT start_date AS day, count(*) AS n FROM {t} GROUP BY 1) o FULL JOIN "
    f"(SELECT end_date AS day, count(*) AS n FROM {t} WHERE is_current = 'N' GROUP BY 1) c USING (day)"
    for label, t in (("broker", "br"), ("property", "p"))
)
