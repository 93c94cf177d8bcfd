"""What became of delivered records: curation of all batches at once, fates of sale records, values never taken over."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimflow.functions.columns import ascending_nulls_last
from dimflow.operators.curate import CurationSpec, dedup, rename, require_keys, select_spec_columns, trim_columns
from dimflow.operators.scd2 import current_rows
from dimflow.plans import property_sales as ps
from dimflow.plans.history import (
    CURATED_BROKERS_ALL_BATCHES_SQL,
    CURATED_PROPERTIES_ALL_BATCHES_SQL,
    broker_history_cte,
    dimensions_after,
    property_history_cte,
)
from dimflow.plans.landing_jobs import landing_files
from dimflow.plans.sales_jobs import batch_clock
from dimflow.sources.landing import parse_csv_files


def curated_deliveries(feed: DataFrame, spec: CurationSpec, extra: tuple[str, ...] = ()) -> DataFrame:
    """Every load batch curated by itself, in one pass: one row for each ``batch_no`` and key.

    ``extra`` names further columns to keep; they come last in the order that picks a survivor.
    """
    rows = select_spec_columns(rename(feed, spec.renames), ("batch_no", *spec.columns, *extra), spec.keys)
    rows = require_keys(trim_columns(rows, spec.trimmed), spec.keys)
    rows = dedup(rows, ["batch_no", *spec.keys], ascending_nulls_last((*spec.order_by, *extra)))
    return rows.withColumns({"batch_no": F.col("batch_no").cast("int"), spec.audit_column: batch_clock(F.col("batch_no"))})


def landing_transactions_with_notes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dropped transaction files, curated for each batch, with the notes that only some files carry."""
    rows, _ = parse_csv_files(landing_files(spark, source_dir, "transaction"), ps.TRANSACTION_FIELDS, ["Notes"])
    return curated_deliveries(rows, ps.TRANSACTIONS, ("Notes",))


def sale_record_fates(spark: SparkSession, source_dir: str) -> DataFrame:
    """What became of every delivered sale record, and which record is kept for its sale.

    ``no_key`` records are rejected, a ``duplicate`` loses to another record of its
    batch, a ``superseded`` one to a later batch, and one record of each sale is ``kept``.
    All records of a sale meet in one window, sorted so that the kept one comes first
    and each batch's survivor before the rest of its batch.
    """
    spec = ps.TRANSACTIONS
    feed = rename(ps.read_feed(spark, source_dir, ps.TRANSACTION_FEED), spec.renames)
    values = ["batch_no", *spec.columns]
    records = feed.groupBy("file_id", "line_no").agg(F.count(F.lit(1)).alias("copies"), F.first(F.struct(*values)).alias("_"))
    records = records.select("file_id", "line_no", "copies", "_.*")

    best_first = Window.partitionBy("transaction_id").orderBy(
        F.col("batch_no").desc(), *ascending_nulls_last(spec.order_by), "file_id", "line_no")
    keyed = records.where(F.col("transaction_id").isNotNull()).withColumns({
        "kept": F.first(F.struct("file_id", "line_no")).over(best_first),
        "before": F.lag("batch_no").over(best_first),
    })
    fate = (
        F.when(F.col("before").isNull(), "kept").when(F.col("before") == F.col("batch_no"), "duplicate").otherwise("superseded")
    )
    traced = keyed.withColumns({"fate": fate, "kept_file_id": F.col("kept.file_id"), "kept_line_no": F.col("kept.line_no")})
    rejected = records.where(F.col("transaction_id").isNull()).withColumns({
        "fate": F.lit("no_key"), "kept_file_id": F.lit(None).cast("bigint"), "kept_line_no": F.lit(None).cast("int")})
    columns = ["file_id", "line_no", "batch_no", "transaction_id", "copies", "fate", "kept_file_id", "kept_line_no"]
    return traced.select(columns).unionByName(rejected.select(columns))


def stale_values(dim: DataFrame, deliveries: DataFrame, dimension: str, key: str, columns: tuple[str, ...]) -> DataFrame:
    """Each value of a current version that differs from the last delivered one."""
    newest = deliveries.groupBy(key).agg(F.max_by(F.struct("batch_no", *columns), "batch_no").alias("last"))
    beside = current_rows(dim).select(key, *columns).join(newest, key)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("stored_value"), F.col(f"last.{c}").alias("delivered_value")) for c in columns])
    differing = F.filter(pairs, lambda p: ~p.stored_value.eqNullSafe(p.delivered_value))
    found = beside.select(F.col(key).alias("natural_id"), F.col("last.batch_no").alias("batch_no"), F.inline(differing))
    return found.select(F.lit(dimension).alias("dimension"), "natural_id", "column_name", "stored_value", "delivered_value", "batch_no")


def stale_dimension_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every current value of both dimensions that differs from what was delivered last."""
    dims = dict(zip(("property", "broker"), dimensions_after(spark, source_dir, 6)))
    found = []
    for dimension, (feed_name, spec) in ps.DIMENSIONS.items():
        deliveries = curated_deliveries(ps.read_feed(spark, source_dir, feed_name), ps.CURATION[feed_name])
        found.append(stale_values(dims[dimension], deliveries, dimension, *spec.natural_keys, spec.tracked + spec.carried))
    return reduce(DataFrame.unionByName, found)


def holder_spans(properties: DataFrame, brokers: DataFrame) -> DataFrame:
    """Spans of days in which a property had the same broker and that broker the same company.

    Each property version is cut at the dates of its broker's versions; days before,
    between or after those have no company. Neighbouring pieces with equal values are joined.
    """
    held = properties.select("property_id", "broker_id", F.col("start_date").alias("from"), F.col("end_date").alias("to"))
    companies = brokers.groupBy("broker_id").agg(F.sort_array(F.collect_list(F.struct("start_date", "end_date", "company_name"))).alias("versions"))
    cut = held.join(companies, "broker_id", "left")
    inside = F.filter("versions", lambda v: (v.start_date < F.col("to")) & (v.end_date > F.col("from")))
    edges = F.filter(F.flatten(F.transform(inside, lambda v: F.array(v.start_date, v.end_date))),
                     lambda day: (day > F.col("from")) & (day < F.col("to")))
    days = F.array_distinct(F.concat(F.array("from"), F.coalesce(edges, F.array().cast("array<date>"))))
    pieces = cut.select("property_id", "broker_id", "versions", F.explode(days).alias("from_date"))
    company = F.get(F.filter("versions", lambda v: (v.start_date <= F.col("from_date")) & (F.col("from_date") < v.end_date)), F.lit(0)).company_name
    pieces = pieces.select("property_id", "broker_id", company.alias("company_name"), "from_date")

    in_order = Window.partitionBy("property_id").orderBy("from_date")
    same = F.lag(F.struct("broker_id", "company_name")).over(in_order).eqNullSafe(F.struct("broker_id", "company_name"))
    starts = pieces.withColumn("same", same).where(~F.col("same"))
    ended = F.coalesce(F.lead("from_date").over(in_order), F.lit("9999-12-31").cast("date"))
    return starts.withColumn("to_date", ended).select("property_id", "broker_id", "company_name", "from_date", "to_date")


def property_company_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which broker and which company held each property from when to when."""
    return holder_spans(*dimensions_after(spark, source_dir, 6))


# Reference SQL (DuckDB).
SALE_RECORD_FATES_SQL = (
    "WITH r AS (SELECT file_id, line_no, any_value(batch_no) AS b, any_value(Transaction_ID) AS id, any_value(Property_ID) AS p, "
    "any_value(SalePrice) AS s, any_value(SaleDate) AS d, any_value(TaxAmount) AS t, count(*) AS copies FROM transaction_feed GROUP BY file_id, line_no), "
    "w AS (SELECT * FROM r WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY b, id ORDER BY p ASC NULLS LAST, s ASC NULLS LAST, "
    "d ASC NULLS LAST, t ASC NULLS LAST, file_id, line_no) = 1), "
    "k AS (SELECT * FROM w WHERE b = (SELECT max(b) FROM w x WHERE x.id = w.id)) "
    "SELECT r.file_id, r.line_no, r.b AS batch_no, r.id AS transaction_id, r.copies, CASE WHEN r.id IS NULL THEN 'no_key' "
    "WHEN w.id IS NULL THEN 'duplicate' WHEN r.b < k.b THEN 'superseded' ELSE 'kept' END AS fate, k.file_id AS kept_file_id, k.line_no AS kept_line_no "
    "FROM r LEFT JOIN w ON r.file_id = w.file_id AND r.line_no = w.line_no LEFT JOIN k ON r.id = k.id"
)


def _stale_sql(dimension: str, key: str, column: str, history: str, deliveries: str) -> str:
    return (
        f"SELECT '{dimension}' AS dimension, h.{key} AS natural_id, '{column}' AS column_name, h.{column} AS stored_value, "
        f"n.{column} AS delivered_value, n.b AS batch_no FROM {history} h JOIN (SELECT * FROM ({deliveries}) "
        f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY b DESC) = 1) n ON h.{key} = n.{key} "
        f"WHERE h.is_current = 'Y' AND h.{column} IS DISTINCT FROM n.{column}"
    )


STALE_DIMENSION_VALUES_SQL = f"WITH RECURSIVE {broker_history_cte('br')}, {property_history_cte('p')} " + " UNION ALL ".join(
    [_stale_sql("broker", "broker_id", c, "br", CURATED_BROKERS_ALL_BATCHES_SQL) for c in ps.DIM_BROKER.tracked]
    + [_stale_sql("property", "property_id", c, "p", CURATED_PROPERTIES_ALL_BATCHES_SQL) for c in ps.DIM_PROPERTY.tracked + ps.DIM_PROPERTY.carried]
)

# Versions only start on load days, so the holders on these days tell all spans.
PROPERTY_COMPANY_TIMELINE_SQL = (
    f"WITH RECURSIVE {broker_history_cte('br')}, {property_history_cte('p')}, "
    "held AS (SELECT p.property_id, p.broker_id, br.company_name, d FROM (SELECT make_date(2024, m::INTEGER, 1) AS d FROM range(1, 7) r(m)) days "
    "JOIN p ON p.start_date <= d AND d < p.end_date LEFT JOIN br ON br.broker_id = p.broker_id AND br.start_date <= d AND d < br.end_date), "
    "marked AS (SELECT *, lag(d) OVER w IS NULL OR lag(broker_id) OVER w IS DISTINCT FROM broker_id "
    "OR lag(company_name) OVER w IS DISTINCT FROM company_name AS opens FROM held WINDOW w AS (PARTITION BY property_id ORDER BY d)) "
    "SELECT property_id, broker_id, company_name, d AS from_date, "
    "coalesce(lead(d) OVER (PARTITION BY property_id ORDER BY d), DATE '9999-12-31') AS to_date FROM marked WHERE opens"
)
