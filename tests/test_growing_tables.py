"""Work that grows with the warehouse: what is broadcast, read and computed again, on small rows made up for the test."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from dimflow.operators.facts import FACT_COLUMNS, build_sales_fact
from dimflow.operators.joins import lookup_join
from dimflow.operators.merge import upsert
from dimflow.operators.scd2 import match_current
from dimflow.plans import property_sales as ps
from dimflow.plans import published_sales as pu
from dimflow.plans.reports import top_with_ties
from dimflow.plans.sales_jobs import read_fact
from dimflow.plans.warehouse import empty_dimension
from dimflow.sources import fs
from dimflow.sources.tables import append_part

NOON = datetime(2024, 1, 1, 12, tzinfo=timezone.utc)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def counted(spark, column: str):
    """A text column that counts how many of its values are computed."""
    seen = spark.sparkContext.accumulator(0)

    def look(value):
        seen.add(1)
        return value

    return F.udf(look, "string")(column), seen


def test_stored_dimensions_are_not_broadcast_to_find_changes(spark):
    dim = spark.createDataFrame([(1, "a", "A", "X", "Y")], "broker_key long, broker_id string, broker_name string, company_name string, is_current string")
    dim = dim.withColumn("start_date", F.current_date())
    assert "Broadcast" not in plan(match_current(dim.limit(1), dim, ps.DIM_BROKER))
    assert "Broadcast" not in plan(upsert(dim, dim, ["broker_key"], "start_date", unique=True))


def test_lookup_tables_are_not_broadcast(spark):
    sales, listed = spark.createDataFrame([("a",)], "sold string"), spark.createDataFrame([("a",)], "listed string")
    assert "Broadcast" not in plan(lookup_join(sales, listed, "sold", "listed"))


def test_sales_are_joined_once_for_both_ids(spark):
    sales = spark.createDataFrame([("t", "p", "1", "d", "0", NOON)], "transaction_id string, property_id string, sale_price string, sale_date string, tax_amount string, updated_date timestamp")
    fact = build_sales_fact(sales, *[empty_dimension(spark, d) for d in (ps.DIM_PROPERTY, ps.DIM_BROKER)])
    tree = fact._jdf.queryExecution().analyzed().toString().splitlines()
    depth = next(i for i, line in enumerate(tree) if "sale_price" in line and "LogicalRDD" in line)
    assert sum("Join LeftOuter" in line for line in tree[:depth]) == 1


def test_the_later_batch_holds_a_sale_of_equal_load_times(spark):
    path = fs.new_run_dir(spark, "equal_times")
    for batch, owner in ((1, "a"), (2, "b")):
        append_part(spark.createDataFrame([("t", owner, owner, "d", "1", "0", NOON)], ", ".join(f"{c} string" for c in FACT_COLUMNS[:-1]) + ", updated_date timestamp"), path, batch)
    found = read_fact(spark, path).select("broker_id")
    assert [r[0] for r in found.collect()] == ["b"]
    assert "tax_amount" not in plan(found)


def test_ranked_groups_are_computed_once(spark):
    name, seen = counted(spark, "name")
    groups = spark.range(30).selectExpr("id AS size", "string(id) AS name").withColumn("name", name)
    assert sorted(r["rank"] for r in top_with_ties(groups, "size", 3).collect()) == [1, 2, 3]
    assert seen.value == 30


def test_a_published_batch_is_computed_once(spark):
    root = fs.new_run_dir(spark, "published_once")
    for batch in (1, 2):
        sales = spark.range(20).select(
            F.col("id").cast("string").alias("transaction_id"), F.lit("p").alias("property_id"), F.lit(str(batch)).alias("sale_price"),
            F.lit("05/01/2024").alias("sale_date"), F.lit("0").alias("tax_amount"), F.lit(NOON).alias("updated_date"))
        name, seen = counted(spark, "property_id")
        incoming = pu.by_month(sales).withColumn("property_id", name)
        pu.publish_batch(spark, root, batch, incoming)
        assert seen.value == 20
    log = [(r["added"], r["changed"], r["sales"]) for r in pu.refresh_log(spark, root).orderBy("batch_no").collect()]
    assert log == [(20, 0, 20), (0, 20, 20)]
