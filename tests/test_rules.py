"""Edge cases of the operators, one behaviour per test, on small rows built here (made up for the test)."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from dimflow.functions.columns import day_month_year, digits_to_long, five_percent_floor, money_amount, small_int
from dimflow.operators.curate import CurationSpec, curate, dedup, rename, require_keys, stamp, trim_columns
from dimflow.operators.joins import lookup_join
from dimflow.operators.keys import assign_keys, high_water_mark, max_key_value
from dimflow.operators.merge import restrict_to_keys, upsert
from dimflow.operators.invariants import invariant_violations
from dimflow.operators.scd2 import Scd2Spec, scd2_apply, scd2_changes
from dimflow.sources import fs
from dimflow.sources.tables import (
    NotAKeyedTable,
    TableNotFound,
    read_table,
    read_table_if_exists,
    write_table,
)

SPEC = Scd2Spec(natural_keys=("id",), tracked=("a", "b"), surrogate_key="k", carried=("c",))


def test_trim_strips_spaces_only(spark):
    df = spark.createDataFrame([("  x ",), ("x\t",), ("   ",), (None,), (" x",)], "v string")
    got = [r[0] for r in trim_columns(df, ["v"]).collect()]
    assert got == ["x", "x\t", "", None, " x"]


def test_rename_ignores_case_and_skips_absent(spark):
    df = spark.createDataFrame([(1, 2)], "TRANSACTION_id int, other int")
    out = rename(df, {"Transaction_ID": "transaction_id", "Missing": "gone"})
    assert out.columns == ["transaction_id", "other"]


def test_null_keys_dropped_blank_kept(spark):
    df = spark.createDataFrame([(None,), ("",), (" ",)], "k string")
    assert sorted(r[0] for r in require_keys(df, ["k"]).collect()) == ["", " "]


def test_dedup_orders_nulls_last(spark):
    df = spark.createDataFrame([("k", None, "z"), ("k", "b", "y"), ("k", "b", None), ("j", None, None)], "k string, a string, b string")
    got = sorted(tuple(r) for r in dedup(df, ["k"], [F.col("a").asc_nulls_last(), F.col("b").asc_nulls_last()]).collect())
    assert got == [("j", None, None), ("k", "b", "y")]


def test_stamp_is_one_value(spark):
    at = datetime(2024, 3, 1, tzinfo=timezone.utc)
    df = stamp(spark.range(50).repartition(5), "updated_date", at)
    assert df.select("updated_date").distinct().count() == 1


def test_assign_keys_are_dense_and_independent_of_partitioning(spark):
    ids = [f"id{i:04d}" for i in range(500)]
    base = spark.createDataFrame([(i,) for i in reversed(ids)], "id string")
    want = {i: 1001 + n for n, i in enumerate(sorted(ids))}
    for parts in (1, 3, 17):
        got = {r["id"]: r["k"] for r in assign_keys(base.repartition(parts), "k", ["id"], 1000).collect()}
        assert got == want


def test_high_water_mark_of_empty_and_absent(spark):
    empty = spark.createDataFrame([], "k bigint")
    assert high_water_mark(empty, "k").first()[0] == 0
    assert high_water_mark(None, "k", spark).first()[0] == 0
    assert max_key_value(None, "k") == 0


def _dim(spark, rows):
    return spark.createDataFrame(rows, "k bigint, id string, a string, b string, c string, start_date date, end_date date, is_current string")


def _batch(spark, rows):
    return spark.createDataFrame(rows, "id string, a string, b string, c string")


def test_null_against_value_is_missed_unless_null_safe(spark):
    dim = _dim(spark, [(1, "x", None, "b", "c", date(2024, 1, 1), date(9999, 12, 31), "Y")])
    batch = _batch(spark, [("x", "now", "b", "c")])
    assert scd2_changes(dim, batch, SPEC).count() == 0
    assert scd2_changes(dim, batch, SPEC.with_null_safe()).count() == 1


def test_carried_column_alone_opens_no_version(spark):
    dim = _dim(spark, [(1, "x", "a", "b", "old", date(2024, 1, 1), date(9999, 12, 31), "Y")])
    out = scd2_apply(dim, _batch(spark, [("x", "a", "b", "new")]), SPEC, date(2024, 2, 1))
    assert sorted(tuple(r) for r in out.collect()) == [(1, "x", "a", "b", "old", date(2024, 1, 1), date(9999, 12, 31), "Y")]


def test_change_closes_and_opens_and_absent_entity_stays(spark):
    dim = _dim(spark, [
        (1, "x", "a", "b", "c1", date(2024, 1, 1), date(9999, 12, 31), "Y"),
        (2, "y", "a", "b", "c1", date(2024, 1, 1), date(9999, 12, 31), "Y"),
    ])
    out = scd2_apply(dim, _batch(spark, [("x", "A", "b", "c2"), ("z", "a", "b", "c1")]), SPEC, date(2024, 2, 1))
    assert sorted(tuple(r) for r in out.collect()) == [
        (1, "x", "a", "b", "c1", date(2024, 1, 1), date(2024, 2, 1), "N"),
        (2, "y", "a", "b", "c1", date(2024, 1, 1), date(9999, 12, 31), "Y"),
        (3, "x", "A", "b", "c2", date(2024, 2, 1), date(9999, 12, 31), "Y"),
        (4, "z", "a", "b", "c1", date(2024, 2, 1), date(9999, 12, 31), "Y"),
    ]


def test_reapplying_a_batch_changes_nothing(spark):
    first = scd2_apply(None, _batch(spark, [("x", "a", None, "c"), ("y", "b", "b", "c")]), SPEC, date(2024, 1, 1))
    again = scd2_apply(first, _batch(spark, [("x", "a", None, "c"), ("y", "b", "b", "c")]), SPEC, date(2024, 2, 1))
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))


def test_upsert_replaces_inserts_and_keeps(spark):
    stored = spark.createDataFrame([("a", 1, "old"), ("b", 1, "keep")], "id string, v int, s string")
    batch = spark.createDataFrame([("a", 1, "old"), ("c", 2, "x"), ("c", 3, "y")], "id string, v int, s string")
    got = sorted(tuple(r) for r in upsert(stored, batch, ["id"], "v").collect())
    assert got == [("a", 1, "old"), ("b", 1, "keep"), ("c", 3, "y")]


def test_semi_join_returns_each_row_once(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "id string, v int")
    other = spark.createDataFrame([("a",), ("a",), ("z",)], "id string")
    assert [tuple(r) for r in restrict_to_keys(df, other, ["id"]).collect()] == [("a", 1)]


def test_typed_parsers(spark):
    df = spark.createDataFrame(
        [("12,300,000", " 3 ", "01-03-2024", "1077500.00"), ("5000000", "x", "31-02-2024", "7.5"),
         ("", None, "2024-03-01", "1.234"), ("1,2,3", "1234", "1-3-2024", None)],
        "p string, b string, d string, t string",
    )
    got = df.select(digits_to_long("p"), small_int("b"), day_month_year("d", "-"), money_amount("t")).collect()
    assert [tuple(r) for r in got] == [
        (12300000, 3, date(2024, 3, 1), pytest.approx(1077500)),
        (5000000, None, None, pytest.approx(7.5)),
        (None, None, None, None),
        (123, None, None, None),
    ]
    assert spark.range(1).select(five_percent_floor(F.lit(21550001))).first()[0] == 1077500


def test_absent_corrupt_and_interrupted_tables(spark):
    root = fs.new_run_dir(spark, "rules")
    assert read_table_if_exists(spark, f"{root}/never") is None
    with pytest.raises(TableNotFound):
        read_table(spark, f"{root}/never")
    spark.range(3).write.parquet(f"{root}/foreign/data")
    with pytest.raises(NotAKeyedTable):
        read_table_if_exists(spark, f"{root}/foreign")
    write_table(spark.range(3), f"{root}/t", "b1")
    spark.range(7).write.parquet(f"{root}/t/v000002_b2")
    assert read_table(spark, f"{root}/t").count() == 3
    write_table(spark.range(5), f"{root}/t", "b2")
    assert read_table(spark, f"{root}/t").count() == 5
    assert read_table(spark, f"{root}/t", "b1").count() == 3


def test_rows_without_a_key_spread_over_tasks(spark):
    sales = spark.createDataFrame([(None, i) for i in range(2000)] + [("a", 1), ("zz", 2)], "pid string, n int")
    props = spark.createDataFrame([("a", "A"), ("b", "B")], "_pid string, city string").hint("merge")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = lookup_join(sales, props, "pid", "_pid")
        tasks = joined.where("pid IS NULL").groupBy(F.spark_partition_id()).count().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert tasks > 1
    plain = sales.join(props, sales["pid"] == props["_pid"], "left")
    assert sorted(map(tuple, joined.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)


def test_snapshot_numbers_may_grow(spark):
    path = fs.new_run_dir(spark, "many")
    write_table(spark.range(1), path)
    spark.range(2).write.parquet(f"{path}/v999999")
    fs.touch(spark, f"{path}/v999999/_COMMITTED")
    write_table(spark.range(3), path)
    assert read_table(spark, path).count() == 3


def test_a_delivery_without_its_key_column_fails(spark):
    spec = CurationSpec(columns=("id", "v"), keys=("id",), order_by=("v",))
    with pytest.raises(ValueError, match="id"):
        curate(spark.createDataFrame([("x",)], "v string"), spec)
    upper = spark.createDataFrame([("1", "x", "more")], "ID string, V string, extra string")
    assert curate(upper, spec).select("id", "v").collect() == [("1", "x")]
    assert curate(upper, spec, keep_others=True).first()["extra"] == "more"


def test_broken_dimensions_are_reported(spark):
    day = [date(2024, m, 1) for m in range(1, 4)]
    end = date(9999, 12, 31)
    broken = {
        "duplicate_key": [(1, "a", day[0], end, "Y"), (1, "b", day[0], end, "Y")],
        "current_count": [(1, "a", day[0], day[1], "N")],
        "chain": [(1, "a", day[0], day[1], "N"), (2, "a", day[2], end, "Y")],
        "bad_flag": [(1, "a", day[0], end, None)],
    }
    for kind, rows in broken.items():
        dim = spark.createDataFrame(rows, "k bigint, id string, start_date date, end_date date, is_current string")
        assert kind in {r["violation"] for r in invariant_violations(dim, "d", "id", "k").collect()}
    unended = spark.createDataFrame([(1, "a", day[0], None, "Y")], dim.schema)
    assert {"chain", "bad_flag"} <= {r["violation"] for r in invariant_violations(unended, "d", "id", "k").collect()}
    sound = spark.createDataFrame([(1, "a", day[0], day[1], "N"), (2, "a", day[1], end, "Y")], dim.schema)
    assert invariant_violations(sound, "d", "id", "k").isEmpty()
