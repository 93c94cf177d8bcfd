"""Corrections, published months, record fates and valuations: reference SQL, laws, and small hand-written rows."""

from __future__ import annotations

import math
import statistics
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from warehouse_rows import assert_same, canon
from dimflow.plans import corrections as co
from dimflow.plans import deliveries as de
from dimflow.plans import erasure as er
from dimflow.plans import followed_sales as fo
from dimflow.plans import property_sales as ps
from dimflow.plans import published_sales as pu
from dimflow.plans import sales_jobs as sj
from dimflow.plans import valuations as va
from dimflow.operators.facts import build_sales_fact
from dimflow.plans.history import build_history, curated, dimension_after, dimensions_after
from dimflow.sources import fs
from dimflow.sources.tables import committed_parts, read_table, snapshots, write_table

PAIRS = [
    (de.sale_record_fates, de.SALE_RECORD_FATES_SQL),
    (de.stale_dimension_values, de.STALE_DIMENSION_VALUES_SQL),
    (de.property_company_timeline, de.PROPERTY_COMPANY_TIMELINE_SQL),
    (co.fact_without_batch, co.FACT_WITHOUT_BATCH_SQL),
    (pu.sales_refresh_log, pu.SALES_REFRESH_LOG_SQL),
    (va.listing_valuation, va.LISTING_VALUATION_SQL),
    (fo.moved_sales, fo.MOVED_SALES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_job_matches_reference_sql(spark, request, folder, job, sql):
    source = request.getfixturevalue(folder)
    assert_same(job(spark, source), sql, source)


def _keys(rows):
    return {(r["property_id"], r["start_date"]): r["property_key"] for r in rows}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_a_late_batch_ends_in_the_history_of_a_punctual_one(spark, request, folder):
    source = request.getfixturevalue(folder)
    feed = ps.read_feed(spark, source, ps.LISTING_FEED)
    path = build_history(spark, feed, ps.PROPERTIES, ps.DIM_PROPERTY, fs.new_run_dir(spark, "late"), [1, 2, 4, 5, 6])
    before = read_table(spark, path).collect()
    co.apply_late_batch(spark, path, feed, "property", 3)
    after = read_table(spark, path)
    assert canon(after.drop("property_key").collect()) == canon(dimension_after(spark, source, "property", 6).drop("property_key").collect())
    old, new = _keys(before), _keys(after.collect())
    assert len(set(new.values())) == after.count()
    for version, key in new.items():
        assert key == old[version] if version in old else key > max(old.values())
    states = len(snapshots(spark, path))
    co.apply_late_batch(spark, path, feed, "property", 3)
    assert len(snapshots(spark, path)) == states


def test_merged_spellings_read_like_clean_ids_from_the_start(spark, sf0001):
    feed = ps.read_feed(spark, sf0001, ps.LISTING_FEED)
    path = fs.new_run_dir(spark, "merged")
    stored = dimension_after(spark, sf0001, "property", 6)
    write_table(stored, path)
    co.merge_spellings(spark, path, feed, range(1, 7))
    after = read_table(spark, path)
    clean = build_history(spark, feed.withColumn("propertyId", co.clean_id("propertyId")), ps.PROPERTIES, ps.DIM_PROPERTY, fs.new_run_dir(spark, "clean"))
    assert canon(after.drop("property_key").collect()) == canon(read_table(spark, clean).drop("property_key").collect())
    old, new = _keys(stored.collect()), _keys(after.collect())
    assert len(set(new.values())) == after.count()
    assert all(key == old[v] if v in old else key > max(old.values()) for v, key in new.items())
    replaced = {tuple(r) for r in read_table(spark, f"{path}_replaced").collect()}
    assert replaced and all(a != b and a.strip(" \t").upper() == b for a, b in replaced)
    states = len(snapshots(spark, path))
    co.merge_spellings(spark, path, feed, range(1, 7))
    assert len(snapshots(spark, path)) == states


def test_a_withdrawn_batch_stays_out(spark, sf0001):
    path = sj.maintain_fact(spark, sf0001, fs.new_run_dir(spark, "withdrawn"))
    assert co.withdraw_part(spark, path, 4) and not co.withdraw_part(spark, path, 4)
    sj.maintain_fact(spark, sf0001, path)
    assert 4 not in committed_parts(spark, path)
    assert_same(sj.read_fact(spark, path), co.FACT_WITHOUT_BATCH_SQL, sf0001)


def test_published_months_end_like_the_typed_sales(spark, sf0001):
    root = pu.publish_all(spark, sf0001, fs.new_run_dir(spark, "published"))
    typed = sj.typed_transactions(spark, sf0001)
    like = typed.withColumn("sale_month", F.trunc("sale_day", "month"))
    assert canon(pu.published_sales(spark, root, like).drop("sale_month").collect()) == canon(typed.collect())
    part = committed_parts(spark, f"{root}/sales")[6]
    altered = {r["sale_month"] for r in pu.refresh_log(spark, root).where("batch_no = 6 AND sales > 0").collect()}
    assert {name.split("=")[1] for name, is_dir in fs.list_dir(spark, part) if is_dir} == {
        str(m) if m else "__HIVE_DEFAULT_PARTITION__" for m in altered}
    log = pu.refresh_log(spark, root).collect()
    pu.publish_all(spark, sf0001, root)
    assert pu.refresh_log(spark, root).collect() == log


def test_spans_join_equal_neighbours_and_cut_at_company_changes(spark):
    day = date.fromisoformat
    properties = [("P", "B", day("2024-01-01"), day("2024-03-01")), ("P", "B", day("2024-03-01"), day("9999-12-31")),
                  ("Q", None, day("2024-02-01"), day("9999-12-31"))]
    brokers = [("B", "Acme", day("2024-02-01"), day("2024-04-01")), ("B", None, day("2024-04-01"), day("2024-05-01")),
               ("B", None, day("2024-05-01"), day("9999-12-31"))]
    spans = de.holder_spans(
        spark.createDataFrame(properties, "property_id string, broker_id string, start_date date, end_date date"),
        spark.createDataFrame(brokers, "broker_id string, company_name string, start_date date, end_date date"))
    assert sorted(tuple(map(str, r)) for r in spans.collect()) == [
        ("P", "B", "Acme", "2024-02-01", "2024-04-01"), ("P", "B", "None", "2024-01-01", "2024-02-01"),
        ("P", "B", "None", "2024-04-01", "9999-12-31"), ("Q", "None", "None", "2024-02-01", "9999-12-31")]


def test_price_index_equals_least_squares_with_a_column_for_each_effect(spark):
    draw = np.random.default_rng(4)
    months = [date(2023, m, 1) for m in (1, 2, 3, 5, 8, 9)]
    rows = [(f"P{p}", months[m].replace(day=int(draw.integers(1, 28))), int(draw.integers(50, 500))) for p in range(30) for m in draw.integers(0, 4, 3)]
    rows += [("X", date(2023, 8, 2), 10), ("X", date(2023, 9, 2), 20), ("Y", None, 5), ("Z", date(2023, 1, 5), 0), (None, date(2023, 1, 5), 7)]
    found = va.price_index(spark.createDataFrame(rows, "property_id string, sale_day date, sale_price_value bigint")).collect()
    used = [(p, d.replace(day=1), math.log(v)) for p, d, v in rows if p and d and v]
    names, linked = sorted({p for p, _, _ in used}), months[:4]
    design = np.array([[p == n for n in names] + [d == m for m in months] for p, d, _ in used], float)
    effects = np.linalg.lstsq(design, np.array([v for *_, v in used]), rcond=None)[0][len(names):]
    for r, effect in zip(sorted(found), effects):
        assert r["sales"] == sum(d == r["sale_month"] for _, d, _ in used)
        if r["sale_month"] in linked:
            assert r["price_index"] == pytest.approx(100 * math.exp(effect - effects[0]), rel=1e-9)
        else:
            assert r["price_index"] is None
    assert len(found) == 6


def test_medians_leave_the_property_itself_out(spark):
    draw = np.random.default_rng(6)
    listings = [(f"P{i}", " Rome " if i % 2 else "rome", "Villa", [1, 2, 3, None][int(draw.integers(0, 4))], int(draw.integers(0, 99))) for i in range(60)]
    sales = [(f"T{i}", f"P{int(draw.integers(0, 70))}", date(2024, 1, int(draw.integers(1, 5))), int(draw.integers(0, 9))) for i in range(60)]
    found = va.valued_listings(
        spark.createDataFrame(listings, "property_id string, city string, property_type string, bedrooms_value int, price_value bigint"),
        spark.createDataFrame(sales, "transaction_id string, property_id string, sale_day date, sale_price_value bigint"))
    last = {p: v for _, _, p, v in sorted((d, t, p, v) for t, p, d, v in sales)}
    got = {r["property_id"]: r for r in found.collect()}
    assert len(got) == 60
    for p, _, _, rooms, price in listings:
        others = [last[q] for q, _, _, r, _ in listings if q != p and q in last and rooms is not None and r == rooms]
        median = statistics.median(others) if others else None
        assert (got[p]["comparables"], got[p]["median_price"]) == (len(others), median)
        assert got[p]["price_ratio"] == (pytest.approx(price / median) if median else None)


def test_notes_survive_where_files_carry_them(spark, sf0001):
    noted = de.landing_transactions_with_notes(spark, sf0001)
    assert noted.where("Notes IS NOT NULL").count() > 0
    rows = de.landing_files(spark, sf0001, "transaction")
    plain = de.curated_deliveries(de.parse_csv_files(rows, ps.TRANSACTION_FIELDS)[0], ps.TRANSACTIONS)
    assert canon(noted.drop("Notes").collect()) == canon(plain.select(noted.drop("Notes").columns).collect())


def test_followed_sales_end_like_a_fact_built_anew(spark, sf0001):
    root = fo.follow_all(spark, sf0001, fs.new_run_dir(spark, "followed"))
    anew = build_sales_fact(sj.sales_latest(spark, sf0001), *dimensions_after(spark, sf0001, 6))
    assert canon(fo.followed_sales(spark, root).select(anew.columns).collect()) == canon(anew.collect())
    moves = {k: len(v) for k, v in fs.children(spark, f"{root}/*/*").items()}
    fo.follow_all(spark, sf0001, root)
    assert {k: len(v) for k, v in fs.children(spark, f"{root}/*/*").items()} == moves


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_erased_names_are_gone_and_stay_out(spark, request, folder):
    source = request.getfixturevalue(folder)
    asked = {r["broker_id"] for r in curated(spark, source, ps.BROKER_FEED, 3).collect()}
    rows = er.brokers_after_erasure(spark, source).collect()
    whole = dimension_after(spark, source, "broker", 6).collect()
    assert not [r for r in rows if r["broker_id"] in asked and r["broker_name"] is not None]
    assert canon([tuple(r)[1:] for r in rows if r["broker_id"] not in asked]) == canon([tuple(r)[1:] for r in whole if r["broker_id"] not in asked])
    assert len({r["broker_key"] for r in rows}) == len(rows)
    companies = [{(r["broker_id"], r["company_name"]) for r in some if r["broker_id"] in asked} for some in (rows, whole)]
    assert companies[0] <= companies[1] and {b for b, _ in companies[0]} == asked


def test_erasing_the_same_brokers_again_changes_nothing(spark, sf0001):
    path, dim = fs.new_run_dir(spark, "erased"), dimension_after(spark, sf0001, "broker", 1)
    for _ in range(2):
        er.erase_names(spark, dim, dim.limit(3), path, "b1")
    assert len(snapshots(spark, path)) == len(snapshots(spark, f"{path}_erased")) == 1
