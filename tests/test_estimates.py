"""Approximate reports stay within their error bounds; the manifest check agrees with a brute-force count."""

from __future__ import annotations

from warehouse_rows import duck
from dimflow.plans import reports as rp
from dimflow.plans import sales_jobs as sj

CITY_OF_SALE = rp._WAREHOUSE + (
    "SELECT pc.city, sl.property_id FROM sl LEFT JOIN pc ON sl.property_id = pc.property_id"
)


def test_distinct_property_estimate_within_five_percent(spark, sf001):
    exact = dict(duck(sf001).execute(f"SELECT city, count(DISTINCT property_id) FROM ({CITY_OF_SALE}) GROUP BY 1").fetchall())
    got = rp.approx_distinct_properties_sold(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        assert abs(r["distinct_properties_est"] - exact[r["city"]]) <= 0.05 * exact[r["city"]]


def test_price_quantiles_within_one_percent_of_rank(spark, sf001):
    sql = rp._WAREHOUSE + (
        "SELECT pc.city, tt.sale_price_value AS v FROM tt LEFT JOIN pc ON tt.property_id = pc.property_id "
        "WHERE tt.sale_price_value IS NOT NULL"
    )
    values = {}
    for city, v in duck(sf001).execute(sql).fetchall():
        values.setdefault(city, []).append(v)
    for r in rp.approx_sale_price_quantiles(spark, sf001).collect():
        vs = sorted(values[r["city"]])
        n = len(vs)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            assert got in vs
            lo, hi = vs.index(got) + 1, n - vs[::-1].index(got)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_typed_sales_feed_every_report_row_count(spark, sf0001):
    total = duck(sf0001).execute(f"SELECT count(*) FROM ({sj.SALES_LATEST_SQL})").fetchone()[0]
    assert rp.sales_by_city_month(spark, sf0001).groupBy().sum("sales").first()[0] == total
