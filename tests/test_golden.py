"""A hand-written two-day load: the rules of curation, SCD2 and fact assembly on a few rows.

The brokers, listings and sales below are made up for the test.
"""

from __future__ import annotations

from datetime import date

import pytest

from dimflow.operators.curate import curate
from dimflow.operators.facts import build_sales_fact
from dimflow.operators.scd2 import scd2_apply
from dimflow.plans import property_sales as ps

BROKER_COLS = "broker_id string, broker_name string, company_name string"
LISTING_COLS = (
    "propertyId string, type string, price string, bedrooms string, brokerId string, city string, listingDate string"
)
SALE_COLS = "Transaction_ID string, Property_ID string, SalePrice string, SaleDate string, TaxAmount string"

BROKERS_1 = [
    (" BRK01 ", " Asha Rao ", "ABC Realty"),
    ("BRK01", "Asha Rao", "ABC Realty"),
    ("BRK02", "Ben Shah", None),
    ("BRK03", "Cy Nair", "Urban Homes"),
    (None, "No Id", "Urban Homes"),
]
BROKERS_2 = [
    ("BRK01", "Asha Rao", "Prime Estates"),
    ("BRK02", "Ben Shah", "Skyline Realty"),
    ("BRK04", "Dev Iyer", "ABC Realty"),
]
LISTINGS_1 = [
    ("P1001", "Villa", "5,000,000", "3", "BRK01", "Pune", "05-03-2023"),
    ("P1002", "Studio", "6,000,000", "1", "BRK99", "Mumbai", "10-04-2023"),
    ("P1003", "Plot", "7,000,000", "2", "BRK03", "Chennai", "15-05-2023"),
]
LISTINGS_2 = [
    ("P1001", "Villa", "5,500,000", "3", "BRK04", "Pune", "20-01-2024"),
    ("P1003", "Plot", "7,000,000", "2", "BRK03", "Chennai", "25-01-2024"),
]
SALES_1 = [
    ("T0001", "P1001", "5,000,000", "15/01/2024", "250000"),
    ("T0001", "P1001", "5,000,000", "15/01/2024", "250000"),
    ("T0002", "P1002", "6,000,000", "16/01/2024", "300000"),
    ("T0003", "P9999", "8,000,000", "17/01/2024", "400000"),
    (None, "P1003", "7,000,000", "18/01/2024", "350000"),
]

D1, D2, OPEN = date(2024, 1, 1), date(2024, 2, 1), date(9999, 12, 31)


@pytest.fixture(scope="module")
def loaded(spark):
    b1 = curate(spark.createDataFrame(BROKERS_1, BROKER_COLS), ps.BROKERS, ps.load_clock(1))
    b2 = curate(spark.createDataFrame(BROKERS_2, BROKER_COLS), ps.BROKERS, ps.load_clock(2))
    brokers = scd2_apply(scd2_apply(None, b1, ps.DIM_BROKER, D1), b2, ps.DIM_BROKER, D2)
    l1 = curate(spark.createDataFrame(LISTINGS_1, LISTING_COLS), ps.PROPERTIES, ps.load_clock(1))
    l2 = curate(spark.createDataFrame(LISTINGS_2, LISTING_COLS), ps.PROPERTIES, ps.load_clock(2))
    properties = scd2_apply(scd2_apply(None, l1, ps.DIM_PROPERTY, D1), l2, ps.DIM_PROPERTY, D2)
    sales = curate(spark.createDataFrame(SALES_1, SALE_COLS), ps.TRANSACTIONS, ps.load_clock(1))
    return brokers, properties, sales


def test_broker_dimension(loaded):
    brokers, _, _ = loaded
    got = sorted(tuple(r) for r in brokers.collect())
    assert got == [
        (1, "BRK01", "Asha Rao", "ABC Realty", D1, D2, "N"),
        (2, "BRK02", "Ben Shah", None, D1, OPEN, "Y"),
        (3, "BRK03", "Cy Nair", "Urban Homes", D1, OPEN, "Y"),
        (4, "BRK01", "Asha Rao", "Prime Estates", D2, OPEN, "Y"),
        (5, "BRK04", "Dev Iyer", "ABC Realty", D2, OPEN, "Y"),
    ]


def test_property_dimension_carries_listing_date(loaded):
    _, properties, _ = loaded
    got = sorted(tuple(r) for r in properties.collect())
    assert got == [
        (1, "P1001", "BRK01", "Villa", "3", "Pune", "5,000,000", "05-03-2023", D1, D2, "N"),
        (2, "P1002", "BRK99", "Studio", "1", "Mumbai", "6,000,000", "10-04-2023", D1, OPEN, "Y"),
        (3, "P1003", "BRK03", "Plot", "2", "Chennai", "7,000,000", "15-05-2023", D1, OPEN, "Y"),
        (4, "P1001", "BRK04", "Villa", "3", "Pune", "5,500,000", "20-01-2024", D2, OPEN, "Y"),
    ]


def test_sales_fact_takes_ids_from_the_dimensions(loaded):
    brokers, properties, sales = loaded
    fact = build_sales_fact(sales, properties, brokers)
    got = sorted(tuple(r)[:6] for r in fact.collect())
    assert got == [
        ("T0001", "P1001", "BRK04", "15/01/2024", "5,000,000", "250000"),
        ("T0002", "P1002", None, "16/01/2024", "6,000,000", "300000"),
        ("T0003", None, None, "17/01/2024", "8,000,000", "400000"),
    ]
