"""File readers round-trip real files written to a fresh folder by the test."""

from __future__ import annotations

import pytest
from dimflow.sources import fs
from dimflow.sources.files import read_csv, read_json_array, read_parquet, write_parquet

LISTING_SCHEMA = ("propertyId string, type string, price string, bedrooms string, brokerId string, city string, "
                  "listingDate string, remarks string")


def _write_text(spark, path: str, text: str) -> None:
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(path)


def test_parquet_round_trip_keeps_values(spark):
    df = spark.createDataFrame([(" a ", None, ""), ("b\t", "x", "y")], "a string, b string, c string")
    path = fs.new_run_dir(spark, "pq")
    write_parquet(df, path)
    back = read_parquet(spark, path)
    assert back.schema == df.schema
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_csv_files_are_read_by_their_own_headers(spark):
    root = fs.new_run_dir(spark, "headers")
    _write_text(spark, f"{root}/a", "broker_id,broker_name\nB1,Ann")
    _write_text(spark, f"{root}/b", "company_name,broker_id\nZed,B2")
    got = read_csv(spark, root).select("broker_id", "broker_name", "company_name").collect()
    assert sorted(map(tuple, got)) == [("B1", "Ann", None), ("B2", None, "Zed")]


def test_quoted_empty_fields_are_told_from_absent_ones(spark):
    rows = [("B1", "", None), ("B2", None, ""), ("B3", ' a "b",\r\nc\t', "é")]
    root = fs.new_run_dir(spark, "empty_fields")
    spark.createDataFrame(rows, "broker_id string, broker_name string, company_name string").coalesce(1).write.options(
        header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(root)
    assert sorted(map(tuple, read_csv(spark, root).collect())) == rows
    with pytest.raises(ValueError, match="no column price"):
        read_csv(spark, root, required=["Broker_ID", "price"])


def test_each_json_file_is_parsed_once(spark):
    root = fs.new_run_dir(spark, "parsed_once")
    _write_text(spark, root, '[{"propertyId": "P1", "price": 5.00}]')
    rows = read_json_array(spark, root, LISTING_SCHEMA)
    assert rows.select("propertyId", "price").collect() == [("P1", "5.00")]
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1
