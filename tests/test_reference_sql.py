"""Every job with reference SQL returns exactly the rows of that SQL, on the small and the odd tables."""

from __future__ import annotations

import pytest

from warehouse_rows import assert_same
from dimflow.plans import curated_tables as ct
from dimflow.plans import dimension_jobs as dj
from dimflow.plans import history as hist
from dimflow.plans import reports as rp
from dimflow.plans import sales_jobs as sj
from dimflow.plans import storage_jobs as st
from dimflow.plans import warehouse as wh

PAIRS = [
    (ct.curate_brokers, ct.CURATED_BROKERS_SQL),
    (ct.curate_properties, ct.CURATED_PROPERTIES_SQL),
    (ct.curate_transactions, ct.CURATED_TRANSACTIONS_SQL),
    (ct.rename_transaction_fields, ct.RENAMED_TRANSACTIONS_SQL),
    (ct.trim_broker_fields, ct.TRIMMED_BROKERS_SQL),
    (ct.sales_with_keys, ct.SALES_WITH_KEYS_SQL),
    (ct.listings_one_per_batch_key, ct.LISTINGS_ONE_PER_BATCH_KEY_SQL),
    (ct.stamped_listings, ct.STAMPED_LISTINGS_SQL),
    (ct.listings_beside_stored, ct.LISTINGS_BESIDE_STORED_SQL),
    (dj.dim_broker, dj.DIM_BROKER_SQL),
    (dj.dim_property, dj.DIM_PROPERTY_SQL),
    (dj.dim_broker_history, hist.DIM_BROKER_HISTORY_SQL),
    (dj.dim_property_history, hist.DIM_PROPERTY_HISTORY_SQL),
    (dj.dim_broker_history_null_safe, hist.DIM_BROKER_HISTORY_NULL_SAFE_SQL),
    (dj.dim_property_history_null_safe, hist.DIM_PROPERTY_HISTORY_NULL_SAFE_SQL),
    (dj.initial_property_versions, dj.INITIAL_PROPERTY_VERSIONS_SQL),
    (dj.dim_property_with_remarks, hist.DIM_PROPERTY_WITH_REMARKS_SQL),
    (dj.broker_changes, dj.BROKER_CHANGES_SQL),
    (dj.broker_changes_null_safe, dj.BROKER_CHANGES_NULL_SAFE_SQL),
    (dj.expired_brokers, dj.EXPIRED_BROKERS_SQL),
    (dj.new_broker_versions, dj.NEW_BROKER_VERSIONS_SQL),
    (dj.closed_and_new_brokers, dj.CLOSED_AND_NEW_BROKERS_SQL),
    (dj.current_properties, dj.CURRENT_PROPERTIES_SQL),
    (dj.property_change_flags, dj.PROPERTY_CHANGE_FLAGS_SQL),
    (dj.changed_property_ids, dj.CHANGED_PROPERTY_IDS_SQL),
    (dj.property_high_water_mark, dj.PROPERTY_HIGH_WATER_MARK_SQL),
    (dj.broker_keys_above, dj.BROKER_KEYS_ABOVE_SQL),
    (dj.broker_validity_stamps, dj.BROKER_VALIDITY_STAMPS_SQL),
    (dj.current_brokers_changed, dj.CURRENT_BROKERS_CHANGED_SQL),
    (dj.brokers_beside_current, dj.BROKERS_BESIDE_CURRENT_SQL),
    (sj.fact_property_sales, sj.FACT_PROPERTY_SALES_SQL),
    (sj.fact_write_once, sj.FACT_PROPERTY_SALES_SQL),
    (sj.current_keys_of_sales, sj.CURRENT_KEYS_OF_SALES_SQL),
    (sj.sales_latest, sj.SALES_LATEST_SQL),
    (sj.incremental_fact, sj.INCREMENTAL_FACT_SQL),
    (sj.point_in_time_sales, sj.POINT_IN_TIME_SALES_SQL),
    (sj.typed_listings, sj.TYPED_LISTINGS_SQL),
    (sj.typed_transactions, sj.TYPED_TRANSACTIONS_SQL),
    (rp.sales_by_city_month, rp.SALES_BY_CITY_MONTH_SQL),
    (rp.broker_sales_leaderboard, rp.BROKER_SALES_LEADERBOARD_SQL),
    (rp.top_selling_properties, rp.TOP_SELLING_PROPERTIES_SQL),
    (rp.property_price_history, rp.PROPERTY_PRICE_HISTORY_SQL),
    (rp.broker_company_moves, rp.BROKER_COMPANY_MOVES_SQL),
    (rp.current_broker_portfolio, rp.CURRENT_BROKER_PORTFOLIO_SQL),
    (rp.orphan_sales_report, rp.ORPHAN_SALES_REPORT_SQL),
    (rp.feed_quality_report, rp.FEED_QUALITY_REPORT_SQL),
    (rp.change_counts_per_batch, rp.CHANGE_COUNTS_PER_BATCH_SQL),
    (rp.dim_invariant_violations, rp.DIM_INVARIANT_VIOLATIONS_SQL),
    (rp.listing_to_sale_days, rp.LISTING_TO_SALE_DAYS_SQL),
    (rp.sale_vs_listing_price_gap, rp.SALE_VS_LISTING_PRICE_GAP_SQL),
    (rp.tax_rate_anomalies, rp.TAX_RATE_ANOMALIES_SQL),
    (rp.late_sales_report, rp.LATE_SALES_REPORT_SQL),
    (rp.dim_as_of_snapshot, rp.DIM_AS_OF_SNAPSHOT_SQL),
    (rp.current_listing_enriched, rp.CURRENT_LISTING_ENRICHED_SQL),
    (rp.company_broker_counts, rp.COMPANY_BROKER_COUNTS_SQL),
    (rp.city_inventory_snapshot, rp.CITY_INVENTORY_SNAPSHOT_SQL),
    (rp.price_change_direction_counts, rp.PRICE_CHANGE_DIRECTION_COUNTS_SQL),
    (rp.broker_reassignments, rp.BROKER_REASSIGNMENTS_SQL),
    (rp.broker_dim_as_of_snapshot, rp.BROKER_DIM_AS_OF_SNAPSHOT_SQL),
    (rp.sales_by_company_month, rp.SALES_BY_COMPANY_MONTH_SQL),
    (rp.dimension_version_counts, rp.DIMENSION_VERSION_COUNTS_SQL),
    (st.curated_brokers_round_trip, ct.CURATED_BROKERS_SQL),
    (st.curated_brokers_overwritten, ct.CURATED_BROKERS_B2_SQL),
    (st.keyed_insert_round_trip, dj.INITIAL_PROPERTY_VERSIONS_SQL),
    (st.keyed_sales_upsert, st.KEYED_SALES_UPSERT_SQL),
    (wh.warehouse_end_to_end, sj.FACT_PROPERTY_SALES_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_job_matches_reference_sql(spark, sf0001, job, sql):
    assert_same(job(spark, sf0001), sql, sf0001)


ODD = [
    (ct.curate_brokers, ct.CURATED_BROKERS_SQL),
    (ct.curate_properties, ct.CURATED_PROPERTIES_SQL),
    (ct.curate_transactions, ct.CURATED_TRANSACTIONS_SQL),
    (ct.listings_one_per_batch_key, ct.LISTINGS_ONE_PER_BATCH_KEY_SQL),
    (dj.dim_broker_history, hist.DIM_BROKER_HISTORY_SQL),
    (dj.dim_property_history, hist.DIM_PROPERTY_HISTORY_SQL),
    (dj.dim_property_history_null_safe, hist.DIM_PROPERTY_HISTORY_NULL_SAFE_SQL),
    (sj.sales_latest, sj.SALES_LATEST_SQL),
    (sj.incremental_fact, sj.INCREMENTAL_FACT_SQL),
    (sj.typed_transactions, sj.TYPED_TRANSACTIONS_SQL),
    (rp.feed_quality_report, rp.FEED_QUALITY_REPORT_SQL),
    (rp.top_selling_properties, rp.TOP_SELLING_PROPERTIES_SQL),
    (rp.tax_rate_anomalies, rp.TAX_RATE_ANOMALIES_SQL),
]


@pytest.mark.parametrize("job,sql", ODD, ids=[p[0].__name__ for p in ODD])
def test_job_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)


@pytest.mark.parametrize("job,sql", [
    (dj.dim_broker_history, hist.DIM_BROKER_HISTORY_SQL),
    (dj.dim_property_history, hist.DIM_PROPERTY_HISTORY_SQL),
    (sj.incremental_fact, sj.INCREMENTAL_FACT_SQL),
], ids=["broker_history", "property_history", "incremental_fact"])
def test_histories_match_reference_sql_at_larger_scale(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)
