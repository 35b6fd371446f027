"""Every query with reference SQL returns exactly what the SQL returns."""

from __future__ import annotations

import pytest

from ledgerline.plans import (
    analytics, catalog, checks, incremental, runlog, sales, sync,
)
from ledgerline.plans.oracles import ORACLES, WITHOUT_BUILD_TIME
from ledgerline.streaming import jobs as streams
from tests.compare import assert_same_rows

JOBS = {
    "staged_deals": sales.staged_deals_job,
    "enriched_deals": sales.enriched_deals_job,
    "monthly_reconciliation": sales.monthly_reconciliation_job,
    "deal_completeness_by_month": sales.deal_completeness_by_month_job,
    "raw_deal_profile": sales.raw_deal_profile_job,
    "staged_deal_quarantine": sales.staged_deal_quarantine_job,
    "company_deal_rollup": analytics.company_deal_rollup_job,
    "owner_deal_rollup": analytics.owner_deal_rollup_job,
    "stage_age_summary": analytics.stage_age_summary_job,
    "win_rate_by_source": analytics.win_rate_by_source_job,
    "overdue_open_deals": analytics.overdue_open_deals_job,
    "top_open_deals": analytics.top_open_deals_job,
    "open_forecast_by_close_month": analytics.open_forecast_by_close_month_job,
    "monthly_close_summary": analytics.monthly_close_summary_job,
    "amount_bucket_distribution": analytics.amount_bucket_distribution_job,
    "company_name_variants": analytics.company_name_variants_job,
    "deal_company_bridge": analytics.deal_company_bridge_job,
    "deal_contact_bridge": analytics.deal_contact_bridge_job,
    "accepted_values_failures": checks.accepted_values_failures_job,
    "unique_check_failures": checks.unique_check_failures_job,
    "staged_products": catalog.staged_products_job,
    "catalog_layer_totals": catalog.catalog_layer_totals_job,
    "catalog_reconciliation": catalog.catalog_reconciliation_job,
    "raw_product_profile": catalog.raw_product_profile_job,
    "top_category_by_catalog_value": catalog.top_category_by_catalog_value_job,
    "product_price_range": catalog.product_price_range_job,
    "product_quarantine": catalog.product_quarantine_job,
    "deal_sync_summary": sync.deal_sync_summary_job,
    "out_of_order_extractions": sync.out_of_order_extractions_job,
    "deal_stage_change_events": sync.deal_stage_change_events_job,
    "stage_reach_counts": sync.stage_reach_counts_job,
    "recent_ingestion_runs": runlog.recent_ingestion_runs_job,
    "daily_ingestion_summary": runlog.daily_ingestion_summary_job,
    "ingestion_failures_hourly_stream": streams.ingestion_failures_hourly_stream_job,
    "source_freshness": checks.source_freshness_job,
}

MARTS = {
    "deal_summary_mart": sales.deal_summary_mart_job,
    "monthly_deal_mart": sales.monthly_deal_mart_job,
    "product_catalog_mart": catalog.product_catalog_mart_job,
    "sales_marts_build": incremental.sales_marts_build_job,
    "monthly_deal_mart_stream": streams.monthly_deal_mart_stream_job,
}

FOLDERS = ["odd", "sf0.01"]


def test_every_oracle_has_a_job():
    assert set(ORACLES) == set(JOBS)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(JOBS))
def test_query_matches_sql(spark, tables, name, folder):
    assert_same_rows(JOBS[name](spark, tables[folder]), ORACLES[name], tables[folder])


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(MARTS))
def test_mart_matches_sql(spark, tables, name, folder):
    rows = assert_same_rows(MARTS[name](spark, tables[folder]), WITHOUT_BUILD_TIME[name], tables[folder],
                            drop=("mart_updated_at",))
    assert rows > 0
