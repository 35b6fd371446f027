"""Physical plans: no Python in batch plans, pruned scans, map-side top-1 before the staging shuffle."""

from __future__ import annotations

import pytest

from ledgerline.plans import  sales, sync
from ledgerline.sources.tables import read_source


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mart_scan_reads_only_needed_columns(spark, tables):
    plan = _plan(sales.monthly_deal_mart(sales.enriched_deals_job(spark, tables["sf0.001"])))
    assert "properties_dealname" not in plan and "line_items" not in plan and "properties_hs_analytics_source_data_1" not in plan


def test_staging_limits_each_key_before_its_shuffle(spark, tables):
    staged = sales.staged_deals(read_source(spark, tables["sf0.001"], "raw_deals"))
    lines = [line.strip() for line in _plan(staged).split("\n")]
    limits = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line]
    exchanges = [i for i, line in enumerate(lines) if "Exchange" in line]
    assert len(exchanges) == 1 and len(limits) == 2 and limits[0] < exchanges[0] < limits[1]


def test_filters_on_raw_columns_reach_the_scan(spark, tables):
    raw = read_source(spark, tables["sf0.001"], "raw_deals")
    plan = _plan(sync.stage_reach_counts(raw.where("properties_pipeline = 'default'")))
    assert "PushedFilters: [IsNotNull(properties_pipeline), EqualTo(properties_pipeline,default)]" in plan
