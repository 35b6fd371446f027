"""Enrichment rules, mart measures and the incremental monthly refresh."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.operators.metrics import money_product
from ledgerline.plans import incremental, sales
from ledgerline.sources.schemas import RAW_DEALS

UTC = dt.timezone.utc


def _raw(spark, deals):
    """Made-up raw deal rows: dicts of raw column -> text."""
    rows = []
    for i, d in enumerate(deals):
        row = {f.name: None for f in RAW_DEALS.fields}
        row.update({"_airbyte_raw_id": f"r{i}", "_airbyte_extracted_at": dt.datetime(2026, 6, 1, tzinfo=UTC),
                    "_airbyte_generation_id": 0, "id": str(i), "properties_pipeline": "p", "properties_dealstage": "s"})
        row.update(d)
        rows.append(tuple(row[f.name] for f in RAW_DEALS.fields))
    return spark.createDataFrame(rows, RAW_DEALS)


SIX = [
    {"properties_amount": "10000", "properties_hs_deal_stage_probability": "0.5", "properties_hs_is_closed": "false",
     "properties_hs_is_closed_won": "false", "properties_hs_is_closed_lost": "false"},
    {"properties_amount_in_home_currency": "8000", "properties_hs_deal_stage_probability": "0.5"},
    {"properties_amount": "5000", "properties_hs_deal_stage_probability": "1", "properties_hs_is_closed": "true",
     "properties_hs_is_closed_won": "true", "properties_hs_is_closed_lost": "true"},
    {"properties_amount": "50000", "properties_hs_is_closed_won": "TRUE"},
    {"properties_amount": "0", "properties_amount_in_home_currency": "700", "properties_hs_deal_stage_probability": "0.9",
     "properties_hs_is_closed": "True", "properties_hs_is_closed_won": "false", "properties_hs_is_closed_lost": "true"},
    {"properties_amount": "20000", "properties_hs_deal_stage_probability": "0.1", "properties_hs_is_closed": "true"},
]


def test_six_deal_month(spark):
    for d in SIX:
        d["createdAt"] = "2026-03-05T10:22:31.123Z"
    enriched = sales.enriched_deals(sales.staged_deals(_raw(spark, SIX)))
    got = {r.deal_id: r for r in enriched.collect()}
    assert [got[str(i)].deal_status for i in range(6)] == ["Open", "Open", "Closed Won", "Closed Won", "Closed Lost", "Closed Other"]
    assert [got[str(i)].open_closed_status for i in range(6)] == ["Open", "Open", "Closed", "Open", "Closed", "Closed"]
    assert [got[str(i)].effective_amount for i in range(6)] == [Decimal(x) for x in ["10000", "8000", "5000", "50000", "0", "20000"]]
    assert [got[str(i)].weighted_pipeline_amount for i in range(6)] == [Decimal(x) for x in ["5000", "0", "5000", "0", "0", "2000"]]
    assert [got[str(i)].amount_bucket for i in range(6)] == ["5k - 20k", "No Amount", "5k - 20k", "50k+", "Under 5k", "20k - 50k"]
    m = sales.monthly_deal_mart(enriched).first()
    assert (m.deals_created, m.open_deals, m.closed_deals, m.won_deals, m.lost_deals, m.closed_other_deals) == (6, 3, 3, 2, 1, 1)
    assert (m.total_pipeline_value, m.weighted_pipeline_value) == (Decimal("93000"), Decimal("12000"))
    assert abs(m.average_deal_value - 18600) < 1e-9
    assert abs(m.win_rate - 2 / 3) < 1e-12 and abs(m.loss_rate - 1 / 3) < 1e-12
    only_c_d = sales.monthly_deal_mart(enriched.where(F.col("deal_id").isin("2", "3"))).first()
    assert only_c_d.win_rate == 2.0
    assert sales.monthly_deal_mart(enriched.where(F.col("deal_id").isin("0", "1"))).first().win_rate is None


def test_weighted_amount_keeps_nine_places(spark):
    df = spark.createDataFrame([(Decimal("1.123456789"), Decimal("0.333333333")), (Decimal("10000"), Decimal("0.9"))],
                               "a decimal(38,9), b decimal(38,9)")
    got = [r[0] for r in df.select(money_product(F.col("a"), F.col("b"))).collect()]
    assert got == [Decimal("0.374485596"), Decimal("9000.000000000")]


def test_month_of_an_offset_creation_time(spark):
    raw = _raw(spark, [{"createdAt": "2024-01-31T23:30:00-02:00"}])
    assert sales.enriched_deals(sales.staged_deals(raw)).first().created_month == dt.date(2024, 2, 1)


def test_later_extraction_wins_even_with_older_update(spark):
    raw = _raw(spark, [
        {"id": "7", "_airbyte_extracted_at": dt.datetime(2026, 1, 1, tzinfo=UTC), "updatedAt": "2026-01-01", "properties_dealstage": "old"},
        {"id": "7", "_airbyte_extracted_at": dt.datetime(2026, 1, 2, tzinfo=UTC), "updatedAt": "2025-12-01", "properties_dealstage": "new"},
    ])
    assert [r.deal_stage_id for r in sales.staged_deals(raw).collect()] == ["new"]


def _mart(spark, rows):
    return spark.createDataFrame(
        [(dt.date.fromisoformat(m), n, 0, 0, 0, 0, 0, Decimal(v), Decimal(0), None, None, None, None, None,
          dt.datetime(2026, 1, 1, tzinfo=UTC)) for m, n, v in rows],
        "created_month date, deals_created bigint, open_deals bigint, closed_deals bigint, won_deals bigint, "
        "lost_deals bigint, closed_other_deals bigint, total_pipeline_value decimal(38,9), "
        "weighted_pipeline_value decimal(38,9), average_deal_value double, average_deal_age_days double, "
        "average_days_since_last_contact double, win_rate double, loss_rate double, mart_updated_at timestamp")


def test_merge_keeps_frozen_and_emptied_months(spark):
    target = _mart(spark, [("2026-01-01", 1, "1"), ("2026-02-01", 1, "1"), ("2026-03-01", 1, "1")])
    month_rows = [{"createdAt": "2026-01-10", "properties_amount": "5"}, {"createdAt": "2026-02-10", "properties_amount": "7"},
                  {"createdAt": "2026-04-10", "properties_amount": "9"}]
    enriched = sales.enriched_deals(sales.staged_deals(_raw(spark, month_rows)))
    merged, cutoff = incremental.incremental_monthly_refresh(enriched, target)
    assert cutoff == dt.date(2026, 2, 1)
    got = {r.created_month.isoformat(): (r.deals_created, r.total_pipeline_value) for r in merged.collect()}
    assert got == {"2026-01-01": (1, Decimal(1)), "2026-02-01": (1, Decimal(7)), "2026-03-01": (1, Decimal(1)),
                   "2026-04-01": (1, Decimal(9))}


def test_stored_refresh_rewrites_only_recent_months(spark, tables, scratch):
    from ledgerline.plans.sales import enriched_deals_job
    from ledgerline.sources.tables import read_source
    raw = read_source(spark, tables["sf0.01"], "raw_deals")
    path = f"{scratch}/monthly"
    earlier = sales.enriched_deals(sales.staged_deals(raw.where(F.col("_airbyte_extracted_at") < F.lit(dt.datetime(2026, 7, 1, tzinfo=UTC)))))
    first = incremental.refresh_stored_monthly_mart(spark, earlier, path)
    cutoff = incremental.lookback_cutoff(first)
    first_rows = first.collect()
    before = {d: os.path.getmtime(os.path.join(path, d)) for d in os.listdir(path) if d.startswith("created_month=")}
    full = enriched_deals_job(spark, tables["sf0.01"])
    second = incremental.refresh_stored_monthly_mart(spark, full, path)
    frozen = {r.created_month: tuple(r) for r in first_rows if r.created_month is not None and r.created_month < cutoff}
    now = {r.created_month: tuple(r) for r in second.collect() if r.created_month is not None and r.created_month < cutoff}
    assert frozen == now
    after = {d: os.path.getmtime(os.path.join(path, d)) for d in before}
    old_parts = [d for d in before if d != "created_month=__HIVE_DEFAULT_PARTITION__" and dt.date.fromisoformat(d.split("=")[1]) < cutoff]
    assert old_parts and all(before[d] == after[d] for d in old_parts)
    second_rows = _without_build_time(second.collect())
    stamps = {d: os.path.getmtime(os.path.join(path, d)) for d in os.listdir(path) if d.startswith("created_month=")}
    third = incremental.refresh_stored_monthly_mart(spark, full, path)
    assert _without_build_time(third.collect()) == second_rows
    assert stamps == {d: os.path.getmtime(os.path.join(path, d)) for d in os.listdir(path) if d.startswith("created_month=")}


def _without_build_time(rows):
    return sorted((tuple(v for k, v in r.asDict().items() if k != "mart_updated_at") for r in rows),
                  key=lambda t: tuple("" if v is None else str(v) for v in t))


def test_first_build_when_target_is_empty(spark):
    enriched = sales.enriched_deals(sales.staged_deals(_raw(spark, [{"createdAt": "2026-01-10"}])))
    empty = _mart(spark, []).limit(0)
    merged, cutoff = incremental.incremental_monthly_refresh(enriched, empty)
    assert cutoff is None and merged.count() == 1
