"""Reloads, outages, mart repair, SKU demand and reports read from the deal history."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.plans import incremental, line_items, runlog, sales


def _at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def test_outages_span_days_and_end_with_the_next_success(spark):
    # Made-up run log: (run id, table, completion time, status, error).
    runs = [("a", "t", "2026-01-01T01:00", "failed", "one"), ("b", "t", "2026-01-03T01:00", "failed", "two"),
            ("b", "t", "2026-01-03T01:00", "failed", "two"), ("c", "t", "2026-01-05T01:00", "success", None),
            ("d", "t", "2026-01-05T02:00", "failed", None), ("e", "t", "2026-01-05T02:00", "success", None),
            ("f", "t", "2026-01-05T03:00", "failed", "last"), ("g", "u", "2026-01-04T00:00", "failed", "other")]
    log = spark.createDataFrame([(i, t, _at(c), s, e) for i, t, c, s, e in runs],
                                "run_id string, target_table string, completed_at timestamp, status string, error_message string")
    found = {r.first_run_id: (r.target_table, r.failed_runs, r.last_error, r.recovered_at and r.recovered_at.isoformat()[:16])
             for r in runlog.load_outages(log).withColumn("recovered_at", F.col("recovered_at").cast("timestamp_ntz")).collect()}
    assert found == {"a": ("t", 2, "two", "2026-01-05T01:00"), "d": ("t", 1, None, "2026-01-05T02:00"),
                     "f": ("t", 1, "last", None), "g": ("u", 1, "other", None)}
    assert runlog.load_outages(log.limit(0)).count() == 0


def test_sku_demand_reads_only_objects_and_tolerates_types(spark):
    # Made-up deals with line items of every odd shape.
    rows = [("1", "Open", "Open", '[{"sku":"A","quantity":2,"price":"1.5"},{"sku":"A","quantity":"3","price":null},7,null,"x"]'),
            ("2", "Open", "Closed Won", '[{"sku":"A","quantity":1,"price":0.123456789},{"sku":{"a":1},"quantity":2.0,"price":4}]'),
            ("3", "Closed", "Closed Lost", '[{"sku":12,"quantity":1,"price":1}]'), ("4", "Open", "Open", '{"sku":"A"}'),
            ("5", "Open", "Open", "[broken"), ("6", "Open", "Open", None)]
    deals = spark.createDataFrame(rows, "deal_id string, open_closed_status string, deal_status string, line_items_json string")
    found = {r.sku: tuple(r)[1:] for r in line_items.sku_demand_mart(deals).collect()}
    small = Decimal("0.123456789")
    assert found == {"A": (2, 3, 1, 6, 3 + small, 1, small), None: (1, 1, 0, 0, 0, 0, 0), "12": (1, 1, 0, 0, 0, 0, 0)}


def _version(deal, start, end, stage, closed, won, probability, amount):
    return {"deal_id": deal, "dbt_valid_from": _at(start), "dbt_valid_to": end and _at(end), "pipeline_id": "p",
            "deal_stage_id": stage, "is_closed": closed, "is_closed_won": won, "is_closed_lost": None,
            "deal_stage_probability": Decimal(probability), "amount": Decimal(amount), "amount_in_home_currency": None,
            "closed_amount": None, "closed_amount_in_home_currency": None}


def _history(spark):
    # Made-up history: deal 1 is raised and won, deal 2 is lost and reopened, deal 3 is won from the start.
    return spark.createDataFrame([
        _version("1", "2025-12-01", "2026-01-10", "a", False, False, "0.2", 10),
        _version("1", "2026-01-10", "2026-02-10", "a", False, False, "0.4", 15),
        _version("1", "2026-02-10", None, "w", True, True, "1", 15),
        _version("2", "2026-01-05", "2026-02-05", "a", False, False, "0.3", 4),
        _version("2", "2026-02-05", "2026-03-05", "l", True, False, "0", 4),
        _version("2", "2026-03-05", None, "a", False, False, "0.3", 6),
        _version("3", "2026-01-05", None, "w", True, True, "1", 99),
    ], "deal_id string, dbt_valid_from timestamp, dbt_valid_to timestamp, pipeline_id string, deal_stage_id string, "
       "is_closed boolean, is_closed_won boolean, is_closed_lost boolean, deal_stage_probability decimal(38,9), "
       "amount decimal(38,9), amount_in_home_currency decimal(38,9), closed_amount decimal(38,9), "
       "closed_amount_in_home_currency decimal(38,9)")


def test_repair_rebuilds_drifted_months_only(spark, tables, scratch):
    enriched = sales.enriched_deals_job(spark, tables["odd"])
    mart, work = f"{scratch}/mart", iter(f"{scratch}/work{i}" for i in range(3))
    incremental.refresh_stored_monthly_mart(spark, enriched, mart)
    assert incremental.repair_monthly_mart(spark, enriched, mart, next(work)).count() == 0

    month = F.col("created_month")
    first, second = [r[0] for r in enriched.where(month.isNotNull()).select(month).distinct().orderBy(month).limit(2).collect()]
    moved = enriched.where(month.isNull() | (month != first)).withColumn(
        "effective_amount", F.when(month == second, F.col("effective_amount") + 1).otherwise(F.col("effective_amount")))
    moved = moved.unionByName(enriched.where(month == first).withColumn("created_month", F.lit(dt.date(1999, 1, 1))))
    drift = {r.created_month: r.drift for r in incremental.repair_monthly_mart(spark, moved, mart, next(work)).collect()}
    assert drift == {first: "obsolete", second: "changed", dt.date(1999, 1, 1): "missing"}
    assert incremental.repair_monthly_mart(spark, moved, mart, next(work)).count() == 0
