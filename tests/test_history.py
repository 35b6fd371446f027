"""Deal history: snapshot transitions, replay, point-in-time reads, audit."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.functions.conversions import utc_instant
from ledgerline.operators import history as scd

UTC = dt.timezone.utc


def _ts(day: str) -> F.Column:
    return utc_instant(f"{day}T00:00:00Z")


def _source(spark, rows):
    """Made-up snapshot source rows: (key, change time, amount)."""
    data = [(k, dt.datetime.fromisoformat(u).replace(tzinfo=UTC), a) for k, u, a in rows]
    return spark.createDataFrame(data, "deal_id string, snapshot_updated_at timestamp, amount int")


def _versions(df):
    return sorted((r.deal_id, r.dbt_valid_from.date().isoformat(),
                   None if r.dbt_valid_to is None else r.dbt_valid_to.date().isoformat()) for r in df.collect())


def test_timestamp_strategy_transitions(spark):
    h = scd.open_versions(_source(spark, [("A", "2026-01-01", 1), ("B", "2026-01-02", 1)]))
    h = scd.snapshot(h, _source(spark, [("A", "2026-01-15", 1), ("B", "2026-01-02", 99)]), _ts("2026-01-20"))
    assert _versions(h) == [("A", "2026-01-01", "2026-01-15"), ("A", "2026-01-15", None), ("B", "2026-01-02", None)]
    assert [r.amount for r in h.where("deal_id = 'B'").collect()] == [1]
    h = scd.snapshot(h, _source(spark, [("A", "2026-01-15", 1)]), _ts("2026-01-30"))
    assert _versions(h) == [("A", "2026-01-01", "2026-01-15"), ("A", "2026-01-15", None), ("B", "2026-01-02", "2026-01-30")]
    audit = scd.audit(h).first()
    assert (audit.total_snapshot_rows, audit.distinct_deals, audit.current_rows, audit.historical_rows) == (3, 2, 1, 2)
    again = scd.snapshot(h, _source(spark, [("A", "2026-01-15", 1)]), _ts("2026-01-30"))
    assert _versions(again) == _versions(h)
    h = scd.snapshot(h, _source(spark, [("A", "2026-01-15", 1), ("B", "2026-02-05", 2)]), _ts("2026-02-10"))
    assert ("B", "2026-02-05", None) in _versions(h)
    back = scd.snapshot(h, _source(spark, [("A", "2026-01-15", 1), ("B", "2026-01-02", 1)]), _ts("2026-02-11"))
    assert len(_versions(back)) == len(_versions(h))
    assert scd.audit(back).first().deals_with_many_current == 0


def test_reappearing_key_with_a_stored_version_is_not_inserted_twice(spark):
    h = scd.open_versions(_source(spark, [("A", "2026-01-01", 1)]))
    h = scd.snapshot(h, _source(spark, [("B", "2026-01-03", 1)]), _ts("2026-01-05"))
    assert ("A", "2026-01-01", "2026-01-05") in _versions(h)
    h = scd.snapshot(h, _source(spark, [("A", "2026-01-01", 1), ("B", "2026-01-03", 1)]), _ts("2026-01-06"))
    assert [v for v in _versions(h) if v[0] == "A"] == [("A", "2026-01-01", "2026-01-05")]


def test_version_id_is_md5_of_key_and_utc_start(spark):
    h = scd.open_versions(_source(spark, [("42", "2026-03-04T05:06:07.000089", 1)]))
    import hashlib
    assert h.first().dbt_scd_id == hashlib.md5(b"42|2026-03-04 05:06:07.000089").hexdigest()


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple("" if v is None else str(v) for v in t))
