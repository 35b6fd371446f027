"""Small operators: flattening, stamping, loads, views, summary stats, merges, layer totals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.functions.conversions import seconds_between, subtract_months
from ledgerline.operators.metrics import conditional_rate, nonzero_average, summary_stats
from ledgerline.plans.incremental import lookback_filter, merge_upsert
from ledgerline.sources.sinks import materialize_table, materialize_view, overwrite_load


def test_overwrite_load_counts_and_replaces(spark, scratch):
    target = f"{scratch}/raw"
    assert overwrite_load(spark.range(5), target) == 5
    assert overwrite_load(spark.range(3), target) == 3
    assert spark.read.parquet(target).count() == 3
    view = materialize_view(spark.range(2), "two_rows")
    assert spark.table("two_rows").count() == view.count() == 2
    assert materialize_table(spark.range(4), f"{scratch}/t").count() == 4


def test_summary_stats_and_rates(spark):
    df = spark.createDataFrame([("a", 1, "Closed Won"), ("a", 0, "Closed Lost"), ("b", 0, "Open"), (None, 5, "Open")],
                               "k string, v int, s string")
    stats = {r.k: r for r in summary_stats(df, ["k"], "v").collect()}
    assert (stats["a"]["count"], stats["a"]["min"], stats["a"]["max"], stats["a"]["sum"]) == (2, 0, 1, 1)
    assert stats[None]["average"] == 5.0
    g = {r.k: r for r in df.groupBy("k").agg(
        nonzero_average(F.col("v")).alias("avg"),
        conditional_rate(F.col("s") == "Closed Won", F.col("s").startswith("Closed")).alias("rate")).collect()}
    assert g["a"].avg == 1.0 and g["b"].avg is None
    assert g["a"].rate == 0.5 and g["b"].rate is None


def test_merge_never_deletes_and_lookback_is_inclusive(spark):
    target = spark.createDataFrame([(1, "old"), (2, "old")], "k int, v string")
    updates = spark.createDataFrame([(2, "new"), (3, "new")], "k int, v string")
    assert sorted(map(tuple, merge_upsert(target, updates, ["k"]).collect())) == [(1, "old"), (2, "new"), (3, "new")]
    months = spark.createDataFrame([(dt.date(2026, m, 1),) for m in (1, 2, 3)], "created_month date")
    cutoff = months.agg(subtract_months(F.max("created_month"), 1)).first()[0]
    assert [r[0].month for r in lookback_filter(months, cutoff).orderBy("created_month").collect()] == [2, 3]
    assert lookback_filter(months, None).count() == 3


def test_seconds_between_truncates(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc),
                                 dt.datetime(2026, 1, 1, 0, 0, 5, 999999, tzinfo=dt.timezone.utc))], "s timestamp, e timestamp")
    r = df.select(seconds_between("s", "e").alias("f"), seconds_between("e", "s").alias("b")).first()
    assert (r.f, r.b) == (5, -5)
