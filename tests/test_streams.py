"""Streaming jobs end where the batch jobs end, however the input is split."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ledgerline.plans import runlog, sales
from ledgerline.streaming import jobs


def _split(src_folder: str, name: str, dest: str, parts: list[list[int]]) -> str:
    """Copy a table into several files, one per list of row positions, oldest first."""
    table = pq.read_table(os.path.join(src_folder, f"{name}.parquet"))
    folder = os.path.join(dest, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(parts):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(table.take(pa.array(rows, type=pa.int64())), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    return dest


def _rows(df, drop=()):
    keep = [c for c in df.columns if c not in drop]
    return sorted((tuple(r) for r in df.select(*keep).collect()),
                  key=lambda t: tuple("" if v is None else str(v) for v in t))


def _close(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                assert u is not None and v is not None and abs(u - v) <= 1e-9 * max(1.0, abs(v)), (x, y)
            else:
                assert u == v, (x, y)


def test_monthly_mart_stream_retracts_and_resumes(spark, tables, scratch):
    folder = tables["odd"]
    n = pq.read_metadata(os.path.join(folder, "raw_deals.parquet")).num_rows
    order = sorted(range(n), key=lambda i: (i * 7919) % n)
    chunks = [order[i::5] for i in range(5)]
    src = _split(folder, "raw_deals", f"{scratch}/src", chunks[:3])
    home = f"{scratch}/home"
    jobs.monthly_deal_mart_stream(spark, jobs.stream_source(spark, src, "raw_deals", 1), home)
    _split(folder, "raw_deals", f"{scratch}/src", chunks)
    streamed = jobs.monthly_deal_mart_stream(spark, jobs.stream_source(spark, src, "raw_deals", 1), home)
    batch = sales.monthly_deal_mart(sales.enriched_deals_job(spark, folder))
    _close(_rows(streamed, ("mart_updated_at",)), _rows(batch, ("mart_updated_at",)))


def test_a_deal_changes_only_by_a_newer_row(spark):
    # Made-up deals; each micro-batch brings rows of (deal, extraction time, record id).
    def step(rows, known, epoch):
        arrived = spark.createDataFrame([(*r, None, None) for r in rows],
                                        "deal_id string, extracted long, raw_id string, updated long, modified long")
        changes = jobs.deal_changes(arrived, known, epoch).withColumn("epoch", F.lit(epoch).cast("long"))
        return changes, sorted((r.deal_id, r.raw_id, r.sign) for r in changes.collect())

    first, found = step([("a", 1, "r1"), ("a", 3, "r3"), ("b", 5, "r5")], None, 0)
    assert found == [("a", "r3", 1), ("b", "r5", 1)]
    second, found = step([("a", 2, "r2"), ("a", 3, "r3"), ("b", 6, "r6"), ("b", 7, "r7"), ("c", 1, "r8")], first, 1)
    assert found == [("b", "r5", -1), ("b", "r7", 1), ("c", "r8", 1)]
    assert step([("b", 8, "r9"), ("c", 1, "r8")], first.unionByName(second), 2)[1] == [("b", "r7", -1), ("b", "r9", 1)]
    assert step([("b", 6, "r6")], first.unionByName(second), 1)[1] == [("b", "r5", -1), ("b", "r6", 1)]


def test_feed_stream_loads_each_batch_once_from_any_source(spark, scratch):
    # Made-up payloads: batch 1 has only a second source; batch 2 fails twice until a third source lands.
    good = '[{"id": 1, "title": "lamp", "price": 2.5, "description": "d", "category": "c", "image": "i", "rating": {"rate": 4, "count": 2}}]'
    first = [(1, "b", 2, "list", 200, good), (2, "a", 1, "list", 500, None), (2, "b", 2, "list", 200, "{}")]
    later = [(1, "a", 1, "list", 200, good), (2, "c", 3, "list", 200, good)]
    os.makedirs(f"{scratch}/src/feed_payloads.parquet")

    def land(part, rows):
        stamped = [(*r, dt.datetime(2026, 1, 1 + part)) for r in rows]
        frame = spark.createDataFrame(stamped, "batch_id long, source_name string, priority int, shape string, "
                                               "http_status int, body string, fetched_at timestamp")
        pq.write_table(frame.toArrow(), f"{scratch}/src/feed_payloads.parquet/part-{part}.parquet")
        stream = jobs.stream_source(spark, f"{scratch}/src", "feed_payloads", 1)
        return sorted((r.batch_id, r._source) for r in jobs.product_feed_stream_ingest(spark, stream, f"{scratch}/home").collect())

    assert land(0, first) == [(1, "b")]
    assert land(1, later) == [(1, "b"), (2, "c")]
    assert land(2, []) == [(1, "b"), (2, "c")]
    log = spark.read.parquet(f"{scratch}/home/ingestion_runs").collect()
    assert sorted((r.run_id.rsplit("-", 1)[1], r.status) for r in log) == [("1", "success"), ("2", "failed"), ("2", "success")]


def test_hourly_run_stream_counts_late_and_repeated_rows(spark, tables, scratch):
    folder = tables["odd"]
    n = pq.read_metadata(os.path.join(folder, "ingestion_runs.parquet")).num_rows
    late_first = list(range(n))[::-1]
    src = _split(folder, "ingestion_runs", f"{scratch}/src", [late_first[: n // 2], late_first[n // 2:], list(range(0, n, 3))])
    streamed = jobs.ingestion_failures_hourly_stream(spark, jobs.stream_source(spark, src, "ingestion_runs", 1),
                                                     f"{scratch}/home")
    from ledgerline.sources.schemas import INGESTION_RUNS
    runs = spark.read.schema(INGESTION_RUNS).parquet(os.path.join(folder, "ingestion_runs.parquet")).dropDuplicates(["run_id"])
    expected = runs.groupBy(F.date_trunc("hour", "completed_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("runs"), F.count(F.when(F.col("status") == "failed", 1)).alias("failed_runs"),
        F.sum("rows_loaded").alias("rows_loaded"))
    assert _rows(streamed) == _rows(expected)
    assert runlog.recent_runs(runs).count() == min(10, runs.count())
