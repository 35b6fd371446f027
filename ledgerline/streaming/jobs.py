"""Structured Streaming versions of the run-log, feed and monthly-mart jobs.

Each job reads a source folder as a file stream and writes through
``foreachBatch`` into tables whose every write is keyed by the micro-batch id,
so a micro-batch that is re-executed after a failure overwrites exactly what it
wrote before.  What a job has to remember is kept in the streaming state store
or in such tables.  The
checkpoint and the tables live in one workspace folder; starting a job again
on the same workspace resumes where it stopped without losing or repeating
input.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.dedup import latest_per_key
from ledgerline.operators.metrics import MONEY
from ledgerline.plans import sales
from ledgerline.sources import feeds
from ledgerline.sources.schemas import SOURCES
from ledgerline.sources.sinks import materialize_table, read_if_exists, write_partitioned
from ledgerline.sources.tables import new_workspace, source_path

COUNT_PARTS = ["deals", "open", "closed", "won", "lost", "other", "nonzero", "aged", "contacted"]
AMOUNT_PARTS = ["effective", "weighted", "nonzero_sum"]
DAY_PARTS = ["age_sum", "contact_sum"]


def stream_source(spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw source read as a file stream with its declared schema.

    A source stored as a folder is watched as that folder; a source stored as
    one Parquet file is watched through its parent folder, filtered to the
    file's name.
    """
    path = source_path(source_dir, name)
    reader = spark.readStream.schema(SOURCES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = path.removeprefix("file:")
    if "://" not in local and os.path.isfile(local):
        return reader.option("pathGlobFilter", os.path.basename(local)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def _run(query_builder, home: str, available_now: bool = True):
    """Start a stream on the workspace checkpoint and wait for it to drain."""
    writer = query_builder.option("checkpointLocation", f"{home}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    query.awaitTermination()
    return query


class EpochLog:
    """A table written as one partition per micro-batch.

    ``write`` replaces the partition of its micro-batch, so a re-executed
    micro-batch leaves the table as if it had run once.
    """

    def __init__(self, root: str, *partition_by: str):
        self.root = root
        self.keys = list(partition_by)
        self.partition_by = self.keys + ["epoch"]

    def write(self, df: DataFrame, epoch_id: int) -> None:
        """Replace this micro-batch's partition.

        With keys, the rows of a key go to one file.  Without, adaptive
        execution sizes the files, from one for a few rows to many for a backlog.
        """
        out = df.withColumn("epoch", F.lit(epoch_id).cast("long"))
        if not self.keys:
            out = out.hint("rebalance")
        write_partitioned(out, self.root, self.partition_by, shuffle_by=self.keys)

    def read(self, spark: SparkSession) -> DataFrame | None:
        return read_if_exists(spark, self.root)


# Run log: runs and failures per hour of completion -------------------------

HOURLY_COLUMNS = ["window_start", "runs", "failed_runs", "rows_loaded"]


def ingestion_failures_hourly_stream(spark: SparkSession, runs: DataFrame, home: str) -> DataFrame:
    """Runs, failures and rows loaded per UTC hour of completion, kept current.

    Repeated log records (same run id) count once.  There is no watermark:
    a late record still updates its hour, so each hour's aggregate stays in
    the state store; the update-mode output rewrites only the hours a
    micro-batch touched, and the current table is the newest row per hour.
    """
    hourly = (runs.dropDuplicates(["run_id"])
                  .groupBy(F.window("completed_at", "1 hour").alias("w"))
                  .agg(F.count(F.lit(1)).alias("runs"),
                       F.count(F.when(F.col("status") == "failed", F.lit(1))).alias("failed_runs"),
                       F.sum("rows_loaded").cast("long").alias("rows_loaded"))
                  .select(F.col("w.start").alias("window_start"), "runs", "failed_runs", "rows_loaded"))
    log = EpochLog(f"{home}/hourly_updates")
    _run(hourly.writeStream.outputMode("update").foreachBatch(log.write), home)
    updates = log.read(spark)
    if updates is None:
        return spark.createDataFrame([], "window_start timestamp, runs bigint, failed_runs bigint, rows_loaded bigint")
    return latest_per_key(updates, ["window_start"], [F.col("epoch").desc()]).select(*HOURLY_COLUMNS)


# Feed payloads: one decision per fetch batch --------------------------------


def product_feed_stream_ingest(spark: SparkSession, payloads: DataFrame, home: str) -> DataFrame:
    """Ingest each fetch batch once from its first valid source; return the raw products.

    The stream lands payload rows in a table, one partition per micro-batch.
    When it has drained, every batch not loaded yet is decided from all rows
    that landed for it.  A batch without a valid row is logged as failed and
    stays open, so a valid row that lands later still loads it.  The run log
    is written last and tells which batches are loaded: a run that stops
    before is repeated by the next one, which overwrites the same partitions.
    """
    landed = EpochLog(f"{home}/landed_payloads")
    _run(payloads.writeStream.foreachBatch(landed.write), home)
    raw_path, run_log = f"{home}/raw_products", EpochLog(f"{home}/ingestion_runs")
    rows, logged = landed.read(spark), run_log.read(spark)
    if rows is not None:
        run = 0
        outcomes = feeds.batch_outcomes(rows.drop("epoch"))
        if logged is not None:
            run = (logged.agg(F.max("epoch")).first()[0] or 0) + 1
            batch = F.regexp_extract("run_id", r"^stream-\d+-(-?\d+)$", 1).cast("long")
            known = logged.select(batch.alias("batch_id"), F.col("status").alias("known"))
            loaded = known.where("known = 'success'").select("batch_id")
            outcomes = feeds.batch_outcomes(rows.drop("epoch").join(loaded, "batch_id", "left_anti"))
            outcomes = outcomes.join(known, (outcomes["batch_id"] == known["batch_id"]) & (outcomes["status"] == known["known"]),
                                     "left_anti")
        outcomes = materialize_table(outcomes, f"{home}/batch_outcomes/{run}")
        write_partitioned(feeds.ingested_products(outcomes), raw_path, ["batch_id"])
        if not outcomes.isEmpty():
            run_log.write(feeds.run_log_rows(outcomes, raw_path, f"stream-{run}"), run)
    stored = read_if_exists(spark, raw_path, feeds.RAW_PRODUCT_SCHEMA)
    return spark.createDataFrame([], feeds.RAW_PRODUCT_SCHEMA) if stored is None else stored.select(*feeds.RAW_PRODUCT_SCHEMA.names)


# Monthly mart: latest state per deal, additive monthly totals ---------------

def _contributions(enriched: DataFrame) -> DataFrame:
    """Per extracted row: its ordering keys and its additive share of its month."""
    def flag(c: Column) -> Column:
        return F.when(c, F.lit(1)).otherwise(F.lit(0))
    eff = F.col("effective_amount")
    return enriched.select(
        "deal_id",
        F.unix_micros("airbyte_extracted_at").alias("extracted"),
        F.unix_micros("updated_at").alias("updated"),
        F.unix_micros("hs_last_modified_at").alias("modified"),
        F.col("airbyte_raw_id").alias("raw_id"),
        F.unix_date("created_month").alias("month_day"),
        F.lit(1).alias("deals"),
        flag(sales.is_open()).alias("open"), flag(sales.is_closed()).alias("closed"),
        flag(sales.is_won()).alias("won"), flag(sales.is_lost()).alias("lost"), flag(sales.is_other()).alias("other"),
        flag(eff != 0).alias("nonzero"),
        flag(F.col("deal_age_days").isNotNull()).alias("aged"),
        flag(F.col("days_since_last_contact").isNotNull()).alias("contacted"),
        eff.cast(MONEY).alias("effective"),
        F.col("weighted_pipeline_amount").cast(MONEY).alias("weighted"),
        F.when(eff != 0, eff).otherwise(F.lit(0)).cast(MONEY).alias("nonzero_sum"),
        F.coalesce(F.col("deal_age_days"), F.lit(0)).cast("long").alias("age_sum"),
        F.coalesce(F.col("days_since_last_contact"), F.lit(0)).cast("long").alias("contact_sum"),
    )


def deal_changes(arrived: DataFrame, known: DataFrame | None, epoch_id: int) -> DataFrame:
    """What a micro-batch changes: the new share of each deal it updates (sign 1) and the old one (sign -1).

    ``known`` holds the changes of earlier micro-batches, with their ``epoch``.
    A deal's newest row there is the one that counts so far; an older or
    repeated row that arrives later changes nothing.
    """
    latest = [F.col(c).desc_nulls_last() for c in ("extracted", "updated", "modified")] + [F.col("raw_id").asc_nulls_first()]
    rows = latest_per_key(arrived, ["deal_id"], latest).withColumn("epoch", F.lit(epoch_id).cast("long"))
    if known is None:
        return rows.withColumn("sign", F.lit(1)).drop("epoch")
    earlier = known.where((F.col("epoch") < epoch_id) & (F.col("sign") > 0)).drop("sign")
    newest_first = Window.partitionBy("deal_id").orderBy(*latest, "epoch")
    place, newer = F.row_number().over(newest_first), F.lag("epoch").over(newest_first)
    sign = (F.when((F.col("place") == 1) & (F.col("epoch") == epoch_id), F.lit(1))
            .when((F.col("place") == 2) & (F.col("newer") == epoch_id), F.lit(-1)))
    return (rows.unionByName(earlier).withColumns({"place": place, "newer": newer}).withColumn("sign", sign)
            .where("sign is not null").drop("place", "newer", "epoch"))


def _signed_totals(signed: DataFrame) -> DataFrame:
    s = F.col("sign")
    aggs = [F.sum(s * F.col(p)).cast("long").alias(p) for p in COUNT_PARTS]
    # Multiplying by the sign would cost decimal places.
    aggs += [F.sum(F.when(s < 0, -F.col(a)).otherwise(F.col(a))).cast(MONEY).alias(a) for a in AMOUNT_PARTS]
    aggs += [F.sum(s * F.col(d)).cast("long").alias(d) for d in DAY_PARTS]
    return signed.groupBy(F.date_from_unix_date("month_day").alias("created_month")).agg(*aggs)


def _mart_rows(totals: DataFrame) -> DataFrame:
    def ratio(n: str, d: str) -> Column:
        return F.try_divide(F.col(n).cast("double"), F.nullif(F.col(d), F.lit(0)).cast("double"))
    return totals.select(
        "created_month",
        F.col("deals").alias("deals_created"), F.col("open").alias("open_deals"),
        F.col("closed").alias("closed_deals"), F.col("won").alias("won_deals"), F.col("lost").alias("lost_deals"),
        F.col("other").alias("closed_other_deals"),
        F.col("effective").alias("total_pipeline_value"), F.col("weighted").alias("weighted_pipeline_value"),
        F.try_divide(F.col("nonzero_sum"), F.nullif(F.col("nonzero"), F.lit(0))).cast("double").alias("average_deal_value"),
        ratio("age_sum", "aged").alias("average_deal_age_days"),
        ratio("contact_sum", "contacted").alias("average_days_since_last_contact"),
        ratio("won", "closed").alias("win_rate"), ratio("lost", "closed").alias("loss_rate"),
        F.current_timestamp().alias("mart_updated_at"),
    )


def monthly_deal_mart_stream(spark: SparkSession, raw: DataFrame, home: str, as_of=sales.REPORT_DATE) -> DataFrame:
    """Keep the monthly mart current as extractions stream in.

    Rows are typed and enriched as they arrive (every enriched column is a
    function of its row).  A log of changes keeps, per deal, the newest row's
    ordering keys and its additive share of its month; a newer row adds a
    retraction of the old share and the new share.  Each micro-batch writes
    its signed monthly totals to a log partitioned by month and batch, then
    recomputes only the months it touched from that log and overwrites
    those month partitions of the mart.
    """
    enriched = sales.enriched_deals(sales.type_deals(raw), as_of, carry=("airbyte_raw_id", "hs_last_modified_at"))
    changes, deltas = EpochLog(f"{home}/deal_changes"), EpochLog(f"{home}/monthly_deltas", "created_month")
    mart_path = f"{home}/monthly_deal_mart"

    def publish(batch: DataFrame, epoch_id: int) -> None:
        changes.write(deal_changes(batch, changes.read(spark), epoch_id), epoch_id)
        changed = changes.read(spark)
        if changed is None:
            return
        totals = _signed_totals(changed.where(F.col("epoch") == epoch_id)).persist()
        deltas.write(totals, epoch_id)
        touched = [r[0] for r in totals.select("created_month").distinct().collect()]
        totals.unpersist()
        if not touched:
            return
        log = deltas.read(spark)
        months = [m for m in touched if m is not None]
        keep = F.col("created_month").isin(months) if months else F.lit(False)
        if None in touched:
            keep = keep | F.col("created_month").isNull()
        current = log.where(keep).drop("epoch")
        summed = current.groupBy("created_month").agg(
            *[F.sum(c).alias(c) for c in COUNT_PARTS + AMOUNT_PARTS + DAY_PARTS])
        write_partitioned(_mart_rows(summed), mart_path, ["created_month"])

    _run(_contributions(enriched).writeStream.foreachBatch(publish), home)
    stored = read_if_exists(spark, mart_path)
    if stored is None:
        return sales.monthly_deal_mart(enriched.sparkSession.createDataFrame([], enriched.schema))
    return stored.where(F.col("deals_created") > 0).select(
        F.col("created_month").cast("date"), *sales.MONTHLY_MART_COLUMNS[1:])


# Jobs over a source folder -------------------------------------------------


def ingestion_failures_hourly_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    home = new_workspace(spark, "ingestion_failures_hourly_stream")
    return ingestion_failures_hourly_stream(spark, stream_source(spark, source_dir, "ingestion_runs"), home)


def product_feed_stream_ingest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    home = new_workspace(spark, "product_feed_stream_ingest")
    return product_feed_stream_ingest(spark, stream_source(spark, source_dir, "feed_payloads"), home)


def monthly_deal_mart_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    home = new_workspace(spark, "monthly_deal_mart_stream")
    return monthly_deal_mart_stream(spark, stream_source(spark, source_dir, "raw_deals"), home)
