"""Reports over the catalog load run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.conversions import fractional_seconds_between, seconds_between, utc_date
from ledgerline.operators.metrics import conditional_count
from ledgerline.sources.tables import read_source

RECENT_RUNS = 10


def recent_runs(log: DataFrame, n: int = RECENT_RUNS) -> DataFrame:
    """The ``n`` latest runs by completion time (ties by run id), with their duration.

    ``orderBy(...).limit(n)`` plans as a top-k (``TakeOrderedAndProject``):
    each task keeps its own ``n`` best rows, so no full sort or shuffle.
    """
    return (log.dropDuplicates()
               .orderBy(F.col("completed_at").desc(), F.col("run_id").asc())
               .limit(n)
               .withColumn("duration_seconds", seconds_between("started_at", "completed_at")))


def daily_ingestion_summary(log: DataFrame) -> DataFrame:
    """Per UTC start day and source: runs, failures, rows loaded and durations."""
    runs = log.dropDuplicates()
    seconds = fractional_seconds_between("started_at", "completed_at")
    ok = F.col("status") == "success"
    return runs.groupBy(utc_date("started_at").alias("run_date"), "source_name").agg(
        F.count(F.lit(1)).alias("runs"),
        conditional_count(F.col("status") == "failed").alias("failed_runs"),
        F.coalesce(F.sum(F.when(ok, F.col("rows_loaded"))), F.lit(0)).cast("long").alias("rows_loaded"),
        F.avg(seconds).alias("average_duration_seconds"),
        F.max(seconds).alias("max_duration_seconds"))


def load_outages(log: DataFrame) -> DataFrame:
    """Every series of consecutive failed runs of a table, from first failure to recovery.

    An outage is named by the successful run before it, so a plain
    aggregation gathers it.  That run, and the one that ends the outage, are
    looked up within the day first and then over the days' totals, so no task
    orders the whole log of a table.  ``recovered_at`` is NULL while the
    outage goes on.
    """
    place = F.struct("completed_at", "run_id")
    runs = (log.dropDuplicates(["run_id"]).withColumn("day", utc_date("completed_at")).withColumn("place", place)
            .withColumn("success", F.when(F.col("status") != "failed", F.col("place"))))
    days = runs.groupBy("target_table", "day").agg(F.min("success").alias("first"), F.max("success").alias("last"))
    by_day = Window.partitionBy("target_table").orderBy("day")
    days = days.select(
        "target_table", "day",
        F.max("last").over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier_days"),
        F.min("first").over(by_day.rowsBetween(1, Window.unboundedFollowing)).alias("later_days"))
    in_day = Window.partitionBy("target_table", "day").orderBy("place")
    failed = (runs.withColumn("before", F.max("success").over(in_day.rowsBetween(Window.unboundedPreceding, -1)))
              .withColumn("after", F.min("success").over(in_day.rowsBetween(1, Window.unboundedFollowing)))
              .where("status = 'failed'").join(days, ["target_table", "day"])
              .withColumn("before", F.coalesce("before", "earlier_days"))
              .withColumn("after", F.coalesce("after", "later_days")))
    return failed.groupBy("target_table", "before").agg(
        F.min("place")["run_id"].alias("first_run_id"),
        F.min("completed_at").alias("failed_from"),
        F.max("completed_at").alias("failed_until"),
        F.count(F.lit(1)).alias("failed_runs"),
        F.max_by("error_message", "place").alias("last_error"),
        F.min("after")["completed_at"].alias("recovered_at")).drop("before")


def load_outages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_outages(read_source(spark, source_dir, "ingestion_runs"))


def recent_ingestion_runs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return recent_runs(read_source(spark, source_dir, "ingestion_runs"))


def daily_ingestion_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_ingestion_summary(read_source(spark, source_dir, "ingestion_runs"))
