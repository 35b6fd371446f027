"""Reports over the raw extraction log of deals.

The connector re-extracts every changed deal each day, may deliver a record
twice, and sometimes delivers rows out of order.  These reports read the raw
table as stored.  Per-deal sequences are computed with one hash
repartition on the deal id that both the copy removal and the window reuse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.conversions import month_start, to_timestamp_utc, utc_date
from ledgerline.operators.sketches import distinct_estimate
from ledgerline.sources.tables import read_source


def distinct_records_by_deal(raw: DataFrame) -> DataFrame:
    """Raw rows with repeated deliveries removed, hash-partitioned by deal id.

    Copies of a record are identical, so removing them on ``(id, record id)``
    equals removing them on the record id, and the partitioning by ``id`` then
    also serves every window over a deal's rows.
    """
    return raw.repartition("id").dropDuplicates(["id", "_airbyte_raw_id"])


def _deal_order() -> Window:
    return Window.partitionBy("id").orderBy("_airbyte_extracted_at", "_airbyte_raw_id")


def deal_sync_summary(raw: DataFrame) -> DataFrame:
    """Per sync day: rows, records, duplicates, deals touched and new deals."""
    day = utc_date("_airbyte_extracted_at")
    per_day = raw.groupBy(day.alias("sync_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("_airbyte_raw_id").alias("records"),
        F.count_distinct("id").alias("deals"),
        F.max("_airbyte_generation_id").cast("long").alias("generation_id"),
    )
    first_seen = (raw.groupBy("id").agg(F.min("_airbyte_extracted_at").alias("first"))
                     .groupBy(utc_date("first").alias("sync_date")).agg(F.count(F.lit(1)).alias("new_deals")))
    return per_day.join(first_seen, "sync_date", "left").select(
        "sync_date", "rows", "records", (F.col("rows") - F.col("records")).alias("duplicate_rows"),
        "deals", F.coalesce(F.col("new_deals"), F.lit(0)).cast("long").alias("new_deals"), "generation_id")


def out_of_order_extractions(raw: DataFrame) -> DataFrame:
    """Extractions whose update time is older than one seen earlier for the deal."""
    rows = distinct_records_by_deal(raw).select(
        "id", "_airbyte_raw_id", "_airbyte_extracted_at", to_timestamp_utc("updatedAt").alias("updated_at"))
    prior = F.max("updated_at").over(_deal_order().rowsBetween(Window.unboundedPreceding, -1))
    marked = rows.withColumn("prior_max", prior)
    return marked.where(F.col("updated_at") < F.col("prior_max")).select(
        F.col("_airbyte_raw_id").alias("raw_id"), F.col("id").alias("deal_id"),
        F.col("_airbyte_extracted_at").alias("extracted_at"), "updated_at", "prior_max")


def deal_stage_change_events(raw: DataFrame) -> DataFrame:
    """Every stage change between consecutive extractions of a deal."""
    w = _deal_order()
    rows = distinct_records_by_deal(raw).select(
        "id", "_airbyte_raw_id", "_airbyte_extracted_at", "properties_dealstage",
        F.lag("properties_dealstage").over(w).alias("from_stage"),
        F.row_number().over(w).alias("n"))
    changed = rows.where((F.col("n") > 1) & ~F.col("from_stage").eqNullSafe(F.col("properties_dealstage")))
    return changed.select(
        F.col("id").alias("deal_id"), F.col("_airbyte_raw_id").alias("raw_id"),
        F.col("_airbyte_extracted_at").alias("changed_at"), "from_stage",
        F.col("properties_dealstage").alias("to_stage"))


def stage_reach_counts(raw: DataFrame) -> DataFrame:
    """Per pipeline and stage as stored: distinct deals and distinct records."""
    return raw.groupBy(F.col("properties_pipeline").alias("pipeline_id"),
                       F.col("properties_dealstage").alias("deal_stage_id")).agg(
        F.count_distinct("id").alias("deals"),
        F.count_distinct("_airbyte_raw_id").alias("rows"))


def approx_distinct_deals_per_month(raw: DataFrame) -> DataFrame:
    """Per extraction month: an estimate of distinct deals (within 5%), and exact rows."""
    months = raw.withColumn("extract_month", month_start(utc_date("_airbyte_extracted_at")))
    return distinct_estimate(months, ["extract_month"], F.col("id"), "approx_deals")


# Jobs over a source folder -------------------------------------------------


def deal_sync_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return deal_sync_summary(read_source(spark, source_dir, "raw_deals"))


def out_of_order_extractions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return out_of_order_extractions(read_source(spark, source_dir, "raw_deals"))


def deal_stage_change_events_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return deal_stage_change_events(read_source(spark, source_dir, "raw_deals"))


def stage_reach_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_reach_counts(read_source(spark, source_dir, "raw_deals"))


def approx_distinct_deals_per_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_deals_per_month(read_source(spark, source_dir, "raw_deals"))
