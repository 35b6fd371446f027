"""Pipeline reports over enriched deals: rollups, forecasts, rankings.

All of them are single ``groupBy``/window plans over the enriched deals.
Grouping keys such as a dominant company or a pipeline can hold a large
share of all rows; their partial aggregation (or partial top-k for the
rankings) runs before the shuffle, so a hot key costs one row per map task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.conversions import MONEY, normalize_label
from ledgerline.functions.json_text import scalar_elements
from ledgerline.operators.metrics import average, conditional_count, conditional_sum
from ledgerline.operators.sketches import distinct_estimate
from ledgerline.plans.sales import REPORT_DATE, enriched_deals_job, is_closed, is_lost, is_open, is_won, staged_deals_job

# Rank accuracy of the quantile sketch: error at most size / accuracy.
QUANTILE_ACCURACY = 10_000
TOP_OPEN_DEALS = 10


def _report_day(as_of: dt.date | Column) -> Column:
    return as_of if isinstance(as_of, Column) else F.lit(as_of)


def _not_archived() -> Column:
    return ~F.coalesce(F.col("is_archived"), F.lit(False))


def company_deal_rollup(enriched: DataFrame) -> DataFrame:
    """Per company (primary, else the first associated): deals, open/won counts and values."""
    company = F.coalesce(F.col("primary_company_id"), F.col("primary_company_id_from_array"))
    eff = F.col("effective_amount")
    return (enriched.withColumn("company_id", company).where(F.col("company_id").isNotNull())
            .groupBy("company_id").agg(
                F.count(F.lit(1)).alias("deals"),
                conditional_count(is_open()).alias("open_deals"),
                conditional_count(is_won()).alias("won_deals"),
                conditional_sum(is_open(), eff).cast(MONEY).alias("open_amount"),
                conditional_sum(is_won(), eff).cast(MONEY).alias("won_amount"),
                F.max("created_at").alias("latest_created_at")))


def owner_deal_rollup(enriched: DataFrame) -> DataFrame:
    """Per owner: open pipeline and weighted value, closed and won deals, win rate."""
    eff = F.col("effective_amount")
    closed = conditional_count(is_closed())
    won = conditional_count(is_won())
    return enriched.groupBy("hubspot_owner_id").agg(
        conditional_count(is_open()).alias("open_deals"),
        conditional_sum(is_open(), eff).cast(MONEY).alias("open_amount"),
        conditional_sum(is_open(), F.col("weighted_pipeline_amount")).cast(MONEY).alias("weighted_open_amount"),
        closed.alias("closed_deals"),
        won.alias("won_deals"),
        conditional_sum(is_won(), eff).cast(MONEY).alias("won_amount"),
        F.try_divide(won, F.nullif(closed, F.lit(0))).cast("double").alias("win_rate"))


def stage_age_summary(enriched: DataFrame) -> DataFrame:
    """Per pipeline and stage: open deals, their ages and value."""
    return enriched.where(is_open()).groupBy("pipeline_id", "deal_stage_id").agg(
        F.count(F.lit(1)).alias("open_deals"),
        average(F.col("deal_age_days")).alias("average_deal_age_days"),
        F.max("deal_age_days").cast("long").alias("max_deal_age_days"),
        F.sum("effective_amount").cast(MONEY).alias("open_amount"))


def win_rate_by_source(enriched: DataFrame) -> DataFrame:
    """Closed deals per original analytics source: wins, win rate, average won value."""
    closed = F.count(F.lit(1))
    won = conditional_count(is_won())
    return enriched.where(is_closed()).groupBy("analytics_source").agg(
        closed.alias("closed_deals"),
        won.alias("won_deals"),
        (won / closed).cast("double").alias("win_rate"),
        F.avg(F.when(is_won(), F.col("effective_amount"))).cast("double").alias("average_won_amount"))


def overdue_open_deals(enriched: DataFrame, as_of: dt.date | Column = REPORT_DATE) -> DataFrame:
    """Open, unarchived deals whose close date is before the report day."""
    today = _report_day(as_of)
    return enriched.where(is_open() & _not_archived() & (F.col("close_date") < today)).select(
        "deal_id", "deal_name", "hubspot_owner_id", "close_date",
        F.datediff(today, F.col("close_date")).cast("long").alias("days_overdue"),
        "effective_amount")


def top_open_deals(enriched: DataFrame, n: int = TOP_OPEN_DEALS) -> DataFrame:
    """The ``n`` largest open deals per pipeline, by effective amount then deal id."""
    w = Window.partitionBy("pipeline_id").orderBy(F.col("effective_amount").desc(), F.col("deal_id").asc())
    ranked = enriched.where(is_open()).withColumn("deal_rank", F.row_number().over(w))
    return ranked.where(F.col("deal_rank") <= n).select("pipeline_id", "deal_rank", "deal_id", "effective_amount")


def open_forecast_by_close_month(enriched: DataFrame, as_of: dt.date | Column = REPORT_DATE) -> DataFrame:
    """Open, unarchived deals per expected close month, flagged when overdue."""
    today = _report_day(as_of)
    return (enriched.where(is_open() & _not_archived()).groupBy("close_month").agg(
        F.count(F.lit(1)).alias("open_deals"),
        F.sum("effective_amount").cast(MONEY).alias("open_amount"),
        F.sum("weighted_pipeline_amount").cast(MONEY).alias("weighted_amount"))
        .withColumn("overdue", F.coalesce(F.col("close_month") < today, F.lit(False))))


def monthly_close_summary(enriched: DataFrame) -> DataFrame:
    """Closed deals per close month: won and lost counts and values, days to close."""
    eff = F.col("effective_amount")
    return enriched.where(is_closed()).groupBy("close_month").agg(
        F.count(F.lit(1)).alias("closed_deals"),
        conditional_count(is_won()).alias("won_deals"),
        conditional_count(is_lost()).alias("lost_deals"),
        conditional_sum(is_won(), eff).cast(MONEY).alias("won_amount"),
        conditional_sum(is_lost(), eff).cast(MONEY).alias("lost_amount"),
        average(F.col("created_to_close_days")).alias("average_created_to_close_days"))


def amount_bucket_distribution(enriched: DataFrame) -> DataFrame:
    """Deals and effective amounts per amount bucket and status, with each pair's share."""
    counts = enriched.groupBy("amount_bucket", "deal_status").agg(
        F.count(F.lit(1)).alias("deals"),
        F.sum("effective_amount").cast(MONEY).alias("total_effective_amount"))
    total = enriched.agg(F.count(F.lit(1)).alias("all_deals"))
    return (counts.crossJoin(F.broadcast(total))
            .withColumn("share_of_deals", (F.col("deals") / F.col("all_deals")).cast("double"))
            .drop("all_deals"))


def deal_amount_quantiles(enriched: DataFrame) -> DataFrame:
    """Per pipeline: sketch median, 90th and 99th percentile of positive effective amounts."""
    positive = enriched.where(F.col("effective_amount") > 0)
    q = F.percentile_approx(F.col("effective_amount").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return positive.groupBy("pipeline_id").agg(F.count(F.lit(1)).alias("deals"), q.alias("q")).select(
        "pipeline_id", "deals", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_companies_per_owner(staged: DataFrame) -> DataFrame:
    """Per owner: an estimate of distinct primary companies (within 5%), and exact deal rows."""
    est = distinct_estimate(staged, ["hubspot_owner_id"], F.col("primary_company_id"), "approx_companies")
    return est.withColumnRenamed("rows", "deals")


def company_name_variants(staged: DataFrame) -> DataFrame:
    """Per primary company id: deals, name spellings, normalized spellings, the usual name.

    Names are first counted per ``(company, name)``, which collapses a hot
    company's rows map-side; the most common name is then the minimum of
    ``(-count, name)``, so ties go to the smallest name by code point.
    """
    per_name = (staged.where(F.col("primary_company_id").isNotNull())
                .groupBy("primary_company_id", "company_name").agg(F.count(F.lit(1)).alias("n")))
    named = F.col("company_name").isNotNull()
    return per_name.groupBy("primary_company_id").agg(
        F.sum("n").cast("long").alias("deals"),
        F.count("company_name").alias("names"),
        F.count_distinct(normalize_label("company_name")).alias("normalized_names"),
        F.min(F.when(named, F.struct((-F.col("n")).alias("k"), F.col("company_name").alias("name"))))["name"]
        .alias("most_common_name"))


def deal_company_bridge(staged: DataFrame) -> DataFrame:
    """Deal to company pairs from the association array and the primary company."""
    primary = F.col("primary_company_id")
    listed = F.coalesce(scalar_elements("company_ids_json"), F.array().cast("array<string>"))
    ids = F.array_distinct(F.concat(listed, F.when(primary.isNotNull(), F.array(primary))
                                    .otherwise(F.array().cast("array<string>"))))
    pairs = staged.select("deal_id", "primary_company_id", F.explode(ids).alias("company_id"))
    return pairs.select("deal_id", "company_id",
                        F.coalesce(F.col("company_id") == primary, F.lit(False)).alias("is_primary"))


def deal_contact_bridge(staged: DataFrame) -> DataFrame:
    """Deal to contact pairs from the contact association array."""
    ids = F.array_distinct(scalar_elements("contact_ids_json"))
    return staged.select("deal_id", F.explode(ids).alias("contact_id"))


# Jobs over a source folder -------------------------------------------------


def company_deal_rollup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return company_deal_rollup(enriched_deals_job(spark, source_dir))


def owner_deal_rollup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return owner_deal_rollup(enriched_deals_job(spark, source_dir))


def stage_age_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_age_summary(enriched_deals_job(spark, source_dir))


def win_rate_by_source_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return win_rate_by_source(enriched_deals_job(spark, source_dir))


def overdue_open_deals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return overdue_open_deals(enriched_deals_job(spark, source_dir))


def top_open_deals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_open_deals(enriched_deals_job(spark, source_dir))


def open_forecast_by_close_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return open_forecast_by_close_month(enriched_deals_job(spark, source_dir))


def monthly_close_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_close_summary(enriched_deals_job(spark, source_dir))


def amount_bucket_distribution_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return amount_bucket_distribution(enriched_deals_job(spark, source_dir))


def deal_amount_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return deal_amount_quantiles(enriched_deals_job(spark, source_dir))


def approx_companies_per_owner_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_companies_per_owner(staged_deals_job(spark, source_dir))


def company_name_variants_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return company_name_variants(staged_deals_job(spark, source_dir))


def deal_company_bridge_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return deal_company_bridge(staged_deals_job(spark, source_dir))


def deal_contact_bridge_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return deal_contact_bridge(staged_deals_job(spark, source_dir))
