"""The declared column checks of every model, cast failures and freshness.

There are 31 column checks: 21 not-null, 6 unique and 4 accepted-values.
Each model's not-null and accepted-values checks share one aggregation pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.conversions import to_boolean, to_decimal, to_integer, to_timestamp_utc, utc_instant
from ledgerline.operators.quality import (
    DEAL_STATUS_LABELS, OPEN_CLOSED_LABELS, FreshnessPolicy, ModelChecks, accepted_failures, combine,
    run_checks, source_freshness, unique_failures,
)
from ledgerline.plans import catalog, sales
from ledgerline.plans.history import HISTORY_CHECKS
from ledgerline.sources.tables import read_source

MODEL_CHECKS: list[ModelChecks] = [
    sales.STAGED_DEAL_CHECKS,
    catalog.STAGED_PRODUCT_CHECKS,
    sales.ENRICHED_DEAL_CHECKS,
    sales.SUMMARY_MART_CHECKS,
    sales.MONTHLY_MART_CHECKS,
    catalog.CATALOG_MART_CHECKS,
    HISTORY_CHECKS,
]

FRESHNESS_POLICIES = [
    FreshnessPolicy("raw_products", "_ingested_at", warn_after_days=7, error_after_days=30),
    FreshnessPolicy("raw_deals", "_airbyte_extracted_at", warn_after_days=30, error_after_days=None),
]
FRESHNESS_AS_OF = "2027-01-01T00:00:00Z"


def model_tests(models: dict[str, DataFrame]) -> DataFrame:
    """Run every declared check over the given models (keyed by model name)."""
    return combine(run_checks(models[c.model], c) for c in MODEL_CHECKS if c.model in models)


def build_models(raw_deals: DataFrame, raw_products: DataFrame, history: DataFrame,
                 home: str | None = None) -> dict[str, DataFrame]:
    """Every checked model, built from the raw tables (and a stored history).

    With ``home``, the two staged models are written there once and read
    back, so the dozen check passes that follow do not each re-run staging.
    """
    staged = sales.staged_deals(raw_deals)
    products = catalog.staged_products(raw_products)
    if home is not None:
        spark = raw_deals.sparkSession
        staged.write.mode("overwrite").parquet(f"{home}/staged_deals")
        products.write.mode("overwrite").parquet(f"{home}/staged_products")
        staged = spark.read.parquet(f"{home}/staged_deals")
        products = spark.read.parquet(f"{home}/staged_products")
    enriched = sales.enriched_deals(staged, sales.REPORT_DATE)
    return {
        "staged_deals": staged,
        "staged_products": products,
        "enriched_deals": enriched,
        "deal_summary_mart": sales.deal_summary_mart(enriched),
        "monthly_deal_mart": sales.monthly_deal_mart(enriched),
        "product_catalog_mart": catalog.product_catalog_mart(products),
        HISTORY_CHECKS.model: history,
    }


def unique_check_failures(staged_deals: DataFrame, enriched: DataFrame, staged_products: DataFrame) -> DataFrame:
    return combine([
        unique_failures(staged_deals, "staged_deals", "deal_id"),
        unique_failures(enriched, "enriched_deals", "deal_id"),
        unique_failures(staged_products, "staged_products", "product_id"),
    ])


def accepted_values_failures(enriched: DataFrame, summary: DataFrame) -> DataFrame:
    parts = []
    for model, df in (("enriched_deals", enriched), ("deal_summary_mart", summary)):
        parts.append(accepted_failures(df, model, "deal_status", DEAL_STATUS_LABELS))
        parts.append(accepted_failures(df, model, "open_closed_status", OPEN_CLOSED_LABELS))
    return combine(parts)


_CONVERTERS = {
    "timestamp": to_timestamp_utc,
    "decimal": to_decimal,
    "integer": to_integer,
    "boolean": to_boolean,
}

PRODUCT_TYPED_COLUMNS = [("id", "integer"), ("price", "decimal"), ("rating_rate", "decimal"),
                         ("rating_count", "integer")]


def _cast_profile(df: DataFrame, table: str, columns: list[tuple[str, str]]) -> DataFrame:
    """One pass: per column, present values and present values that fail to convert."""
    aggs = []
    for i, (column, kind) in enumerate(columns):
        c = F.col(column)
        aggs.append(F.count(c).alias(f"p{i}"))
        aggs.append(F.count(F.when(c.isNotNull() & _CONVERTERS[kind](c).isNull(), F.lit(1))).alias(f"f{i}"))
    row = df.agg(*aggs)
    stacked = F.inline(F.array(*[
        F.struct(F.lit(column).alias("column_name"), F.col(f"p{i}").alias("present"), F.col(f"f{i}").alias("failed"))
        for i, (column, _) in enumerate(columns)
    ]))
    return row.select(stacked).select(
        F.lit(table).alias("table_name"), "column_name", "present", "failed",
        F.try_divide(F.col("failed"), F.nullif(F.col("present"), F.lit(0))).cast("double").alias("failed_share"))


def cast_failure_profile(raw_deals: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Per typed raw column: present values and those that fail to convert.

    Repeated deliveries of a deal record count once; product rows count as
    stored.
    """
    deals = raw_deals.dropDuplicates(["_airbyte_raw_id"])
    deal_columns = [(raw, kind) for raw, kind in sales.TYPED_RAW_DEAL_COLUMNS]
    seen: set[str] = set()
    unique_columns = []
    for raw, kind in deal_columns:
        if raw not in seen:
            seen.add(raw)
            unique_columns.append((raw, kind))
    return combine([
        _cast_profile(deals, "raw_deals", unique_columns),
        _cast_profile(raw_products, "raw_products", PRODUCT_TYPED_COLUMNS),
    ])


def freshness_report(raw_products: DataFrame, raw_deals: DataFrame, as_of: str = FRESHNESS_AS_OF) -> DataFrame:
    frames = {"raw_products": raw_products, "raw_deals": raw_deals}
    return combine(source_freshness(frames[p.source], p, utc_instant(as_of)) for p in FRESHNESS_POLICIES)


# Jobs over a source folder -------------------------------------------------


def unique_check_failures_job(spark: SparkSession, source_dir: str) -> DataFrame:
    staged = sales.staged_deals_job(spark, source_dir)
    return unique_check_failures(staged, sales.enriched_deals(staged, sales.REPORT_DATE),
                                 catalog.staged_products_job(spark, source_dir))


def accepted_values_failures_job(spark: SparkSession, source_dir: str) -> DataFrame:
    enriched = sales.enriched_deals_job(spark, source_dir)
    return accepted_values_failures(enriched, sales.deal_summary_mart(enriched))


def cast_failure_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return cast_failure_profile(read_source(spark, source_dir, "raw_deals"),
                                read_source(spark, source_dir, "raw_products"))


def source_freshness_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return freshness_report(read_source(spark, source_dir, "raw_products"),
                            read_source(spark, source_dir, "raw_deals"))
