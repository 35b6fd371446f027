"""Product catalog workflow: raw product loads to a category mart.

raw products -> staged products (typed, latest row per product id)
             -> category mart -> reconciliation and layer totals.

Every function is a lazy ``DataFrame -> DataFrame`` step; the ``*_job``
functions read a source folder and are what a scheduler calls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.conversions import MONEY, normalize_label, to_decimal, to_integer
from ledgerline.operators.dedup import latest_per_key
from ledgerline.operators.metrics import average, conditional_count
from ledgerline.operators.quality import (
    ModelChecks, ObservedChecks, layer_totals,
)
from ledgerline.sources.sinks import materialize_table, read_split, write_split
from ledgerline.sources.tables import new_workspace, read_source

STAGED_PRODUCT_COLUMNS = [
    "product_id", "product_title", "product_price", "product_description", "product_category",
    "product_image_url", "rating_rate", "rating_count", "ingested_at", "source_name",
]

STAGED_PRODUCT_CHECKS = ModelChecks(
    "staged_products",
    not_null=["product_id", "product_title", "product_price", "product_category", "ingested_at"],
    unique=["product_id"],
)
CATALOG_MART_CHECKS = ModelChecks(
    "product_catalog_mart", not_null=["product_category", "product_count"], unique=["product_category"],
)

HIGHLY_RATED = 4
PREMIUM_PRICE = 100


def type_products(raw: DataFrame) -> DataFrame:
    """Rename and type the raw product columns; bad values become NULL."""
    return raw.select(
        to_integer("id").alias("product_id"),
        F.col("title").cast("string").alias("product_title"),
        to_decimal("price").alias("product_price"),
        F.col("description").cast("string").alias("product_description"),
        normalize_label("category").alias("product_category"),
        F.col("image").cast("string").alias("product_image_url"),
        to_decimal("rating_rate").alias("rating_rate"),
        to_integer("rating_count").alias("rating_count"),
        F.col("_ingested_at").cast("timestamp").alias("ingested_at"),
        F.col("_source").cast("string").alias("source_name"),
    )


def staged_products(raw: DataFrame) -> DataFrame:
    """Typed products, one row per product id: the latest loaded row.

    All unparseable ids share the NULL key and collapse into one row.  The
    trailing sort keys only make ties at the same load time deterministic.
    """
    typed = type_products(raw)
    order = [F.col("ingested_at").desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in STAGED_PRODUCT_COLUMNS if c not in ("product_id", "ingested_at")
    ]
    return latest_per_key(typed, ["product_id"], order)


def product_catalog_mart(staged: DataFrame, built_at: Column | None = None) -> DataFrame:
    """Nine price and rating measures per product category (NULL is a group)."""
    built_at = F.current_timestamp() if built_at is None else built_at
    price = F.col("product_price")
    rating = F.col("rating_rate")
    return staged.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("product_count"),
        F.min(price).alias("min_product_price"),
        F.max(price).alias("max_product_price"),
        average(price).alias("average_product_price"),
        F.sum(price).cast(MONEY).alias("total_catalog_value"),
        average(rating).alias("average_rating"),
        F.sum("rating_count").cast("long").alias("total_rating_count"),
        conditional_count(rating >= HIGHLY_RATED).alias("highly_rated_product_count"),
        conditional_count(price >= PREMIUM_PRICE).alias("premium_product_count"),
    ).withColumn("mart_updated_at", built_at)


def catalog_layer_totals(staged: DataFrame, mart: DataFrame) -> DataFrame:
    """Row counts and price totals of the staged layer and the mart."""
    return layer_totals([
        ("staging", staged, F.count(F.lit(1)), F.sum("product_price")),
        ("mart", mart, F.sum("product_count"), F.sum("total_catalog_value")),
    ])


def catalog_reconciliation(staged: DataFrame, mart: DataFrame) -> DataFrame:
    """One row comparing staged and mart counts and values.

    Values are rounded to cents with NULL read as 0; counts are compared as
    they are, so an empty mart (NULL count) never matches.
    """
    s = staged.agg(
        F.count(F.lit(1)).cast("long").alias("staged_rows"),
        F.coalesce(F.round(F.sum("product_price"), 2), F.lit(0)).cast("decimal(38,2)").alias("staged_value"),
    )
    m = mart.agg(
        F.sum("product_count").cast("long").alias("mart_rows"),
        F.coalesce(F.round(F.sum("total_catalog_value"), 2), F.lit(0)).cast("decimal(38,2)").alias("mart_value"),
    )
    counts = F.coalesce(F.col("staged_rows") == F.col("mart_rows"), F.lit(False))
    values = F.coalesce(F.col("staged_value") == F.col("mart_value"), F.lit(False))
    return s.crossJoin(m).select(
        "staged_rows", "mart_rows", "staged_value", "mart_value",
        counts.alias("counts_match"), values.alias("values_match"), (counts & values).alias("passed"),
    )


class ReconciliationError(RuntimeError):
    pass


def assert_reconciled(report: DataFrame) -> None:
    """Raise naming the first mismatch, counts before values (one-row collect)."""
    r = report.first()
    if r is None:
        raise ReconciliationError("reconciliation produced no row")
    if not r.counts_match:
        raise ReconciliationError(f"product count mismatch: staged={r.staged_rows}, mart={r.mart_rows}")
    if not r.values_match:
        raise ReconciliationError(f"catalog value mismatch: staged={r.staged_value}, mart={r.mart_value}")


def raw_product_profile(raw: DataFrame) -> DataFrame:
    """One-row profile of the raw product table as stored."""
    return raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("id").alias("distinct_products"),
        conditional_count(F.col("id").isNull()).alias("missing_id"),
        conditional_count(F.col("title").isNull()).alias("missing_title"),
        conditional_count(F.col("price").isNull()).alias("missing_price"),
        conditional_count(F.col("category").isNull()).alias("missing_category"),
        F.max("_ingested_at").cast("timestamp").alias("latest_ingested_at"),
    )


def top_category_by_catalog_value(mart: DataFrame) -> DataFrame:
    """Categories whose catalog value equals the greatest one (ties kept)."""
    best = mart.agg(F.max("total_catalog_value").alias("best"))
    return (mart.join(F.broadcast(best), F.col("total_catalog_value") == F.col("best"))
                .select("product_category", "total_catalog_value"))


def product_price_range(raw: DataFrame) -> DataFrame:
    """Per product id, how its typed price moved across all loads."""
    typed = type_products(raw).where(F.col("product_id").isNotNull())
    return typed.groupBy("product_id").agg(
        F.count_distinct("ingested_at").alias("loads"),
        F.count_distinct("product_price").alias("distinct_prices"),
        F.min("product_price").alias("min_price"),
        F.max("product_price").alias("max_price"),
        F.min("ingested_at").alias("first_seen"),
        F.max("ingested_at").alias("last_seen"),
    )


REQUIRED_PRODUCT_FIELDS = ["product_id", "product_title", "product_price", "product_category"]


def _missing_reason(fields: list[str]) -> Column:
    return F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in fields])


# Jobs over a source folder -------------------------------------------------


def staged_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return staged_products(read_source(spark, source_dir, "raw_products"))


def product_catalog_mart_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the category mart, store it, and check it.

    The check report is kept next to the stored mart; a failed check is
    reported there rather than hiding the mart, as a build tool would.
    """
    staged = staged_products_job(spark, source_dir)
    home = new_workspace(spark, "product_catalog_mart")
    checks = ObservedChecks(CATALOG_MART_CHECKS)
    stored = materialize_table(checks.watch(product_catalog_mart(staged)), f"{home}/product_catalog_mart")
    checks.report(stored).write.mode("overwrite").parquet(f"{home}/checks")
    return stored


def catalog_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    staged = staged_products_job(spark, source_dir)
    report = catalog_reconciliation(staged, product_catalog_mart(staged))
    assert_reconciled(report)
    return report


def catalog_layer_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    staged = staged_products_job(spark, source_dir)
    return catalog_layer_totals(staged, product_catalog_mart(staged))


def raw_product_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return raw_product_profile(read_source(spark, source_dir, "raw_products"))


def top_category_by_catalog_value_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_category_by_catalog_value(product_catalog_mart(staged_products_job(spark, source_dir)))


def product_price_range_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_price_range(read_source(spark, source_dir, "raw_products"))


def product_quarantine_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write accepted and quarantined staged products apart; return the quarantine."""
    staged = staged_products_job(spark, source_dir).withColumn("reason", _missing_reason(REQUIRED_PRODUCT_FIELDS))
    home = new_workspace(spark, "product_quarantine")
    _, held = write_split(staged, F.col("reason") != "", f"{home}/staged_products")
    return read_split(spark, held, staged)
