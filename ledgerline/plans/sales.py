"""Sales workflow: raw deal extractions to enriched deals and pipeline marts.

raw deals -> staged deals (typed, latest extraction per deal)
          -> enriched deals (statuses, amounts, buckets, flags, ages)
          -> deal summary mart (ten dimensions) and monthly mart.

Staging casts before it ranks, so the shuffle on ``deal_id`` carries typed
values, and Catalyst prunes every column a consumer does not read through
the deduplication window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.conversions import (
    MONEY, day_diff, month_start, strip_ws, to_boolean, to_decimal, to_integer, to_timestamp_utc, utc_date,
)
from ledgerline.functions.json_text import first_scalar
from ledgerline.operators.dedup import latest_per_key
from ledgerline.operators.metrics import (
    average, conditional_count, conditional_rate, conditional_sum, money_product, nonzero_average,
)
from ledgerline.operators.quality import DEAL_STATUS_LABELS, OPEN_CLOSED_LABELS, ModelChecks, ObservedChecks
from ledgerline.sources.sinks import materialize_table, read_split, read_stored, write_partitioned, write_split
from ledgerline.sources.tables import new_workspace, read_source

# The reporting date of the packaged jobs: ages are measured to it, so
# reruns give the same numbers.  Library functions take ``as_of`` explicitly.
REPORT_DATE = dt.date(2027, 1, 1)

_TEXT = "text"
_TS = "timestamp"
_DEC = "decimal"
_INT = "integer"
_BOOL = "boolean"

# Staged deal columns in output order: (staged name, raw column, conversion).
DEAL_COLUMNS: list[tuple[str, str, str]] = [
    ("airbyte_raw_id", "_airbyte_raw_id", _TEXT),
    ("airbyte_extracted_at", "_airbyte_extracted_at", "typed_timestamp"),
    ("airbyte_generation_id", "_airbyte_generation_id", "typed_long"),
    ("deal_id", "id", _TEXT),
    ("hs_object_id", "properties_hs_object_id", _TEXT),
    ("contact_ids_json", "contacts", "raw"),
    ("company_ids_json", "companies", "raw"),
    ("primary_company_id_from_array", "companies", "first_scalar"),
    ("primary_company_id", "properties_hs_primary_associated_company", _TEXT),
    ("created_at", "createdAt", _TS),
    ("updated_at", "updatedAt", _TS),
    ("property_created_at", "properties_createdate", _TS),
    ("hs_created_at", "properties_hs_createdate", _TS),
    ("hs_last_modified_at", "properties_hs_lastmodifieddate", _TS),
    ("close_at", "properties_closedate", _TS),
    ("close_date", "properties_closedate", "date"),
    ("deal_name", "properties_dealname", _TEXT),
    ("deal_type", "properties_dealtype", _TEXT),
    ("pipeline_id", "properties_pipeline", _TEXT),
    ("deal_stage_id", "properties_dealstage", _TEXT),
    ("deal_source", "properties_deal_source", _TEXT),
    ("company_name", "properties_company_name", _TEXT),
    ("company_code", "properties_company_code__sync_", _TEXT),
    ("hubspot_owner_id", "properties_hubspot_owner_id", _TEXT),
    ("hubspot_team_id", "properties_hubspot_team_id", _TEXT),
    ("all_owner_ids", "properties_hs_all_owner_ids", _TEXT),
    ("all_team_ids", "properties_hs_all_team_ids", _TEXT),
    ("project_code", "properties_project_code", _TEXT),
    ("project_name", "properties_project_name", _TEXT),
    ("project_type", "properties_project_type", _TEXT),
    ("spoc", "properties_spoc", _TEXT),
    ("t_client", "properties_t_client", _TEXT),
    ("amount", "properties_amount", _DEC),
    ("amount_in_home_currency", "properties_amount_in_home_currency", _DEC),
    ("closed_amount", "properties_hs_closed_amount", _DEC),
    ("closed_amount_in_home_currency", "properties_hs_closed_amount_in_home_currency", _DEC),
    ("forecast_amount", "properties_hs_forecast_amount", _DEC),
    ("projected_amount", "properties_hs_projected_amount", _DEC),
    ("predicted_amount", "properties_hs_predicted_amount", _DEC),
    ("deal_stage_probability", "properties_hs_deal_stage_probability", _DEC),
    ("is_archived", "archived", _BOOL),
    ("is_closed", "properties_hs_is_closed", _BOOL),
    ("is_closed_won", "properties_hs_is_closed_won", _BOOL),
    ("is_closed_lost", "properties_hs_is_closed_lost", _BOOL),
    ("is_stalled", "properties_hs_is_stalled", _BOOL),
    ("days_to_close", "properties_days_to_close", _INT),
    ("days_to_close_raw", "properties_hs_days_to_close_raw", _DEC),
    ("num_notes", "properties_num_notes", _INT),
    ("num_contacted_notes", "properties_num_contacted_notes", _INT),
    ("num_associated_contacts", "properties_num_associated_contacts", _INT),
    ("notes_last_updated_at", "properties_notes_last_updated", _TS),
    ("notes_last_contacted_at", "properties_notes_last_contacted", _TS),
    ("notes_next_activity_at", "properties_notes_next_activity_date", _TS),
    ("analytics_source", "properties_hs_analytics_source", _TEXT),
    ("analytics_source_data_1", "properties_hs_analytics_source_data_1", _TEXT),
    ("analytics_source_data_2", "properties_hs_analytics_source_data_2", _TEXT),
    ("analytics_latest_source", "properties_hs_analytics_latest_source", _TEXT),
    ("analytics_latest_source_data_1", "properties_hs_analytics_latest_source_data_1", _TEXT),
    ("analytics_latest_source_data_2", "properties_hs_analytics_latest_source_data_2", _TEXT),
    ("properties_json", "properties", "raw"),
    ("line_items_json", "line_items", "raw"),
]

STAGED_DEAL_COLUMNS = [name for name, _, _ in DEAL_COLUMNS]

# Raw columns whose staging converts text to a type, with the target type.
TYPED_RAW_DEAL_COLUMNS = [(raw, kind) for _, raw, kind in DEAL_COLUMNS if kind in (_TS, _DEC, _INT, _BOOL)]


def convert(raw_column: str, kind: str, stripped: bool = False) -> Column:
    c = F.col(raw_column)
    if kind == _TEXT:
        return c.cast("string")
    if kind == "raw":
        return c
    if kind == "typed_timestamp":
        return c.cast("timestamp")
    if kind == "typed_long":
        return c.cast("long")
    if kind == "first_scalar":
        return first_scalar(c)
    if kind == _TS:
        return to_timestamp_utc(c, stripped)
    if kind == "date":
        return utc_date(to_timestamp_utc(c, stripped))
    if kind == _DEC:
        return to_decimal(c, stripped=stripped)
    if kind == _INT:
        return to_integer(c, stripped)
    if kind == _BOOL:
        return to_boolean(c, stripped)
    raise ValueError(kind)


_TYPED_KINDS = (_TS, "date", _DEC, _INT, _BOOL)


def type_deals(raw: DataFrame) -> DataFrame:
    """Rename and type the 59 raw deal columns into the 61 staged ones.

    Text that is converted to a type is stripped once in a projection of its
    own; the conversions then read the stripped value, so each string is
    trimmed once however many patterns test it.
    """
    typed_raw = {r for _, r, k in DEAL_COLUMNS if k in _TYPED_KINDS}
    stripped = raw.select(*[strip_ws(F.col(c)).alias(c) if c in typed_raw else F.col(c) for c in raw.columns])
    return stripped.select(*[convert(r, k, k in _TYPED_KINDS).alias(n) for n, r, k in DEAL_COLUMNS])


def latest_deal_order() -> list[Column]:
    """Extraction time, update time, last-modified time, all newest first."""
    return [
        F.col("airbyte_extracted_at").desc_nulls_last(),
        F.col("updated_at").desc_nulls_last(),
        F.col("hs_last_modified_at").desc_nulls_last(),
        F.col("airbyte_raw_id").asc_nulls_last(),
    ]


def staged_deals(raw: DataFrame) -> DataFrame:
    """Typed deals, one row per deal id: the latest extraction.

    Ranked by extraction time, then update time, then last-modified time,
    each descending with NULL last; the record id only settles full ties
    (which are repeated deliveries of one record).

    Typing runs in the scan stage and the ranking is the one shuffle.  The
    ``row_number() = 1`` filter plans a partial ``WindowGroupLimit`` before
    that exchange, so a deal delivered many times (even a third of all rows)
    is cut to one row per map task before it is shuffled.
    """
    return latest_per_key(type_deals(raw), ["deal_id"], latest_deal_order())


def _lit_date(as_of: dt.date | str | Column) -> Column:
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))


def _true(flag: str) -> Column:
    return F.coalesce(F.col(flag), F.lit(False))


def deal_status() -> Column:
    """First match wins: won, lost, closed, else open; NULL flags are not true."""
    return (F.when(_true("is_closed_won"), F.lit("Closed Won"))
             .when(_true("is_closed_lost"), F.lit("Closed Lost"))
             .when(_true("is_closed"), F.lit("Closed Other"))
             .otherwise(F.lit("Open")))


def open_closed_status() -> Column:
    return F.when(_true("is_closed"), F.lit("Closed")).otherwise(F.lit("Open"))


def effective_amount() -> Column:
    """First non-NULL of the four amounts, else 0."""
    return F.coalesce(F.col("amount"), F.col("amount_in_home_currency"), F.col("closed_amount"),
                      F.col("closed_amount_in_home_currency"), F.lit(0).cast(MONEY))


def weighted_pipeline_amount() -> Column:
    """Raw amount times stage probability, each defaulting to 0, exact to 9 places."""
    zero = F.lit(0).cast(MONEY)
    return money_product(F.coalesce(F.col("amount"), zero), F.coalesce(F.col("deal_stage_probability"), zero))


def amount_bucket() -> Column:
    a = F.col("amount")
    return (F.when(a.isNull(), F.lit("No Amount"))
             .when(a < 5000, F.lit("Under 5k"))
             .when(a < 20000, F.lit("5k - 20k"))
             .when(a < 50000, F.lit("20k - 50k"))
             .otherwise(F.lit("50k+")))


def enriched_deals(staged: DataFrame, as_of: dt.date | str | Column = REPORT_DATE, carry: tuple[str, ...] = ()) -> DataFrame:
    """Statuses, amounts, completeness flags, calendar keys and ages per deal.

    Carries 52 staged columns and derives 16; no row is filtered, archived
    deals included.  ``as_of`` is the date ages are measured to; ``carry``
    names extra staged columns to keep at the end.  Every column is a
    function of its own row, so this also runs on a stream.
    """
    today = _lit_date(as_of)
    created_date = utc_date("created_at")
    close_day = utc_date("close_at")
    c = F.col
    return staged.select(
        "deal_id", "hs_object_id", "primary_company_id", "primary_company_id_from_array",
        "deal_name", "deal_type", "pipeline_id", "deal_stage_id", "deal_source", "company_name",
        "company_code", "hubspot_owner_id", "hubspot_team_id", "all_owner_ids", "all_team_ids",
        "project_code", "project_name", "project_type", "spoc", "t_client",
        "created_at", "updated_at", "close_at", "close_date",
        created_date.alias("created_date"),
        utc_date("updated_at").alias("updated_date"),
        month_start(created_date).alias("created_month"),
        month_start(close_day).alias("close_month"),
        "amount", "amount_in_home_currency", "closed_amount", "closed_amount_in_home_currency",
        "forecast_amount", "projected_amount", "predicted_amount", "deal_stage_probability",
        "is_archived", "is_closed", "is_closed_won", "is_closed_lost", "is_stalled",
        deal_status().alias("deal_status"),
        open_closed_status().alias("open_closed_status"),
        effective_amount().alias("effective_amount"),
        weighted_pipeline_amount().alias("weighted_pipeline_amount"),
        amount_bucket().alias("amount_bucket"),
        c("amount").isNotNull().alias("has_amount"),
        c("company_name").isNotNull().alias("has_company"),
        (c("primary_company_id").isNotNull() | c("primary_company_id_from_array").isNotNull())
        .alias("has_company_association"),
        c("close_at").isNotNull().alias("has_close_date"),
        "days_to_close", "days_to_close_raw",
        day_diff(today, created_date).alias("deal_age_days"),
        day_diff(close_day, created_date).alias("created_to_close_days"),
        "num_notes", "num_contacted_notes", "num_associated_contacts",
        "notes_last_updated_at", "notes_last_contacted_at", "notes_next_activity_at",
        day_diff(today, utc_date("notes_last_contacted_at")).alias("days_since_last_contact"),
        "analytics_source", "analytics_source_data_1", "analytics_source_data_2",
        "analytics_latest_source", "analytics_latest_source_data_1", "analytics_latest_source_data_2",
        "airbyte_extracted_at",
        *carry,
    )


SUMMARY_DIMENSIONS = [
    "created_month", "close_month", "pipeline_id", "deal_stage_id", "deal_status",
    "open_closed_status", "deal_source", "analytics_source", "analytics_latest_source", "project_type",
]

def is_open() -> Column:
    return F.col("open_closed_status") == "Open"


def is_closed() -> Column:
    return F.col("open_closed_status") == "Closed"


def is_won() -> Column:
    return F.col("deal_status") == "Closed Won"


def is_lost() -> Column:
    return F.col("deal_status") == "Closed Lost"


def is_other() -> Column:
    return F.col("deal_status") == "Closed Other"


def deal_summary_mart(enriched: DataFrame, built_at: Column | None = None) -> DataFrame:
    """22 measures over ten reporting dimensions (NULLs form their own groups)."""
    built_at = F.current_timestamp() if built_at is None else built_at
    eff = F.col("effective_amount")
    wtd = F.col("weighted_pipeline_amount")
    return enriched.groupBy(*SUMMARY_DIMENSIONS).agg(
        F.count(F.lit(1)).alias("deal_count"),
        conditional_count(is_open()).alias("open_deal_count"),
        conditional_count(is_closed()).alias("closed_deal_count"),
        conditional_count(is_won()).alias("won_deal_count"),
        conditional_count(is_lost()).alias("lost_deal_count"),
        conditional_count(is_other()).alias("closed_other_deal_count"),
        conditional_count(F.col("has_amount")).alias("deals_with_amount_count"),
        conditional_count(F.col("has_company")).alias("deals_with_company_count"),
        conditional_count(F.col("has_company_association")).alias("deals_with_company_association_count"),
        conditional_count(F.col("has_close_date")).alias("deals_with_close_date_count"),
        F.sum(eff).cast(MONEY).alias("total_effective_amount"),
        F.sum(wtd).cast(MONEY).alias("total_weighted_pipeline_amount"),
        nonzero_average(eff).alias("average_deal_amount"),
        conditional_sum(is_open(), eff).cast(MONEY).alias("open_pipeline_amount"),
        conditional_sum(is_open(), wtd).cast(MONEY).alias("weighted_open_pipeline_amount"),
        conditional_sum(is_won(), eff).cast(MONEY).alias("won_amount"),
        conditional_sum(is_lost(), eff).cast(MONEY).alias("lost_amount"),
        average(F.col("deal_age_days")).alias("average_deal_age_days"),
        average(F.col("created_to_close_days")).alias("average_created_to_close_days"),
        average(F.col("days_since_last_contact")).alias("average_days_since_last_contact"),
        conditional_rate(is_won(), is_closed()).alias("closed_won_rate"),
        conditional_rate(is_lost(), is_closed()).alias("closed_lost_rate"),
    ).withColumn("mart_updated_at", built_at)


MONTHLY_MART_COLUMNS = [
    "created_month", "deals_created", "open_deals", "closed_deals", "won_deals", "lost_deals",
    "closed_other_deals", "total_pipeline_value", "weighted_pipeline_value", "average_deal_value",
    "average_deal_age_days", "average_days_since_last_contact", "win_rate", "loss_rate", "mart_updated_at",
]


def monthly_deal_mart(enriched: DataFrame, built_at: Column | None = None) -> DataFrame:
    """13 measures per creation month; a NULL month is its own group.

    The win rate reads ``deal_status`` and the closed count reads
    ``is_closed``; a deal won while not closed makes the rate exceed 1.
    """
    built_at = F.current_timestamp() if built_at is None else built_at
    eff = F.col("effective_amount")
    return enriched.groupBy("created_month").agg(
        F.count(F.lit(1)).alias("deals_created"),
        conditional_count(is_open()).alias("open_deals"),
        conditional_count(is_closed()).alias("closed_deals"),
        conditional_count(is_won()).alias("won_deals"),
        conditional_count(is_lost()).alias("lost_deals"),
        conditional_count(is_other()).alias("closed_other_deals"),
        F.sum(eff).cast(MONEY).alias("total_pipeline_value"),
        F.sum("weighted_pipeline_amount").cast(MONEY).alias("weighted_pipeline_value"),
        nonzero_average(eff).alias("average_deal_value"),
        average(F.col("deal_age_days")).alias("average_deal_age_days"),
        average(F.col("days_since_last_contact")).alias("average_days_since_last_contact"),
        conditional_rate(is_won(), is_closed()).alias("win_rate"),
        conditional_rate(is_lost(), is_closed()).alias("loss_rate"),
    ).withColumn("mart_updated_at", built_at)


def monthly_reconciliation(enriched: DataFrame, monthly: DataFrame) -> DataFrame:
    """One row: enriched totals against the monthly mart's, unrounded."""
    e = enriched.agg(
        F.count(F.lit(1)).cast("long").alias("enriched_deals"),
        F.sum("effective_amount").cast(MONEY).alias("enriched_value"),
        F.sum("weighted_pipeline_amount").cast(MONEY).alias("enriched_weighted"),
    )
    m = monthly.agg(
        F.sum("deals_created").cast("long").alias("mart_deals"),
        F.sum("total_pipeline_value").cast(MONEY).alias("mart_value"),
        F.sum("weighted_pipeline_value").cast(MONEY).alias("mart_weighted"),
    )
    same = (F.col("enriched_deals").eqNullSafe(F.col("mart_deals"))
            & F.col("enriched_value").eqNullSafe(F.col("mart_value"))
            & F.col("enriched_weighted").eqNullSafe(F.col("mart_weighted")))
    return e.crossJoin(m).withColumn("matches", same)


def deal_completeness_by_month(enriched: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    return enriched.groupBy("created_month").agg(
        n.alias("deals"),
        (conditional_count(F.col("has_amount")) / n).alias("amount_share"),
        (conditional_count(F.col("has_company")) / n).alias("company_share"),
        (conditional_count(F.col("has_company_association")) / n).alias("association_share"),
        (conditional_count(F.col("has_close_date")) / n).alias("close_date_share"),
    )


def raw_deal_profile(raw: DataFrame) -> DataFrame:
    """One-row profile of the raw deal table as stored."""
    return raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("_airbyte_raw_id").alias("distinct_records"),
        F.count_distinct("id").alias("distinct_deals"),
        conditional_count(F.col("properties_pipeline").isNull()).alias("missing_pipeline"),
        conditional_count(F.col("properties_dealstage").isNull()).alias("missing_stage"),
        conditional_count(F.col("properties_amount").isNull()).alias("missing_amount"),
        conditional_count(F.col("createdAt").isNull()).alias("missing_created"),
        F.max("_airbyte_extracted_at").alias("latest_extracted_at"),
    )


STAGED_DEAL_CHECKS = ModelChecks(
    "staged_deals", not_null=["deal_id", "pipeline_id", "deal_stage_id"], unique=["deal_id"])
ENRICHED_DEAL_CHECKS = ModelChecks(
    "enriched_deals", not_null=["deal_id", "deal_status"], unique=["deal_id"],
    accepted={"deal_status": DEAL_STATUS_LABELS, "open_closed_status": OPEN_CLOSED_LABELS})
SUMMARY_MART_CHECKS = ModelChecks(
    "deal_summary_mart", not_null=["pipeline_id", "deal_stage_id", "deal_status", "deal_count"],
    accepted={"deal_status": DEAL_STATUS_LABELS, "open_closed_status": OPEN_CLOSED_LABELS})
MONTHLY_MART_CHECKS = ModelChecks(
    "monthly_deal_mart", not_null=["created_month", "deals_created"], unique=["created_month"])


def _blank(c: Column) -> Column:
    return c.isNull() | (strip_ws(c) == "")


def deal_quarantine_reason() -> Column:
    p = _blank(F.col("pipeline_id"))
    s = _blank(F.col("deal_stage_id"))
    return (F.when(p & s, F.lit("missing_both"))
             .when(p, F.lit("missing_pipeline"))
             .when(s, F.lit("missing_stage")))


# Jobs over a source folder -------------------------------------------------


def staged_deals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return staged_deals(read_source(spark, source_dir, "raw_deals"))


def enriched_deals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return enriched_deals(staged_deals_job(spark, source_dir), REPORT_DATE)


def deal_summary_mart_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild and store the deal summary mart, with its checks beside it."""
    home = new_workspace(spark, "deal_summary_mart")
    checks = ObservedChecks(SUMMARY_MART_CHECKS)
    stored = materialize_table(checks.watch(deal_summary_mart(enriched_deals_job(spark, source_dir))),
                               f"{home}/deal_summary_mart")
    checks.report(stored).write.mode("overwrite").parquet(f"{home}/checks")
    return stored


def monthly_deal_mart_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full build of the monthly mart, stored partitioned by month."""
    home = new_workspace(spark, "monthly_deal_mart")
    target = f"{home}/monthly_deal_mart"
    checks = ObservedChecks(MONTHLY_MART_CHECKS)
    mart = monthly_deal_mart(enriched_deals_job(spark, source_dir))
    write_partitioned(checks.watch(mart), target, ["created_month"], ["created_month"])
    stored = read_stored(spark, target, mart.schema).select(*MONTHLY_MART_COLUMNS)
    checks.report(stored).write.mode("overwrite").parquet(f"{home}/checks")
    return stored


def monthly_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    enriched = enriched_deals_job(spark, source_dir)
    return monthly_reconciliation(enriched, monthly_deal_mart(enriched))


def deal_completeness_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return deal_completeness_by_month(enriched_deals_job(spark, source_dir))


def raw_deal_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return raw_deal_profile(read_source(spark, source_dir, "raw_deals"))


def staged_deal_quarantine_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write accepted and quarantined staged deals apart; return the quarantine."""
    staged = staged_deals_job(spark, source_dir).withColumn("reason", deal_quarantine_reason())
    home = new_workspace(spark, "staged_deal_quarantine")
    _, held = write_split(staged, F.col("reason").isNotNull(), f"{home}/staged_deals")
    return read_split(spark, held, staged).select(
        "deal_id", "pipeline_id", "deal_stage_id", "airbyte_extracted_at", "reason")
