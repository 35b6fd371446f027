"""Declared schemas of the raw sources.

The raw tables are owned by their loaders; these schemas pin what the jobs
consume, so a scan never infers types and a missing column fails early.
Every business field is read as text and typed in staging.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()

# Deal record columns, in the order the connector delivers them.
RAW_DEAL_TEXT_COLUMNS = [
    "id", "properties_hs_object_id", "contacts", "companies",
    "properties_hs_primary_associated_company",
    "createdAt", "updatedAt", "properties_createdate", "properties_hs_createdate",
    "properties_hs_lastmodifieddate", "properties_closedate",
    "properties_dealname", "properties_dealtype", "properties_pipeline", "properties_dealstage",
    "properties_deal_source", "properties_company_name", "properties_company_code__sync_",
    "properties_hubspot_owner_id", "properties_hubspot_team_id", "properties_hs_all_owner_ids",
    "properties_hs_all_team_ids", "properties_project_code", "properties_project_name",
    "properties_project_type", "properties_spoc", "properties_t_client",
    "properties_amount", "properties_amount_in_home_currency", "properties_hs_closed_amount",
    "properties_hs_closed_amount_in_home_currency", "properties_hs_forecast_amount",
    "properties_hs_projected_amount", "properties_hs_predicted_amount",
    "properties_hs_deal_stage_probability",
    "archived", "properties_hs_is_closed", "properties_hs_is_closed_won",
    "properties_hs_is_closed_lost", "properties_hs_is_stalled",
    "properties_days_to_close", "properties_hs_days_to_close_raw",
    "properties_num_notes", "properties_num_contacted_notes", "properties_num_associated_contacts",
    "properties_notes_last_updated", "properties_notes_last_contacted",
    "properties_notes_next_activity_date",
    "properties_hs_analytics_source", "properties_hs_analytics_source_data_1",
    "properties_hs_analytics_source_data_2", "properties_hs_analytics_latest_source",
    "properties_hs_analytics_latest_source_data_1", "properties_hs_analytics_latest_source_data_2",
    "properties", "line_items",
]

RAW_DEALS = T.StructType(
    [
        T.StructField("_airbyte_raw_id", _S),
        T.StructField("_airbyte_extracted_at", T.TimestampType()),
        T.StructField("_airbyte_generation_id", T.LongType()),
    ]
    + [T.StructField(c, _S) for c in RAW_DEAL_TEXT_COLUMNS]
)

FEED_PAYLOADS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("source_name", _S),
    T.StructField("priority", T.IntegerType()),
    T.StructField("shape", _S),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", _S),
    T.StructField("fetched_at", T.TimestampType()),
])

RAW_PRODUCT_TEXT_COLUMNS = ["id", "title", "price", "description", "category", "image",
                            "rating_rate", "rating_count"]

RAW_PRODUCTS = T.StructType(
    [T.StructField(c, _S) for c in RAW_PRODUCT_TEXT_COLUMNS]
    + [T.StructField("_ingested_at", T.TimestampType()), T.StructField("_source", _S)]
)

INGESTION_RUNS = T.StructType([
    T.StructField("run_id", _S),
    T.StructField("source_name", _S),
    T.StructField("target_table", _S),
    T.StructField("rows_loaded", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("completed_at", T.TimestampType()),
    T.StructField("status", _S),
    T.StructField("error_message", _S),
])

SOURCES = {
    "raw_deals": RAW_DEALS,
    "feed_payloads": FEED_PAYLOADS,
    "raw_products": RAW_PRODUCTS,
    "ingestion_runs": INGESTION_RUNS,
}
