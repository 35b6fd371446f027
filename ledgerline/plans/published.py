"""Staged and enriched models published as named views for analysts.

The views are defined by SQL text over the folders of the raw tables.  Spark
resolves that text again at every read, so a view shows raw rows that arrived
after it was published, and stores none itself.  (A view made from a DataFrame
keeps the list of files it was made with.)

The text follows the columns and conversions that the DataFrame models in
``catalog`` and ``sales`` use.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.conversions import (
    DECIMAL_PATTERN, INTEGER_PATTERN, MICROS_PER_DAY, MONEY, TIMESTAMP_PATTERN, WHITE_SPACE_CODE_POINTS,
)
from ledgerline.functions.json_text import SCALAR_TYPES
from ledgerline.plans.catalog import STAGED_PRODUCT_COLUMNS
from ledgerline.plans.sales import DEAL_COLUMNS, REPORT_DATE, STAGED_DEAL_COLUMNS
from ledgerline.sources.sinks import publish_view
from ledgerline.sources.tables import source_path

#: View name -> the column that tells when its newest row was loaded.
LOADED_AT = {"staged_products": "ingested_at", "staged_deals": "airbyte_extracted_at", "enriched_deals": "airbyte_extracted_at"}

_WHITE_SPACE = "".join(f"\\u{point:04X}" for point in WHITE_SPACE_CODE_POINTS)


def _stripped(value: str) -> str:
    return f"btrim({value}, '{_WHITE_SPACE}')"


def _utc_day(instant: str) -> str:
    micros = f"unix_micros({instant})"
    return f"date_from_unix_date(CAST(({micros} - pmod({micros}, {MICROS_PER_DAY})) div {MICROS_PER_DAY} AS INT))"


def _instant(text: str) -> str:
    return f"""CASE WHEN {text} RLIKE r'{TIMESTAMP_PATTERN}' THEN try_cast(
        CASE WHEN length({text}) = 10 THEN concat({text}, 'T00:00:00Z')
             WHEN endswith({text}, 'Z') OR (length({text}) > 19 AND substring({text}, -6, 1) IN ('+', '-')) THEN {text}
             ELSE concat({text}, 'Z') END AS TIMESTAMP) END"""


def _converted(column: str, kind: str) -> str:
    """SQL of one staged deal value; ``column`` is stripped where its kind reads text."""
    return {
        "raw": column,
        "text": f"CAST({column} AS STRING)",
        "typed_timestamp": f"CAST({column} AS TIMESTAMP)",
        "typed_long": f"CAST({column} AS BIGINT)",
        "first_scalar": f"""CASE WHEN schema_of_variant(try_variant_get(try_parse_json({column}), '$[0]', 'variant'))
            RLIKE r'{SCALAR_TYPES}' THEN element_at(from_json({column}, 'array<string>'), 1) END""",
        "timestamp": _instant(column),
        "date": _utc_day(_instant(column)),
        "decimal": f"CASE WHEN {column} RLIKE r'{DECIMAL_PATTERN}' THEN try_cast({column} AS {MONEY}) END",
        "integer": f"CASE WHEN {column} RLIKE r'{INTEGER_PATTERN}' THEN try_cast({column} AS BIGINT) END",
        "boolean": f"CASE lower({column}) WHEN 'true' THEN true WHEN 'false' THEN false END",
    }[kind]


def _latest(typed: str, key: str, order: str, columns: list[str]) -> str:
    return f"""SELECT {', '.join(columns)} FROM (
        SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS recency FROM ({typed})) WHERE recency = 1"""


def _table(path: str) -> str:
    return "parquet.`" + path.replace("`", "``") + "`"


def staged_products_sql(path: str) -> str:
    """The latest row per product of the raw products stored at ``path``."""
    def typed(column: str, kind: str) -> str:
        return _converted(_stripped(column), kind)

    ties = [f"{c} ASC NULLS LAST" for c in STAGED_PRODUCT_COLUMNS if c not in ("product_id", "ingested_at")]
    return _latest(f"""
        SELECT {typed('id', 'integer')} AS product_id, CAST(title AS STRING) AS product_title,
               {typed('price', 'decimal')} AS product_price, CAST(description AS STRING) AS product_description,
               lower({_stripped('category')}) AS product_category, CAST(image AS STRING) AS product_image_url,
               {typed('rating_rate', 'decimal')} AS rating_rate, {typed('rating_count', 'integer')} AS rating_count,
               CAST(_ingested_at AS TIMESTAMP) AS ingested_at, CAST(_source AS STRING) AS source_name
        FROM {_table(path)}""", "product_id", ", ".join(["ingested_at DESC NULLS LAST", *ties]), STAGED_PRODUCT_COLUMNS)


def staged_deals_sql(path: str) -> str:
    """The latest extraction per deal of the raw deals stored at ``path``."""
    kept = ("raw", "text", "typed_timestamp", "typed_long", "first_scalar")
    read = {raw: raw if kind in kept else f"{_stripped(raw)} AS {raw}" for _, raw, kind in DEAL_COLUMNS}
    typed = ", ".join(f"{_converted(raw, kind)} AS {name}" for name, raw, kind in DEAL_COLUMNS)
    return _latest(f"SELECT {typed} FROM (SELECT {', '.join(read.values())} FROM {_table(path)})", "deal_id", """
        airbyte_extracted_at DESC NULLS LAST, updated_at DESC NULLS LAST, hs_last_modified_at DESC NULLS LAST,
        airbyte_raw_id ASC NULLS LAST""", STAGED_DEAL_COLUMNS)


# The amount is split at 10^12 because a direct product of two decimal(38,9) values keeps six decimal places only.
_WEIGHTED = f"""coalesce(
    try_cast(try_cast(CAST(worth div CAST(1000000000000 AS DECIMAL(13, 0)) AS DECIMAL(17, 0))
                      * CAST(chance * CAST(1000000000 AS DECIMAL(10, 0)) AS DECIMAL(12, 0))
                      * CAST(1000 AS DECIMAL(4, 0)) AS DECIMAL(28, 0))
             + CAST(CAST(worth % CAST(1000000000000 AS DECIMAL(13, 0)) AS DECIMAL(21, 9)) * chance AS DECIMAL(25, 9)) AS {MONEY}),
    try_cast(try_multiply(worth, coalesce(deal_stage_probability, CAST(0 AS {MONEY}))) AS {MONEY}))"""


def enriched_deals_sql(staged: str, as_of: dt.date = REPORT_DATE) -> str:
    """Statuses, amounts, flags, calendar keys and ages of the deals in the view ``staged``."""
    return f"""
    SELECT deal_id, hs_object_id, primary_company_id, primary_company_id_from_array, deal_name, deal_type, pipeline_id,
        deal_stage_id, deal_source, company_name, company_code, hubspot_owner_id, hubspot_team_id, all_owner_ids, all_team_ids,
        project_code, project_name, project_type, spoc, t_client, created_at, updated_at, close_at, close_date,
        created_date, {_utc_day('updated_at')} AS updated_date,
        CAST(trunc(created_date, 'month') AS DATE) AS created_month, CAST(trunc(close_day, 'month') AS DATE) AS close_month,
        amount, amount_in_home_currency, closed_amount, closed_amount_in_home_currency, forecast_amount, projected_amount,
        predicted_amount, deal_stage_probability, is_archived, is_closed, is_closed_won, is_closed_lost, is_stalled,
        CASE WHEN is_closed_won THEN 'Closed Won' WHEN is_closed_lost THEN 'Closed Lost'
             WHEN is_closed THEN 'Closed Other' ELSE 'Open' END AS deal_status,
        CASE WHEN is_closed THEN 'Closed' ELSE 'Open' END AS open_closed_status,
        coalesce(amount, amount_in_home_currency, closed_amount, closed_amount_in_home_currency, CAST(0 AS {MONEY}))
            AS effective_amount,
        {_WEIGHTED} AS weighted_pipeline_amount,
        CASE WHEN amount IS NULL THEN 'No Amount' WHEN amount < 5000 THEN 'Under 5k' WHEN amount < 20000 THEN '5k - 20k'
             WHEN amount < 50000 THEN '20k - 50k' ELSE '50k+' END AS amount_bucket,
        amount IS NOT NULL AS has_amount, company_name IS NOT NULL AS has_company,
        primary_company_id IS NOT NULL OR primary_company_id_from_array IS NOT NULL AS has_company_association,
        close_at IS NOT NULL AS has_close_date, days_to_close, days_to_close_raw,
        CAST(datediff(DATE'{as_of}', created_date) AS BIGINT) AS deal_age_days,
        CAST(datediff(close_day, created_date) AS BIGINT) AS created_to_close_days,
        num_notes, num_contacted_notes, num_associated_contacts,
        notes_last_updated_at, notes_last_contacted_at, notes_next_activity_at,
        CAST(datediff(DATE'{as_of}', {_utc_day('notes_last_contacted_at')}) AS BIGINT) AS days_since_last_contact,
        analytics_source, analytics_source_data_1, analytics_source_data_2,
        analytics_latest_source, analytics_latest_source_data_1, analytics_latest_source_data_2, airbyte_extracted_at
    FROM (SELECT *, {_utc_day('created_at')} AS created_date, {_utc_day('close_at')} AS close_day,
                 coalesce(amount, CAST(0 AS {MONEY})) AS worth,
                 try_cast(coalesce(deal_stage_probability, CAST(0 AS {MONEY})) AS DECIMAL(12, 9)) AS chance
          FROM {staged})"""


def publish_models(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> list[str]:
    """Publish ``staged_products``, ``staged_deals`` and ``enriched_deals``, replacing earlier views of these names."""
    publish_view(spark, "staged_products", staged_products_sql(source_path(source_dir, "raw_products")))
    publish_view(spark, "staged_deals", staged_deals_sql(source_path(source_dir, "raw_deals")))
    publish_view(spark, "enriched_deals", enriched_deals_sql("staged_deals", as_of))
    return list(LOADED_AT)


def published_model_views_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the models as views and list each with its columns, rows and newest load time, read through the view."""
    def listed(name: str) -> DataFrame:
        view = spark.table(name)
        return view.agg(F.count(F.lit(1)).alias("row_count"), F.max(LOADED_AT[name]).alias("latest_loaded_at")).select(
            F.lit(name).alias("view_name"), F.lit(len(view.columns)).cast("long").alias("column_count"),
            "row_count", "latest_loaded_at")
    return reduce(DataFrame.unionByName, [listed(name) for name in publish_models(spark, source_dir)])
