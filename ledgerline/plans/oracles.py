"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

Each query reads the raw tables registered as views under their own names
(``raw_deals``, ``raw_products``, ``ingestion_runs``) and returns what the
Spark job of the same name returns, with timestamps as UTC wall-clock
``TIMESTAMP``.  The SQL is written independently of the Spark plans: it
restates the conversion grammars, deduplication and measures, and the test
suite compares the two engines on every table folder.

Columns holding the build time (``mart_updated_at``) cannot be stated; the
SQL of such marts leaves that column out and the tests drop it before
comparing.
"""

from __future__ import annotations

from ledgerline.plans.sales import DEAL_COLUMNS

_WS = r"[\s\p{Z}\x{85}]"
DECIMAL_RE = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
INTEGER_RE = r"^[+-]?[0-9]+$"
DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIMESTAMP_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$"
ZONE_RE = r"(Z|[+-][0-9]{2}:[0-9]{2})$"
SCALAR_JSON = "('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT', 'UHUGEINT', 'DOUBLE', 'BOOLEAN')"
STRING_OR_NUMBER_JSON = "('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT', 'UHUGEINT', 'DOUBLE')"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def to_decimal(x: str) -> str:
    s = strip(x)
    return f"(CASE WHEN regexp_matches({s}, '{DECIMAL_RE}') THEN TRY_CAST({s} AS DECIMAL(38,9)) END)"


def to_integer(x: str) -> str:
    s = strip(x)
    return f"(CASE WHEN regexp_matches({s}, '{INTEGER_RE}') THEN TRY_CAST({s} AS BIGINT) END)"


def to_boolean(x: str) -> str:
    s = f"lower({strip(x)})"
    return f"(CASE WHEN {s} = 'true' THEN TRUE WHEN {s} = 'false' THEN FALSE END)"


def to_timestamp(x: str) -> str:
    """Text to a naive UTC timestamp."""
    s = strip(x)
    explicit = (f"(CASE WHEN regexp_matches({s}, '{DATE_RE}') THEN {s} || 'T00:00:00Z' "
                f"WHEN regexp_matches({s}, '{ZONE_RE}') THEN {s} ELSE {s} || 'Z' END)")
    return (f"(CASE WHEN regexp_matches({s}, '{TIMESTAMP_RE}') "
            f"THEN timezone('UTC', TRY_CAST({explicit} AS TIMESTAMPTZ)) END)")


def first_scalar(x: str) -> str:
    return (f"(CASE WHEN json_valid({x}) AND json_type({x}) = 'ARRAY' "
            f"AND json_type(json_extract({x}, '$[0]')) IN {SCALAR_JSON} THEN json_extract_string({x}, '$[0]') END)")


def utc(x: str) -> str:
    """A stored instant as a naive UTC timestamp."""
    return f"timezone('UTC', {x})"


def _deal_column(raw: str, kind: str) -> str:
    q = f'"{raw}"'
    if kind in ("text",):
        return f"CAST({q} AS VARCHAR)"
    if kind == "raw":
        return q
    if kind == "typed_timestamp":
        return utc(q)
    if kind == "typed_long":
        return f"CAST({q} AS BIGINT)"
    if kind == "first_scalar":
        return first_scalar(q)
    if kind == "timestamp":
        return to_timestamp(q)
    if kind == "date":
        return f"CAST({to_timestamp(q)} AS DATE)"
    if kind == "decimal":
        return to_decimal(q)
    if kind == "integer":
        return to_integer(q)
    if kind == "boolean":
        return to_boolean(q)
    raise ValueError(kind)


TYPED_DEALS = "SELECT " + ",\n       ".join(
    f"{_deal_column(raw, kind)} AS {name}" for name, raw, kind in DEAL_COLUMNS) + "\nFROM raw_deals"

STAGED_DEALS = f"""
SELECT * FROM ({TYPED_DEALS}) typed
QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY airbyte_extracted_at DESC NULLS LAST,
    updated_at DESC NULLS LAST, hs_last_modified_at DESC NULLS LAST, airbyte_raw_id ASC NULLS LAST) = 1
"""

ENRICHED_DEALS = f"""
SELECT deal_id, hs_object_id, primary_company_id, primary_company_id_from_array,
  deal_name, deal_type, pipeline_id, deal_stage_id, deal_source, company_name, company_code,
  hubspot_owner_id, hubspot_team_id, all_owner_ids, all_team_ids,
  project_code, project_name, project_type, spoc, t_client,
  created_at, updated_at, close_at, close_date,
  CAST(created_at AS DATE) AS created_date,
  CAST(updated_at AS DATE) AS updated_date,
  CAST(date_trunc('month', CAST(created_at AS DATE)) AS DATE) AS created_month,
  CAST(date_trunc('month', CAST(close_at AS DATE)) AS DATE) AS close_month,
  amount, amount_in_home_currency, closed_amount, closed_amount_in_home_currency,
  forecast_amount, projected_amount, predicted_amount, deal_stage_probability,
  is_archived, is_closed, is_closed_won, is_closed_lost, is_stalled,
  CASE WHEN is_closed_won THEN 'Closed Won' WHEN is_closed_lost THEN 'Closed Lost'
       WHEN is_closed THEN 'Closed Other' ELSE 'Open' END AS deal_status,
  CASE WHEN is_closed THEN 'Closed' ELSE 'Open' END AS open_closed_status,
  CAST(coalesce(amount, amount_in_home_currency, closed_amount, closed_amount_in_home_currency, 0)
       AS DECIMAL(38,9)) AS effective_amount,
  CAST(coalesce(amount, 0) * coalesce(deal_stage_probability, 0) AS DECIMAL(38,9)) AS weighted_pipeline_amount,
  CASE WHEN amount IS NULL THEN 'No Amount' WHEN amount < 5000 THEN 'Under 5k' WHEN amount < 20000 THEN '5k - 20k'
       WHEN amount < 50000 THEN '20k - 50k' ELSE '50k+' END AS amount_bucket,
  amount IS NOT NULL AS has_amount,
  company_name IS NOT NULL AS has_company,
  (primary_company_id IS NOT NULL OR primary_company_id_from_array IS NOT NULL) AS has_company_association,
  close_at IS NOT NULL AS has_close_date,
  days_to_close, days_to_close_raw,
  date_diff('day', CAST(created_at AS DATE), DATE '2027-01-01') AS deal_age_days,
  date_diff('day', CAST(created_at AS DATE), CAST(close_at AS DATE)) AS created_to_close_days,
  num_notes, num_contacted_notes, num_associated_contacts,
  notes_last_updated_at, notes_last_contacted_at, notes_next_activity_at,
  date_diff('day', CAST(notes_last_contacted_at AS DATE), DATE '2027-01-01') AS days_since_last_contact,
  analytics_source, analytics_source_data_1, analytics_source_data_2,
  analytics_latest_source, analytics_latest_source_data_1, analytics_latest_source_data_2,
  airbyte_extracted_at
FROM ({STAGED_DEALS}) staged
"""


def _with(body: str) -> str:
    return f"WITH staged AS ({STAGED_DEALS}), enriched AS ({ENRICHED_DEALS}) {body}"


DEAL_SUMMARY_MART = _with("""
SELECT created_month, close_month, pipeline_id, deal_stage_id, deal_status, open_closed_status, deal_source,
  analytics_source, analytics_latest_source, project_type,
  count(*) AS deal_count,
  count(*) FILTER (WHERE open_closed_status = 'Open') AS open_deal_count,
  count(*) FILTER (WHERE open_closed_status = 'Closed') AS closed_deal_count,
  count(*) FILTER (WHERE deal_status = 'Closed Won') AS won_deal_count,
  count(*) FILTER (WHERE deal_status = 'Closed Lost') AS lost_deal_count,
  count(*) FILTER (WHERE deal_status = 'Closed Other') AS closed_other_deal_count,
  count(*) FILTER (WHERE has_amount) AS deals_with_amount_count,
  count(*) FILTER (WHERE has_company) AS deals_with_company_count,
  count(*) FILTER (WHERE has_company_association) AS deals_with_company_association_count,
  count(*) FILTER (WHERE has_close_date) AS deals_with_close_date_count,
  CAST(sum(effective_amount) AS DECIMAL(38,9)) AS total_effective_amount,
  CAST(sum(weighted_pipeline_amount) AS DECIMAL(38,9)) AS total_weighted_pipeline_amount,
  avg(nullif(effective_amount, 0))::DOUBLE AS average_deal_amount,
  CAST(sum(CASE WHEN open_closed_status = 'Open' THEN effective_amount ELSE 0 END) AS DECIMAL(38,9)) AS open_pipeline_amount,
  CAST(sum(CASE WHEN open_closed_status = 'Open' THEN weighted_pipeline_amount ELSE 0 END) AS DECIMAL(38,9))
    AS weighted_open_pipeline_amount,
  CAST(sum(CASE WHEN deal_status = 'Closed Won' THEN effective_amount ELSE 0 END) AS DECIMAL(38,9)) AS won_amount,
  CAST(sum(CASE WHEN deal_status = 'Closed Lost' THEN effective_amount ELSE 0 END) AS DECIMAL(38,9)) AS lost_amount,
  avg(deal_age_days)::DOUBLE AS average_deal_age_days,
  avg(created_to_close_days)::DOUBLE AS average_created_to_close_days,
  avg(days_since_last_contact)::DOUBLE AS average_days_since_last_contact,
  (count(*) FILTER (WHERE deal_status = 'Closed Won'))::DOUBLE
    / nullif(count(*) FILTER (WHERE open_closed_status = 'Closed'), 0) AS closed_won_rate,
  (count(*) FILTER (WHERE deal_status = 'Closed Lost'))::DOUBLE
    / nullif(count(*) FILTER (WHERE open_closed_status = 'Closed'), 0) AS closed_lost_rate
FROM enriched
GROUP BY ALL
""")

MONTHLY_MEASURES = """
  count(*) AS deals_created,
  count(*) FILTER (WHERE open_closed_status = 'Open') AS open_deals,
  count(*) FILTER (WHERE open_closed_status = 'Closed') AS closed_deals,
  count(*) FILTER (WHERE deal_status = 'Closed Won') AS won_deals,
  count(*) FILTER (WHERE deal_status = 'Closed Lost') AS lost_deals,
  count(*) FILTER (WHERE deal_status = 'Closed Other') AS closed_other_deals,
  CAST(sum(effective_amount) AS DECIMAL(38,9)) AS total_pipeline_value,
  CAST(sum(weighted_pipeline_amount) AS DECIMAL(38,9)) AS weighted_pipeline_value,
  avg(nullif(effective_amount, 0))::DOUBLE AS average_deal_value,
  avg(deal_age_days)::DOUBLE AS average_deal_age_days,
  avg(days_since_last_contact)::DOUBLE AS average_days_since_last_contact,
  (count(*) FILTER (WHERE deal_status = 'Closed Won'))::DOUBLE
    / nullif(count(*) FILTER (WHERE open_closed_status = 'Closed'), 0) AS win_rate,
  (count(*) FILTER (WHERE deal_status = 'Closed Lost'))::DOUBLE
    / nullif(count(*) FILTER (WHERE open_closed_status = 'Closed'), 0) AS loss_rate
"""

MONTHLY_DEAL_MART = _with(f"SELECT created_month, {MONTHLY_MEASURES} FROM enriched GROUP BY created_month")

MONTHLY_RECONCILIATION = _with(f"""
, monthly AS (SELECT created_month, {MONTHLY_MEASURES} FROM enriched GROUP BY created_month)
SELECT e.*, m.*, (e.enriched_deals = m.mart_deals AND e.enriched_value IS NOT DISTINCT FROM m.mart_value
                  AND e.enriched_weighted IS NOT DISTINCT FROM m.mart_weighted) AS matches
FROM (SELECT count(*) AS enriched_deals, CAST(sum(effective_amount) AS DECIMAL(38,9)) AS enriched_value,
             CAST(sum(weighted_pipeline_amount) AS DECIMAL(38,9)) AS enriched_weighted FROM enriched) e,
     (SELECT CAST(sum(deals_created) AS BIGINT) AS mart_deals, CAST(sum(total_pipeline_value) AS DECIMAL(38,9)) AS mart_value,
             CAST(sum(weighted_pipeline_value) AS DECIMAL(38,9)) AS mart_weighted FROM monthly) m
""")

DEAL_COMPLETENESS_BY_MONTH = _with("""
SELECT created_month, count(*) AS deals,
  (count(*) FILTER (WHERE has_amount))::DOUBLE / count(*) AS amount_share,
  (count(*) FILTER (WHERE has_company))::DOUBLE / count(*) AS company_share,
  (count(*) FILTER (WHERE has_company_association))::DOUBLE / count(*) AS association_share,
  (count(*) FILTER (WHERE has_close_date))::DOUBLE / count(*) AS close_date_share
FROM enriched GROUP BY created_month
""")

RAW_DEAL_PROFILE = """
SELECT count(*) AS total_rows, count(DISTINCT _airbyte_raw_id) AS distinct_records, count(DISTINCT id) AS distinct_deals,
  count(*) FILTER (WHERE properties_pipeline IS NULL) AS missing_pipeline,
  count(*) FILTER (WHERE properties_dealstage IS NULL) AS missing_stage,
  count(*) FILTER (WHERE properties_amount IS NULL) AS missing_amount,
  count(*) FILTER (WHERE "createdAt" IS NULL) AS missing_created,
  timezone('UTC', max(_airbyte_extracted_at)) AS latest_extracted_at
FROM raw_deals
"""

STAGED_DEAL_QUARANTINE = f"""
WITH staged AS ({STAGED_DEALS}), flagged AS (
  SELECT deal_id, pipeline_id, deal_stage_id, airbyte_extracted_at,
    (pipeline_id IS NULL OR {strip('pipeline_id')} = '') AS p, (deal_stage_id IS NULL OR {strip('deal_stage_id')} = '') AS s
  FROM staged)
SELECT deal_id, pipeline_id, deal_stage_id, airbyte_extracted_at,
  CASE WHEN p AND s THEN 'missing_both' WHEN p THEN 'missing_pipeline' ELSE 'missing_stage' END AS reason
FROM flagged WHERE p OR s
"""

COMPANY_DEAL_ROLLUP = _with("""
SELECT coalesce(primary_company_id, primary_company_id_from_array) AS company_id, count(*) AS deals,
  count(*) FILTER (WHERE open_closed_status = 'Open') AS open_deals,
  count(*) FILTER (WHERE deal_status = 'Closed Won') AS won_deals,
  CAST(sum(CASE WHEN open_closed_status = 'Open' THEN effective_amount ELSE 0 END) AS DECIMAL(38,9)) AS open_amount,
  CAST(sum(CASE WHEN deal_status = 'Closed Won' THEN effective_amount ELSE 0 END) AS DECIMAL(38,9)) AS won_amount,
  max(created_at) AS latest_created_at
FROM enriched WHERE coalesce(primary_company_id, primary_company_id_from_array) IS NOT NULL GROUP BY 1
""")

OWNER_DEAL_ROLLUP = _with("""
SELECT hubspot_owner_id,
  count(*) FILTER (WHERE open_closed_status = 'Open') AS open_deals,
  CAST(coalesce(sum(effective_amount) FILTER (WHERE open_closed_status = 'Open'), 0) AS DECIMAL(38,9)) AS open_amount,
  CAST(coalesce(sum(weighted_pipeline_amount) FILTER (WHERE open_closed_status = 'Open'), 0) AS DECIMAL(38,9))
    AS weighted_open_amount,
  count(*) FILTER (WHERE open_closed_status = 'Closed') AS closed_deals,
  count(*) FILTER (WHERE deal_status = 'Closed Won') AS won_deals,
  CAST(coalesce(sum(effective_amount) FILTER (WHERE deal_status = 'Closed Won'), 0) AS DECIMAL(38,9)) AS won_amount,
  (count(*) FILTER (WHERE deal_status = 'Closed Won'))::DOUBLE
    / nullif(count(*) FILTER (WHERE open_closed_status = 'Closed'), 0) AS win_rate
FROM enriched GROUP BY hubspot_owner_id
""")

STAGE_AGE_SUMMARY = _with("""
SELECT pipeline_id, deal_stage_id, count(*) AS open_deals, avg(deal_age_days)::DOUBLE AS average_deal_age_days,
  max(deal_age_days) AS max_deal_age_days, CAST(sum(effective_amount) AS DECIMAL(38,9)) AS open_amount
FROM enriched WHERE open_closed_status = 'Open' GROUP BY ALL
""")

WIN_RATE_BY_SOURCE = _with("""
SELECT analytics_source, count(*) AS closed_deals, count(*) FILTER (WHERE deal_status = 'Closed Won') AS won_deals,
  (count(*) FILTER (WHERE deal_status = 'Closed Won'))::DOUBLE / count(*) AS win_rate,
  avg(effective_amount) FILTER (WHERE deal_status = 'Closed Won')::DOUBLE AS average_won_amount
FROM enriched WHERE open_closed_status = 'Closed' GROUP BY analytics_source
""")

OVERDUE_OPEN_DEALS = _with("""
SELECT deal_id, deal_name, hubspot_owner_id, close_date, date_diff('day', close_date, DATE '2027-01-01') AS days_overdue,
  effective_amount
FROM enriched
WHERE open_closed_status = 'Open' AND NOT coalesce(is_archived, FALSE) AND close_date < DATE '2027-01-01'
""")

TOP_OPEN_DEALS = _with("""
SELECT pipeline_id, CAST(deal_rank AS INTEGER) AS deal_rank, deal_id, effective_amount FROM (
  SELECT pipeline_id, deal_id, effective_amount,
    row_number() OVER (PARTITION BY pipeline_id ORDER BY effective_amount DESC, deal_id ASC) AS deal_rank
  FROM enriched WHERE open_closed_status = 'Open') ranked
WHERE deal_rank <= 10
""")

OPEN_FORECAST_BY_CLOSE_MONTH = _with("""
SELECT close_month, count(*) AS open_deals, CAST(sum(effective_amount) AS DECIMAL(38,9)) AS open_amount,
  CAST(sum(weighted_pipeline_amount) AS DECIMAL(38,9)) AS weighted_amount,
  coalesce(close_month < DATE '2027-01-01', FALSE) AS overdue
FROM enriched WHERE open_closed_status = 'Open' AND NOT coalesce(is_archived, FALSE) GROUP BY close_month
""")

MONTHLY_CLOSE_SUMMARY = _with("""
SELECT close_month, count(*) AS closed_deals,
  count(*) FILTER (WHERE deal_status = 'Closed Won') AS won_deals,
  count(*) FILTER (WHERE deal_status = 'Closed Lost') AS lost_deals,
  CAST(coalesce(sum(effective_amount) FILTER (WHERE deal_status = 'Closed Won'), 0) AS DECIMAL(38,9)) AS won_amount,
  CAST(coalesce(sum(effective_amount) FILTER (WHERE deal_status = 'Closed Lost'), 0) AS DECIMAL(38,9)) AS lost_amount,
  avg(created_to_close_days)::DOUBLE AS average_created_to_close_days
FROM enriched WHERE open_closed_status = 'Closed' GROUP BY close_month
""")

AMOUNT_BUCKET_DISTRIBUTION = _with("""
SELECT amount_bucket, deal_status, count(*) AS deals, CAST(sum(effective_amount) AS DECIMAL(38,9)) AS total_effective_amount,
  count(*)::DOUBLE / (SELECT count(*) FROM enriched) AS share_of_deals
FROM enriched GROUP BY ALL
""")

COMPANY_NAME_VARIANTS = f"""
WITH staged AS ({STAGED_DEALS}), named AS (
  SELECT primary_company_id, company_name, count(*) AS n FROM staged WHERE primary_company_id IS NOT NULL GROUP BY ALL)
SELECT primary_company_id, CAST(sum(n) AS BIGINT) AS deals, count(company_name) AS names,
  count(DISTINCT lower({strip('company_name')})) AS normalized_names,
  arg_min(company_name, (-n, company_name)) FILTER (WHERE company_name IS NOT NULL) AS most_common_name
FROM named GROUP BY primary_company_id
"""

DEAL_COMPANY_BRIDGE = f"""
WITH staged AS ({STAGED_DEALS}), listed AS (
  SELECT deal_id, primary_company_id, unnest(CASE WHEN json_valid(company_ids_json) AND json_type(company_ids_json) = 'ARRAY'
         THEN json_extract(company_ids_json, '$[*]') END) AS e FROM staged),
pairs AS (
  SELECT deal_id, json_extract_string(e, '$') AS company_id, primary_company_id FROM listed
  WHERE json_type(e) IN {STRING_OR_NUMBER_JSON}
  UNION ALL
  SELECT deal_id, primary_company_id, primary_company_id FROM staged WHERE primary_company_id IS NOT NULL)
SELECT DISTINCT deal_id, company_id, coalesce(company_id = primary_company_id, FALSE) AS is_primary FROM pairs
"""

DEAL_CONTACT_BRIDGE = f"""
WITH staged AS ({STAGED_DEALS}), listed AS (
  SELECT deal_id, unnest(CASE WHEN json_valid(contact_ids_json) AND json_type(contact_ids_json) = 'ARRAY'
         THEN json_extract(contact_ids_json, '$[*]') END) AS e FROM staged)
SELECT DISTINCT deal_id, json_extract_string(e, '$') AS contact_id FROM listed WHERE json_type(e) IN {STRING_OR_NUMBER_JSON}
"""

ACCEPTED_VALUES_FAILURES = _with("""
, summary AS (SELECT DISTINCT deal_status, open_closed_status, created_month, close_month, pipeline_id, deal_stage_id,
    deal_source, analytics_source, analytics_latest_source, project_type FROM enriched)
SELECT 'enriched_deals' AS model, 'deal_status' AS column_name, deal_status AS value, count(*) AS occurrences FROM enriched
  WHERE deal_status NOT IN ('Open', 'Closed Won', 'Closed Lost', 'Closed Other') GROUP BY ALL
UNION ALL SELECT 'enriched_deals', 'open_closed_status', open_closed_status, count(*) FROM enriched
  WHERE open_closed_status NOT IN ('Open', 'Closed') GROUP BY ALL
UNION ALL SELECT 'deal_summary_mart', 'deal_status', deal_status, count(*) FROM summary
  WHERE deal_status NOT IN ('Open', 'Closed Won', 'Closed Lost', 'Closed Other') GROUP BY ALL
UNION ALL SELECT 'deal_summary_mart', 'open_closed_status', open_closed_status, count(*) FROM summary
  WHERE open_closed_status NOT IN ('Open', 'Closed') GROUP BY ALL
""")

STAGED_PRODUCTS = f"""
SELECT * FROM (
  SELECT {to_integer('id')} AS product_id, CAST(title AS VARCHAR) AS product_title, {to_decimal('price')} AS product_price,
    CAST(description AS VARCHAR) AS product_description, lower({strip('category')}) AS product_category,
    CAST(image AS VARCHAR) AS product_image_url, {to_decimal('rating_rate')} AS rating_rate,
    {to_integer('rating_count')} AS rating_count, timezone('UTC', _ingested_at) AS ingested_at,
    CAST(_source AS VARCHAR) AS source_name
  FROM raw_products) typed
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY ingested_at DESC NULLS LAST, product_title, product_price,
  product_description, product_category, product_image_url, rating_rate, rating_count, source_name) = 1
"""

CATEGORY_MEASURES = """
  count(*) AS product_count, min(product_price) AS min_product_price, max(product_price) AS max_product_price,
  avg(product_price)::DOUBLE AS average_product_price, CAST(sum(product_price) AS DECIMAL(38,9)) AS total_catalog_value,
  avg(rating_rate)::DOUBLE AS average_rating, CAST(sum(rating_count) AS BIGINT) AS total_rating_count,
  count(*) FILTER (WHERE rating_rate >= 4) AS highly_rated_product_count,
  count(*) FILTER (WHERE product_price >= 100) AS premium_product_count
"""

PRODUCT_CATALOG_MART = (f"WITH staged AS ({STAGED_PRODUCTS}) "
                        f"SELECT product_category, {CATEGORY_MEASURES} FROM staged GROUP BY product_category")

CATALOG_LAYER_TOTALS = f"""
WITH staged AS ({STAGED_PRODUCTS}),
mart AS (SELECT product_category, {CATEGORY_MEASURES} FROM staged GROUP BY product_category)
SELECT 'staging' AS layer, count(*) AS row_count, CAST(round(sum(product_price), 2) AS DECIMAL(38,2)) AS total_value FROM staged
UNION ALL
SELECT 'mart', CAST(sum(product_count) AS BIGINT), CAST(round(sum(total_catalog_value), 2) AS DECIMAL(38,2)) FROM mart
"""

CATALOG_RECONCILIATION = f"""
WITH staged AS ({STAGED_PRODUCTS}),
mart AS (SELECT product_category, {CATEGORY_MEASURES} FROM staged GROUP BY product_category),
s AS (SELECT count(*) AS staged_rows, CAST(coalesce(round(sum(product_price), 2), 0) AS DECIMAL(38,2)) AS staged_value FROM staged),
m AS (SELECT CAST(sum(product_count) AS BIGINT) AS mart_rows,
             CAST(coalesce(round(sum(total_catalog_value), 2), 0) AS DECIMAL(38,2)) AS mart_value FROM mart)
SELECT staged_rows, mart_rows, staged_value, mart_value,
  coalesce(staged_rows = mart_rows, FALSE) AS counts_match, coalesce(staged_value = mart_value, FALSE) AS values_match,
  coalesce(staged_rows = mart_rows, FALSE) AND coalesce(staged_value = mart_value, FALSE) AS passed
FROM s, m
"""

RAW_PRODUCT_PROFILE = """
SELECT count(*) AS total_rows, count(DISTINCT id) AS distinct_products,
  count(*) FILTER (WHERE id IS NULL) AS missing_id, count(*) FILTER (WHERE title IS NULL) AS missing_title,
  count(*) FILTER (WHERE price IS NULL) AS missing_price, count(*) FILTER (WHERE category IS NULL) AS missing_category,
  timezone('UTC', max(_ingested_at)) AS latest_ingested_at
FROM raw_products
"""

TOP_CATEGORY_BY_CATALOG_VALUE = f"""
WITH staged AS ({STAGED_PRODUCTS}),
mart AS (SELECT product_category, CAST(sum(product_price) AS DECIMAL(38,9)) AS total_catalog_value FROM staged GROUP BY 1)
SELECT product_category, total_catalog_value FROM mart WHERE total_catalog_value = (SELECT max(total_catalog_value) FROM mart)
"""

PRODUCT_PRICE_RANGE = f"""
SELECT {to_integer('id')} AS product_id, count(DISTINCT _ingested_at) AS loads, count(DISTINCT {to_decimal('price')}) AS distinct_prices,
  min({to_decimal('price')}) AS min_price, max({to_decimal('price')}) AS max_price,
  timezone('UTC', min(_ingested_at)) AS first_seen, timezone('UTC', max(_ingested_at)) AS last_seen
FROM raw_products WHERE {to_integer('id')} IS NOT NULL GROUP BY 1
"""

PRODUCT_QUARANTINE = f"""
WITH staged AS ({STAGED_PRODUCTS})
SELECT *, concat_ws(',', CASE WHEN product_id IS NULL THEN 'product_id' END, CASE WHEN product_title IS NULL THEN 'product_title' END,
  CASE WHEN product_price IS NULL THEN 'product_price' END, CASE WHEN product_category IS NULL THEN 'product_category' END) AS reason
FROM staged
WHERE product_id IS NULL OR product_title IS NULL OR product_price IS NULL OR product_category IS NULL
"""

UNIQUE_CHECK_FAILURES = f"""
WITH staged AS ({STAGED_DEALS}), products AS ({STAGED_PRODUCTS})
SELECT 'staged_deals' AS model, 'deal_id' AS column_name, deal_id AS value, count(*) AS occurrences FROM staged
  WHERE deal_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL SELECT 'enriched_deals', 'deal_id', deal_id, count(*) FROM staged WHERE deal_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL SELECT 'staged_products', 'product_id', CAST(product_id AS VARCHAR), count(*) FROM products
  WHERE product_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

DEAL_SYNC_SUMMARY = """
WITH rows AS (SELECT CAST(timezone('UTC', _airbyte_extracted_at) AS DATE) AS sync_date, * FROM raw_deals),
first_seen AS (SELECT CAST(timezone('UTC', min(_airbyte_extracted_at)) AS DATE) AS sync_date, id FROM raw_deals GROUP BY id),
per_day AS (SELECT sync_date, count(*) AS rows, count(DISTINCT _airbyte_raw_id) AS records, count(DISTINCT id) AS deals,
                   max(_airbyte_generation_id) AS generation_id FROM rows GROUP BY sync_date)
SELECT p.sync_date, p.rows, p.records, p.rows - p.records AS duplicate_rows, p.deals,
  coalesce((SELECT count(*) FROM first_seen f WHERE f.sync_date = p.sync_date), 0) AS new_deals, p.generation_id
FROM per_day p
"""

_DISTINCT_RECORDS = "(SELECT DISTINCT ON (_airbyte_raw_id) * FROM raw_deals)"

OUT_OF_ORDER_EXTRACTIONS = f"""
WITH r AS (SELECT _airbyte_raw_id, id, _airbyte_extracted_at, {to_timestamp('"updatedAt"')} AS updated_at FROM {_DISTINCT_RECORDS}),
w AS (SELECT *, max(updated_at) OVER (PARTITION BY id ORDER BY _airbyte_extracted_at, _airbyte_raw_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM r)
SELECT _airbyte_raw_id AS raw_id, id AS deal_id, timezone('UTC', _airbyte_extracted_at) AS extracted_at, updated_at, prior_max
FROM w WHERE updated_at < prior_max
"""

DEAL_STAGE_CHANGE_EVENTS = f"""
WITH w AS (SELECT id, _airbyte_raw_id, _airbyte_extracted_at, properties_dealstage,
   lag(properties_dealstage) OVER (PARTITION BY id ORDER BY _airbyte_extracted_at, _airbyte_raw_id) AS from_stage,
   row_number() OVER (PARTITION BY id ORDER BY _airbyte_extracted_at, _airbyte_raw_id) AS n
  FROM {_DISTINCT_RECORDS})
SELECT id AS deal_id, _airbyte_raw_id AS raw_id, timezone('UTC', _airbyte_extracted_at) AS changed_at, from_stage,
  properties_dealstage AS to_stage
FROM w WHERE n > 1 AND from_stage IS DISTINCT FROM properties_dealstage
"""

STAGE_REACH_COUNTS = """
SELECT properties_pipeline AS pipeline_id, properties_dealstage AS deal_stage_id, count(DISTINCT id) AS deals,
  count(DISTINCT _airbyte_raw_id) AS rows
FROM raw_deals GROUP BY ALL
"""

RECENT_INGESTION_RUNS = """
SELECT run_id, source_name, target_table, rows_loaded, timezone('UTC', started_at) AS started_at,
  timezone('UTC', completed_at) AS completed_at, status, error_message,
  CAST(trunc((epoch_us(completed_at) - epoch_us(started_at)) / 1000000.0) AS BIGINT) AS duration_seconds
FROM (SELECT DISTINCT * FROM ingestion_runs) r
ORDER BY completed_at DESC, run_id ASC LIMIT 10
"""

DAILY_INGESTION_SUMMARY = """
SELECT CAST(timezone('UTC', started_at) AS DATE) AS run_date, source_name, count(*) AS runs,
  count(*) FILTER (WHERE status = 'failed') AS failed_runs,
  CAST(coalesce(sum(rows_loaded) FILTER (WHERE status = 'success'), 0) AS BIGINT) AS rows_loaded,
  avg((epoch_us(completed_at) - epoch_us(started_at)) / 1000000.0)::DOUBLE AS average_duration_seconds,
  max((epoch_us(completed_at) - epoch_us(started_at)) / 1000000.0)::DOUBLE AS max_duration_seconds
FROM (SELECT DISTINCT * FROM ingestion_runs) r GROUP BY ALL
"""

INGESTION_FAILURES_HOURLY = """
SELECT date_trunc('hour', timezone('UTC', completed_at)) AS window_start, count(*) AS runs,
  count(*) FILTER (WHERE status = 'failed') AS failed_runs, CAST(sum(rows_loaded) AS BIGINT) AS rows_loaded
FROM (SELECT DISTINCT ON (run_id) * FROM ingestion_runs) r GROUP BY 1
"""

SOURCE_FRESHNESS = """
WITH p AS (SELECT max(_ingested_at) AS m FROM raw_products), d AS (SELECT max(_airbyte_extracted_at) AS m FROM raw_deals),
a AS (SELECT 'raw_products' AS source, m, 7 AS warn_days, 30 AS error_days FROM p
      UNION ALL SELECT 'raw_deals', m, 30, NULL FROM d)
SELECT source, timezone('UTC', m) AS max_loaded_at,
  CAST(trunc((epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(m)) / 1000000.0) AS BIGINT) AS age_seconds,
  CASE WHEN m IS NULL THEN (CASE WHEN error_days IS NOT NULL THEN 'error' ELSE 'warn' END)
       WHEN error_days IS NOT NULL AND epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(m) > error_days * 86400000000 THEN 'error'
       WHEN epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(m) > warn_days * 86400000000 THEN 'warn'
       ELSE 'pass' END AS status
FROM a
"""

# Queries whose complete result the SQL states (no build-time column).
ORACLES: dict[str, str] = {
    "staged_deals": STAGED_DEALS,
    "enriched_deals": _with("SELECT * FROM enriched"),
    "monthly_reconciliation": MONTHLY_RECONCILIATION,
    "deal_completeness_by_month": DEAL_COMPLETENESS_BY_MONTH,
    "raw_deal_profile": RAW_DEAL_PROFILE,
    "staged_deal_quarantine": STAGED_DEAL_QUARANTINE,
    "company_deal_rollup": COMPANY_DEAL_ROLLUP,
    "owner_deal_rollup": OWNER_DEAL_ROLLUP,
    "stage_age_summary": STAGE_AGE_SUMMARY,
    "win_rate_by_source": WIN_RATE_BY_SOURCE,
    "overdue_open_deals": OVERDUE_OPEN_DEALS,
    "top_open_deals": TOP_OPEN_DEALS,
    "open_forecast_by_close_month": OPEN_FORECAST_BY_CLOSE_MONTH,
    "monthly_close_summary": MONTHLY_CLOSE_SUMMARY,
    "amount_bucket_distribution": AMOUNT_BUCKET_DISTRIBUTION,
    "company_name_variants": COMPANY_NAME_VARIANTS,
    "deal_company_bridge": DEAL_COMPANY_BRIDGE,
    "deal_contact_bridge": DEAL_CONTACT_BRIDGE,
    "accepted_values_failures": ACCEPTED_VALUES_FAILURES,
    "unique_check_failures": UNIQUE_CHECK_FAILURES,
    "staged_products": STAGED_PRODUCTS,
    "catalog_layer_totals": CATALOG_LAYER_TOTALS,
    "catalog_reconciliation": CATALOG_RECONCILIATION,
    "raw_product_profile": RAW_PRODUCT_PROFILE,
    "top_category_by_catalog_value": TOP_CATEGORY_BY_CATALOG_VALUE,
    "product_price_range": PRODUCT_PRICE_RANGE,
    "product_quarantine": PRODUCT_QUARANTINE,
    "deal_sync_summary": DEAL_SYNC_SUMMARY,
    "out_of_order_extractions": OUT_OF_ORDER_EXTRACTIONS,
    "deal_stage_change_events": DEAL_STAGE_CHANGE_EVENTS,
    "stage_reach_counts": STAGE_REACH_COUNTS,
    "recent_ingestion_runs": RECENT_INGESTION_RUNS,
    "daily_ingestion_summary": DAILY_INGESTION_SUMMARY,
    "ingestion_failures_hourly_stream": INGESTION_FAILURES_HOURLY,
    "source_freshness": SOURCE_FRESHNESS,
}

# Marts whose SQL states every column but the build time.
WITHOUT_BUILD_TIME: dict[str, str] = {
    "deal_summary_mart": DEAL_SUMMARY_MART,
    "monthly_deal_mart": MONTHLY_DEAL_MART,
    "sales_marts_build": MONTHLY_DEAL_MART,
    "monthly_deal_mart_stream": MONTHLY_DEAL_MART,
    "product_catalog_mart": PRODUCT_CATALOG_MART,
}


def oracle_queries() -> dict[str, str]:
    return dict(ORACLES)
