"""Learned forecasts over enriched deals, with Spark MLlib.

* ``deal_win_model``: a logistic regression trained on closed deals (won or
  not) scores every open deal with its chance to be won.
* ``days_to_close_model``: a random-forest regression of the days that were
  still to go predicts the close date of open deals, never before the report date.

A closed deal is described as it was when last extracted while still open, so
nothing that is only known at closing (its final stage, probability or amount)
can enter a model.  Training and scoring are distributed MLlib stages; text
fields are hashed into a fixed number of columns, and only fitted
coefficients reach the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.dedup import latest_per_key
from ledgerline.plans.sales import REPORT_DATE, enriched_deals, enriched_deals_job, is_closed, is_open, is_won, type_deals
from ledgerline.sources.tables import new_workspace, read_source

CATEGORICAL = ["pipeline_id", "deal_type", "deal_source", "analytics_source", "project_type"]
SEED = 7
HASHED_COLUMNS = 256


def deal_features(rows: DataFrame, seen_on: Column) -> DataFrame:
    """Numeric feature columns (``f_*``) and categorical ones (``c_*``) per row, as known on the day ``seen_on``."""
    amount = F.greatest(F.col("effective_amount").cast("double"), F.lit(0.0))
    age = F.greatest(F.datediff(seen_on, "created_date"), F.lit(0)).cast("double")
    num = {
        "f_log_amount": F.log1p(amount),
        "f_probability": F.coalesce(F.col("deal_stage_probability").cast("double"), F.lit(-1.0)),
        "f_has_probability": F.col("deal_stage_probability").isNotNull().cast("double"),
        "f_notes": F.coalesce(F.col("num_notes").cast("double"), F.lit(0.0)),
        "f_contacted_notes": F.coalesce(F.col("num_contacted_notes").cast("double"), F.lit(0.0)),
        "f_contacts": F.coalesce(F.col("num_associated_contacts").cast("double"), F.lit(0.0)),
        "f_has_amount": F.col("has_amount").cast("double"),
        "f_has_company": F.col("has_company").cast("double"),
        "f_has_association": F.col("has_company_association").cast("double"),
        "f_created_month_of_year": F.coalesce(F.month("created_date").cast("double"), F.lit(0.0)),
        "f_age_days": F.coalesce(age, F.lit(0.0)),
        "f_has_created": F.col("created_date").isNotNull().cast("double"),
    }
    return rows.withColumns({**num, **{f"c_{c}": F.coalesce(F.col(c), F.lit("(none)")) for c in CATEGORICAL}})


def _fit(training: DataFrame, estimator: Estimator) -> PipelineModel:
    """Fit a pipeline and return it as saved and loaded.

    A fitted model in memory keeps its training summary, which ties it to the
    session's listeners and can make it impossible to send to executors.
    """
    numeric = [c for c in training.columns if c.startswith("f_")]
    stages = [FeatureHasher(inputCols=[f"c_{c}" for c in CATEGORICAL], outputCol="hashed", numFeatures=HASHED_COLUMNS),
              VectorAssembler(inputCols=numeric + ["hashed"], outputCol="features"), estimator]
    path = f"{new_workspace(training.sparkSession, 'models')}/model"
    Pipeline(stages=stages).fit(training).write().save(path)
    return PipelineModel.load(path)


def last_open_extractions(raw: DataFrame) -> DataFrame:
    """Every deal's newest extraction in which it was open, enriched; deals never seen open are left out."""
    extractions = enriched_deals(type_deals(raw), REPORT_DATE, carry=("airbyte_raw_id", "hs_last_modified_at"))
    newest = [F.col(c).desc_nulls_last() for c in ("airbyte_extracted_at", "updated_at", "hs_last_modified_at")]
    return latest_per_key(extractions.where(is_open()), ["deal_id"], [*newest, F.col("airbyte_raw_id")])


def closed_training_set(enriched: DataFrame, observed: DataFrame) -> DataFrame:
    """Closed deals as last seen open, with ``label`` 1 if won and ``days_left`` until they closed.

    ``days_left`` is NULL where the close date is missing or before the creation date.
    """
    closing = F.when(F.col("created_to_close_days") >= 0, F.col("created_to_close_days"))
    outcomes = enriched.where(is_closed()).select("deal_id", is_won().cast("double").alias("label"), closing.alias("close_days"))
    rows = deal_features(observed, F.to_date("airbyte_extracted_at")).join(outcomes, "deal_id")
    return rows.withColumn("days_left", F.greatest(F.col("close_days") - F.col("f_age_days"), F.lit(0.0)))


def train_win_model(training: DataFrame) -> PipelineModel:
    return _fit(training, LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.2,
                                             elasticNetParam=0.5))


def score_open_deals(model: PipelineModel, enriched: DataFrame, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Every open deal with its predicted chance to be won and expected won amount."""
    scored = model.transform(deal_features(enriched.where(is_open()), F.lit(as_of)))
    p = vector_to_array("probability")[1]
    return scored.select("deal_id", "pipeline_id", "deal_stage_id", "effective_amount",
                         p.alias("win_probability"),
                         (p * F.col("effective_amount").cast("double")).alias("expected_won_amount"))


def train_close_time_model(training: DataFrame) -> PipelineModel:
    return _fit(training.where("days_left is not null"),
                RandomForestRegressor(featuresCol="features", labelCol="days_left", numTrees=40, maxDepth=6,
                                      minInstancesPerNode=50, seed=SEED))


def predict_close_time(model: PipelineModel, enriched: DataFrame, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Every open deal with its predicted creation-to-close days and close date, from ``as_of`` on."""
    scored = model.transform(deal_features(enriched.where(is_open()), F.lit(as_of)))
    left = F.greatest(F.col("prediction"), F.lit(0.0))
    return scored.select(
        "deal_id", "pipeline_id", "created_date",
        F.when(F.col("created_date").isNotNull(), F.col("f_age_days") + left).alias("predicted_days_to_close"),
        F.when(F.col("created_date").isNotNull(), F.date_add(F.greatest(F.lit(as_of), "created_date"), F.round(left).cast("int")))
        .alias("predicted_close_date"))


def deal_win_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    enriched = enriched_deals_job(spark, source_dir)
    observed = last_open_extractions(read_source(spark, source_dir, "raw_deals"))
    return score_open_deals(train_win_model(closed_training_set(enriched, observed)), enriched)


def days_to_close_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    enriched = enriched_deals_job(spark, source_dir)
    observed = last_open_extractions(read_source(spark, source_dir, "raw_deals"))
    return predict_close_time(train_close_time_model(closed_training_set(enriched, observed)), enriched)
