"""The published views show what the DataFrame models compute, and rows that arrive later."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import catalog, published, sales
from ledgerline.sources.tables import read_source
from tests.conftest import data_root

MODELS = {"staged_products": catalog.staged_products_job, "staged_deals": sales.staged_deals_job,
          "enriched_deals": sales.enriched_deals_job}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_views_equal_the_models(spark, tables):
    source_dir = os.path.join(data_root(), tables)
    published.publish_models(spark, source_dir)
    for name, model in MODELS.items():
        expected, view = model(spark, source_dir), spark.table(name)
        assert [(f.name, f.dataType) for f in view.schema] == [(f.name, f.dataType) for f in expected.schema]
        # Rows are compared by hash: few columns to shuffle, and no type that a set operation refuses.
        hashes = [sorted(r[0] for r in df.select(F.xxhash64(*df.columns)).collect()) for df in (view, expected)]
        assert hashes[0] == hashes[1] and hashes[0], name


def test_views_show_rows_that_arrive_later(spark, tmp_path):
    source_dir = os.path.join(data_root(), "sf0.001")
    deals, products = (read_source(spark, source_dir, name).limit(5) for name in ("raw_deals", "raw_products"))
    for name, rows in (("raw_deals", deals), ("raw_products", products)):
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    before = {r.view_name: r for r in published.published_model_views_job(spark, str(tmp_path)).collect()}
    assert {n: r.column_count for n, r in before.items()} == {"staged_products": 10, "staged_deals": 61, "enriched_deals": 68}

    # A made-up deal, extracted after all others.
    late = deals.limit(1).withColumn("id", F.lit("late-deal")).withColumn(
        "_airbyte_extracted_at", F.lit(dt.datetime(2030, 1, 1)).cast(deals.schema["_airbyte_extracted_at"].dataType))
    late.write.mode("append").parquet(str(tmp_path / "raw_deals.parquet"))
    for name in ("staged_deals", "enriched_deals"):
        assert spark.table(name).count() == before[name].row_count + 1
        assert spark.table(name).where("deal_id = 'late-deal'").count() == 1
