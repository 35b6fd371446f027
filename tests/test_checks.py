"""Column checks fail on bad data and pass on good data; freshness grades; reconciliation."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerline.functions.conversions import utc_instant
from ledgerline.operators.quality import FreshnessPolicy, ModelChecks, run_checks, source_freshness
from ledgerline.plans import catalog
from ledgerline.plans.checks import MODEL_CHECKS, cast_failure_profile
from ledgerline.sources.tables import read_source

UTC = dt.timezone.utc


def test_there_are_31_declared_checks():
    kinds = [len(c.not_null) for c in MODEL_CHECKS], [len(c.unique) for c in MODEL_CHECKS], [len(c.accepted) for c in MODEL_CHECKS]
    assert (sum(kinds[0]), sum(kinds[1]), sum(kinds[2])) == (21, 6, 4)


def test_each_check_kind_fails_and_passes(spark):
    checks = ModelChecks("m", not_null=["k"], unique=["k"], accepted={"s": ["Open", "Closed"]})
    good = spark.createDataFrame([(1, "Open"), (2, "Closed"), (3, None)], "k int, s string")
    bad = spark.createDataFrame([(1, "Open"), (1, "open"), (None, "Closed "), (None, "Open")], "k int, s string")
    g = {(r.column_name, r.test): (r.failures, r.status) for r in run_checks(good, checks).collect()}
    b = {(r.column_name, r.test): (r.failures, r.status) for r in run_checks(bad, checks).collect()}
    assert all(status == "pass" for _, status in g.values())
    assert b[("k", "not_null")] == (2, "fail")
    assert b[("k", "unique")] == (1, "fail")
    assert b[("s", "accepted_values")] == (2, "fail")


@pytest.mark.parametrize("days,expected", [(7, "pass"), (8, "warn"), (31, "error")])
def test_product_freshness(spark, days, expected):
    as_of = dt.datetime(2027, 1, 1, tzinfo=UTC)
    df = spark.createDataFrame([(as_of - dt.timedelta(days=days),)], "_ingested_at timestamp")
    policy = FreshnessPolicy("raw_products", "_ingested_at", 7, 30)
    assert source_freshness(df, policy, utc_instant("2027-01-01T00:00:00Z")).first().status == expected


def test_deal_freshness_never_errors_and_empty_takes_the_worst(spark):
    as_of = utc_instant("2027-01-01T00:00:00Z")
    old = spark.createDataFrame([(dt.datetime(2025, 11, 27, tzinfo=UTC),)], "_airbyte_extracted_at timestamp")
    deals = FreshnessPolicy("raw_deals", "_airbyte_extracted_at", 30, None)
    assert source_freshness(old, deals, as_of).first().status == "warn"
    empty = old.limit(0)
    assert source_freshness(empty, deals, as_of).first().status == "warn"
    products = FreshnessPolicy("raw_products", "_airbyte_extracted_at", 7, 30)
    assert source_freshness(empty, products, as_of).first().status == "error"


def test_reconciliation_of_empty_inputs_fails(spark):
    staged = spark.createDataFrame([], "product_price decimal(38,9), product_category string")
    mart = catalog.product_catalog_mart(staged.withColumn("rating_rate", staged.product_price)
                                        .withColumn("rating_count", staged.product_price.cast("long")))
    r = catalog.catalog_reconciliation(staged, mart).first()
    assert (r.staged_rows, r.mart_rows, r.staged_value, r.mart_value) == (0, None, Decimal("0.00"), Decimal("0.00"))
    assert not r.counts_match and r.values_match and not r.passed
    with pytest.raises(catalog.ReconciliationError, match="count"):
        catalog.assert_reconciled(catalog.catalog_reconciliation(staged, mart))


def test_cast_failure_profile_counts_every_typed_column(spark, tables):
    report = cast_failure_profile(read_source(spark, tables["odd"], "raw_deals"),
                                  read_source(spark, tables["odd"], "raw_products")).collect()
    by_table = {}
    for r in report:
        by_table.setdefault(r.table_name, []).append(r)
        assert 0 <= r.failed <= r.present
    assert len(by_table["raw_deals"]) == 27 and len(by_table["raw_products"]) == 4
    failed = {r.column_name: r.failed for r in report}
    assert failed["createdAt"] > 0 and failed["properties_amount"] > 0 and failed["id"] > 0


def test_observed_checks_equal_a_separate_pass(spark, scratch):
    from ledgerline.operators.quality import ObservedChecks
    checks = ModelChecks("m", not_null=["k"], unique=["k"], accepted={"s": ["Open", "Closed"]})
    df = spark.createDataFrame([(1, "Open"), (1, "open"), (None, "Closed "), (None, "Open")], "k int, s string")
    observed = ObservedChecks(checks)
    observed.watch(df).write.mode("overwrite").parquet(f"{scratch}/m")
    stored = spark.read.parquet(f"{scratch}/m")
    as_rows = lambda r: sorted(tuple(x) for x in r.collect())
    assert as_rows(observed.report(stored)) == as_rows(run_checks(stored, checks))
