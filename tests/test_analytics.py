"""Sketch accuracy, account clusters against union-find, and held-out model quality."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.operators.components import connected_components, link_components
from ledgerline.operators.metrics import MONEY, money_product
from ledgerline.operators.sketches import distinct_estimate
from ledgerline.plans import accounts, analytics, models, sales, sync
from ledgerline.sources.tables import read_source


def test_distinct_deal_sketch_is_within_five_percent(spark, tables):
    raw = read_source(spark, tables["sf0.01"], "raw_deals")
    approx = {r.extract_month: (r.approx_deals, r.rows) for r in sync.approx_distinct_deals_per_month(raw).collect()}
    exact = {r.m: (r.n, r.rows) for r in raw.groupBy(F.trunc(F.to_date("_airbyte_extracted_at"), "month").alias("m"))
             .agg(F.count_distinct("id").alias("n"), F.count(F.lit(1)).alias("rows")).collect()}
    assert approx.keys() == exact.keys()
    for month, (estimate, rows) in approx.items():
        assert abs(estimate - exact[month][0]) <= 0.05 * exact[month][0] and rows == exact[month][1]


def test_company_sketch_is_within_five_percent(spark, tables):
    staged = sales.staged_deals_job(spark, tables["sf0.01"])
    approx = {r.hubspot_owner_id: r.approx_companies for r in analytics.approx_companies_per_owner(staged).collect()}
    exact = {r.hubspot_owner_id: r.n for r in staged.groupBy("hubspot_owner_id")
             .agg(F.count_distinct("primary_company_id").alias("n")).collect()}
    for owner, n in exact.items():
        assert abs(approx[owner] - n) <= 0.05 * n


def test_quantile_ranks_are_within_one_percent(spark, tables):
    enriched = sales.enriched_deals_job(spark, tables["sf0.01"])
    positive = enriched.where(F.col("effective_amount") > 0)
    values = {}
    for r in positive.select("pipeline_id", F.col("effective_amount").cast("double").alias("v")).collect():
        values.setdefault(r.pipeline_id, []).append(r.v)
    for r in analytics.deal_amount_quantiles(enriched).collect():
        xs = sorted(values[r.pipeline_id])
        assert r.deals == len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            target = q * len(xs)
            assert lo - 0.01 * len(xs) - 1 <= target <= hi + 0.01 * len(xs) + 1


def _union_find(nodes, pairs):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    by_group = {}
    for node, group in pairs:
        by_group.setdefault(group, []).append(node)
    for members in by_group.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_account_clusters_match_union_find(spark, tables):
    staged = sales.staged_deals_job(spark, tables["odd"])
    got = {r.deal_id: (r.cluster_id, r.cluster_deals) for r in accounts.account_clusters(staged).collect()}
    nodes = [r.deal_id for r in staged.select("deal_id").collect()]
    pairs = [(r.deal_id, "company:" + r.company_id) for r in analytics.deal_company_bridge(staged).collect()]
    pairs += [(r.deal_id, "contact:" + r.contact_id) for r in analytics.deal_contact_bridge(staged).collect()]
    roots = _union_find(nodes, pairs)
    sizes = {}
    for root in roots.values():
        sizes[root] = sizes.get(root, 0) + 1
    assert got == {n: (roots[n], sizes[roots[n]]) for n in nodes}


def test_components_of_a_chain_and_a_hot_group(spark):
    # Made-up memberships: a chain 1-2-3-4 through groups, and one group holding many nodes.
    pairs = [("1", "a"), ("2", "a"), ("2", "b"), ("3", "b"), ("3", "c"), ("4", "c")]
    pairs += [(str(i), "hot") for i in range(10, 60)] + [("59", "d"), ("60", "d")]
    nodes = spark.createDataFrame([(str(i),) for i in [1, 2, 3, 4, 5] + list(range(10, 61))], "node string")
    got = {r.node: (r.component, r.component_size)
           for r in connected_components(nodes, spark.createDataFrame(pairs, "node string, group string")).collect()}
    assert got["4"] == ("1", 4) and got["5"] == ("5", 1) and got["60"] == ("10", 51)


def _log_loss(rows):
    eps = 1e-12
    return -sum(y * math.log(max(p, eps)) + (1 - y) * math.log(max(1 - p, eps)) for y, p in rows) / len(rows)


def _training(spark, folder):
    enriched = sales.enriched_deals_job(spark, folder)
    observed = models.last_open_extractions(read_source(spark, folder, "raw_deals"))
    return enriched, observed, models.closed_training_set(enriched, observed)


def test_win_model_learns_from_open_extractions_only(spark, tables):
    sales.deal_summary_mart_job(spark, tables["sf0.01"])  # leaves an observation in the session
    enriched, observed, data = _training(spark, tables["sf0.01"])
    assert observed.where(~sales.is_open()).isEmpty()
    train, test = data.randomSplit([0.75, 0.25], seed=11)
    model = models.train_win_model(train)
    rows = [(r.label, float(r.probability[1])) for r in model.transform(test).select("label", "probability").collect()]
    base = train.agg(F.avg("label")).first()[0]
    assert _log_loss(rows) < 1.1 * _log_loss([(y, base) for y, _ in rows])
    out = models.score_open_deals(model, enriched)
    assert out.count() == enriched.where(sales.is_open()).count()
    assert out.where((F.col("win_probability") < 0) | (F.col("win_probability") > 1)).isEmpty()
    print("log loss", _log_loss(rows), "base", _log_loss([(y, base) for y, _ in rows]))


def test_close_dates_are_not_before_the_report_date(spark, tables):
    enriched, _, data = _training(spark, tables["sf0.01"])
    train, test = data.where("days_left is not null").randomSplit([0.75, 0.25], seed=11)
    model = models.train_close_time_model(train)
    mean = train.agg(F.avg("days_left")).first()[0]
    found = model.transform(test).select("days_left", "prediction").collect()
    error = sum((r.days_left - r.prediction) ** 2 for r in found)
    base = sum((r.days_left - mean) ** 2 for r in found)
    assert error < 1.1 * base
    out = models.predict_close_time(model, enriched)
    assert out.where(F.col("predicted_close_date") < F.lit(sales.REPORT_DATE)).isEmpty()
    print("squared error", error, "base", base)


def test_distinct_estimates_and_wide_amounts(spark):
    # Made-up owners: one without any company, one with 3,000.
    rows = [("a", None)] * 3 + [("b", str(i % 3000)) for i in range(9000)]
    found = {r.owner: (r.companies, r.rows) for r in distinct_estimate(
        spark.createDataFrame(rows, "owner string, company string"), ["owner"], F.col("company"), "companies").collect()}
    assert found["a"] == (0.0, 3) and found["b"][1] == 9000 and abs(found["b"][0] - 3000) < 150
    pairs = [("12345678901234567890.123456789", "0.4"), ("-123.123456789", "1"), ("7", "0.333333333"), (None, "1")]
    frame = spark.createDataFrame(pairs, "a string, b string").select(F.col("a").cast(MONEY), F.col("b").cast(MONEY))
    assert [r[0] for r in frame.select(money_product(F.col("a"), F.col("b"))).collect()] == [
        Decimal("4938271560493827156.049382716"), Decimal("-123.123456789"), Decimal("2.333333331"), None]


def test_link_components_of_chains_stars_and_loops(spark):
    # Made-up links: a long chain in mixed order, a star, a loop to itself and a repeated link.
    links = [(i, i + 1) if i % 3 else (i + 1, i) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (1, 2)]
    frame = spark.createDataFrame(links, "a long, b long")
    found = {r.node: r.component for r in link_components(frame, lambda df: df.checkpoint()).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 130)}}
    assert link_components(frame.limit(0), lambda df: df.checkpoint()).count() == 0
