"""Incremental maintenance of the monthly mart and the sales build job.

The monthly mart is keyed and partitioned by ``created_month``.  A refresh
recomputes whole months from the target's newest month minus one onward and
merges them by month: recomputed months replace their rows, new months are
added, and every other stored month keeps its values.  Because the merge key
is the partition column, storing a refresh is a dynamic partition overwrite
that rewrites only the recomputed months.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.conversions import subtract_months
from ledgerline.operators.quality import combine, failed_checks, run_checks
from ledgerline.plans import sales
from ledgerline.sources.sinks import materialize_table, read_if_exists, read_stored, write_partitioned
from ledgerline.sources.tables import new_workspace, read_source

LOOKBACK_MONTHS = 1


def lookback_cutoff(target: DataFrame, column: str = "created_month", months: int = LOOKBACK_MONTHS):
    """The target's newest month minus ``months`` (None for an empty target)."""
    return target.agg(subtract_months(F.max(column), months)).first()[0]


def lookback_filter(df: DataFrame, cutoff, column: str = "created_month") -> DataFrame:
    """Rows at or after the cutoff; everything when there is no cutoff."""
    return df if cutoff is None else df.where(F.col(column) >= F.lit(cutoff))


def merge_upsert(target: DataFrame, updates: DataFrame, key: list[str]) -> DataFrame:
    """Replace matched rows whole, insert new keys, keep the rest; never delete."""
    kept = target.join(updates.select(*key), key, "left_anti")
    return kept.unionByName(updates.select(*target.columns))


def incremental_monthly_refresh(enriched: DataFrame, target: DataFrame | None) -> tuple[DataFrame, object]:
    """The refreshed monthly mart and the cutoff it used.

    No target or an empty one is a first build over every month.  The
    filter sits after the deduplication of staging, as it must: filtering
    raw rows by month first would revive superseded versions of a deal.
    """
    cutoff = None if target is None else lookback_cutoff(target)
    recomputed = sales.monthly_deal_mart(lookback_filter(enriched, cutoff))
    if cutoff is None:
        return recomputed, None
    return merge_upsert(target.select(*sales.MONTHLY_MART_COLUMNS), recomputed, ["created_month"]), cutoff


def changed_months(recomputed: DataFrame, target: DataFrame) -> DataFrame:
    """Recomputed month rows whose measures differ from the stored ones (or are new)."""
    measures = [c for c in sales.MONTHLY_MART_COLUMNS if c != "mart_updated_at"]
    same = F.lit(True)
    for c in measures:
        same = same & recomputed[c].eqNullSafe(target[c])
    return recomputed.join(target, same, "left_anti")


def refresh_stored_monthly_mart(spark: SparkSession, enriched: DataFrame, path: str) -> DataFrame:
    """Refresh the monthly mart stored at ``path`` in place; return it as stored.

    Months at or after the cutoff are recomputed, and of those only the ones
    whose measures changed are written (dynamic partition overwrite): earlier
    months stay byte-for-byte as they were, and a repeat with the same input
    writes nothing at all.
    """
    target = read_if_exists(spark, path)
    if target is not None:
        target = target.select(F.col("created_month").cast("date"), *sales.MONTHLY_MART_COLUMNS[1:])
    cutoff = None if target is None else lookback_cutoff(target)
    recomputed = sales.monthly_deal_mart(lookback_filter(enriched, cutoff))
    if target is not None:
        recomputed = changed_months(recomputed, target.where(F.col("created_month") >= F.lit(cutoff)))
    write_partitioned(recomputed, path, ["created_month"], ["created_month"])
    return read_stored(spark, path, recomputed.schema).select(*sales.MONTHLY_MART_COLUMNS)


def mart_drift(stored: DataFrame, true: DataFrame) -> DataFrame:
    """Months in which a stored monthly mart differs from the true one, with both totals.

    ``drift`` is ``missing``, ``obsolete`` or ``changed``; averages and rates
    may differ by a billionth, build times are not compared.
    """
    s, t = stored.alias("s"), true.alias("t")

    def differs(name: str, kind: str) -> Column:
        a, b = F.col(f"s.{name}"), F.col(f"t.{name}")
        if kind != "double":
            return ~a.eqNullSafe(b)
        return ~F.coalesce(F.abs(a - b) <= 1e-9 * F.greatest(F.abs(a), F.abs(b)), a.isNull() & b.isNull())

    changed = reduce(or_, [differs(name, kind) for name, kind in true.dtypes if name not in ("created_month", "mart_updated_at")])
    drift = (F.when(F.col("s.deals_created").isNull(), "missing").when(F.col("t.deals_created").isNull(), "obsolete")
             .when(changed, "changed"))
    totals = {"deals": "deals_created", "value": "total_pipeline_value", "weighted": "weighted_pipeline_value"}
    return (s.join(t, F.col("s.created_month").eqNullSafe(F.col("t.created_month")), "full")
            .select(F.coalesce("s.created_month", "t.created_month").alias("created_month"), drift.alias("drift"),
                    *[F.col(f"{side}.{column}").alias(f"{name}_{total}") for total, column in totals.items()
                      for side, name in (("s", "stored"), ("t", "true"))])
            .where("drift is not null"))


def repair_monthly_mart(spark: SparkSession, enriched: DataFrame, path: str, work: str) -> DataFrame:
    """Rebuild the months of the mart stored at ``path`` that drifted from the deals; return them.

    Missing and changed months are written anew, obsolete ones are emptied
    and all others stay as they are.  The true mart, the returned drift and a
    reconciliation of the repaired mart are stored under the folder ``work``.
    Raises ``ValueError`` if the repaired mart does not match the deals.
    """
    true = materialize_table(sales.monthly_deal_mart(enriched), f"{work}/true_mart")
    stored = read_stored(spark, path, true.schema)
    drift = materialize_table(mart_drift(stored, true), f"{work}/drift")
    wrong = drift.where("drift <> 'obsolete'").select(F.col("created_month").alias("month"))
    write_partitioned(true.join(wrong, F.col("created_month").eqNullSafe(F.col("month")), "left_semi"),
                      path, ["created_month"], ["created_month"])
    for row in drift.where("drift = 'obsolete'").select("created_month").collect():
        month = row.created_month or "__HIVE_DEFAULT_PARTITION__"
        true.limit(0).drop("created_month").write.mode("overwrite").parquet(f"{path}/created_month={month}")
    check = materialize_table(sales.monthly_reconciliation(enriched, read_stored(spark, path, true.schema)),
                              f"{work}/reconciliation")
    if not check.first().matches:
        raise ValueError(f"the repaired mart does not match the deals, see {work}/reconciliation")
    return drift


@dataclass
class SalesBuild:
    monthly: DataFrame
    summary: DataFrame | None
    report: DataFrame
    first_build: bool


def sales_marts_build(spark: SparkSession, raw: DataFrame, home: str, as_of=sales.REPORT_DATE) -> SalesBuild:
    """Stage and enrich deals, rebuild the summary mart, build or merge the monthly mart.

    The staged and enriched checks run first; a failure skips the mart
    writes that depend on them; both marts are then checked as computed, and
    the monthly mart is returned so instead of as stored.  The summary mart is rebuilt in full; the
    monthly mart is created on the first run and merged from the lookback
    window afterwards.  Each mart's own checks run after it is stored.
    """
    staged = sales.staged_deals(raw)
    staged.write.mode("overwrite").parquet(f"{home}/staged_deals")
    staged = read_stored(spark, f"{home}/staged_deals")
    enriched = sales.enriched_deals(staged, as_of)
    upstream_path = f"{home}/checks_upstream"
    combine([run_checks(staged, sales.STAGED_DEAL_CHECKS), run_checks(enriched, sales.ENRICHED_DEAL_CHECKS)]) \
        .write.mode("overwrite").parquet(upstream_path)
    reports = [read_stored(spark, upstream_path)]
    upstream_failures = failed_checks(reports[0])

    monthly_path = f"{home}/monthly_deal_mart"
    first_build = read_if_exists(spark, monthly_path) is None
    summary = None
    if upstream_failures:
        monthly = incremental_monthly_refresh(enriched, read_if_exists(spark, monthly_path))[0]
        reports.append(run_checks(sales.deal_summary_mart(enriched), sales.SUMMARY_MART_CHECKS))
        reports.append(run_checks(monthly, sales.MONTHLY_MART_CHECKS))
    else:
        summary = materialize_table(sales.deal_summary_mart(enriched), f"{home}/deal_summary_mart")
        reports.append(run_checks(summary, sales.SUMMARY_MART_CHECKS))
        monthly = refresh_stored_monthly_mart(spark, enriched, monthly_path)
        reports.append(run_checks(monthly, sales.MONTHLY_MART_CHECKS))
    report = combine(reports)
    report.write.mode("overwrite").parquet(f"{home}/checks")
    return SalesBuild(monthly, summary, read_stored(spark, f"{home}/checks"), first_build)


# Jobs over a source folder -------------------------------------------------


def sales_marts_build_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales build in a fresh workspace (hence a first build); returns the monthly mart."""
    home = new_workspace(spark, "sales_marts_build")
    return sales_marts_build(spark, read_source(spark, source_dir, "raw_deals"), home).monthly
