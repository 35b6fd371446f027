"""Slowly changing history (type 2) with the timestamp strategy.

A history table holds one row per version of a key with a half-open
validity interval ``[valid_from, valid_to)``; the current version has a NULL
``valid_to``.  A run compares the source with the current versions only:

* a key without a current version gets one, unless that ``(key, updated
  at)`` version is already stored;
* a later update time closes the current version at that time and opens a
  new one; an equal or earlier time changes nothing, even if other columns
  differ;
* a current key missing from the source is closed at the run time.

Closed versions never change, so they pass through without a shuffle; only
current versions meet the source in one full outer join on the key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.conversions import utc_text


@dataclass(frozen=True)
class HistorySpec:
    key: str = "deal_id"
    updated_at: str = "snapshot_updated_at"
    scd_id: str = "dbt_scd_id"
    version_updated_at: str = "dbt_updated_at"
    valid_from: str = "dbt_valid_from"
    valid_to: str = "dbt_valid_to"

    @property
    def metadata(self) -> list[str]:
        return [self.scd_id, self.version_updated_at, self.valid_from, self.valid_to]


def version_id(key: Column, valid_from: Column) -> Column:
    """Lower-hex MD5 of the key, ``|`` and the start instant to microseconds (UTC)."""
    return F.md5(F.concat(key.cast("string"), F.lit("|"), utc_text(valid_from)))


def open_versions(source: DataFrame, spec: HistorySpec = HistorySpec()) -> DataFrame:
    """Turn source rows into new current versions (metadata appended)."""
    u = F.col(spec.updated_at)
    return source.select(
        "*",
        version_id(F.col(spec.key), u).alias(spec.scd_id),
        u.alias(spec.version_updated_at),
        u.alias(spec.valid_from),
        F.lit(None).cast("timestamp").alias(spec.valid_to),
    )


def snapshot(history: DataFrame, source: DataFrame, run_time: Column, spec: HistorySpec = HistorySpec()) -> DataFrame:
    """One snapshot run: the new history after comparing ``source`` with it.

    ``source`` must hold one row per key (staged rows are deduplicated), with
    the business columns of the history and ``spec.updated_at``.  Repeating a
    run with the same source and run time changes nothing.
    """
    columns = [c for c in source.columns]
    meta = spec.metadata
    current = history.where(F.col(spec.valid_to).isNull())
    closed = history.where(F.col(spec.valid_to).isNotNull())

    s = source.select(*[F.col(c).alias(f"s__{c}") for c in columns])
    c = current.select(*[F.col(x).alias(f"c__{x}") for x in columns + meta])
    joined = c.join(s, F.col(f"c__{spec.key}") == F.col(f"s__{spec.key}"), "full_outer")

    has_c = F.col(f"c__{spec.key}").isNotNull()
    has_s = F.col(f"s__{spec.key}").isNotNull()
    newer = F.col(f"s__{spec.updated_at}") > F.col(f"c__{spec.valid_from}")

    def current_row(valid_to: Column) -> list[Column]:
        return ([F.col(f"c__{x}").alias(x) for x in columns]
                + [F.col(f"c__{x}").alias(x) for x in meta[:-1]] + [valid_to.alias(spec.valid_to)])

    def source_row() -> list[Column]:
        u = F.col(f"s__{spec.updated_at}")
        return ([F.col(f"s__{x}").alias(x) for x in columns]
                + [version_id(F.col(f"s__{spec.key}"), u).alias(spec.scd_id), u.alias(spec.version_updated_at),
                   u.alias(spec.valid_from), F.lit(None).cast("timestamp").alias(spec.valid_to)])

    # One pass over the join: each matched or unmatched key yields its
    # current version (kept or closed) and, when the source is newer or the
    # key is new, the version that opens now.
    old = F.when(has_c, F.struct(*current_row(
        F.when(~has_s, run_time).when(newer, F.col(f"s__{spec.updated_at}")))))
    new = F.when(has_s & (~has_c | newer), F.struct(*source_row()))
    arrival = ~has_c & has_s
    versions = joined.select(F.explode(F.array(
        F.struct(old.alias("v"), F.lit(False).alias("arrival")),
        F.struct(new.alias("v"), arrival.alias("arrival")))).alias("x")).where(F.col("x.v").isNotNull())
    out_columns = columns + meta
    kept = versions.where(~F.col("x.arrival")).select("x.v.*")
    # A key that only has closed versions may come back with a version that
    # is already stored; such a row is not inserted twice.
    arrivals = (versions.where(F.col("x.arrival")).select("x.v.*")
                .join(closed.select(spec.scd_id), spec.scd_id, "left_anti"))
    return (closed.select(*out_columns)
            .unionByName(kept.select(*out_columns))
            .unionByName(arrivals.select(*out_columns)))


def replay_appends(versions: DataFrame, order: str, spec: HistorySpec = HistorySpec()) -> DataFrame:
    """History produced by running the snapshot once per ``order`` step.

    ``versions`` holds the source row each key showed at each step where its
    row changed (one row per key and step).  When every key, once seen, stays
    in the source of all later runs (the source accumulates), the sequence of
    runs has a closed form: a step opens a version exactly when its update
    time exceeds every earlier one of that key, and each version ends where
    the next begins.  Both windows share the partitioning on the key, so the
    whole replay is one shuffle instead of one job per step.
    """
    w = Window.partitionBy(spec.key).orderBy(order)
    prior_max = F.max(spec.updated_at).over(w.rowsBetween(Window.unboundedPreceding, -1))
    u = F.col(spec.updated_at)
    prior = F.col("__prior_max")
    opened = (versions.withColumn("__prior_max", prior_max)
                      .where(u.isNotNull() & (prior.isNull() | (u > prior)))
                      .drop("__prior_max"))
    nxt = F.lead(spec.updated_at).over(Window.partitionBy(spec.key).orderBy(spec.updated_at))
    columns = [c for c in versions.columns if c != order]
    return opened.select(
        *columns,
        version_id(F.col(spec.key), u).alias(spec.scd_id),
        u.alias(spec.version_updated_at),
        u.alias(spec.valid_from),
        nxt.alias(spec.valid_to),
    )


def as_of(history: DataFrame, instant: Column, spec: HistorySpec = HistorySpec()) -> DataFrame:
    """Each key's version valid at ``instant``."""
    vf, vt = F.col(spec.valid_from), F.col(spec.valid_to)
    return history.where((vf <= instant) & (vt.isNull() | (vt > instant)))


def audit(history: DataFrame, spec: HistorySpec = HistorySpec()) -> DataFrame:
    """Row, key, current and closed counts, and keys with several current rows."""
    current = F.col(spec.valid_to).isNull()
    per_key = history.groupBy(spec.key).agg(F.count(F.when(current, F.lit(1))).alias("current"))
    many = per_key.agg(F.count(F.when(F.col("current") > 1, F.lit(1))).alias("deals_with_many_current"))
    totals = history.agg(
        F.count(F.lit(1)).alias("total_snapshot_rows"),
        F.count_distinct(spec.key).alias("distinct_deals"),
        F.count(F.when(current, F.lit(1))).alias("current_rows"),
        F.count(F.when(~current, F.lit(1))).alias("historical_rows"),
    )
    return totals.crossJoin(many)
