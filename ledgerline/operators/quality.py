"""Column checks, freshness grading and reconciliation.

Checks return DataFrames.  Not-null and accepted-values checks of one model
are batched into a single aggregation pass; each uniqueness check is one
``groupBy`` whose partial aggregation also absorbs hot values map-side.
Only tiny summaries are ever collected, by callers that must stop a job.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.metrics import conditional_count

DEAL_STATUS_LABELS = ["Open", "Closed Won", "Closed Lost", "Closed Other"]
OPEN_CLOSED_LABELS = ["Open", "Closed"]

CHECK_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("test", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("status", T.StringType()),
])

FAILURE_VALUES_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("occurrences", T.LongType()),
])


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values that occur more than once, with their counts."""
    return (df.where(F.col(column).isNotNull())
              .groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
              .where(F.col("occurrences") > 1))


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Values outside the accepted list, with counts; NULL passes."""
    c = F.col(column)
    return (df.where(c.isNotNull() & ~c.isin(list(values)))
              .groupBy(column).agg(F.count(F.lit(1)).alias("occurrences")))


@dataclass
class ModelChecks:
    """The declared column checks of one model."""

    model: str
    not_null: list[str] = field(default_factory=list)
    unique: list[str] = field(default_factory=list)
    accepted: dict[str, list[str]] = field(default_factory=dict)

    @property
    def count(self) -> int:
        return len(self.not_null) + len(self.unique) + len(self.accepted)


def _status(failures: Column) -> Column:
    return F.when(failures > 0, F.lit("fail")).otherwise(F.lit("pass"))


def _batched_checks(checks: ModelChecks) -> list[tuple[str, str, Column]]:
    """The checks that are plain counts over the rows: not-null and accepted values."""
    batched: list[tuple[str, str, Column]] = []
    for column in checks.not_null:
        batched.append((column, "not_null", conditional_count(F.col(column).isNull())))
    for column, values in checks.accepted.items():
        c = F.col(column)
        batched.append((column, "accepted_values", conditional_count(c.isNotNull() & ~c.isin(values))))
    return batched


def _unique_parts(df: DataFrame, checks: ModelChecks) -> list[DataFrame]:
    parts = []
    for column in checks.unique:
        dup = check_unique(df, column).agg(F.count(F.lit(1)).cast("long").alias("failures"))
        parts.append(dup.select(F.lit(column).alias("column_name"), F.lit("unique").alias("test"), "failures"))
    return parts


def run_checks(df: DataFrame, checks: ModelChecks) -> DataFrame:
    """Evaluate a model's checks; one row per check with its failure count.

    failures: NULL rows for not-null; distinct non-NULL values occurring twice
    or more for unique; non-NULL rows outside the list for accepted values.
    """
    parts: list[DataFrame] = []
    batched = _batched_checks(checks)
    if batched:
        row = df.agg(*[expr.alias(f"c{i}") for i, (_, _, expr) in enumerate(batched)])
        stacked = F.inline(F.array(*[
            F.struct(F.lit(col).alias("column_name"), F.lit(test).alias("test"),
                     F.col(f"c{i}").cast("long").alias("failures"))
            for i, (col, test, _) in enumerate(batched)
        ]))
        parts.append(row.select(stacked))
    parts += _unique_parts(df, checks)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.lit(checks.model).alias("model"), "column_name", "test", "failures",
                      _status(F.col("failures")).alias("status"))


def combine(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def failed_checks(report: DataFrame) -> list[str]:
    """Names of the failed checks in a report (a tiny collect)."""
    rows = report.where(F.col("status") == "fail").select("model", "column_name", "test").collect()
    return [f"{r.model}.{r.column_name}:{r.test}" for r in rows]


def unique_failures(df: DataFrame, model: str, column: str) -> DataFrame:
    """Key values that break a uniqueness check, as text with their counts."""
    return check_unique(df, column).select(
        F.lit(model).alias("model"), F.lit(column).alias("column_name"),
        F.col(column).cast("string").alias("value"), F.col("occurrences").cast("long"))


def accepted_failures(df: DataFrame, model: str, column: str, values: Sequence[str]) -> DataFrame:
    """Values outside the accepted labels, with their counts."""
    return check_accepted_values(df, column, values).select(
        F.lit(model).alias("model"), F.lit(column).alias("column_name"),
        F.col(column).cast("string").alias("value"), F.col("occurrences").cast("long"))


@dataclass(frozen=True)
class FreshnessPolicy:
    source: str
    loaded_at: str
    warn_after_days: float | None
    error_after_days: float | None


def source_freshness(df: DataFrame, policy: FreshnessPolicy, as_of: Column) -> DataFrame:
    """Grade the age of the newest row: pass, warn or error.

    Limits are exclusive (an age equal to the limit passes it) and error
    outranks warn.  An empty source takes the worst configured level.
    """
    newest = df.agg(F.max(F.col(policy.loaded_at).cast("timestamp")).alias("max_loaded_at"))
    age = (F.unix_micros(as_of) - F.unix_micros(F.col("max_loaded_at"))) / F.lit(1_000_000)
    age_seconds = age.cast("long")
    worst = "error" if policy.error_after_days is not None else ("warn" if policy.warn_after_days is not None else "pass")
    status = F.when(F.col("max_loaded_at").isNull(), F.lit(worst))
    if policy.error_after_days is not None:
        status = status.when(age > F.lit(policy.error_after_days * 86400), F.lit("error"))
    if policy.warn_after_days is not None:
        status = status.when(age > F.lit(policy.warn_after_days * 86400), F.lit("warn"))
    status = status.otherwise(F.lit("pass"))
    return newest.select(F.lit(policy.source).alias("source"), "max_loaded_at",
                         age_seconds.alias("age_seconds"), status.alias("status"))


def layer_totals(layers: Sequence[tuple[str, DataFrame, Column, Column]]) -> DataFrame:
    """Stack one row of totals per layer: ``(label, df, row_count, total_value)``."""
    frames = [
        df.agg(rows.cast("long").alias("row_count"), F.round(value, 2).cast("decimal(38,2)").alias("total_value"))
          .select(F.lit(label).alias("layer"), "row_count", "total_value")
        for label, df, rows, value in layers
    ]
    return combine(frames)


class ObservedChecks:
    """A model's count checks measured while the model is written.

    ``watch`` returns the DataFrame to write, with the not-null and
    accepted-values counts attached as observed metrics, so they cost no
    extra pass; ``report`` (after the write) adds the uniqueness checks,
    read from the stored table, and returns the usual report.
    """

    def __init__(self, checks: ModelChecks):
        self.checks = checks
        self.batched = _batched_checks(checks)
        self.observation = Observation(f"checks_{checks.model}")

    def watch(self, df: DataFrame) -> DataFrame:
        if not self.batched:
            return df
        return df.observe(self.observation, *[e.alias(f"c{i}") for i, (_, _, e) in enumerate(self.batched)])

    def report(self, stored: DataFrame) -> DataFrame:
        spark = stored.sparkSession
        rows = []
        if self.batched:
            values = self.observation.get
            rows = [(c, t, int(values[f"c{i}"])) for i, (c, t, _) in enumerate(self.batched)]
        counted = spark.createDataFrame(rows, "column_name string, test string, failures bigint")
        out = combine([counted] + _unique_parts(stored, self.checks))
        return out.select(F.lit(self.checks.model).alias("model"), "column_name", "test", "failures",
                          _status(F.col("failures")).alias("status"))
