"""Sinks: rebuilt tables, partitioned marts, overwrite loads and the run log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Name a transformation without storing rows; it reads the files that were there when ``df`` was made."""
    df.createOrReplaceTempView(name)
    return df


def publish_view(spark: SparkSession, name: str, query: str) -> None:
    """Publish SQL text under a name; every read resolves it again, so it sees rows that arrived since."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")


def materialize_table(df: DataFrame, target: str) -> DataFrame:
    """Rebuild a stored table in full and return it as read back."""
    df.write.mode("overwrite").parquet(target)
    return df.sparkSession.read.parquet(target)


def overwrite_load(df: DataFrame, target: str) -> int:
    """Replace a table, schema included, and report the rows written.

    The count comes from an ``Observation`` on the write itself, so the data
    is produced once.
    """
    obs = Observation("loaded")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(target)
    return int(obs.get["rows"])


def write_partitioned(
    df: DataFrame,
    target: str,
    partition_by: Sequence[str],
    cluster_by: Sequence[str] = (),
    dynamic: bool = True,
    shuffle_by: Sequence[str] | None = None,
) -> None:
    """Store a table partitioned by ``partition_by`` and sorted by ``cluster_by``.

    By default rows are shuffled on the partition columns first, so each
    output partition is written by one task as few files; that suits many
    small partitions (months, batches).  When one write fills a single
    partition (a history version, a micro-batch), pass ``shuffle_by`` with a
    high-cardinality key so many tasks write it in parallel.  With
    ``dynamic`` only the partitions present in ``df`` are replaced; all
    others stay as they are, and an empty ``df`` leaves the target untouched.
    """
    keys = partition_by if shuffle_by is None else shuffle_by
    out = df.repartition(*keys) if keys else df
    if cluster_by:
        out = out.sortWithinPartitions(*cluster_by)
    (out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
        .partitionBy(*partition_by)
        .parquet(target))


def append_rows(df: DataFrame, target: str) -> None:
    """Append rows to a log table."""
    df.write.mode("append").parquet(target)


def read_stored(spark: SparkSession, target: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(target)


def read_if_exists(spark: SparkSession, target: str, schema=None) -> DataFrame | None:
    """The stored table at ``target``, or None when nothing was stored there."""
    try:
        return read_stored(spark, target, schema)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return None
        raise


def write_split(df: DataFrame, rejected: Column, target: str) -> tuple[str, str]:
    """Write accepted and rejected rows in one pass, as two folders.

    The rows are produced once and routed by a partition column, so a split
    costs one scan of the input instead of two.  Returns the folders of the
    accepted and the rejected rows.
    """
    (df.withColumn("split", F.when(rejected, F.lit("rejected")).otherwise(F.lit("accepted")))
       .write.mode("overwrite").partitionBy("split").parquet(target))
    return f"{target}/split=accepted", f"{target}/split=rejected"


def read_split(spark: SparkSession, folder: str, like: DataFrame) -> DataFrame:
    """Read one side of a split; an empty side reads as no rows of ``like``'s schema."""
    found = read_if_exists(spark, folder, like.schema)
    return found if found is not None else spark.createDataFrame([], like.schema)
