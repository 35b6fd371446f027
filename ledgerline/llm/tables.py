"""Reading corpus tables and storing intermediate ones in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.tables import new_workspace, source_path


def read_corpus(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One of the corpus tables (``documents``, ``labels``, ``embeddings``, ...)."""
    return spark.read.parquet(source_path(source_dir, name))


class Workspace:
    """A fresh shared folder of one run; ``store`` cuts lineage with a written table."""

    def __init__(self, spark: SparkSession, job: str):
        self.folder = new_workspace(spark, job)
        self.stored = 0

    def store(self, df: DataFrame, *partition_by: str) -> DataFrame:
        self.stored += 1
        target = f"{self.folder}/{self.stored}"
        df.write.parquet(target, partitionBy=list(partition_by) or None)
        return df.sparkSession.read.schema(df.schema).parquet(target)
