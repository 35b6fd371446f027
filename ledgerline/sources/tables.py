"""Scans of the raw sources and the stored tables the jobs write.

Sources are Parquet datasets named ``<name>.parquet`` under a source folder;
every scan uses a declared schema so that Catalyst prunes columns and pushes
filters into the Parquet reader.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerline.sources.schemas import SOURCES


def scan_source(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """Read a declared raw table."""
    return spark.read.schema(schema).parquet(location)


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one of the known raw sources (``raw_deals``, ``feed_payloads``, ...)."""
    return scan_source(spark, source_path(source_dir, name), SOURCES[name])


def shared_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and lineage cuts.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session may
    fall back to a private temporary folder, which it then also registers as
    its checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="ledgerline-")
    spark.sparkContext.setCheckpointDir(os.path.join(root, "checkpoints"))
    return root


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared root."""
    return f"{shared_root(spark)}/ledgerline/{job}/{uuid.uuid4().hex}"
