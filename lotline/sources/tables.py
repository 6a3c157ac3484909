"""Loading the ingestion tables and locating shared work folders."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Tables:
    """Parquet tables under one folder, one ``<name>.parquet`` per table.

    Tables that also lie below ``logs`` (named in ``log_tables``) are read from there.
    Reads are lazy; Catalyst prunes columns and pushes filters into each scan.
    """

    def __init__(self, spark: SparkSession, base_dir: str, logs: str | None = None, log_tables=()):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")
        self.logs = logs
        self.log_tables = log_tables

    def path(self, name: str) -> str:
        return f"{self.logs if name in self.log_tables else self.base_dir}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory); a job never falls back to a machine-local temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    base = base[len("file:"):] if base.startswith("file:") else base
    path = os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")
    os.makedirs(path, exist_ok=True)
    return path


def single_value(df: DataFrame, column: str):
    """The value of ``column`` in a DataFrame known to hold at most one row."""
    rows = df.select(column).limit(2).collect()
    if len(rows) > 1:
        raise ValueError(f"expected at most one row for {column}")
    return rows[0][0] if rows else None


def bounded_rows(df: DataFrame, max_rows: int) -> list:
    """Collect a small fixed table, refusing one that has outgrown its bound."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"table has more than {max_rows} rows; use the join form")
    return rows


def with_lineage(df: DataFrame) -> DataFrame:
    """Add the file path of each row from the scan metadata."""
    return df.withColumn("src_path", F.col("_metadata.file_path"))
