"""Named input tables stored as one Parquet file (or folder) each under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; Parquet gives column pruning and filter pushdown."""
    return spark.read.parquet(table_path(folder, name))
