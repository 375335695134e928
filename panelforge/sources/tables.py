"""Reading the raw tables the loaders receive.

Each raw table is one Parquet dataset under a root folder. Readers select the
columns a job needs right after the scan so the Parquet reader prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Location of raw table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Raw table ``name`` under ``root``, optionally pruned to ``columns``."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df
