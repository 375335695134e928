"""Keeping one row per key: the latest filing, or the largest value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order_col``.

    Implemented as ``max(struct(order_col, other cols))`` rather than a ranked
    window, so every task reduces its rows before the shuffle. Where rows hold
    text, Spark sorts them within each task for it. Distinct rows that tie on
    ``order_col`` have a fixed winner (the largest remaining values). Exact
    repeats collapse.
    """
    others = [c for c in df.columns if c not in keys and c != order_col]
    packed = F.struct(F.col(order_col).alias("__o"), *[F.col(c) for c in others])
    best = df.groupBy(*keys).agg(F.max(packed).alias("__w"))
    return best.select(*keys, *[F.col(f"__w.{c}").alias(c) for c in others], F.col("__w.__o").alias(order_col)).select(
        *df.columns
    )


def largest_per_key(df: DataFrame, keys: list[str], value: F.Column) -> DataFrame:
    """One row per ``keys``: the row with the largest ``value`` (NULL values lose)."""
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(value.isNotNull().alias("__has"), value.alias("__v"), *[F.col(c) for c in others])
    best = df.groupBy(*keys).agg(F.max(packed).alias("__w"))
    return best.select(*keys, *[F.col(f"__w.{c}").alias(c) for c in others]).select(*df.columns)
