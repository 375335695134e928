"""Year-to-date figures to quarterly flows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ytd_to_quarterly(
    df: DataFrame, entity: list[str | Column], year: str | Column, order: str | Column, ytd: dict[str, str]
) -> DataFrame:
    """Add one quarterly flow per year-to-date column: value minus the previous row's value.

    ``ytd`` maps year-to-date columns to flow names. The previous row is the
    entity's preceding available filing in the same calendar year; a missing
    previous filing or a NULL previous value counts as 0, so a skipped quarter
    folds into the next one and Q1 equals its own value. A NULL value gives a
    NULL flow. The window is partitioned by (entity, year), so no task holds
    more than one entity-year.
    """
    w = Window.partitionBy(*entity, year).orderBy(order)
    flows = [(F.col(c) - F.coalesce(F.lag(c).over(w), F.lit(0.0))).alias(name) for c, name in ytd.items()]
    return df.select("*", *flows)
