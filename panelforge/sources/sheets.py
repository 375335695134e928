"""Sheet rows reshaped into tables: named columns, and report-style tax sheets.

Sheets come as one row per sheet row: ``file``, ``row`` (from 1) and ``cells``, an array of text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.functions import parse as P


def header_table(cells: DataFrame, key: str) -> DataFrame:
    """Turn sheet rows into named columns using each file's first row as the header.

    Files whose header lacks ``key`` (case ignored) are skipped. The result
    has one row per data row with a map from header name to cell text.
    """
    headers = cells.where(F.col("row") == 1).select(
        "file", F.transform("cells", lambda c: F.lower(F.trim(c))).alias("names")
    ).where(F.array_contains("names", key.lower()))
    body = cells.where(F.col("row") > 1).join(headers, "file")
    size = F.least(F.size("names"), F.size("cells"))
    return body.select(
        "file",
        "row",
        F.map_from_arrays(F.slice("names", 1, size), F.slice("cells", 1, size)).alias("values"),
    )


# Report-style tax sheets: cell position -> field, for sheets under 30 columns and for wider ones.
REPORT_NARROW = {1: "n1", 4: "a00100", 5: "n00200", 6: "a00200"}
REPORT_WIDE = {
    1: "n1", 4: "a00100", 5: "n00200", 6: "a00200",
    9: "n00600", 10: "a00600", 11: "n01000", 12: "a01000",
    13: "n00900", 14: "a00900",
}
REPORT_FIELDS = ["n1", "a00100", "n00200", "a00200", "n00600", "a00600", "n01000", "a01000", "n00900", "a00900"]


def extract_report_rows(cells: DataFrame) -> DataFrame:
    """ZIP rows of report-style sheets with suppression-aware numbers.

    A file's layout is chosen by its widest row (30 cells or more is the wide
    layout); only rows whose first cell is a ZIP are kept. Fields a layout
    lacks are NULL.
    """
    width = cells.groupBy("file").agg(F.max(F.size("cells")).alias("_w"))
    rows = cells.join(width, "file").withColumn("zipcode", P.parse_zip(F.get("cells", 0))).where(F.col("zipcode").isNotNull())

    def field(name: str) -> F.Column:
        wide = next((i for i, f in REPORT_WIDE.items() if f == name), None)
        narrow = next((i for i, f in REPORT_NARROW.items() if f == name), None)
        w = P.parse_suppressed_number(F.get("cells", wide)) if wide is not None else F.lit(None)
        n = P.parse_suppressed_number(F.get("cells", narrow)) if narrow is not None else F.lit(None).cast("bigint")
        return F.when(F.col("_w") >= 30, w).otherwise(n).cast("bigint").alias(name)

    return rows.select("file", "zipcode", *[field(f) for f in REPORT_FIELDS])
