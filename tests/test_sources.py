"""Round trips for the raw-file readers and hand-built cases for column rules.

All files here are made up for the tests and written to a fresh temporary folder.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from panelforge.functions import codes as C
from panelforge.functions import parse as P
from panelforge.sources import sheets


def test_lenient_casts(spark):
    df = spark.createDataFrame([(" 12 ",), ("12.0",), ("",), ("x",), ("1d",)], "v string")
    got = [r[0] for r in df.select(P.to_long("v")).collect()]
    assert got == [12, 12, None, None, None]


def test_dates_and_quarters(spark):
    df = spark.createDataFrame([("20200131", "02/29/2020", -1), ("99991231", "13/01/20", 0), ("bad", "01/02/69", 259)], "a string, b string, n int")
    got = df.select(P.parse_yyyymmdd("a"), P.parse_mdy("b"), P.quarter_index_to_date("n")).collect()
    assert got[0] == (dt.date(2020, 1, 31), dt.date(2020, 2, 29), dt.date(1959, 12, 31))
    assert got[1] == (dt.date(9999, 12, 31), None, dt.date(1960, 3, 31))
    assert got[2] == (None, dt.date(1969, 1, 2), dt.date(2024, 12, 31))


def test_zip_and_codes(spark):
    df = spark.createDataFrame([("1001.0", " Refinancing ", "0", "3"), ("501", "3", "5", "1"), ("Total", "odd", None, None)], "z string, p string, d string, a string")
    got = df.select(P.parse_zip("z"), C.harmonize_purpose("p"), C.harmonize_denial_reason("d"), C.harmonize_preapproval("a")).collect()
    assert got == [("01001", "3", "10", "2"), (None, "3", "5", "1"), (None, "odd", None, None)]


def test_fips_by_era(spark):
    df = spark.createDataFrame([(2016, "6", "37", "614.00"), (2018, "06", "06037", "06037061400"), (2016, "6", "37", "NA")], "y int, s string, c string, t string")
    got = df.select(C.loan_county_fips(F.col("y"), "s", "c"), C.loan_tract_fips(F.col("y"), "s", "c", "t")).collect()
    assert got == [("06037", "06037061400"), ("06037", "06037061400"), ("06037", None)]


def test_label_map_and_latest_identifier(spark):
    df = spark.createDataFrame([(" Manufactured Housing ", "", "LEI2"), ("1", "LEI1", None)], "pt string, lei_2019 string, lei_2020 string")
    got = df.select(C.label_to_code("pt", C.PROPERTY_TYPE_LABELS), C.latest_identifier(df.columns)).collect()
    assert got == [("2", "LEI2"), ("1", "LEI1")]


def test_sheet_rows_become_tables(spark):
    rows = [("zip", 1, ["ZIPCODE", "N1"]), ("zip", 2, ["1001", "**", None, None, "250"]), ("notes", 1, ["remark"])]
    cells = spark.createDataFrame(rows, "file string, row int, cells array<string>")
    named = sheets.header_table(cells, "zipcode").collect()
    assert [r["values"]["zipcode"] for r in named] == ["1001"]
    got = sheets.extract_report_rows(cells).collect()
    assert [(r["zipcode"], r["n1"], r["a00100"]) for r in got] == [("01001", None, 250)]
