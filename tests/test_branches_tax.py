"""Branch deposit and tax queries against reference SQL, plus hand-computed cases."""

from __future__ import annotations

import pytest

from panelforge.functions import parse as P


def test_suppressed_number_cases(spark):
    df = spark.createDataFrame([("* 12",), ("**",), ("--",), ("1,200",), ("N/A",), ("",)], "v string")
    got = [r[0] for r in df.select(P.parse_suppressed_number("v")).collect()]
    assert got == [12, None, None, None, None, None]
