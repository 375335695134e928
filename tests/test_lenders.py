"""Lender crosswalk and linking against reference SQL."""

from __future__ import annotations

import pytest

from panelforge.plans import lenders, reference_sql
from tests.compare import assert_same, duckdb_result

QUERIES = {
    "build_lender_crosswalk": lenders.build_lender_crosswalk,
    "link_loans_to_lenders": lenders.link_loans_to_lenders,
    "lender_link_rate": lenders.lender_link_rate,
    "holder_lending_rollup": lenders.holder_lending_rollup,
    "lender_market_share_rank": lenders.lender_market_share_rank,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_matches_reference(spark, request, name, which):
    root = request.getfixturevalue(which)
    assert_same(QUERIES[name](spark, root), duckdb_result(reference_sql(name), root))


def test_link_keeps_row_count(spark, sf_small):
    linked = lenders.link_loans_to_lenders(spark, sf_small)
    raw = spark.read.parquet(f"{sf_small}/loan_applications.parquet")
    assert linked.count() == raw.count()
