"""Mortgage summaries against their reference SQL, on generated and odd-row tables."""

from __future__ import annotations

import pytest

from panelforge.plans import mortgage, reference_sql
from tests.compare import assert_same, duckdb_result

QUERIES = {
    "origination_volume": mortgage.origination_volume,
    "denial_rates": mortgage.denial_rates,
    "denial_rates_by_race": mortgage.denial_rates_by_race,
    "loan_type_shares": mortgage.loan_type_shares,
    "code_frequency_table": mortgage.code_frequency_table,
    "compare_code_frequencies": mortgage.compare_code_frequencies,
    "loan_amount_distribution": mortgage.loan_amount_distribution,
    "loan_indicator_means": mortgage.loan_indicator_means,
    "lender_type_summary": mortgage.lender_type_summary,
    "outcome_shares": mortgage.outcome_shares,
    "build_mortgage_panel": mortgage.mortgage_panel,
    "refresh_mortgage_years": mortgage.refresh_mortgage_years,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_matches_reference(spark, request, name, which):
    root = request.getfixturevalue(which)
    assert_same(QUERIES[name](spark, root), duckdb_result(reference_sql(name), root))
