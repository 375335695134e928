"""Bank and holding-company queries against reference SQL."""

from __future__ import annotations

import pytest

from panelforge.plans import call_reports, holding, reference_sql
from tests.compare import assert_same, duckdb_result

QUERIES = {
    "build_call_report_panel": call_reports.build_call_report_panel,
    "ytd_to_quarterly": call_reports.ytd_to_quarterly_flows,
    "net_interest_margin": call_reports.net_interest_margin,
    "system_totals": call_reports.system_totals,
    "largest_banks": call_reports.largest_banks,
    "bank_history": call_reports.bank_history,
    "latest_snapshot": call_reports.latest_snapshot,
    "apply_call_report_amendments": call_reports.apply_call_report_amendments,
    "search_institution_names": call_reports.search_institution_names,
    "build_holding_company_panel": holding.build_holding_company_panel,
    "holding_to_bank_asset_ratio": holding.holding_to_bank_asset_ratio,
    "consolidation_gap": holding.consolidation_gap,
    "listed_company_assets": holding.listed_company_assets,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_matches_reference(spark, request, name, which):
    root = request.getfixturevalue(which)
    assert_same(QUERIES[name](spark, root), duckdb_result(reference_sql(name), root))


def test_flows_sum_to_q4_ytd(spark, sf_small):
    """Where a bank filed all four quarters with values, its flows add up to the Q4 year-to-date figure."""
    from pyspark.sql import functions as F

    panel = call_reports.bank_panel(spark, sf_small).withColumn("y", F.year("date"))
    full = panel.groupBy("id_rssd", "y").agg(
        F.count("ytdnetinc").alias("n"),
        F.sum("q_netinc").alias("flows"),
        F.max(F.when(F.month("date") == 12, F.col("ytdnetinc"))).alias("q4"),
    )
    bad = full.where((F.col("n") == 4) & F.col("q4").isNotNull() & (F.abs(F.col("flows") - F.col("q4")) > 1e-6))
    assert bad.count() == 0
