"""Deposit-rate and small-business queries against reference SQL, plus layout cases."""

from __future__ import annotations

import pytest

from panelforge.plans import rates, small_business

QUERIES = {
    "rate_tier_profile": rates.rate_tier_profile,
    "build_deposit_rate_panel": rates.build_deposit_rate_panel,
    "rate_dispersion": rates.rate_dispersion,
    "product_rate_pivot": rates.product_rate_pivot,
    "quarterly_rate_series": rates.quarterly_rate_series,
    "branch_rate_fanout": rates.branch_rate_fanout,
    "deposit_weighted_rate_by_state": rates.deposit_weighted_rate_by_state,
    "check_rate_ranges": rates.check_rate_ranges,
    "build_small_business_panel": small_business.build_small_business_panel,
    "size_band_totals": small_business.size_band_totals,
    "check_detail_sums": small_business.check_detail_sums,
}


def test_mandatory_tier_kept_without_rows(spark):
    import datetime as dt

    quotes = spark.createDataFrame(
        [(i, "P1", "d", dt.date(2020, 1, 1)) for i in range(9)] + [(9, "P2", "rare ", dt.date(2020, 1, 1))],
        "accountnumber bigint, prd_typ_join string, productdescription string, datesurveyed date",
    )
    mandatory = spark.createDataFrame([(2020, "P3", "must")], "year int, prd_typ_join string, description string")
    got = {(r["prd_typ_join"], r["description"]): r for r in rates.profile_tiers(quotes, 0.5, mandatory).collect()}
    assert got[("P2", "rare")]["retained"] is False and got[("P1", "d")]["retained"] is True
    assert got[("P3", "must")]["rows"] == 0 and got[("P3", "must")]["retained"] is True
