"""Queries that follow banks and lenders over time or across sources, against reference SQL and small cases."""

from __future__ import annotations

import pytest

from panelforge.plans import  historical, lenders, quality, reference_sql, small_business, statements
from tests.compare import assert_same, duckdb_result

QUERIES = {
    "lender_history_across_id_change": lenders.lender_history_across_id_change,
    "small_business_area_totals": small_business.small_business_area_totals,
    "check_panel_limits": quality.check_panel_limits,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_matches_reference(spark, request, name, which):
    root = request.getfixturevalue(which)
    assert_same(QUERIES[name](spark, root), duckdb_result(reference_sql(name), root))


def test_schedules_join_on_their_latest_filings(spark):
    keys = "idrssd string, report_date string, loaded_at int"
    names = "fi_name string, fi_city string, fi_state string, fi_zip string, filing_type string"
    por = spark.createDataFrame([("1", "20200331", 1, "A", "B", "TX", "7", "041")], f"{keys}, {names}")
    loans = spark.createDataFrame(
        [("1", "20200331", 1, "10", None), ("1", "20200331", 2, "12", "3"), ("2", "20200331", 1, "CONF", "5")],
        f"{keys}, rcon1766 string, rcfd1763 string",
    )
    income = spark.createDataFrame([("1", "20200331", 1, "4"), ("1", "20200630", 1, "9")], f"{keys}, riad4079 string")
    panel = statements.bank_statements(statements.join_schedules([por, loans, income]))
    got = {(r["id_rssd"], r["date"].month): r for r in panel.collect()}
    assert len(got) == 3
    assert got[1, 3]["ln_ci"] == 12 and got[1, 3]["nm_lgl"] == "A" and got[1, 3]["assets"] is None
    assert got[2, 3]["ln_ci"] == 5 and got[2, 3]["nm_lgl"] is None
    assert got[1, 6]["ytdnonint_inc"] == 9 and got[1, 6]["q_nonint_inc"] == 5


def test_concepts_are_complete_and_named_once():
    for concepts, count in ((statements.BANK_CONCEPTS, 103), (statements.HOLDING_CONCEPTS, 41)):
        names = [c.name for c in concepts]
        assert len(names) == len(set(names)) == count, len(names)


def test_curated_history_reaches_back_and_disagrees_in_places(spark, sf_small):
    spliced = historical.splice_asset_sources(spark, sf_small)
    first = {r["source"]: r["y"] for r in spliced.groupBy("source").agg({"date": "min"}).toDF("source", "y").collect()}
    assert first["historical"].year < 2001 <= first["filings"].year
    rates = [r["match_rate"] for r in historical.reconcile_bank_panels(spark, sf_small).collect()]
    assert len(rates) == len(historical.SHARED_VARIABLES) and 0.5 < min(rates) < 1.0


def test_control_totals_add_up_instalments(spark):
    layout = "table_id string, activity_year long, report_level string, " + ", ".join(f"v{i} long" for i in range(1, 9))
    records = spark.createDataFrame([("A1-1", 2020, "200", 1, 10, 2, 20, None, 30, 4, 40)], layout)
    published = spark.createDataFrame(
        [("A1-1", 2020, "total_num", 1), ("A1-1", 2020, "total_num", 2), ("A1-1", 2020, "total_amt", 61)],
        "table_id string, activity_year int, field string, published long",
    )
    got = {r["field"]: (r["ours"], r["published"], r["status"]) for r in small_business.control_totals(records, published).collect()}
    assert got["total_num"] == (3, 3, "ok") and got["total_amt"] == (60, 61, "fail") and got["num_loans_250k_1m"][0] == 0


def test_published_statistics_meet_ours(spark, sf_small):
    rows = quality.compare_to_published(spark, sf_small).collect()
    published = [r for r in rows if r["published"] is not None and r["group"] != "FinTech"]
    assert published and not [r for r in published if r["ours"] is None]
    assert all(0 <= r["ours"] <= 1 for r in rows if r["statistic"].endswith("_share") and r["ours"] is not None)
