"""Hand-computed cases for flows, concepts, lead banks, reconciliation, sampling and incremental builds."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from pyspark.sql import functions as F

from panelforge import store
from panelforge.operators.flows import ytd_to_quarterly
from panelforge.operators.quantiles import _of_whole_groups, exact_quantiles
from panelforge.plans import concepts as K
from panelforge.plans import historical, mortgage, ownership


def _flows(spark, rows):
    df = spark.createDataFrame(rows, "id int, y int, d date, v double")
    return [r["q"] for r in ytd_to_quarterly(df, ["id"], "y", "d", {"v": "q"}).orderBy("d").collect()]


def test_skipped_quarter_folds_into_next(spark):
    rows = [(1, 2020, dt.date(2020, 3, 31), 10.0), (1, 2020, dt.date(2020, 6, 30), 25.0), (1, 2020, dt.date(2020, 12, 31), 70.0), (1, 2021, dt.date(2021, 3, 31), 5.0)]
    assert _flows(spark, rows) == [10.0, 15.0, 45.0, 5.0]


def test_null_previous_counts_as_zero(spark):
    rows = [(1, 2020, dt.date(2020, 3, 31), 10.0), (1, 2020, dt.date(2020, 6, 30), None), (1, 2020, dt.date(2020, 9, 30), 40.0)]
    assert _flows(spark, rows) == [10.0, None, 40.0]


def test_prefix_fallback_and_sum_kinds(spark):
    df = spark.createDataFrame([("CONF", "7", None, None, None, None)], "rcfd2170 string, rcon2170 string, rcfd0081 string, rcfd0071 string, rcfd1754 string, rcfd1773 string")
    got = K.evaluate(df, K.BANK_BALANCE_SHEET, K.BANK_PREFIXES, []).first()
    assert got["assets"] == 7.0 and got["cash"] is None and got["securities"] == 0.0
    assert got["deposits"] is None and got["equity"] is None


def test_era_formula(spark):
    df = spark.createDataFrame([(2009, "1", "2"), (2010, "1", "2")], "year int, rcon6648 string, rconj473 string")
    r = K.Resolver(df.columns, K.BANK_PREFIXES)
    f = K.by_era("year", 2010, K.item("rcon6648"), K.item("rconj473"))
    assert [x[0] for x in df.select(f(r)).orderBy("year").collect()] == [1.0, 2.0]


def test_lead_bank_ties_go_to_smaller_id(spark):
    closure = spark.createDataFrame([(1, dt.date(2020, 3, 31), 3), (1, dt.date(2020, 3, 31), 2)], "root bigint, date date, subsidiary bigint")
    banks = spark.createDataFrame([(2, dt.date(2020, 3, 31), 100.0, 1.0), (3, dt.date(2020, 3, 31), 100.0, 2.0)], "id bigint, date date, assets double, equity double")
    got = ownership.pick_lead_bank(closure, banks, ["root", "date"], "root").first()
    assert got["lead_rssd"] == 2 and got["lead_equity"] == 1.0


def test_lead_bank_falls_back_to_filing_root(spark):
    closure = spark.createDataFrame([(1, dt.date(2020, 3, 31), 5)], "root bigint, date date, subsidiary bigint")
    banks = spark.createDataFrame([(1, dt.date(2020, 3, 31), 50.0, 4.0)], "id bigint, date date, assets double, equity double")
    got = ownership.pick_lead_bank(closure, banks, ["root", "date"], "root").first()
    assert got["lead_rssd"] == 1 and got["lead_assets"] == 50.0


def test_reconcile_tolerances(spark):
    ours = spark.createDataFrame([(1, dt.date(2020, 3, 31), 100.0), (2, dt.date(2020, 3, 31), 101.0), (3, dt.date(2020, 3, 31), 200.0)], "id_rssd int, date date, assets double")
    theirs = spark.createDataFrame([(1, dt.date(2020, 3, 31), 100.0), (2, dt.date(2020, 3, 31), 100.0), (3, dt.date(2020, 3, 31), 100.0)], "id_rssd int, date date, assets double")
    got = historical.reconcile(ours, theirs, {"assets": "assets"}).first()
    assert (got["within_1"], got["within_100"], got["both"]) == (1, 2, 3) and got["grade"] == "poor"


def test_exact_quantiles_match_interpolation(spark):
    df = spark.createDataFrame([(g, float(v)) for g in ("a", "b") for v in range(1, 11 if g == "a" else 5)] + [("c", None)], "g string, v double")
    got = {r["g"]: (r["q1"], r["med"]) for r in exact_quantiles(df, ["g"], "v", {"q1": 0.25, "med": 0.5}).collect()}
    assert got == {"a": (3.25, 5.5), "b": (1.75, 2.5)}


def test_sample_size_and_reproducibility(spark, sf_small):
    raw = spark.read.parquet(f"{sf_small}/loan_applications.parquet")
    a = mortgage.sample_per_year(raw, 50, 7)
    b = mortgage.sample_per_year(raw, 50, 7)
    counts = {r["activity_year"]: r["count"] for r in a.groupBy("activity_year").count().collect()}
    eligible = {r["activity_year"]: r["count"] for r in raw.where("trim(action_taken) = '1'").groupBy("activity_year").count().collect()}
    assert counts == {y: min(50, n) for y, n in eligible.items()}
    assert a.exceptAll(b).count() == 0
    assert a.where("trim(action_taken) <> '1'").count() == 0


def test_mortgage_panel_rebuilds_only_changed_years(spark, sf_tiny, tmp_path):
    raw = spark.read.parquet(f"{sf_tiny}/loan_applications.parquet")
    out = str(tmp_path / "pub")
    first = mortgage.build_mortgage_panel(spark, raw, out).count()
    assert first == raw.count()
    assert mortgage.pending_years(spark, raw, out).count() == 0
    late = raw.where("trim(activity_year) = '2019'").limit(3).withColumn("filed_at", F.lit(dt.datetime(2030, 1, 1)))
    grown = raw.unionByName(late)
    todo = [r["period"] for r in mortgage.pending_years(spark, grown, out).collect()]
    assert todo == [2019]
    assert mortgage.build_mortgage_panel(spark, grown, out).count() == first + 3


def test_refresh_status_and_rerun(spark, sf_tiny, tmp_path):
    raw = spark.read.parquet(f"{sf_tiny}/loan_applications.parquet")
    out = str(tmp_path / "pub")
    status = {r["year"]: r["status"] for r in mortgage.refresh_years(spark, raw, dt.datetime(2020, 1, 1), out).collect()}
    assert status[2024] == "new" and "loaded" in status.values()
    built = store.read_ledger(spark, out).count()
    mortgage.refresh_years(spark, raw, dt.datetime(2020, 1, 1), out)
    assert store.read_ledger(spark, out).count() == built
    latest = raw.agg(F.max("filed_at")).first()[0]
    again = mortgage.refresh_years(spark, raw, latest, out)
    assert again.where("status <> 'loaded'").count() == 0


def test_upsert_by_key_replaces_and_adds(spark, tmp_path):
    path = str(tmp_path / "t")
    store.upsert_by_key(spark, path, spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), ["k"])
    got = store.upsert_by_key(spark, path, spark.createDataFrame([(2, "B"), (3, "c")], "k int, v string"), ["k"])
    assert sorted(map(tuple, got.collect())) == [(1, "a"), (2, "B"), (3, "c")]


def test_loan_sample_presets_and_geography(spark, sf_small):
    raw = spark.read.parquet(f"{sf_small}/loan_applications.parquet")
    orig = mortgage.loan_sample(raw, "originated")
    assert orig.where("trim(action_taken) <> '1'").count() == 0
    std = mortgage.loan_sample(raw, "standard")
    assert std.count() <= mortgage.loan_sample(raw, "decided").count()
    county = raw.select(F.trim("county_code").alias("c")).where("length(c) = 5").first()["c"]
    in_county = mortgage.loan_sample(raw, "decided", county_fips=county)
    in_state = mortgage.loan_sample(raw, "decided", state=county[:2])
    assert 0 < in_county.count() <= in_state.count()


def test_five_class_race_scheme(spark):
    from panelforge.functions import codes as C

    df = spark.createDataFrame([("22", "5"), ("1", "3"), (None, "21"), ("3", "1")], "e string, r string")
    got = [r[0] for r in df.select(C.race_ethnicity_group5("e", "r")).collect()]
    assert got == ["Non-Hispanic White", "Black", "Asian", "Other/Missing"]


def test_system_totals_options(spark, sf_small):
    from panelforge.plans import call_reports

    raw = spark.read.parquet(f"{sf_small}/call_schedules.parquet")
    latest = call_reports.latest_filings(raw)
    q4 = call_reports.system_totals_of(latest, q4_only=True)
    assert q4.where(F.month("date") != 12).count() == 0
    big = call_reports.system_totals_of(latest, min_filers=10**9)
    assert big.count() == 0


def test_empty_register_builds_an_empty_panel(spark, sf_tiny, tmp_path):
    raw = spark.read.parquet(f"{sf_tiny}/loan_applications.parquet").limit(0)
    panel = mortgage.build_mortgage_panel(spark, raw, str(tmp_path / "pub"))
    assert panel.columns == mortgage.MORTGAGE_PANEL_COLUMNS and panel.count() == 0


def test_exact_quantiles_with_heavy_repeats_and_null_groups(spark):
    import random

    rnd = random.Random(3)
    # One value repeated across a third of the rows, a null group and a single-row group.
    rows = [("hot", 7.0)] * 300 + [("hot", float(rnd.randint(0, 50))) for _ in range(600)]
    rows += [(None, float(v)) for v in (5, 1, 1, 9)] + [("one", 2.5)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: (r["q1"], r["med"], r["p99"]) for r in exact_quantiles(df, ["g"], "v", {"q1": 0.25, "med": 0.5, "p99": 0.99}).collect()}

    def brute(vals, p):
        s = sorted(vals)
        pos = p * (len(s) - 1)
        lo, hi = int(pos // 1), -int(-pos // 1)
        return s[lo] + (s[hi] - s[lo]) * (pos - lo)

    for g in ("hot", None, "one"):
        vals = [v for k, v in rows if k == g]
        assert got[g] == pytest.approx((brute(vals, 0.25), brute(vals, 0.5), brute(vals, 0.99)))


def test_fintech_list_repeats_do_not_duplicate_loans(spark):
    cols = "activity_year string, action_taken string, loan_purpose string, agency_code string, respondent_id string"
    raw = spark.createDataFrame(
        [
            ("2012", "1", "1", "7", "123"),
            ("2015", "1", "3", "7", "123"),
            ("2015", "3", "1", "1", "555"),
            ("2016", "2", "1", "9", "777"),
        ],
        cols,
    )
    # Made-up adoption list for the test: lender 123 listed twice, adopting from 2014.
    fintech = spark.createDataFrame([("123", 7, 2014), ("0000000123", 7, 2016)], "respondent_id string, agency int, first_year int")
    got = {(r["lender_type"], r["action_taken"]): r["n"] for r in mortgage.outcome_shares_of(raw, fintech).collect()}
    assert got[("All", 1)] == 2 and got[("FinTech", 1)] == 1 and got[("Nonbank_NonFT", 1)] == 1
    assert got[("Bank", 3)] == 1 and got[("Bank", 2)] == 1


def test_exact_quantiles_shuffle_whole_groups_once(spark):
    counted = spark.range(1000).selectExpr("id % 90 as g", "double(id) as _v", "1L as _w")
    plan = _of_whole_groups(counted, ["g"], {"q1": 0.25, "med": 0.5})._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1


def test_exact_quantiles_of_split_and_whole_groups(spark):
    """Small groups beside one that is spread over partitions, with null keys and values that repeat."""
    rows = [("hot", None, float(i % 1777)) for i in range(4000)] + [(f"g{i % 300}", i % 2, i * 0.25) for i in range(1500)]
    rows += [(None, None, 1.0), (None, None, 2.0), (None, 1, None), ("g1", None, 7.0)]
    groups = {}
    for *key, value in rows:
        if value is not None:
            groups.setdefault(tuple(key), []).append(value)
    df = spark.createDataFrame(rows, "a string, b int, v double").repartition(3)
    got = exact_quantiles(df, ["a", "b"], "v", {"med": 0.5, "p90": 0.9}).collect()
    assert len(got) == len(groups)
    for r in got:
        assert [r.med, r.p90] == pytest.approx(np.quantile(groups[r.a, r.b], [0.5, 0.9]).tolist())
