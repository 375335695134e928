"""Quality checks against reference SQL; ledger, registry and inventory behaviour."""

from __future__ import annotations

import pytest

from panelforge.plans import catalog, quality, reference_sql
from tests.compare import assert_same, duckdb_result

QUERIES = {
    "check_code_lengths": quality.check_code_lengths,
    "check_null_rates": quality.check_null_rates,
    "check_row_counts": quality.check_row_counts,
    "check_amount_ranges": quality.check_amount_ranges,
    "schema_audit": quality.schema_audit,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_matches_reference(spark, request, name, which):
    root = request.getfixturevalue(which)
    assert_same(QUERIES[name](spark, root), duckdb_result(reference_sql(name), root))


def test_ledger_has_one_row_per_period_and_upserts(spark, sf_tiny):
    first = catalog.build_ledger(spark, sf_tiny).toPandas()
    assert not first.duplicated(["panel", "period"]).any()
    raw_rows = spark.read.parquet(f"{sf_tiny}/loan_applications.parquet").count()
    assert first[first.panel == "loans"]["rows"].sum() == raw_rows
    again = catalog.build_ledger(spark, sf_tiny).toPandas()
    assert len(again) == len(first) and (again["built_at"].min() >= first["built_at"].min())


def test_register_panels_exposes_published_files(spark, sf_tiny):
    listing = {r["name"]: r["rows"] for r in catalog.register_panels(spark, sf_tiny).collect()}
    assert set(catalog.published_panels()) < set(listing)
    joined = spark.sql("SELECT count(*) FROM bank_panel b JOIN holding_panel h ON b.date = h.date").first()[0]
    assert joined > 0
    for name in catalog.published_panels():
        assert all("/panelforge/" in f for f in spark.table(name).inputFiles()), name


def test_row_count_warns_off_published(spark, sf_small):
    loans = spark.read.parquet(f"{sf_small}/loan_applications.parquet")
    holding = spark.read.parquet(f"{sf_small}/holding_filings.parquet")
    got = quality.row_counts(loans, holding, {2020: 1}).where("panel = 'loans' AND period = '2020'").first()
    assert got["status"] == "warn"


def test_file_inventory_picks_largest_per_period(spark, tmp_path):
    (tmp_path / "call_2020_a.txt").write_text("x" * 10)
    (tmp_path / "call_2020_b.txt").write_text("x" * 20)
    (tmp_path / "readme.txt").write_text("no period here")
    inv = catalog.file_inventory_of(spark, str(tmp_path)).toPandas()
    assert len(inv) == 3
    chosen = inv[inv.chosen]
    assert list(chosen["name"]) == ["call_2020_b.txt"] and chosen["sha256"].str.len().iloc[0] == 64
    assert inv[inv.name == "readme.txt"]["period"].isna().all()


def test_compare_to_published_differences(spark):
    ours = spark.createDataFrame([("Bank", "loans", 10.0)], "group string, statistic string, value double")
    pub = spark.createDataFrame([("Bank", "loans", 12.0)], "group string, statistic string, value double")
    got = quality.compare_with_published(ours, pub).first()
    assert got["difference"] == -2.0 and got["published"] == 12.0


def test_pending_files_statuses(spark):
    import datetime as dt

    inv = spark.createDataFrame(
        [("a", 10, dt.datetime(2024, 1, 1, 0, 0, 1)), ("b", 10, dt.datetime(2024, 1, 1, 0, 0, 5)), ("c", 11, dt.datetime(2024, 1, 1)), ("d", 1, dt.datetime(2024, 1, 1))],
        "path string, size bigint, modified timestamp",
    )
    done = spark.createDataFrame(
        [("a", 10, dt.datetime(2024, 1, 1)), ("b", 10, dt.datetime(2024, 1, 1)), ("c", 10, dt.datetime(2024, 1, 1))],
        "path string, size bigint, modified timestamp",
    )
    got = {r["path"]: (r["status"], r["rebuild"]) for r in catalog.pending_files(inv, done).collect()}
    assert got == {"a": ("loaded", False), "b": ("changed", True), "c": ("changed", True), "d": ("new", True)}
    assert all(r["rebuild"] for r in catalog.pending_files(inv, done, force=True).collect())
