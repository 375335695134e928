"""Restarts, late batches and repeated rows: stored tables must end up right whatever the order."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelforge import store
from panelforge.plans import (
    call_reports, lenders, mortgage,
)
from panelforge.streaming import mortgage_filings


def test_older_filing_never_replaces_newer(spark, sf_tiny, tmp_path):
    row = spark.read.parquet(f"{sf_tiny}/call_schedules.parquet").limit(1)

    def filed(day: int, income: str):
        return row.withColumn("loaded_at", F.lit(dt.datetime(2024, 6, day))).withColumn("riad4340", F.lit(income))

    path = str(tmp_path / "schedules")
    for batch in (filed(9, "june"), filed(2, "early"), filed(9, "june")):
        got = call_reports.apply_amendments(spark, batch, path).collect()
    assert [(r.riad4340, r.versions) for r in got] == [("june", 2)]


def test_refresh_keeps_finished_years(spark, sf_tiny, tmp_path, monkeypatch):
    raw = spark.read.parquet(f"{sf_tiny}/loan_applications.parquet")
    out, write, calls = str(tmp_path), mortgage.store.write_partitions, []

    def stops(df, path, *args, **options):
        if path.endswith("mortgage_panel"):
            calls.append(path)
            if len(calls) == 2:
                raise RuntimeError("stopped")
        write(df, path, *args, **options)

    monkeypatch.setattr(mortgage.store, "write_partitions", stops)
    with pytest.raises(RuntimeError):
        mortgage.refresh_years(spark, raw, dt.datetime(1990, 1, 1), out)
    finished = mortgage.store.read_ledger(spark, out).count()
    assert finished == mortgage.REFRESH_STEP
    monkeypatch.setattr(mortgage.store, "write_partitions", write)
    years = raw.select(F.trim("activity_year")).distinct().count()
    assert mortgage.pending_years(spark, raw, out).count() == years - finished
    mortgage.refresh_years(spark, raw, dt.datetime(1990, 1, 1), out)
    assert spark.read.parquet(f"{out}/mortgage_panel").count() == raw.count()


def test_stream_goes_on_in_a_new_session(spark, sf_tiny, tmp_path):
    raw = spark.read.parquet(f"{sf_tiny}/loan_applications.parquet")
    root = tmp_path / "raw"
    raw.coalesce(1).write.parquet(f"{root}/loan_applications.parquet")
    mortgage_filings.stream_mortgage_filings(spark, str(root)).count()
    raw.limit(40).coalesce(1).write.mode("append").parquet(f"{root}/loan_applications.parquet")
    before = spark.sparkContext.getCheckpointDir()
    spark.sparkContext.setCheckpointDir(str(tmp_path / "another session"))
    got = mortgage_filings.stream_mortgage_filings(spark, str(root))
    want = mortgage_filings.lender_counts(spark.read.parquet(f"{root}/loan_applications.parquet"))
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    if before:
        spark.sparkContext.setCheckpointDir(before)


def test_repeated_rows_are_drawn_one_by_one(spark, sf_small):
    raw = spark.read.parquet(f"{sf_small}/loan_applications.parquet").where("trim(activity_year) = '2019'").distinct()
    drawn = mortgage.sample_per_year(raw.unionByName(raw), 60, 3)
    assert drawn.count() == 60
    assert drawn.distinct().count() > 45


def test_missing_income_has_no_ratio(spark):
    rows = [("2012", "1", "1", "1", "1", i, "100") for i in ("50", "25", None, "NA")]
    names = "activity_year string, action_taken string, loan_purpose string, agency_code string, respondent_id string"
    got = mortgage.lender_type_summary_of(spark.createDataFrame(rows, names + ", income string, loan_amount string"))
    by = {r.lender_type: r for r in got.collect()}
    assert by["All"].loans == 4 and by["All"].median_lti == pytest.approx(3.0) and by["Bank"].mean_lti == pytest.approx(3.0)


def test_lender_is_named_after_its_smallest_id(spark, sf_tiny):
    xw = spark.read.parquet(f"{sf_tiny}/lender_crosswalk.parquet")
    loans = spark.read.parquet(f"{sf_tiny}/loan_applications.parquet").withColumn("lei", F.lit(None).cast("string"))
    loans = loans.limit(1).withColumns(
        {"activity_year": F.lit("2019"), "respondent_id": F.lit("7"), "agency_code": F.lit("1"), "action_taken": F.lit("1")}
    )
    base = xw.limit(1).withColumns(
        {"activity_year": F.lit(2019), "lei": F.lit(None).cast("string"), "respondent_id": F.lit("7"), "agency_code": F.lit(1)}
    )
    two = base.withColumns({"rssd_id": F.lit(5).cast("bigint"), "respondent_name": F.lit("Zed")}).unionByName(
        base.withColumns({"rssd_id": F.lit(9).cast("bigint"), "respondent_name": F.lit("Abe")})
    )
    assert [r.name for r in lenders.market_share_rank(loans, two, 2019).collect()] == ["Zed"]


def test_periods_with_other_columns_read_as_one_panel(spark, tmp_path):
    path = str(tmp_path / "panel")
    store.publish(spark.createDataFrame([(1, 2001, "x")], "a int, year int, old string"), path, ["year"])
    panel = store.publish(spark.createDataFrame([(1 << 40, 2.5, 2002)], "a bigint, fresh double, year int"), path, ["year"])
    assert sorted(panel.dtypes) == [("a", "bigint"), ("fresh", "double"), ("old", "string"), ("year", "int")]
    rows = {r.year: (r.a, r.old, r.fresh) for r in panel.collect()}
    assert rows == {2001: (1, "x", None), 2002: (1 << 40, None, 2.5)}
    with pytest.raises(ValueError, match="column a"):
        store.publish(spark.createDataFrame([("text", 2003)], "a string, year int"), path, ["year"])


def test_upsert_writes_only_the_periods_it_changes(spark, tmp_path):
    path, schema = str(tmp_path / "table"), "id int, quarter string, value string"

    def upsert(*rows):
        return store.upsert_by_key(spark, path, spark.createDataFrame(rows, schema), ["id", "quarter"], period="quarter")

    upsert((1, "20200331", "a"), (2, "20200331", "b"), (1, "20200630", "c"), (3, None, "d"))
    before = store.current_folders(spark, path)
    got = upsert((2, "20200331", "B"), (4, "20200930", "e"))
    assert {(r.id, r.quarter, r.value) for r in got.collect()} == {
        (1, "20200331", "a"), (2, "20200331", "B"), (1, "20200630", "c"), (3, None, "d"), (4, "20200930", "e")
    }
    after = store.current_folders(spark, path)
    assert {p for p in before if after[p] != before[p]} == {"quarter=20200331"}
    assert store.unused_folders(spark, path) == [f"{path}/version=000001/quarter=20200331"]
    assert upsert().count() == 5 and store.current_folders(spark, path) == after


def test_object_store_folders_do_not_depend_on_the_working_folder(spark, tmp_path, monkeypatch):
    here = store.full_path(spark, "s3a://bucket/raw/")
    monkeypatch.chdir(tmp_path)
    assert store.full_path(spark, "s3a://bucket/raw") == here == "s3a://bucket/raw"
    assert store.full_path(spark, "raw") == store.full_path(spark, f"file://{tmp_path}/raw") == f"{tmp_path}/raw"


def test_amendments_shuffle_whole_filings_once(spark):
    raw = spark.createDataFrame([("1", "20200331", None, "5")], "idrssd string, report_date string, loaded_at timestamp, riad4340 string")
    batch = call_reports._with_filings(raw)
    merged = call_reports.merge_filings(spark.createDataFrame([], batch.schema), batch)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 2  # the filings, and their hashes


def test_amendments_count_repeats_once_and_skip_rows_without_a_key(spark, tmp_path):
    schema, path = "idrssd string, report_date string, loaded_at timestamp, riad4340 string", str(tmp_path / "filings")
    day = [dt.datetime(2020, 5, n) for n in range(1, 4)]
    keyless = spark.createDataFrame([(None, "20200331", day[0], "1"), ("1", None, day[0], "1")], schema)
    assert call_reports.apply_amendments(spark, keyless, path).count() == 0
    rows = [("1", "20200331", day[0], "1")] * 3 + [("1", "20200331", day[2], None), ("2", "20200331", day[0], "4")]
    call_reports.apply_amendments(spark, spark.createDataFrame(rows, schema).unionByName(keyless), path)
    again = spark.createDataFrame([rows[0], ("1", "20200331", day[1], "2")], schema)
    got = {tuple(r) for r in call_reports.apply_amendments(spark, again, path).collect()}
    assert got == {("1", "20200331", day[2], None, 3), ("2", "20200331", day[0], "4", 1)}
