"""Streaming lender counts: equal to the batch answer, and restart-safe."""

from __future__ import annotations

import os
import shutil

from panelforge.plans import reference_sql
from panelforge.streaming import mortgage_filings as S
from tests.compare import assert_same, duckdb_result


def test_stream_matches_reference(spark, sf_small):
    assert_same(S.stream_mortgage_filings(spark, sf_small), duckdb_result(reference_sql("stream_mortgage_filings"), sf_small))


def test_late_files_update_counts_and_rerun_is_idempotent(spark, sf_tiny, tmp_path):
    raw = spark.read.parquet(f"{sf_tiny}/loan_applications.parquet")
    schema = raw.schema
    arrivals = tmp_path / "arrivals"
    arrivals.mkdir()
    early = raw.where("filed_at < '2019-01-01'")
    late = raw.where("filed_at >= '2019-01-01'")
    early.coalesce(1).write.parquet(str(tmp_path / "early"))
    late.coalesce(1).write.parquet(str(tmp_path / "late"))
    src = str(arrivals)
    ck, sink = str(tmp_path / "ck"), str(tmp_path / "sink")
    for part in ("early", "late"):
        f = next(p for p in os.listdir(tmp_path / part) if p.endswith(".parquet"))
        shutil.copy(tmp_path / part / f, arrivals / f"{part}.parquet")
        S.run_stream(spark, src, schema, ck, sink)
    S.run_stream(spark, src, schema, ck, sink)
    got = S.read_counts(spark, sink)
    want = S.lender_counts(raw)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
