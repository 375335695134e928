"""Physical-plan properties: pruning, pushdown, join keys and no Python in the query path."""

from __future__ import annotations

import pytest

from panelforge.plans import call_reports, lenders, mortgage, ownership, rates


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lender_link_joins_on_the_lender_key(spark, sf_small):
    plan = _plan(lenders.link_loans_to_lenders(spark, sf_small))
    join = next(line for line in plan.splitlines() if "HashJoin" in line or "SortMergeJoin" in line)
    assert "_key" in join and "_kind" in join and "_year" in join


def test_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(mortgage.origination_volume(spark, sf_small))
    schema = plan[plan.index("ReadSchema") :].split("\n")[0]
    assert "income" not in schema and "lei" not in schema and "loan_purpose" in schema


def test_published_panel_prunes_years(spark, sf_small):
    panel = mortgage.mortgage_panel(spark, sf_small).where("year = 2020")
    assert "PartitionFilters: [isnotnull(year" in _plan(panel)


def test_bank_panel_shuffles_once(spark, sf_small):
    plan = _plan(call_reports.bank_panel(spark, sf_small))
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize(
    "query",
    [
        mortgage.denial_rates,
        lenders.holder_lending_rollup,
        call_reports.net_interest_margin,
        ownership.active_relationships,
        rates.quarterly_rate_series,
    ],
)
def test_no_python_evaluation(spark, sf_small, query):
    plan = _plan(query(spark, sf_small))
    assert "EvalPython" not in plan and "MapInPandas" not in plan and "FlatMapGroupsInPandas" not in plan


def _hot_period_rows(spark, n: int = 40_000):
    from pyspark.sql import functions as F

    # A third of the rows share one period; the rest spread over six others.
    return spark.range(0, n, numPartitions=6).select(
        F.when(F.col("id") % 3 == 0, F.lit(2020)).otherwise(F.col("id") % 6 + 2000).cast("int").alias("year"),
        F.col("id"),
    )


def test_period_writes_rebalance_without_a_sampling_pass(spark):
    from panelforge import store

    plan = _plan(store.cluster_by_period(_hot_period_rows(spark), ["year"]))
    assert "REBALANCE_PARTITIONS_BY_COL" in plan and "rangepartitioning" not in plan


def test_period_writes_fall_back_to_range_partitioning_without_adaptive_execution(spark):
    from panelforge import store

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(store.cluster_by_period(_hot_period_rows(spark), ["year"]))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "rangepartitioning(year" in plan


def test_period_writes_keep_every_row_of_a_hot_period(spark, tmp_path):
    from panelforge import store

    rows = _hot_period_rows(spark)
    path = str(tmp_path / "panel")
    store.write_partitions(rows, path, ["year"])
    back = spark.read.parquet(path)
    expected = {r["year"]: r["count"] for r in rows.groupBy("year").count().collect()}
    assert {r["year"]: r["count"] for r in back.groupBy("year").count().collect()} == expected
    assert back.select("id").distinct().count() == rows.count()


@pytest.mark.parametrize("query", [lenders.lender_link_rate, lenders.holder_lending_rollup])
def test_lender_rollups_join_one_row_per_lender_key(spark, sf_small, query):
    lines = _plan(query(spark, sf_small)).splitlines()
    join_at = next(i for i, line in enumerate(lines) if "HashJoin" in line or "SortMergeJoin" in line)
    streamed = next(line for line in lines[join_at + 1 :] if "HashAggregate" in line or "Scan" in line)
    assert "HashAggregate(keys=[_year" in streamed and "_key" in streamed


def test_exact_quantiles_count_values_before_sorting(spark):
    from pyspark.sql import functions as F

    from panelforge.operators.quantiles import exact_quantiles

    rows = spark.range(0, 5000, numPartitions=4).select((F.col("id") % 3).alias("g"), (F.col("id") % 50).cast("double").alias("v"))
    captured = {}
    original = type(rows).checkpoint

    def spy(self, eager=True):
        captured["plan"] = self._jdf.queryExecution().executedPlan().toString()
        return original(self, eager)

    type(rows).checkpoint = spy
    try:
        exact_quantiles(rows, ["g"], "v", {"median": 0.5}).collect()
    finally:
        type(rows).checkpoint = original
    plan = captured["plan"]
    assert plan.index("rangepartitioning") < plan.index("HashAggregate(keys=[g") and "partial_count" in plan
