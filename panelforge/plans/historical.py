"""Curated long-run bank statements: loading, reconciling with the harmonized panel, splicing.

The curated table already holds harmonized variables; only its quarter, a
count since 1960Q1, needs decoding. Reconciliation compares the curated
values with the panel built here, variable by variable, in one join and one
aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge import store
from panelforge.functions import parse as P
from panelforge.operators.latest import largest_per_key
from panelforge.plans.call_reports import bank_panel
from panelforge.sources.tables import read_table

CURATED = "curated_statements"
# Variables that the curated statements and the bank panel share.
SHARED_VARIABLES = [
    "assets",
    "equity",
    "ln_tot",
    "cash",
    "securities",
    "deposits",
    "qtr_avg_assets",
    "ytdint_inc",
    "ytdint_exp",
    "ytdint_inc_net",
    "ytdnetinc",
    "ytdllprov",
    "num_employees",
]
# Year from which filings replace the curated history in a spliced series.
SPLICE_CUTOVER_YEAR = 2001
# Match-rate grades of a reconciled variable (share of pairs within 1 thousand dollars).
MATCH_GRADES = [(0.99, "excellent"), (0.95, "good"), (0.80, "fair")]


def decode_statements(raw: DataFrame) -> DataFrame:
    """Curated rows with their quarter-end ``date``, one per bank and quarter.

    Exact repeats collapse; of different rows for one quarter the one with the largest assets stays.
    """
    dated = raw.select("id_rssd", P.quarter_index_to_date("quarter").alias("date"), *SHARED_VARIABLES)
    return largest_per_key(dated, ["id_rssd", "date"], F.col("assets"))


def build_historical_statements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the curated balance sheets and income statements, one partition per year."""
    path = f"{store.output_root(spark, sf_dir)}/historical_statements"
    table = decode_statements(read_table(spark, sf_dir, CURATED))
    return store.publish(table.withColumn("year", F.year("date")), path, ["year"]).select(*table.columns)


def reconcile(ours: DataFrame, theirs: DataFrame, pairs: dict[str, str], keys: list[str] = ["id_rssd", "date"]) -> DataFrame:
    """Per variable pair: joined rows, pairs with both values, matches within 1 and 100, mean absolute
    and relative differences, and a grade from the share within 1.

    ``pairs`` maps our column to theirs. One join, then the pairs are
    unpivoted and aggregated in a single pass.
    """
    o = ours.select(*keys, *[F.col(a).cast("double").alias(f"o_{a}") for a in pairs])
    t = theirs.select(*keys, *[F.col(b).cast("double").alias(f"t_{a}") for a, b in pairs.items()])
    j = o.join(t, keys)
    long = j.select(
        F.explode(
            F.array(*[F.struct(F.lit(a).alias("variable"), F.col(f"o_{a}").alias("ours"), F.col(f"t_{a}").alias("theirs")) for a in pairs])
        ).alias("p")
    ).select("p.*")
    both = F.col("ours").isNotNull() & F.col("theirs").isNotNull()
    diff = F.abs(F.col("ours") - F.col("theirs"))
    agg = long.groupBy("variable").agg(
        F.count(F.lit(1)).alias("joined"),
        F.count_if(both).alias("both"),
        F.count_if(both & (diff < 1)).alias("within_1"),
        F.count_if(both & (diff < 100)).alias("within_100"),
        F.avg(F.when(both, diff)).alias("mean_abs_diff"),
        F.avg(F.when(both & (F.col("theirs") != 0), diff / F.abs(F.col("theirs")))).alias("mean_rel_diff"),
    )
    rate = F.try_divide(F.col("within_1").cast("double"), F.nullif(F.col("both"), F.lit(0)).cast("double"))
    grade = F.lit("poor")
    for floor, label in reversed(MATCH_GRADES):
        grade = F.when(rate >= floor, F.lit(label)).otherwise(grade)
    return agg.withColumn("match_rate", rate).withColumn("grade", F.when(rate.isNull(), "no data").otherwise(grade))


def reconcile_bank_panels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How well each variable of the bank panel agrees with the curated statements."""
    curated = decode_statements(read_table(spark, sf_dir, CURATED))
    return reconcile(bank_panel(spark, sf_dir), curated, {v: v for v in SHARED_VARIABLES})


def splice_assets(historical: DataFrame, filings: DataFrame, cutover_year: int = SPLICE_CUTOVER_YEAR) -> DataFrame:
    """One asset series per entity: curated values before ``cutover_year``, filings from it, NULLs dropped."""
    old = historical.where(F.year("date") < cutover_year).select("id_rssd", "date", "assets", F.lit("historical").alias("source"))
    new = filings.where(F.year("date") >= cutover_year).select("id_rssd", "date", "assets", F.lit("filings").alias("source"))
    return old.unionByName(new).where(F.col("assets").isNotNull())


def splice_asset_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bank assets since the start of the curated statements, from filings as soon as there are any."""
    curated = decode_statements(read_table(spark, sf_dir, CURATED))
    return splice_assets(curated, bank_panel(spark, sf_dir))
