"""Holding-company consolidated filings (Y-9C): panel, flows and cross-checks against banks.

Only consolidated filers (a numeric total-assets item) enter the panel.
Exact repeated filings collapse, and a repeated company-quarter keeps the
filing with the largest assets, via a hash aggregate of ``max(struct)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge import store
from panelforge.functions import parse as P
from panelforge.operators.flows import ytd_to_quarterly
from panelforge.operators.latest import largest_per_key
from panelforge.plans import call_reports as CR
from panelforge.plans import concepts as K
from panelforge.sources.tables import read_table

HOLDING = "holding_filings"
OWNERSHIP = "ownership_links"
LISTED = "listed_links"
# Acceptable range of Q4 holding-company assets over bank assets.
ASSET_RATIO_BOUNDS = (0.5, 1.6)

HOLDING_PANEL_COLUMNS = [
    "id_rssd",
    "date",
    "assets",
    "equity",
    "ln_tot",
    "ln_tot_gross",
    "deposits",
    "ytdint_inc",
    "ytdint_exp",
    "ytdnetinc",
    "ytdllprov",
    "q_int_inc",
    "q_int_exp",
    "q_netinc",
    "q_llprov",
]


def consolidated_filings(raw: DataFrame) -> DataFrame:
    """Consolidated filers only, one filing per (company, quarter): the one with the largest assets."""
    consolidated = raw.where(P.to_double("bhck2170").isNotNull())
    return largest_per_key(consolidated, ["rssd9001", "rssd9999"], P.to_double("bhck2170"))


def holding_panel_from(filings: DataFrame) -> DataFrame:
    """Concepts and quarterly flows from consolidated filings."""
    concepts = K.HOLDING_BALANCE_SHEET + K.HOLDING_INCOME
    keep = [
        F.col("rssd9001"),
        F.substring(F.trim("rssd9999"), 1, 4).alias("_year"),
        P.to_long("rssd9001").alias("id_rssd"),
        P.parse_yyyymmdd("rssd9999").alias("date"),
    ]
    valued = K.evaluate(filings, concepts, K.HOLDING_PREFIXES, keep)
    flows = {c.name: K.flow_name(c.name) for c in concepts if c.flow}
    return ytd_to_quarterly(valued, ["rssd9001"], "_year", "date", flows).select(*HOLDING_PANEL_COLUMNS)


def holding_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The holding-company panel computed on the fly (no publication)."""
    raw = read_table(spark, sf_dir, HOLDING).repartition("rssd9001")
    return holding_panel_from(consolidated_filings(raw))


def build_holding_company_panel_from(spark: SparkSession, raw: DataFrame, out_root: str) -> DataFrame:
    """Publish raw quarters stamped with their quarter-end date, then the concept panel.

    Non-consolidated filers are dropped before flows are taken, so a
    company's missing consolidated quarter folds into the next one.
    """
    stamped = raw.withColumn("quarter_end", P.parse_yyyymmdd("rssd9999"))
    store.write_partitions(stamped, f"{out_root}/holding_raw", ["quarter_end"])
    panel = holding_panel_from(consolidated_filings(raw.repartition("rssd9001")))
    published = store.publish(panel.withColumn("year", F.year("date")), f"{out_root}/holding_company_panel", ["year"])
    return published.select(*HOLDING_PANEL_COLUMNS)


def build_holding_company_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and return the holding-company panel from raw filings under ``sf_dir``."""
    raw = read_table(spark, sf_dir, HOLDING)
    return build_holding_company_panel_from(spark, raw, store.output_root(spark, sf_dir))


def holding_assets(raw: DataFrame) -> DataFrame:
    """(id_rssd, date, holding_assets) for consolidated filers, the largest filing if repeated."""
    return consolidated_filings(raw.select("rssd9001", "rssd9999", "bhck2170")).select(
        P.to_long("rssd9001").alias("id_rssd"),
        P.parse_yyyymmdd("rssd9999").alias("date"),
        P.to_double("bhck2170").alias("holding_assets"),
    )


def bank_assets(call_raw: DataFrame) -> DataFrame:
    """(id_rssd, date, assets) from the latest filing of each bank-quarter."""
    latest = CR.latest_filings(call_raw.select("idrssd", "report_date", "loaded_at", "rcfd2170", "rcon2170"))
    return latest.select(
        P.to_long("idrssd").alias("id_rssd"),
        P.parse_yyyymmdd("report_date").alias("date"),
        CR.bank_item("2170").alias("assets"),
    )


def asset_ratio(holding_raw: DataFrame, call_raw: DataFrame) -> DataFrame:
    """Per year, Q4 holding-company assets over Q4 bank assets, graded against 0.5-1.6."""
    h = (
        holding_assets(holding_raw)
        .where(F.month("date") == 12)
        .groupBy(F.year("date").alias("year"))
        .agg(F.sum("holding_assets").alias("holding_assets"))
    )
    b = (
        bank_assets(call_raw)
        .where(F.month("date") == 12)
        .groupBy(F.year("date").alias("year"))
        .agg(F.sum("assets").alias("bank_assets"))
    )
    ratio = F.try_divide(F.col("holding_assets"), F.col("bank_assets"))
    lo, hi = ASSET_RATIO_BOUNDS
    return h.join(b, "year").select(
        "year",
        "holding_assets",
        "bank_assets",
        ratio.alias("ratio"),
        F.when(ratio.between(lo, hi), "ok").otherwise("fail").alias("status"),
    )


def holding_to_bank_asset_ratio(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Yearly Q4 holding-to-bank asset ratio check over the raw tables under ``sf_dir``."""
    return asset_ratio(read_table(spark, sf_dir, HOLDING), read_table(spark, sf_dir, CR.CALL))


def controlling_edges(links: DataFrame) -> DataFrame:
    """Controlling parent-to-child edges with both ids and decoded inclusive validity dates."""
    return links.where(
        (F.col("ctrl_ind") == 1) & F.col("id_rssd_parent").isNotNull() & F.col("id_rssd_offspring").isNotNull()
    ).select(
        F.col("id_rssd_parent").cast("bigint").alias("parent"),
        F.col("id_rssd_offspring").cast("bigint").alias("child"),
        P.parse_yyyymmdd("dt_start").alias("start"),
        P.parse_yyyymmdd("dt_end").alias("end"),
    )


def consolidation_gap_of(holding_raw: DataFrame, links: DataFrame, call_raw: DataFrame) -> DataFrame:
    """Holding assets minus summed assets of the banks it directly controls, per quarter."""
    h = holding_assets(holding_raw)
    edges = controlling_edges(links)
    banks = bank_assets(call_raw)
    direct = (
        h.select("id_rssd", "date")
        .join(edges, (F.col("id_rssd") == F.col("parent")) & F.col("date").between(F.col("start"), F.col("end")))
        .select("id_rssd", "date", "child")
        .distinct()
    )
    filed = direct.join(banks.withColumnRenamed("id_rssd", "child"), ["child", "date"])
    per = filed.groupBy("id_rssd", "date").agg(
        F.count(F.lit(1)).alias("banks"), F.coalesce(F.sum("assets"), F.lit(0.0)).alias("bank_assets")
    )
    return h.join(per, ["id_rssd", "date"], "left").select(
        "id_rssd",
        "date",
        "holding_assets",
        F.coalesce("banks", F.lit(0)).cast("bigint").alias("banks"),
        F.coalesce("bank_assets", F.lit(0.0)).alias("bank_assets"),
        (F.col("holding_assets") - F.coalesce("bank_assets", F.lit(0.0))).alias("gap"),
    )


def consolidation_gap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Consolidation gap for every holding company and quarter under ``sf_dir``."""
    return consolidation_gap_of(
        read_table(spark, sf_dir, HOLDING),
        read_table(spark, sf_dir, OWNERSHIP),
        read_table(spark, sf_dir, CR.CALL),
    )


def listed_assets(holding_raw: DataFrame, listed: DataFrame) -> DataFrame:
    """Holding-company quarters with the listed-company id whose link covers the quarter-end.

    Several covering links: the latest start wins, then the smallest permco.
    """
    h = holding_assets(holding_raw)
    links = listed.select(
        F.col("entity").cast("bigint").alias("entity"),
        F.col("permco").cast("bigint").alias("permco"),
        F.col("dt_start").cast("date").alias("dt_start"),
        F.col("dt_end").cast("date").alias("dt_end"),
    )
    cand = h.join(
        links,
        (F.col("id_rssd") == F.col("entity")) & F.col("date").between(F.col("dt_start"), F.col("dt_end")),
        "left",
    )
    best = cand.groupBy("id_rssd", "date", "holding_assets").agg(
        F.max(F.struct(F.col("dt_start"), (-F.col("permco")).alias("neg"))).alias("w")
    )
    return best.select("id_rssd", "date", F.col("holding_assets").alias("assets"), (-F.col("w.neg")).alias("permco"))


def listed_company_assets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Listed-company ids attached to consolidated holding-company quarters under ``sf_dir``."""
    return listed_assets(read_table(spark, sf_dir, HOLDING), read_table(spark, sf_dir, LISTED))


