"""Build provenance and discovery: the cross-panel ledger, panel registration and file inventories."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge import store
from panelforge.sources.tables import read_table, table_path

# How each raw table splits into published periods: (panel name, raw table, period expression).
PERIOD_RULES = [
    ("loans", "loan_applications", lambda: F.trim("activity_year")),
    ("call_reports", "call_schedules", lambda: F.trim("report_date")),
    ("holding", "holding_filings", lambda: F.trim("rssd9999")),
    ("branches", "branch_deposits", lambda: F.col("year").cast("string")),
    ("rates", "rate_quotes", lambda: F.year("datesurveyed").cast("string")),
    ("tax", "tax_zip", lambda: F.col("year").cast("string")),
    ("small_business", "small_business_lines", lambda: F.substring("line", 6, 4)),
]
# Raw tables without periods of their own.
OTHER_TABLES = ["lender_crosswalk", "ownership_links", "mergers", "rate_setters", "listed_links"]
# Record types of the small-business files that are published.
SMALL_BUSINESS_TABLES = ("A1-1", "A2-1")


def period_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """(panel, period, rows, columns, latest_input) for every period of every raw table."""
    frames = []
    for panel, table, period in PERIOD_RULES:
        raw = spark.read.parquet(table_path(sf_dir, table))
        ncols = len(raw.columns)
        if panel == "small_business":
            raw = raw.where(F.trim(F.substring("line", 1, 5)).isin(*SMALL_BUSINESS_TABLES))
        latest = F.max("filed_at") if "filed_at" in raw.columns else (F.max("loaded_at") if "loaded_at" in raw.columns else F.lit(None))
        frames.append(
            raw.groupBy(period().alias("period"))
            .agg(F.count(F.lit(1)).alias("rows"), latest.cast("timestamp").alias("latest_input"))
            .withColumn("panel", F.lit(panel))
            .withColumn("columns", F.lit(ncols))
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def build_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert one ledger row per (panel, period) for every raw table under ``sf_dir`` and return the ledger."""
    root = store.output_root(spark, sf_dir)
    stats = period_stats(spark, sf_dir)
    rows = stats.select(
        F.col("rows").cast("bigint").alias("rows"),
        F.col("columns").cast("int").alias("columns"),
        F.current_timestamp().alias("built_at"),
        "latest_input",
        "panel",
        "period",
    )
    store.upsert_ledger(root + "/provenance", rows)
    return store.read_ledger(spark, root + "/provenance").select("panel", "period", "rows", "columns", "built_at")


def published_panels() -> dict[str, tuple[str, Callable[[SparkSession, str], DataFrame]]]:
    """View name of every published panel: its folder and the build that publishes it."""
    from panelforge.plans import (
        bank_series, branches, call_reports, disclosures, historical, holding, lenders, mortgage, ownership, rates,
        small_business, tax,
    )

    return {
        "mortgage_panel": ("mortgage_panel", mortgage.mortgage_panel),
        "bank_panel": ("bank_panel", call_reports.build_call_report_panel),
        "holding_panel": ("holding_company_panel", holding.build_holding_company_panel),
        "branch_panel": ("branch_panel", branches.build_branch_deposit_panel),
        "rate_panel": ("rate_panel", rates.build_deposit_rate_panel),
        "rate_tiers": ("rate_tiers", rates.build_deposit_rate_panel),
        "tax_panel": ("tax_panel", tax.build_tax_panel),
        "small_business_panel": ("small_business_panel", small_business.build_small_business_panel),
        "small_business_disclosures": ("small_business_disclosures", disclosures.small_business_lending_by_lender),
        "small_business_transmittals": ("small_business_transmittals", disclosures.small_business_lending_by_lender),
        "clean_lender_crosswalk": ("lender_crosswalk", lenders.build_lender_crosswalk),
        "lender_id_map": ("lender_id_map", lenders.lender_history_across_id_change),
        "relationships": ("relationships", ownership.build_ownership_tables),
        "transformations": ("transformations", ownership.build_ownership_tables),
        "company_link": ("company_link", ownership.build_company_link),
        "historical_statements": ("historical_statements", historical.build_historical_statements),
        "bank_year_panel": ("bank_year_panel", bank_series.build_bank_year_panel),
    }


def register_panels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expose every raw table and published panel under a stable view name; list them with their rows.

    Panel views read the published Parquet, so using one computes nothing again. A panel that was
    never published is built first; later builds show up when the views are registered again.
    """
    root = store.output_root(spark, sf_dir)
    views: dict[str, tuple[str, DataFrame]] = {}
    for table in [table for _, table, _ in PERIOD_RULES] + OTHER_TABLES:
        views[table] = ("raw", read_table(spark, sf_dir, table))
    panels = published_panels()
    for folder, build in panels.values():
        if not store.is_published(spark, f"{root}/{folder}"):
            build(spark, sf_dir)
    for name, (folder, _) in panels.items():
        views[name] = ("panel", store.read_published(spark, f"{root}/{folder}"))
    listing = []
    for name, (kind, df) in views.items():
        df.createOrReplaceTempView(name)
        described = [F.lit(name).alias("name"), F.lit(kind).alias("kind"), F.lit(len(df.columns)).alias("columns")]
        listing.append(df.agg(F.count(F.lit(1)).alias("rows")).select(*described, "rows"))
    return reduce(DataFrame.unionByName, listing)


def file_inventory_of(
    spark: SparkSession, root: str, pattern: str = "*", period_regex: str = r"(\d{4})", name_from: str | None = None
) -> DataFrame:
    """Raw files under ``root`` with size, time, checksum and period, plus the file chosen per period.

    ``name_from`` optionally takes the logical file name from the path (group
    1 of the pattern), for files stored in folders named after their source.
    """
    from panelforge.sources.text import file_inventory, pick_candidates

    inv = file_inventory(spark, root, pattern, period_regex, name_from)
    chosen = pick_candidates(inv.where(F.col("period").isNotNull()), ["period"]).select("path", F.lit(True).alias("chosen"))
    return inv.join(chosen, "path", "left").select(
        "path", "name", "size", "modified", "sha256", "period", F.coalesce("chosen", F.lit(False)).alias("chosen")
    )


# A file whose modification time moved by at least this many seconds counts as changed.
MTIME_TOLERANCE_SECONDS = 2


def pending_files(inventory: DataFrame, loaded: DataFrame, force: bool = False) -> DataFrame:
    """Mark each inventoried file ``new``, ``changed`` or ``loaded`` against the files already built.

    ``loaded`` holds (path, size, modified) of files a previous build read.
    A file is changed when its size differs or its modification time moved
    by two seconds or more; ``force`` marks every file for rebuilding.
    """
    prev = loaded.select("path", F.col("size").alias("_size"), F.col("modified").alias("_modified"))
    j = inventory.join(prev, "path", "left")
    moved = F.abs(F.unix_timestamp("modified") - F.unix_timestamp("_modified")) >= MTIME_TOLERANCE_SECONDS
    status = (
        F.when(F.col("_size").isNull(), "new")
        .when((F.col("size") != F.col("_size")) | moved, "changed")
        .otherwise("loaded")
    )
    out = j.withColumn("status", status).drop("_size", "_modified")
    return out.withColumn("rebuild", F.lit(True) if force else F.col("status") != "loaded")
