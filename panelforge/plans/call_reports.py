"""Bank quarterly filings (call reports): amendments, concepts, flows and bank-level queries.

Raw schedules carry every item as text keyed by ``idrssd`` and
``report_date`` (``YYYYMMDD``); a bank may refile a quarter, and the filing
with the latest ``loaded_at`` wins. Deduplication is a hash aggregate (no
sort); the quarterly-flow window partitions by bank and year. Both are keyed
on the raw bank id, and the raw rows are hash-partitioned on it once, so
amendment handling and flows share a single shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge import store
from panelforge.functions import parse as P
from panelforge.operators.flows import ytd_to_quarterly
from panelforge.operators.latest import latest_per_key
from panelforge.plans import concepts as K
from panelforge.sources.tables import read_table

CALL = "call_schedules"
KEYS = ["idrssd", "report_date"]


def latest_filings(raw: DataFrame) -> DataFrame:
    """One row per (idrssd, report_date): the filing with the greatest ``loaded_at``."""
    return latest_per_key(raw, KEYS, "loaded_at")


def bank_item(item: str) -> F.Column:
    """Consolidated (RCFD) value if it is a number, else the domestic (RCON) value."""
    return F.coalesce(P.to_double(f"rcfd{item}"), P.to_double(f"rcon{item}"))


def _id() -> F.Column:
    return P.to_long("idrssd").alias("id_rssd")


def _date() -> F.Column:
    return P.parse_yyyymmdd("report_date").alias("date")


def _year_of_report() -> F.Column:
    return F.substring(F.trim("report_date"), 1, 4)


def _latest(spark: SparkSession, sf_dir: str, columns: list[str] | None = None) -> DataFrame:
    cols = None if columns is None else sorted(set(columns) | {"idrssd", "report_date", "loaded_at"})
    raw = read_table(spark, sf_dir, CALL, cols)
    return latest_filings(raw.repartition("idrssd"))


# ---------------------------------------------------------------------------
# Panel
# ---------------------------------------------------------------------------

BANK_PANEL_COLUMNS = [
    "id_rssd",
    "date",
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
    "q_int_inc",
    "q_int_exp",
    "q_int_inc_net",
    "q_netinc",
    "q_llprov",
    "num_employees",
    "nm_lgl",
    "filing_type",
]


def bank_panel_from_latest(latest: DataFrame) -> DataFrame:
    """Concepts and quarterly flows from latest filings (one row per bank and quarter)."""
    concepts = K.BANK_BALANCE_SHEET + K.BANK_INCOME
    keep = [
        F.col("idrssd"),
        _year_of_report().alias("_year"),
        _id(),
        _date(),
        F.trim("fi_name").alias("nm_lgl"),
        F.trim("filing_type").alias("filing_type"),
    ]
    valued = K.evaluate(latest, concepts, K.BANK_PREFIXES, keep)
    flows = {c.name: K.flow_name(c.name) for c in concepts if c.flow}
    with_flows = ytd_to_quarterly(valued, ["idrssd"], "_year", "date", flows)
    return with_flows.select(*BANK_PANEL_COLUMNS)


def build_call_report_panel_from(spark: SparkSession, raw: DataFrame, out_root: str) -> DataFrame:
    """Publish raw schedules per quarter, the harmonized bank panel and its variable dictionary.

    Raw text is kept as filed, one partition per report date (dynamic
    overwrite, so a refiled quarter replaces only itself). The panel applies
    the latest amendment per bank-quarter before computing concepts and flows.
    """
    store.publish(raw, f"{out_root}/call_raw", ["report_date"])
    needed = sorted(set(panel_inputs(raw.columns)) | {"idrssd", "report_date", "loaded_at"})
    panel = bank_panel_from_latest(latest_filings(raw.select(*needed).repartition("idrssd")))
    published = store.publish(panel.withColumn("year", F.year("date")), f"{out_root}/bank_panel", ["year"])
    catalog = spark.createDataFrame(
        K.catalog_rows("call_reports", K.BANK_BALANCE_SHEET + K.BANK_INCOME), K.CATALOG_SCHEMA
    )
    store.replace_table(catalog, f"{out_root}/call_catalog")
    return published.select(*BANK_PANEL_COLUMNS)


def build_call_report_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and return the harmonized bank-quarter panel from raw schedules under ``sf_dir``."""
    raw = read_table(spark, sf_dir, CALL)
    return build_call_report_panel_from(spark, raw, store.output_root(spark, sf_dir))


# Raw columns the bank panel reads besides item codes.
PANEL_IDENTITY = ["fi_name", "filing_type"]


def panel_inputs(columns: list[str]) -> list[str]:
    """Raw columns the bank panel needs: every item-code column plus identity fields."""
    return [c for c in columns if c[:4].lower() in ("rcfd", "rcon", "rcfn", "riad")] + PANEL_IDENTITY


def bank_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The harmonized bank panel computed on the fly (no publication)."""
    cols = read_table(spark, sf_dir, CALL).columns
    return bank_panel_from_latest(_latest(spark, sf_dir, panel_inputs(cols)))


# ---------------------------------------------------------------------------
# Flows and margins
# ---------------------------------------------------------------------------

# Year-to-date income items converted to quarterly flows.
FLOW_ITEMS = ["4107", "4073", "4074", "4340", "4230"]


def ytd_to_quarterly_flows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarterly flows of the year-to-date income items per bank and quarter."""
    latest = _latest(spark, sf_dir, [f"riad{i}" for i in FLOW_ITEMS])
    valued = latest.select(
        "idrssd",
        _year_of_report().alias("_year"),
        _id(),
        _date(),
        *[P.to_double(f"riad{i}").alias(f"v{i}") for i in FLOW_ITEMS],
    )
    flows = ytd_to_quarterly(valued, ["idrssd"], "_year", "date", {f"v{i}": f"q_{i}" for i in FLOW_ITEMS})
    return flows.select("id_rssd", "date", *[f"q_{i}" for i in FLOW_ITEMS])


def net_interest_margin(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Annualized quarterly net interest margin over average assets, and the Q4 year-to-date margin."""
    latest = _latest(spark, sf_dir, ["riad4074", "rcfd3368", "rcon3368"])
    valued = latest.select(
        "idrssd",
        _year_of_report().alias("_year"),
        _id(),
        _date(),
        P.to_double("riad4074").alias("nii"),
        bank_item("3368").alias("avg_assets"),
    )
    flows = ytd_to_quarterly(valued, ["idrssd"], "_year", "date", {"nii": "flow"})
    positive = F.col("avg_assets") > 0
    return flows.select(
        "id_rssd",
        "date",
        F.when(positive & F.col("flow").isNotNull(), 4.0 * F.col("flow") / F.col("avg_assets")).alias("nim"),
        F.when(F.month("date") == 12, F.try_divide(F.col("nii"), F.col("avg_assets"))).alias("nim_ytd"),
    )


# ---------------------------------------------------------------------------
# System totals, rankings and snapshots
# ---------------------------------------------------------------------------


def system_totals_of(latest: DataFrame, q4_only: bool = False, min_filers: int = 0) -> DataFrame:
    """Filers and summed assets, deposits and equity per quarter and filing type.

    ``min_filers`` drops whole quarters with fewer filers, whatever their filing types.
    """
    valued = latest.select(
        "idrssd",
        _date(),
        F.col("filing_type"),
        bank_item("2170").alias("assets"),
        (P.to_double("rcon2200") + F.coalesce(P.to_double("rcfn2200"), F.lit(0.0))).alias("deposits"),
        bank_item("3210").alias("equity"),
    )
    if q4_only:
        valued = valued.where(F.month("date") == 12)
    out = valued.groupBy("date", "filing_type").agg(
        F.count_distinct("idrssd").alias("filers"),
        F.sum("assets").alias("assets"),
        F.sum("deposits").alias("deposits"),
        F.sum("equity").alias("equity"),
    )
    if not min_filers:
        return out
    every = F.sum("filers").over(Window.partitionBy("date"))
    return out.withColumn("_all", every).where(F.col("_all") >= min_filers).drop("_all")


def system_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """System totals per quarter and filing type over all quarters."""
    latest = _latest(spark, sf_dir, ["filing_type", "rcfd2170", "rcon2170", "rcon2200", "rcfn2200", "rcfd3210", "rcon3210"])
    return system_totals_of(latest)


def latest_report_date(raw: DataFrame) -> str | None:
    """The greatest report date in the table (as filed text)."""
    return raw.select(F.max(F.trim("report_date"))).first()[0]


def largest_banks_at(raw: DataFrame, date: str, k: int = 10, floor: float | None = None) -> DataFrame:
    """The ``k`` largest banks by assets at ``date``; NULL assets last, ties to the smaller id.

    Ordering plus ``limit`` runs as a per-task top-k followed by one merge of
    at most ``k`` rows per task, never a global sort.
    """
    day = latest_filings(raw.where(F.trim("report_date") == date))
    valued = day.select(_id(), F.trim("fi_name").alias("nm_lgl"), bank_item("2170").alias("assets"))
    if floor is not None:
        valued = valued.where(F.col("assets") >= floor)
    top = valued.orderBy(F.col("assets").desc_nulls_last(), F.col("id_rssd").asc_nulls_last()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("assets").desc_nulls_last(), F.col("id_rssd").asc_nulls_last()))
    return top.select(rank.cast("int").alias("rank"), "id_rssd", "nm_lgl", "assets")


def largest_banks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ten largest banks at the latest report date."""
    raw = read_table(spark, sf_dir, CALL, ["idrssd", "report_date", "loaded_at", "fi_name", "rcfd2170", "rcon2170"])
    return largest_banks_at(raw, latest_report_date(raw), 10)


def flagship_bank_id(raw: DataFrame) -> str | None:
    """Id of the largest bank at the latest report date (the default subject of a history)."""
    top = largest_banks_at(raw, latest_report_date(raw), 1).first()
    return None if top is None else str(top["id_rssd"])


def bank_history_of(raw: DataFrame, bank_id: str) -> DataFrame:
    """One bank's assets, equity and year-to-date net income in quarter order."""
    one = latest_filings(raw.where(F.trim("idrssd") == bank_id.strip()))
    return one.select(
        _date(), bank_item("2170").alias("assets"), bank_item("3210").alias("equity"), P.to_double("riad4340").alias("ytdnetinc")
    ).orderBy("date")


def bank_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarterly history of the largest bank at the latest report date."""
    raw = read_table(
        spark,
        sf_dir,
        CALL,
        ["idrssd", "report_date", "loaded_at", "fi_name", "rcfd2170", "rcon2170", "rcfd3210", "rcon3210", "riad4340"],
    )
    return bank_history_of(raw, flagship_bank_id(raw))


def latest_snapshot_of(raw: DataFrame, where: F.Column | None = None) -> DataFrame:
    """Banks of the table's latest quarter (latest filing each), filtered afterwards by ``where``."""
    day = latest_filings(raw.where(F.trim("report_date") == latest_report_date(raw)))
    out = day.select(_id(), _date(), bank_item("2170").alias("assets"), F.col("fi_state"))
    return out.where(where) if where is not None else out


def latest_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All banks of the latest quarter."""
    raw = read_table(spark, sf_dir, CALL, ["idrssd", "report_date", "loaded_at", "fi_state", "rcfd2170", "rcon2170"])
    return latest_snapshot_of(raw)


# ---------------------------------------------------------------------------
# Amendments
# ---------------------------------------------------------------------------

AMENDMENT_COLUMNS = ["idrssd", "report_date", "loaded_at", "riad4340", "rcon2170", "versions"]


def _with_filings(raw: DataFrame) -> DataFrame:
    """Every filing with ``filings``, which holds a hash of the filing itself; rows without a key are left out."""
    filing = F.xxhash64(*[F.col(f"`{c}`") for c in raw.columns])
    return raw.dropna(subset=KEYS).withColumn("filings", F.array(filing))


def merge_filings(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Both tables as one, each bank-quarter with its latest filing and the hashes of all of them.

    ``batch`` may hold several filings of a bank-quarter, and repeats: they are reduced here, together
    with the stored ones, so that whole rows are shuffled by key only once.
    """
    both = stored.unionByName(batch)
    filings = both.select(*KEYS, F.explode("filings").alias("filing")).groupBy(*KEYS).agg(F.collect_set("filing").alias("filings"))
    return latest_filings(both.drop("filings")).join(filings, KEYS)


def apply_amendments(spark: SparkSession, raw: DataFrame, table_path: str) -> DataFrame:
    """Merge the filings of ``raw`` into the stored schedule table and return it.

    A stored filing is replaced only by one loaded later, so batches may arrive in any
    order and more than once. ``versions`` counts the distinct filings of all batches. Only the
    quarters in ``raw`` are written again.
    """
    table = store.upsert_by_key(spark, table_path, _with_filings(raw), KEYS, merge_filings, "report_date")
    return table.withColumn("versions", F.size("filings").cast("bigint")).drop("filings")


def apply_call_report_amendments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored schedule table after merging every filing under ``sf_dir``, one row per bank-quarter."""
    raw = read_table(spark, sf_dir, CALL)
    stored = apply_amendments(spark, raw, store.output_root(spark, sf_dir) + "/call_schedules_latest")
    return stored.select(*AMENDMENT_COLUMNS)


# ---------------------------------------------------------------------------
# Name search
# ---------------------------------------------------------------------------

# Keywords searched by the bundled example: savings institutions and trust companies.
DEFAULT_KEYWORDS = ("savings", "trust")


def search_names(call_raw: DataFrame, branches: DataFrame, keywords: list[str]) -> DataFrame:
    """Institutions whose names contain any keyword (case ignored), with the first year each appears."""
    def matches(name: F.Column) -> F.Column:
        cond = F.lit(False)
        for k in keywords:
            cond = cond | F.lower(name).contains(k.lower())
        return cond

    bank_names = call_raw.select(
        F.lit("call_schedules").alias("source"),
        P.to_long("idrssd").alias("id"),
        F.trim("fi_name").alias("name"),
        P.to_int(_year_of_report()).alias("year"),
    )
    branch_names = branches.select(
        F.lit("branch_deposits").alias("source"),
        F.col("rssdid").cast("bigint").alias("id"),
        F.trim("namefull").alias("name"),
        F.col("year").cast("int").alias("year"),
    )
    both = bank_names.unionByName(branch_names).where(F.col("id").isNotNull() & matches(F.col("name")))
    return both.groupBy("source", "id", "name").agg(F.min("year").alias("first_year"))


def search_institution_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Savings and trust institutions across bank filings and branch records."""
    call_raw = read_table(spark, sf_dir, CALL, ["idrssd", "report_date", "fi_name"])
    branches = read_table(spark, sf_dir, "branch_deposits", ["rssdid", "namefull", "year"])
    return search_names(call_raw, branches, list(DEFAULT_KEYWORDS))
