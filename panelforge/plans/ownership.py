"""Ownership structure: relationships, merger events, control closure, lead banks and listed-company links.

Relationship edges (parent controls child between two dates) and merger
events come from the ownership tables. Control at a quarter-end is the
transitive closure of controlling edges valid that day; the lead bank of a
company is its controlled subsidiary with the most assets that quarter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge import store
from panelforge.functions import parse as P
from panelforge.operators import graph as G
from panelforge.plans import call_reports as CR
from panelforge.plans import holding as H
from panelforge.sources.tables import read_table

OWNERSHIP = "ownership_links"
MERGERS = "mergers"
LISTED = "listed_links"
OPEN_END = "99991231"
# Quarter-ends covered by default: the span of the filing tables.
DEFAULT_FIRST_QUARTER = dt.date(2001, 3, 31)
DEFAULT_LAST_QUARTER = dt.date(2024, 12, 31)
# Reporting date the bundled company link extends open links to.
DEFAULT_AS_OF = dt.date(2024, 12, 31)


def quarter_end_dates(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """One row per quarter-end from ``first`` through ``last`` (a few hundred rows at most)."""
    lo, hi = G.quarter_range(first, last)
    return spark.range(lo, hi + 1).select(P.quarter_number_to_end(F.col("id")).alias("date"))


# ---------------------------------------------------------------------------
# Snapshot tables
# ---------------------------------------------------------------------------

OWNERSHIP_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("parent", T.LongType()),
        T.StructField("child", T.LongType()),
        T.StructField("ctrl_ind", T.IntegerType()),
        T.StructField("start", T.DateType()),
        T.StructField("end", T.DateType()),
        T.StructField("code", T.IntegerType()),
    ]
)


def relationship_rows(links: DataFrame) -> DataFrame:
    """Distinct relationship edges with decoded dates (``99991231`` kept as 9999-12-31)."""
    return links.distinct().select(
        F.lit("relationship").alias("kind"),
        F.col("id_rssd_parent").cast("bigint").alias("parent"),
        F.col("id_rssd_offspring").cast("bigint").alias("child"),
        F.col("ctrl_ind").cast("int").alias("ctrl_ind"),
        P.parse_yyyymmdd("dt_start").alias("start"),
        P.parse_yyyymmdd("dt_end").alias("end"),
        F.lit(None).cast("int").alias("code"),
    )


def event_rows(mergers: DataFrame) -> DataFrame:
    """Distinct merger events: successor as parent, predecessor as child, dated once."""
    d = P.parse_mdy("d_dt_trans")
    return mergers.distinct().select(
        F.lit("event").alias("kind"),
        F.col("id_rssd_successor").cast("bigint").alias("parent"),
        F.col("id_rssd_predecessor").cast("bigint").alias("child"),
        F.lit(None).cast("int").alias("ctrl_ind"),
        d.alias("start"),
        d.alias("end"),
        F.col("trnsfm_cd").cast("int").alias("code"),
    )


def build_ownership_tables_from(spark: SparkSession, links: DataFrame, mergers: DataFrame, out_root: str) -> DataFrame:
    """Replace the relationship and transformation snapshots in full; return both as one table."""
    store.replace_table(relationship_rows(links), f"{out_root}/relationships")
    store.replace_table(event_rows(mergers), f"{out_root}/transformations")
    rel = spark.read.schema(OWNERSHIP_SCHEMA).parquet(f"{out_root}/relationships")
    ev = spark.read.schema(OWNERSHIP_SCHEMA).parquet(f"{out_root}/transformations")
    return rel.unionByName(ev)


def build_ownership_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish clean relationships and merger events from the raw tables under ``sf_dir``."""
    return build_ownership_tables_from(
        spark, read_table(spark, sf_dir, OWNERSHIP), read_table(spark, sf_dir, MERGERS), store.output_root(spark, sf_dir)
    )


# ---------------------------------------------------------------------------
# Relationship queries
# ---------------------------------------------------------------------------


def active_relationships_of(links: DataFrame) -> DataFrame:
    """Open-ended edges with both ids: per (parent, child) the max control flag and earliest start,
    and the parent's number of distinct current children.

    Children per parent come from an aggregate joined back, not a window, so a
    parent with a huge number of subsidiaries is split by partial aggregation
    and skew-aware joins rather than landing in one task.
    """
    open_rows = links.distinct().where(
        (F.trim("dt_end") == OPEN_END) & F.col("id_rssd_parent").isNotNull() & F.col("id_rssd_offspring").isNotNull()
    )
    pairs = open_rows.groupBy(
        F.col("id_rssd_parent").cast("bigint").alias("parent"), F.col("id_rssd_offspring").cast("bigint").alias("child")
    ).agg(F.max("ctrl_ind").cast("int").alias("ctrl_ind"), F.min(P.parse_yyyymmdd("dt_start")).alias("since"))
    children = pairs.groupBy("parent").agg(F.count(F.lit(1)).alias("children"))
    return pairs.join(children, "parent").select("parent", "child", "ctrl_ind", "since", "children")


def active_relationships(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current controlling links under ``sf_dir``."""
    return active_relationships_of(read_table(spark, sf_dir, OWNERSHIP))


def entity_history(links: DataFrame, entity: int) -> DataFrame:
    """Every distinct edge with ``entity`` on either side, tagged with its role."""
    d = links.distinct()
    as_parent = d.where(F.col("id_rssd_parent") == entity).select(
        F.lit("parent").alias("role"), F.col("id_rssd_offspring").cast("bigint").alias("other"), "ctrl_ind", "dt_start", "dt_end"
    )
    as_child = d.where(F.col("id_rssd_offspring") == entity).select(
        F.lit("child").alias("role"), F.col("id_rssd_parent").cast("bigint").alias("other"), "ctrl_ind", "dt_start", "dt_end"
    )
    return as_parent.unionByName(as_child).select(
        "role",
        "other",
        F.col("ctrl_ind").cast("int").alias("ctrl_ind"),
        P.parse_yyyymmdd("dt_start").alias("start"),
        P.parse_yyyymmdd("dt_end").alias("end"),
    )


def busiest_entity(links: DataFrame) -> int | None:
    """The entity on the most edges (either side); ties to the smallest id."""
    ids = links.select(F.col("id_rssd_parent").alias("id")).unionAll(links.select(F.col("id_rssd_offspring").alias("id")))
    top = (
        ids.where(F.col("id").isNotNull())
        .groupBy("id")
        .count()
        .orderBy(F.col("count").desc(), F.col("id"))
        .limit(1)
        .first()
    )
    return None if top is None else int(top["id"])


def entity_relationship_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Full ownership history of the entity with the most links under ``sf_dir``."""
    links = read_table(spark, sf_dir, OWNERSHIP)
    return entity_history(links, busiest_entity(links))


def merger_events_per_year_of(mergers: DataFrame) -> DataFrame:
    """Distinct events per year and event code, with distinct predecessors."""
    return (
        mergers.distinct()
        .groupBy(F.year(P.parse_mdy("d_dt_trans")).alias("year"), F.col("trnsfm_cd").cast("int").alias("trnsfm_cd"))
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("id_rssd_predecessor").alias("predecessors"))
    )


def merger_events_per_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merger and conversion events per year under ``sf_dir``."""
    return merger_events_per_year_of(read_table(spark, sf_dir, MERGERS))


def attach_structure_of(call_raw: DataFrame, links: DataFrame, mergers: DataFrame) -> DataFrame:
    """Each bank-quarter filer with its open controlling parents and the merger that ended it."""
    filers = call_raw.select(
        P.to_long("idrssd").alias("id_rssd"), P.parse_yyyymmdd("report_date").alias("date")
    ).distinct()
    open_parents = links.where(
        (F.col("ctrl_ind") == 1) & (F.trim("dt_end") == OPEN_END) & F.col("id_rssd_parent").isNotNull()
    ).select(
        F.col("id_rssd_offspring").cast("bigint").alias("id_rssd"),
        F.col("id_rssd_parent").cast("bigint").alias("parent"),
        P.parse_yyyymmdd("dt_start").alias("start"),
    )
    with_parent = (
        filers.join(open_parents, "id_rssd", "left")
        .where(F.col("start").isNull() | (F.col("start") <= F.col("date")))
        .select("id_rssd", "date", "parent")
        .distinct()
    )
    # Filers whose only open links start after the quarter keep one row with no parent.
    no_parent = filers.join(with_parent.select("id_rssd", "date"), ["id_rssd", "date"], "left_anti").withColumn(
        "parent", F.lit(None).cast("bigint")
    )
    structure = with_parent.unionByName(no_parent)
    events = mergers.distinct().select(
        F.col("id_rssd_predecessor").cast("bigint").alias("id_rssd"),
        F.col("id_rssd_successor").cast("bigint").alias("successor"),
        P.parse_mdy("d_dt_trans").alias("trans_date"),
    )
    return structure.join(events, "id_rssd", "left").select("id_rssd", "date", "parent", "successor", "trans_date")


def attach_structure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parents and ending merger for every bank-quarter filer under ``sf_dir``."""
    return attach_structure_of(
        read_table(spark, sf_dir, CR.CALL, ["idrssd", "report_date"]),
        read_table(spark, sf_dir, OWNERSHIP),
        read_table(spark, sf_dir, MERGERS),
    )


# ---------------------------------------------------------------------------
# Control closure and lead banks
# ---------------------------------------------------------------------------


def ownership_closure_of(links: DataFrame, dates: DataFrame, roots: DataFrame | None = None) -> DataFrame:
    """(root, date, subsidiary, depth) for every root at every quarter-end of ``dates``."""
    return G.transitive_closure(H.controlling_edges(links), dates, roots)


def ownership_closure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Control closure of every parent at every quarter-end 2001-2024 under ``sf_dir``."""
    dates = quarter_end_dates(spark, DEFAULT_FIRST_QUARTER, DEFAULT_LAST_QUARTER)
    return ownership_closure_of(read_table(spark, sf_dir, OWNERSHIP), dates)


def bank_quarters(call_raw: DataFrame) -> DataFrame:
    """(id, date, assets, equity) from the latest filing of each bank-quarter."""
    latest = CR.latest_filings(
        call_raw.select("idrssd", "report_date", "loaded_at", "rcfd2170", "rcon2170", "rcfd3210", "rcon3210")
    )
    return latest.select(
        P.to_long("idrssd").alias("id"),
        P.parse_yyyymmdd("report_date").alias("date"),
        CR.bank_item("2170").alias("assets"),
        CR.bank_item("3210").alias("equity"),
    )


def pick_lead_bank(closure: DataFrame, banks: DataFrame, keys: list[str], root_col: str) -> DataFrame:
    """Per ``keys``: the subsidiary with the largest non-NULL assets (ties to the smaller id),
    else ``root_col`` itself when it filed that quarter, else NULL.

    One aggregate of ``max(struct(assets, -id))`` per key, then a left join
    for the fallback; the row count of the key set is kept.
    """
    subs = closure.join(
        banks.withColumnRenamed("id", "subsidiary"), ["subsidiary", "date"]
    ).where(F.col("assets").isNotNull())
    best = subs.groupBy(*keys).agg(
        F.max(F.struct("assets", (-F.col("subsidiary")).alias("neg_id"), "equity")).alias("w")
    )
    key_rows = closure.select(*keys).distinct()
    own = banks.select(
        F.col("id").alias(root_col), "date", F.col("assets").alias("own_assets"), F.col("equity").alias("own_equity"),
        F.lit(True).alias("own_filed"),
    )
    return key_rows.join(best, keys, "left").join(own, [root_col, "date"], "left").select(
        *keys,
        F.when(F.col("w").isNotNull(), -F.col("w.neg_id"))
        .when(F.col("own_filed"), F.col(root_col))
        .alias("lead_rssd"),
        F.when(F.col("w").isNotNull(), F.col("w.assets")).otherwise(F.col("own_assets")).alias("lead_assets"),
        F.when(F.col("w").isNotNull(), F.col("w.equity")).otherwise(F.col("own_equity")).alias("lead_equity"),
    )


def lead_bank_of(links: DataFrame, call_raw: DataFrame, dates: DataFrame) -> DataFrame:
    """For each controlling parent and quarter-end: its largest controlled bank."""
    closure = ownership_closure_of(links, dates)
    return pick_lead_bank(closure, bank_quarters(call_raw), ["root", "date"], "root")


def lead_bank_by_quarter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lead bank of every controlling parent at every quarter-end 2001-2024 under ``sf_dir``."""
    dates = quarter_end_dates(spark, DEFAULT_FIRST_QUARTER, DEFAULT_LAST_QUARTER)
    return lead_bank_of(read_table(spark, sf_dir, OWNERSHIP), read_table(spark, sf_dir, CR.CALL), dates)


# ---------------------------------------------------------------------------
# Listed-company link
# ---------------------------------------------------------------------------

# Known misspelling in institution-type labels, corrected before use.
INST_TYPE_FIXES = {"comapny": "company"}


def canonical_inst_type(c: F.Column) -> F.Column:
    """Institution type trimmed and lower-cased with known typos fixed; NULL becomes ''."""
    v = F.lower(F.trim(c))
    for wrong, right in INST_TYPE_FIXES.items():
        v = F.regexp_replace(v, wrong, right)
    return F.coalesce(v, F.lit(""))


def expand_links(listed: DataFrame, as_of: dt.date) -> DataFrame:
    """Distinct link rows expanded to one row per covered quarter-end, with ``confirmed``.

    Rows ending on the table's latest end date continue to the end of
    ``as_of``'s quarter; quarters after the recorded end are unconfirmed.
    """
    d = listed.distinct()
    latest_end = d.agg(F.max("dt_end")).first()[0]
    as_of_q = as_of.year * 4 + (as_of.month - 1) // 3
    start = F.col("dt_start").cast("date")
    recorded_end = F.col("dt_end").cast("date")
    extends = recorded_end == F.lit(latest_end)
    hi = F.when(extends, F.greatest(G.last_quarter_on_or_before(recorded_end), F.lit(as_of_q))).otherwise(
        G.last_quarter_on_or_before(recorded_end)
    )
    expanded = G.expand_to_quarter_ends(d, start, F.lit("9999-12-31").cast("date"), G.first_quarter_on_or_after(start), hi)
    return expanded.select(
        F.col("permco").cast("bigint").alias("permco"),
        F.col("entity").cast("bigint").alias("entity"),
        "date",
        F.when(F.col("date") <= recorded_end, 1).otherwise(0).cast("int").alias("confirmed"),
        canonical_inst_type(F.col("inst_type")).alias("inst_type"),
        start.alias("dt_start"),
    )


def expand_link_to_quarters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarterly expansion of the listed-company links under ``sf_dir`` as of 2024-12-31."""
    return expand_links(read_table(spark, sf_dir, LISTED), DEFAULT_AS_OF).drop("dt_start")


def company_link_of(listed: DataFrame, links: DataFrame, call_raw: DataFrame, as_of: dt.date) -> DataFrame:
    """Listed company to holding company, controlled subsidiaries and lead bank, per quarter-end.

    One link per (permco, quarter-end): holding companies first, then the
    latest start, then the largest entity. Subsidiaries are the control
    closure of that entity that quarter.
    """
    expanded = expand_links(listed, as_of)
    priority = F.struct(
        F.col("inst_type").contains("holding").alias("is_holding"), F.col("dt_start"), F.col("entity"), F.col("confirmed")
    )
    chosen = expanded.groupBy("permco", "date").agg(F.max(priority).alias("w")).select(
        "permco", "date", F.col("w.entity").alias("rssd_id"), F.col("w.confirmed").alias("confirmed")
    )
    dates = chosen.select("date").distinct()
    seeds = chosen.select(F.col("rssd_id").alias("root"), "date").distinct()
    closure = G.transitive_closure(H.controlling_edges(links), dates, seeds)
    counts = closure.groupBy("root", "date").agg(F.count(F.lit(1)).alias("n_subsidiaries"))
    entity_dates = seeds.join(closure.select("root", "date", "subsidiary"), ["root", "date"], "left")
    lead = pick_lead_bank(entity_dates, bank_quarters(call_raw), ["root", "date"], "root")
    out = (
        chosen.join(counts.withColumnRenamed("root", "rssd_id"), ["rssd_id", "date"], "left")
        .join(lead.withColumnRenamed("root", "rssd_id"), ["rssd_id", "date"], "left")
    )
    return out.select(
        "permco",
        "date",
        "rssd_id",
        "confirmed",
        F.coalesce("n_subsidiaries", F.lit(0)).cast("bigint").alias("n_subsidiaries"),
        "lead_rssd",
        "lead_assets",
    )


def build_company_link_from(
    spark: SparkSession, listed: DataFrame, links: DataFrame, call_raw: DataFrame, as_of: dt.date, out_root: str
) -> DataFrame:
    """Replace the published company link in full, range-partitioned and sorted by permco and date."""
    path = f"{out_root}/company_link"
    store.replace_table(company_link_of(listed, links, call_raw, as_of), path, ["permco", "date"])
    return spark.read.parquet(path)


def build_company_link(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the listed-company link as of 2024-12-31 from the raw tables under ``sf_dir``."""
    return build_company_link_from(
        spark,
        read_table(spark, sf_dir, LISTED),
        read_table(spark, sf_dir, OWNERSHIP),
        read_table(spark, sf_dir, CR.CALL),
        DEFAULT_AS_OF,
        store.output_root(spark, sf_dir),
    )


def company_link_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of listed-company quarters with a lead bank, per year."""
    link = company_link_of(
        read_table(spark, sf_dir, LISTED),
        read_table(spark, sf_dir, OWNERSHIP),
        read_table(spark, sf_dir, CR.CALL),
        DEFAULT_AS_OF,
    )
    agg = link.groupBy(F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("quarters"), F.count("lead_rssd").alias("with_lead")
    )
    return agg.select("year", "quarters", "with_lead", (F.col("with_lead") * 100.0 / F.col("quarters")).alias("pct"))
