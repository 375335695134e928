"""Lender identity: the yearly crosswalk and linking applications to lenders.

A loan names its lender by LEI (from 2018) or by legacy respondent id plus
agency. Instead of a join condition that switches on the id kind (which Spark
can only hash on the year), every crosswalk row is emitted under each tagged
key it owns, ``('L', lei)`` and ``('R', respondent-agency)``, and every loan
gets exactly one tagged key. The link is then a single equi-join on
(year, kind, key) that hashes on the lender, and the crosswalk side, after
keeping one row per key, is broadcast only when its counted size is under a
bound; above it the join shuffles, with adaptive skew splitting for the hot
lender.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge import store
from panelforge.functions import codes as C
from panelforge.functions import parse as P
from panelforge.sources.tables import read_table

CROSSWALK = "lender_crosswalk"
LOANS = "loan_applications"
# Required share of linked applications: LEI years and legacy-id years.
LINK_FLOOR_LEI = 80
LINK_FLOOR_LEGACY = 70


def clean_crosswalk(raw: DataFrame) -> DataFrame:
    """Crosswalk rows with a usable id; ids trimmed and padded, LEI upper-cased."""
    lei = F.upper(P.blank_to_null("lei"))
    rid = P.blank_to_null("respondent_id")
    kept = raw.where(lei.isNotNull() | rid.isNotNull())
    return kept.select(
        F.col("activity_year").cast("int").alias("activity_year"),
        C.padded_respondent(rid).alias("respondent_id"),
        F.col("agency_code").cast("int").alias("agency_code"),
        lei.alias("lei"),
        F.col("rssd_id").cast("bigint").alias("rssd_id"),
        F.col("parent_rssd").cast("bigint").alias("parent_rssd"),
        F.col("top_holder_rssd").cast("bigint").alias("top_holder_rssd"),
        F.trim("respondent_name").alias("respondent_name"),
        F.col("assets").cast("bigint").alias("assets"),
    )


def build_lender_crosswalk_table(spark: SparkSession, raw: DataFrame, out_root: str) -> DataFrame:
    """Replace the published crosswalk in full and return it."""
    path = f"{out_root}/lender_crosswalk"
    store.replace_table(clean_crosswalk(raw), path)
    return spark.read.parquet(path)


def build_lender_crosswalk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the crosswalk built from the raw table under ``sf_dir``."""
    raw = read_table(spark, sf_dir, CROSSWALK)
    return build_lender_crosswalk_table(spark, raw, store.output_root(spark, sf_dir))


def crosswalk_keys(xw: DataFrame) -> DataFrame:
    """One row per (year, kind, key): the matching crosswalk row with the smallest rssd_id, NULLs last."""
    lei = F.upper(F.trim("lei"))
    legacy = C.legacy_lender_key("respondent_id", "agency_code")
    tagged = xw.select(
        F.col("activity_year").cast("int").alias("year"),
        F.explode(
            F.array(
                F.struct(F.lit("L").alias("kind"), lei.alias("key")),
                F.struct(F.lit("R").alias("kind"), legacy.alias("key")),
            )
        ).alias("k"),
        F.struct(
            F.col("rssd_id").isNull().alias("no_rssd"),
            F.col("rssd_id").cast("bigint").alias("rssd_id"),
            F.col("respondent_name").alias("respondent_name"),
            C.padded_respondent("respondent_id").alias("xw_respondent_id"),
            F.col("agency_code").cast("int").alias("xw_agency"),
            lei.alias("xw_lei"),
            F.col("parent_rssd").cast("bigint").alias("parent_rssd"),
            F.col("top_holder_rssd").cast("bigint").alias("top_holder_rssd"),
        ).alias("m"),
    ).where(F.col("k.key").isNotNull())
    best = tagged.groupBy("year", F.col("k.kind").alias("kind"), F.col("k.key").alias("key")).agg(
        F.min("m").alias("m")
    )
    return best.select("year", "kind", "key", "m.*").drop("no_rssd")


def loan_link_key(year: F.Column) -> tuple[F.Column, F.Column]:
    """(kind, key) of a loan: its usable LEI, else its legacy id and agency."""
    lei = C.usable_lei("lei")
    kind = F.when(lei.isNotNull(), F.lit("L")).otherwise(F.lit("R"))
    key = F.coalesce(lei, C.legacy_lender_key("respondent_id", "agency_code"))
    return kind, key


def link_loans(loans: DataFrame, xw: DataFrame) -> DataFrame:
    """Loans with lender identity columns attached (``matched`` false and NULLs when unlinked).

    Row count is preserved: the crosswalk side holds one row per key.
    """
    year = C.activity_year("activity_year")
    kind, key = loan_link_key(year)
    keyed = loans.withColumn("_year", year).withColumn("_kind", kind).withColumn("_key", key)
    dim = crosswalk_keys(xw).withColumn("_hit", F.lit(True))
    joined = keyed.join(
        dim,
        (keyed["_year"] == dim["year"]) & (keyed["_kind"] == dim["kind"]) & (keyed["_key"] == dim["key"]),
        "left",
    )
    return joined.withColumn("matched", F.coalesce(F.col("_hit"), F.lit(False))).drop("year", "kind", "key", "_hit")


def link_lender_totals(loans: DataFrame, xw: DataFrame, measures: dict[str, F.Column]) -> DataFrame:
    """Per (year, link kind, link key) totals of ``measures``, with the lender identity attached.

    For queries that only need sums per lender: loans are aggregated by their
    link key first (partial aggregation runs map-side), so the crosswalk
    join sees one row per lender key instead of one per application, and a
    lender holding a third of all applications is a single row whether or
    not the crosswalk fits a broadcast. ``measures`` must be aggregates that
    can be summed again (counts and sums).
    """
    year = C.activity_year("activity_year")
    kind, key = loan_link_key(year)
    totals = (
        loans.withColumn("_year", year)
        .withColumn("_kind", kind)
        .withColumn("_key", key)
        .groupBy("_year", "_kind", "_key")
        .agg(*[agg.alias(name) for name, agg in measures.items()])
    )
    dim = crosswalk_keys(xw).withColumn("_hit", F.lit(True))
    joined = totals.join(
        dim,
        (totals["_year"] == dim["year"]) & (totals["_kind"] == dim["kind"]) & (totals["_key"] == dim["key"]),
        "left",
    )
    return joined.withColumn("matched", F.coalesce(F.col("_hit"), F.lit(False))).drop("year", "kind", "key", "_hit")


def link_loans_to_lenders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every application with its lender's RSSD, parent, top holder and name."""
    loans = read_table(spark, sf_dir, LOANS, ["activity_year", "lei", "respondent_id", "agency_code"])
    xw = read_table(spark, sf_dir, CROSSWALK)
    return link_loans(loans, xw).select(
        F.col("_year").alias("year"),
        "lei",
        "respondent_id",
        "rssd_id",
        "parent_rssd",
        "top_holder_rssd",
        "respondent_name",
        "matched",
    )


def lender_link_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of applications linked to a crosswalk lender per year, graded against the floor."""
    loans = read_table(spark, sf_dir, LOANS, ["activity_year", "lei", "respondent_id", "agency_code"])
    xw = read_table(spark, sf_dir, CROSSWALK)
    linked = link_lender_totals(loans, xw, {"_n": F.count(F.lit(1))})
    agg = linked.groupBy(F.col("_year").alias("year")).agg(
        F.sum("_n").alias("loans"), F.coalesce(F.sum(F.when(F.col("matched"), F.col("_n"))), F.lit(0)).alias("matched")
    )
    floor = F.when(F.col("year") >= C.MODERN_LAYOUT_YEAR, LINK_FLOOR_LEI).otherwise(LINK_FLOOR_LEGACY)
    pct = F.col("matched") * 100.0 / F.col("loans")
    return agg.select(
        "year",
        "loans",
        "matched",
        pct.alias("pct"),
        floor.cast("int").alias("floor"),
        F.when(pct >= floor, "ok").otherwise("fail").alias("status"),
    )


def holder_lending_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Originations by top holding company (else the lender's own RSSD) and year."""
    loans = read_table(
        spark, sf_dir, LOANS, ["activity_year", "lei", "respondent_id", "agency_code", "action_taken", "loan_amount"]
    ).where(P.to_int("action_taken") == 1)
    xw = read_table(spark, sf_dir, CROSSWALK)
    usd = C.loan_amount_usd(C.activity_year("activity_year"), "loan_amount")
    linked = link_lender_totals(loans, xw, {"_n": F.count(F.lit(1)), "_usd": F.sum(usd)})
    holder = F.coalesce("top_holder_rssd", "rssd_id")
    lender_id = F.when(
        F.col("matched"), F.to_json(F.struct("xw_respondent_id", "xw_agency", "xw_lei", "rssd_id"))
    )
    return (
        linked.select(F.col("_year").alias("year"), holder.alias("holder"), "_n", "_usd", lender_id.alias("lender"))
        .groupBy("year", "holder")
        .agg(
            F.sum("_n").alias("loans"),
            F.coalesce(F.sum("_usd"), F.lit(0.0)).alias("volume_usd"),
            F.count_distinct("lender").alias("lenders"),
        )
    )


def market_share_rank(loans: DataFrame, xw: DataFrame, year: int, k: int = 20) -> DataFrame:
    """Lenders ranked by originated dollars in ``year``; ties share the smaller rank and are all kept.

    Volumes are aggregated per lender id before the crosswalk is joined; a
    lender is named after its matching row with the smallest ``rssd_id``. The k-th largest volume comes
    from a bounded top-k (``limit``), so only lenders at or above it (k plus
    ties) are ever ranked together; the year total is one global sum.
    """
    y = C.activity_year("activity_year")
    ids = ["activity_year", "lei", "respondent_id", "agency_code"]
    orig = loans.where((y == year) & (P.to_int("action_taken") == 1))
    sums = orig.groupBy(*ids).agg(F.sum(C.loan_amount_usd(y, "loan_amount")).alias("usd"))
    linked = link_loans(sums, xw)
    lkey = C.lender_key(F.col("_year"), F.trim("lei"), "respondent_id", "agency_code")
    per = linked.select(
        lkey.alias("lender_key"),
        F.when(
            F.col("respondent_name").isNotNull(),
            F.struct(F.col("rssd_id").isNull().alias("no_id"), "rssd_id", "respondent_name"),
        ).alias("named"),
        "usd",
    )
    by_lender = per.groupBy("lender_key").agg(
        F.coalesce(F.sum("usd"), F.lit(0.0)).alias("volume_usd"), F.min("named")["respondent_name"].alias("xw_name")
    ).cache()
    total = by_lender.agg(F.sum("volume_usd")).first()[0]
    top = by_lender.orderBy(F.col("volume_usd").desc()).limit(k).agg(F.min("volume_usd")).first()[0]
    if top is None:
        top = float("inf")
    kept = by_lender.where(F.col("volume_usd") >= top)
    ranked = kept.select(
        F.rank().over(Window.orderBy(F.col("volume_usd").desc())).cast("int").alias("rank"),
        "lender_key",
        F.coalesce("xw_name", "lender_key").alias("name"),
        "volume_usd",
        (F.col("volume_usd") * 100.0 / F.lit(total)).alias("pct"),
    )
    return ranked


def latest_loan_year(loans: DataFrame) -> int | None:
    """The latest activity year present in the register."""
    return loans.select(F.max(C.activity_year("activity_year"))).first()[0]


def lender_market_share_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Top 20 lenders by originated dollars in the latest activity year."""
    loans = read_table(
        spark, sf_dir, LOANS, ["activity_year", "lei", "respondent_id", "agency_code", "action_taken", "loan_amount"]
    )
    xw = read_table(spark, sf_dir, CROSSWALK)
    return market_share_rank(loans, xw, latest_loan_year(loans), 20)


def legacy_id_map(xw: DataFrame) -> DataFrame:
    """One LEI per legacy lender id: that of the latest year naming both, the smallest on a tie."""
    both = xw.select(
        _legacy_id().alias("legacy_id"), F.col("activity_year").cast("int").alias("year"), C.usable_lei("lei").alias("lei")
    ).dropna(subset=["legacy_id", "lei"])
    best = F.min(F.struct((-F.col("year")).alias("age"), F.col("lei"))).alias("best")
    return both.groupBy("legacy_id").agg(best).select("legacy_id", "best.lei")


def _legacy_id() -> F.Column:
    return C.legacy_lender_key(P.null_tokens("respondent_id", C.UNUSABLE_LEI), "agency_code")


def lender_history(loans: DataFrame, id_map: DataFrame) -> DataFrame:
    """Applications and originations per lender and year, under the LEI also before lenders had one.

    A lender that never got an LEI keeps its legacy id; loans that name no lender are a group of
    their own. Loans are summed per id before the ids are translated.
    """
    year = C.activity_year("activity_year")
    modern = year >= C.MODERN_LAYOUT_YEAR
    originated = P.to_int("action_taken") == 1
    totals = loans.groupBy(
        year.alias("year"),
        F.when(modern, C.usable_lei("lei")).alias("lei"),
        F.when(~modern, _legacy_id()).alias("legacy_id"),
    ).agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_if(originated).alias("originations"),
        F.sum(F.when(originated, C.loan_amount_usd(year, "loan_amount"))).alias("usd"),
    )
    mapped = totals.join(id_map.withColumnRenamed("lei", "mapped"), "legacy_id", "left")
    return mapped.groupBy(F.coalesce("lei", "mapped", "legacy_id").alias("lender"), "year").agg(
        F.sum("applications").alias("applications"),
        F.sum("originations").alias("originations"),
        F.coalesce(F.sum("usd"), F.lit(0.0)).alias("originated_usd"),
    )


def lender_history_across_id_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the table from legacy id to LEI and follow every lender with it."""
    path = f"{store.output_root(spark, sf_dir)}/lender_id_map"
    store.replace_table(legacy_id_map(read_table(spark, sf_dir, CROSSWALK)), path)
    columns = ["activity_year", "lei", "respondent_id", "agency_code", "action_taken", "loan_amount"]
    return lender_history(read_table(spark, sf_dir, LOANS, columns), spark.read.parquet(path))
