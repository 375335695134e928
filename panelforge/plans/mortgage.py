"""Mortgage application register: the harmonized panel and its summaries.

Raw records arrive in one all-text layout whose meaning changes by era: before
2018 amounts are thousands and lenders are (respondent id, agency); from 2018
amounts are dollars and lenders are LEIs. Every query here reads only the
columns it needs, maps them with native expressions, and aggregates with
partial (map-side) aggregation, so the only shuffle carries one row per group
per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge import store
from panelforge.functions import codes as C
from panelforge.functions import parse as P
from panelforge.operators.quantiles import exact_quantiles
from panelforge.sources.tables import read_table

LOANS = "loan_applications"

MORTGAGE_PANEL_SCHEMA = T.StructType(
    [
        T.StructField("lender_key", T.StringType()),
        T.StructField("county_fips", T.StringType()),
        T.StructField("action_taken", T.IntegerType()),
        T.StructField("loan_type", T.IntegerType()),
        T.StructField("loan_purpose_h", T.StringType()),
        T.StructField("purchaser_type_h", T.StringType()),
        T.StructField("loan_amount_usd", T.DoubleType()),
        T.StructField("income_k", T.DoubleType()),
        T.StructField("year", T.IntegerType()),
    ]
)
MORTGAGE_PANEL_COLUMNS = [
    "year",
    "lender_key",
    "county_fips",
    "action_taken",
    "loan_type",
    "loan_purpose_h",
    "purchaser_type_h",
    "loan_amount_usd",
    "income_k",
]


def _loans(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    return read_table(spark, root, LOANS, columns)


def _year() -> F.Column:
    return C.activity_year("activity_year")


# ---------------------------------------------------------------------------
# Panel build
# ---------------------------------------------------------------------------


# Raw columns the typed panel reads.
PANEL_INPUTS = [
    "activity_year",
    "lei",
    "respondent_id",
    "agency_code",
    "state_code",
    "county_code",
    "action_taken",
    "loan_type",
    "loan_purpose",
    "purchaser_type",
    "loan_amount",
    "income",
]


def conform_loans(raw: DataFrame) -> DataFrame:
    """Map raw application records of any era to the typed panel columns.

    Every text value is trimmed and blank, ``NA``, ``na`` and ``Exempt`` become
    NULL before any rule reads it. Cleaning is projected once, in its own
    step, so the typed rules that read a cleaned value several times do not
    re-run the cleaning each time.
    """
    clean = raw.select(*[P.null_tokens(c).alias(c) for c in PANEL_INPUTS]).withColumn(
        "_year", P.to_int("activity_year")
    )
    year = F.col("_year")
    return clean.select(
        year.alias("year"),
        C.lender_key(year, "lei", "respondent_id", "agency_code").alias("lender_key"),
        C.loan_county_fips(year, "state_code", "county_code").alias("county_fips"),
        P.to_int("action_taken").alias("action_taken"),
        P.to_int("loan_type").alias("loan_type"),
        C.harmonize_purpose("loan_purpose").alias("loan_purpose_h"),
        C.harmonize_purchaser("purchaser_type").alias("purchaser_type_h"),
        C.loan_amount_usd(year, "loan_amount").alias("loan_amount_usd"),
        P.to_double("income").alias("income_k"),
    )


def year_stats(raw: DataFrame) -> DataFrame:
    """Per activity year: input rows (repeats counted) and the latest ``filed_at``."""
    return raw.groupBy(_year().alias("period")).agg(
        F.count(F.lit(1)).alias("rows"), F.max("filed_at").alias("latest_input")
    )


def pending_years(spark: SparkSession, raw: DataFrame, out_root: str, force: bool = False) -> DataFrame:
    """Years whose ledger entry is missing or was built from different input.

    A year is unchanged when its row count and latest filing time match the
    ledger; everything else (new years, late filings, corrections) rebuilds.
    """
    stats = year_stats(raw)
    if force:
        return stats
    ledger = store.read_ledger(spark, out_root).where(F.col("panel") == "loans")
    done = ledger.select(
        F.col("period").cast("int").alias("period"),
        F.col("rows").alias("l_rows"),
        F.col("latest_input").alias("l_latest"),
    )
    return (
        stats.join(done, "period", "left")
        .where(
            F.col("l_rows").isNull()
            | (F.col("l_rows") != F.col("rows"))
            | ~F.col("l_latest").eqNullSafe(F.col("latest_input"))
        )
        .select("period", "rows", "latest_input")
    )


def publish_loan_years(
    spark: SparkSession, raw: DataFrame, todo: DataFrame, out_root: str, at_once: int | None = None
) -> list[int | None]:
    """Rewrite the panel partitions of the years in ``todo`` and record them in the ledger.

    ``at_once`` years are written and recorded before the next ones start, all of them by
    default. Each step reads the raw table once; a stop loses only the step it interrupts.
    """
    todo = todo.cache()
    years = sorted((r["period"] for r in todo.select("period").collect()), key=lambda y: (y is None, y))
    year = _year()
    for i in range(0, len(years), at_once or max(1, len(years))):
        step = years[i : i + (at_once or len(years))]

        def chosen(column: F.Column) -> F.Column:
            known = column.isin(*[y for y in step if y is not None])
            return F.coalesce(known, F.lit(None in step))

        store.write_partitions(conform_loans(raw.where(chosen(year))), f"{out_root}/mortgage_panel", ["year"])
        done = todo.where(chosen(F.col("period")))
        store.upsert_ledger(out_root, store.ledger_rows(done, "loans", len(raw.columns)))
    todo.unpersist()
    return years


# Years that a refresh commits together.
REFRESH_STEP = 6


def build_mortgage_panel(spark: SparkSession, raw: DataFrame, out_root: str, force: bool = False) -> DataFrame:
    """Conform raw application records to the typed panel, one partition per activity year.

    Years already in the ledger with unchanged input are skipped unless
    ``force``; the rest are rewritten in one job (dynamic partition overwrite),
    then the ledger records rows, columns and build time per year.
    """
    publish_loan_years(spark, raw, pending_years(spark, raw, out_root, force), out_root)
    panel = store.read_published(spark, f"{out_root}/mortgage_panel", MORTGAGE_PANEL_SCHEMA)
    return panel.select(*MORTGAGE_PANEL_COLUMNS)


def mortgage_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build (incrementally) and return the mortgage panel for raw tables under ``sf_dir``."""
    raw = read_table(spark, sf_dir, LOANS)
    return build_mortgage_panel(spark, raw, store.output_root(spark, sf_dir))


def refresh_years(spark: SparkSession, raw: DataFrame, last_build: dt.datetime, out_root: str) -> DataFrame:
    """Classify each activity year against the previous build time and rebuild only what moved.

    ``new``: every filing of the year arrived after ``last_build``; ``changed``:
    some did; ``loaded``: none did. New and changed years are rewritten in the
    published panel and upserted into the ledger, a few at a time; a rerun skips years the ledger already holds with
    the same input, so an interrupted refresh resumes where it stopped.
    """
    # Compare in the column's own timestamp type so a zone-less filing time is not shifted by the session zone.
    ts = F.lit(last_build.strftime("%Y-%m-%d %H:%M:%S.%f")).cast(dict(raw.dtypes)["filed_at"])
    status = raw.groupBy(_year().alias("year")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("filed_at").alias("latest_filed"),
        F.min("filed_at").alias("earliest_filed"),
    )
    status = status.select(
        "year",
        "rows",
        "latest_filed",
        F.when(F.col("earliest_filed") > ts, "new")
        .when(F.col("latest_filed") > ts, "changed")
        .otherwise("loaded")
        .alias("status"),
    ).cache()
    moved = status.where(F.col("status") != "loaded").select(
        F.col("year").alias("period"), "rows", F.col("latest_filed").alias("latest_input")
    )
    ledger = store.read_ledger(spark, out_root).where(F.col("panel") == "loans")
    finished = ledger.select(
        F.col("period").cast("int").alias("period"),
        F.col("rows").alias("l_rows"),
        F.col("latest_input").alias("l_latest"),
    )
    todo = moved.join(finished, "period", "left").where(
        F.col("l_rows").isNull()
        | (F.col("l_rows") != F.col("rows"))
        | ~F.col("l_latest").eqNullSafe(F.col("latest_input"))
    )
    publish_loan_years(spark, raw, todo.select("period", "rows", "latest_input"), out_root, REFRESH_STEP)
    return status


# Build time the bundled refresh example compares filings against.
DEFAULT_LAST_BUILD = dt.datetime(2020, 1, 1)


def refresh_mortgage_years(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the mortgage panel under ``sf_dir`` against the default previous build time."""
    raw = read_table(spark, sf_dir, LOANS)
    return refresh_years(spark, raw, DEFAULT_LAST_BUILD, store.output_root(spark, sf_dir))


# ---------------------------------------------------------------------------
# Volume, outcome and rate summaries
# ---------------------------------------------------------------------------


def origination_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applications, originations and originated dollars by year and harmonized purpose."""
    raw = _loans(spark, sf_dir, ["activity_year", "loan_purpose", "action_taken", "loan_amount"])
    year = _year()
    originated = P.to_int("action_taken") == 1
    usd = C.loan_amount_usd(year, "loan_amount")
    return (
        raw.select(
            year.alias("year"),
            C.harmonize_purpose("loan_purpose").alias("purpose"),
            originated.alias("orig"),
            usd.alias("usd"),
        )
        .groupBy("year", "purpose")
        .agg(
            F.count(F.lit(1)).alias("applications"),
            F.count_if(F.col("orig")).alias("originations"),
            F.coalesce(F.sum(F.when(F.col("orig"), F.col("usd"))), F.lit(0.0)).alias("originated_usd"),
        )
    )


def denial_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Denial rate and rate of sale to GSE buyers (purchaser 1 or 3) by year and loan type."""
    raw = _loans(spark, sf_dir, ["activity_year", "loan_type", "action_taken", "purchaser_type"])
    action = P.to_int("action_taken")
    purchaser = P.to_int("purchaser_type")
    g = raw.select(
        _year().alias("year"),
        P.to_int("loan_type").alias("loan_type"),
        action.isin(1, 2, 3).alias("decided"),
        (action == 3).alias("denied"),
        (action == 1).alias("originated"),
        ((action == 1) & purchaser.isin(1, 3)).alias("gse"),
    ).groupBy("year", "loan_type")
    agg = g.agg(
        F.count_if("decided").alias("decided"),
        F.count_if("denied").alias("denials"),
        F.count_if("originated").alias("originated"),
        F.count_if("gse").alias("gse"),
    )
    return agg.select(
        "year",
        "loan_type",
        "decided",
        F.round(F.try_divide(F.col("denials") * 100.0, F.nullif(F.col("decided"), F.lit(0))), 1).alias(
            "denial_pct"
        ),
        "originated",
        F.round(F.try_divide(F.col("gse") * 100.0, F.nullif(F.col("originated"), F.lit(0))), 1).alias("gse_pct"),
    )


def denial_rates_by_race(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Denial rate by year and race-ethnicity group, conventional first-lien owner-occupied decided loans."""
    raw = _loans(
        spark,
        sf_dir,
        [
            "activity_year",
            "action_taken",
            "loan_type",
            "lien_status",
            "occupancy_type",
            "applicant_ethnicity_1",
            "applicant_race_1",
            "applicant_race_2",
        ],
    )
    action = P.to_int("action_taken")
    sample = raw.where(
        action.isin(1, 2, 3)
        & (P.to_int("loan_type") == 1)
        & (P.to_int("lien_status") == 1)
        & (P.to_int("occupancy_type") == 1)
    )
    agg = (
        sample.select(
            _year().alias("year"),
            C.race_ethnicity_group("applicant_ethnicity_1", "applicant_race_1", "applicant_race_2").alias(
                "race_group"
            ),
            (action == 3).alias("denied"),
        )
        .groupBy("year", "race_group")
        .agg(F.count(F.lit(1)).alias("decided"), F.count_if("denied").alias("denied"))
    )
    return agg.select("year", "race_group", "decided", "denied", (F.col("denied") * 100.0 / F.col("decided")).alias("denial_pct"))


def loan_type_shares(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each loan type's percent of its year's applications."""
    raw = _loans(spark, sf_dir, ["activity_year", "loan_type"])
    counts = raw.groupBy(_year().alias("year"), P.to_int("loan_type").alias("loan_type")).agg(
        F.count(F.lit(1)).alias("n")
    )
    year_total = F.sum("n").over(Window.partitionBy("year"))
    return counts.select("year", "loan_type", "n", (F.col("n") * 100.0 / year_total).alias("pct"))


def code_frequency_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts per (raw, harmonized) loan purpose pair across all years."""
    raw = _loans(spark, sf_dir, ["loan_purpose"])
    return raw.groupBy(
        F.trim("loan_purpose").alias("raw"), C.harmonize_purpose("loan_purpose").alias("harmonized")
    ).agg(F.count(F.lit(1)).alias("n"))


# Variables compared side by side between two years.
COMPARED_VARIABLES = [
    "action_taken",
    "loan_type",
    "loan_purpose",
    "lien_status",
    "occupancy_type",
    "purchaser_type",
    "preapproval",
    "applicant_sex",
    "applicant_race_1",
    "applicant_ethnicity_1",
    "denial_reason_1",
]


def compare_code_frequency_years(raw: DataFrame, year_a: int, year_b: int) -> DataFrame:
    """Union of codes seen in two years for each compared variable, with both years' counts."""
    year = _year()
    two = raw.where(year.isin(year_a, year_b)).select(
        year.alias("year"), *[F.trim(c).alias(c) for c in COMPARED_VARIABLES]
    )
    long = two.unpivot(["year"], COMPARED_VARIABLES, "variable", "code")
    return long.groupBy("variable", "code").agg(
        F.count_if(F.col("year") == year_a).alias("count_a"),
        F.count_if(F.col("year") == year_b).alias("count_b"),
    )


def compare_code_frequencies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Code counts of the last pre-2018 year beside the first modern-layout year."""
    raw = _loans(spark, sf_dir, ["activity_year", *COMPARED_VARIABLES])
    return compare_code_frequency_years(raw, C.MODERN_LAYOUT_YEAR - 1, C.MODERN_LAYOUT_YEAR)


def loan_amount_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count, nulls, min, quartiles, max and mean of loan amount in dollars by year."""
    raw = _loans(spark, sf_dir, ["activity_year", "loan_amount"])
    year = _year()
    values = raw.select(year.alias("year"), C.loan_amount_usd(year, "loan_amount").alias("value"))
    basic = values.groupBy("year").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.avg("value").alias("mean"),
    )
    quart = exact_quantiles(values, ["year"], "value", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    return basic.join(quart, "year", "left").select(
        "year", "n", "nulls", "min", "q1", "median", "q3", "max", "mean"
    )


def loan_indicator_means(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shares of originated loans with each borrower and product trait by year."""
    raw = _loans(
        spark,
        sf_dir,
        [
            "activity_year",
            "action_taken",
            "loan_purpose",
            "loan_type",
            "occupancy_type",
            "applicant_sex",
            "co_applicant_sex",
            "applicant_race_1",
            "applicant_ethnicity_1",
            "loan_amount",
        ],
    )
    year = _year()
    orig = raw.where(P.to_int("action_taken") == 1)
    purpose = C.harmonize_purpose("loan_purpose")
    usd = C.loan_amount_usd(year, "loan_amount")

    def flag(cond: F.Column) -> F.Column:
        return F.when(cond, 1.0).otherwise(0.0)

    flags = {
        "purchase": purpose == "1",
        "refinance": purpose == "3",
        "conventional": P.to_int("loan_type") == 1,
        "fha": P.to_int("loan_type") == 2,
        "owner_occupied": P.to_int("occupancy_type") == 1,
        "female": P.to_int("applicant_sex") == 2,
        "no_coapplicant": P.to_int("co_applicant_sex") == 5,
        "black": P.to_int("applicant_race_1") == 3,
        "hispanic": F.trim("applicant_ethnicity_1").isin("1", "11", "12", "13", "14"),
        "jumbo": usd > C.JUMBO_LIMIT_USD,
    }
    projected = orig.select(year.alias("year"), *[flag(c).alias(k) for k, c in flags.items()])
    return projected.groupBy("year").agg(
        F.count(F.lit(1)).alias("loans"), *[F.avg(k).alias(k) for k in flags]
    )


# ---------------------------------------------------------------------------
# Lender-type replication tables
# ---------------------------------------------------------------------------

# Years and purposes of the lender-type comparison (purchase and refinance, 2010-2016).
SUMMARY_YEARS = (2010, 2016)
SUMMARY_PURPOSES = ("1", "3")


def _with_lender_type(df: DataFrame, year: F.Column, fintech: DataFrame | None) -> DataFrame:
    """Add ``lender_type``; lenders in ``fintech`` (respondent_id, agency, first_year) win from that year."""
    base = C.lender_type("agency_code")
    if fintech is None:
        return df.withColumn("lender_type", base)
    # One row per lender (its earliest adoption year), so a repeated list entry never duplicates loans.
    ft = (
        fintech.select(
            C.padded_respondent("respondent_id").alias("_ft_rid"),
            P.to_int(F.col("agency").cast("string")).alias("_ft_agency"),
            F.col("first_year").cast("int").alias("_ft_year"),
        )
        .groupBy("_ft_rid", "_ft_agency")
        .agg(F.min("_ft_year").alias("_ft_year"))
    )
    keyed = df.withColumn("_rid", C.padded_respondent("respondent_id")).withColumn(
        "_agency", P.to_int(F.col("agency_code"))
    )
    joined = keyed.join(
        ft, (F.col("_rid") == F.col("_ft_rid")) & (F.col("_agency") == F.col("_ft_agency")), "left"
    )
    return joined.withColumn(
        "lender_type", F.when(F.col("_ft_year").isNotNull() & (year >= F.col("_ft_year")), "FinTech").otherwise(base)
    ).drop("_rid", "_agency", "_ft_rid", "_ft_agency", "_ft_year")


def lender_type_summary_of(raw: DataFrame, fintech: DataFrame | None = None) -> DataFrame:
    """Per lender type plus ``All``: originated purchase/refinance loans 2010-2016 with income and LTI statistics.

    LTI (loan dollars over income dollars) is clamped to the exact pooled 0.5%
    and 99.5% quantiles of all selected rows; medians are exact.
    """
    year = _year()
    usd = C.loan_amount_usd(year, "loan_amount")
    sel = raw.where(
        year.between(*SUMMARY_YEARS)
        & (P.to_int("action_taken") == 1)
        & C.harmonize_purpose("loan_purpose").isin(*SUMMARY_PURPOSES)
    )
    sel = _with_lender_type(sel, year, fintech)
    income = P.to_double("income")
    rows = sel.select(
        "lender_type",
        F.when(income > 0, income).alias("income"),
        F.when((usd > 0) & (income > 0), usd / (income * 1000.0)).alias("lti_raw"),
        F.when(usd > C.JUMBO_LIMIT_USD, 1.0).otherwise(0.0).alias("jumbo"),
    )
    bounds = exact_quantiles(rows.withColumn("_all", F.lit(1)), ["_all"], "lti_raw", {"lo": 0.005, "hi": 0.995})
    pooled = bounds.collect()
    lo, hi = (pooled[0]["lo"], pooled[0]["hi"]) if pooled else (None, None)
    clamped = rows.select(
        "lender_type",
        "income",
        "jumbo",
        # greatest and least skip nulls, so a missing ratio must stay outside them.
        F.when(F.col("lti_raw").isNotNull(), F.least(F.greatest("lti_raw", F.lit(lo)), F.lit(hi))).alias("lti"),
    )
    both = clamped.withColumn("lender_type", F.explode(F.array("lender_type", F.lit("All"))))
    basic = both.groupBy("lender_type").agg(
        F.count(F.lit(1)).alias("loans"),
        F.avg("income").alias("mean_income"),
        F.avg("lti").alias("mean_lti"),
        F.avg("jumbo").alias("jumbo_share"),
    )
    measures = both.unpivot(["lender_type"], ["income", "lti"], "measure", "value")
    medians = exact_quantiles(measures, ["lender_type", "measure"], "value", {"median": 0.5})
    wide = medians.groupBy("lender_type").agg(
        F.max(F.when(F.col("measure") == "income", F.col("median"))).alias("median_income"),
        F.max(F.when(F.col("measure") == "lti", F.col("median"))).alias("median_lti"),
    )
    return basic.join(wide, "lender_type", "left").select(
        "lender_type", "loans", "mean_income", "median_income", "mean_lti", "median_lti", "jumbo_share"
    )


def borrower_shares(raw: DataFrame) -> DataFrame:
    """Shares of the loans of the lender-type summary with each borrower and product trait, per type and ``All``.

    A share is over all loans of the group, so a trait that a record leaves blank counts as absent.
    """
    year = _year()
    race = P.to_int("applicant_race_1")
    purpose = C.harmonize_purpose("loan_purpose")
    traits = {
        "conv_share": P.to_int("loan_type") == 1,
        "fha_share": P.to_int("loan_type") == 2,
        "va_share": P.to_int("loan_type") == 3,
        "purchase_share": purpose == "1",
        "refi_share": purpose == "3",
        "owner_occ_share": P.to_int("occupancy_type") == 1,
        "male_share": P.to_int("applicant_sex") == 1,
        "female_share": P.to_int("applicant_sex") == 2,
        "no_coappl_share": P.to_int("co_applicant_sex") == 5,
        "asian_share": race == 2,
        "black_share": race == 3,
        "white_share": race == 5,
        "other_race_share": race.isin(1, 4),
        "unknown_race_share": F.coalesce(~race.between(1, 5), F.lit(True)),
    }
    originated = P.to_int("action_taken") == 1
    loans = raw.where(year.between(*SUMMARY_YEARS) & originated & purpose.isin(*SUMMARY_PURPOSES))
    groups = F.explode(F.array(C.lender_type("agency_code"), F.lit("All"))).alias("lender_type")
    flags = [F.coalesce(trait.cast("double"), F.lit(0.0)).alias(name) for name, trait in traits.items()]
    return loans.select(groups, *flags).groupBy("lender_type").agg(*[F.avg(name).alias(name) for name in traits])


def lender_type_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lender-type summary over the raw register under ``sf_dir`` (no FinTech list)."""
    raw = _loans(
        spark, sf_dir, ["activity_year", "action_taken", "loan_purpose", "agency_code", "respondent_id", "income", "loan_amount"]
    )
    return lender_type_summary_of(raw)


def outcome_shares_of(raw: DataFrame, fintech: DataFrame | None = None) -> DataFrame:
    """Shares of actions 1-5 per lender type plus ``All``, 2010-2016 purchase and refinance applications."""
    year = _year()
    action = P.to_int("action_taken")
    sel = raw.where(
        year.between(*SUMMARY_YEARS)
        & C.harmonize_purpose("loan_purpose").isin(*SUMMARY_PURPOSES)
        & action.between(1, 5)
    )
    sel = _with_lender_type(sel, year, fintech).select("lender_type", action.alias("action_taken"))
    counts = sel.groupBy("lender_type", "action_taken").agg(F.count(F.lit(1)).alias("n"))
    all_rows = counts.groupBy("action_taken").agg(F.sum("n").alias("n")).withColumn("lender_type", F.lit("All"))
    both = counts.unionByName(all_rows)
    share = F.col("n") / F.sum("n").over(Window.partitionBy("lender_type"))
    return both.select("lender_type", "action_taken", "n", share.alias("share"))


def outcome_shares(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Outcome shares over the raw register under ``sf_dir`` (no FinTech list)."""
    raw = _loans(spark, sf_dir, ["activity_year", "action_taken", "loan_purpose", "agency_code", "respondent_id"])
    return outcome_shares_of(raw)


# ---------------------------------------------------------------------------
# Sampling
# ---------------------------------------------------------------------------


def sample_per_year(raw: DataFrame, n: int, seed: int, keep: F.Column | None = None) -> DataFrame:
    """Uniform sample without replacement of ``min(n, rows)`` filtered rows per activity year.

    Rows are drawn by two hashes of their content, which are all that is shuffled;
    only the drawn rows are fetched in full. Repeated rows are counted first and each
    copy gets its own number. A copy's priority is a hash of the seed, its content and
    that number, so the same seed and input draw the same rows on any cluster layout; a
    year keeps its ``n`` smallest priorities. To keep a whole year out of one task, copies
    are first cut to a per-year priority threshold that leaves slightly more than ``n``
    candidates (checked exactly, widened if short), and only those are ranked.
    """
    keep = keep if keep is not None else P.to_int("action_taken") == 1
    cols, keys = raw.columns, ["_one", "_two"]
    store.checkpoint_root(raw.sparkSession)
    filtered = raw.where(keep).select(
        "*", _year().alias("_y"), F.xxhash64(*cols).alias("_one"), F.xxhash64(F.lit(1), *cols).alias("_two")
    )
    copies = filtered.groupBy("_y", *keys).agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    sizes = {r["_y"]: r["rows"] for r in copies.groupBy("_y").agg(F.sum("_n").alias("rows")).collect()}
    numbered = copies.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_n")))
    priority = F.xxhash64(F.lit(seed), *keys, "_copy").bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)) / float(2**63)
    numbered = numbered.withColumn("_p", priority)
    slack = 6.0
    while True:
        cut = {y: min(1.0, (n + slack * (n**0.5) + 16) / max(c, 1)) for y, c in sizes.items()}
        cut_expr = F.lit(None).cast("double")
        for y, f in cut.items():
            cond = F.col("_y").isNull() if y is None else F.col("_y") == y
            cut_expr = F.when(cond, F.lit(f)).otherwise(cut_expr)
        candidates = numbered.where(F.col("_p") <= cut_expr).checkpoint()
        got = {r["_y"]: r["count"] for r in candidates.groupBy("_y").count().collect()}
        if all(got.get(y, 0) >= min(n, c) for y, c in sizes.items()):
            break
        slack *= 2
    order = Window.partitionBy("_y").orderBy("_p", *keys, "_copy")
    drawn = candidates.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= n)
    taken = drawn.groupBy(*keys).agg(F.count(F.lit(1)).alias("_taken"))
    rows = filtered.join(taken, keys).dropDuplicates(keys)
    # The sample is small; keeping it spares later steps another scan of the register.
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_taken"))).select(*cols).checkpoint()


# Default sample size per year.
DEFAULT_SAMPLE_SIZE = 10000
DEFAULT_SAMPLE_SEED = 20240101


def sample_loans_per_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Seeded sample of originations per year from the raw register under ``sf_dir``."""
    raw = read_table(spark, sf_dir, LOANS)
    return sample_per_year(raw, DEFAULT_SAMPLE_SIZE, DEFAULT_SAMPLE_SEED).select(
        "activity_year", "lei", "respondent_id", "action_taken", "loan_amount"
    )


# ---------------------------------------------------------------------------
# Standard samples
# ---------------------------------------------------------------------------

# Named samples: originated loans; decided applications (the denial-rate base); and
# closed-end first-lien purchase or refinance of an owner-occupied, site-built, single-unit home.
# Conditions on columns a layout lacks (the 2018+ product fields) are skipped for that table.
SAMPLE_PRESETS = {
    "originated": {"action_taken": ("1",)},
    "decided": {"action_taken": ("1", "2", "3")},
    "standard": {
        "action_taken": ("1", "2", "3"),
        "lien_status": ("1",),
        "occupancy_type": ("1",),
        "open_end_line_of_credit": ("2",),
        "reverse_mortgage": ("2",),
        "construction_method": ("1",),
        "total_units": ("1",),
    },
}


def loan_sample(
    raw: DataFrame,
    preset: str = "originated",
    state: str | None = None,
    county_fips: str | None = None,
    tract: str | None = None,
    msa: str | None = None,
) -> DataFrame:
    """Rows of a named sample, optionally limited to a state, county, tract prefix or metro area.

    The ``standard`` sample also keeps only purchase and refinance loans
    (harmonized purpose 1 or 3). Geography uses the era-harmonized county
    and tract codes, so one filter works across the 2018 layout change.
    """
    cond = F.lit(True)
    for col, values in SAMPLE_PRESETS[preset].items():
        if col in raw.columns:
            cond = cond & F.trim(col).isin(*values)
    if preset == "standard":
        cond = cond & C.harmonize_purpose("loan_purpose").isin(*SUMMARY_PURPOSES)
    year = _year()
    county = C.loan_county_fips(year, "state_code", "county_code")
    if state is not None:
        cond = cond & (F.substring(county, 1, 2) == state)
    if county_fips is not None:
        cond = cond & (county == county_fips)
    if tract is not None:
        cond = cond & C.loan_tract_fips(year, "state_code", "county_code", "census_tract").startswith(tract)
    if msa is not None:
        cond = cond & (F.trim("derived_msa_md") == msa)
    return raw.where(cond)
