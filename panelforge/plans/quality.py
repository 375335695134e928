"""Data-quality checks over the raw mortgage register and holding filings.

Each check returns a DataFrame with a status column instead of printing.
Checks over many columns are fused into one aggregate pass and reshaped
afterwards, so a table is scanned once however many columns are checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.functions import codes as C
from panelforge.functions import parse as P
from panelforge.sources.tables import read_table

LOANS = "loan_applications"
HOLDING = "holding_filings"
# Largest tolerated share of missing values in a key mortgage column, in percent.
NULL_RATE_LIMIT_PCT = 5.0
NULL_CHECKED = [
    "action_taken",
    "loan_type",
    "loan_purpose",
    "loan_amount",
    "state_code",
    "county_code",
    "census_tract",
    "income",
]
# Relative gap from a published row count that triggers a warning.
ROW_COUNT_TOLERANCE = 0.01
# Plausible number of consolidated holding-company filers in one quarter.
HOLDING_FILER_BOUNDS = (100, 5000)
# Required code widths.
COUNTY_WIDTH = 5
TRACT_WIDTH = 11


def _year() -> F.Column:
    return C.activity_year("activity_year")


def code_lengths(raw: DataFrame) -> DataFrame:
    """Length histogram of county and tract codes per year, flagging lengths other than 5 and 11."""
    year = _year()

    def part(c: str) -> F.Column:
        t = F.trim(c)
        return F.when(t != "NA", t)

    st, co, tr = part("state_code"), part("county_code"), part("census_tract")
    legacy_county = F.concat(P.pad_left(st, 2), P.pad_left(co, 3))
    legacy_tract = F.concat(legacy_county, P.pad_left(F.regexp_replace(tr, r"\.", ""), 6))
    modern = year >= C.MODERN_LAYOUT_YEAR
    county = F.when(modern, co).otherwise(legacy_county)
    tract = F.when(modern, tr).otherwise(legacy_tract)
    codes = raw.select(year.alias("year"), county.alias("county_fips"), tract.alias("tract_fips"))
    long = codes.unpivot(["year"], ["county_fips", "tract_fips"], "variable", "code").where(F.col("code").isNotNull())
    hist = long.groupBy("year", "variable", F.length("code").alias("length")).agg(F.count(F.lit(1)).alias("n"))
    want = F.when(F.col("variable") == "county_fips", COUNTY_WIDTH).otherwise(TRACT_WIDTH)
    return hist.select(
        "year", "variable", "length", "n", F.when(F.col("length") == want, "ok").otherwise("bad").alias("status")
    )


def check_code_lengths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """County and tract code widths per year under ``sf_dir``."""
    return code_lengths(read_table(spark, sf_dir, LOANS, ["activity_year", "state_code", "county_code", "census_tract"]))


def null_rates(raw: DataFrame, columns: list[str] = NULL_CHECKED, limit_pct: float = NULL_RATE_LIMIT_PCT) -> DataFrame:
    """Missing share (NULL, blank or ``NA``) of each column per year, in one aggregate pass."""
    def missing(c: str) -> F.Column:
        t = F.trim(c)
        return t.isNull() | (t == "") | (t == "NA")

    agg = raw.groupBy(_year().alias("year")).agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(missing(c)).alias(c) for c in columns]
    )
    long = agg.unpivot(["year", "rows"], columns, "column", "missing")
    pct = F.col("missing") * 100.0 / F.col("rows")
    return long.select(
        "year", "column", "rows", "missing", pct.alias("pct"), F.when(pct <= limit_pct, "ok").otherwise("warn").alias("status")
    )


def check_null_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Key-column null rates per year under ``sf_dir``."""
    return null_rates(read_table(spark, sf_dir, LOANS, ["activity_year", *NULL_CHECKED]))


def row_counts(loans: DataFrame, holding: DataFrame, expected: dict[int, int] | None = None) -> DataFrame:
    """Loan rows per year against published counts, and consolidated holding filers per quarter against bounds."""
    spark = loans.sparkSession
    per_year = loans.groupBy(_year().alias("year")).agg(F.count(F.lit(1)).alias("rows"))
    exp = spark.createDataFrame(list((expected or {}).items()), "year int, expected bigint")
    lrows = per_year.join(exp, "year", "left").select(
        F.lit("loans").alias("panel"),
        F.col("year").cast("string").alias("period"),
        "rows",
        F.when(
            F.col("expected").isNotNull() & (F.abs(F.col("rows") - F.col("expected")) > F.col("expected") * ROW_COUNT_TOLERANCE),
            "warn",
        )
        .otherwise("ok")
        .alias("status"),
    )
    lo, hi = HOLDING_FILER_BOUNDS
    filers = holding.groupBy(F.trim("rssd9999").alias("period")).agg(
        F.count_distinct(F.when(P.to_double("bhck2170").isNotNull(), F.col("rssd9001"))).alias("rows")
    )
    hrows = filers.select(
        F.lit("holding").alias("panel"), "period", "rows", F.when(F.col("rows").between(lo, hi), "ok").otherwise("warn").alias("status")
    )
    return lrows.unionByName(hrows)


def check_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Row-count checks of the loan and holding tables under ``sf_dir`` (no published counts)."""
    return row_counts(
        read_table(spark, sf_dir, LOANS, ["activity_year"]), read_table(spark, sf_dir, HOLDING, ["rssd9001", "rssd9999", "bhck2170"])
    )


def amount_ranges(raw: DataFrame) -> DataFrame:
    """Min, max and negative counts of loan dollars and income per year."""
    year = _year()
    vals = raw.select(
        year.alias("year"), C.loan_amount_usd(year, "loan_amount").alias("loan_amount_usd"), P.to_double("income").alias("income_k")
    )
    long = vals.unpivot(["year"], ["loan_amount_usd", "income_k"], "variable", "value")
    agg = long.groupBy("year", "variable").agg(
        F.min("value").alias("min"), F.max("value").alias("max"), F.count_if(F.col("value") < 0).alias("negatives")
    )
    return agg.withColumn("status", F.when(F.col("negatives") > 0, "warn").otherwise("ok"))


def check_amount_ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Amount range checks per year under ``sf_dir``."""
    return amount_ranges(read_table(spark, sf_dir, LOANS, ["activity_year", "loan_amount", "income"]))


def schema_audit_of(raw: DataFrame, skip: tuple[str, ...] = ("activity_year", "filed_at")) -> DataFrame:
    """Per activity year: the columns holding any non-blank value and those entirely empty, alphabetically."""
    cols = sorted(c for c in raw.columns if c not in skip)
    flags = raw.groupBy(_year().alias("year")).agg(
        *[F.max(F.coalesce(F.trim(F.col(c).cast("string")) != "", F.lit(False))).alias(c) for c in cols]
    )
    filled = F.array_compact(F.array(*[F.when(F.col(c), F.lit(c)) for c in cols]))
    empty = F.array_compact(F.array(*[F.when(~F.col(c), F.lit(c)) for c in cols]))
    return flags.select("year", filled.alias("filled"), empty.alias("empty"))


def schema_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filled and empty columns of the raw register per year under ``sf_dir``."""
    return schema_audit_of(read_table(spark, sf_dir, LOANS))


def compare_with_published(ours: DataFrame, published: DataFrame) -> DataFrame:
    """Long table of (group, statistic): ours beside the published figure and their difference.

    ``ours`` and ``published`` both hold ``group``, ``statistic`` and
    ``value``; statistics missing on one side keep a NULL there.
    """
    o = ours.select("group", "statistic", F.col("value").cast("double").alias("ours"))
    p = published.select("group", "statistic", F.col("value").cast("double").alias("published"))
    j = o.join(p, ["group", "statistic"], "full")
    return j.select("group", "statistic", "published", "ours", (F.col("ours") - F.col("published")).alias("difference"))


def summary_long(summary: DataFrame, key: str = "lender_type") -> DataFrame:
    """Melt a one-row-per-group summary into (group, statistic, value)."""
    stats = [c for c in summary.columns if c != key]
    return summary.select(F.col(key).alias("group"), *[F.col(c).cast("double").alias(c) for c in stats]).unpivot(
        ["group"], stats, "statistic", "value"
    )


# What the published statistics call the measures of the lender-type summary.
PUBLISHED_NAMES = {
    "loans": "obs",
    "mean_income": "income_mean",
    "median_income": "income_p50",
    "mean_lti": "lti_mean",
    "median_lti": "lti_p50",
}


def compare_to_published(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lender-type statistics and borrower shares beside the figures an outside study printed."""
    from panelforge.plans import mortgage

    summary = mortgage.lender_type_summary(spark, sf_dir).withColumnsRenamed(PUBLISHED_NAMES)
    shares = mortgage.borrower_shares(read_table(spark, sf_dir, LOANS))
    published = read_table(spark, sf_dir, "published_statistics")
    return compare_with_published(
        summary_long(summary).unionByName(summary_long(shares)),
        published.select(F.col("lender_type").alias("group"), "statistic", F.col("published").alias("value")),
    )


# Limits of the system checks, both ends allowed: assets in trillions of dollars, the others in percent.
PANEL_LIMITS = {"system_assets": (0.5, 80.0), "missing_equity": (0.0, 5.0), "missing_rssd": (0.0, 10.0)}


def panel_limits(filings: DataFrame, quotes: DataFrame, setters: DataFrame) -> DataFrame:
    """Per check and year: system-wide holding-company assets and shares of missing values, against their limits.

    Quotes are counted per account before they meet the rate setters, so a busy account is one row in the join.
    """
    assets = P.to_double("bhck2170")
    consolidated = filings.where(assets.isNotNull()).select(
        "rssd9001",
        F.month(P.parse_yyyymmdd("rssd9999")).alias("month"),
        F.year(P.parse_yyyymmdd("rssd9999")).alias("year"),
        assets.alias("assets"),
        (P.to_double("bhckg105").isNull() & P.to_double("bhck3210").isNull()).alias("no_equity"),
    )
    system = (
        consolidated.where("month = 12")
        .groupBy("rssd9001", "year")
        .agg(F.max("assets").alias("assets"))
        .groupBy("year")
        .agg((F.sum("assets") / 1e9).alias("value"))
    )
    no_equity = consolidated.groupBy("year").agg((F.count_if("no_equity") * 100.0 / F.count(F.lit(1))).alias("value"))
    known = setters.where(F.col("rssd_id").isNotNull()).select(F.col("acct_nbr").alias("accountnumber")).distinct()
    counted = quotes.groupBy("accountnumber", F.year("datesurveyed").alias("year")).agg(F.count(F.lit(1)).alias("n"))
    named = counted.join(known.withColumn("known", F.lit(True)), "accountnumber", "left")
    unnamed = F.coalesce(F.sum(F.when(F.col("known").isNull(), F.col("n"))), F.lit(0))
    no_rssd = named.groupBy("year").agg((unnamed * 100.0 / F.sum("n")).alias("value"))
    checks = {"system_assets": system, "missing_equity": no_equity, "missing_rssd": no_rssd}
    graded = [
        frame.select(
            F.lit(name).alias("check"),
            "year",
            F.col("value").cast("double").alias("value"),
            F.when(F.col("value").between(*PANEL_LIMITS[name]), "ok").otherwise("warn").alias("status"),
        )
        for name, frame in checks.items()
    ]
    return graded[0].unionByName(graded[1]).unionByName(graded[2])


def check_panel_limits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Limits of the holding-company and rate panels under ``sf_dir``."""
    items = ["rssd9001", "rssd9999", "bhck2170", "bhck3210", "bhckg105"]
    return panel_limits(
        read_table(spark, sf_dir, "holding_filings", items),
        read_table(spark, sf_dir, "rate_quotes", ["accountnumber", "datesurveyed"]),
        read_table(spark, sf_dir, "rate_setters", ["acct_nbr", "rssd_id"]),
    )
