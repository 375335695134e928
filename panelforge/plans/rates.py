"""Deposit rate survey: tier profiling, the rate panel, dispersion and deposit-weighted rates.

Quotes are keyed by the account that sets rates, a product code and a tier
description. Each year only tiers quoted by a meaningful share of rate-setters
are kept. Lookups (rate-setter identity, retained tiers) are small dimensions
joined after a size check; quote volume is never gathered per setter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge import store
from panelforge.functions import parse as P
from panelforge.operators.quantiles import exact_quantiles
from panelforge.sources.tables import read_table

QUOTES = "rate_quotes"
SETTERS = "rate_setters"
# A tier is retained in a year when at least this share of the year's rate-setters quote it.
MIN_TIER_SHARE = 0.10
# Last survey year whose tier amount is the minimum to earn (later files carry AMOUNT).
LAST_MINTOEARN_YEAR = 2020
# APY bounds: below 0 is an error, above 25 percent a warning.
APY_ERROR_BELOW = 0.0
APY_WARN_ABOVE = 25.0
# Products compared side by side in the rate pivot.
PIVOT_PRODUCTS = ["12MCD10K", "MM10K", "SAV2.5K", "INTCK0K"]
PIVOT_MIN_QUOTES = 5


def _year() -> F.Column:
    return F.year("datesurveyed")


def _tier_desc() -> F.Column:
    return F.trim("productdescription")


TIER_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("prd_typ_join", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)


def profile_tiers(quotes: DataFrame, min_share: float = MIN_TIER_SHARE, mandatory: DataFrame | None = None) -> DataFrame:
    """Per (year, product, trimmed description): rows, distinct setters, share of the year's setters, retained.

    ``mandatory`` (year, prd_typ_join, description) tiers are always retained
    and appear with zero counts in years where nobody quoted them.
    """
    q = quotes.select(_year().alias("year"), "prd_typ_join", _tier_desc().alias("description"), "accountnumber")
    tiers = q.groupBy("year", "prd_typ_join", "description").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("accountnumber").alias("setters")
    )
    totals = q.groupBy("year").agg(F.count_distinct("accountnumber").alias("year_setters"))
    prof = tiers.join(totals, "year").select(
        "year", "prd_typ_join", "description", "rows", "setters", (F.col("setters") / F.col("year_setters")).alias("share")
    )
    if mandatory is None:
        return prof.withColumn("retained", F.col("share") >= min_share)
    m = mandatory.select("year", "prd_typ_join", "description").distinct().withColumn("_m", F.lit(True))
    full = prof.join(m, ["year", "prd_typ_join", "description"], "full")
    return full.select(
        "year",
        "prd_typ_join",
        "description",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("setters", F.lit(0)).cast("bigint").alias("setters"),
        F.coalesce("share", F.lit(0.0)).alias("share"),
        (F.coalesce(F.col("share") >= min_share, F.lit(False)) | F.coalesce("_m", F.lit(False))).alias("retained"),
    )


def rate_tier_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tier profile of every survey year under ``sf_dir`` (no mandatory tiers)."""
    return profile_tiers(read_table(spark, sf_dir, QUOTES, ["datesurveyed", "prd_typ_join", "productdescription", "accountnumber"]))


RATE_PANEL_COLUMNS = [
    "accountnumber",
    "datesurveyed",
    "year",
    "prd_typ_join",
    "productdescription",
    "amount",
    "rate",
    "apy",
    "rssd_id",
    "state",
    "cnty_fps",
]


def rate_panel_of(quotes: DataFrame, setters: DataFrame, retained: DataFrame) -> DataFrame:
    """Quote rows of retained tiers with unified tier amount, numeric rates and rate-setter identity."""
    year = _year()
    keys = retained.where("retained").select("year", "prd_typ_join", "description")
    q = quotes.withColumn("year", year).withColumn("description", _tier_desc())
    # A missing description is a tier of its own, in the tier table and here.
    same = [q[c].eqNullSafe(keys[c]) for c in ("year", "prd_typ_join", "description")]
    kept = q.join(keys, same, "left_semi")
    amount = F.when(F.col("maxtoearn").isNull() & (F.col("year") <= LAST_MINTOEARN_YEAR), F.col("mintoearn")).otherwise(
        F.col("amount")
    )
    ident = setters.select(F.col("acct_nbr").alias("accountnumber"), "rssd_id", "state", "cnty_fps")
    return kept.select(
        "accountnumber",
        "datesurveyed",
        F.col("year").cast("int").alias("year"),
        "prd_typ_join",
        F.col("description").alias("productdescription"),
        P.to_double(amount).alias("amount"),
        P.to_double("rate").alias("rate"),
        P.to_double("apy").alias("apy"),
    ).join(ident, "accountnumber", "left").select(*RATE_PANEL_COLUMNS)


def build_deposit_rate_panel_from(spark: SparkSession, quotes: DataFrame, setters: DataFrame, out_root: str) -> DataFrame:
    """Publish the retained-tier table per year, then the rate panel partitioned by year."""
    profile = profile_tiers(quotes)
    retained = store.publish(profile, f"{out_root}/rate_tiers", ["year"])
    panel = store.publish(rate_panel_of(quotes, setters, retained), f"{out_root}/rate_panel", ["year"])
    return panel.select(*RATE_PANEL_COLUMNS)


def build_deposit_rate_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and return the deposit-rate panel from raw quotes under ``sf_dir``."""
    return build_deposit_rate_panel_from(
        spark, read_table(spark, sf_dir, QUOTES), read_table(spark, sf_dir, SETTERS), store.output_root(spark, sf_dir)
    )


def _numeric_apy(quotes: DataFrame) -> DataFrame:
    return quotes.withColumn("apy_v", P.to_double("apy")).where(F.col("apy_v").isNotNull())


def dispersion(quotes: DataFrame) -> DataFrame:
    """Mean, exact median, count and spread of APY per survey date and product."""
    q = _numeric_apy(quotes).select("datesurveyed", "prd_typ_join", "apy_v")
    basic = q.groupBy("datesurveyed", "prd_typ_join").agg(
        F.count(F.lit(1)).alias("n"), F.avg("apy_v").alias("mean"), (F.max("apy_v") - F.min("apy_v")).alias("spread")
    )
    med = exact_quantiles(q, ["datesurveyed", "prd_typ_join"], "apy_v", {"median": 0.5})
    return basic.join(med, ["datesurveyed", "prd_typ_join"]).select("datesurveyed", "prd_typ_join", "n", "mean", "median", "spread")


def rate_dispersion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """APY dispersion per survey date and product under ``sf_dir``."""
    return dispersion(read_table(spark, sf_dir, QUOTES, ["datesurveyed", "prd_typ_join", "apy"]))


def pivot_products(quotes: DataFrame, products: list[str] = PIVOT_PRODUCTS, min_quotes: int = PIVOT_MIN_QUOTES) -> DataFrame:
    """One mean-APY column per product for setters with more than ``min_quotes`` numeric quotes on them."""
    q = _numeric_apy(quotes).where(F.col("prd_typ_join").isin(*products))
    cols = [F.avg(F.when(F.col("prd_typ_join") == p, F.col("apy_v"))).alias("apy_" + p.replace(".", "_")) for p in products]
    agg = q.groupBy("accountnumber").agg(F.count(F.lit(1)).alias("quotes"), *cols)
    return agg.where(F.col("quotes") > min_quotes)


def product_rate_pivot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean APY per setter for the four benchmark products under ``sf_dir``."""
    return pivot_products(read_table(spark, sf_dir, QUOTES, ["accountnumber", "prd_typ_join", "apy"]))


def quarterly_series(quotes: DataFrame) -> DataFrame:
    """Mean and exact median APY per quarter-end, setter and product."""
    q = _numeric_apy(quotes).select(
        P.quarter_end_of("datesurveyed").alias("quarter_end"), "accountnumber", "prd_typ_join", "apy_v"
    )
    keys = ["quarter_end", "accountnumber", "prd_typ_join"]
    basic = q.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg("apy_v").alias("mean"))
    med = exact_quantiles(q, keys, "apy_v", {"median": 0.5})
    return basic.join(med, keys).select(*keys, "n", "mean", "median")


def quarterly_rate_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarterly APY series per setter and product under ``sf_dir``."""
    return quarterly_series(read_table(spark, sf_dir, QUOTES, ["datesurveyed", "accountnumber", "prd_typ_join", "apy"]))


def fan_out(quotes: DataFrame, setters: DataFrame) -> DataFrame:
    """Each quote copied to every account that uses its setter's rates (one-to-many join)."""
    branches = (
        setters.select(
            F.col("acct_nbr").alias("branch_acct"),
            F.col("acct_nbr_rt").alias("setter_acct"),
            "state",
            "rssd_id",
        )
    )
    q = quotes.select(
        F.col("accountnumber").alias("setter_acct"), "datesurveyed", "prd_typ_join", P.to_double("apy").alias("apy")
    )
    return q.join(branches, "setter_acct").select(
        "branch_acct", "setter_acct", "datesurveyed", "prd_typ_join", "apy", "state", "rssd_id"
    )


def branch_rate_fanout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quotes fanned out to the accounts that use them under ``sf_dir``."""
    return fan_out(
        read_table(spark, sf_dir, QUOTES, ["accountnumber", "datesurveyed", "prd_typ_join", "apy"]),
        read_table(spark, sf_dir, SETTERS),
    )


def weighted_rate_by_state(quotes: DataFrame, setters: DataFrame, year: int) -> DataFrame:
    """Deposit-weighted mean APY by state and product in ``year``.

    Quotes are first averaged per (setter, product), so each branch counts
    once per product. Branches are summed per (setter, state) before the
    join, since a setter's rate applies to all its branches alike: a setter
    covering a third of all branches then joins as a handful of rows.
    """
    avg = (
        _numeric_apy(quotes.where(_year() == year))
        .groupBy(F.col("accountnumber").alias("acct_nbr_rt"), "prd_typ_join")
        .agg(F.avg("apy_v").alias("apy"))
    )
    br = setters.where(F.col("rssd_id").isNotNull() & F.col("branch_deposits").isNotNull()).select(
        "acct_nbr_rt", "state", F.col("branch_deposits").cast("double").alias("dep")
    )
    per_setter = br.groupBy("acct_nbr_rt", "state").agg(F.count(F.lit(1)).alias("n"), F.sum("dep").alias("dep"))
    j = per_setter.join(avg, "acct_nbr_rt")
    agg = j.groupBy("state", "prd_typ_join").agg(
        F.sum("n").alias("branches"), F.sum(F.col("dep") * F.col("apy")).alias("num"), F.sum("dep").alias("den")
    )
    return agg.select("state", "prd_typ_join", "branches", F.try_divide(F.col("num"), F.nullif(F.col("den"), F.lit(0.0))).alias("weighted_apy"))


def deposit_weighted_rate_by_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deposit-weighted APY by state and product in the latest survey year under ``sf_dir``."""
    quotes = read_table(spark, sf_dir, QUOTES, ["accountnumber", "datesurveyed", "prd_typ_join", "apy"])
    latest = quotes.agg(F.max(_year())).first()[0]
    return weighted_rate_by_state(quotes, read_table(spark, sf_dir, SETTERS), latest)


def rate_ranges(quotes: DataFrame) -> DataFrame:
    """Per survey year: APY range, out-of-range counts and NULL keys, graded error / warn / ok."""
    apy = P.to_double("apy")
    agg = quotes.groupBy(_year().alias("year")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(apy.isNull()).alias("null_apy"),
        F.min(apy).alias("min_apy"),
        F.max(apy).alias("max_apy"),
        F.count_if(apy < APY_ERROR_BELOW).alias("negative"),
        F.count_if(apy > APY_WARN_ABOVE).alias("above_25"),
        F.count_if(F.col("accountnumber").isNull() | F.col("prd_typ_join").isNull() | F.col("datesurveyed").isNull()).alias(
            "null_keys"
        ),
    )
    status = (
        F.when((F.col("negative") > 0) | (F.col("null_keys") > 0), "error").when(F.col("above_25") > 0, "warn").otherwise("ok")
    )
    return agg.withColumn("status", status)


def check_rate_ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """APY range checks per survey year under ``sf_dir``."""
    return rate_ranges(read_table(spark, sf_dir, QUOTES, ["accountnumber", "prd_typ_join", "datesurveyed", "apy"]))


def scale_parity(ours: DataFrame, theirs: DataFrame, keys: list[str], scales: tuple[float, ...] = (1.0, 100.0)) -> DataFrame:
    """Compare our values with an outside copy at several scales and choose the closer one.

    Both inputs hold ``keys`` and ``value``. For each scale: matched pairs,
    median and 95th-percentile absolute gap (exact), and share within 0.01.
    ``chosen`` marks the scale with the smallest median gap, ties going to the
    larger scale.
    """
    j = ours.select(*keys, F.col("value").alias("ours")).join(theirs.select(*keys, F.col("value").alias("theirs")), keys)
    j = j.where(F.col("ours").isNotNull() & F.col("theirs").isNotNull())
    frames = []
    for s in scales:
        gaps = j.select(F.lit(float(s)).alias("scale"), F.abs(F.col("ours") - F.col("theirs") * s).alias("gap"))
        basic = gaps.groupBy("scale").agg(F.count(F.lit(1)).alias("pairs"), F.avg((F.col("gap") <= 0.01).cast("double")).alias("within_001"))
        q = exact_quantiles(gaps, ["scale"], "gap", {"median_gap": 0.5, "p95_gap": 0.95})
        frames.append(basic.join(q, "scale"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    best = out.agg(F.min(F.struct("median_gap", (-F.col("scale")).alias("neg")))).first()[0]
    chosen_scale = None if best is None else -best["neg"]
    return out.select("scale", "pairs", "median_gap", "p95_gap", "within_001", (F.col("scale") == F.lit(chosen_scale)).alias("chosen"))
