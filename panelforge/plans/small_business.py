"""Small-business lending aggregate files: fixed-width lines cut into typed rows and checked.

Files mix record types; only the aggregate tables A1-1 (business) and A2-1
(farm) are kept. Tract detail lines carry a blank report level; county total
lines carry level 200.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge import store
from panelforge.sources.tables import read_table
from panelforge.sources.text import Field, cut_fixed_width

LINES = "small_business_lines"
# Aggregate tables kept: business loans (A1-1) and farm loans (A2-1).
AGGREGATE_TABLES = ("A1-1", "A2-1")
# Report level of a county total line.
COUNTY_TOTAL_LEVEL = 200
VALUE_FIELDS = [f"v{i}" for i in range(1, 9)]

# Aggregate record layout from 2004, 1-based inclusive positions.
AGGREGATE_LAYOUT = [
    Field("table_id", 1, 5),
    Field("activity_year", 6, 9, numeric=True),
    Field("loan_type", 10, 10),
    Field("action_taken", 11, 11),
    Field("state", 12, 13),
    Field("county", 14, 16),
    Field("msamd", 17, 21),
    Field("census_tract", 22, 28),
    Field("split_county", 29, 29),
    Field("pop_group", 30, 30),
    Field("income_group", 31, 33),
    Field("report_level", 34, 36),
    *[Field(f"v{i + 1}", 37 + 10 * i, 46 + 10 * i, numeric=True) for i in range(8)],
]

PANEL_COLUMNS = ["table_id", "activity_year", "county_fips", "tract_fips", "msamd", "income_group", "report_level", *VALUE_FIELDS]


def aggregate_records(lines: DataFrame) -> DataFrame:
    """Typed aggregate rows from raw lines of the kept tables, with county and tract FIPS."""
    kept = lines.where(F.trim(F.substring("line", 1, 5)).isin(*AGGREGATE_TABLES))
    cut = cut_fixed_width(kept, "line", AGGREGATE_LAYOUT)
    county = F.when((F.col("state") != "") & (F.col("county") != ""), F.concat("state", "county"))
    tract = F.when(F.col("census_tract") != "", F.concat(county, F.lpad(F.regexp_replace("census_tract", r"\.", ""), 6, "0")))
    return cut.select(
        "table_id",
        F.col("activity_year").cast("int").alias("activity_year"),
        county.alias("county_fips"),
        tract.alias("tract_fips"),
        "msamd",
        "income_group",
        "report_level",
        *VALUE_FIELDS,
    )


def build_small_business_panel_from(spark: SparkSession, lines: DataFrame, out_root: str) -> DataFrame:
    """Publish aggregate rows, one partition per activity year."""
    panel = store.publish(aggregate_records(lines), f"{out_root}/small_business_panel", ["activity_year"])
    return panel.select(*PANEL_COLUMNS)


def build_small_business_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and return the small-business aggregate panel from raw lines under ``sf_dir``."""
    return build_small_business_panel_from(spark, read_table(spark, sf_dir, LINES), store.output_root(spark, sf_dir))


def size_bands(records: DataFrame) -> DataFrame:
    """Business-loan detail lines summed over the three size bands per county and year."""
    detail = records.where((F.col("table_id") == "A1-1") & (F.col("report_level") == ""))
    return detail.groupBy("activity_year", "county_fips").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("v1") + F.col("v3") + F.col("v5")).alias("loans"),
        F.sum(F.col("v2") + F.col("v4") + F.col("v6")).alias("amount_k"),
    )


def size_band_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Size-band totals per county and year under ``sf_dir``."""
    return size_bands(aggregate_records(read_table(spark, sf_dir, LINES, ["line"])))


def area_totals(lines: DataFrame) -> DataFrame:
    """Loans per table and year for the nation, each state and each census tract.

    Nation and states sum the county total lines, tracts the detail lines. A line without a
    state or county counts for the nation only. Each line names the areas it counts for, so one
    aggregation covers all three levels.
    """
    kept = lines.where(F.trim(F.substring("line", 1, 5)).isin(*AGGREGATE_TABLES))
    records = cut_fixed_width(kept, "line", AGGREGATE_LAYOUT)
    placed = (F.col("state") != "") & (F.col("county") != "")
    is_total = F.col("report_level").try_cast("int") == COUNTY_TOTAL_LEVEL
    is_detail = (F.col("report_level") == "") & (F.col("census_tract") != "")
    tract = F.concat("state", "county", F.lpad(F.replace("census_tract", F.lit("."), F.lit("")), 6, "0"))

    def area(counts: F.Column, level: str, name: F.Column) -> F.Column:
        return F.when(counts, F.struct(F.lit(level).alias("level"), name.alias("area")))

    areas = F.array(
        area(is_total, "nation", F.lit("US")),
        area(is_total & placed, "state", F.col("state")),
        area(is_detail & placed, "tract", tract),
    )
    return (
        records.withColumn("_area", F.explode(F.array_compact(areas)))
        .groupBy("table_id", F.col("activity_year").cast("int").alias("activity_year"), "_area.level", "_area.area")
        .agg(
            F.sum(F.col("v1") + F.col("v3") + F.col("v5")).alias("loans"),
            F.sum(F.col("v2") + F.col("v4") + F.col("v6")).alias("amount_k"),
            F.sum("v7").alias("small_firm_loans"),
            F.sum("v8").alias("small_firm_amount_k"),
        )
    )


def small_business_area_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Loan totals of the nation, states and census tracts under ``sf_dir``."""
    return area_totals(read_table(spark, sf_dir, LINES, ["line"]))


def _long(records: DataFrame) -> DataFrame:
    return records.unpivot(["table_id", "activity_year", "county_fips", "report_level"], VALUE_FIELDS, "field", "value")


def detail_sums(records: DataFrame) -> DataFrame:
    """Tract detail lines summed beside the county total line, per table, year, county and field."""
    long = _long(records)
    level = F.trim("report_level").try_cast("int")
    keys = ["table_id", "activity_year", "county_fips", "field"]
    detail = long.where(F.col("report_level") == "").groupBy(*keys).agg(F.sum("value").alias("detail_sum"))
    total = long.where(level == COUNTY_TOTAL_LEVEL).groupBy(*keys).agg(F.sum("value").alias("total"))
    total = total.select(*[F.col(k).alias("t_" + k) for k in keys], "total")
    j = detail.join(total, [detail[k].eqNullSafe(total["t_" + k]) for k in keys], "full")
    return j.select(
        *[F.coalesce(F.col(k), F.col("t_" + k)).alias(k) for k in keys],
        "detail_sum",
        "total",
        F.when(F.col("detail_sum") == F.col("total"), "ok").otherwise("fail").alias("status"),
    )


def check_detail_sums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detail-versus-total check of every county under ``sf_dir``."""
    return detail_sums(aggregate_records(read_table(spark, sf_dir, LINES, ["line"])))


# What each value field of an aggregate line is called in the published control totals.
CONTROL_FIELDS = {
    "v1": "num_loans_lt_100k",
    "v2": "amt_loans_lt_100k",
    "v3": "num_loans_100k_250k",
    "v4": "amt_loans_100k_250k",
    "v5": "num_loans_250k_1m",
    "v6": "amt_loans_250k_1m",
    "v7": "num_loans_rev_lt_1m",
    "v8": "amt_loans_rev_lt_1m",
}


def control_totals(records: DataFrame, published: DataFrame) -> DataFrame:
    """Zero-filled sums of the county total lines per table, year and field against published totals.

    ``published`` holds (table_id, activity_year, field, published); a figure published in
    instalments is their sum. ``total_num`` and ``total_amt`` add up the three size bands.
    """
    keys = ["table_id", "activity_year", "field"]
    values = {name: F.coalesce(v, F.lit(0)) for v, name in CONTROL_FIELDS.items()}
    values["total_num"] = values["num_loans_lt_100k"] + values["num_loans_100k_250k"] + values["num_loans_250k_1m"]
    values["total_amt"] = values["amt_loans_lt_100k"] + values["amt_loans_100k_250k"] + values["amt_loans_250k_1m"]
    totals = records.where(F.col("report_level").try_cast("int") == COUNTY_TOTAL_LEVEL)
    sums = totals.groupBy("table_id", "activity_year").agg(*[F.sum(v).alias(name) for name, v in values.items()])
    ours = sums.unpivot(["table_id", "activity_year"], list(values), "field", "ours")
    j = ours.join(published.groupBy(*keys).agg(F.sum("published").alias("published")), keys, "full")
    return j.select(
        *keys,
        "ours",
        "published",
        (F.col("ours") - F.col("published")).alias("difference"),
        F.when(F.col("ours") == F.col("published"), "ok").otherwise("fail").alias("status"),
    )


def check_control_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Control-total check of the aggregate tables under ``sf_dir``."""
    records = aggregate_records(read_table(spark, sf_dir, LINES, ["line"]))
    return control_totals(records, read_table(spark, sf_dir, "small_business_controls"))
