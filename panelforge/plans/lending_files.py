"""Small-business lending files of every layout since 1996: area totals, lenders' disclosures and lender sheets.

Files are fixed-width text whose fields were widened twice. Every line is cut by the layout that its kind and
length show, in one pass over all files; lines of no known length are kept apart.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge import store
from panelforge.functions import parse as P
from panelforge.sources.tables import read_table

BANDS = ["under_100k", "100k_to_250k", "250k_to_1m", "small_revenue"]
NUMBERS = {"agency_code", "activity_year", "rssdid", "assets"}


def _amounts(bands: list[str], number: int, amount: int) -> list[tuple[str, int]]:
    """Loans and dollars of every band in turn."""
    return [(f"{name}_{band}", width) for band in bands for name, width in (("loans", number), ("amount_k", amount))]


def _area(table: int, metro: int, number: int, amount: int) -> list[tuple[str, int]]:
    fields = [("table_id", table), ("activity_year", 4), ("loan_type", 1), ("action_taken", 1), ("state", 2), ("county", 3)]
    fields += [("msamd", metro), ("census_tract", 7), ("split_county", 1), ("pop_group", 1), ("income_group", 3)]
    return [*fields, ("report_level", 3), *_amounts(BANDS, number, amount)]


def _disclosure(table: int, metro: int, number: int, amount: int) -> list[tuple[str, int]]:
    fields = [("table_id", table), ("respondent_id", 10), ("agency_code", 1), ("activity_year", 4), ("loan_type", 1)]
    fields += [("action_taken", 1), ("state", 2), ("county", 3), ("msamd", metro), ("assessment_area", 4)]
    fields += [("partial_county", 1), ("split_county", 1), ("pop_group", 1), ("income_group", 3), ("report_level", 3)]
    return [*fields, *_amounts([*BANDS, "affiliates"], number, amount)]


_SHEET = [("respondent_id", 10), ("agency_code", 1), ("activity_year", 4), ("respondent_name", 30), ("address", 40)]
_SHEET += [("city", 25), ("state", 2), ("zip", 10), ("tax_id", 10)]

# Field widths of each kind of file: 1996, 1997 to 2003, and since 2004.
LAYOUTS = {
    "area_totals": [_area(4, 4, 6, 8), _area(5, 4, 6, 8), _area(5, 5, 10, 10)],
    "disclosures": [_disclosure(4, 4, 6, 8), _disclosure(5, 4, 6, 8), _disclosure(5, 5, 10, 10)],
    "lenders": [_SHEET, [*_SHEET, ("rssdid", 10), ("assets", 10)]],
}


def kind_of_line(file_name: Column, line: Column) -> Column:
    """Which panel a line belongs to: lender sheets are told by their file, the others by their table's letter."""
    return (
        F.when(F.lower(file_name).contains("trans"), "lenders")
        .when(line.rlike(r"^A[12]-[0-9]"), "area_totals")
        .when(line.rlike(r"^D[12]-[0-9]"), "disclosures")
    )


def cut_lines(lines: DataFrame, kind: str) -> DataFrame:
    """Typed rows of one kind of ``lines`` (``file_name, line``); lines of another length than its layouts' are left out.

    Blank text is NULL, and numbers that do not parse are NULL.
    """
    layouts = {sum(width for _, width in layout): layout for layout in LAYOUTS[kind]}
    places: dict[str, list[tuple[int, int, int]]] = {}
    for length, layout in layouts.items():
        at = 1
        for name, width in layout:
            places.setdefault(name, []).append((length, at, width))
            at += width
    size = F.length("line")

    def value(name: str) -> Column:
        cut = reduce(
            lambda rest, place: F.when(size == place[0], F.substring("line", place[1], place[2])).otherwise(rest),
            places[name],
            F.lit(None).cast("string"),
        )
        number = name in NUMBERS or name.startswith(("loans_", "amount_k_"))
        return (P.to_long(F.trim(cut)) if number else F.nullif(F.trim(cut), F.lit(""))).alias(name)

    own = lines.where((kind_of_line(F.col("file_name"), F.col("line")) == kind) & size.isin(*layouts))
    # Levels lost a leading zero in 1996.
    level = F.lpad("report_level", 3, "0").alias("report_level")
    rows = own.select("file_name", *[value(name) for name in places])
    return rows.select(*[level if c == "report_level" else F.col(c) for c in rows.columns])


def load_lending_files(spark: SparkSession, lines: DataFrame, out_root: str) -> DataFrame:
    """Publish the three panels per activity year and return them as one table with their ``panel``.

    Panels are ``lending_area_totals``, ``lending_disclosures`` and ``lending_lenders`` under ``out_root``. Lines that
    fit no layout are in ``lending_rejects``, with the file's name.
    """
    panels = []
    lengths = F.lit(False)
    for kind, layouts in LAYOUTS.items():
        panel = store.publish(cut_lines(lines, kind), f"{out_root}/lending_{kind}", ["activity_year"])
        panels.append(panel.select(F.lit(kind).alias("panel"), "*"))
        sizes = [sum(width for _, width in layout) for layout in layouts]
        lengths = lengths | ((kind_of_line(F.col("file_name"), F.col("line")) == kind) & F.length("line").isin(*sizes))
    rejects = lines.where(~F.coalesce(lengths, F.lit(False))).select("file_name", "line")
    store.replace_table(rejects, f"{out_root}/lending_rejects")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), panels)


def build_small_business_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All small-business lending files under ``sf_dir`` as typed panels."""
    names = ["file_name", "line"]
    lines = read_table(spark, sf_dir, "small_business_lines", names).unionByName(read_table(spark, sf_dir, "lender_lines", names))
    return load_lending_files(spark, lines, store.output_root(spark, sf_dir))
