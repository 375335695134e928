"""Named financial concepts evaluated over raw regulatory item columns.

A concept is a small declarative spec: a name, a unit, the item codes it
reads and a formula over them. Formulas are composed from four building
blocks and evaluate to native Spark expressions:

* ``item(code)``: the first value that parses as a number among the item
  under each scope prefix in order (e.g. consolidated ``RCFD`` then domestic
  ``RCON``); an 8-character code reads that one column only;
* ``add(...)``: NULL-propagating sum;
* ``zsum(...)``: sum with NULL as 0;
* ``first(...)``: the first non-NULL formula.

A code whose column is absent from the table evaluates to a typed NULL, and
column matching ignores case, so one concept list serves every period.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.functions import parse as P


class Resolver:
    """Looks up item codes in a table's columns, case-insensitively."""

    def __init__(self, columns: list[str], prefixes: tuple[str, ...]):
        self.by_lower = {c.lower(): c for c in columns}
        self.prefixes = prefixes

    def code(self, code: str) -> Column:
        """One full 8-character item column as DOUBLE (NULL if absent or not a number)."""
        name = self.by_lower.get(code.lower())
        return P.to_double(F.col(f"`{name}`")) if name else F.lit(None).cast("double")

    def item(self, item: str) -> Column:
        """A 4-character item under the scope prefixes in order; first number wins."""
        if len(item) == 8:
            return self.code(item)
        return F.coalesce(*[self.code(p + item) for p in self.prefixes])


Formula = Callable[[Resolver], Column]


def item(code: str) -> Formula:
    return lambda r: r.item(code)


def add(*parts: Formula) -> Formula:
    def build(r: Resolver) -> Column:
        total = parts[0](r)
        for p in parts[1:]:
            total = total + p(r)
        return total

    return build


def zsum(*parts: Formula) -> Formula:
    def build(r: Resolver) -> Column:
        total = F.lit(0.0)
        for p in parts:
            total = total + F.coalesce(p(r), F.lit(0.0))
        return total

    return build


def zero_if_null(part: Formula) -> Formula:
    return lambda r: F.coalesce(part(r), F.lit(0.0))


def first(*parts: Formula) -> Formula:
    return lambda r: F.coalesce(*[p(r) for p in parts])


@dataclass(frozen=True)
class Concept:
    """A named formula with its documentation."""

    name: str
    description: str
    codes: tuple[str, ...]
    formula_text: str
    build: Formula
    unit: str = "thousands USD"
    flow: bool = False
    schedule: str = ""
    dtype: str = "double"
    extra: dict = field(default_factory=dict)

    def column(self, r: Resolver) -> Column:
        return self.build(r).cast(self.dtype).alias(self.name)


def flow_name(concept: str) -> str:
    """Quarterly flow name of a year-to-date concept: ``ytdnetinc`` gives ``q_netinc``."""
    return "q_" + concept[3:] if concept.startswith("ytd") else "q_" + concept


CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("panel", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("schedule", T.StringType()),
        T.StructField("codes", T.ArrayType(T.StringType())),
        T.StructField("formula", T.StringType()),
    ]
)


def catalog_rows(panel: str, concepts: list[Concept]) -> list[tuple]:
    """Dictionary rows for ``concepts``, plus one row per derived quarterly flow."""
    rows = []
    for c in concepts:
        rows.append((c.name, panel, c.description, c.unit, c.schedule, list(c.codes), c.formula_text))
        if c.flow:
            rows.append(
                (
                    flow_name(c.name),
                    panel,
                    f"Quarterly flow of {c.description.lower()}",
                    c.unit,
                    c.schedule,
                    list(c.codes),
                    f"{c.name} - previous quarter's {c.name} in the same year (0 in Q1)",
                )
            )
    return rows


def evaluate(df: DataFrame, concepts: list[Concept], prefixes: tuple[str, ...], keep: list[Column]) -> DataFrame:
    """Project ``keep`` plus every concept of ``concepts`` in one ``select``."""
    r = Resolver(df.columns, prefixes)
    return df.select(*keep, *[c.column(r) for c in concepts])


# ---------------------------------------------------------------------------
# Bank (call report) concepts. Bare items read RCFD then RCON; income reads RIAD.
# ---------------------------------------------------------------------------

BANK_PREFIXES = ("rcfd", "rcon")

BANK_BALANCE_SHEET = [
    Concept("assets", "Total assets", ("2170",), "2170", item("2170"), schedule="RC"),
    Concept("equity", "Total equity capital", ("3210",), "3210", item("3210"), schedule="RC"),
    Concept("ln_tot", "Loans and leases net of unearned income", ("2122",), "2122", item("2122"), schedule="RCCI"),
    Concept(
        "cash",
        "Cash and balances due",
        ("0081", "0071"),
        "0081 + 0071",
        add(item("0081"), item("0071")),
        schedule="RC",
    ),
    Concept(
        "securities",
        "Held-to-maturity plus available-for-sale securities",
        ("1754", "1773"),
        "Z(1754, 1773)",
        zsum(item("1754"), item("1773")),
        schedule="RCB",
    ),
    Concept(
        "deposits",
        "Total deposits, domestic plus foreign offices",
        ("RCON2200", "RCFN2200"),
        "RCON2200 + Z(RCFN2200)",
        add(item("rcon2200"), zero_if_null(item("rcfn2200"))),
        schedule="RC",
    ),
    Concept("qtr_avg_assets", "Quarterly average total assets", ("3368",), "3368", item("3368"), schedule="RCK"),
]

BANK_INCOME = [
    Concept("ytdint_inc", "Total interest income", ("RIAD4107",), "RIAD4107", item("riad4107"), flow=True, schedule="RI"),
    Concept("ytdint_exp", "Total interest expense", ("RIAD4073",), "RIAD4073", item("riad4073"), flow=True, schedule="RI"),
    Concept(
        "ytdint_inc_net", "Net interest income", ("RIAD4074",), "RIAD4074", item("riad4074"), flow=True, schedule="RI"
    ),
    Concept("ytdnetinc", "Net income", ("RIAD4340",), "RIAD4340", item("riad4340"), flow=True, schedule="RI"),
    Concept(
        "ytdllprov", "Provision for loan and lease losses", ("RIAD4230",), "RIAD4230", item("riad4230"), flow=True,
        schedule="RIBII",
    ),
    Concept(
        "num_employees",
        "Number of full-time equivalent employees",
        ("RIAD4150",),
        "RIAD4150 as integer",
        item("riad4150"),
        unit="count",
        schedule="RI",
        dtype="int",
    ),
]

# ---------------------------------------------------------------------------
# Holding-company (Y-9C) concepts. Bare items read BHCK.
# ---------------------------------------------------------------------------

HOLDING_PREFIXES = ("bhck",)

HOLDING_BALANCE_SHEET = [
    Concept("assets", "Total assets", ("BHCK2170",), "2170", item("2170")),
    Concept(
        "equity",
        "Total equity capital",
        ("BHCKG105", "BHCK3210"),
        "G105 else 3210",
        first(item("g105"), item("3210")),
    ),
    Concept("ln_tot", "Loans and leases net of unearned income", ("BHCK2122",), "2122", item("2122")),
    Concept(
        "ln_tot_gross",
        "Loans and leases gross of unearned income",
        ("BHCK2122", "BHCK2123"),
        "Z(2122, 2123)",
        zsum(item("2122"), item("2123")),
    ),
    Concept(
        "deposits",
        "Total deposits, domestic plus foreign offices",
        ("BHDM6631", "BHDM6636", "BHFN6631", "BHFN6636"),
        "Z(BHDM6631, BHDM6636, BHFN6631, BHFN6636)",
        zsum(item("bhdm6631"), item("bhdm6636"), item("bhfn6631"), item("bhfn6636")),
    ),
]

HOLDING_INCOME = [
    Concept("ytdint_inc", "Total interest income", ("BHCK4107",), "4107", item("4107"), flow=True),
    Concept("ytdint_exp", "Total interest expense", ("BHCK4073",), "4073", item("4073"), flow=True),
    Concept(
        "ytdnetinc",
        "Net income",
        ("BHCK4340", "BHBC4340"),
        "4340, else BHBC4340",
        first(item("4340"), item("bhbc4340")),
        flow=True,
    ),
    Concept("ytdllprov", "Provision for loan and lease losses", ("BHCK4230",), "4230", item("4230"), flow=True),
]


def by_era(year: str, cutover: int, before: Formula, since: Formula) -> Formula:
    """A formula that changes with the period: ``before`` until ``cutover - 1``, ``since`` from ``cutover``."""
    return lambda r: F.when(F.col(year) >= cutover, since(r)).otherwise(before(r))
