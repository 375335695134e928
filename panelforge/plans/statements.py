"""The full statement panel: every named bank and holding-company concept with quarterly flows.

Banks file their report as separate schedules. All schedules are brought
together in one aggregation on bank and quarter, which also keeps each
schedule's latest filing, so the rows cross the network once however many
schedules there are. Items a table does not carry give NULL concepts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.functions import parse as P
from panelforge.operators.flows import ytd_to_quarterly
from panelforge.plans import concepts as K
from panelforge.plans.call_reports import latest_filings
from panelforge.plans.concepts import Concept, first, item, zsum
from panelforge.plans.holding import consolidated_filings
from panelforge.sources.tables import read_table

KEYS = ["idrssd", "report_date"]


def value(name: str, description: str, code: str, schedule: str = "") -> Concept:
    """A concept that is one item. Names starting with ``ytd`` are year-to-date and get a quarterly flow."""
    return Concept(name, description, (code,), code, item(code), flow=name.startswith("ytd"), schedule=schedule)


def total(name: str, description: str, codes: str, schedule: str = "") -> Concept:
    """A concept that sums the given items, a missing one counting as 0."""
    parts = tuple(codes.split())
    text = f"Z({', '.join(parts)})"
    return Concept(
        name, description, parts, text, zsum(*map(item, parts)), flow=name.startswith("ytd"), schedule=schedule
    )


def value_or_total(name: str, description: str, code: str, codes: str, schedule: str = "") -> Concept:
    """A concept that is one item, or where it is missing the zero-filled sum of its parts."""
    parts = tuple(codes.split())
    text = f"{code}, else Z({', '.join(parts)})"
    return Concept(
        name, description, (code, *parts), text, first(item(code), zsum(*map(item, parts))), schedule=schedule
    )


# Bank items. A code of four characters is read under RCFD, then RCON; one of eight is that column alone.
BANK_CONCEPTS = [
    *K.BANK_BALANCE_SHEET,
    value("llres", "Allowance for loan and lease losses", "3123", "RC"),
    value("domestic_dep", "Deposits in domestic offices", "RCON2200", "RC"),
    value("foreign_dep", "Deposits in foreign offices", "RCFN2200", "RC"),
    value("ffs", "Federal funds sold", "RCONB987", "RC"),
    value("reverse_repo", "Securities purchased under agreements to resell", "B989", "RC"),
    value("ffp", "Federal funds purchased", "RCONB993", "RC"),
    value("repo", "Securities sold under agreements to repurchase", "B995", "RC"),
    value("trading_assets", "Trading assets", "3545", "RC"),
    value("trading_liab", "Trading liabilities", "3548", "RC"),
    value("premises", "Premises and fixed assets", "2145", "RC"),
    value("oreo", "Other real estate owned", "2150", "RC"),
    value("intangibles", "Intangible assets", "2143", "RC"),
    value("other_assets", "Other assets", "2160", "RC"),
    value("borrowings", "Other borrowed money", "3190", "RC"),
    value("sub_debt", "Subordinated notes and debentures", "3200", "RC"),
    value("other_liab", "Other liabilities", "2930", "RC"),
    value("total_liab", "Total liabilities", "2948", "RC"),
    value("retained_earnings", "Retained earnings", "3632", "RC"),
    value("aoci", "Accumulated other comprehensive income", "B530", "RC"),
    value("dom_deposit_ib", "Interest-bearing deposits in domestic offices", "RCON6636", "RC"),
    value("dom_deposit_nib", "Noninterest-bearing deposits in domestic offices", "RCON6631", "RC"),
    value("htmsec_ac", "Held-to-maturity securities at amortized cost", "1754", "RCB"),
    value("afssec_fv", "Available-for-sale securities at fair value", "1773", "RCB"),
    total("ln_tot_gross", "Loans and leases gross of unearned income", "2122 2123", "RCCI"),
    value("ln_cc", "Credit card loans", "B538", "RCCI"),
    value("ln_agr", "Loans to finance agricultural production", "1590", "RCCI"),
    total("ln_re", "Loans secured by real estate", "F158 F159 1420 1797 5367 5368 1460 F160 F161", "RCCI"),
    value_or_total("ln_ci", "Commercial and industrial loans", "RCON1766", "RCFD1763 RCFD1764", "RCCI"),
    total("ln_cons", "Loans to individuals", "B538 B539 K137 K207", "RCCI"),
    value("ln_lease", "Lease financing receivables", "RCON2165", "RCCI"),
    value("mmda", "Money market deposit accounts", "RCON6810", "RCE"),
    value("saving_dep", "Other savings deposits", "RCON0352", "RCE"),
    value("td_small", "Time deposits under 100,000 dollars", "RCON6648", "RCE"),
    value("td_mid", "Time deposits of 100,000 to 250,000 dollars", "RCONJ473", "RCE"),
    value("td_large", "Time deposits over 250,000 dollars", "RCONJ474", "RCE"),
    value("brokered_dep", "Brokered deposits", "RCON2365", "RCE"),
    value("demand_deposits", "Demand deposits", "RCON2210", "RCE"),
    value("transaction_dep", "Transaction accounts", "RCON2215", "RCE"),
    value("nontransaction_dep", "Nontransaction accounts", "RCON2385", "RCE"),
    value("goodwill", "Goodwill", "3163", "RCM"),
    value("msa", "Mortgage servicing assets", "3164", "RCM"),
    total("npl_tot", "Loans 90 days past due or in nonaccrual status", "1403 1407", "RCN"),
    value("ppd_30_89", "Loans 30 to 89 days past due", "1406", "RCN"),
    total("qtr_avg_loans", "Quarterly average loans", "RCON3360 RCFN3360", "RCK"),
    value("qtr_avg_int_bearing_bal", "Quarterly average interest-bearing balances", "3381", "RCK"),
    value("qtr_avg_ffs_reverse_repo", "Quarterly average federal funds sold and reverse repos", "3365", "RCK"),
    value("qtr_avg_ust_sec", "Quarterly average Treasury and agency securities", "B558", "RCK"),
    value("qtr_avg_mbs", "Quarterly average mortgage-backed securities", "B559", "RCK"),
    value("qtr_avg_oth_sec", "Quarterly average other securities", "B560", "RCK"),
    value_or_total("qtr_avg_ln_re", "Quarterly average real estate loans", "RCON3385", "RCON3465 RCON3466", "RCK"),
    value("qtr_avg_ln_ci", "Quarterly average commercial and industrial loans", "RCON3387", "RCK"),
    value("qtr_avg_lease", "Quarterly average leases", "3484", "RCK"),
    value("qtr_avg_trans_dep", "Quarterly average interest-bearing transaction accounts", "RCON3485", "RCK"),
    value("qtr_avg_savings_dep", "Quarterly average savings deposits", "RCONB563", "RCK"),
    value("qtr_avg_time_dep_le250k", "Quarterly average time deposits up to 250,000 dollars", "RCONHK16", "RCK"),
    value("qtr_avg_time_dep_gt250k", "Quarterly average time deposits over 250,000 dollars", "RCONHK17", "RCK"),
    value("qtr_avg_ffpurch_repo", "Quarterly average federal funds purchased and repos", "3353", "RCK"),
    value("qtr_avg_othbor", "Quarterly average other borrowed money", "3355", "RCK"),
    *K.BANK_INCOME,
    value("ytdnonint_inc", "Noninterest income", "RIAD4079", "RI"),
    value("ytdnonint_exp", "Noninterest expense", "RIAD4093", "RI"),
    value("ytdtradrev_inc", "Trading revenue", "RIADA220", "RI"),
    value("ytdinc_before_disc_op", "Income before discontinued operations", "RIAD4300", "RI"),
    value("ytdinc_taxes", "Income taxes", "RIAD4302", "RI"),
    value("ytdsalaries", "Salaries and employee benefits", "RIAD4135", "RI"),
    value("ytdprem_exp", "Expenses of premises and fixed assets", "RIAD4217", "RI"),
    value("ytdoth_nonint_exp", "Other noninterest expense", "RIAD4092", "RI"),
    value("ytdsvc_charges", "Service charges on deposit accounts", "RIAD4080", "RI"),
    value("ytdgain_afs", "Realized gains on available-for-sale securities", "RIAD3196", "RI"),
    value("ytdgain_htm", "Realized gains on held-to-maturity securities", "RIAD3521", "RI"),
    value("ytdint_inc_ln", "Interest and fees on loans", "RIAD4010", "RI"),
    total("ytdint_inc_ln_re", "Interest and fees on real estate loans", "RIAD4435 RIAD4436", "RI"),
    value("ytdint_inc_ln_ci", "Interest and fees on commercial and industrial loans", "RIAD4012", "RI"),
    value("ytdint_inc_ln_cc", "Interest and fees on credit cards", "RIADB485", "RI"),
    value("ytdint_inc_ln_othcons", "Interest and fees on other consumer loans", "RIADB486", "RI"),
    value("ytdint_inc_sec_ust", "Interest on Treasury and agency securities", "RIADB488", "RI"),
    value("ytdint_inc_sec_mbs", "Interest on mortgage-backed securities", "RIADB489", "RI"),
    value("ytdint_inc_sec_oth", "Interest on other securities", "RIAD4060", "RI"),
    value("ytdint_inc_ffrepo", "Interest on federal funds sold and reverse repos", "RIAD4020", "RI"),
    value("ytdint_inc_lease", "Income from leases", "RIAD4065", "RI"),
    value("ytdint_inc_ibb", "Interest on balances due from banks", "RIAD4115", "RI"),
    value("ytdint_exp_trans_dep", "Interest on transaction accounts", "RIAD4508", "RI"),
    value("ytdint_exp_savings_dep", "Interest on savings deposits", "RIAD0093", "RI"),
    value("ytdint_exp_time_le250k", "Interest on time deposits up to 250,000 dollars", "RIADHK03", "RI"),
    value("ytdint_exp_time_gt250k", "Interest on time deposits over 250,000 dollars", "RIADHK04", "RI"),
    value("ytdint_exp_ffrepo", "Interest on federal funds purchased and repos", "RIAD4180", "RI"),
    value("ytdfiduc_inc", "Income from fiduciary activities", "RIAD4070", "RI"),
    value("ytdcommdividend", "Dividends on common stock", "RIAD4460", "RIA"),
    value("ytdprefdividend", "Dividends on preferred stock", "RIAD4470", "RIA"),
    value("ytdchargeoffs", "Loans charged off", "RIAD4635", "RIBI"),
    value("ytdrecoveries", "Recoveries on loans charged off", "RIAD4605", "RIBI"),
]

# Holding-company items. A code of four characters is read under BHCK.
HOLDING_CONCEPTS = [
    *K.HOLDING_BALANCE_SHEET,
    total("domestic_dep", "Deposits in domestic offices", "BHDM6631 BHDM6636"),
    total("foreign_dep", "Deposits in foreign offices", "BHFN6631 BHFN6636"),
    value("ln_re", "Loans secured by real estate", "1410"),
    total("ln_ci", "Commercial and industrial loans", "1763 1764"),
    value("ln_cc", "Credit card loans", "B538"),
    value("htmsec_ac", "Held-to-maturity securities at amortized cost", "1754"),
    value("afssec_fv", "Available-for-sale securities at fair value", "1773"),
    total("securities", "Held-to-maturity plus available-for-sale securities", "1754 1773"),
    value("trading_assets", "Trading assets", "3545"),
    value("premises", "Premises and fixed assets", "2145"),
    value("intangibles", "Intangible assets", "2143"),
    value("goodwill", "Goodwill", "3163"),
    value("other_assets", "Other assets", "2160"),
    value("borrowings", "Other borrowed money", "3190"),
    value("sub_debt", "Subordinated notes and debentures", "4062"),
    value("total_liab", "Total liabilities", "2948"),
    value("retained_earnings", "Retained earnings", "3247"),
    value("aoci", "Accumulated other comprehensive income", "B530"),
    value("ffs", "Federal funds sold", "B987"),
    value("reverse_repo", "Securities purchased under agreements to resell", "B989"),
    value("ffp", "Federal funds purchased", "B993"),
    value("repo", "Securities sold under agreements to repurchase", "B995"),
    value("qtr_avg_assets", "Quarterly average total assets", "3368"),
    value("llres", "Allowance for loan and lease losses", "3123"),
    *K.HOLDING_INCOME,
    value("ytdint_inc_net", "Net interest income", "4074"),
    value("ytdnonint_inc", "Noninterest income", "4079"),
    value("ytdnonint_exp", "Noninterest expense", "4093"),
    value("ytdsalaries", "Salaries and employee benefits", "4135"),
    value("ytdinc_taxes", "Income taxes", "4302"),
    value("ytdcommdividend", "Dividends on common stock", "4460"),
    value("ytdprefdividend", "Dividends on preferred stock", "4470"),
    value("ytdtradrev_inc", "Trading revenue", "A220"),
]


def join_schedules(schedules: list[DataFrame]) -> DataFrame:
    """One row per bank and quarter with the columns of every schedule, each from its latest filing.

    Schedules share only ``idrssd``, ``report_date`` and ``loaded_at``. A bank that left
    a schedule out keeps NULLs there.
    """
    packed, columns = [], []
    for n, schedule in enumerate(schedules):
        own = [c for c in schedule.columns if c not in (*KEYS, "loaded_at")]
        packed.append(schedule.select(*KEYS, F.struct("loaded_at", *own).alias(f"s{n}")))
        columns += [F.col(f"s{n}.{c}") for c in own]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), packed)
    latest = rows.groupBy(*KEYS).agg(*[F.max(f"s{n}").alias(f"s{n}") for n in range(len(schedules))])
    return latest.select(*KEYS, *columns)


def _with_flows(valued: DataFrame, entity: str, concepts: list[Concept]) -> DataFrame:
    flows = {c.name: K.flow_name(c.name) for c in concepts if c.flow}
    return ytd_to_quarterly(valued, [entity], "_year", "date", flows).drop(entity, "_year")


def bank_statements(latest: DataFrame) -> DataFrame:
    """Every bank concept and flow from one row of items per bank and quarter."""
    identity = {"nm_lgl": "fi_name", "city": "fi_city", "state_abbr_nm": "fi_state", "zip_cd": "fi_zip"}
    keep = [
        "idrssd",
        F.substring(F.trim("report_date"), 1, 4).alias("_year"),
        P.to_long("idrssd").alias("id_rssd"),
        P.parse_yyyymmdd("report_date").alias("date"),
        F.trim("filing_type").alias("form_type"),
        *[F.trim(raw).alias(name) for name, raw in identity.items()],
    ]
    return _with_flows(K.evaluate(latest, BANK_CONCEPTS, K.BANK_PREFIXES, keep), "idrssd", BANK_CONCEPTS)


def holding_statements(filings: DataFrame) -> DataFrame:
    """Every holding-company concept and flow from consolidated filings."""
    keep = [
        "rssd9001",
        F.substring(F.trim("rssd9999"), 1, 4).alias("_year"),
        P.to_long("rssd9001").alias("id_rssd"),
        P.parse_yyyymmdd("rssd9999").alias("date"),
    ]
    return _with_flows(K.evaluate(filings, HOLDING_CONCEPTS, K.HOLDING_PREFIXES, keep), "rssd9001", HOLDING_CONCEPTS)


def full_statement_panel(schedules: list[DataFrame], holding_filings: DataFrame) -> DataFrame:
    """Banks and holding companies in one panel; ``panel`` tells them apart.

    Concepts that only one of the two has are NULL for the other.
    """
    banks = bank_statements(join_schedules(schedules)).select(F.lit("call_reports").alias("panel"), "*")
    companies = holding_statements(consolidated_filings(holding_filings)).select(F.lit("holding").alias("panel"), "*")
    return banks.unionByName(companies, allowMissingColumns=True)


def variable_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dictionary of all bank and holding-company concepts with the first period each has a value.

    Concepts whose items the tables do not carry have no first period. Each panel is read once.
    """
    filings = read_table(spark, sf_dir, "holding_filings")
    panels = {
        "call_reports": (BANK_CONCEPTS, bank_statements(latest_filings(read_table(spark, sf_dir, "call_schedules")))),
        "holding": (HOLDING_CONCEPTS, holding_statements(consolidated_filings(filings))),
    }
    rows, firsts = [], []
    for panel, (concepts, values) in panels.items():
        described = K.catalog_rows(panel, concepts)
        rows += described
        names = [row[0] for row in described]
        seen = values.agg(*[F.min(F.when(F.col(c).isNotNull(), F.col("date"))).alias(c) for c in names])
        firsts.append(seen.unpivot([], names, "name", "first_period").withColumn("panel", F.lit(panel)))
    catalog = spark.createDataFrame(rows, K.CATALOG_SCHEMA)
    return catalog.join(firsts[0].unionByName(firsts[1]), ["panel", "name"], "left").select(
        "name", "panel", "description", "unit", "schedule", "codes", "formula", "first_period"
    )
