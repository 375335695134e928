"""Domain code rules for mortgage, bank and branch records.

Each function maps raw text columns to a harmonized column with native Spark
expressions only; the rules are spelled out as plain literals below.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelforge.functions.parse import _col, null_tokens, pad_left, to_double, to_int

# Loan-purpose labels used by the 2007-2016 files, mapped to their numeric codes.
PURPOSE_LABELS = {"home purchase": "1", "home improvement": "2", "refinancing": "3"}
# From 2018 refinancing is split into 31 (refinancing) and 32 (cash-out); both fold into 3.
PURPOSE_SPLIT_CODES = ("31", "32")
# From 2018 purchaser 7 (affiliate) is split into 71 and 72; both fold into 7.
PURCHASER_SPLIT_CODES = ("71", "72")
# First year of the post-2018 layout: amounts in dollars, 5-character county, LEI lender id.
MODERN_LAYOUT_YEAR = 2018
# Jumbo threshold in dollars (the conforming loan limit used by the summaries).
JUMBO_LIMIT_USD = 417000
# Agency codes of bank regulators; agency 7 (HUD) files for non-bank lenders.
BANK_AGENCIES = (1, 2, 3, 5, 9)
NONBANK_AGENCY = 7
# Values a legal entity id may hold that do not identify a lender.
UNUSABLE_LEI = ("", "NA", "Exempt")


def activity_year(c: Column | str = "activity_year") -> Column:
    """Activity year text as INT."""
    return to_int(c)


def harmonize_purpose(c: Column | str) -> Column:
    """Trimmed loan purpose with labels and the 2018 refinance split mapped to codes."""
    t = F.trim(_col(c))
    low = F.lower(t)
    expr = F.when(t.isin(*PURPOSE_SPLIT_CODES), F.lit("3"))
    for label, code in PURPOSE_LABELS.items():
        expr = expr.when(low == label, F.lit(code))
    return expr.otherwise(t)


def harmonize_purchaser(c: Column | str) -> Column:
    """Trimmed purchaser type with the 2018 affiliate split folded into 7."""
    t = F.trim(_col(c))
    return F.when(t.isin(*PURCHASER_SPLIT_CODES), F.lit("7")).otherwise(t)


def loan_amount_usd(year: Column, amount: Column | str) -> Column:
    """Loan amount in dollars: before 2018 the files report thousands."""
    v = to_double(amount)
    return F.when(year < MODERN_LAYOUT_YEAR, v * 1000.0).otherwise(v)


def usable_lei(c: Column | str) -> Column:
    """Trimmed, upper-cased LEI when it identifies a lender, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.isNotNull() & ~t.isin(*UNUSABLE_LEI), F.upper(t))


def padded_respondent(c: Column | str) -> Column:
    """Legacy respondent id trimmed and zero-padded to 10 characters (never cut)."""
    return pad_left(F.trim(_col(c)), 10)


def legacy_lender_key(respondent_id: Column | str, agency_code: Column | str) -> Column:
    """``<respondent id padded to 10>-<agency as integer>``; NULL if a part is missing."""
    rid = padded_respondent(respondent_id)
    agency = to_int(_col(agency_code).cast("string"))
    return F.when(rid.isNotNull() & agency.isNotNull(), F.concat(rid, F.lit("-"), agency.cast("string")))


def lender_key(year: Column, lei: Column | str, respondent_id: Column | str, agency_code: Column | str) -> Column:
    """One lender id across eras: the LEI from 2018, the legacy id and agency before."""
    modern = F.upper(null_tokens(lei))
    return F.when(year >= MODERN_LAYOUT_YEAR, modern).otherwise(legacy_lender_key(respondent_id, agency_code))


def loan_county_fips(year: Column, state: Column | str, county: Column | str) -> Column:
    """Five-character county FIPS of a loan record, by era; NULL when a part is missing."""
    st = null_tokens(state)
    co = null_tokens(county)
    legacy = F.when(st.isNotNull() & co.isNotNull(), F.concat(pad_left(st, 2), pad_left(co, 3)))
    return F.when(year >= MODERN_LAYOUT_YEAR, co).otherwise(legacy)


def loan_tract_fips(year: Column, state: Column | str, county: Column | str, tract: Column | str) -> Column:
    """Eleven-character census tract of a loan record; NULL when a part is missing."""
    tr = null_tokens(tract)
    legacy_tract = pad_left(F.regexp_replace(tr, r"\.", ""), 6)
    county_fips = loan_county_fips(year, state, county)
    legacy = F.when(county_fips.isNotNull() & tr.isNotNull(), F.concat(county_fips, legacy_tract))
    return F.when(year >= MODERN_LAYOUT_YEAR, tr).otherwise(legacy)


def lender_type(agency_code: Column | str) -> Column:
    """Bank, non-bank or other lender from the supervising agency code."""
    a = to_int(_col(agency_code).cast("string"))
    return (
        F.when(a.isin(*BANK_AGENCIES), F.lit("Bank"))
        .when(a == NONBANK_AGENCY, F.lit("Nonbank_NonFT"))
        .otherwise(F.lit("Other"))
    )


def race_ethnicity_group(ethnicity: Column | str, race_1: Column | str, race_2: Column | str) -> Column:
    """Seven-way applicant group; the first matching rule wins.

    The first five groups require no second race. A missing ethnicity sends
    applicants who would be Asian or Black to ``Missing``.
    """
    eth = F.trim(_col(ethnicity))
    r1 = F.trim(_col(race_1))
    r2 = F.trim(_col(race_2))
    single = r2.isNull() | (r2 == "")
    hispanic = eth.isin("1", "11", "12", "13", "14")
    return (
        F.when(single & hispanic & (r1 == "5"), F.lit("Hispanic White"))
        .when(single & (eth == "2") & (r1 == "5"), F.lit("Non-Hispanic White"))
        .when(single & eth.isNotNull() & (r1 == "2"), F.lit("Asian"))
        .when(single & eth.isNotNull() & (r1 == "3"), F.lit("Black"))
        .when(single & r1.isin("1", "4"), F.lit("Other minority"))
        .when(eth == "3", F.lit("Joint"))
        .otherwise(F.lit("Missing"))
    )


def first_number(*cols: Column | str) -> Column:
    """The first column whose text parses as a number, as DOUBLE."""
    return F.coalesce(*[to_double(c) for c in cols])


def zero_sum(*cols: Column) -> Column:
    """Sum treating NULL as 0 (always a number)."""
    total = F.lit(0.0)
    for c in cols:
        total = total + F.coalesce(c, F.lit(0.0))
    return total


# Not-applicable denial reason: '0' before 2018, '10' from 2018.
DENIAL_NOT_APPLICABLE = ("0", "10")
# Preapproval 'not applicable' (3) was dropped in 2018; it means the same as 'not requested' (2).
PREAPPROVAL_NOT_APPLICABLE = ("3", "2")
# Property-type labels of the 2007-2016 files, lower-cased, mapped to codes.
PROPERTY_TYPE_LABELS = {
    "one to four-family (other than manufactured housing)": "1",
    "one-to-four family dwelling (other than manufactured housing)": "1",
    "one to four-family dwelling (other than manufactured housing)": "1",
    "1-4 family dwelling (other than manufactured housing)": "1",
    "manufactured housing": "2",
    "multifamily dwelling": "3",
    "multifamily": "3",
}


def harmonize_denial_reason(c: Column | str) -> Column:
    """Trimmed denial reason with the pre-2018 not-applicable code moved to the modern one."""
    t = F.trim(_col(c))
    old, new = DENIAL_NOT_APPLICABLE
    return F.when(t == old, F.lit(new)).otherwise(t)


def harmonize_preapproval(c: Column | str) -> Column:
    """Trimmed preapproval with the retired not-applicable code folded into not requested."""
    t = F.trim(_col(c))
    old, new = PREAPPROVAL_NOT_APPLICABLE
    return F.when(t == old, F.lit(new)).otherwise(t)


def label_to_code(c: Column | str, labels: dict[str, str]) -> Column:
    """Trimmed, lower-cased label mapped to its code; codes and unknown labels pass through trimmed."""
    t = F.trim(_col(c))
    mapping = F.create_map(*[x for k, v in labels.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(mapping, F.lower(t)), t)


def latest_identifier(df_columns: list[str], prefix: str = "lei") -> Column:
    """First non-blank value among the ``prefix*`` columns in descending name order (latest year first)."""
    cols = sorted((c for c in df_columns if c.lower().startswith(prefix)), reverse=True)
    if not cols:
        return F.lit(None).cast("string")
    return F.coalesce(*[F.when(F.trim(F.col(f"`{c}`")) != "", F.trim(F.col(f"`{c}`"))) for c in cols])


def race_ethnicity_group5(ethnicity: Column | str, race_1: Column | str) -> Column:
    """Five-way applicant group: Hispanic White, Non-Hispanic White, Black, Asian, Other/Missing."""
    eth = F.trim(_col(ethnicity))
    r1 = F.trim(_col(race_1))
    return (
        F.when(eth.isin("1", "11", "12", "13", "14") & (r1 == "5"), F.lit("Hispanic White"))
        .when(eth.isin("2", "22") & (r1 == "5"), F.lit("Non-Hispanic White"))
        .when(r1 == "3", F.lit("Black"))
        .when(r1.isin("2", "21", "22", "23", "24", "25", "26", "27"), F.lit("Asian"))
        .otherwise(F.lit("Other/Missing"))
    )
