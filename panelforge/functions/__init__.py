"""Scalar ``Column -> Column`` helpers: lenient parsing and domain code rules."""

from panelforge.functions.codes import (
    harmonize_purchaser,
    harmonize_purpose,
    lender_key,
    lender_type,
    loan_amount_usd,
    loan_county_fips,
    loan_tract_fips,
    race_ethnicity_group,
    usable_lei,
)
from panelforge.functions.parse import (
    blank_to_null,
    null_tokens,
    pad_left,
    parse_mdy,
    parse_suppressed_number,
    parse_yyyymmdd,
    parse_zip,
    quarter_end,
    quarter_end_of,
    quarter_index_to_date,
    strip_commas,
    to_double,
    to_int,
    to_long,
)

__all__ = [
    "blank_to_null",
    "harmonize_purchaser",
    "harmonize_purpose",
    "lender_key",
    "lender_type",
    "loan_amount_usd",
    "loan_county_fips",
    "loan_tract_fips",
    "null_tokens",
    "pad_left",
    "parse_mdy",
    "parse_suppressed_number",
    "parse_yyyymmdd",
    "parse_zip",
    "quarter_end",
    "quarter_end_of",
    "quarter_index_to_date",
    "race_ethnicity_group",
    "strip_commas",
    "to_double",
    "to_int",
    "to_long",
    "usable_lei",
]
