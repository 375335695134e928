"""Lenient parsing of raw filing text into typed columns.

Raw filings carry every value as text, with blanks, suppression marks and
stray separators. Every helper here is a pure ``Column -> Column`` built from
Spark's native expressions, so it stays inside whole-stage code generation,
never raises under ANSI mode, and turns anything unparseable into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A plain whole number: optional sign and digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, with an empty string turned into NULL."""
    t = F.trim(_col(c))
    return F.when(t != "", t)


def null_tokens(c: Column | str, tokens: tuple[str, ...] = ("NA", "na", "Exempt")) -> Column:
    """Trimmed text; blank and the given missing-value markers become NULL."""
    t = F.trim(_col(c))
    return F.when(~t.isin("", *tokens), t)


def to_double(c: Column | str) -> Column:
    """Text that looks like a number as DOUBLE, else NULL (``'CONF'``, ``''``, ``'1d'``)."""
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def to_long(c: Column | str) -> Column:
    """Text that looks like a number as BIGINT, else NULL.

    Goes through ``decimal(38,0)`` so ``'12.0'`` gives 12 and ``'2.5'`` rounds
    half away from zero, as spreadsheet counts expect.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("decimal(38,0)").try_cast("bigint"))


def to_int(c: Column | str) -> Column:
    """Like :func:`to_long`, as INT."""
    return to_long(c).try_cast("int")


def to_long_strict(c: Column | str) -> Column:
    """Only a plain whole number becomes BIGINT; fractions and commas give NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def strip_commas(c: Column | str) -> Column:
    """Remove thousands separators before parsing."""
    return F.regexp_replace(_col(c), ",", "")


def pad_left(c: Column | str, width: int, fill: str = "0") -> Column:
    """Left-pad to ``width``; longer values are kept whole, never cut."""
    v = _col(c)
    return F.when(F.length(v) >= width, v).otherwise(F.lpad(v, width, fill))


def parse_yyyymmdd(c: Column | str) -> Column:
    """``YYYYMMDD`` text (or integer) to DATE; ``99991231`` stays 9999-12-31."""
    t = F.trim(_col(c).cast("string"))
    return F.when(t.rlike(r"^[0-9]{8}$"), F.try_to_date(t, "yyyyMMdd"))


def parse_mdy(c: Column | str) -> Column:
    """``MM/DD/YYYY`` or ``MM/DD/YY`` text to DATE.

    Two-digit years 69-99 fall in the 1900s and 00-68 in the 2000s, the usual
    POSIX pivot. Impossible dates give NULL.
    """
    t = F.trim(_col(c))
    pat = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}|[0-9]{4})$"
    m = F.regexp_extract(t, pat, 1)
    d = F.regexp_extract(t, pat, 2)
    y = F.regexp_extract(t, pat, 3)
    y4 = (
        F.when(F.length(y) == 4, y)
        .when(y.try_cast("int") >= 69, F.concat(F.lit("19"), y))
        .otherwise(F.concat(F.lit("20"), y))
    )
    iso = F.concat_ws("-", y4, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    return F.when(t.rlike(pat), F.try_to_date(iso, "yyyy-MM-dd"))


def quarter_end(year: Column | str, quarter: Column | str) -> Column:
    """Last day of a calendar quarter from its parts."""
    return F.last_day(F.make_date(_col(year), _col(quarter) * 3, F.lit(1)))


def quarter_end_of(d: Column | str) -> Column:
    """Last day of the quarter containing a date."""
    return F.last_day(F.add_months(F.trunc(_col(d), "quarter"), 2))


def quarter_number(d: Column | str) -> Column:
    """Quarters since year 0 (``year * 4 + quarter - 1``); steps by whole quarters."""
    v = _col(d)
    return F.year(v) * 4 + F.quarter(v) - 1


def quarter_number_to_end(n: Column | str) -> Column:
    """Inverse of :func:`quarter_number`: the quarter-end date."""
    v = _col(n)
    return quarter_end(F.floor(v / 4).cast("int"), (v % 4 + 1).cast("int"))


def quarter_index_to_date(n: Column | str) -> Column:
    """Quarters since 1960Q1 to the quarter-end date; -1 is 1959-12-31."""
    return F.last_day(F.add_months(F.lit("1960-03-01").cast("date"), _col(n).cast("int") * 3))


def parse_suppressed_number(c: Column | str) -> Column:
    """Tax-table numbers: suppression marks and anything not a plain integer give NULL.

    Blank, ``--``, ``N/A`` and a leading ``**`` mean suppressed; one leading
    ``*`` flags an estimate and is dropped. Thousands commas are not accepted.
    """
    t = F.trim(_col(c))
    suppressed = t.isNull() | (t == "") | t.isin("--", "N/A") | t.startswith("**")
    body = F.trim(F.when(t.startswith("*"), F.substring(t, 2, 1 << 20)).otherwise(t))
    return F.when(~suppressed, to_long_strict(body))


def parse_zip(c: Column | str) -> Column:
    """ZIP text: drop a trailing ``.0``, accept 4 or 5 digits, pad to 5; else NULL."""
    t = F.regexp_replace(F.trim(_col(c)), r"\.0$", "")
    return F.when(t.rlike(r"^[0-9]{4,5}$"), F.lpad(t, 5, "0"))
