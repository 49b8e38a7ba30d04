"""Parsers for raw text cells. Unparseable values become null instead of raising an error.

Most cells use a simple format, so each parser tries a fast path first and falls back to slower,
general parsing for the rest.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import is_true
from tallyhouse.functions.memo import built_once

# Tokens treated as null. Matching is case- and whitespace-sensitive.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The code points with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_PLAIN_INTEGER = r"-?[0-9]{1,9}+"
_PLAIN_DECIMAL = r"-?[0-9]{1,15}+(?:\.[0-9]++)?"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
# Fractions that a double would lose to limited precision or to underflow (e.g. ``1e-400``).
_HIDDEN_FRACTION = (
    r"[+-]?[0.]*+[1-9](?:[0-9.]{10}[0.]*+[1-9]|[0-9.]{0,99}+[eE]-0*+[0-9]{3})"
)
_YEAR = r"(?!0000)[0-9]{4}"
_SLASH_DATE = rf"([0-9]{{1,2}})/([0-9]{{1,2}})/({_YEAR})"
_ISO_DATE = rf"({_YEAR})-([0-9]{{2}})-([0-9]{{2}})"


def _anchor_pattern(pattern: str) -> str:
    return rf"^{pattern}\z"


def _allow_padding(pattern: str) -> str:
    return _anchor_pattern(rf"\p{{IsWhite_Space}}*+{pattern}\p{{IsWhite_Space}}*+")


def unless_missing(cell: Column) -> Column:
    """Replace missing-value tokens with null and leave other values unchanged."""
    return F.when(~cell.isin(*MISSING_TOKENS), cell)


@built_once
def text(name: str) -> Column:
    """Return the named raw column with missing-value tokens replaced by null."""
    return unless_missing(F.col(name))


def strip(cell: Column) -> Column:
    """Trim Unicode whitespace from both ends; Spark's ``trim`` only removes ASCII spaces."""
    return F.btrim(cell, F.lit(WHITE_SPACE))


def number(cell: Column) -> Column:
    """Parse a finite decimal. A plain cast would also accept ``7d``, ``0x1p3`` and ``Infinity``."""
    value = strip(cell).try_cast("double")
    return F.when(
        cell.rlike(_anchor_pattern(_PLAIN_DECIMAL)), cell.try_cast("double")
    ).when(cell.rlike(_allow_padding(_DECIMAL)) & (F.abs(value) < float("inf")), value)


def whole_number(cell: Column) -> Column:
    """Parse an integer that fits in 32 bits: ``5.0`` becomes 5 and ``5.5`` becomes null."""
    is_digit = (F.octet_length(cell) == 1) & cell.between("0", "9")
    is_plain = is_digit | cell.rlike(_anchor_pattern(_PLAIN_INTEGER))
    return (
        F.when(is_plain, cell.try_cast("int"))
        .otherwise(_parse_decimal_as_int(cell))
        .cast("bigint")
    )


def is_zero_or_less(cell: Column) -> Column:
    """Check whether the cell is a non-positive integer. Never returns null.

    Values that start with a digit from 1 to 9 cannot match, so most cells skip parsing.
    """
    starts_positive = (cell >= "1") & (cell < chr(ord("9") + 1))
    return is_true(~starts_positive & (_parse_decimal_as_int(cell) <= 0))


def parse_date(cell: Column, *, day_first: bool) -> Column:
    """Parse a valid date in ``yyyy-MM-dd`` or slash format (``d/M/yyyy`` or ``M/d/yyyy``)."""
    first = F.substring_index(cell, "/", 1)
    second = F.substring_index(F.substring_index(cell, "/", 2), "/", -1)
    year = F.substring_index(cell, "/", -1)
    month, day = (second, first) if day_first else (first, second)
    return (
        F.when(
            cell.rlike(_anchor_pattern(_SLASH_DATE)), F.concat_ws("-", year, month, day)
        )
        .otherwise(_to_year_month_day(cell, day_first))
        .try_cast("date")
    )


def is_after(cell: Column, cutoff: date, *, day_first: bool) -> Column:
    """Check whether the cell is a valid date after ``cutoff``. Never returns null.

    Values that end in an earlier year cannot match, so most cells skip parsing.
    """
    ends_in_earlier_year = F.substring(cell, -5, 5).between(
        "/0000", f"/{cutoff.year - 1:04d}"
    )
    is_later = _to_year_month_day(cell, day_first).try_cast("date") > cutoff
    return is_true(~ends_in_earlier_year & is_later)


def _parse_decimal_as_int(cell: Column) -> Column:
    value = strip(cell).try_cast("double")
    is_decimal = cell.rlike(_allow_padding(f"(?!{_HIDDEN_FRACTION}){_DECIMAL}"))
    return F.when(is_decimal & (value % 1 == 0), value.try_cast("int"))


def _to_year_month_day(cell: Column, day_first: bool) -> Column:
    """Normalise either date format for casting. The unmatched format's capture groups are empty."""
    date_pattern = _allow_padding(f"(?:{_SLASH_DATE}|{_ISO_DATE})")
    normalised = F.regexp_replace(
        cell, date_pattern, "$3$4-$2$5-$1$6" if day_first else "$3$4-$1$5-$2$6"
    )
    return F.when(cell.rlike(date_pattern), normalised)
