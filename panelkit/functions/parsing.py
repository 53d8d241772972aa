"""Parsing of delivered text into typed values.

Deliveries carry every field as text: counts with thousands commas, a
trailing ``.0``, ``n/a`` or blanks; dates in three layouts; names padded with
spaces or no-break spaces.  These expressions turn such text into typed values
and say whether a value was bad, without raising (ANSI mode is on, so plain
casts would fail the job on the first bad row).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed from both ends of delivered text: ASCII controls and
# space, next line, no-break space, the Unicode space separators (ogham mark,
# en quad to hair space, line and paragraph separators, narrow no-break space,
# medium mathematical space, ideographic space) and the byte-order mark.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000\ufeff"
)

# An integer count after trimming and dropping commas: optional minus, digits,
# optionally a point followed only by zeros.
COUNT_PATTERN = r"^-?[0-9]+(\.0+)?$"

# A decimal number such as a coverage share.
DECIMAL_PATTERN = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Accepted report-date layouts: the text shape, then the parse format.
DATE_LAYOUTS = (
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
    (r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$", "yyyy/MM/dd"),
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Trim white space, including no-break space, from both ends; NULL stays NULL."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def blank_to_null(c: Column | str) -> Column:
    """Cleaned text, or NULL when it is NULL or blank."""
    t = clean_text(c)
    return F.when(t != "", t)


def count_text(c: Column | str) -> Column:
    """Count text made ready for parsing: trimmed, thousands commas dropped."""
    return F.translate(clean_text(c), ",", "")


def count_from_text(t: Column | str) -> Column:
    """A 64-bit count from text already passed through ``count_text``; NULL when not a count."""
    t = _col(t)
    whole = F.regexp_extract(t, r"^(-?[0-9]+)", 1)
    return F.when(t.rlike(COUNT_PATTERN), whole.try_cast("long"))


def count_text_is_bad(raw: Column | str, t: Column | str) -> Column:
    """True when the raw text is present, its prepared form ``t`` not blank, yet no count."""
    present = _col(raw).isNotNull() & (_col(t) != "")
    return F.coalesce(present & count_from_text(t).isNull(), F.lit(False))


def parse_count(c: Column | str) -> Column:
    """Count text to a 64-bit integer; NULL when NULL, blank or bad.

    ``"1,234"`` and ``" 1234.0 "`` are 1234; ``"12.7"``, ``"n/a"`` and
    ``"1e3"`` are bad.  Values beyond the 64-bit range are bad as well.
    """
    return count_from_text(count_text(c))


def count_is_bad(c: Column | str) -> Column:
    """True when the text is present and not blank but is not a count."""
    return count_text_is_bad(c, count_text(c))


def parse_decimal(c: Column | str) -> Column:
    """Decimal text such as ``"41.57"`` to a double; NULL when NULL, blank or bad."""
    t = clean_text(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def decimal_is_bad(c: Column | str) -> Column:
    """True when the text is present and not blank but is not a decimal number."""
    t = clean_text(c)
    present = _col(c).isNotNull() & (t != "")
    return F.coalesce(present & parse_decimal(c).isNull(), F.lit(False))


def date_from_text(t: Column | str) -> Column:
    """A report date from already trimmed text under the accepted layouts; NULL otherwise.

    A layout is tried only when the text has its exact shape, and the strict
    parser rejects days that do not exist (2021-02-30).
    """
    t = _col(t)
    parsed = [F.when(t.rlike(shape), F.try_to_date(t, fmt)) for shape, fmt in DATE_LAYOUTS]
    return F.coalesce(*parsed)


def parse_report_date(c: Column | str) -> Column:
    """Report-date text to a date under the accepted layouts, after trimming; NULL otherwise."""
    return date_from_text(clean_text(c))


def lookup_key(c: Column | str) -> Column:
    """Key for case-insensitive name matching: trimmed, upper-cased text."""
    return F.upper(clean_text(c))


def directory_of(path: Column | str) -> Column:
    """Directory part of a slash-separated path (``landing/src/day.csv`` gives ``landing/src``)."""
    return F.regexp_extract(_col(path), r"^(.*)/[^/]*$", 1)
