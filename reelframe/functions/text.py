"""Text recipes for catalog fields delivered as raw CSV text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between the members of a multi-valued catalog field
# (cast, country, listed_in): a comma followed by one space.
LIST_SEPARATOR = ", "

# English long date as the catalog writes it, e.g. 'March 3, 2020'.
LONG_DATE_FORMAT = "MMMM d, yyyy"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _quote_regex(text: str) -> str:
    """Java-regex literal for ``text``."""
    return "\\Q" + text + "\\E"


def split_list(c: Column | str, sep: str = LIST_SEPARATOR) -> Column:
    """Split on the exact separator.  Pieces are not trimmed and empty pieces
    (a leading separator, two in a row, a trailing one) are kept; NULL stays NULL."""
    return F.split(_col(c), _quote_regex(sep), -1)


def list_size(c: Column | str, sep: str = LIST_SEPARATOR) -> Column:
    """Number of pieces of a delimited field; an empty string has one piece."""
    return F.size(split_list(c, sep))


def trim_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (space, tab, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def normal_name(c: Column | str) -> Column:
    """A name in lower case with single spaces between its words and none around
    them; any Unicode white space counts."""
    spaced = F.regexp_replace(_col(c), r"\p{IsWhite_Space}+", " ")
    return F.lower(F.trim(spaced))


def unit_quantity(c: Column | str, unit: str) -> Column:
    """First run of ASCII digits as int when the text contains ``unit``
    (case-sensitive), else NULL.  No digits, or too many for an int, give NULL."""
    c = _col(c)
    digits = F.regexp_extract(c, "([0-9]+)", 1)
    return F.when(c.contains(unit), digits.try_cast("int"))


def parse_long_date(c: Column | str, fmt: str = LONG_DATE_FORMAT) -> Column:
    """Trimmed text read as a long English date; NULL when unreadable."""
    return F.try_to_date(trim_space(c), fmt)


def leading_year(c: Column | str) -> Column:
    """First four characters when they are ASCII digits; '' when the text does
    not start with four digits; NULL for NULL.  No trimming."""
    return F.regexp_extract(_col(c), "^([0-9]{4})", 1)


def substring_count(c: Column | str, token: str) -> Column:
    """Non-overlapping occurrences of ``token`` as a double; NULL for NULL."""
    return F.regexp_count(_col(c), F.lit(_quote_regex(token))).cast("double")


def clean_numeric(c: Column | str, default: float = 0.0) -> Column:
    """Text made only of ASCII digits becomes a double; anything else (NULL,
    '', padded or signed numbers, words) becomes ``default``."""
    c = _col(c)
    return F.when(c.rlike(r"\A[0-9]+\z"), c.try_cast("double")).otherwise(F.lit(default))
