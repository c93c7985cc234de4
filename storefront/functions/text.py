"""String expressions shared by catalog search, receipts and logs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and run in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expression that reads a LIKE pattern left to right: a backslash
# before '%', '_' or another backslash is a kept escape pair (group 1); a
# backslash before any other character is dropped, keeping that character
# (group 2). Unmatched groups are replaced by nothing.
_ESCAPE_PAIRS = r"(?s)(\\[%_\\])|\\(.)"


def substring_pattern(query: Column) -> Column:
    """'%' + query + '%' with needless escapes removed, ready for LIKE.

    In the pattern '%' matches any run of characters and '_' exactly one; an
    escaped '%', '_' or backslash matches itself. A backslash before any other
    character is dropped rather than raising, as the shop's database does. The
    closing '%' takes part in the scan, so a trailing backslash escapes it.
    """
    wrapped = F.concat(F.lit("%"), query, F.lit("%"))
    return F.regexp_replace(wrapped, _ESCAPE_PAIRS, "$1$2")


def matches_ignoring_case(text: Column, pattern: Column) -> Column:
    """Case-insensitive LIKE: Unicode lower case of both sides, no accent folding.

    A null text never matches.
    """
    return F.coalesce(F.like(F.lower(text), F.lower(pattern)), F.lit(False))


def is_blank(text: Column) -> Column:
    """True for an empty string or one made only of Unicode white space."""
    return text.rlike(r"(?U)^\s*$")


def strip_unicode_space(text: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs included)."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def iso_timestamp(ts: Column) -> Column:
    """ISO-8601 text 'YYYY-MM-DDTHH:MM:SS.ffffff', without the fraction when it is zero."""
    text = F.translate(ts.cast("string"), " ", "T")  # a timestamp without zone is never converted
    fraction = F.rpad(F.substring_index(text, ".", -1), 6, "0")
    return F.when(F.contains(text, F.lit(".")), F.concat(F.substring_index(text, ".", 1), F.lit("."), fraction)).otherwise(text)


def whole_second(ts: Column) -> Column:
    """The timestamp's text up to its second; sorts by time, whatever the session's time zone."""
    return F.substring(ts.cast("string"), 1, 19)


def join_present(sep: str, *parts: Column) -> Column:
    """Join the non-null parts with sep; all null gives ''."""
    return F.concat_ws(sep, *parts)
